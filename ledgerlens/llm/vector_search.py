"""Exact search for the greatest inner products with a ball tree per shard.

Near vectors share a shard, and each shard is arranged in a ball tree.  No vector in
a ball has a greater inner product with a query than the ball's centre plus its radius
times the query's length.  A query first searches the shard with the greatest bound.
The k-th score that it reaches there is shared: only shards whose own ball can reach it
get the query too, and in these it skips every ball that cannot, and opens the others
from the greatest bound down.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import materialise

K = 20
SCALE = 64
#: Vectors of one shard and queries of one block: what a task holds at a time.
SHARD_ROWS, BLOCK_QUERIES = 16_384, 16_384
LEAF_ROWS = 256
#: Centres around which vectors are gathered, and the vectors per centre from which they are found.
MAX_CENTRES, SAMPLE_PER_CENTRE = 1_024, 32
_NONE = -(2**62)  # below every score


class BallTree:
    """Leaves of at most LEAF_ROWS vectors, with the balls around them and around their unions."""

    def __init__(self, ids: np.ndarray, x: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.x = ids[order], x[order]
        self.levels: list[list[np.ndarray]] = [[np.arange(len(ids))]]
        while len(self.levels[-1][0]) > LEAF_ROWS:
            self.levels.append([half for rows in self.levels[-1] for half in self._halves(rows)])
        self.balls = [self._balls(level) for level in self.levels]
        self.leaves = self.levels[-1]

    def _halves(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        x = self.x[rows]
        one = x[np.argmax(((x - x.mean(axis=0)) ** 2).sum(axis=1))]
        other = x[np.argmax(((x - one) ** 2).sum(axis=1))]
        order = np.argsort(x @ (other - one), kind="stable")  # equal vectors stay in the order of their ids
        middle = (len(rows) + 1) // 2
        return np.sort(rows[order[:middle]]), np.sort(rows[order[middle:]])

    def _balls(self, level: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        centre = np.stack([self.x[rows].mean(axis=0) for rows in level])
        return centre, np.array([np.sqrt(((self.x[rows] - c) ** 2).sum(axis=1).max()) for rows, c in zip(level, centre)])

    def search(self, own: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of each query's best vectors; ``least`` is a score that k vectors are known to reach."""
        length = np.sqrt((queries**2).sum(axis=1))
        alive = np.ones((len(queries), 1), bool)
        for centre, radius in self.balls:
            if alive.shape[1] < len(radius):
                alive = np.repeat(alive, 2, axis=1)
            bound = queries @ centre.T + length[:, None] * radius
            bound += 1e-9 * (1 + np.abs(bound))  # rounding must not hide a vector
            alive &= bound >= least[:, None]
        bound[~alive] = -np.inf
        turn = np.argsort(-bound, axis=1)
        score = np.full((len(queries), k), _NONE)
        found = np.full((len(queries), k), np.iinfo(np.int64).max)
        active = np.arange(len(queries))
        for step in range(len(self.leaves)):
            leaf = turn[active, step]
            hopeful = bound[active, leaf] >= np.maximum(score[active, -1], least[active])
            active, leaf = active[hopeful], leaf[hopeful]
            if not len(active):
                break
            order = np.argsort(leaf, kind="stable")
            for part in np.split(order, np.flatnonzero(np.diff(leaf[order])) + 1):
                self._open(self.leaves[leaf[part[0]]], active[part], own, queries, score, found, least)
        return score, found

    def _open(self, rows, who, own, queries, score, found, least) -> None:
        """Compare the queries ``who`` with one leaf and keep the best; ties go to the smaller id."""
        products = np.rint(queries[who] @ self.x[rows].T).astype(np.int64)
        products[own[who][:, None] == self.ids[rows]] = _NONE
        better = products.max(axis=1) >= np.maximum(np.maximum(score[who, -1], least[who]), _NONE + 1)
        who = who[better]
        scores = np.hstack([score[who], products[better]])
        ids = np.hstack([found[who], np.broadcast_to(self.ids[rows], (len(who), len(rows)))])
        best = np.lexsort((ids, -scores), axis=1)[:, : score.shape[1]]
        score[who], found[who] = np.take_along_axis(scores, best, 1), np.take_along_axis(ids, best, 1)


def _quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole-number vectors as bytes; those null or with a null or non-finite component are dropped."""
    for batch in batches:
        ids, vectors = [], []
        for i, vector in zip(batch.column("id").to_pylist(), batch.column("vector").to_pylist()):
            if i is not None and vector is not None and None not in vector:
                scaled = np.floor(SCALE * np.array(vector, np.float64))
                if np.isfinite(scaled).all():
                    ids.append(i)
                    vectors.append(scaled)
        small = all(np.abs(v).max(initial=0) < 2**15 for v in vectors)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array([v.astype("<i2" if small else "<f8").tobytes() for v in vectors], pa.binary()), pa.array([2 if small else 8] * len(ids), pa.int32()), pa.array([len(v) for v in vectors], pa.int32())], ["id", "vector", "width", "size"])


def _matrix(frame: pd.DataFrame) -> np.ndarray:
    rows = [np.frombuffer(v, "<i2" if w == 2 else "<f8") for v, w in zip(frame["vector"], frame["width"])]
    return np.array(rows, np.float64)


def _search(k: int):
    def run(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(vectors):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        tree = BallTree(vectors["id"].to_numpy(), _matrix(vectors))
        own = queries["id"].to_numpy()
        score, found = tree.search(own, _matrix(queries), queries["least"].to_numpy(), k)
        full = score > _NONE
        return pd.DataFrame({"query_id": np.repeat(own, full.sum(axis=1)), "vec_id": found[full], "score": score[full]})

    return run


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * x @ centres.T).argmin(axis=1)


def _centres(sample: pd.DataFrame, share: float) -> dict[int, np.ndarray]:
    """For each length of vectors, the means that a few rounds of k-means find in a sample."""
    out = {}
    for size, rows in sample.groupby("size"):
        x = _matrix(rows)
        centres = np.unique(x[: math.ceil(share * len(x))], axis=0)
        for _ in range(5):
            near = _nearest(x, centres)
            centres = np.stack([x[near == k].mean(axis=0) for k in np.unique(near)])
        out[int(size)] = centres
    return out


def _gather(centres: dict[int, np.ndarray]) -> Callable[[Iterable[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Add each vector's nearest centre and its distance; a length without centres has the origin."""

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby("size"):
                x, own = _matrix(rows), centres.get(int(size), np.zeros((1, int(size))))
                near = _nearest(x, own)
                yield rows.assign(centre=near, distance=np.sqrt(((x - own[near]) ** 2).sum(axis=1)))

    return run


def _send(balls: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]], first: bool) -> Callable[[Iterable[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Send queries to the shard with the greatest bound, or to all others that can reach ``least``."""

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby("size"):
                centre, radius, shard = balls[int(size)]
                step = max(1, 2**20 // len(shard))
                for part in (rows[k : k + step] for k in range(0, len(rows), step)):
                    x = _matrix(part)
                    bound = x @ centre.T + np.sqrt((x**2).sum(axis=1))[:, None] * radius
                    bound = np.nan_to_num(bound + 1e-9 * (1 + np.abs(bound)), nan=np.inf)  # rounding must not hide a vector
                    best = np.arange(len(shard)) == bound.argmax(axis=1)[:, None]
                    who, where = np.nonzero(best if first else ~best & (bound >= part["least"].to_numpy()[:, None]))
                    yield part.iloc[who].assign(shard=shard[where])

    return run


def _shards(gathered: DataFrame, centres: dict[int, np.ndarray]) -> tuple[DataFrame, dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """Number the shards, several where many vectors are nearest to one centre, and give each length's balls."""
    groups = gathered.groupBy("size", "centre").agg(F.count("*").alias("n"), F.max("distance").alias("radius")).toPandas()  # a row per centre
    groups["parts"] = -(-groups["n"] // SHARD_ROWS)
    groups["start"] = groups["parts"].cumsum() - groups["parts"]
    balls = {}
    for size, rows in groups.groupby("size"):
        own = centres.get(int(size), np.zeros((1, int(size))))
        shard = np.concatenate([np.arange(a, a + n) for a, n in zip(rows["start"], rows["parts"])])
        balls[int(size)] = own[np.repeat(rows["centre"], rows["parts"])], np.repeat(rows["radius"].to_numpy(), rows["parts"]), shard
    if not balls:
        return gathered.withColumn("shard", F.lit(0).cast("long")), balls
    numbers = gathered.sparkSession.createDataFrame(groups[["size", "centre", "parts", "start"]], "size int, centre int, parts long, start long")
    placed = gathered.join(F.broadcast(numbers), ["size", "centre"])
    return placed.withColumn("shard", F.col("start") + F.pmod("place", "parts")).select("id", "vector", "width", "size", "shard"), balls


def greatest_inner_products(vectors: DataFrame, queries, k: int = K, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` greatest inner products among all other rows.

    ``queries`` is a condition on ``id_column`` that selects the query rows.  Each
    component x counts as floor(64 x), so scores are whole numbers and exact below
    2**53; equal scores are ranked by the smaller id.  Rows whose id or vector is
    null, or whose vector has a null or non-finite component, take no part.
    Vectors are compared with those of their own length.  Rows that repeat a
    query's id are not its candidates, and a repeated query counts once.
    A sample decides only which vectors share a shard, never what is found.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), queries.alias("query"))
    form = "id long, vector binary, width int, size int"
    coded = rows.select("id", "vector").mapInArrow(_quantise, form)
    n = max(1, vectors.count())
    wanted = min(MAX_CENTRES, math.ceil(n / SHARD_ROWS))
    size = wanted * SAMPLE_PER_CENTRE
    sample = rows.select("id", "vector").sample(min(1.0, 2 * size / n), seed=1).limit(size).mapInArrow(_quantise, form)
    centres = _centres(sample.toPandas(), 1 / SAMPLE_PER_CENTRE)
    gathered = coded.mapInPandas(_gather(centres), f"{form}, centre int, distance double")
    gathered = materialise(gathered.withColumn("place", F.xxhash64("id", F.monotonically_increasing_id())), "vectors")
    placed, balls = _shards(gathered, centres)
    asked = materialise(rows.where("query").select("id").distinct().join(gathered, "id").dropDuplicates(["id"]).select("id", "vector", "width", "size"), "queries")

    def search(questions: DataFrame, first: bool, name: str) -> DataFrame:
        sent = materialise(questions.mapInPandas(_send(balls, first), f"{form}, least long, shard long"), f"{name}-queries")
        # Shards that no query is sent to drop out; a shard is copied only for each block of its queries.
        blocks = sent.groupBy("shard").agg(F.ceil(F.count("*") / BLOCK_QUERIES).alias("blocks"))
        left = sent.join(blocks, "shard").withColumn("block", F.pmod(F.xxhash64("id"), "blocks")).drop("blocks")
        right = placed.join(blocks, "shard").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).drop("blocks")
        pairs = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block"))
        return materialise(pairs.applyInPandas(_search(k), "query_id long, vec_id long, score long"), name)

    first = search(asked.withColumn("least", F.lit(_NONE + 1)), True, "nearest-shards")
    reached = first.groupBy(F.col("query_id").alias("id")).agg(F.min("score").alias("score"), F.count("*").alias("n"))
    least = F.when(F.col("n") >= k, F.col("score")).otherwise(F.lit(_NONE + 1)).alias("least")
    found = first.union(search(asked.join(reached, "id", "left").select(*asked.columns, least), False, "other-shards"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 greatest inner products of every twentieth embedding with all others."""
    return greatest_inner_products(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
