"""Near-duplicate documents by min-max hashing, confirmed on whole shingle sets.

Under each random permutation of the shingles both the least and the greatest
value are kept, so a signature of 2k values needs k hash evaluations.  Six
signature values make a band, and documents that agree in a band are compared.
In very small sets both values agree less often, so these also meet in buckets of
single shingles, of which similar sets always share one.

Groups of copies never meet in one task.  Equal word sequences first collapse to
one representative.  The least member heads its bucket.  A document is first
compared with one head, then with one head of each component that it is still
apart from.  For buckets with a member that this leaves apart from the head, the
pairs that could still be linked are found through their rarest shingles, so that
no link is lost and no group is compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.graph import components
from ledgerlens.llm.storage import materialise
from ledgerlens.llm.words import mix, ngram_hashes, pieces, shingle_sets, word_hashes

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
#: Bands and values in each: a pair of large sets at the limit of 0.75 shares a band with probability 0.9997,
#: one of more than SMALL_SET shingles together with 0.9995.
BANDS, BAND_VALUES = 42, 6
#: Sets of at most so many shingles also get buckets of single shingles.
SMALL_SET = 16
#: A task keeps the sets it compares up to so many shingles.
KEPT_SHINGLES = 1 << 22
#: A shingle with more holders counts as common.
RARE_HOLDERS = 16

_RANDOM = np.random.default_rng(7)
_FACTOR = _RANDOM.integers(1, 2**32, BANDS * BAND_VALUES // 2, dtype=np.uint32) | np.uint32(1)
_SHIFT = _RANDOM.integers(0, 2**32, BANDS * BAND_VALUES // 2, dtype=np.uint32)
_PLACE = _RANDOM.integers(1, 2**63, BAND_VALUES, dtype=np.uint64) | np.uint64(1)


def min_max_signature(shingles: np.ndarray) -> np.ndarray:
    """The least and the greatest value of the set under each permutation."""
    low, high = [], []
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 4096):  # keeps the products in the processor's cache
        values = short[at : at + 4096] * _FACTOR[:, None] + _SHIFT[:, None]
        low.append(values.min(axis=1))
        high.append(values.max(axis=1))
    return np.concatenate([np.min(low, axis=0), np.max(high, axis=0)])


def band_hashes(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key for each band of the signature."""
    # Each band takes its values from as many permutations: the columns of this table.
    values = min_max_signature(shingles).reshape(BAND_VALUES, BANDS).astype(np.uint64)
    return mix((mix(values + np.uint64(1)) * _PLACE[:, None]).sum(axis=0, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def single_shingles(shingles: np.ndarray) -> np.ndarray:
    """Bucket keys of the least shingles of a small sorted set; any two similar sets share one of them."""
    if len(shingles) > SMALL_SET:
        return np.zeros(0, np.int64)
    # Similar sets share at least this many, so they can't differ in all of the others and one more.
    shared = -(-SIMILARITY_PERCENT * len(shingles) // 100)
    return mix(shingles[: len(shingles) - shared + 1] + np.uint64(BANDS)).view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        sizes, first, second, bands = [], [], [], []
        for shingles, words in shingle_sets(batch.column("text"), SHINGLE_WORDS):
            place = np.arange(1, len(words) + 1, dtype=np.uint64)
            sizes.append(len(shingles))
            # Two sums over (word, place) name the word sequence.
            first.append(int(mix(words + place * np.uint64(0x9E3779B97F4A7C15)).sum(dtype=np.uint64).view(np.int64)))
            second.append(int(mix(words ^ mix(place)).sum(dtype=np.uint64).view(np.int64)))
            bands.append(np.concatenate([band_hashes(shingles), single_shingles(shingles)]) if len(shingles) else np.zeros(0, np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(first, pa.int64()), pa.array(second, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
            ["id", "n_shingles", "k1", "k2", "bands"],
        )


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    squeeze = zstandard.ZstdCompressor(level=3)
    for batch in pieces(batches, "text"):
        packed = [squeeze.compress((t or "").encode()) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(packed, pa.binary())], ["id", "packed"])


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    expand = zstandard.ZstdDecompressor()
    sets: dict[int, np.ndarray] = {}
    kept = 0

    for batch in batches:
        linked = []
        for pair in zip(*(batch.column(c).to_pylist() for c in ("u", "v", "packed_u", "packed_v"))):
            if kept > KEPT_SHINGLES:
                sets.clear()
                kept = 0
            for i, packed in zip(pair[:2], pair[2:]):
                if i not in sets:
                    words, _ = word_hashes(pa.array([expand.decompress(packed)], pa.binary()).cast(pa.string()))
                    sets[i] = np.unique(ngram_hashes(words, SHINGLE_WORDS))
                    kept += len(sets[i])
            both = np.sort(np.concatenate([sets[i] for i in pair[:2]]))
            shared = int((both[1:] == both[:-1]).sum())
            linked.append(100 * shared >= SIMILARITY_PERCENT * (len(both) - shared))
        yield pa.RecordBatch.from_arrays([batch.column("u"), batch.column("v")], ["u", "v"]).filter(pa.array(linked, pa.bool_()))


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``(u, v)`` whose whole shingle sets are similar enough."""
    sides = pairs.join(texts.select(F.col("id").alias("v"), F.col("packed").alias("packed_v")), "v")
    sides = sides.join(texts.select(F.col("id").alias("u"), F.col("packed").alias("packed_u")), "u")
    return sides.select("u", "v", "packed_u", "packed_v").mapInArrow(_confirm, "u long, v long")


def _comparable(one: str, other: str):
    """Sets whose sizes differ more than this cannot reach the similarity."""
    return 100 * F.least(one, other) >= SIMILARITY_PERCENT * F.greatest(one, other)


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    expand = zstandard.ZstdDecompressor()
    for batch in batches:
        for i, packed in zip(batch.column("id").to_pylist(), batch.column("packed").to_pylist()):
            words, _ = word_hashes(pa.array([expand.decompress(packed)], pa.binary()).cast(pa.string()))
            own = np.unique(ngram_hashes(words, SHINGLE_WORDS)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), i)), pa.array(own)], ["id", "shingle"])


def _open_pairs(members: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``(u, v)`` of unlike components that may still be linked, for buckets whose head did not reach all members.

    Take the shingles of each document from the rarest on.  The first one that two
    documents share tells how many they can share at most.  If it is rare, the pair
    is found through it.  If not, all that they share is common, so both must hold
    enough common shingles; copies edited in different places don't.
    """
    unsettled = members.join(members.where("component <> head").select("bucket").distinct(), "bucket", "left_semi")
    docs = unsettled.select("id", "n_shingles", "component").distinct()
    shingles = materialise(texts.join(docs, "id", "left_semi").mapInArrow(_shingles, "id long, shingle long"), "shingles")
    held = shingles.join(shingles.groupBy("shingle").agg(F.count("*").alias("holders")), "shingle")
    own = Window.partitionBy("id")
    placed = held.select(
        "id", "shingle", "holders",
        F.row_number().over(own.orderBy("holders", "shingle")).alias("place"),
        F.count_if(F.col("holders") > RARE_HOLDERS).over(own).alias("common"),
    ).join(docs, "id")
    # Two linked documents share a shingle among the first quarter of each.
    placed = materialise(placed.where(f"100 * (n_shingles - place + 1) >= {SIMILARITY_PERCENT} * n_shingles"), "rarest")

    def enough(most: str) -> Column:
        """Whether sharing at most so many shingles can make the pair similar."""
        return (100 + SIMILARITY_PERCENT) * F.expr(most) >= SIMILARITY_PERCENT * F.expr("a.n_shingles + b.n_shingles")

    rare = placed.where(f"holders between 2 and {RARE_HOLDERS}")
    by_rare = rare.alias("a").join(rare.alias("b"), "shingle").where("a.id < b.id and a.component <> b.component").where(
        enough("a.n_shingles - a.place + 1") & enough("b.n_shingles - b.place + 1")
    )
    full = unsettled.join(placed.where("place = 1").select("id", "common"), "id").where(f"100 * common >= {SIMILARITY_PERCENT} * n_shingles")
    by_common = full.where("component <> head").alias("a").join(full.alias("b"), "bucket").where("a.component <> b.component").where(
        enough("a.common") & enough("b.common")
    )
    pair = F.least("a.id", "b.id").alias("u"), F.greatest("a.id", "b.id").alias("v")
    return by_rare.select(*pair).union(by_common.select(*pair)).distinct()


def near_duplicate_components(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, n_shingles, component_id)`` for each row of ``docs``.

    Documents are linked when at least 75 percent of their distinct five-word
    shingles are shared; A-Z are folded and white space separates words.  Fewer
    than five words make one shingle.  ``component_id`` is the least id reachable
    over links.  Null, empty and blank texts have no shingles and stay alone, rows
    without an id get a null component, and rows that repeat an id count as one
    document if their words agree.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = materialise(rows.mapInArrow(_sign, "id long, n_shingles long, k1 long, k2 long, bands array<long>"), "signatures")

    full = signed.where("id is not null and n_shingles > 0")
    classes = materialise(full.groupBy("k1", "k2").agg(F.min("id").alias("rep")), "classes")
    firsts = full.join(classes.select(F.col("rep").alias("id"), "k1", "k2"), ["id", "k1", "k2"])
    buckets = firsts.select("id", "n_shingles", F.explode("bands").alias("bucket")).distinct()
    pivots = buckets.groupBy("bucket").agg(
        F.min(F.struct("id", "n_shingles")).alias("pivot"), F.count("*").alias("members")
    ).where("members > 1")
    shared = materialise(
        buckets.join(pivots, "bucket").select("bucket", "id", "n_shingles", F.col("pivot.id").alias("pivot"), F.col("pivot.n_shingles").alias("pivot_size")),
        "buckets",
    )
    star = shared.where("id <> pivot").where(_comparable("n_shingles", "pivot_size")).select("id", "pivot")

    wanted = shared.select("id").distinct()
    texts = materialise(rows.join(wanted, "id", "left_semi").mapInArrow(_pack, "id long, packed binary").dropDuplicates(["id"]), "texts")

    def placed(frame: DataFrame, column: str, name: str) -> DataFrame:
        """``frame`` with the component, as far as it is known, of the id in ``column``."""
        return frame.join(found.select(F.col("node").alias(column), F.col("component").alias(name)), column, "left").withColumn(name, F.coalesce(name, column))

    # First one comparison for each document, then one for each other component whose heads it met.
    links = materialise(_links(star.groupBy("id").agg(F.min("pivot").alias("u")).select("u", F.col("id").alias("v")), texts), "confirmed")
    found = components(links)
    apart = placed(placed(star.distinct(), "id", "component"), "pivot", "head").where("component <> head")
    apart = apart.groupBy("id", "head").agg(F.min("pivot").alias("u")).select("u", F.col("id").alias("v"))
    links = links.union(materialise(_links(apart, texts), "confirmed"))
    found = components(links)

    # Then the members that their bucket's head did not reach.
    members = materialise(placed(placed(shared.select("bucket", "id", "n_shingles", "pivot"), "id", "component"), "pivot", "head"), "placed")
    found = components(links.union(_links(_open_pairs(members, texts), texts)))

    member = full.select("id", "k1", "k2").distinct().join(classes, ["k1", "k2"]).join(found.withColumnRenamed("node", "rep"), "rep", "left")
    member = member.groupBy("id").agg(F.min(F.coalesce("component", "rep")).alias("component"))
    return signed.select("id", "n_shingles").join(member, "id", "left").select(
        "id", "n_shingles", F.coalesce("component", "id").alias("component_id")
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's near-duplicate component, and whether the document stands for it."""
    found = near_duplicate_components(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
