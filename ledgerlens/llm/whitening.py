"""Whiten embeddings along their leading principal components.

The covariance of the distinct vectors is added up in tasks and is as small as the
vectors are short.  Its leading eigenvalues are found by slicing the spectrum: the signs
of the pivots of LDL^T, taken of the covariance less a shift, say how many eigenvalues lie
above the shift.  Bisection isolates each eigenvalue, Rayleigh quotient iteration
then converges to it cubically, and two more counts certify its number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.storage import materialise

COMPONENTS = 4
#: Entries are rounded down to whole numbers of this fraction.
STEPS = 256
#: Eigenvalues closer than this share of the largest count as equal, and smaller ones as zero.
PRECISION = 1e-12
_LARGEST_LONG = 2**63 - 1


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: the positive pivots of LDL^T."""
    rest = matrix - shift * np.eye(len(matrix))
    positive = 0
    while len(rest):
        across = np.abs(rest - np.diag(np.diag(rest)))
        i, j = np.unravel_index(across.argmax(), across.shape)
        k = int(np.abs(np.diag(rest)).argmax())
        if abs(rest[k, k]) >= 0.64 * across[i, j]:
            block = [k]
            positive += rest[k, k] > 0
            if rest[k, k] == 0:  # all that is left is zero
                break
        else:  # a pair of rows whose block has a negative determinant: one eigenvalue on either side
            block = [i, j]
            positive += 1
        others = np.delete(np.arange(len(rest)), block)
        beside = rest[np.ix_(others, block)]
        rest = rest[np.ix_(others, others)] - beside @ np.linalg.solve(rest[np.ix_(block, block)], beside.T)
        rest = (rest + rest.T) / 2
    return int(positive)


def _isolate(matrix: np.ndarray, k: int, low: float, high: float, width: float) -> tuple[float, float]:
    """An interval that holds the ``k``-th largest eigenvalue, and no other unless it is narrower than ``width``."""
    above_low, above_high = len(matrix), 0
    while high - low > width and (above_low != k or above_high != k - 1):
        middle = (low + high) / 2
        count = eigenvalues_above(matrix, middle)
        if count >= k:
            low, above_low = middle, count
        else:
            high, above_high = middle, count
    return low, high


def _rayleigh(matrix: np.ndarray, shift: float, found: np.ndarray, start: np.ndarray) -> tuple[float, np.ndarray]:
    """The eigenpair that Rayleigh quotient iteration reaches from ``shift``, at right angles to those ``found``."""
    size = np.abs(matrix).max()
    vector = start
    for step in range(50):
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
            vector = np.linalg.solve(matrix - (shift + size * 1e-15) * np.eye(len(matrix)), vector)
        vector /= np.linalg.norm(vector)
        for _ in range(2):
            vector = vector - found.T @ (found @ vector)
            vector /= np.linalg.norm(vector)
        value = vector @ matrix @ vector
        if step and np.linalg.norm(matrix @ vector - value * vector) <= 1e-14 * size * len(matrix):
            break
        shift = shift if not step else value  # the first step only turns the start towards the interval
    return float(value), vector


def leading_eigenpairs(matrix: np.ndarray, components: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and their unit eigenvectors as rows.

    Eigenvalues that are zero, within rounding, are left out.  Where several are equal,
    their vectors are any that are at right angles.  An eigenvector's largest entry is positive.
    """
    values, vectors = [], np.zeros((0, len(matrix)))
    most = float(np.abs(matrix).sum(axis=1).max(initial=0.0))
    width = PRECISION * most
    for k in range(1, min(components, len(matrix)) + 1):
        if eigenvalues_above(matrix, width) < k:
            break
        low, high = _isolate(matrix, k, width, most * (1 + PRECISION), width)
        start = np.random.default_rng(k)
        while True:
            value, vector = _rayleigh(matrix, (low + high) / 2, vectors, start.standard_normal(len(matrix)))
            if eigenvalues_above(matrix, value - width) >= k > eigenvalues_above(matrix, value + width):
                break
            # It went to a neighbour: begin nearer to the eigenvalue.
            middle = (low + high) / 2
            low, high = (middle, high) if eigenvalues_above(matrix, middle) >= k else (low, middle)
        values.append(value)
        vectors = np.vstack([vectors, vector * np.sign(vector[np.abs(vector).argmax()])])
    return np.array(values), vectors


def whole_numbers(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``(id, x)``: each vector's entries as whole numbers of 1/256, rounded down.

    Vectors that are null, empty or hold a null or non-finite entry are left out, and so
    are those that are not as long as most.
    """
    entry = lambda c: c.cast("double")
    sound = F.forall("vector", lambda c: F.coalesce(F.abs(entry(c)) < float("inf"), F.lit(False)))
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector")).where((F.size("vector") > 0) & sound)
    lengths = rows.groupBy(F.size("vector").alias("entries")).count()
    usual = lengths.select(F.max_by("entries", F.struct("count", "entries"))).scalar()
    return rows.where(F.size("vector") == usual).select("id", F.transform("vector", lambda c: F.floor(entry(c) * STEPS).cast("long")).alias("x"))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)


def _sums(fit: DataFrame) -> tuple[int, np.ndarray]:
    """The number of vectors and the exact sum of each entry."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                total = _matrix(batch).sum(axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total), pa.array(np.full(len(total), batch.num_rows))], ["entry", "total", "n"])

    rows = fit.mapInArrow(add, "entry int, total long, n long").groupBy("entry").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).orderBy("entry").collect()
    return (rows[0].n if rows else 0), np.array([r.total for r in rows], np.int64)


def _covariance(fit: DataFrame, n: int, centre: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The covariance of the vectors less ``centre``, seen along the columns of ``basis``; each task adds up its own part."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((basis.shape[1],) * 2)
        for batch in batches:
            if batch.num_rows:
                centred = (_matrix(batch) - centre) @ basis
                total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(list(total), pa.list_(pa.float64()))], ["entry", "row"])

    def add(parts: pa.Table) -> pa.Table:
        total = np.sum(parts.column("row").to_pylist(), axis=0)
        return pa.table({"entry": parts.column("entry").slice(0, 1), "row": pa.array([total], pa.list_(pa.float64()))})

    schema = "entry int, row array<double>"
    rows = fit.mapInArrow(multiply, schema).groupBy("entry").applyInArrow(add, schema).orderBy("entry").collect()
    return np.array([r.row for r in rows]).reshape(basis.shape[1], basis.shape[1]) / n


def whiten(vectors: DataFrame, components: int = COMPONENTS, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``(id, component, n, deviation, whitened, explained, identity_error)`` per vector and component.

    Components are those of the distinct vectors, as :func:`whole_numbers` gives them.
    ``n`` counts these; ``deviation`` is n squared times the squared distance from
    their mean, null if it exceeds a long; ``explained`` is the component's share of
    the variance; ``identity_error`` says how far the covariance of ``whitened`` is from
    the identity.  Directions without variance can't be scaled and are no components, so
    equal vectors, or none, give no rows.  Repeated rows and null ids are kept.
    """
    rows = whole_numbers(vectors, id_column, vector_column)
    fit = materialise(rows.select("x").distinct(), "distinct-vectors")
    n, total = _sums(fit)
    schema = f"id {rows.schema['id'].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not n:
        return vectors.sparkSession.createDataFrame([], schema)
    centre = total / n
    covariance = _covariance(fit, n, centre, np.eye(len(total)))
    values, found = leading_eigenpairs(covariance, components)
    scaled = found.T / np.sqrt(values)
    error = float(np.abs(_covariance(fit, n, centre, scaled) - np.eye(len(values))).max(initial=0.0))
    explained = values / np.trace(covariance) if len(values) else values

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            x = _matrix(batch) if batch.num_rows else np.zeros((0, len(total)), np.int64)
            apart = n * x.astype(object) - total if n * float(np.abs(x).max(initial=0)) * len(total) ** 0.5 > 2**30 else n * x - total
            deviation = [d if d <= _LARGEST_LONG else None for d in (apart**2).sum(axis=1).tolist()]
            each = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(each), n)),
                    pa.array(deviation, pa.int64()).take(pa.array(each)),
                    pa.array(((x - centre) @ scaled).ravel()),
                    pa.array(np.tile(explained, len(x))),
                    pa.array(np.full(len(each), error)),
                ],
                ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings along their four leading components, scaled to unit variance."""
    return whiten(spark.read.parquet(f"{root}/embeddings.parquet")).withColumnRenamed("id", "vec_id")
