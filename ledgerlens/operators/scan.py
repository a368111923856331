"""Ordered scans per key (running totals, sessions) that split hot keys.

A window ``partitionBy(customer).orderBy(time)`` puts all rows of a customer in
one task, and one merchant may hold a large share of all rows.  These scans
partition by ``(key, time bucket)`` instead: each bucket is scanned on its own
and the totals of a key's earlier buckets are carried in from a per-bucket
summary, which holds one row per non-empty ``(key, bucket)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000
#: About so many rows are sorted in one task.
ROWS_PER_TASK = 500_000


def tasks_for(df: DataFrame, rows: int) -> int:
    """Into how many partitions to deal ``rows`` rows, so that a task's memory doesn't grow with the table.

    Left to itself, Spark joins partitions by their compressed size, which for few columns is millions of rows.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def time_bucket(ts: Column | str, micros: int = HOUR_MICROS) -> Column:
    """Index of the fixed-width UTC interval holding ``ts``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / micros)


def running_sum(df: DataFrame, keys: list[str], bucket: str, order: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows of the same ``keys`` ordered at or before this row.

    Rows are ordered by ``order``; rows with an equal order key (peers) share a
    total.  ``bucket`` must never decrease along ``order`` within a key.
    """
    return running_sums(df, keys, bucket, order, {out: value})


def running_sums(df: DataFrame, keys: list[str], bucket: str, order: list[str], values: dict[str, str]) -> DataFrame:
    """The same for several columns at once; ``values`` names each new column's source."""
    in_bucket = Window.partitionBy(*keys, bucket).orderBy(*order)
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    scanned = df.withColumns({f"_in_{out}": F.sum(value).over(in_bucket) for out, value in values.items()})
    per_bucket = df.groupBy(*keys, bucket).agg(*[F.sum(value).alias(f"_total_{out}") for out, value in values.items()])
    carry = per_bucket.select(*keys, bucket, *[F.coalesce(F.sum(f"_total_{out}").over(earlier), F.lit(0)).alias(f"_carry_{out}") for out in values])
    joined = scanned.join(carry, [*keys, bucket], "inner")
    return joined.withColumns({out: F.col(f"_in_{out}") + F.col(f"_carry_{out}") for out in values}).drop(
        *[f"{part}{out}" for part in ("_in_", "_carry_") for out in values]
    )


def sessions(
    df: DataFrame, key: str, ts: str, gap_seconds: int, totals: list[str], bucket_micros: int = HOUR_MICROS, least: tuple[str, ...] = (), most: tuple[str, ...] = ()
) -> DataFrame:
    """One row per session: ``(key, session_start, session_end, *totals, *least, *most)``.

    A session ends where the next row of its key comes more than ``gap_seconds``
    later (a gap of exactly ``gap_seconds`` continues it); ``totals`` are summed over
    its rows, and of ``least`` and ``most`` the extremes are kept.  Rows form sessions inside each ``(key, bucket)`` first.  Those are few,
    and joined up across a key's buckets.  Rows without a time belong to no session.
    """

    def joined_up(parts: DataFrame, keys: list[str]) -> DataFrame:
        in_time = Window.partitionBy(*keys).orderBy("session_start")
        gap = F.unix_micros("session_start") - F.unix_micros(F.lag("session_end").over(in_time))
        begins = F.when(gap > gap_seconds * 1_000_000, 1).otherwise(0)
        return (
            parts.withColumn("_begins", begins)
            .withColumn("_session", F.sum("_begins").over(in_time))
            .groupBy(*keys, "_session")
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                *[F.sum(c).alias(c) for c in totals],
                *[F.min(c).alias(c) for c in least],
                *[F.max(c).alias(c) for c in most],
            )
            .drop("_session")
        )

    rows = df.where(F.col(ts).isNotNull()).select(
        key, time_bucket(ts, bucket_micros).alias("_bucket"), F.col(ts).alias("session_start"), F.col(ts).alias("session_end"), *totals, *least, *most
    )
    tasks = tasks_for(rows, rows.count())
    parts = joined_up(rows.repartition(tasks, key, "_bucket"), [key, "_bucket"]).drop("_bucket")
    return joined_up(parts.repartition(tasks, key), [key])


def running_max_before(
    df: DataFrame, keys: list[str], bucket: str, order: str, value: str, out: str
) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows of the same keys strictly earlier in ``order``.

    ``order`` must be unique within a key (a row number, for example) and
    ``bucket`` must not decrease along it.  NULL for a key's first row.
    """
    in_bucket = (
        Window.partitionBy(*keys, bucket).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    )
    scanned = df.withColumn("_max_in", F.max(value).over(in_bucket))
    per_bucket = df.groupBy(*keys, bucket).agg(F.max(value).alias("_bm"))
    carry = per_bucket.withColumn(
        "_carry",
        F.max("_bm").over(
            Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).drop("_bm")
    return (
        scanned.join(carry, [*keys, bucket], "inner")
        .withColumn(out, F.greatest(F.col("_max_in"), F.col("_carry")))
        .drop("_max_in", "_carry")
    )
