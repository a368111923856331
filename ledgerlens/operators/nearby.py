"""Look-ups of rows a bounded time before or after each row, with hot keys split.

A window over a customer's rows puts them all in one task.  When only rows within a
fixed span matter, time can be cut into buckets instead: each row is placed in its own
bucket and copied into the neighbouring ones from which it can still be seen.  A
window per ``(key, bucket)`` then sees everything within the span of its own rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SECOND_MICROS = 1_000_000


def _buckets(df: DataFrame, micros: Column, width: int, first: Column, last: Column) -> DataFrame:
    """One row per bucket from that of ``first`` to that of ``last``; ``_own`` marks the row's own bucket."""
    index = lambda m: F.floor(m / width)
    return df.withColumn("_bucket", F.explode(F.sequence(index(first), index(last)))).withColumn("_own", F.col("_bucket") == index(micros))


def latest_other_before(df: DataFrame, keys: list[str], ts: str, ident: str, span_seconds: int, out: str) -> DataFrame:
    """Rows with an earlier row of the same ``keys`` but another ``ident`` at most ``span_seconds`` before.

    ``out`` is the latest such row as a struct of ``ident`` and ``ts``.  Rows are
    ordered by time and then ``ident``, also to tell which of two at one time is earlier.
    """
    span = span_seconds * SECOND_MICROS
    m = F.unix_micros(ts)
    seen = _buckets(df, m, 6 * span, m, m + span)
    in_time = Window.partitionBy(*keys, "_bucket").orderBy(ts, ident)
    previous = F.lag(F.struct(ident, ts)).over(in_time)
    # Rows of one ident may stand together; the row before the first of them is the latest other one.
    other = F.last(F.when(F.col(f"_previous.{ident}") != F.col(ident), F.col("_previous")), ignorenulls=True)
    return (
        seen.withColumn("_previous", previous)
        .withColumn(out, other.over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .where(F.col("_own") & (m - F.unix_micros(f"{out}.{ts}") <= span))
        .drop("_bucket", "_own", "_previous")
    )


def next_event_time(df: DataFrame, keys: list[str], ts: str, asks: str, answers: str, span_seconds: int, out: str) -> DataFrame:
    """The rows where ``asks`` holds, with the time ``out`` of the next row where ``answers`` holds.

    The answer has the same ``keys`` and comes strictly later, by at most
    ``span_seconds``; ``out`` is NULL if there is none.  Only answers are copied.
    """
    span = span_seconds * SECOND_MICROS
    m = F.unix_micros(ts)
    seen = _buckets(df.where(F.col(asks) | F.col(answers)), m, span, F.when(F.col(answers), m - span).otherwise(m), m)
    # Latest first, so that the frame only grows and each row is visited once.
    later = Window.partitionBy(*keys, "_bucket").orderBy("_back").rangeBetween(Window.unboundedPreceding, -1)
    found = F.min(F.when(F.col(answers), F.col(ts))).over(later)
    near = F.unix_micros("_next") - m <= span
    return (
        seen.withColumn("_back", -m)
        .withColumn("_next", found)
        .where(F.col("_own") & F.col(asks))
        .withColumn(out, F.when(near, F.col("_next")))
        .drop("_bucket", "_own", "_back", "_next")
    )
