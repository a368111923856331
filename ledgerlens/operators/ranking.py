"""Exact ranks, positions and quantiles without a single-partition window.

A window ordered over a whole table (``percent_rank().over(Window.orderBy(x))``)
sends every row to one task.  Here values are first collapsed to distinct
``(group, value)`` keys with a weight, range-partitioned so that every task
holds a contiguous slice of the order, and ranked inside each slice.  The
weight of earlier slices is carried in from a per-slice summary whose size is
bounded by the number of slices and groups, never by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ordered_weights(
    df: DataFrame,
    value: str,
    group: list[str] | None = None,
    weight: str | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Distinct ``(group, value)`` keys with ``w`` and ``before``.

    ``w`` is the number of rows (or the sum of ``weight``) carrying the key and
    ``before`` the sum of ``w`` over keys of the same group with a strictly
    smaller ``value``.  So ``before + 1`` is the SQL ``rank`` of the value and a
    row at 1-based position ``k`` of the ascending order has the value whose
    ``before < k <= before + w``.  NULL values are dropped.
    """
    group = list(group or [])
    w = F.count(F.lit(1)) if weight is None else F.sum(weight)
    keys = df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(w.alias("w"))
    n = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = keys.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in group], F.col(value)).withColumn(
        "_slice", F.spark_partition_id()
    )
    # The slice ids come from sampled range bounds; materialising them once (a
    # reliable checkpoint in the shared checkpoint folder) guarantees both
    # branches below see the same assignment and cuts the lineage.
    ranged = ranged.checkpoint(eager=True)
    inside = ranged.withColumn(
        "_before_in",
        F.coalesce(
            F.sum("w").over(
                Window.partitionBy("_slice", *group)
                .orderBy(value)
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    )
    # Weight of each group inside each slice; at most (#groups + #slices) rows.
    per_slice = ranged.groupBy("_slice", *group).agg(F.sum("w").alias("_sw"))
    carry = per_slice.withColumn(
        "_carry",
        F.coalesce(
            F.sum("_sw").over(
                Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_sw")
    joined = inside.alias("i").join(
        carry.alias("c"),
        [F.col("i._slice") == F.col("c._slice")]
        + [F.col(f"i.{g}").eqNullSafe(F.col(f"c.{g}")) for g in group],
        "left",
    )
    return joined.select(
        *[F.col(f"i.{g}").alias(g) for g in group],
        F.col(f"i.{value}").alias(value),
        F.col("i.w").alias("w"),
        (F.col("i._before_in") + F.coalesce(F.col("c._carry"), F.lit(0))).cast("long").alias("before"),
    )


def group_sizes(keys: DataFrame, group: list[str]) -> DataFrame:
    """Total weight ``n`` per group of an :func:`ordered_weights` result."""
    return keys.groupBy(*group).agg(F.sum("w").cast("long").alias("n"))
