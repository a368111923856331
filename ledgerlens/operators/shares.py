"""Group counts with their share of a total or of a parent group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_grand_total(groups: DataFrame, count_col: str, total_name: str) -> DataFrame:
    """Put the sum of ``count_col`` over all groups on every group.

    The total is an uncorrelated scalar subquery over the aggregated groups, so
    no row moves to a single partition and no join with a one-row frame is made.
    """
    total = groups.select(F.coalesce(F.sum(count_col), F.lit(0)).cast("long")).scalar()
    return groups.withColumn(total_name, total)


def with_parent_total(groups: DataFrame, parent: list[str], count_col: str, total_name: str) -> DataFrame:
    """Put the parent group's total of ``count_col`` on each child group.

    The window runs over already aggregated rows, one partition per parent.
    """
    return groups.withColumn(total_name, F.sum(count_col).over(Window.partitionBy(*parent)))
