"""Per-customer payment metrics and distributions over them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def customer_profile(payments: DataFrame) -> DataFrame:
    """Four metrics per ``customer_id`` (NULL customers form one profile).

    ``number_trans`` counts non-NULL transaction ids, ``number_scenarios`` and
    ``number_categories`` count distinct non-NULL values, ``total_amount`` sums
    ``charged_amount`` (NULL when all amounts are NULL).  Spark computes the two
    distinct counts with an ``Expand`` and partial aggregation, so a customer
    with a huge number of rows still collapses map-side to a few distinct pairs.
    """
    return payments.groupBy("customer_id").agg(
        F.count("transaction_id").alias("number_trans"),
        F.countDistinct("scenario_id").alias("number_scenarios"),
        F.countDistinct("category").alias("number_categories"),
        F.sum("charged_amount").alias("total_amount"),
    )


def frequency(profile: DataFrame, metric: str, name: str | None = None) -> DataFrame:
    """Customers per observed metric value, ascending; NULL customers add 0."""
    out = name or metric
    return (
        profile.groupBy(F.col(metric).alias(out))
        .agg(F.count("customer_id").alias("number_customers"))
        .orderBy(F.col(out).asc_nulls_first())
    )
