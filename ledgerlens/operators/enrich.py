"""Star-schema enrichment: attach lookups to facts and select by outcome and type.

Two join disciplines exist and each job states which it follows:

* *as stored*: every lookup row with a fact's key joins, so a key listed twice
  duplicates that fact (plain SQL join semantics);
* *distinct lookup rows*: exact repeated lookup rows are collapsed first, so a
  lookup listed twice identically counts once.

Lookup text is compared and grouped in :func:`~ledgerlens.functions.normalized`
form, which folds case and trailing spaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import normalized

SUCCESS = "success"
PAYMENT = "payment"


def scenario_attributes(scenario: DataFrame, distinct_rows: bool = False) -> DataFrame:
    """``scenario_id`` with normalised ``transaction_type`` and ``category``.

    With ``distinct_rows`` exact repeated lookup rows are collapsed before the
    text is normalised; rows that differ in any column all stay.
    """
    src = scenario.distinct() if distinct_rows else scenario
    return src.select(
        "scenario_id",
        normalized("transaction_type").alias("transaction_type"),
        normalized("category").alias("category"),
    )


def normalized_scenarios(scenario: DataFrame) -> DataFrame:
    """The scenario lookup with one spelling per type and category, one row per distinct row."""
    return scenario.select(
        "scenario_id",
        normalized("transaction_type").alias("transaction_type"),
        "sub_category",
        normalized("category").alias("category"),
    ).distinct()


def success_codes(status: DataFrame) -> DataFrame:
    """Status rows whose text means success, as stored (a code listed twice stays twice)."""
    return status.where(normalized("status_description") == SUCCESS).select("status_id")


def status_verdicts(status: DataFrame) -> DataFrame:
    """One row per status code: ``is_success`` when any of its lookup rows means success."""
    return status.groupBy("status_id").agg(
        F.max((normalized("status_description") == SUCCESS).cast("int")).alias("_s")
    ).select("status_id", (F.col("_s") == 1).alias("is_success"))


def with_success_flag(facts: DataFrame, status: DataFrame) -> DataFrame:
    """Add boolean ``is_success``; unknown status codes are not successful.

    Every fact row is kept exactly once, whatever the lookup holds.
    """
    return facts.join(status_verdicts(status), "status_id", "left").withColumn(
        "is_success", F.coalesce(F.col("is_success"), F.lit(False))
    )


def successful(facts: DataFrame, status: DataFrame) -> DataFrame:
    """Facts whose status text means success, joined as stored.

    Equivalent to a left join on ``status_id`` followed by a filter on the
    text, which is an inner join with the successful lookup rows.
    """
    return facts.join(success_codes(status), "status_id", "inner")


def with_scenario(facts: DataFrame, scenario: DataFrame, distinct_rows: bool = False) -> DataFrame:
    """Left join of the normalised type and category; unmatched facts get NULLs."""
    return facts.join(scenario_attributes(scenario, distinct_rows), "scenario_id", "left")


def successful_typed(
    facts: DataFrame, scenario: DataFrame, status: DataFrame, distinct_lookup_rows: bool = False
) -> DataFrame:
    """Successful facts with normalised ``transaction_type`` and ``category``."""
    return with_scenario(successful(facts, status), scenario, distinct_lookup_rows)


def successful_payments(
    facts: DataFrame, scenario: DataFrame, status: DataFrame, distinct_lookup_rows: bool = False
) -> DataFrame:
    """Successful facts whose scenario's type is payment in any spelling."""
    attrs = scenario_attributes(scenario, distinct_lookup_rows).where(
        F.col("transaction_type") == PAYMENT
    )
    return successful(facts, status).join(attrs, "scenario_id", "inner")
