"""The six yearly reports on successful transactions and paying customers.

* ``transaction_type_share``: top transaction types and their share of all
  successful transactions;
* ``category_share_by_type``: each category's share of its type;
* ``top_paying_customers``: the customers with the most payments;
* ``customer_metric_summary``: minimum, maximum and mean of the payment metrics;
* ``scenario_count_distribution`` and ``spend_band_distribution``: how paying
  customers spread over scenario variety and total spend.

They join lookups as stored (a key listed twice duplicates facts), compare
lookup text without regard to case or trailing spaces, and count ids, never
rows, so NULL ids do not count.  Each report scans the fact table once,
broadcasts the proven-small lookups and keeps all work in JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.stats import safe_ratio, six_place_mean, truncated_mean
from ledgerlens.functions.text import percent_label, spend_band, spend_band_order
from ledgerlens.operators.enrich import (
    status_verdicts,
    successful_payments,
    successful_typed,
    with_scenario,
)
from ledgerlens.operators.profile import customer_profile, frequency
from ledgerlens.operators.shares import with_grand_total, with_parent_total
from ledgerlens.sources.tables import Tables

# --- table-level builders -------------------------------------------------


def type_counts(facts: DataFrame, scenario: DataFrame, status: DataFrame) -> DataFrame:
    """Every type's count of successful transactions with the grand total and share."""
    typed = successful_typed(facts, scenario, status)
    groups = typed.groupBy("transaction_type").agg(F.count("transaction_id").alias("num_trans"))
    return with_grand_total(groups, "num_trans", "total_trans").withColumn(
        "pct", percent_label("num_trans", "total_trans")
    )


def type_share(facts: DataFrame, scenario: DataFrame, status: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` types by successful count; the total is taken before the cut."""
    return (
        type_counts(facts, scenario, status)
        .orderBy(F.col("num_trans").desc(), F.col("transaction_type").asc_nulls_first())
        .limit(top)
        .select("transaction_type", "num_trans", "total_trans", "pct")
    )


def category_share(facts: DataFrame, scenario: DataFrame, status: DataFrame) -> DataFrame:
    """Each (type, category) count and its share of the type; NULL types are left out."""
    typed = successful_typed(facts, scenario, status).where(F.col("transaction_type").isNotNull())
    pairs = typed.groupBy("transaction_type", "category").agg(
        F.count("transaction_id").alias("number_trans_category")
    )
    shared = with_parent_total(pairs, ["transaction_type"], "number_trans_category", "number_trans_type")
    return shared.select(
        "transaction_type",
        "category",
        "number_trans_category",
        "number_trans_type",
        percent_label("number_trans_category", "number_trans_type").alias("pct"),
    ).orderBy(
        safe_ratio("number_trans_category", "number_trans_type").desc_nulls_last(),
        F.col("transaction_type").asc_nulls_first(),
        F.col("category").asc_nulls_first(),
    )


def payment_profile(facts: DataFrame, scenario: DataFrame, status: DataFrame) -> DataFrame:
    """Four payment metrics for every paying customer (NULL customers are one profile)."""
    return customer_profile(successful_payments(facts, scenario, status))


def top_payers(facts: DataFrame, scenario: DataFrame, top: int = 10, status_id: int = 1) -> DataFrame:
    """Customers with the most payments of one status code; the status lookup is not read."""
    payments = with_scenario(facts.where(F.col("status_id") == status_id), scenario).where(
        F.col("transaction_type") == "payment"
    )
    return (
        customer_profile(payments)
        .orderBy(F.col("number_trans").desc(), F.col("customer_id").asc_nulls_first())
        .limit(top)
    )


METRIC_LABELS = [
    ("The number of transaction", "number_trans"),
    ("The number of scenarios", "number_scenarios"),
    ("The number of categories", "number_categories"),
    ("The total charged amount", "total_amount"),
]


def metric_summary(profile: DataFrame) -> DataFrame:
    """Minimum, maximum and mean of each metric across profiles, one row per metric.

    One global aggregate computes all sixteen statistics (partial aggregates
    per task, one tiny final merge); ``stack`` turns its single row into four.
    Count means are truncated to integers, the amount mean to six decimals.
    """
    stats = []
    for i, (_, col) in enumerate(METRIC_LABELS):
        mean = six_place_mean(col) if col == "total_amount" else truncated_mean(col).cast("double")
        stats += [
            F.min(col).cast("long").alias(f"min{i}"),
            F.max(col).cast("long").alias(f"max{i}"),
            mean.alias(f"avg{i}"),
        ]
    wide = profile.agg(*stats)
    pieces = []
    for i, (label, _) in enumerate(METRIC_LABELS):
        pieces.append(
            F.struct(
                F.lit(label).alias("metric"),
                F.col(f"min{i}").alias("min_value"),
                F.col(f"max{i}").alias("max_value"),
                F.col(f"avg{i}").alias("avg_value"),
            )
        )
    return wide.select(F.explode(F.array(*pieces)).alias("m")).select("m.*")


def scenario_counts(profile: DataFrame) -> DataFrame:
    """Customers per number of distinct payment scenarios, ascending."""
    return frequency(profile, "number_scenarios", "number_scenario")


def spend_bands(profile: DataFrame) -> DataFrame:
    """Customers per one-million band of total spend, NULL band first, then lowest up."""
    banded = profile.withColumn("charged_amount_range", spend_band("total_amount"))
    return (
        banded.groupBy("charged_amount_range")
        .agg(F.count("customer_id").alias("number_customers"))
        .orderBy(spend_band_order("charged_amount_range").asc_nulls_first())
    )


# --- jobs over a data folder ------------------------------------------------


def transaction_type_share(spark: SparkSession, root: str, year: int = 2019, top: int = 5) -> DataFrame:
    """Top five transaction types of a year with their share of all successful transactions."""
    t = Tables(spark, root)
    return type_share(t.fact(year), t.scenario, t.status, top)


def type_counts_with_total(spark: SparkSession, root: str, year: int = 2019) -> DataFrame:
    """Every transaction type's successful count with grand total and share, no cut."""
    t = Tables(spark, root)
    return type_counts(t.fact(year), t.scenario, t.status).select(
        "transaction_type", "num_trans", "total_trans", "pct"
    )


def category_share_by_type(spark: SparkSession, root: str, year: int = 2019) -> DataFrame:
    """Each category's count of successful transactions and share of its type."""
    t = Tables(spark, root)
    return category_share(t.fact(year), t.scenario, t.status)


def top_paying_customers(spark: SparkSession, root: str, year: int = 2019, top: int = 10) -> DataFrame:
    """The customers with the most payments of status code 1, with their metrics."""
    t = Tables(spark, root)
    return top_payers(t.fact(year), t.scenario, top)


def customer_payment_profile(spark: SparkSession, root: str, year: int = 2019) -> DataFrame:
    """The four payment metrics for every paying customer of a year."""
    t = Tables(spark, root)
    return payment_profile(t.fact(year), t.scenario, t.status)


def customer_metric_summary(spark: SparkSession, root: str, year: int = 2019) -> DataFrame:
    """Minimum, maximum and mean of the payment metrics across paying customers."""
    return metric_summary(customer_payment_profile(spark, root, year))


def scenario_count_distribution(spark: SparkSession, root: str, year: int = 2019) -> DataFrame:
    """Paying customers per number of distinct payment scenarios used."""
    return scenario_counts(customer_payment_profile(spark, root, year))


def transaction_count_distribution(spark: SparkSession, root: str, year: int = 2019) -> DataFrame:
    """Paying customers per number of successful payments."""
    return frequency(customer_payment_profile(spark, root, year), "number_trans")


def category_count_distribution(spark: SparkSession, root: str, year: int = 2019) -> DataFrame:
    """Paying customers per number of distinct payment categories."""
    return frequency(customer_payment_profile(spark, root, year), "number_categories")


def spend_band_distribution(spark: SparkSession, root: str, year: int = 2019) -> DataFrame:
    """Paying customers per one-million band of total charged amount."""
    return spend_bands(customer_payment_profile(spark, root, year))


def customer_spend_band(spark: SparkSession, root: str, year: int = 2019) -> DataFrame:
    """Each paying customer's total charged amount and spend band label."""
    return customer_payment_profile(spark, root, year).select(
        "customer_id", "total_amount", spend_band("total_amount").alias("charged_amount_range")
    )


def enriched_transactions(spark: SparkSession, root: str, year: int = 2019) -> DataFrame:
    """Every fact row with its scenario's attributes and status text, spelled as stored."""
    t = Tables(spark, root)
    return (
        t.fact(year)
        .join(t.scenario, "scenario_id", "left")
        .join(t.status, "status_id", "left")
        .select(
            "transaction_id",
            "customer_id",
            "scenario_id",
            "payment_channel_id",
            "promotion_id",
            "platform_id",
            "status_id",
            "original_price",
            "discount_value",
            "charged_amount",
            "transaction_time",
            "transaction_type",
            "sub_category",
            "category",
            "status_description",
        )
    )


_SUCCESS_COLUMNS = [
    "transaction_id",
    "customer_id",
    "scenario_id",
    "status_id",
    "charged_amount",
    "transaction_time",
    "transaction_type",
    "category",
]


def successful_transactions(spark: SparkSession, root: str, year: int = 2019) -> DataFrame:
    """Fact rows whose status text means success, with normalised type and category."""
    t = Tables(spark, root)
    return successful_typed(t.fact(year), t.scenario, t.status).select(*_SUCCESS_COLUMNS)


def successful_payments_of_year(spark: SparkSession, root: str, year: int = 2019) -> DataFrame:
    """Successful transactions whose type is payment in any spelling."""
    t = Tables(spark, root)
    return successful_payments(t.fact(year), t.scenario, t.status).select(*_SUCCESS_COLUMNS)


def customers_by_type_and_category_variety(spark: SparkSession, root: str, year: int = 2019) -> DataFrame:
    """Customers counted by how many distinct types and categories they used successfully."""
    t = Tables(spark, root)
    typed = successful_typed(t.fact(year), t.scenario, t.status).where(F.col("customer_id").isNotNull())
    per_customer = typed.groupBy("customer_id").agg(
        F.countDistinct("transaction_type").alias("number_types"),
        F.countDistinct("category").alias("number_categories"),
    )
    return per_customer.groupBy("number_types", "number_categories").agg(
        F.count(F.lit(1)).alias("customers")
    )


def status_definition_mismatch(spark: SparkSession, root: str, year: int = 2019) -> DataFrame:
    """Status codes whose rows are successful by code 1 but not by text, or the reverse."""
    t = Tables(spark, root)
    per_code = t.fact(year).groupBy("status_id").agg(F.count(F.lit(1)).alias("rows"))
    verdict = status_verdicts(t.status)
    text = t.status.groupBy("status_id").agg(F.min("status_description").alias("status_description"))
    joined = per_code.join(verdict, "status_id", "left").join(text, "status_id", "left")
    out = joined.select(
        "status_id",
        "status_description",
        (F.col("status_id") == 1).alias("successful_by_code"),
        F.coalesce(F.col("is_success"), F.lit(False)).alias("successful_by_text"),
        "rows",
    )
    return out.where(F.col("successful_by_code") != F.col("successful_by_text"))


# --- reference SQL (DuckDB dialect) -------------------------------------------
# Independent statements of what the jobs above return, over views named after
# the tables.  Tests run them in DuckDB and compare with the Spark results.

_SUCCESS_ROWS_SQL = """
  SELECT f.*, lower(rtrim(s.transaction_type)) AS transaction_type, lower(rtrim(s.category)) AS category
  FROM fact_transaction_2019 f
  LEFT JOIN dim_scenario s ON f.scenario_id = s.scenario_id
  LEFT JOIN dim_status st ON f.status_id = st.status_id
  WHERE lower(rtrim(st.status_description)) = 'success'
"""

_PCT_SQL = "CASE WHEN {d} <> 0 THEN printf('%d.%02d%%', ((20000 * {n} + {d}) // (2 * {d})) // 100, ((20000 * {n} + {d}) // (2 * {d})) % 100) END"

TYPE_COUNTS_WITH_TOTAL_SQL = f"""
WITH ok AS ({_SUCCESS_ROWS_SQL}),
g AS (SELECT transaction_type, count(transaction_id) AS num_trans FROM ok GROUP BY 1),
t AS (SELECT CAST(count(transaction_id) AS BIGINT) AS total_trans FROM ok)
SELECT transaction_type, num_trans, total_trans, {_PCT_SQL.format(n='num_trans', d='total_trans')} AS pct
FROM g, t
"""

TRANSACTION_TYPE_SHARE_SQL = f"""
SELECT * FROM ({TYPE_COUNTS_WITH_TOTAL_SQL}) ORDER BY num_trans DESC, transaction_type ASC NULLS FIRST LIMIT 5
"""

CATEGORY_SHARE_BY_TYPE_SQL = f"""
WITH ok AS ({_SUCCESS_ROWS_SQL}),
c AS (SELECT transaction_type, category, count(transaction_id) AS number_trans_category
      FROM ok WHERE transaction_type IS NOT NULL GROUP BY 1, 2),
p AS (SELECT transaction_type, count(transaction_id) AS number_trans_type
      FROM ok WHERE transaction_type IS NOT NULL GROUP BY 1)
SELECT c.transaction_type, c.category, c.number_trans_category, p.number_trans_type,
       {_PCT_SQL.format(n='c.number_trans_category', d='p.number_trans_type')} AS pct
FROM c JOIN p ON c.transaction_type = p.transaction_type
ORDER BY c.number_trans_category * 1.0 / p.number_trans_type DESC, 1 ASC NULLS FIRST, 2 ASC NULLS FIRST
"""

TOP_PAYING_CUSTOMERS_SQL = """
SELECT customer_id, count(transaction_id) AS number_trans, count(DISTINCT f.scenario_id) AS number_scenarios,
       count(DISTINCT lower(rtrim(s.category))) AS number_categories,
       CAST(sum(charged_amount) AS BIGINT) AS total_amount
FROM fact_transaction_2019 f JOIN dim_scenario s ON f.scenario_id = s.scenario_id
WHERE f.status_id = 1 AND lower(rtrim(s.transaction_type)) = 'payment'
GROUP BY customer_id
ORDER BY number_trans DESC, customer_id ASC NULLS FIRST
LIMIT 10
"""

CUSTOMER_PAYMENT_PROFILE_SQL = f"""
SELECT customer_id, count(transaction_id) AS number_trans, count(DISTINCT scenario_id) AS number_scenarios,
       count(DISTINCT category) AS number_categories, CAST(sum(charged_amount) AS BIGINT) AS total_amount
FROM ({_SUCCESS_ROWS_SQL}) WHERE transaction_type = 'payment'
GROUP BY customer_id
"""

CUSTOMER_METRIC_SUMMARY_SQL = f"""
WITH p AS ({CUSTOMER_PAYMENT_PROFILE_SQL})
SELECT 'The number of transaction' AS metric, min(number_trans) AS min_value, max(number_trans) AS max_value,
       CAST(trunc(sum(number_trans)::DECIMAL(38,0) / count(number_trans)) AS DOUBLE) AS avg_value FROM p
UNION ALL
SELECT 'The number of scenarios', min(number_scenarios), max(number_scenarios),
       CAST(trunc(sum(number_scenarios)::DECIMAL(38,0) / count(number_scenarios)) AS DOUBLE) FROM p
UNION ALL
SELECT 'The number of categories', min(number_categories), max(number_categories),
       CAST(trunc(sum(number_categories)::DECIMAL(38,0) / count(number_categories)) AS DOUBLE) FROM p
UNION ALL
SELECT 'The total charged amount', min(total_amount), max(total_amount),
       CAST(CAST((sum(total_amount)::HUGEINT * 1000000) // count(total_amount) AS DECIMAL(38,0)) / 1000000 AS DOUBLE) FROM p
"""

SCENARIO_COUNT_DISTRIBUTION_SQL = f"""
SELECT number_scenarios AS number_scenario, count(customer_id) AS number_customers
FROM ({CUSTOMER_PAYMENT_PROFILE_SQL}) GROUP BY 1 ORDER BY 1
"""

TRANSACTION_COUNT_DISTRIBUTION_SQL = f"""
SELECT number_trans, count(customer_id) AS number_customers
FROM ({CUSTOMER_PAYMENT_PROFILE_SQL}) GROUP BY 1 ORDER BY 1
"""

CATEGORY_COUNT_DISTRIBUTION_SQL = f"""
SELECT number_categories, count(customer_id) AS number_customers
FROM ({CUSTOMER_PAYMENT_PROFILE_SQL}) GROUP BY 1 ORDER BY 1
"""

_BAND_SQL = """CASE WHEN {t} IS NULL THEN NULL WHEN {t} < 1000000 THEN '0-01M'
  WHEN {t} >= 10000000 THEN 'more > 10M'
  ELSE printf('%02dM-%02dM', CAST(floor({t} / 1000000) AS INTEGER), CAST(floor({t} / 1000000) AS INTEGER) + 1) END"""

CUSTOMER_SPEND_BAND_SQL = f"""
SELECT customer_id, total_amount, {_BAND_SQL.format(t='total_amount')} AS charged_amount_range
FROM ({CUSTOMER_PAYMENT_PROFILE_SQL})
"""

SPEND_BAND_DISTRIBUTION_SQL = f"""
SELECT charged_amount_range, count(customer_id) AS number_customers
FROM ({CUSTOMER_SPEND_BAND_SQL}) GROUP BY 1 ORDER BY 1 ASC NULLS FIRST
"""

ENRICHED_TRANSACTIONS_SQL = """
SELECT f.*, s.transaction_type, s.sub_category, s.category, st.status_description
FROM fact_transaction_2019 f
LEFT JOIN dim_scenario s ON f.scenario_id = s.scenario_id
LEFT JOIN dim_status st ON f.status_id = st.status_id
"""

SUCCESSFUL_TRANSACTIONS_SQL = f"""
SELECT transaction_id, customer_id, scenario_id, status_id, charged_amount, transaction_time, transaction_type, category
FROM ({_SUCCESS_ROWS_SQL})
"""

SUCCESSFUL_PAYMENTS_OF_YEAR_SQL = f"""
SELECT * FROM ({SUCCESSFUL_TRANSACTIONS_SQL}) WHERE transaction_type = 'payment'
"""

CUSTOMERS_BY_TYPE_AND_CATEGORY_VARIETY_SQL = f"""
SELECT number_types, number_categories, count(*) AS customers FROM (
  SELECT customer_id, count(DISTINCT transaction_type) AS number_types, count(DISTINCT category) AS number_categories
  FROM ({_SUCCESS_ROWS_SQL}) WHERE customer_id IS NOT NULL GROUP BY customer_id)
GROUP BY 1, 2
"""

STATUS_DEFINITION_MISMATCH_SQL = """
WITH codes AS (SELECT status_id, count(*) AS rows FROM fact_transaction_2019 GROUP BY 1),
v AS (SELECT status_id, bool_or(lower(rtrim(status_description)) = 'success') AS by_text,
             min(status_description) AS status_description FROM dim_status GROUP BY 1)
SELECT c.status_id, v.status_description, c.status_id = 1 AS successful_by_code,
       coalesce(v.by_text, false) AS successful_by_text, c.rows
FROM codes c LEFT JOIN v ON c.status_id = v.status_id
WHERE (c.status_id = 1) <> coalesce(v.by_text, false)
"""
