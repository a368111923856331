"""Breakdowns by lookup attributes: channels, platforms, statuses, promotions, scenarios.

Includes the grouping-set reports (a type/category rollup and a
status/channel/platform cube), amount distributions per scenario, and the
approximate jobs that trade exactness for mergeable sketches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.stats import safe_ratio
from ledgerlens.functions.time import utc_date
from ledgerlens.operators.enrich import (
    successful,
    successful_payments,
    successful_typed,
    with_scenario,
    with_success_flag,
)
from ledgerlens.operators.ranking import group_sizes, ordered_weights
from ledgerlens.sources.tables import YEARS, Tables, bounded_broadcast


def failure_reason_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Unsuccessful attempts by status reason and transaction type, with each one's share."""
    t = Tables(spark, root)
    rows = with_scenario(with_success_flag(t.facts(), t.status), t.scenario, distinct_rows=True)
    failed = rows.where(~F.col("is_success")).join(t.status.distinct(), "status_id", "left")
    per = failed.groupBy("status_id", "status_description", "transaction_type").agg(
        F.count(F.lit(1)).alias("failures")
    )
    total = per.select(F.sum("failures")).scalar()
    return per.select(
        "status_id", "status_description", "transaction_type", "failures", safe_ratio("failures", total).alias("share")
    )


def _yearly_share(df: DataFrame, label: str, extra=()) -> DataFrame:
    per = df.groupBy(F.col("source_year").cast("int").alias("year"), label).agg(
        F.count("transaction_id").alias("num_trans"), *extra
    )
    return per.withColumn("_year_total", F.sum("num_trans").over(Window.partitionBy("year")))


def payment_channel_share(spark: SparkSession, root: str) -> DataFrame:
    """Successful transactions and amount per payment method per year, with the year's share."""
    t = Tables(spark, root)
    ok = successful(t.facts(), t.status).join(t.channel, "payment_channel_id", "left")
    per = _yearly_share(ok, "payment_method", [F.sum("charged_amount").alias("amount")])
    return per.select("year", "payment_method", "num_trans", "amount", safe_ratio("num_trans", "_year_total").alias("share"))


def platform_share(spark: SparkSession, root: str) -> DataFrame:
    """Successful transactions and distinct customers per platform per year, with the year's share."""
    t = Tables(spark, root)
    ok = successful(t.facts(), t.status).join(t.platform, "platform_id", "left")
    per = _yearly_share(ok, "payment_platform", [F.countDistinct("customer_id").alias("customers")])
    return per.select(
        "year", "payment_platform", "num_trans", "customers", safe_ratio("num_trans", "_year_total").alias("share")
    )


# Matrix columns and the platform name each counts (compared as stored).
MATRIX_PLATFORMS = [
    ("android", "android"),
    ("ios", "ios"),
    ("web", "web"),
    ("mini_app", "mini app"),
    ("smart_pos", "smart POS"),
]


def channel_platform_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Successful transaction counts: payment methods as rows, platforms as columns."""
    t = Tables(spark, root)
    ok = (
        successful(t.facts(), t.status)
        .join(t.channel, "payment_channel_id", "left")
        .join(t.platform, "platform_id", "left")
    )
    return ok.groupBy("payment_method").agg(
        *[F.count(F.when(F.col("payment_platform") == v, 1)).alias(c) for c, v in MATRIX_PLATFORMS],
        F.count(F.when(F.col("payment_platform").isNull(), 1)).alias("unknown_platform"),
    )


def type_category_rollup(spark: SparkSession, root: str, year: int = 2019) -> DataFrame:
    """Successful counts and amounts by type and category with per-type subtotals and a grand total."""
    t = Tables(spark, root)
    typed = successful_typed(t.fact(year), t.scenario, t.status, distinct_lookup_rows=True)
    by_category = typed.groupBy("transaction_type", "category").agg(
        F.count("transaction_id").alias("num_trans"), F.sum("charged_amount").alias("amount")
    )
    added = (F.coalesce(F.sum("num_trans"), F.lit(0)).alias("num_trans"), F.sum("amount").alias("amount"))
    no_category = F.lit(None).cast("string").alias("category")
    by_type = by_category.groupBy("transaction_type").agg(*added).select(
        F.lit(1).alias("level"), "transaction_type", no_category, "num_trans", "amount"
    )
    # A grouping without keys has a row even if nothing succeeded.
    total = by_category.agg(*added).select(
        F.lit(0).alias("level"), F.lit(None).cast("string").alias("transaction_type"), no_category, "num_trans", "amount"
    )
    return by_category.select(F.lit(2).alias("level"), *by_category.columns).union(by_type).union(total)


def status_channel_platform_cube(spark: SparkSession, root: str) -> DataFrame:
    """Row counts for every combination of status, channel and platform, with all subtotals."""
    t = Tables(spark, root)
    # Facts are counted once; only the counts are repeated for the subtotals.
    keys = ["status_id", "payment_channel_id", "platform_id"]
    counted = t.facts().groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    cubed = counted.cube(*keys).agg(
        F.sum("n").alias("rows"),
        F.grouping("status_id").alias("_gs"),
        F.grouping("payment_channel_id").alias("_gc"),
        F.grouping("platform_id").alias("_gp"),
    )
    flags = ("status_all", "channel_all", "platform_all")
    subtotals = cubed.select(*keys, *((F.col(g) == 1).alias(flag) for g, flag in zip(("_gs", "_gc", "_gp"), flags)), "rows")
    # The grand total stands even if there are no facts, for which a cube has no row.
    total = counted.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows")).select(
        *(F.lit(None).cast(subtotals.schema[k].dataType).alias(k) for k in keys), *(F.lit(True).alias(flag) for flag in flags), "rows"
    )
    return subtotals.where("not (status_all and channel_all and platform_all)").union(total)


def promotion_code():
    """The promotion code in upper case without surrounding white space of any kind; NULL if nothing is left."""
    return F.nullif(F.upper(F.regexp_replace("promotion_id", r"^\s+|\s+$", "")), F.lit(""))


def _promoted():
    return promotion_code().isNotNull()


def promotion_usage_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Per payment category and year, payments that used a promotion and the discount granted."""
    t = Tables(spark, root)
    pay = successful_payments(t.facts(), t.scenario, t.status, distinct_lookup_rows=True)
    per = pay.groupBy(F.col("source_year").cast("int").alias("year"), "category").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count(F.when(_promoted(), 1)).alias("promoted"),
        F.coalesce(F.sum(F.when(_promoted(), F.col("discount_value"))), F.lit(0)).alias("discount"),
    )
    return per.select(
        "year", "category", "payments", "promoted", safe_ratio("promoted", "payments").alias("promoted_share"),
        F.col("discount").cast("long"),
    )


def promotion_campaign_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per promotion code: successful uses, customers reached, discount and amount charged."""
    t = Tables(spark, root)
    ok = successful(t.facts(), t.status)
    coded = ok.withColumn("promotion_code", promotion_code()).where("promotion_code is not null")
    return coded.groupBy("promotion_code").agg(
        F.count(F.lit(1)).alias("uses"),
        F.countDistinct("customer_id").alias("customers"),
        F.sum("discount_value").alias("discount"),
        F.sum("charged_amount").alias("charged"),
        F.min("transaction_time").alias("first_use"),
        F.max("transaction_time").alias("last_use"),
    )


def type_share_year_over_year(spark: SparkSession, root: str) -> DataFrame:
    """Each type's successful count and share in 2019 and 2020, and the growth between years."""
    t = Tables(spark, root)
    typed = successful_typed(t.facts(), t.scenario, t.status, distinct_lookup_rows=True)
    per = typed.groupBy("transaction_type").agg(
        *[F.count(F.when(F.col("source_year") == y, F.col("transaction_id"))).alias(f"num_{y}") for y in YEARS]
    )
    totals = {y: per.select(F.sum(f"num_{y}")).scalar() for y in YEARS}
    return per.select(
        "transaction_type",
        "num_2019",
        safe_ratio("num_2019", totals[2019]).alias("share_2019"),
        "num_2020",
        safe_ratio("num_2020", totals[2020]).alias("share_2020"),
        safe_ratio(F.col("num_2020") - F.col("num_2019"), "num_2019").alias("growth"),
    )


def _scenario_amounts(t: Tables) -> DataFrame:
    return successful(t.facts(), t.status).where(
        F.col("scenario_id").isNotNull() & F.col("charged_amount").isNotNull()
    )


def _at_middle(weights: DataFrame, group: list[str], value: str, out: str) -> DataFrame:
    """Per group of an ``ordered_weights`` result, the value at 1-based position ceil(n / 2)."""
    k = F.ceil(F.col("n") / 2)
    return (
        weights.join(group_sizes(weights, group), group)
        .where((F.col("before") < k) & (k <= F.col("before") + F.col("w")))
        .select(*group, F.col(value).alias(out), "n")
    )


def lower_medians(df: DataFrame, group: list[str], value: str, out: str) -> DataFrame:
    """Per group, the value at 1-based position ceil(n / 2) of the sorted values."""
    return _at_middle(ordered_weights(df, value, group), group, value, out)


def median_amount_by_scenario(spark: SparkSession, root: str) -> DataFrame:
    """Per scenario: count, lower median, minimum and maximum successful charged amount."""
    t = Tables(spark, root)
    rows = _scenario_amounts(t)
    med = lower_medians(rows, ["scenario_id"], "charged_amount", "median_amount")
    ext = rows.groupBy("scenario_id").agg(F.min("charged_amount").alias("min_amount"), F.max("charged_amount").alias("max_amount"))
    return med.join(ext, "scenario_id").select(
        "scenario_id", F.col("n").alias("transactions"), "median_amount", "min_amount", "max_amount"
    )


def amount_outliers_by_scenario(spark: SparkSession, root: str, threshold: float = 10.0) -> DataFrame:
    """Successful transactions far from their scenario's median by median absolute deviation."""
    t = Tables(spark, root)
    rows = _scenario_amounts(t)
    # Both medians come from the distinct amounts of each scenario; the facts themselves stay in place.
    amounts = ordered_weights(rows, "charged_amount", ["scenario_id"])
    med = _at_middle(amounts, ["scenario_id"], "charged_amount", "med").drop("n")
    dev = amounts.join(med, "scenario_id").withColumn("_dev", F.abs(F.col("charged_amount") - F.col("med")))
    mad = _at_middle(ordered_weights(dev, "_dev", ["scenario_id"], weight="w"), ["scenario_id"], "_dev", "mad").drop("n")
    usual = med.join(mad, "scenario_id").where(F.col("mad") > 0).checkpoint()
    scored = rows.join(bounded_broadcast(usual), "scenario_id").withColumn(
        "score", F.abs(F.col("charged_amount") - F.col("med")).cast("double") / F.col("mad").cast("double")
    )
    return scored.where(F.col("score") > threshold).select(
        "transaction_id", "source_year", "scenario_id", "charged_amount",
        F.col("med").cast("long"), F.col("mad").cast("long"), "score",
    )


def approx_daily_distinct_customers(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per UTC day from HyperLogLog++ sketches."""
    t = Tables(spark, root)
    ok = successful(t.facts(), t.status)
    return ok.groupBy(utc_date("transaction_time").alias("event_date")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("estimated_customers")
    )


def approx_heavy_hitter_customers(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Customers holding at least ``share`` of all successful transactions.

    Counting per customer with map-side partial aggregation is cheap (the
    shuffle carries one row per customer and task) and exact, which meets the
    approximation bounds with no error at all.
    """
    t = Tables(spark, root)
    ok = successful(t.facts(), t.status)
    counts = ok.groupBy("customer_id").agg(F.count(F.lit(1)).alias("estimated_count"))
    n = counts.select(F.sum("estimated_count")).scalar()
    return counts.where(F.col("customer_id").isNotNull() & (F.col("estimated_count") >= F.lit(share) * n))


def stratified_sample_by_type(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A Bernoulli sample of successful transactions, the same fraction from every type.

    Each row is kept independently with probability ``fraction``, so every
    stratum (NULL type included) is sampled at that rate without listing the
    strata first.  A hash of the seed and the row's place in its file decides, so the
    same seed over the same files gives the same sample, however Spark splits them.
    """
    t = Tables(spark, root)
    draw = F.xxhash64(F.lit(seed), "source_year", "_metadata.file_name", "_metadata.row_index")
    drawn = [
        t.fact(y).withColumn("source_year", F.lit(y)).where(F.pmod(draw, F.lit(1_000_000)) < round(fraction * 1_000_000))
        for y in YEARS
    ]
    return successful_typed(reduce(DataFrame.unionByName, drawn), t.scenario, t.status, distinct_lookup_rows=True).select(
        "transaction_id", "customer_id", "scenario_id", "status_id", "charged_amount", "transaction_time", "transaction_type"
    )


# --- reference SQL (DuckDB dialect) -------------------------------------------

_OK_BOTH_SQL = """
  SELECT f.* FROM (
    SELECT *, 2019 AS source_year FROM fact_transaction_2019
    UNION ALL SELECT *, 2020 AS source_year FROM fact_transaction_2020) f
  JOIN dim_status st ON f.status_id = st.status_id AND lower(rtrim(st.status_description)) = 'success'
"""

PAYMENT_CHANNEL_SHARE_SQL = f"""
WITH g AS (SELECT CAST(source_year AS INTEGER) AS year, c.payment_method, count(transaction_id) AS num_trans,
                  CAST(sum(charged_amount) AS BIGINT) AS amount
           FROM ({_OK_BOTH_SQL}) f LEFT JOIN dim_payment_channel c ON f.payment_channel_id = c.payment_channel_id
           GROUP BY 1, 2)
SELECT year, payment_method, num_trans, amount,
       CASE WHEN sum(num_trans) OVER (PARTITION BY year) <> 0 THEN num_trans / sum(num_trans) OVER (PARTITION BY year) END AS share
FROM g
"""

PLATFORM_SHARE_SQL = f"""
WITH g AS (SELECT CAST(source_year AS INTEGER) AS year, p.payment_platform, count(transaction_id) AS num_trans,
                  count(DISTINCT customer_id) AS customers
           FROM ({_OK_BOTH_SQL}) f LEFT JOIN dim_platform p ON f.platform_id = p.platform_id
           GROUP BY 1, 2)
SELECT year, payment_platform, num_trans, customers,
       CASE WHEN sum(num_trans) OVER (PARTITION BY year) <> 0 THEN num_trans / sum(num_trans) OVER (PARTITION BY year) END AS share
FROM g
"""

CHANNEL_PLATFORM_MATRIX_SQL = f"""
SELECT c.payment_method,
  count(*) FILTER (WHERE p.payment_platform = 'android') AS android,
  count(*) FILTER (WHERE p.payment_platform = 'ios') AS ios,
  count(*) FILTER (WHERE p.payment_platform = 'web') AS web,
  count(*) FILTER (WHERE p.payment_platform = 'mini app') AS mini_app,
  count(*) FILTER (WHERE p.payment_platform = 'smart POS') AS smart_pos,
  count(*) FILTER (WHERE p.payment_platform IS NULL) AS unknown_platform
FROM ({_OK_BOTH_SQL}) f
LEFT JOIN dim_payment_channel c ON f.payment_channel_id = c.payment_channel_id
LEFT JOIN dim_platform p ON f.platform_id = p.platform_id
GROUP BY 1
"""

STATUS_CHANNEL_PLATFORM_CUBE_SQL = """
SELECT status_id, payment_channel_id, platform_id,
       grouping(status_id) = 1 AS status_all, grouping(payment_channel_id) = 1 AS channel_all,
       grouping(platform_id) = 1 AS platform_all, count(*) AS rows
FROM (SELECT * FROM fact_transaction_2019 UNION ALL SELECT * FROM fact_transaction_2020)
GROUP BY CUBE (status_id, payment_channel_id, platform_id)
"""

PROMOTION_CAMPAIGN_PERFORMANCE_SQL = f"""
SELECT upper(trim(promotion_id)) AS promotion_code, count(*) AS uses, count(DISTINCT customer_id) AS customers,
       CAST(sum(discount_value) AS BIGINT) AS discount, CAST(sum(charged_amount) AS BIGINT) AS charged,
       min(transaction_time) AS first_use, max(transaction_time) AS last_use
FROM ({_OK_BOTH_SQL}) WHERE promotion_id IS NOT NULL AND trim(promotion_id) <> ''
GROUP BY 1
"""

MEDIAN_AMOUNT_BY_SCENARIO_SQL = f"""
WITH r AS (SELECT scenario_id, charged_amount,
                  row_number() OVER (PARTITION BY scenario_id ORDER BY charged_amount) AS pos,
                  count(*) OVER (PARTITION BY scenario_id) AS n
           FROM ({_OK_BOTH_SQL}) WHERE scenario_id IS NOT NULL AND charged_amount IS NOT NULL)
SELECT scenario_id, n AS transactions, max(charged_amount) FILTER (WHERE pos = CAST(ceil(n / 2) AS BIGINT)) AS median_amount,
       min(charged_amount) AS min_amount, max(charged_amount) AS max_amount
FROM r GROUP BY scenario_id, n
"""

APPROX_HEAVY_HITTER_CUSTOMERS_SQL = f"""
WITH c AS (SELECT customer_id, count(*) AS estimated_count FROM ({_OK_BOTH_SQL}) GROUP BY 1)
SELECT customer_id, estimated_count FROM c
WHERE customer_id IS NOT NULL AND estimated_count >= 0.01 * (SELECT sum(estimated_count) FROM c)
"""

_TYPED_FLAGGED_BOTH_SQL = """
  SELECT f.*, coalesce(v.ok, false) AS is_success, s.transaction_type, s.category FROM (
    SELECT *, 2019 AS source_year FROM fact_transaction_2019
    UNION ALL SELECT *, 2020 AS source_year FROM fact_transaction_2020) f
  LEFT JOIN (SELECT status_id, bool_or(lower(rtrim(status_description)) = 'success') AS ok FROM dim_status GROUP BY 1) v
    ON f.status_id = v.status_id
  LEFT JOIN (SELECT DISTINCT scenario_id, lower(rtrim(transaction_type)) AS transaction_type, sub_category,
                    lower(rtrim(category)) AS category FROM dim_scenario) s ON f.scenario_id = s.scenario_id
"""

FAILURE_REASON_BREAKDOWN_SQL = f"""
WITH g AS (SELECT f.status_id, st.status_description, f.transaction_type, count(*) AS failures
           FROM ({_TYPED_FLAGGED_BOTH_SQL}) f LEFT JOIN dim_status st ON f.status_id = st.status_id
           WHERE NOT f.is_success GROUP BY 1, 2, 3)
SELECT status_id, status_description, transaction_type, failures, failures / sum(failures) OVER () AS share FROM g
"""

PROMOTION_USAGE_BY_CATEGORY_SQL = f"""
SELECT CAST(source_year AS INTEGER) AS year, category, count(*) AS payments,
       count(*) FILTER (WHERE promotion_id IS NOT NULL AND trim(promotion_id) <> '') AS promoted,
       count(*) FILTER (WHERE promotion_id IS NOT NULL AND trim(promotion_id) <> '') / count(*) AS promoted_share,
       CAST(coalesce(sum(discount_value) FILTER (WHERE promotion_id IS NOT NULL AND trim(promotion_id) <> ''), 0) AS BIGINT) AS discount
FROM ({_TYPED_FLAGGED_BOTH_SQL}) WHERE is_success AND transaction_type = 'payment' GROUP BY 1, 2
"""

TYPE_CATEGORY_ROLLUP_SQL = f"""
SELECT CAST(2 - grouping(transaction_type) - grouping(category) AS INTEGER) AS level, transaction_type, category,
       count(transaction_id) AS num_trans, CAST(sum(charged_amount) AS BIGINT) AS amount
FROM ({_TYPED_FLAGGED_BOTH_SQL}) WHERE is_success AND source_year = 2019
GROUP BY ROLLUP (transaction_type, category)
"""

TYPE_SHARE_YEAR_OVER_YEAR_SQL = f"""
WITH g AS (SELECT transaction_type,
             count(transaction_id) FILTER (WHERE source_year = 2019) AS num_2019,
             count(transaction_id) FILTER (WHERE source_year = 2020) AS num_2020
           FROM ({_TYPED_FLAGGED_BOTH_SQL}) WHERE is_success GROUP BY 1),
t AS (SELECT sum(num_2019) AS t19, sum(num_2020) AS t20 FROM g)
SELECT transaction_type, num_2019, coalesce(CASE WHEN t19 <> 0 THEN num_2019 / t19 END, 0.0) AS share_2019,
       num_2020, coalesce(CASE WHEN t20 <> 0 THEN num_2020 / t20 END, 0.0) AS share_2020,
       CASE WHEN num_2019 <> 0 THEN (num_2020 - num_2019) / num_2019 END AS growth
FROM g, t
"""
