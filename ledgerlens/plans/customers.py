"""Customer analytics over both years: activity, ranking, segments and sessions.

Jobs that rank customers against each other use
:func:`~ledgerlens.operators.ranking.ordered_weights`, and jobs that scan a
customer's rows in time order use :mod:`ledgerlens.operators.scan`, so a
customer holding a large share of all rows is never processed by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.stats import safe_ratio
from ledgerlens.functions.text import spend_band
from ledgerlens.functions.time import month_start, utc_date
from ledgerlens.operators.enrich import (
    successful,
    successful_payments,
    successful_typed,
    with_success_flag,
)
from ledgerlens.operators.ranking import ordered_weights
from ledgerlens.operators.scan import HOUR_MICROS, running_sum, sessions, time_bucket
from ledgerlens.plans.reports import payment_profile
from ledgerlens.sources.tables import Tables


def _payments_both_years(t: Tables) -> DataFrame:
    """Successful payments of both tables, exact repeated lookup rows counted once."""
    return successful_payments(t.facts(), t.scenario, t.status, distinct_lookup_rows=True)


def customer_two_year_profile(spark: SparkSession, root: str) -> DataFrame:
    """Each paying customer's successful payment count and total in 2019 and in 2020."""
    t = Tables(spark, root)
    pay = _payments_both_years(t).where(F.col("customer_id").isNotNull())

    def in_year(y: int, col: str):
        return F.when(F.col("source_year") == y, F.col(col))

    return pay.groupBy("customer_id").agg(
        F.count(in_year(2019, "transaction_id")).alias("trans_2019"),
        F.sum(in_year(2019, "charged_amount")).alias("amount_2019"),
        F.count(in_year(2020, "transaction_id")).alias("trans_2020"),
        F.sum(in_year(2020, "charged_amount")).alias("amount_2020"),
    )


def customer_retention_2019_2020(spark: SparkSession, root: str) -> DataFrame:
    """How many paying customers were retained, lost or newly gained from 2019 to 2020."""
    t = Tables(spark, root)
    pay = _payments_both_years(t).where(F.col("customer_id").isNotNull())
    years = pay.groupBy("customer_id").agg(
        F.max((F.col("source_year") == 2019).cast("int")).alias("y19"),
        F.max((F.col("source_year") == 2020).cast("int")).alias("y20"),
    )
    counts = years.agg(
        F.count(F.when((F.col("y19") == 1) & (F.col("y20") == 1), 1)).alias("retained"),
        F.count(F.when((F.col("y19") == 1) & (F.col("y20") == 0), 1)).alias("lost"),
        F.count(F.when((F.col("y19") == 0) & (F.col("y20") == 1), 1)).alias("new"),
        F.count(F.lit(1)).alias("all"),
    )
    segments = F.array(
        *[
            F.struct(F.lit(s).alias("segment"), F.col(s).alias("customers"))
            for s in ("retained", "lost", "new")
        ]
    )
    return counts.select(F.explode(segments).alias("s"), "all").select(
        "s.segment", "s.customers", safe_ratio("s.customers", "all").alias("share")
    )


def customer_first_last_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: first and last successful transaction, active days and tenure."""
    t = Tables(spark, root)
    ok = successful(t.facts(), t.status).where(F.col("customer_id").isNotNull())
    per = ok.groupBy("customer_id").agg(
        F.min("transaction_time").alias("first_time"),
        F.max("transaction_time").alias("last_time"),
        F.countDistinct(utc_date("transaction_time")).alias("active_days"),
        F.count(F.lit(1)).alias("transactions"),
    )
    return per.select(
        "customer_id",
        "first_time",
        "last_time",
        "active_days",
        F.datediff(utc_date("last_time"), utc_date("first_time")).alias("tenure_days"),
        "transactions",
    )


def customer_running_spend(spark: SparkSession, root: str) -> DataFrame:
    """For every successful payment, the customer's cumulative charged amount up to it.

    Rows are ordered by (time, id) with NULL ids first; rows equal in both share
    a total.  The scan runs per (customer, UTC hour) with earlier hours carried in.
    """
    t = Tables(spark, root)
    pay = (
        _payments_both_years(t)
        .where(F.col("customer_id").isNotNull())
        .select("customer_id", "transaction_id", "transaction_time", "charged_amount")
        .withColumn("_amount", F.coalesce(F.col("charged_amount"), F.lit(0)))
        .withColumn("_bucket", time_bucket("transaction_time", HOUR_MICROS))
    )
    out = running_sum(
        pay,
        ["customer_id"],
        "_bucket",
        [F.col("transaction_time").asc(), F.col("transaction_id").asc_nulls_first()],
        "_amount",
        "running_amount",
    )
    return out.select(
        "customer_id",
        "transaction_id",
        "transaction_time",
        "charged_amount",
        F.col("running_amount").cast("long"),
    )


def top_customers_per_category(spark: SparkSession, root: str, top: int = 3) -> DataFrame:
    """The biggest-spending customers of each payment category, ties kept.

    The ``rank() <= top`` filter lets Spark keep only each task's local leaders
    per category before the shuffle (a window group limit), so the exchange
    moves a handful of rows per category and task.
    """
    t = Tables(spark, root)
    pay = _payments_both_years(t).where(F.col("customer_id").isNotNull())
    totals = (
        pay.groupBy("category", "customer_id")
        .agg(F.sum("charged_amount").alias("total_amount"))
        .where(F.col("total_amount").isNotNull())
    )
    ranked = totals.withColumn(
        "rank", F.rank().over(Window.partitionBy("category").orderBy(F.col("total_amount").desc()))
    )
    return ranked.where(F.col("rank") <= top).select(
        "category", "customer_id", "total_amount", F.col("rank").cast("int")
    )


def favourite_scenario_per_customer(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's most used scenario among successful transactions (smallest id on ties)."""
    t = Tables(spark, root)
    ok = successful(t.facts(), t.status).where(
        F.col("customer_id").isNotNull() & F.col("scenario_id").isNotNull()
    )
    uses = ok.groupBy("customer_id", "scenario_id").agg(F.count(F.lit(1)).alias("uses"))
    best = uses.groupBy("customer_id").agg(
        F.max_by(F.struct("scenario_id", "uses"), F.struct(F.col("uses"), -F.col("scenario_id"))).alias("b"),
        F.sum("uses").alias("total"),
    )
    return best.select(
        "customer_id",
        "b.scenario_id",
        "b.uses",
        F.col("total").cast("long"),
        safe_ratio("b.uses", "total").alias("share"),
    )


def _score(per: DataFrame, measure: str, worse_is_larger: bool = False) -> Column:
    """1 + floor(5 * b / n) for n customers, b of them strictly worse.

    Scores rise with the measure, so the least value that earns each score, at
    most five in all, is enough to score every customer where it stands.
    """
    key = -F.col(measure) if worse_is_larger else F.col(measure)
    n = per.select(F.count(F.lit(1))).scalar()
    ranked = ordered_weights(per.select(key.alias("key")), "key").select("key", (F.floor(F.col("before") * 5 / n) + 1).cast("int").alias("score"))
    least = ranked.groupBy("score").agg(F.min("key").alias("key")).select(F.map_from_entries(F.collect_list(F.struct("score", "key")))).scalar()
    return F.greatest(F.lit(1), *[F.when(key >= F.try_element_at(least, F.lit(i)), i) for i in range(2, 6)])


def rfm_segments(spark: SparkSession, root: str, as_of: str = "2020-12-31") -> DataFrame:
    """Recency, frequency and monetary scores 1..5 for every paying customer.

    Scores rank each customer against all others exactly, through range
    partitioned ranking rather than one global window.
    """
    t = Tables(spark, root)
    pay = _payments_both_years(t).where(F.col("customer_id").isNotNull())
    per = pay.groupBy("customer_id").agg(
        F.max("transaction_time").alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum(F.coalesce(F.col("charged_amount"), F.lit(0))).alias("monetary"),
    ).select(
        "customer_id",
        F.datediff(F.lit(as_of).cast("date"), utc_date("_last")).alias("recency_days"),
        "frequency",
        F.col("monetary").cast("long"),
    )
    per = per.checkpoint()
    return per.select(
        "*",
        _score(per, "recency_days", worse_is_larger=True).alias("r_score"),
        _score(per, "frequency").alias("f_score"),
        _score(per, "monetary").alias("m_score"),
    )


def _paying_totals_2019(t: Tables, year: int = 2019) -> DataFrame:
    """Customer totals of the year's payment profile, NULL customers and NULL totals dropped."""
    return (
        payment_profile(t.fact(year), t.scenario, t.status)
        .where(F.col("customer_id").isNotNull() & F.col("total_amount").isNotNull())
        .select("customer_id", "total_amount")
    )


def customer_spend_percentile_rank(spark: SparkSession, root: str, year: int = 2019) -> DataFrame:
    """Each paying customer's rank and percentile rank by total payment amount."""
    t = Tables(spark, root)
    totals = _paying_totals_2019(t, year).checkpoint()  # one row per customer, read three times
    weights = ordered_weights(totals, "total_amount").select("total_amount", "before")
    n = totals.select(F.count(F.lit(1))).scalar()
    ranked = totals.join(weights, "total_amount", "left").withColumn("rank", F.col("before") + 1)
    return ranked.select(
        "customer_id",
        "total_amount",
        F.col("rank").cast("long"),
        F.when(n > 1, (F.col("rank") - 1).cast("double") / (n - 1)).otherwise(F.lit(0.0)).alias("percent_rank"),
    )


QUANTILES = [0.5, 0.9, 0.99]


def exact_quantiles(values: DataFrame, column: str, quantiles=QUANTILES) -> DataFrame:
    """Nearest-rank quantiles: the element at 1-based position ceil(q * n) of the sorted values."""
    weights = ordered_weights(values, column)
    n = values.where(F.col(column).isNotNull()).select(F.count(F.lit(1))).scalar()
    hit_flags = []
    for q in quantiles:
        pos = F.ceil(F.lit(float(q)) * n)
        hit = (F.col("before") < pos) & (pos <= F.col("before") + F.col("w"))
        hit_flags.append(F.when(hit, F.lit(float(q))))
    hits = (
        weights.select(F.col(column).alias("value"), F.explode(F.array(*hit_flags)).alias("quantile"))
        .where(F.col("quantile").isNotNull())
    )
    wanted = values.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(float(q)) for q in quantiles])).alias("quantile")
    )
    return wanted.join(hits, "quantile", "left").select("quantile", F.col("value").cast("long"))


def exact_customer_spend_quantiles(spark: SparkSession, root: str, year: int = 2019) -> DataFrame:
    """Exact median, 90th and 99th percentile of paying customers' total amounts."""
    return exact_quantiles(_paying_totals_2019(Tables(spark, root), year), "total_amount")


def approx_customer_spend_quantiles(spark: SparkSession, root: str, year: int = 2019) -> DataFrame:
    """Median, 90th and 99th percentile from mergeable quantile sketches (rank error 1e-4)."""
    totals = _paying_totals_2019(Tables(spark, root), year)
    sketch = totals.agg(
        F.percentile_approx("total_amount", F.array(*[F.lit(q) for q in QUANTILES]), 10_000).alias("v")
    )
    wanted = sketch.select("v", F.posexplode(F.array(*[F.lit(q) for q in QUANTILES])).alias("place", "quantile"))
    return wanted.select("quantile", F.get("v", F.col("place")).cast("long").alias("value"))


def spend_band_transition(spark: SparkSession, root: str) -> DataFrame:
    """How customers moved between one-million spend bands from 2019 to 2020."""
    t = Tables(spark, root)
    pay = _payments_both_years(t).where(F.col("customer_id").isNotNull())
    per = pay.groupBy("customer_id").agg(
        *[
            expr
            for y in (2019, 2020)
            for expr in (
                F.count(F.when(F.col("source_year") == y, 1)).alias(f"n{y}"),
                F.sum(F.when(F.col("source_year") == y, F.col("charged_amount"))).alias(f"t{y}"),
            )
        ]
    )

    def band(y: int):
        return F.when(F.col(f"n{y}") == 0, F.lit("absent")).otherwise(spend_band(f"t{y}"))

    return per.groupBy(band(2019).alias("band_2019"), band(2020).alias("band_2020")).agg(
        F.count(F.lit(1)).alias("customers")
    )


# Columns of the type pivot and the normalised type each counts.
PIVOT_TYPES = [("payment", "payment"), ("top_up", "top-up"), ("transfer", "transfer"), ("withdrawal", "withdrawal")]


def customer_type_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Per customer, successful transaction counts per type as columns."""
    t = Tables(spark, root)
    typed = successful_typed(t.facts(), t.scenario, t.status, distinct_lookup_rows=True).where(
        F.col("customer_id").isNotNull()
    )
    known = [v for _, v in PIVOT_TYPES]
    return typed.groupBy("customer_id").agg(
        *[F.count(F.when(F.col("transaction_type") == v, 1)).alias(c) for c, v in PIVOT_TYPES],
        F.count(
            F.when(F.col("transaction_type").isNull() | ~F.col("transaction_type").isin(*known), 1)
        ).alias("other"),
    )


def customer_sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Each customer's transactions grouped into sessions split by inactivity gaps."""
    t = Tables(spark, root)
    rows = with_success_flag(t.facts(), t.status).where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        "transaction_time",
        F.lit(1).alias("transactions"),
        F.when(F.col("is_success"), 1).otherwise(0).alias("successes"),
    )
    return sessions(rows, "customer_id", "transaction_time", gap_minutes * 60, ["transactions", "successes"])


def new_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose first successful transaction falls in each month, with the running total."""
    t = Tables(spark, root)
    ok = successful(t.facts(), t.status).where(F.col("customer_id").isNotNull())
    first = ok.groupBy("customer_id").agg(F.min("transaction_time").alias("_first"))
    per_month = first.groupBy(month_start("_first").alias("first_month")).agg(
        F.count(F.lit(1)).alias("new_customers")
    )
    # One row per month: the window runs over a few dozen aggregated rows.
    return per_month.withColumn(
        "cumulative_customers",
        F.sum("new_customers").over(Window.orderBy("first_month").rowsBetween(Window.unboundedPreceding, 0)),
    )


# --- reference SQL (DuckDB dialect) -------------------------------------------

_PAYMENTS_BOTH_SQL = """
  SELECT f.*, s.transaction_type, s.category FROM (
    SELECT *, 2019 AS source_year FROM fact_transaction_2019
    UNION ALL SELECT *, 2020 AS source_year FROM fact_transaction_2020) f
  JOIN dim_status st ON f.status_id = st.status_id AND lower(rtrim(st.status_description)) = 'success'
  JOIN (SELECT DISTINCT scenario_id, lower(rtrim(transaction_type)) AS transaction_type,
               lower(rtrim(category)) AS category, sub_category, rtrim(transaction_type) AS raw_type
        FROM dim_scenario) s
    ON f.scenario_id = s.scenario_id AND s.transaction_type = 'payment'
"""

_OK_BOTH_SQL = """
  SELECT f.* FROM (
    SELECT *, 2019 AS source_year FROM fact_transaction_2019
    UNION ALL SELECT *, 2020 AS source_year FROM fact_transaction_2020) f
  JOIN dim_status st ON f.status_id = st.status_id AND lower(rtrim(st.status_description)) = 'success'
"""

CUSTOMER_TWO_YEAR_PROFILE_SQL = f"""
SELECT customer_id,
       count(transaction_id) FILTER (WHERE source_year = 2019) AS trans_2019,
       CAST(sum(charged_amount) FILTER (WHERE source_year = 2019) AS BIGINT) AS amount_2019,
       count(transaction_id) FILTER (WHERE source_year = 2020) AS trans_2020,
       CAST(sum(charged_amount) FILTER (WHERE source_year = 2020) AS BIGINT) AS amount_2020
FROM ({_PAYMENTS_BOTH_SQL}) WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

CUSTOMER_RETENTION_2019_2020_SQL = f"""
WITH y AS (SELECT customer_id, bool_or(source_year = 2019) AS y19, bool_or(source_year = 2020) AS y20
           FROM ({_PAYMENTS_BOTH_SQL}) WHERE customer_id IS NOT NULL GROUP BY 1),
c AS (SELECT count(*) FILTER (WHERE y19 AND y20) AS retained, count(*) FILTER (WHERE y19 AND NOT y20) AS lost,
             count(*) FILTER (WHERE y20 AND NOT y19) AS new, count(*) AS total FROM y)
SELECT 'retained' AS segment, retained AS customers, CASE WHEN total > 0 THEN retained / total END AS share FROM c
UNION ALL SELECT 'lost', lost, CASE WHEN total > 0 THEN lost / total END FROM c
UNION ALL SELECT 'new', new, CASE WHEN total > 0 THEN new / total END FROM c
"""

FAVOURITE_SCENARIO_PER_CUSTOMER_SQL = f"""
WITH u AS (SELECT customer_id, scenario_id, count(*) AS uses FROM ({_OK_BOTH_SQL})
           WHERE customer_id IS NOT NULL AND scenario_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY uses DESC, scenario_id) AS rn,
             sum(uses) OVER (PARTITION BY customer_id) AS total FROM u)
SELECT customer_id, scenario_id, uses, CAST(total AS BIGINT) AS total, uses / total AS share FROM r WHERE rn = 1
"""

CUSTOMER_TYPE_PIVOT_SQL = """
WITH t AS (
  SELECT f.customer_id, s.transaction_type FROM (
    SELECT * FROM fact_transaction_2019 UNION ALL SELECT * FROM fact_transaction_2020) f
  JOIN dim_status st ON f.status_id = st.status_id AND lower(rtrim(st.status_description)) = 'success'
  LEFT JOIN (SELECT DISTINCT scenario_id, lower(rtrim(transaction_type)) AS transaction_type, sub_category, category
             FROM dim_scenario) s ON f.scenario_id = s.scenario_id
  WHERE f.customer_id IS NOT NULL)
SELECT customer_id,
  count(*) FILTER (WHERE transaction_type = 'payment') AS payment,
  count(*) FILTER (WHERE transaction_type = 'top-up') AS top_up,
  count(*) FILTER (WHERE transaction_type = 'transfer') AS transfer,
  count(*) FILTER (WHERE transaction_type = 'withdrawal') AS withdrawal,
  count(*) FILTER (WHERE transaction_type IS NULL OR transaction_type NOT IN ('payment', 'top-up', 'transfer', 'withdrawal')) AS other
FROM t GROUP BY 1
"""

TOP_CUSTOMERS_PER_CATEGORY_SQL = f"""
WITH t AS (SELECT category, customer_id, CAST(sum(charged_amount) AS BIGINT) AS total_amount
           FROM ({_PAYMENTS_BOTH_SQL}) WHERE customer_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY total_amount DESC) AS INTEGER) AS rank
      FROM t WHERE total_amount IS NOT NULL)
SELECT * FROM r WHERE rank <= 3
"""

CUSTOMER_SPEND_PERCENTILE_RANK_SQL = """
WITH p AS (
  SELECT customer_id, CAST(sum(charged_amount) AS BIGINT) AS total_amount
  FROM fact_transaction_2019 f
  JOIN dim_status st ON f.status_id = st.status_id AND lower(rtrim(st.status_description)) = 'success'
  JOIN dim_scenario s ON f.scenario_id = s.scenario_id AND lower(rtrim(s.transaction_type)) = 'payment'
  GROUP BY customer_id),
q AS (SELECT * FROM p WHERE customer_id IS NOT NULL AND total_amount IS NOT NULL)
SELECT customer_id, total_amount, rank() OVER (ORDER BY total_amount) AS rank,
       CASE WHEN count(*) OVER () > 1 THEN (rank() OVER (ORDER BY total_amount) - 1) / (count(*) OVER () - 1) ELSE 0.0 END
         AS percent_rank
FROM q
"""

EXACT_CUSTOMER_SPEND_QUANTILES_SQL = """
WITH p AS (
  SELECT customer_id, CAST(sum(charged_amount) AS BIGINT) AS total_amount
  FROM fact_transaction_2019 f
  JOIN dim_status st ON f.status_id = st.status_id AND lower(rtrim(st.status_description)) = 'success'
  JOIN dim_scenario s ON f.scenario_id = s.scenario_id AND lower(rtrim(s.transaction_type)) = 'payment'
  GROUP BY customer_id),
q AS (SELECT total_amount, row_number() OVER (ORDER BY total_amount) AS pos, count(*) OVER () AS n
      FROM p WHERE customer_id IS NOT NULL AND total_amount IS NOT NULL),
w AS (SELECT unnest([0.5, 0.9, 0.99]) AS quantile)
SELECT CAST(w.quantile AS DOUBLE) AS quantile, q.total_amount AS value
FROM w LEFT JOIN q ON q.pos = ceil(w.quantile * q.n)
"""

SPEND_BAND_TRANSITION_SQL = f"""
WITH c AS (SELECT customer_id,
             count(*) FILTER (WHERE source_year = 2019) AS n19, sum(charged_amount) FILTER (WHERE source_year = 2019) AS t19,
             count(*) FILTER (WHERE source_year = 2020) AS n20, sum(charged_amount) FILTER (WHERE source_year = 2020) AS t20
           FROM ({_PAYMENTS_BOTH_SQL}) WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT
  CASE WHEN n19 = 0 THEN 'absent' WHEN t19 IS NULL THEN NULL WHEN t19 < 1000000 THEN '0-01M' WHEN t19 >= 10000000 THEN 'more > 10M'
       ELSE printf('%02dM-%02dM', CAST(floor(t19 / 1000000) AS INTEGER), CAST(floor(t19 / 1000000) AS INTEGER) + 1) END AS band_2019,
  CASE WHEN n20 = 0 THEN 'absent' WHEN t20 IS NULL THEN NULL WHEN t20 < 1000000 THEN '0-01M' WHEN t20 >= 10000000 THEN 'more > 10M'
       ELSE printf('%02dM-%02dM', CAST(floor(t20 / 1000000) AS INTEGER), CAST(floor(t20 / 1000000) AS INTEGER) + 1) END AS band_2020,
  count(*) AS customers
FROM c GROUP BY 1, 2
"""

NEW_CUSTOMERS_BY_MONTH_SQL = f"""
WITH f AS (SELECT customer_id, CAST(date_trunc('month', min(transaction_time AT TIME ZONE 'UTC')) AS DATE) AS first_month
           FROM ({_OK_BOTH_SQL}) WHERE customer_id IS NOT NULL GROUP BY 1),
m AS (SELECT first_month, count(*) AS new_customers FROM f GROUP BY 1)
SELECT first_month, new_customers, CAST(sum(new_customers) OVER (ORDER BY first_month) AS BIGINT) AS cumulative_customers FROM m
"""

CUSTOMER_FIRST_LAST_ACTIVITY_SQL = f"""
SELECT customer_id, min(transaction_time) AS first_time, max(transaction_time) AS last_time,
       count(DISTINCT CAST(transaction_time AT TIME ZONE 'UTC' AS DATE)) AS active_days,
       CAST(date_diff('day', CAST(min(transaction_time AT TIME ZONE 'UTC') AS DATE), CAST(max(transaction_time AT TIME ZONE 'UTC') AS DATE)) AS INTEGER) AS tenure_days,
       count(*) AS transactions
FROM ({_OK_BOTH_SQL}) WHERE customer_id IS NOT NULL GROUP BY 1
"""

CUSTOMER_RUNNING_SPEND_SQL = f"""
SELECT customer_id, transaction_id, transaction_time, charged_amount,
       CAST(sum(coalesce(charged_amount, 0)) OVER (PARTITION BY customer_id ORDER BY transaction_time, transaction_id NULLS FIRST
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_amount
FROM ({_PAYMENTS_BOTH_SQL}) WHERE customer_id IS NOT NULL
"""

CUSTOMER_SESSIONS_SQL = """
WITH f AS (
  SELECT f.customer_id, f.transaction_time, coalesce(v.ok, false) AS is_success FROM (
    SELECT * FROM fact_transaction_2019 UNION ALL SELECT * FROM fact_transaction_2020) f
  LEFT JOIN (SELECT status_id, bool_or(lower(rtrim(status_description)) = 'success') AS ok FROM dim_status GROUP BY 1) v
    ON f.status_id = v.status_id
  WHERE f.customer_id IS NOT NULL),
r AS (SELECT *, lag(transaction_time) OVER (PARTITION BY customer_id ORDER BY transaction_time) AS prev FROM f),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR transaction_time - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY customer_id ORDER BY transaction_time) AS session_no FROM r)
SELECT customer_id, min(transaction_time) AS session_start, max(transaction_time) AS session_end,
       count(*) AS transactions, count(*) FILTER (WHERE is_success) AS successes
FROM s GROUP BY customer_id, session_no
"""

RFM_SEGMENTS_SQL = f"""
WITH p AS (SELECT customer_id,
             CAST(date_diff('day', CAST(max(transaction_time AT TIME ZONE 'UTC') AS DATE), DATE '2020-12-31') AS INTEGER) AS recency_days,
             count(*) AS frequency, CAST(sum(coalesce(charged_amount, 0)) AS BIGINT) AS monetary
           FROM ({_PAYMENTS_BOTH_SQL}) WHERE customer_id IS NOT NULL GROUP BY 1),
n AS (SELECT count(*) AS n FROM p)
SELECT customer_id, recency_days, frequency, monetary,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / n) AS INTEGER) AS r_score,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / n) AS INTEGER) AS f_score,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / n) AS INTEGER) AS m_score
FROM p, n
"""
