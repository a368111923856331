"""Transactions that went wrong: double charges, failures made good, and outages.

The searches in time run per key and time bucket (:mod:`ledgerlens.operators.nearby`),
so a customer who holds a large share of all rows is not one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.stats import safe_ratio
from ledgerlens.functions.text import normalized
from ledgerlens.functions.time import hour_start
from ledgerlens.operators.enrich import success_codes, with_success_flag
from ledgerlens.operators.nearby import latest_other_before, next_event_time
from ledgerlens.operators.scan import running_sums, sessions
from ledgerlens.sources.schemas import FACT_COLUMNS
from ledgerlens.sources.tables import Tables

DAY_SECONDS = 86_400


def double_charges(facts: DataFrame, status: DataFrame, within_seconds: int = 600) -> DataFrame:
    """Successful charges that repeat one of the same customer, scenario and amount.

    Copies of one charge, equal in all five columns, count once.  Rows with a NULL in
    these columns or without a positive amount are no charges.
    """
    charge = ["transaction_id", "customer_id", "scenario_id", "charged_amount", "transaction_time"]
    charges = (
        facts.join(success_codes(status).distinct(), "status_id", "left_semi")
        .select(*charge).dropna().where("charged_amount > 0").distinct()
    )
    found = latest_other_before(
        charges, ["customer_id", "scenario_id", "charged_amount"], "transaction_time", "transaction_id", within_seconds, "earlier"
    )
    apart = F.unix_micros("transaction_time") - F.unix_micros("earlier.transaction_time")
    return found.select(
        *charge, F.col("earlier.transaction_id").alias("earlier_transaction_id"), F.floor(apart / 1_000_000).alias("seconds_apart")
    )


def suspected_double_charges(spark: SparkSession, root: str) -> DataFrame:
    """Charges of both years that repeat the customer's charge of at most ten minutes before, for refunds."""
    t = Tables(spark, root)
    return double_charges(t.facts(), t.status)


def distinct_outcomes(facts: DataFrame, status: DataFrame) -> DataFrame:
    """Failed and successful rows with a customer and a scenario, exact repeats removed."""
    known = facts.select(*FACT_COLUMNS).where("customer_id is not null and scenario_id is not null")
    judged = with_success_flag(known, status).withColumn("is_failure", F.col("status_id") < 0)
    return judged.where("is_success or is_failure").distinct()


def recovered_failures(facts: DataFrame, status: DataFrame, within_seconds: int = DAY_SECONDS) -> DataFrame:
    """Every distinct failed row with ``recovered_at``, the customer's next success in the same scenario.

    The success comes strictly after the failure and at most ``within_seconds`` later;
    ``recovered_at`` is NULL if there is none.
    """
    return next_event_time(
        distinct_outcomes(facts, status), ["customer_id", "scenario_id"], "transaction_time", "is_failure", "is_success", within_seconds, "recovered_at"
    )


def failed_transaction_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Per failure reason: failures, those made good within a day, and the amount lost on the rest."""
    t = Tables(spark, root)
    lost = F.when(F.col("recovered_at").isNull(), F.col("charged_amount"))
    per = recovered_failures(t.facts(), t.status).groupBy("status_id").agg(
        F.count("*").alias("failed"),
        F.count("recovered_at").alias("recovered"),
        F.coalesce(F.sum(lost), F.lit(0)).alias("lost_amount"),
    )
    reasons = t.status.groupBy("status_id").agg(F.min("status_description").alias("status_description"))
    return per.join(reasons, "status_id", "left").select(
        "status_id", "status_description", "failed", "recovered", safe_ratio("recovered", "failed").alias("recovery_rate"), "lost_amount"
    )


def failure_hotspots(facts: DataFrame, least_score: float = 5.0) -> DataFrame:
    """Failures per scenario and UTC hour, and how far they exceed what is usual for the scenario.

    ``score`` is the excess in standard deviations of a binomial count at the
    scenario's own failure rate; 0 where all its rows fail or none does.
    """
    hours = facts.where("scenario_id is not null").groupBy("scenario_id", hour_start("transaction_time").alias("window_start")).agg(
        F.count("*").alias("attempts"), F.count(F.when(F.col("status_id") < 0, 1)).alias("failures")
    )
    # One row per hour of the calendar at most is left for each scenario.
    whole = Window.partitionBy("scenario_id")
    n, bad = F.col("_attempts"), F.col("_failures")
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    excess = (exact("failures") * exact("_attempts") - exact("attempts") * exact("_failures")).cast("double")
    spread = F.sqrt(F.col("attempts").cast("double") * bad * (n - bad))
    scored = hours.withColumns({"_attempts": F.sum("attempts").over(whole), "_failures": F.sum("failures").over(whole)}).withColumn(
        "score", F.when((bad > 0) & (bad < n), excess / spread).otherwise(0.0)
    )
    return scored.select(
        "scenario_id",
        "window_start",
        "attempts",
        "failures",
        safe_ratio("failures", "attempts").alias("failure_rate"),
        safe_ratio(bad, n).alias("usual_rate"),
        "score",
        (F.col("score") >= least_score).alias("hotspot"),
    )


def scenario_failure_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Per scenario and hour of both years, the failure rate against the scenario's usual one, to find outages."""
    return failure_hotspots(Tables(spark, root).facts())


def money_cases(facts: DataFrame, scenario: DataFrame, status: DataFrame, within_seconds: int = 3 * DAY_SECONDS, least_in: int = 1_000_000) -> DataFrame:
    """Cases in which at least 90% of the money a customer puts in leaves again within ``within_seconds``.

    An alert is money that leaves when, over the span up to then, that is so and at least
    ``least_in`` came in.  Alerts at most a span apart form one case.  Sums over a span are
    differences of running totals, so no row is paired with those before it.
    """
    span = within_seconds * 1_000_000
    kind = normalized("transaction_type")
    kinds = scenario.groupBy("scenario_id").agg(F.max(kind == "top-up").alias("is_in"), F.max(kind.isin("transfer", "withdrawal")).alias("is_out"))
    moved = (
        facts.select(*FACT_COLUMNS).where("customer_id is not null and charged_amount > 0")
        .join(success_codes(status).distinct(), "status_id", "left_semi").distinct()
        .join(kinds, "scenario_id").where("is_in or is_out")
    )
    amount = lambda flag: F.coalesce(F.sum(F.when(F.col(flag), F.col("charged_amount"))), F.lit(0))
    moments = moved.groupBy("customer_id", F.unix_micros("transaction_time").alias("at")).agg(
        amount("is_in").alias("money_in"), amount("is_out").alias("money_out"), F.count(F.when(F.col("is_out"), 1)).alias("leaving")
    )
    # Each moment at which money leaves looks up the totals before its span.
    look = F.struct((F.col("at") - span).alias("at"), F.lit(0).alias("turn"), F.col("at").alias("moment"), F.lit(0).cast("long").alias("money_in"), F.lit(0).cast("long").alias("money_out"), F.lit(0).cast("long").alias("leaving"))
    own = F.struct("at", F.lit(1).alias("turn"), F.col("at").alias("moment"), "money_in", "money_out", "leaving")
    points = moments.select("customer_id", F.explode(F.when(F.col("leaving") > 0, F.array(look, own)).otherwise(F.array(own))).alias("p")).select("customer_id", "p.*")
    points = points.withColumn("_bucket", F.floor(F.col("at") / (3600 * 1_000_000)))
    totals = running_sums(points, ["customer_id"], "_bucket", ["at", "turn"], {"total_in": "money_in", "total_out": "money_out"})
    then = lambda turn, total: F.max(F.when(F.col("turn") == turn, F.col(total)))
    spans = totals.groupBy("customer_id", "moment").agg(
        F.sum("leaving").alias("alerts"),
        *[then(turn, f"total_{way}").alias(f"{name}_{way}") for turn, name in ((0, "before"), (1, "upto")) for way in ("in", "out")],
    )
    came, left = F.col("upto_in") - F.col("before_in"), F.col("upto_out") - F.col("before_out")
    alerts = spans.where((F.col("alerts") > 0) & (came >= least_in) & (left * 10 >= came * 9)).withColumn("time", F.timestamp_micros("moment")).checkpoint()
    # Totals never fall, so a case's span runs from its least to its greatest.
    cases = sessions(alerts, "customer_id", "time", within_seconds, ["alerts"], least=("before_in", "before_out"), most=("upto_in", "upto_out"))
    return cases.select(
        "customer_id", F.col("session_start").alias("first_alert"), F.col("session_end").alias("last_alert"), "alerts", came.alias("money_in"), left.alias("money_out")
    )


def rapid_money_movement(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose topped-up money leaves again within three days, as cases for money-laundering review."""
    t = Tables(spark, root)
    return money_cases(t.facts(), t.scenario, t.status)


# Reference statements for DuckDB; see tests/test_reference_sql.py.
_FACTS_SQL = "(SELECT * FROM fact_transaction_2019 UNION ALL SELECT * FROM fact_transaction_2020)"
_SUCCESS_SQL = "(SELECT status_id FROM dim_status WHERE lower(rtrim(status_description)) = 'success')"

SUSPECTED_DOUBLE_CHARGES_SQL = f"""
WITH c AS (
  SELECT DISTINCT transaction_id, customer_id, scenario_id, charged_amount, transaction_time FROM {_FACTS_SQL}
  WHERE status_id IN {_SUCCESS_SQL} AND charged_amount > 0 AND transaction_id IS NOT NULL
    AND customer_id IS NOT NULL AND scenario_id IS NOT NULL AND transaction_time IS NOT NULL),
pairs AS (
  SELECT b.*, a.transaction_id AS earlier_transaction_id, epoch_us(b.transaction_time) - epoch_us(a.transaction_time) AS us,
         row_number() OVER (PARTITION BY b.transaction_id, b.customer_id, b.scenario_id, b.charged_amount, b.transaction_time
                            ORDER BY a.transaction_time DESC, a.transaction_id DESC) AS k
  FROM c b JOIN c a ON a.customer_id = b.customer_id AND a.scenario_id = b.scenario_id AND a.charged_amount = b.charged_amount
  WHERE a.transaction_id <> b.transaction_id AND epoch_us(b.transaction_time) - epoch_us(a.transaction_time) BETWEEN 0 AND 600000000
    AND (a.transaction_time < b.transaction_time OR a.transaction_id < b.transaction_id))
SELECT transaction_id, customer_id, scenario_id, charged_amount, transaction_time, earlier_transaction_id, us // 1000000 AS seconds_apart
FROM pairs WHERE k = 1
"""

FAILED_TRANSACTION_RECOVERY_SQL = f"""
WITH d AS (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020),
good AS (SELECT DISTINCT customer_id, scenario_id, epoch_us(transaction_time) AS us FROM d WHERE status_id IN {_SUCCESS_SQL}),
bad AS (SELECT row_number() OVER () AS k, * FROM d WHERE status_id < 0 AND customer_id IS NOT NULL AND scenario_id IS NOT NULL),
made_good AS (
  SELECT DISTINCT k FROM bad JOIN good USING (customer_id, scenario_id)
  WHERE us > epoch_us(transaction_time) AND us <= epoch_us(transaction_time) + 86400000000)
SELECT status_id, status_description, count(*) AS failed, count(m.k) AS recovered, count(m.k) / count(*) AS recovery_rate,
       CAST(coalesce(sum(CASE WHEN m.k IS NULL THEN charged_amount END), 0) AS BIGINT) AS lost_amount
FROM bad LEFT JOIN made_good m ON bad.k = m.k LEFT JOIN dim_status USING (status_id) GROUP BY 1, 2
"""

SCENARIO_FAILURE_HOTSPOTS_SQL = f"""
WITH h AS (
  SELECT scenario_id, date_trunc('hour', transaction_time) AS window_start, count(*) AS attempts, count(*) FILTER (status_id < 0) AS failures
  FROM {_FACTS_SQL} WHERE scenario_id IS NOT NULL GROUP BY 1, 2),
u AS (SELECT scenario_id, sum(failures) / sum(attempts) AS p FROM h GROUP BY 1),
s AS (SELECT *, CASE WHEN p IN (0, 1) THEN 0 ELSE (failures - attempts * p) / sqrt(attempts * p * (1 - p)) END AS score FROM h JOIN u USING (scenario_id))
SELECT scenario_id, window_start, attempts, failures, failures / attempts AS failure_rate, p AS usual_rate, score, score >= 5 AS hotspot FROM s
"""

RAPID_MONEY_MOVEMENT_SQL = f"""
WITH d AS (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020),
k AS (SELECT scenario_id, bool_or(lower(rtrim(transaction_type)) = 'top-up') AS is_in,
             bool_or(lower(rtrim(transaction_type)) IN ('transfer', 'withdrawal')) AS is_out FROM dim_scenario GROUP BY 1),
m AS (SELECT row_number() OVER () AS r, customer_id, transaction_time, epoch_us(transaction_time) AS us, is_out,
             CASE WHEN is_in THEN charged_amount ELSE 0 END AS a, CASE WHEN is_out THEN charged_amount ELSE 0 END AS b
      FROM d JOIN k USING (scenario_id) WHERE customer_id IS NOT NULL AND charged_amount > 0 AND status_id IN {_SUCCESS_SQL}),
w AS (SELECT *, sum(a) OVER s AS came, sum(b) OVER s AS went FROM m
      WINDOW s AS (PARTITION BY customer_id ORDER BY us RANGE BETWEEN 259200000000 PRECEDING AND CURRENT ROW)),
alert AS (SELECT *, CASE WHEN us - lag(us) OVER (PARTITION BY customer_id ORDER BY us, r) <= 259200000000 THEN 0 ELSE 1 END AS begins
          FROM w WHERE is_out AND came >= 1000000 AND went * 10 >= came * 9),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY customer_id ORDER BY us, r ROWS UNBOUNDED PRECEDING) AS n FROM alert),
c AS (SELECT customer_id, min(transaction_time) AS first_alert, max(transaction_time) AS last_alert, min(us) AS lo, max(us) AS hi, count(*) AS alerts
      FROM numbered GROUP BY customer_id, n)
SELECT c.customer_id, first_alert, last_alert, alerts, CAST(sum(a) AS BIGINT) AS money_in, CAST(sum(b) AS BIGINT) AS money_out
FROM c JOIN m ON m.customer_id = c.customer_id AND m.us >= lo - 259200000000 AND m.us <= hi GROUP BY 1, 2, 3, 4
"""
