"""What customers are worth: habits, promotion effect, expected spend and training snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.text import normalized
from ledgerlens.functions.time import utc_date
from ledgerlens.operators.enrich import PAYMENT, success_codes
from ledgerlens.operators.scan import HOUR_MICROS, running_sum
from ledgerlens.plans.breakdowns import promotion_code
from ledgerlens.sources import outputs
from ledgerlens.sources.tables import Tables

DAY_MICROS = 24 * HOUR_MICROS


def payments(facts: DataFrame, scenario: DataFrame, status: DataFrame) -> DataFrame:
    """Successful payments of known customers, with ``amount`` (NULL as 0) and ``month``.

    A scenario is a payment if any of its lookup rows says so; each fact row counts
    once.  ``month`` numbers the UTC months, 12 to a year.
    """
    kinds = scenario.where(normalized("transaction_type") == PAYMENT).select("scenario_id").distinct()
    day = utc_date("transaction_time")
    return (
        facts.where("customer_id is not null")
        .join(success_codes(status).distinct(), "status_id", "left_semi")
        .join(kinds, "scenario_id", "left_semi")
        .withColumn("amount", F.coalesce("charged_amount", F.lit(0)))
        .withColumn("month", F.year(day) * 12 + F.month(day) - 1)
    )


def _payments(t: Tables) -> DataFrame:
    return payments(t.facts(), t.scenario, t.status)


def first_day(month: Column | str) -> Column:
    """The first day of a numbered month."""
    m = F.col(month) if isinstance(month, str) else month
    return F.make_date(F.floor(m / 12).cast("int"), F.pmod(m, F.lit(12)).cast("int") + 1, F.lit(1))


def payment_runs(paid: DataFrame, least_months: int = 3) -> DataFrame:
    """Longest series of consecutive months in which a customer pays for the same scenario."""
    last_of_all = paid.select(F.max("month")).scalar()
    months = paid.groupBy("customer_id", "scenario_id", "month").agg(F.count("*").alias("payments"), F.sum("amount").alias("amount"))
    # Consecutive months keep their distance from the row's number.
    place = F.row_number().over(Window.partitionBy("customer_id", "scenario_id").orderBy("month"))
    runs = months.withColumn("_run", F.col("month") - place).groupBy("customer_id", "scenario_id", "_run").agg(
        F.min("month").alias("first"), F.max("month").alias("last"), F.count("*").alias("months"), F.sum("payments").alias("payments"), F.sum("amount").alias("amount")
    )
    return runs.where(F.col("months") >= least_months).select(
        "customer_id",
        "scenario_id",
        first_day("first").alias("first_month"),
        first_day("last").alias("last_month"),
        F.col("months").cast("int"),
        "payments",
        "amount",
        (F.col("last") == last_of_all).alias("ongoing"),
    )


def recurring_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payments made at least three months in a row for one scenario, as candidates for reminders."""
    return payment_runs(_payments(Tables(spark, root)))


def spend_around_first_use(paid: DataFrame, earliest: Column, latest: Column, days: int = 30) -> DataFrame:
    """Per promotion code, its users' spend in the days after their first use and before it.

    Only users whose first use lies at least ``days`` from ``earliest`` and ``latest``
    are compared.  Each window is the difference of two running totals, looked up at
    its ends, so no payment is paired with the uses around it.
    """
    span = days * DAY_MICROS
    at = F.unix_micros("transaction_time")
    coded = paid.withColumn("promotion_code", promotion_code()).where("promotion_code is not null")
    first = coded.groupBy("promotion_code", "customer_id").agg(F.min("transaction_time").alias("first_use"))
    use = F.unix_micros("first_use")
    compared = (use - F.unix_micros(earliest) >= span) & (F.unix_micros(latest) - use >= span)
    users = first.groupBy("promotion_code").agg(F.count("*").alias("customers"), F.count(F.when(compared, 1)).alias("compared"))

    def end(time: Column, after_equals: bool, before: int, after: int) -> Column:
        """A look-up of the running total, before or after the payments of that very time, and its sign in both sums."""
        return F.struct(time.alias("at"), F.lit(2 if after_equals else 0).alias("turn"), F.lit(before).alias("before"), F.lit(after).alias("after"))

    ends = F.array(end(use - span, False, -1, 0), end(use, False, 1, 0), end(use, True, 0, -1), end(use + span, True, 0, 1))
    looks = first.where(compared).select("promotion_code", "customer_id", F.explode(ends).alias("end")).select("promotion_code", "customer_id", "end.*")
    points = (
        paid.select("customer_id", at.alias("at"), F.lit(1).alias("turn"), "amount")
        .unionByName(looks.withColumn("amount", F.lit(0).cast("long")), allowMissingColumns=True)
        .withColumn("_bucket", F.floor(F.col("at") / HOUR_MICROS))
    )
    totals = running_sum(points, ["customer_id"], "_bucket", ["at", "turn"], "amount", "total").where("turn <> 1")
    spend = totals.groupBy("promotion_code").agg(
        F.sum(F.col("total") * F.col("before")).alias("spend_before"), F.sum(F.col("total") * F.col("after")).alias("spend_after")
    )
    before, after = (F.coalesce(c, F.lit(0)).cast("long") for c in ("spend_before", "spend_after"))
    uplift = F.when(before > 0, (after - before).cast("double") / before)
    return users.join(spend, "promotion_code", "left").select(
        "promotion_code", "customers", "compared", before.alias("spend_before"), after.alias("spend_after"), uplift.alias("uplift")
    )


def promotion_uplift(spark: SparkSession, root: str) -> DataFrame:
    """Per promotion code, what its users spent in the 30 days after their first use against the 30 days before."""
    t = Tables(spark, root)
    ends = [t.facts().select(f("transaction_time")).scalar() for f in (F.min, F.max)]
    return spend_around_first_use(_payments(t), *ends)


def _trend_total(n: Column, total: Column, weighted: Column, months: int) -> Column:
    """The least-squares line through ``n`` monthly values, summed over the months that follow, none below 0.

    ``weighted`` sums each value times its month's number from 0; months without a
    value add nothing to either sum, so they need no rows.
    """
    wide = lambda c: c.cast("decimal(20,0)")
    # slope = (n * weighted - total * sum(0..n-1)) / (n^2 * (n^2 - 1) / 12), with an exact numerator
    rise = (wide(n * 2) * weighted.cast("decimal(18,0)") - wide(n * (n - 1)) * total.cast("decimal(18,0)")).cast("double") / 2
    slope = F.when(n > 1, rise * 12 / (n * n * (n * n - 1)).cast("double")).otherwise(0.0)
    mean, middle = total.cast("double") / n, (n - 1) / F.lit(2.0)
    out = F.lit(0.0)
    for k in range(months):
        out = out + F.greatest(F.lit(0.0), mean + slope * (n + k - middle))
    return out


def _idle_band(idle: Column) -> Column:
    """0, 1-2, 3-5, or 6 and more months without a payment."""
    return F.when(idle == 0, 0).when(idle <= 2, 1).when(idle <= 5, 2).otherwise(3)


def lifetime_value(paid: DataFrame, months: int = 12) -> DataFrame:
    """Spend to expect from each customer over the next ``months``: their trend times the retention of their like.

    Retention is the share who paid again, ``months`` ago, among customers who had then
    been idle as long.
    """
    month, last_of_all = F.col("month"), paid.select(F.max("month")).scalar()
    per = paid.groupBy("customer_id").agg(
        F.min("month").alias("first"),
        F.max("month").alias("last"),
        F.max(F.when(month <= last_of_all - months, month)).alias("last_then"),
        F.sum("amount").alias("total"),
        F.sum(F.col("amount") * month).alias("weighted"),
    ).withColumn("end", last_of_all).checkpoint()
    retention = (
        per.where("last_then is not null")
        .groupBy(_idle_band(F.col("end") - months - F.col("last_then")).alias("band"))
        .agg(F.avg((F.col("last") > F.col("end") - months).cast("double")).alias("retention"))
    )
    idle = F.col("end") - F.col("last")
    trend = _trend_total(F.col("end") - F.col("first") + 1, F.col("total"), F.col("weighted") - F.col("first") * F.col("total"), months)
    # There are four bands.
    return per.withColumn("band", _idle_band(idle)).join(F.broadcast(retention), "band", "left").select(
        "customer_id", idle.cast("int").alias("idle_months"), trend.alias("trend_spend"), "retention", (trend * F.col("retention")).alias("projected_spend")
    )


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Per paying customer, the spend to expect over the next year."""
    return lifetime_value(_payments(Tables(spark, root)))


def monthly_snapshots(paid: DataFrame, days: int = 90) -> DataFrame:
    """What was known of each customer at every month start after their first payment, and what they spent that month.

    Payments are first summed per customer, scenario, month and the number of month
    starts that lie at most ``days`` after them.  All features follow from these sums.
    """
    at, span = F.unix_micros("transaction_time"), days * DAY_MICROS
    start = lambda month: F.unix_date(first_day(month)).cast("long") * DAY_MICROS
    seen_by = sum((F.when(start(F.col("month") + k) - at <= span, 1).otherwise(0) for k in range(1, days // 28 + 2)), F.lit(0))
    sums = (
        paid.groupBy("customer_id", "scenario_id", "month", seen_by.alias("seen_by"))
        .agg(F.count("*").alias("payments"), F.sum("amount").alias("spend"), F.max(at).alias("latest"))
        .checkpoint()
    )
    last_of_all = sums.select(F.max("month")).scalar()
    monthly = sums.groupBy("customer_id", "month").agg(F.sum("payments").alias("payments"), F.sum("spend").alias("spend"), F.max("latest").alias("latest"))
    recent = (
        sums.where("seen_by > 0")
        .withColumn("month", F.explode(F.sequence(F.col("month") + 1, F.col("month") + F.col("seen_by"))))
        .groupBy("customer_id", "month")
        .agg(F.sum("payments").alias("payments_recent"), F.sum("spend").alias("spend_recent"), F.count_distinct("scenario_id").alias("scenarios_recent"))
    )
    months = monthly.groupBy("customer_id").agg(F.min("month").alias("first")).withColumn("month", F.explode(F.sequence(F.col("first"), last_of_all + 1)))
    before = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)  # a row a month
    known = (
        months.join(monthly, ["customer_id", "month"], "left")
        .withColumns({"payments_total": F.sum("payments").over(before), "spend_total": F.sum("spend").over(before), "latest": F.max("latest").over(before)})
        .where(F.col("month") > F.col("first"))
        .join(recent, ["customer_id", "month"], "left")
    )
    or_none = lambda column: F.coalesce(column, F.lit(0)).cast("long")
    return known.select(
        "customer_id",
        first_day("month").alias("snapshot_date"),
        F.floor((start(F.col("month")) - F.col("latest")) / DAY_MICROS).cast("int").alias("idle_days"),
        "payments_total",
        "spend_total",
        *[or_none(f"{name}_recent").alias(f"{name}_{days}d") for name in ("payments", "spend", "scenarios")],
        F.when(F.col("month") <= last_of_all, or_none("spend")).alias("next_spend"),
    )


def monthly_customer_snapshots(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Snapshots of every paying customer at each month start, written as a table to train models on."""
    out = outputs.job_root(spark, "monthly_customer_snapshots", root, base)
    return spark.read.parquet(outputs.write_version(monthly_snapshots(_payments(Tables(spark, root))), out, "snapshots"))


# Reference statements for DuckDB; see tests/test_reference_sql.py.
_FACTS_SQL = "(SELECT * FROM fact_transaction_2019 UNION ALL SELECT * FROM fact_transaction_2020)"
_PAID_SQL = f"""
SELECT *, coalesce(charged_amount, 0) AS amount, CAST(date_trunc('month', transaction_time) AS DATE) AS month,
       CAST(year(transaction_time) * 12 + month(transaction_time) AS BIGINT) AS m
FROM {_FACTS_SQL} WHERE customer_id IS NOT NULL
  AND status_id IN (SELECT status_id FROM dim_status WHERE lower(rtrim(status_description)) = 'success')
  AND scenario_id IN (SELECT scenario_id FROM dim_scenario WHERE lower(rtrim(transaction_type)) = 'payment')
"""

RECURRING_PAYMENTS_SQL = f"""
WITH p AS ({_PAID_SQL}),
runs AS (
  SELECT customer_id, scenario_id, month, m, amount, m - dense_rank() OVER (PARTITION BY customer_id, scenario_id ORDER BY m) AS run FROM p)
SELECT customer_id, scenario_id, min(month) AS first_month, max(month) AS last_month, CAST(count(DISTINCT m) AS INTEGER) AS months,
       count(*) AS payments, CAST(sum(amount) AS BIGINT) AS amount, max(m) = (SELECT max(m) FROM p) AS ongoing
FROM runs GROUP BY customer_id, scenario_id, run HAVING count(DISTINCT m) >= 3
"""

PROMOTION_UPLIFT_SQL = f"""
WITH p AS (SELECT *, epoch_us(transaction_time) AS us FROM ({_PAID_SQL})),
ends AS (SELECT min(epoch_us(transaction_time)) AS lo, max(epoch_us(transaction_time)) AS hi FROM {_FACTS_SQL}),
u AS (SELECT upper(trim(promotion_id)) AS promotion_code, customer_id, min(us) AS t FROM p
      WHERE promotion_id IS NOT NULL AND trim(promotion_id) <> '' GROUP BY 1, 2),
k AS (SELECT u.*, t - lo >= 2592000000000 AND hi - t >= 2592000000000 AS compared FROM u, ends),
s AS (
  SELECT promotion_code, CAST(coalesce(sum(amount) FILTER (us < t), 0) AS BIGINT) AS spend_before,
         CAST(coalesce(sum(amount) FILTER (us > t), 0) AS BIGINT) AS spend_after
  FROM k JOIN p USING (customer_id) WHERE compared AND us >= t - 2592000000000 AND us <= t + 2592000000000 GROUP BY 1)
SELECT promotion_code, count(*) AS customers, count(*) FILTER (compared) AS compared,
       coalesce(any_value(spend_before), 0) AS spend_before, coalesce(any_value(spend_after), 0) AS spend_after,
       CASE WHEN any_value(spend_before) > 0 THEN (any_value(spend_after) - any_value(spend_before)) / any_value(spend_before) END AS uplift
FROM k LEFT JOIN s USING (promotion_code) GROUP BY 1
"""

MONTHLY_CUSTOMER_SNAPSHOTS_SQL = f"""
WITH p AS (SELECT customer_id, scenario_id, amount, month, transaction_time AT TIME ZONE 'UTC' AS paid_at FROM ({_PAID_SQL})),
ends AS (SELECT max(month) AS last FROM p),
g AS (SELECT customer_id, CAST(unnest(generate_series(min(month) + INTERVAL 1 MONTH, (SELECT last FROM ends) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS snapshot_date
      FROM p GROUP BY 1),
j AS (SELECT g.*, p.* EXCLUDE (customer_id), paid_at < snapshot_date AS past, paid_at < snapshot_date AND paid_at >= snapshot_date - INTERVAL 90 DAY AS recent
      FROM g JOIN p USING (customer_id))
SELECT customer_id, snapshot_date, CAST((epoch_us(CAST(snapshot_date AS TIMESTAMP)) - max(epoch_us(paid_at)) FILTER (past)) // 86400000000 AS INTEGER) AS idle_days,
       count(*) FILTER (past) AS payments_total, CAST(sum(amount) FILTER (past) AS BIGINT) AS spend_total,
       count(*) FILTER (recent) AS payments_90d, CAST(coalesce(sum(amount) FILTER (recent), 0) AS BIGINT) AS spend_90d,
       count(DISTINCT scenario_id) FILTER (recent) AS scenarios_90d,
       CASE WHEN snapshot_date <= (SELECT last FROM ends) THEN CAST(coalesce(sum(amount) FILTER (month = snapshot_date), 0) AS BIGINT) END AS next_spend
FROM j GROUP BY 1, 2
"""
