"""Time series over both years: daily and monthly volumes, shares, cohorts, peaks.

Days, hours and months are UTC calendar parts (see :mod:`ledgerlens.functions.time`).
Windows over calendar rows run after aggregation, over one row per day or month.
"""

from __future__ import annotations

import datetime as dt
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.stats import safe_ratio
from ledgerlens.functions.text import normalized
from ledgerlens.functions.time import iso_weekday, month_start, utc_date, utc_hour
from ledgerlens.operators.enrich import success_codes, successful, successful_typed, with_scenario, with_success_flag
from ledgerlens.sources.tables import YEARS, Tables


def daily_transaction_volume(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: attempts, successes, success rate and successful amount."""
    t = Tables(spark, root)
    rows = with_success_flag(t.facts(), t.status)
    per_day = rows.groupBy(utc_date("transaction_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("is_success"), 1)).alias("successes"),
        F.sum(F.when(F.col("is_success"), F.col("charged_amount"))).alias("success_amount"),
    )
    return per_day.select(
        "event_date", "attempts", "successes", safe_ratio("successes", "attempts").alias("success_rate"), "success_amount"
    )


def monthly_type_share(spark: SparkSession, root: str) -> DataFrame:
    """Each transaction type's share of successful transactions per UTC month."""
    t = Tables(spark, root)
    typed = successful_typed(t.facts(), t.scenario, t.status, distinct_lookup_rows=True)
    per = typed.groupBy(month_start("transaction_time").alias("month"), "transaction_type").agg(
        F.count("transaction_id").alias("num_trans")
    )
    per = per.withColumn("month_total", F.sum("num_trans").over(Window.partitionBy("month")))
    return per.select("month", "transaction_type", "num_trans", "month_total", safe_ratio("num_trans", "month_total").alias("share"))


def monthly_category_share(spark: SparkSession, root: str) -> DataFrame:
    """Each category's share of its transaction type's successful transactions per month."""
    t = Tables(spark, root)
    typed = successful_typed(t.facts(), t.scenario, t.status, distinct_lookup_rows=True).where(
        F.col("transaction_type").isNotNull()
    )
    per = typed.groupBy(month_start("transaction_time").alias("month"), "transaction_type", "category").agg(
        F.count("transaction_id").alias("number_trans_category")
    )
    per = per.withColumn(
        "number_trans_type", F.sum("number_trans_category").over(Window.partitionBy("month", "transaction_type"))
    )
    return per.select(
        "month",
        "transaction_type",
        "category",
        "number_trans_category",
        "number_trans_type",
        safe_ratio("number_trans_category", "number_trans_type").alias("share"),
    )


def hourly_activity_profile(spark: SparkSession, root: str) -> DataFrame:
    """Attempts and successes by UTC ISO weekday and hour of day."""
    t = Tables(spark, root)
    rows = with_success_flag(t.facts(), t.status)
    return rows.groupBy(
        iso_weekday("transaction_time").alias("weekday"), utc_hour("transaction_time").alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("is_success"), 1)).alias("successes"),
    )


def rolling_7day_volume(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """For every calendar day, successful transactions and amount over that day and the six before."""
    t = Tables(spark, root)
    rows = with_success_flag(t.facts(), t.status).withColumn("event_date", utc_date("transaction_time"))
    per_day = rows.groupBy("event_date").agg(
        F.count(F.when(F.col("is_success"), 1)).alias("successes_day"),
        F.sum(F.when(F.col("is_success"), F.col("charged_amount"))).alias("_amount_day"),
    )
    span = per_day.agg(F.min("event_date").alias("lo"), F.max("event_date").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("event_date"))
    filled = calendar.join(per_day, "event_date", "left").withColumn(
        "successes_day", F.coalesce("successes_day", F.lit(0)).cast("long")
    )
    # One row per calendar day: a few hundred rows per year of data.
    frame = Window.orderBy("event_date").rowsBetween(-(days - 1), 0)
    return filled.select(
        "event_date",
        "successes_day",
        F.sum("successes_day").over(frame).cast("long").alias("successes_7d"),
        F.sum("_amount_day").over(frame).cast("long").alias("amount_7d"),
    )


def monthly_active_customers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customers per month with a successful transaction and with a successful payment."""
    t = Tables(spark, root)
    typed = successful_typed(t.facts(), t.scenario, t.status, distinct_lookup_rows=True)
    return typed.groupBy(month_start("transaction_time").alias("month")).agg(
        F.countDistinct("customer_id").alias("active_customers"),
        F.countDistinct(F.when(F.col("transaction_type") == "payment", F.col("customer_id"))).alias(
            "paying_customers"
        ),
    )


def monthly_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """For each first-month cohort, the share of its customers active in each later month.

    Per customer the set of active months (at most one per calendar month of
    data) is gathered in one aggregation; offsets up to the last month of data
    are filled with zeros.
    """
    t = Tables(spark, root)
    ok = successful(t.facts(), t.status).where(F.col("customer_id").isNotNull())
    months = ok.groupBy("customer_id").agg(F.collect_set(month_start("transaction_time")).alias("months"))
    months = months.withColumn("cohort_month", F.array_min("months"))
    active = months.select("cohort_month", F.explode("months").alias("month")).groupBy(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("month_offset")
    ).agg(F.count(F.lit(1)).alias("active_customers"))
    cohorts = months.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    last = ok.select(F.max(month_start("transaction_time"))).scalar()
    grid = cohorts.select(
        "cohort_month",
        "cohort_size",
        F.explode(F.sequence(F.lit(0), F.months_between(last, "cohort_month").cast("int"))).alias("month_offset"),
    )
    return grid.join(active, ["cohort_month", "month_offset"], "left").select(
        "cohort_month",
        F.col("month_offset").cast("int"),
        "cohort_size",
        F.coalesce("active_customers", F.lit(0)).cast("long").alias("active_customers"),
        safe_ratio(F.coalesce("active_customers", F.lit(0)), "cohort_size").alias("retention"),
    )


def peak_hour_by_type(spark: SparkSession, root: str) -> DataFrame:
    """For each transaction type, the UTC hour with the most successful transactions."""
    t = Tables(spark, root)
    typed = successful_typed(t.facts(), t.scenario, t.status, distinct_lookup_rows=True)
    per_hour = typed.groupBy("transaction_type", utc_hour("transaction_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("c")
    )
    return per_hour.groupBy("transaction_type").agg(
        F.max_by(F.struct("hour", "c"), F.struct(F.col("c"), -F.col("hour"))).alias("p"),
        F.sum("c").cast("long").alias("type_total"),
    ).select("transaction_type", F.col("p.hour").alias("peak_hour"), F.col("p.c").alias("peak_count"), "type_total")


def success_rate_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Attempts, successes and success rate per transaction type for each year."""
    t = Tables(spark, root)
    rows = with_scenario(with_success_flag(t.facts(), t.status), t.scenario, distinct_rows=True)
    per = rows.groupBy(F.col("source_year").alias("year"), "transaction_type").agg(
        F.count(F.lit(1)).alias("attempts"), F.count(F.when(F.col("is_success"), 1)).alias("successes")
    )
    return per.select(
        F.col("year").cast("int"), "transaction_type", "attempts", "successes", safe_ratio("successes", "attempts").alias("success_rate")
    )


def level_periods(values: np.ndarray, least_days: int, penalty: float) -> list[int]:
    """Where the periods of the cheapest split begin: squared distances from each period's mean, and ``penalty`` per cut.

    Of splits that cost the same, within rounding, one with the fewest periods is taken.
    """
    values = values - values.mean()
    total, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (values, values**2))
    cost, periods, begin = np.full(len(total), np.inf), np.zeros(len(total), int), np.zeros(len(total), int)
    cost[0] = -penalty
    for end in range(min(least_days, len(values)), len(total)):
        starts = np.arange(0, max(end - least_days, 0) + 1)
        whole = cost[starts] + penalty + squares[end] - squares[starts] - (total[end] - total[starts]) ** 2 / (end - starts)
        equal = starts[whole <= whole.min() + 1e-10 * abs(whole.min()) + 1e-13 * squares[-1]]
        begin[end] = equal[periods[equal].argmin()]
        cost[end], periods[end] = whole[begin[end]], periods[begin[end]] + 1
    cuts, end = [], len(values)
    while end:
        end = int(begin[end])
        cuts.append(end)
    return cuts[::-1]


def volume_shifts(daily: DataFrame, first: dt.date, last: dt.date, least_days: int = 7) -> DataFrame:
    """Periods of steady volume per ``transaction_type`` of ``daily(transaction_type, day, n)``; days without a row have none.

    Cuts are as dear as the usual change from day to day makes them.
    """
    days = (last - first).days + 1

    def split(rows: pd.DataFrame) -> pd.DataFrame:
        values = np.zeros(days)
        values[[(day - first).days for day in rows["day"]]] = rows["n"]
        noise = (np.diff(values) ** 2).sum() / (2 * max(days - 1, 1))
        begins = level_periods(values, least_days, 3 * noise * np.log(days))
        means = [float(values[a:b].mean()) for a, b in zip(begins, [*begins[1:], days])]
        one = dt.timedelta(days=1)
        return pd.DataFrame({
            "transaction_type": rows["transaction_type"].iloc[0],
            "first_day": [first + a * one for a in begins],
            "last_day": [first + (b - 1) * one for b in [*begins[1:], days]],
            "daily_mean": means,
            "change": [None] + [b / a - 1 if a else None for a, b in zip(means, means[1:])],
        })

    cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers need not have this package
    inside = daily.where(F.col("day").between(F.lit(first), F.lit(last)))
    return inside.groupBy("transaction_type").applyInPandas(split, "transaction_type string, first_day date, last_day date, daily_mean double, change double")


def daily_volume_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Per transaction type, the dates on which the usual daily volume of 2019 and 2020 moved to a new level."""
    t = Tables(spark, root)
    types = t.scenario.select("scenario_id", normalized("transaction_type").alias("transaction_type")).distinct()
    done = t.facts().join(success_codes(t.status).distinct(), "status_id", "left_semi").join(types, "scenario_id", "left")
    daily = done.groupBy("transaction_type", utc_date("transaction_time").alias("day")).agg(F.count("*").alias("n"))
    return volume_shifts(daily, dt.date(YEARS[0], 1, 1), dt.date(YEARS[-1], 12, 31))


# --- reference SQL (DuckDB dialect) -------------------------------------------

_FLAGGED_BOTH_SQL = """
  SELECT f.*, coalesce(v.ok, false) AS is_success FROM (
    SELECT *, 2019 AS source_year FROM fact_transaction_2019
    UNION ALL SELECT *, 2020 AS source_year FROM fact_transaction_2020) f
  LEFT JOIN (SELECT status_id, bool_or(lower(rtrim(status_description)) = 'success') AS ok FROM dim_status GROUP BY 1) v
    ON f.status_id = v.status_id
"""

_TYPED_OK_BOTH_SQL = f"""
  SELECT f.*, s.transaction_type, s.category FROM ({_FLAGGED_BOTH_SQL}) f
  LEFT JOIN (SELECT DISTINCT scenario_id, lower(rtrim(transaction_type)) AS transaction_type, sub_category,
                    lower(rtrim(category)) AS category FROM dim_scenario) s ON f.scenario_id = s.scenario_id
"""

DAILY_TRANSACTION_VOLUME_SQL = f"""
SELECT CAST(transaction_time AT TIME ZONE 'UTC' AS DATE) AS event_date, count(*) AS attempts,
       count(*) FILTER (WHERE is_success) AS successes,
       count(*) FILTER (WHERE is_success) / count(*) AS success_rate,
       CAST(sum(charged_amount) FILTER (WHERE is_success) AS BIGINT) AS success_amount
FROM ({_FLAGGED_BOTH_SQL}) GROUP BY 1
"""

HOURLY_ACTIVITY_PROFILE_SQL = f"""
SELECT CAST(isodow(transaction_time AT TIME ZONE 'UTC') AS INTEGER) AS weekday,
       CAST(hour(transaction_time AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       count(*) AS attempts, count(*) FILTER (WHERE is_success) AS successes
FROM ({_FLAGGED_BOTH_SQL}) GROUP BY 1, 2
"""

MONTHLY_TYPE_SHARE_SQL = f"""
WITH m AS (SELECT CAST(date_trunc('month', transaction_time AT TIME ZONE 'UTC') AS DATE) AS month, transaction_type,
                  count(transaction_id) AS num_trans
           FROM ({_TYPED_OK_BOTH_SQL}) WHERE is_success GROUP BY 1, 2)
SELECT month, transaction_type, num_trans, CAST(sum(num_trans) OVER (PARTITION BY month) AS BIGINT) AS month_total,
       CASE WHEN sum(num_trans) OVER (PARTITION BY month) <> 0 THEN num_trans / sum(num_trans) OVER (PARTITION BY month) END AS share
FROM m
"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = f"""
SELECT CAST(date_trunc('month', transaction_time AT TIME ZONE 'UTC') AS DATE) AS month,
       count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) FILTER (WHERE transaction_type = 'payment') AS paying_customers
FROM ({_TYPED_OK_BOTH_SQL}) WHERE is_success GROUP BY 1
"""

SUCCESS_RATE_BY_TYPE_SQL = f"""
SELECT CAST(source_year AS INTEGER) AS year, transaction_type, count(*) AS attempts,
       count(*) FILTER (WHERE is_success) AS successes, count(*) FILTER (WHERE is_success) / count(*) AS success_rate
FROM ({_TYPED_OK_BOTH_SQL}) GROUP BY 1, 2
"""

PEAK_HOUR_BY_TYPE_SQL = f"""
WITH h AS (SELECT transaction_type, CAST(hour(transaction_time AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS c
           FROM ({_TYPED_OK_BOTH_SQL}) WHERE is_success GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY transaction_type ORDER BY c DESC, hour) AS rn,
             sum(c) OVER (PARTITION BY transaction_type) AS type_total FROM h)
SELECT transaction_type, hour AS peak_hour, c AS peak_count, CAST(type_total AS BIGINT) AS type_total FROM r WHERE rn = 1
"""

ROLLING_7DAY_VOLUME_SQL = f"""
WITH d AS (SELECT CAST(transaction_time AT TIME ZONE 'UTC' AS DATE) AS event_date,
                  count(*) FILTER (WHERE is_success) AS successes_day,
                  sum(charged_amount) FILTER (WHERE is_success) AS amount_day
           FROM ({_FLAGGED_BOTH_SQL}) GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY)) AS DATE) AS event_date FROM d),
j AS (SELECT cal.event_date, coalesce(d.successes_day, 0) AS successes_day, d.amount_day FROM cal LEFT JOIN d USING (event_date))
SELECT event_date, CAST(successes_day AS BIGINT) AS successes_day,
       CAST(sum(successes_day) OVER w AS BIGINT) AS successes_7d, CAST(sum(amount_day) OVER w AS BIGINT) AS amount_7d
FROM j WINDOW w AS (ORDER BY event_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

MONTHLY_CATEGORY_SHARE_SQL = f"""
WITH m AS (SELECT CAST(date_trunc('month', transaction_time AT TIME ZONE 'UTC') AS DATE) AS month, transaction_type, category,
                  count(transaction_id) AS number_trans_category
           FROM ({_TYPED_OK_BOTH_SQL}) WHERE is_success AND transaction_type IS NOT NULL GROUP BY 1, 2, 3)
SELECT month, transaction_type, category, number_trans_category,
       CAST(sum(number_trans_category) OVER (PARTITION BY month, transaction_type) AS BIGINT) AS number_trans_type,
       CASE WHEN sum(number_trans_category) OVER (PARTITION BY month, transaction_type) <> 0
            THEN number_trans_category / sum(number_trans_category) OVER (PARTITION BY month, transaction_type) END AS share
FROM m
"""

MONTHLY_COHORT_RETENTION_SQL = f"""
WITH ok AS (SELECT customer_id, CAST(date_trunc('month', transaction_time AT TIME ZONE 'UTC') AS DATE) AS month
            FROM ({_FLAGGED_BOTH_SQL}) WHERE is_success AND customer_id IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort_month FROM ok GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
last AS (SELECT max(month) AS last_month FROM ok),
grid AS (SELECT cohort_month, cohort_size,
                CAST(unnest(range(0, CAST(date_diff('month', cohort_month, last_month) AS BIGINT) + 1)) AS INTEGER) AS month_offset
         FROM sizes, last),
act AS (SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, ok.month) AS INTEGER) AS month_offset,
               count(DISTINCT ok.customer_id) AS active_customers
        FROM ok JOIN c USING (customer_id) GROUP BY 1, 2)
SELECT g.cohort_month, g.month_offset, g.cohort_size, coalesce(a.active_customers, 0) AS active_customers,
       coalesce(a.active_customers, 0) / g.cohort_size AS retention
FROM grid g LEFT JOIN act a USING (cohort_month, month_offset)
"""
