"""The daily summary table that reports read, kept current as deliveries arrive.

Every run writes a folder of its own with the days that it worked out, and a list that
says which run holds each day.  A late file brings only its own days up to date; all
other days stay in the folders that hold them.  Nothing is overwritten or removed, and a
run counts once its list of files, written last, is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.time import utc_date
from ledgerlens.operators.enrich import scenario_attributes, with_success_flag
from ledgerlens.plans.loads import quarantine_reason, stored_files
from ledgerlens.sources import outputs
from ledgerlens.sources.schemas import FACT_COLUMNS, FACT_SCHEMA
from ledgerlens.sources.tables import Tables

#: With more new files than this, all days are worked out anew.
MAX_NEW_FILES = 10_000


def daily_totals(clean: DataFrame, t: Tables) -> DataFrame:
    """Attempts, successes, amount and discount per UTC day, type, category, method and platform.

    Rows equal in all fact columns count once.  A scenario whose lookup rows disagree
    on type or category counts under each pair; an unknown channel or platform is NULL.
    """
    rows = with_success_flag(clean.select(*FACT_COLUMNS).distinct(), t.status)
    full = (
        rows.join(scenario_attributes(t.scenario).distinct(), "scenario_id", "left")
        .join(t.channel.distinct(), "payment_channel_id", "left")
        .join(t.platform.distinct(), "platform_id", "left")
    )
    over_successes = lambda c: F.coalesce(F.sum(F.when(F.col("is_success"), F.col(c))), F.lit(0)).alias
    return full.groupBy(
        utc_date("transaction_time").alias("day"), "transaction_type", "category", "payment_method", "payment_platform"
    ).agg(
        F.count("*").alias("attempts"),
        F.count(F.when(F.col("is_success"), 1)).alias("successes"),
        over_successes("charged_amount")("amount"),
        over_successes("discount_value")("discount"),
    )


def _held(spark: SparkSession, run: str, table: str) -> DataFrame:
    """All rows of ``table`` as of ``run``, each day from the run that holds it."""
    days = spark.read.parquet(f"{run}/days")
    home = run.rsplit("/", 1)[0]
    folders = [f"{home}/{r.run}/{table}" for r in days.select("run").distinct().collect()]  # no more than there are days
    if not folders:
        return spark.read.parquet(f"{run}/{table}")
    rows = spark.read.parquet(*folders).withColumn("_run", F.regexp_extract("_metadata.file_path", r"/(v=[^/]+)/[^/]+/[^/]+$", 1))
    current = F.broadcast(days.select(F.col("day").alias("_day"), F.col("run").alias("_held_by")))  # a row per day
    return rows.join(current, F.col("day").eqNullSafe(F.col("_day")) & (F.col("_run") == F.col("_held_by")), "left_semi").drop("_run")


def _days_in(spark: SparkSession, new: DataFrame) -> DataFrame | None:
    """The UTC days of the rows in new files; None if the files are too many to name."""
    paths = [r.path for r in new.select("path").limit(MAX_NEW_FILES + 1).collect()]
    if len(paths) > MAX_NEW_FILES:
        return None
    return spark.read.schema(FACT_SCHEMA).parquet(*paths).select(utc_date("transaction_time").alias("day")).distinct()


def refresh_daily_mart(spark: SparkSession, root: str, base: str | None = None) -> str:
    """Bring the summary and the rejected rows up to date; returns the folder of the run that is current.

    If a file that was taken in has been replaced or removed, all days are worked out anew.
    """
    t = Tables(spark, root)
    out = outputs.job_root(spark, "daily_transaction_mart", root, base)
    facts, stored = t.facts(), stored_files(spark, t)
    current = outputs.latest_version(spark, out, "runs", marker="files/_SUCCESS")
    days = None
    if current:
        taken = spark.read.parquet(f"{current}/files")
        if taken.exceptAll(stored).isEmpty():
            new = stored.exceptAll(taken)
            if new.isEmpty():
                return current
            days = _days_in(spark, new)
    run = outputs.new_version(out, "runs")
    name = F.lit(run.rsplit("/", 1)[1]).alias("run")
    rows = facts.withColumn("day", utc_date("transaction_time"))
    if days is not None:
        days.write.parquet(f"{run}/touched")
        days = F.broadcast(spark.read.parquet(f"{run}/touched"))  # no more than the calendar has days
        first, last = days.select(F.min("day"), F.max("day")).first()
        if first is not None:  # files and row groups of other days are passed over
            rows = rows.where(F.col("transaction_time").isNull() | F.col("transaction_time").between(F.lit(first) - F.expr("interval 1 day"), F.lit(last) + F.expr("interval 2 days")))
        rows = rows.alias("r").join(days.alias("d"), F.col("r.day").eqNullSafe(F.col("d.day")), "left_semi")
    judged = quarantine_reason(rows, t)
    daily_totals(judged.where("reason is null"), t).write.parquet(f"{run}/totals")
    judged.where("reason is not null").select(*FACT_COLUMNS, "source_year", "reason", "day").write.parquet(f"{run}/rejected")
    if days is None:
        listed = spark.read.parquet(f"{run}/totals").select("day").union(spark.read.parquet(f"{run}/rejected").select("day")).distinct().select("day", name)
    else:
        before = spark.read.parquet(f"{current}/days")
        kept = before.alias("b").join(days.alias("d"), F.col("b.day").eqNullSafe(F.col("d.day")), "left_anti")
        listed = kept.union(days.select("day", name))
    listed.coalesce(1).write.parquet(f"{run}/days")
    stored.write.parquet(f"{run}/files")
    return run


def daily_transaction_mart(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """The raw yearly deliveries as a daily summary: screened, free of repeats, joined to every lookup and totalled."""
    return _held(spark, refresh_daily_mart(spark, root, base), "totals")


def rejected_transactions(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """The rows that the summary leaves out, each with its reason."""
    return _held(spark, refresh_daily_mart(spark, root, base), "rejected")


# Reference statement for DuckDB; see tests/test_reference_sql.py.
DAILY_TRANSACTION_MART_SQL = """
WITH f AS (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020),
s AS (SELECT DISTINCT scenario_id, lower(rtrim(transaction_type)) AS transaction_type, lower(rtrim(category)) AS category FROM dim_scenario),
g AS (SELECT f.*, lower(rtrim(status_description)) = 'success' AS ok FROM f JOIN dim_status USING (status_id)
      WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND charged_amount IS NOT NULL)
SELECT CAST(transaction_time AS DATE) AS day, transaction_type, category, payment_method, payment_platform,
       count(*) AS attempts, count(*) FILTER (ok) AS successes,
       CAST(coalesce(sum(charged_amount) FILTER (ok), 0) AS BIGINT) AS amount, CAST(coalesce(sum(discount_value) FILTER (ok), 0) AS BIGINT) AS discount
FROM g JOIN s USING (scenario_id) LEFT JOIN dim_payment_channel USING (payment_channel_id) LEFT JOIN dim_platform USING (platform_id)
GROUP BY 1, 2, 3, 4, 5
"""
