"""Data-quality checks: NULLs, orphan keys, copies, retries, late and off-year rows.

The facts arrive dirty: exact copies delivered again, failed attempts retried
under the same id, rows hours or days late, keys with no lookup row, lookup
text in several spellings.  These jobs measure each problem and produce the
cleaned forms (deduplicated rows, one current row per transaction).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.text import normalized
from ledgerlens.functions.time import utc_year
from ledgerlens.operators.enrich import normalized_scenarios, scenario_attributes, success_codes
from ledgerlens.operators.scan import running_max_before
from ledgerlens.sources.schemas import FACT_COLUMNS
from ledgerlens.sources.tables import YEARS, Tables

# Foreign keys of the fact tables and the lookup each must resolve in.
FOREIGN_KEYS = [
    ("scenario_id", "dim_scenario"),
    ("status_id", "dim_status"),
    ("payment_channel_id", "dim_payment_channel"),
    ("platform_id", "dim_platform"),
]


def _known_keys(t: Tables, key: str, lookup: str) -> DataFrame:
    return t.lookup(lookup).select(key).distinct().withColumn(f"_known_{key}", F.lit(True))


def data_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per yearly table: NULLs, unknown keys, negative amounts, repeated rows and ids, off-year rows."""
    t = Tables(spark, root)
    facts = t.facts()
    flagged = facts
    for key, lookup in FOREIGN_KEYS:
        flagged = flagged.join(_known_keys(t, key, lookup), key, "left")

    def unknown(key: str):
        return F.count(F.when(F.col(key).isNotNull() & F.col(f"_known_{key}").isNull(), 1))

    simple = flagged.groupBy("source_year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("transaction_id").isNull(), 1)).alias("null_transaction_id"),
        F.count(F.when(F.col("customer_id").isNull(), 1)).alias("null_customer_id"),
        F.count(F.when(F.col("scenario_id").isNull(), 1)).alias("null_scenario_id"),
        F.count(F.when(F.col("charged_amount").isNull(), 1)).alias("null_charged_amount"),
        unknown("scenario_id").alias("unknown_scenario"),
        unknown("status_id").alias("unknown_status"),
        unknown("payment_channel_id").alias("unknown_channel"),
        unknown("platform_id").alias("unknown_platform"),
        F.count(F.when(F.col("charged_amount") < 0, 1)).alias("negative_amount"),
        F.count(F.when(utc_year("transaction_time") != F.col("source_year"), 1)).alias("off_year_rows"),
    )
    # One shuffle on (year, id): the full-row grouping and the per-id grouping
    # both reuse that clustering.  Rows without an id are spread by all their columns.
    place = F.coalesce("transaction_id", F.xxhash64(*FACT_COLUMNS)).alias("_place")
    clustered = facts.select("*", place).repartition("source_year", "_place")
    full_rows = clustered.groupBy("source_year", "_place", *FACT_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
    per_id = full_rows.groupBy("source_year", "_place", "transaction_id").agg(F.sum("c").alias("copies"), F.sum(F.col("c") - 1).alias("extra"))
    repeats = per_id.groupBy("source_year").agg(
        F.sum("extra").cast("long").alias("repeated_rows"),
        F.count(F.when(F.col("transaction_id").isNotNull() & (F.col("copies") > 1), 1)).alias("repeated_ids"),
    )
    # A year without rows has a row of zeros.
    years = spark.createDataFrame([(y,) for y in YEARS], "source_year int")
    counts = [c for c in simple.columns if c not in ("source_year", "off_year_rows")] + ["repeated_rows", "repeated_ids", "off_year_rows"]
    return years.join(simple, "source_year", "left").join(repeats, "source_year", "left").select(
        "source_year", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts]
    )


def orphan_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Key values in the fact tables with no lookup row, with row counts per year.

    One scan aggregates rows per combination of the four keys and the year
    (a few thousand combinations), which are then regrouped by single key.
    """
    t = Tables(spark, root)
    combos = t.facts().groupBy("source_year", *[k for k, _ in FOREIGN_KEYS]).agg(
        F.count(F.lit(1)).alias("c")
    )

    def stacked(*keys: str):
        return F.explode(F.array(*[F.struct(F.lit(k).alias("key_column"), F.col(k).cast("long").alias("key_value")) for k in keys]))

    single = combos.select("source_year", "c", stacked(*[k for k, _ in FOREIGN_KEYS]).alias("k")).select("source_year", "c", "k.*")
    per_value = single.where(F.col("key_value").isNotNull()).groupBy("key_column", "key_value").agg(
        *[F.sum(F.when(F.col("source_year") == y, F.col("c")).otherwise(0)).cast("long").alias(f"rows_{y}") for y in YEARS]
    )
    known = reduce(DataFrame.unionByName, [t.lookup(name).select(stacked(k).alias("k")).select("k.*") for k, name in FOREIGN_KEYS])
    return per_value.join(known, ["key_column", "key_value"], "left_anti")


def duplicate_transaction_report(spark: SparkSession, root: str) -> DataFrame:
    """Transaction ids on more than one row across both years, with how the copies differ."""
    t = Tables(spark, root)
    facts = t.facts().where(F.col("transaction_id").isNotNull()).repartition("transaction_id")
    rows = facts.groupBy(*FACT_COLUMNS).agg(
        F.count(F.lit(1)).alias("c"), F.collect_set("source_year").alias("ys")
    )
    per_id = rows.groupBy("transaction_id").agg(
        F.sum("c").alias("copies"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.array_sort(F.collect_set("status_id")).alias("statuses"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("ys")))).alias("years"),
        F.min("transaction_time").alias("first_time"),
        F.max("transaction_time").alias("last_time"),
    )
    return per_id.where(F.col("copies") > 1).select(
        "transaction_id",
        F.col("copies").cast("long"),
        F.col("distinct_rows").cast("long"),
        "statuses",
        F.col("years").cast("array<int>"),
        "first_time",
        "last_time",
    )


def deduplicate(facts: DataFrame) -> DataFrame:
    """Distinct rows over the eleven fact columns; map-side partial aggregation drops local copies first."""
    return facts.select(*FACT_COLUMNS).distinct()


def deduplicated_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Both years' transactions with exact copies collapsed; retries stay."""
    return deduplicate(Tables(spark, root).facts())


def latest_state(facts: DataFrame) -> DataFrame:
    """One row per non-NULL transaction id: the latest attempt, success preferred on equal times.

    ``max_by`` keeps one struct per id and merges partially per task, so the
    shuffle carries at most one row per id and task.
    """
    rank = F.struct(
        F.col("transaction_time"),
        (F.col("status_id") == 1).cast("int"),
        F.col("status_id"),
    )
    return (
        facts.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(
            F.max_by(F.struct(*[c for c in FACT_COLUMNS if c != "transaction_id"]), rank).alias("row"),
            F.count(F.lit(1)).alias("attempts"),
        )
        .select("transaction_id", "row.*", "attempts")
    )


def latest_transaction_state(spark: SparkSession, root: str) -> DataFrame:
    """One current row per transaction id across both years, as an upsert target holds it."""
    return latest_state(Tables(spark, root).facts().select(*FACT_COLUMNS))


def amount_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose charged amount is not the original price minus the discount."""
    facts = Tables(spark, root).facts()
    expected = F.col("original_price") - F.col("discount_value")
    return facts.where(
        F.col("original_price").isNotNull()
        & F.col("discount_value").isNotNull()
        & F.col("charged_amount").isNotNull()
        & (F.col("charged_amount") != expected)
    ).select(
        "transaction_id",
        "source_year",
        "original_price",
        "discount_value",
        "charged_amount",
        (F.col("charged_amount") - expected).alias("difference"),
    )


def year_boundary_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Rows filed under one year's table but stamped in another UTC year."""
    facts = Tables(spark, root).facts().withColumn("event_year", utc_year("transaction_time"))
    return (
        facts.where(F.col("event_year") != F.col("source_year"))
        .groupBy("source_year", "event_year")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("transaction_time").alias("earliest"),
            F.max("transaction_time").alias("latest"),
        )
        .select(F.col("source_year").cast("int"), F.col("event_year").cast("int"), "rows", "earliest", "latest")
    )


# Lookup text columns checked for spelling variants, as table.column.
SPELLING_COLUMNS = [
    ("dim_scenario", "transaction_type"),
    ("dim_scenario", "category"),
    ("dim_status", "status_description"),
    ("dim_payment_channel", "payment_method"),
    ("dim_platform", "payment_platform"),
]


def lookup_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Lookup values written in two or more spellings of case or trailing spaces."""
    t = Tables(spark, root)
    parts = []
    for table, column in SPELLING_COLUMNS:
        values = t.lookup(table).where(F.col(column).isNotNull())
        parts.append(
            values.groupBy(normalized(column).alias("normalized_value"))
            .agg(
                F.array_sort(F.collect_set(column)).alias("spellings"),
                F.count(F.lit(1)).alias("lookup_rows"),
            )
            .where(F.size("spellings") >= 2)
            .select(F.lit(f"{table}.{column}").alias("column_name"), "normalized_value", "spellings", "lookup_rows")
        )
    return reduce(DataFrame.unionByName, parts)


def duplicate_lookup_keys(spark: SparkSession, root: str) -> DataFrame:
    """Lookup keys listed more than once, and whether those rows are identical."""
    t = Tables(spark, root)
    parts = []
    for table in ["dim_scenario", "dim_status", "dim_payment_channel", "dim_platform"]:
        lookup = t.lookup(table)
        key = lookup.columns[0]
        parts.append(
            lookup.groupBy(key)
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.countDistinct(F.struct(*lookup.columns)).alias("_variants"),
            )
            .where(F.col("rows") > 1)
            .select(
                F.lit(table).alias("table_name"),
                F.col(key).cast("long").alias("key_value"),
                "rows",
                (F.col("_variants") == 1).alias("identical"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def normalized_scenario_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The scenario lookup with one spelling per type and category."""
    return normalized_scenarios(Tables(spark, root).scenario)


_ROWS_PER_SCAN_BUCKET = 1_000_000


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    """How late rows arrive relative to rows stored before them in the same file.

    Lateness is the greatest earlier ``transaction_time`` of the file minus the
    row's own.  The running maximum is scanned per (file, block of a million
    rows) with the maxima of earlier blocks carried in, so a large file is not
    scanned by one task.
    """
    t = Tables(spark, root)
    parts = []
    for year in YEARS:
        rows = t.fact(year).select(
            "transaction_time",
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.row_index").alias("_row"),
        ).withColumn("source_year", F.lit(year))
        parts.append(rows)
    rows = reduce(DataFrame.unionByName, parts).withColumn(
        "_block", F.floor(F.col("_row") / _ROWS_PER_SCAN_BUCKET)
    )
    scanned = running_max_before(rows, ["_file"], "_block", "_row", "transaction_time", "_max_before")
    late_us = F.unix_micros("_max_before") - F.unix_micros("transaction_time")
    lateness = F.when(late_us > 0, late_us).otherwise(F.lit(0))
    with_late = scanned.withColumn("_late_us", lateness)
    bucket = (
        F.when(F.col("_late_us") == 0, "on time")
        .when(F.col("_late_us") < 3_600_000_000, "under 1 hour")
        .when(F.col("_late_us") < 86_400_000_000, "1 hour to 1 day")
        .otherwise("1 day or more")
    )
    return (
        with_late.groupBy(F.col("source_year").cast("int").alias("source_year"), bucket.alias("bucket"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.floor(F.max("_late_us") / 1_000_000).cast("long").alias("max_lateness_seconds"),
        )
    )


def restated_counts(facts: DataFrame, scenario: DataFrame, status: DataFrame, years: tuple[int, ...] = YEARS) -> DataFrame:
    """How each year's reported count per transaction type turns into the number of distinct rows of that year.

    ``facts`` has ``source_year``.  Equal rows are brought together once, with their
    number in each year's table; every figure is a sum over these.
    """
    codes = success_codes(status).groupBy("status_id").agg(F.count("*").alias("_codes"))
    types = scenario_attributes(scenario).groupBy("scenario_id", "transaction_type").agg(F.count("*").alias("_listed"))
    held = lambda y: F.col(f"_in_{y}")
    distinct = (
        facts.where("transaction_id is not null")
        .join(codes.select("status_id"), "status_id", "left_semi")
        .groupBy(*FACT_COLUMNS)
        .agg(*[F.count(F.when(F.col("source_year") == y, 1)).alias(f"_in_{y}") for y in years])
    )
    rows = distinct.join(codes, "status_id").join(types, "scenario_id", "left").withColumn("_year", utc_year("transaction_time"))
    repeats = F.col("_codes") * F.coalesce("_listed", F.lit(1))
    sums = []
    for y in years:
        of_year = F.col("_year") == y
        sums.append(F.struct(
            F.lit(y).alias("year"),
            F.sum(held(y) * repeats).alias("reported"),
            F.sum(held(y) * (repeats - 1)).alias("lookup_repeats"),
            F.sum(F.greatest(held(y) - 1, F.lit(0))).alias("delivery_repeats"),
            F.count(F.when((held(y) > 0) & ~of_year, 1)).alias("other_year"),
            F.count(F.when((held(y) == 0) & of_year, 1)).alias("filed_elsewhere"),
            F.count(F.when(of_year, 1)).alias("corrected"),
        ).alias(f"_{y}"))
    by_type = rows.groupBy("transaction_type").agg(*sums)
    each = by_type.select("transaction_type", F.explode(F.array(*[f"_{y}" for y in years])).alias("r"))
    return each.select("r.year", "transaction_type", *[f"r.{c}" for c in ("reported", "lookup_repeats", "delivery_repeats", "other_year", "filed_elsewhere", "corrected")]).where(
        "reported > 0 or corrected > 0"
    )


def yearly_report_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Per year and type, the reported transaction count, what repeats and misfiled rows add to it, and the correct one."""
    t = Tables(spark, root)
    return restated_counts(t.facts(), t.scenario, t.status)


# --- reference SQL (DuckDB dialect) -------------------------------------------

_BOTH_YEARS_SQL = """
  SELECT *, 2019 AS source_year FROM fact_transaction_2019
  UNION ALL SELECT *, 2020 AS source_year FROM fact_transaction_2020
"""

ORPHAN_KEY_REPORT_SQL = f"""
WITH f AS ({_BOTH_YEARS_SQL}),
k AS (
  SELECT 'scenario_id' AS key_column, scenario_id AS key_value, source_year FROM f
    WHERE scenario_id IS NOT NULL AND scenario_id NOT IN (SELECT scenario_id FROM dim_scenario WHERE scenario_id IS NOT NULL)
  UNION ALL SELECT 'status_id', status_id, source_year FROM f
    WHERE status_id IS NOT NULL AND status_id NOT IN (SELECT status_id FROM dim_status)
  UNION ALL SELECT 'payment_channel_id', payment_channel_id, source_year FROM f
    WHERE payment_channel_id IS NOT NULL AND payment_channel_id NOT IN (SELECT payment_channel_id FROM dim_payment_channel)
  UNION ALL SELECT 'platform_id', platform_id, source_year FROM f
    WHERE platform_id IS NOT NULL AND platform_id NOT IN (SELECT platform_id FROM dim_platform))
SELECT key_column, CAST(key_value AS BIGINT) AS key_value,
       CAST(count(*) FILTER (WHERE source_year = 2019) AS BIGINT) AS rows_2019,
       CAST(count(*) FILTER (WHERE source_year = 2020) AS BIGINT) AS rows_2020
FROM k GROUP BY 1, 2
"""

DEDUPLICATED_TRANSACTIONS_SQL = """
SELECT DISTINCT * FROM (SELECT * FROM fact_transaction_2019 UNION ALL SELECT * FROM fact_transaction_2020)
"""

AMOUNT_RECONCILIATION_SQL = f"""
SELECT transaction_id, source_year, original_price, discount_value, charged_amount,
       charged_amount - (original_price - discount_value) AS difference
FROM ({_BOTH_YEARS_SQL})
WHERE charged_amount <> original_price - discount_value
"""

YEAR_BOUNDARY_MISMATCHES_SQL = f"""
SELECT source_year, CAST(year(transaction_time AT TIME ZONE 'UTC') AS INTEGER) AS event_year, count(*) AS rows,
       min(transaction_time) AS earliest, max(transaction_time) AS latest
FROM ({_BOTH_YEARS_SQL})
WHERE year(transaction_time AT TIME ZONE 'UTC') <> source_year
GROUP BY 1, 2
"""

DUPLICATE_LOOKUP_KEYS_SQL = """
SELECT 'dim_scenario' AS table_name, CAST(scenario_id AS BIGINT) AS key_value, count(*) AS rows,
       count(DISTINCT (scenario_id, transaction_type, sub_category, category)) = 1 AS identical
FROM dim_scenario GROUP BY scenario_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_status', status_id, count(*), count(DISTINCT (status_id, status_description)) = 1
FROM dim_status GROUP BY status_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_payment_channel', payment_channel_id, count(*), count(DISTINCT (payment_channel_id, payment_method)) = 1
FROM dim_payment_channel GROUP BY payment_channel_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_platform', platform_id, count(*), count(DISTINCT (platform_id, payment_platform)) = 1
FROM dim_platform GROUP BY platform_id HAVING count(*) > 1
"""

NORMALIZED_SCENARIO_LOOKUP_SQL = """
SELECT DISTINCT scenario_id, lower(rtrim(transaction_type)) AS transaction_type, sub_category,
       lower(rtrim(category)) AS category
FROM dim_scenario
"""

DATA_QUALITY_SUMMARY_SQL = f"""
WITH f AS ({_BOTH_YEARS_SQL}),
s AS (
  SELECT source_year, count(*) AS rows,
    count(*) FILTER (WHERE transaction_id IS NULL) AS null_transaction_id,
    count(*) FILTER (WHERE customer_id IS NULL) AS null_customer_id,
    count(*) FILTER (WHERE scenario_id IS NULL) AS null_scenario_id,
    count(*) FILTER (WHERE charged_amount IS NULL) AS null_charged_amount,
    count(*) FILTER (WHERE scenario_id IS NOT NULL AND scenario_id NOT IN (SELECT scenario_id FROM dim_scenario)) AS unknown_scenario,
    count(*) FILTER (WHERE status_id IS NOT NULL AND status_id NOT IN (SELECT status_id FROM dim_status)) AS unknown_status,
    count(*) FILTER (WHERE payment_channel_id IS NOT NULL AND payment_channel_id NOT IN (SELECT payment_channel_id FROM dim_payment_channel)) AS unknown_channel,
    count(*) FILTER (WHERE platform_id IS NOT NULL AND platform_id NOT IN (SELECT platform_id FROM dim_platform)) AS unknown_platform,
    count(*) FILTER (WHERE charged_amount < 0) AS negative_amount,
    count(*) FILTER (WHERE year(transaction_time AT TIME ZONE 'UTC') <> source_year) AS off_year_rows
  FROM f GROUP BY 1),
d AS (SELECT source_year, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM f) GROUP BY 1),
i AS (SELECT source_year, count(*) AS repeated_ids FROM (
        SELECT source_year, transaction_id FROM f WHERE transaction_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1) GROUP BY 1)
SELECT CAST(s.source_year AS INTEGER) AS source_year, s.rows, null_transaction_id, null_customer_id, null_scenario_id,
       null_charged_amount, unknown_scenario, unknown_status, unknown_channel, unknown_platform, negative_amount,
       s.rows - d.distinct_rows AS repeated_rows, coalesce(i.repeated_ids, 0) AS repeated_ids, off_year_rows
FROM s JOIN d USING (source_year) LEFT JOIN i USING (source_year)
"""

DUPLICATE_TRANSACTION_REPORT_SQL = f"""
WITH f AS ({_BOTH_YEARS_SQL})
SELECT transaction_id, count(*) AS copies,
       count(DISTINCT (transaction_id, customer_id, scenario_id, payment_channel_id, promotion_id, platform_id, status_id,
                       original_price, discount_value, charged_amount, transaction_time)) AS distinct_rows,
       list_sort(list(DISTINCT status_id)) AS statuses, list_sort(list(DISTINCT CAST(source_year AS INTEGER))) AS years,
       min(transaction_time) AS first_time, max(transaction_time) AS last_time
FROM f WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
"""

LOOKUP_SPELLING_VARIANTS_SQL = """
WITH v AS (
  SELECT 'dim_scenario.transaction_type' AS column_name, transaction_type AS raw FROM dim_scenario
  UNION ALL SELECT 'dim_scenario.category', category FROM dim_scenario
  UNION ALL SELECT 'dim_status.status_description', status_description FROM dim_status
  UNION ALL SELECT 'dim_payment_channel.payment_method', payment_method FROM dim_payment_channel
  UNION ALL SELECT 'dim_platform.payment_platform', payment_platform FROM dim_platform)
SELECT column_name, lower(rtrim(raw)) AS normalized_value, list_sort(list(DISTINCT raw)) AS spellings, count(*) AS lookup_rows
FROM v WHERE raw IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT raw) >= 2
"""

YEARLY_REPORT_RESTATEMENT_SQL = f"""
WITH f AS (SELECT *, 2019 AS filed FROM fact_transaction_2019 UNION ALL SELECT *, 2020 FROM fact_transaction_2020),
ok AS (SELECT f.* FROM f WHERE transaction_id IS NOT NULL
       AND status_id IN (SELECT status_id FROM dim_status WHERE lower(rtrim(status_description)) = 'success')),
reported AS (SELECT filed AS year, lower(rtrim(transaction_type)) AS transaction_type, count(transaction_id) AS reported
             FROM f JOIN dim_status USING (status_id) LEFT JOIN dim_scenario USING (scenario_id)
             WHERE lower(rtrim(status_description)) = 'success' GROUP BY 1, 2),
typed AS (SELECT ok.*, transaction_type FROM ok LEFT JOIN (SELECT DISTINCT scenario_id, lower(rtrim(transaction_type)) AS transaction_type FROM dim_scenario) USING (scenario_id)),
stored AS (SELECT filed AS year, transaction_type, count(*) AS n FROM typed GROUP BY 1, 2),
single AS (SELECT DISTINCT * FROM typed),
kept AS (SELECT filed AS year, transaction_type, count(*) AS n, count(*) FILTER (year(transaction_time AT TIME ZONE 'UTC') <> filed) AS other_year FROM single GROUP BY 1, 2),
apart AS (SELECT DISTINCT * EXCLUDE (filed) FROM typed),
correct AS (SELECT year(transaction_time AT TIME ZONE 'UTC') AS year, transaction_type, count(*) AS corrected FROM apart GROUP BY 1, 2),
keys AS (SELECT year, transaction_type FROM reported UNION SELECT year, transaction_type FROM correct WHERE year IN (2019, 2020)),
j AS (SELECT k.year, k.transaction_type, coalesce(r.reported, 0) AS reported, coalesce(s.n, 0) AS stored, coalesce(d.n, 0) AS kept,
             coalesce(d.other_year, 0) AS other_year, coalesce(c.corrected, 0) AS corrected
      FROM keys k
      LEFT JOIN reported r ON r.year = k.year AND r.transaction_type IS NOT DISTINCT FROM k.transaction_type
      LEFT JOIN stored s ON s.year = k.year AND s.transaction_type IS NOT DISTINCT FROM k.transaction_type
      LEFT JOIN kept d ON d.year = k.year AND d.transaction_type IS NOT DISTINCT FROM k.transaction_type
      LEFT JOIN correct c ON c.year = k.year AND c.transaction_type IS NOT DISTINCT FROM k.transaction_type)
SELECT CAST(year AS INTEGER) AS year, transaction_type, reported, reported - stored AS lookup_repeats, stored - kept AS delivery_repeats, other_year,
       corrected - kept + other_year AS filed_elsewhere, corrected
FROM j WHERE reported > 0 OR corrected > 0
"""
