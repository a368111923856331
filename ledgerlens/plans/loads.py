"""Jobs that write: loading, incremental merging, quarantine and the report bundle.

Outputs go to versioned folders (see :mod:`ledgerlens.sources.outputs`) under
``base``, by default the shared checkpoint folder of the cluster.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.time import utc_date
from ledgerlens.plans import reports
from ledgerlens.plans.quality import latest_state
from ledgerlens.sources import outputs
from ledgerlens.sources.schemas import FACT_COLUMNS, FACT_SCHEMA
from ledgerlens.sources.tables import YEARS, Tables


def ingest_transactions(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Load both yearly tables into one transaction table partitioned by UTC event date.

    Files are checked against the declared schema first; a missing column or
    another type stops the load.  Each run writes a new version, so a rerun
    replaces the loaded data instead of adding to it.
    """
    t = Tables(spark, root)
    rows = t.facts().withColumn("event_date", utc_date("transaction_time"))
    # Contiguous date ranges per task keep the file count near one per date and
    # task boundary; the id in the range key splits a heavy day across tasks.
    rows = rows.repartitionByRange("event_date", "transaction_id")
    out = outputs.job_root(spark, "ingest_transactions", root, base)
    path = outputs.write_version(rows, out, "transactions", partition_by=["event_date"])
    return spark.read.parquet(path).select(*FACT_COLUMNS, F.col("source_year").cast("int"), "event_date")


def _rank(prefix: str = ""):
    return F.struct(
        F.col(f"{prefix}transaction_time"),
        (F.col(f"{prefix}status_id") == 1).cast("int"),
        F.col(f"{prefix}status_id"),
    )


def merge_delivery(state: DataFrame | None, delivery: DataFrame) -> DataFrame:
    """Upsert one delivery into a current-state table keyed by ``transaction_id``.

    A delivered row replaces the held one only when it is later (ties prefer
    status 1, then the larger status); ``attempts`` adds up every delivered row.
    """
    incoming = latest_state(delivery.select(*FACT_COLUMNS))
    if state is None:
        return incoming
    cols = [c for c in FACT_COLUMNS if c != "transaction_id"]
    s = state.select("transaction_id", F.struct(*cols).alias("s_row"), _rank().alias("s_rank"), F.col("attempts").alias("s_att"))
    d = incoming.select("transaction_id", F.struct(*cols).alias("d_row"), _rank().alias("d_rank"), F.col("attempts").alias("d_att"))
    j = s.join(d, "transaction_id", "full")
    take_new = F.col("s_row").isNull() | (F.col("d_row").isNotNull() & (F.col("d_rank") > F.col("s_rank")))
    return j.select(
        "transaction_id",
        F.when(take_new, F.col("d_row")).otherwise(F.col("s_row")).alias("row"),
        (F.coalesce("s_att", F.lit(0)) + F.coalesce("d_att", F.lit(0))).alias("attempts"),
    ).select("transaction_id", "row.*", "attempts")


def stored_files(spark: SparkSession, t: Tables) -> DataFrame:
    """The stored files of all deliveries: ``(year, path, length, modified)``; their content is not read."""
    found = [
        spark.read.format("binaryFile").load(t.path(f"fact_transaction_{y}")).select(
            F.lit(y).alias("year"), "path", "length", F.col("modificationTime").alias("modified")
        )
        for y in YEARS
    ]
    return reduce(DataFrame.unionByName, found)


def incremental_transaction_merge(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Merge newly delivered files, the 2019 table's before the 2020 table's, into a persistent current-state table.

    Every committed state version lists the files it contains, so a file is merged
    once and files that arrive later are merged by the next run.  If a merged file
    was replaced or removed since, the state is built anew from all files.  Rows
    with a NULL id are set aside in their own output.  The final table equals
    :func:`~ledgerlens.plans.quality.latest_state` of all deliveries.
    """
    t = Tables(spark, root)
    out = outputs.job_root(spark, "incremental_transaction_merge", root, base)
    stored = stored_files(spark, t)
    current = outputs.latest_version(spark, out, "state", marker="files/_SUCCESS")
    if current and not spark.read.parquet(f"{current}/files").exceptAll(stored).isEmpty():
        current = None
    for year in YEARS:
        t.fact(year)  # checks the schema of every file
        delivered = stored.where(F.col("year") == year)
        new = delivered.exceptAll(spark.read.parquet(f"{current}/files").where(F.col("year") == year)) if current else delivered
        paths = [r.path for r in new.select("path").collect()]
        if not paths:
            continue
        delivery = spark.read.schema(FACT_SCHEMA).parquet(*paths)
        nulls = delivery.where(F.col("transaction_id").isNull())
        outputs.write_version(nulls.withColumn("delivery", F.lit(f"fact_transaction_{year}")), out, "null_ids")
        state = spark.read.parquet(f"{current}/rows") if current else None
        merged = merge_delivery(state, delivery.where(F.col("transaction_id").isNotNull()))
        path = outputs.new_version(out, "state")
        merged.write.mode("errorifexists").parquet(f"{path}/rows")
        # The list of files is written last; its marker commits the version.
        held = new.union(spark.read.parquet(f"{current}/files")) if current else new
        held.coalesce(1).write.mode("errorifexists").parquet(f"{path}/files")
        current = path
    return spark.read.parquet(f"{current}/rows").select(*FACT_COLUMNS, "attempts")


# Quarantine rules, in the order they are checked; the first failing rule is the reason.
QUARANTINE_RULES = [
    "null_transaction_id",
    "null_customer_id",
    "unknown_status",
    "unknown_scenario",
    "null_amount",
]


def quarantine_reason(facts: DataFrame, t: Tables) -> DataFrame:
    """Add ``reason``: the first failed rule, NULL for a clean row."""
    statuses = t.status.select("status_id").distinct().withColumn("_status_known", F.lit(True))
    scenarios = t.scenario.select("scenario_id").distinct().withColumn("_scenario_known", F.lit(True))
    flagged = facts.join(statuses, "status_id", "left").join(scenarios, "scenario_id", "left")
    reason = (
        F.when(F.col("transaction_id").isNull(), "null_transaction_id")
        .when(F.col("customer_id").isNull(), "null_customer_id")
        .when(F.col("_status_known").isNull(), "unknown_status")
        .when(F.col("_scenario_known").isNull(), "unknown_scenario")
        .when(F.col("charged_amount").isNull(), "null_amount")
    )
    return flagged.withColumn("reason", reason).drop("_status_known", "_scenario_known")


def quarantine_invalid_transactions(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Split both years' rows into a clean and a quarantined output; return the quarantined.

    The clean output holds its rows unchanged with ``source_year``, the quarantined
    one adds the reason.  Either may be empty.
    """
    t = Tables(spark, root)
    judged = quarantine_reason(t.facts(), t).select(*FACT_COLUMNS, "source_year", "reason")
    out = outputs.job_root(spark, "quarantine_invalid_transactions", root, base)
    outputs.write_version(judged.where("reason is null").drop("reason"), out, "clean")
    rejected = judged.where("reason is not null")
    return spark.read.schema(rejected.schema).parquet(outputs.write_version(rejected, out, "quarantined"))


def yearly_report_bundle(spark: SparkSession, root: str, year: int = 2019, base: str | None = None) -> DataFrame:
    """Run the six yearly reports for one year, write each, and return one row count per report.

    Three of them describe the same paying customers, whose profile is built and written once.
    """
    t = Tables(spark, root)
    facts = t.fact(year)  # checks the year and the declared schema before any report runs
    out = outputs.job_root(spark, "yearly_report_bundle", root, base)
    profile = reports.payment_profile(facts, t.scenario, t.status)
    profile = spark.read.schema(profile.schema).parquet(outputs.write_version(profile, out, f"customer_payment_profile_{year}"))
    built = {
        "transaction_type_share": reports.type_share(facts, t.scenario, t.status),
        "category_share_by_type": reports.category_share(facts, t.scenario, t.status),
        "top_paying_customers": reports.top_payers(facts, t.scenario),
        "customer_metric_summary": reports.metric_summary(profile),
        "scenario_count_distribution": reports.scenario_counts(profile),
        "spend_band_distribution": reports.spend_bands(profile),
    }
    counts = []
    for name, report in built.items():
        path = outputs.write_version(report, out, f"{name}_{year}")
        counts.append(
            spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("report"), F.lit(year).cast("int").alias("year"), "row_count"
            )
        )
    return reduce(DataFrame.unionByName, counts)
