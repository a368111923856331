"""Streaming jobs: ingest, deduplication, running counts, upserts and alerts.

Both fact tables are read as one file stream (up to a number of bytes per
micro-batch) under the declared schema.  Progress lives in a checkpoint under the shared
checkpoint folder, so a stopped job restarts where it left off.  Each job runs
until the available files are consumed (``availableNow``) and returns the
sink's final content.

Sinks never delete:

* append jobs use Spark's file sink, whose commit log makes each micro-batch
  land exactly once;
* aggregate jobs write what each micro-batch changed as a new version tagged with
  the batch id, and a re-executed batch writes the same content again.  At the end
  of a run the newest row of each key goes to a new state table, which later runs
  start from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.stats import safe_ratio
from ledgerlens.functions.text import percent_label
from ledgerlens.functions.time import hour_start, utc_date
from ledgerlens.operators.enrich import (
    PAYMENT,
    scenario_attributes,
    status_verdicts,
    success_codes,
)
from ledgerlens.operators.nearby import next_event_time
from ledgerlens.plans.incidents import DAY_SECONDS, distinct_outcomes
from ledgerlens.plans.reports import spend_bands
from ledgerlens.sources import outputs
from ledgerlens.sources.schemas import FACT_COLUMNS, FACT_SCHEMA
from ledgerlens.sources.tables import YEARS, Tables

# Bump when a job's state layout changes, so old checkpoints are not reused.
STATE_VERSION = "s2"

#: A micro-batch takes up files of about so many bytes in all, and one file at least.
BATCH_BYTES = 256 << 30


def stream_facts(spark: SparkSession, root: str, years=YEARS) -> DataFrame:
    """The fact tables of ``years`` as one file stream with ``source_year``.

    Existing files are checked against the declared schema before the stream
    starts; a drifted file stops the job instead of being coerced.
    """
    t = Tables(spark, root)
    for y in years:
        t.fact(y)
    names = ",".join(str(y) for y in years)
    pattern = f"{root.rstrip('/')}/fact_transaction_{{{names}}}.parquet"
    return (
        spark.readStream.schema(FACT_SCHEMA)
        .option("maxBytesPerTrigger", BATCH_BYTES)
        .parquet(pattern)
        .withColumn(
            "source_year",
            F.regexp_extract(F.col("_metadata.file_path"), r"fact_transaction_(\d{4})", 1).cast("int"),
        )
    )


def _paths(spark: SparkSession, job: str, root: str, base: str | None):
    home = f"{outputs.job_root(spark, job, root, base)}/{STATE_VERSION}"
    return f"{home}/checkpoint", f"{home}/sink"


def _run_append(df: DataFrame, checkpoint: str, sink: str) -> None:
    q = (
        df.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", sink)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def _run_versioned(df: DataFrame, checkpoint: str, sink: str, mode: str) -> None:
    """Run ``df`` and keep what each micro-batch puts out, with its number, as a version of its own."""

    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("_batch", F.lit(batch_id).cast("long"))
        outputs.write_version(tagged, sink, f"batch={batch_id:012d}")

    q = (
        df.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .outputMode(mode)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def _committed(spark: SparkSession, sink: str, kind: str, after: str = "") -> list[tuple[str, str]]:
    """(number, committed version path) of the ``kind`` folders numbered above ``after``, in order."""
    fs, p = outputs._fs(spark, sink)
    if not fs.exists(p):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(p)]
    numbers = sorted(n.removeprefix(f"{kind}=") for n in names if n.startswith(f"{kind}="))
    found = [(n, outputs.latest_version(spark, sink, f"{kind}={n}")) for n in numbers if n > after]
    return [(n, path) for n, path in found if path]


def _latest(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """The last micro-batch's output, for jobs that put out their complete result."""
    committed = _committed(spark, sink, "batch")
    return spark.read.parquet(committed[-1][1]).drop("_batch") if committed else spark.createDataFrame([], schema)


def _upserted(spark: SparkSession, sink: str, schema: str, keys: list[str]) -> DataFrame:
    """The newest row of each key, from the last state table and the micro-batches since."""
    empty = spark.createDataFrame([], schema)
    states = _committed(spark, sink, "state")
    state = spark.read.parquet(states[-1][1]) if states else empty
    changes = _committed(spark, sink, "batch", after=states[-1][0] if states else "")
    if not changes:
        return state
    changed = spark.read.parquet(*[path for _, path in changes])
    values = [c for c in empty.columns if c not in keys]
    newest = (
        state.withColumn("_batch", F.lit(-1).cast("long")).unionByName(changed)
        .groupBy(*keys).agg(F.max_by(F.struct(*values), "_batch").alias("_values"))
        .select(*keys, "_values.*")
    )
    return spark.read.parquet(outputs.write_version(newest, sink, f"state={changes[-1][0]}"))


def stream_transaction_ingest(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Ingest every fact file exactly once into a Parquet table with ``source_year``."""
    checkpoint, sink = _paths(spark, "stream_transaction_ingest", root, base)
    _run_append(stream_facts(spark, root).select(*FACT_COLUMNS, "source_year"), checkpoint, sink)
    return spark.read.parquet(sink).select(*FACT_COLUMNS, "source_year")


def stream_dedup_transactions(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Stream both years and drop exact repeated rows, however late the copy.

    Without a watermark every distinct row stays in the state store, which is
    what "whatever their delay" requires; use the RocksDB state store provider
    for large inputs.
    """
    checkpoint, sink = _paths(spark, "stream_dedup_transactions", root, base)
    rows = stream_facts(spark, root).select(*FACT_COLUMNS).dropDuplicates(FACT_COLUMNS)
    _run_append(rows, checkpoint, sink)
    return spark.read.parquet(sink).select(*FACT_COLUMNS)


def _successful_typed_stream(spark, root, years, distinct_lookup_rows: bool) -> DataFrame:
    t = Tables(spark, root)
    facts = stream_facts(spark, root, years)
    ok = facts.join(success_codes(t.status), "status_id", "inner")
    return ok.join(scenario_attributes(t.scenario, distinct_lookup_rows), "scenario_id", "left")


def stream_type_counts(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Running count of 2019 successful transactions per type; the final state equals the batch report."""
    checkpoint, sink = _paths(spark, "stream_type_counts", root, base)
    typed = _successful_typed_stream(spark, root, [2019], False)
    counts = typed.groupBy("transaction_type").agg(F.count("transaction_id").alias("num_trans"))
    _run_versioned(counts, checkpoint, sink, "complete")
    final = _latest(spark, sink, "transaction_type string, num_trans long")
    total = final.select(F.coalesce(F.sum("num_trans"), F.lit(0)).cast("long")).scalar()
    return final.select(
        "transaction_type", "num_trans", total.alias("total_trans"), percent_label("num_trans", total).alias("pct")
    )


def stream_hourly_type_counts(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Hourly event-time attempts and successes per type; late rows count in their own hour."""
    checkpoint, sink = _paths(spark, "stream_hourly_type_counts", root, base)
    t = Tables(spark, root)
    rows = (
        stream_facts(spark, root)
        .join(status_verdicts(t.status), "status_id", "left")
        .join(scenario_attributes(t.scenario, True), "scenario_id", "left")
    )
    counts = rows.groupBy(hour_start("transaction_time").alias("window_start"), "transaction_type").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("is_success"), 1)).alias("successes"),
    )
    _run_versioned(counts, checkpoint, sink, "update")
    return _upserted(spark, sink, "window_start timestamp, transaction_type string, attempts long, successes long", ["window_start", "transaction_type"])


def stream_customer_totals_upsert(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Per-customer successful payment count, total and last time, upserted as the stream advances."""
    checkpoint, sink = _paths(spark, "stream_customer_totals_upsert", root, base)
    pay = _successful_typed_stream(spark, root, YEARS, True).where(
        (F.col("transaction_type") == PAYMENT) & F.col("customer_id").isNotNull()
    )
    totals = pay.groupBy("customer_id").agg(
        F.count("transaction_id").alias("number_trans"),
        F.sum("charged_amount").alias("total_amount"),
        F.max("transaction_time").alias("last_time"),
    )
    _run_versioned(totals, checkpoint, sink, "update")
    return _upserted(spark, sink, "customer_id long, number_trans long, total_amount long, last_time timestamp", ["customer_id"])


def stream_spend_band_counts(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Paying customers of 2019 per one-million spend band, from continuously upserted totals."""
    checkpoint, sink = _paths(spark, "stream_spend_band_counts", root, base)
    pay = _successful_typed_stream(spark, root, [2019], False).where(F.col("transaction_type") == PAYMENT)
    totals = pay.groupBy("customer_id").agg(F.sum("charged_amount").alias("total_amount"))
    _run_versioned(totals, checkpoint, sink, "update")
    return spend_bands(_upserted(spark, sink, "customer_id long, total_amount long", ["customer_id"]))


def stream_failure_rate_alerts(
    spark: SparkSession, root: str, base: str | None = None, min_attempts: int = 20, min_rate: float = 0.4
) -> DataFrame:
    """Hourly windows where failed attempts (status below 0) reach ``min_rate`` of at least ``min_attempts``."""
    checkpoint, sink = _paths(spark, "stream_failure_rate_alerts", root, base)
    counts = stream_facts(spark, root).groupBy(hour_start("transaction_time").alias("window_start")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("status_id") < 0, 1)).alias("failures"),
    )
    _run_versioned(counts, checkpoint, sink, "update")
    final = _upserted(spark, sink, "window_start timestamp, attempts long, failures long", ["window_start"])
    rated = final.withColumn("failure_rate", safe_ratio("failures", "attempts"))
    return rated.where((F.col("attempts") >= min_attempts) & (F.col("failure_rate") >= min_rate))


def stream_daily_active_customers(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Distinct customers and successful transactions per UTC day, from the stream.

    The stream keeps one row per (day, customer) with its successful count;
    distinct customers per day are counted from that table when read.
    """
    checkpoint, sink = _paths(spark, "stream_daily_active_customers", root, base)
    t = Tables(spark, root)
    ok = stream_facts(spark, root).join(success_codes(t.status), "status_id", "inner")
    pairs = ok.groupBy(utc_date("transaction_time").alias("event_date"), "customer_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    _run_versioned(pairs, checkpoint, sink, "update")
    final = _upserted(spark, sink, "event_date date, customer_id long, n long", ["event_date", "customer_id"])
    return final.groupBy("event_date").agg(
        F.count("customer_id").alias("active_customers"), F.sum("n").cast("long").alias("successful_transactions")
    )


def failed_payment_outcomes(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """What has become of every failed transaction so far; can be read while the stream runs.

    A failure is recovered by the customer's next success in the same scenario within a
    day.  Until the newest transaction is more than a day later it is open, then lost.
    """
    _, sink = _paths(spark, "stream_failed_payment_recovery", root, base)
    columns = ["transaction_id", "customer_id", "scenario_id", "status_id", "charged_amount", "transaction_time"]
    read = lambda kind: [path for _, path in _committed(spark, sink, kind)]
    if not (changes := read("outcomes")):
        return spark.createDataFrame([], FACT_SCHEMA).select(*columns, F.lit(None).cast("timestamp").alias("recovered_at"), F.lit("").alias("outcome"))
    newest = spark.read.parquet(*read("clock")).select(F.max("newest")).scalar()
    # More successes can only bring a recovery forward, so the earliest one found is right in any order.
    found = spark.read.parquet(*changes).groupBy(*FACT_COLUMNS).agg(F.min("recovered_at").alias("recovered_at"))
    late = F.unix_micros(newest) - F.unix_micros("transaction_time") > DAY_SECONDS * 1_000_000
    outcome = F.when(F.col("recovered_at").isNotNull(), "recovered").when(late, "lost").otherwise("open")
    return found.select(*columns, "recovered_at", outcome.alias("outcome"))


def stream_failed_payment_recovery(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Follow failed transactions until the customer makes them good or a day has passed.

    Each micro-batch keeps its failures and successes, and works out anew the failures
    that its rows can bear on, from what was kept within a day of them.  A late success so
    corrects an earlier outcome, however late it is, and a batch that is run again after a
    stop finds the same.
    """
    checkpoint, sink = _paths(spark, "stream_failed_payment_recovery", root, base)
    status = Tables(spark, root).status

    def follow(batch: DataFrame, batch_id: int) -> None:
        number, write = f"{batch_id:012d}", lambda df, kind: outputs.write_version(df, sink, f"{kind}={number}")
        write(batch.agg(F.max("transaction_time").alias("newest")), "clock")
        new = spark.read.parquet(write(distinct_outcomes(batch, status), "events"))
        first, last = new.agg(F.min(F.unix_micros("transaction_time")), F.max(F.unix_micros("transaction_time"))).first()
        if first is None:
            return
        day, at = DAY_SECONDS * 1_000_000, lambda micros: F.timestamp_micros(F.lit(micros))
        near = F.col("transaction_time").between(at(first - day), at(last + day))
        kept = spark.read.parquet(*[path for _, path in _committed(spark, sink, "events")]).where(near)
        keys = ["customer_id", "scenario_id"]
        together = kept.join(new.select(*keys).distinct(), keys, "left_semi").distinct()
        answered = next_event_time(together, keys, "transaction_time", "is_failure", "is_success", DAY_SECONDS, "recovered_at")
        write(answered.where(F.col("transaction_time") <= at(last)).select(*FACT_COLUMNS, "recovered_at"), "outcomes")

    query = (
        stream_facts(spark, root).select(*FACT_COLUMNS).writeStream.foreachBatch(follow)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return failed_payment_outcomes(spark, root, base)
