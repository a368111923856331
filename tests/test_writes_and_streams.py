"""Write jobs and streaming jobs end in the same state as their batch forms."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import breakdowns, customers, loads, quality, reports
from ledgerlens.sources import outputs
from ledgerlens.sources.schemas import FACT_COLUMNS
from ledgerlens.sources.tables import SchemaMismatch, Tables
from ledgerlens.streaming import jobs


def multiset(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_incremental_merge_equals_latest_state_and_is_idempotent(spark, sf001, scratch):
    merged = loads.incremental_transaction_merge(spark, sf001, base=scratch)
    latest = quality.latest_transaction_state(spark, sf001)
    key = ["transaction_id", "transaction_time", "status_id", "attempts"]
    assert multiset(merged, key) == multiset(latest, key)
    again = loads.incremental_transaction_merge(spark, sf001, base=scratch)
    assert multiset(again, key) == multiset(merged, key)


def copy_tables(source: str, target: str, as_folder: str) -> None:
    """Copy the star schema; the table ``as_folder`` becomes a folder to which files can be added."""
    for name in ["fact_transaction_2019", "fact_transaction_2020", "dim_scenario", "dim_status", "dim_payment_channel", "dim_platform"]:
        path = os.path.join(target, f"{name}.parquet")
        if name == as_folder:
            os.mkdir(path)
            path = os.path.join(path, "part-0.parquet")
        shutil.copyfile(os.path.join(source, f"{name}.parquet"), path)


def test_merge_takes_up_later_and_replaced_files(spark, sf001, scratch, tmp_path):
    copy_tables(sf001, str(tmp_path), "fact_transaction_2020")
    check = lambda: multiset(loads.incremental_transaction_merge(spark, str(tmp_path), base=scratch)) == multiset(
        quality.latest_transaction_state(spark, str(tmp_path))
    )
    assert check()
    later = os.path.join(tmp_path, "fact_transaction_2020.parquet", "part-1.parquet")
    shutil.copyfile(os.path.join(sf001, "fact_transaction_2019.parquet"), later)
    assert check() and check()
    shutil.copyfile(os.path.join(sf001, "fact_transaction_2020.parquet"), later)
    assert check()


@pytest.mark.parametrize("change", ["missing", "type"])
def test_one_bad_file_among_several_is_rejected(spark, sf001, tmp_path, change):
    copy_tables(sf001, str(tmp_path), "fact_transaction_2020")
    rows = spark.read.parquet(os.path.join(sf001, "fact_transaction_2020.parquet"))
    bad = rows.drop("charged_amount") if change == "missing" else rows.withColumn("charged_amount", F.col("charged_amount").cast("string"))
    bad.coalesce(1).write.mode("append").parquet(os.path.join(tmp_path, "fact_transaction_2020.parquet"))
    with pytest.raises(SchemaMismatch, match="charged_amount"):
        Tables(spark, str(tmp_path)).fact(2020)


def test_quarantine_gives_every_bad_row_its_first_reason(spark, sf001, scratch):
    t = Tables(spark, sf001)
    statuses = {r.status_id for r in t.status.collect()}
    scenarios = {r.scenario_id for r in t.scenario.collect()}

    def reason(r):
        failed = [r.transaction_id is None, r.customer_id is None, r.status_id not in statuses, r.scenario_id not in scenarios, r.charged_amount is None]
        return next((name for name, bad in zip(loads.QUARANTINE_RULES, failed) if bad), None)

    rows = t.facts().select(*FACT_COLUMNS, "source_year").collect()
    bad = loads.quarantine_invalid_transactions(spark, sf001, base=scratch)
    assert multiset(bad) == sorted(((*r, reason(r)) for r in rows if reason(r)), key=repr)
    again = loads.quarantine_invalid_transactions(spark, sf001, base=scratch)
    assert again.count() == bad.count()


def test_reports_of_a_year_without_success(spark, sf001, tmp_path):
    copy_tables(sf001, str(tmp_path), "fact_transaction_2019")
    part = os.path.join(tmp_path, "fact_transaction_2019.parquet", "part-0.parquet")
    pq.write_table(pq.read_table(os.path.join(sf001, "fact_transaction_2019.parquet")).slice(0, 0), part)
    root = str(tmp_path)
    assert [tuple(r) for r in breakdowns.type_category_rollup(spark, root).collect()] == [(0, None, None, 0, None)]
    assert [r.value for r in customers.approx_customer_spend_quantiles(spark, root).collect()] == [None] * 3
    assert {r.share_2019 for r in breakdowns.type_share_year_over_year(spark, root).collect()} == {None}


def test_ingest_keeps_every_row_and_rerun_replaces(spark, sf001, scratch):
    first = loads.ingest_transactions(spark, sf001, base=scratch)
    total = Tables(spark, sf001).facts().count()
    assert first.count() == total
    second = loads.ingest_transactions(spark, sf001, base=scratch)
    assert second.count() == total
    assert first.columns == FACT_COLUMNS + ["source_year", "event_date"]


def test_drifted_schema_is_rejected(spark, sf001, tmp_path):
    folder = str(tmp_path)
    for name in ["fact_transaction_2020", "dim_scenario", "dim_status", "dim_payment_channel", "dim_platform"]:
        shutil.copyfile(os.path.join(sf001, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    drifted = spark.read.parquet(os.path.join(sf001, "fact_transaction_2019.parquet")).withColumn(
        "status_id", F.col("status_id").cast("string")
    ).drop("charged_amount")
    drifted.write.parquet(os.path.join(folder, "fact_transaction_2019.parquet"))
    with pytest.raises(SchemaMismatch, match="charged_amount|status_id"):
        loads.ingest_transactions(spark, folder, base=str(tmp_path / "out"))


def test_report_bundle_counts_match_reports(spark, sf001, scratch):
    got = {r.report: r.row_count for r in loads.yearly_report_bundle(spark, sf001, base=scratch).collect()}
    assert len(got) == 6
    out = outputs.job_root(spark, "yearly_report_bundle", sf001, scratch)
    for name, n in got.items():
        written = outputs.read_latest(spark, out, f"{name}_2019")
        want = getattr(reports, name)(spark, sf001)
        assert n == want.count()
        assert multiset(written) == multiset(want)


def test_streams_end_where_batch_jobs_are(spark, sf001, scratch):
    assert multiset(jobs.stream_dedup_transactions(spark, sf001, base=scratch)) == multiset(
        quality.deduplicated_transactions(spark, sf001)
    )
    assert multiset(jobs.stream_type_counts(spark, sf001, base=scratch)) == multiset(
        reports.type_counts_with_total(spark, sf001)
    )
    assert multiset(jobs.stream_spend_band_counts(spark, sf001, base=scratch)) == multiset(
        reports.spend_band_distribution(spark, sf001)
    )
    ingested = jobs.stream_transaction_ingest(spark, sf001, base=scratch)
    assert ingested.count() == Tables(spark, sf001).facts().count()
    # a restart from the saved progress adds nothing
    assert jobs.stream_transaction_ingest(spark, sf001, base=scratch).count() == ingested.count()


def test_upsert_streams_over_many_batches_equal_batch_results(spark, sf001, scratch, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "BATCH_BYTES", 1)  # one file in each micro-batch
    root = str(tmp_path)
    copy_tables(sf001, root, "fact_transaction_2019")
    folder = os.path.join(root, "fact_transaction_2019.parquet")
    rows = pq.read_table(os.path.join(folder, "part-0.parquet"))
    for i in range(3):
        pq.write_table(rows.slice(i * 500, 700), os.path.join(folder, f"more-{i}.parquet"))
    streams = [jobs.stream_hourly_type_counts, jobs.stream_customer_totals_upsert, jobs.stream_failure_rate_alerts, jobs.stream_daily_active_customers]
    run = lambda: [multiset(job(spark, root, base=scratch)) for job in streams]

    def expected():
        t = Tables(spark, root)
        t.facts().createOrReplaceTempView("facts")
        t.status.createOrReplaceTempView("statuses")
        t.scenario.distinct().createOrReplaceTempView("scenarios")
        spark.sql("""select f.*, date_trunc('hour', transaction_time) hour, lower(rtrim(transaction_type)) type,
                     coalesce(lower(rtrim(status_description)) = 'success', false) ok
                     from facts f left join statuses using (status_id) left join scenarios using (scenario_id)""").createOrReplaceTempView("full")
        return [
            multiset(spark.sql(q))
            for q in (
                "select hour, type, count(*), count_if(ok) from full group by all",
                """select customer_id, count(transaction_id), sum(charged_amount), max(transaction_time) from full
                   where ok and type = 'payment' and customer_id is not null group by 1""",
                """select hour, count(*) n, count_if(status_id < 0) bad, bad / n from full group by 1
                   having count(*) >= 20 and count_if(status_id < 0) / count(*) >= 0.4""",
                "select date(transaction_time), count(distinct customer_id), count(*) from full where ok group by 1",
            )
        ]

    assert run() == expected()
    pq.write_table(rows.slice(100, 900), os.path.join(folder, "later.parquet"))
    assert run() == expected()
    assert run() == expected()
