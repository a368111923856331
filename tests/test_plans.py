"""Physical plans: pruned scans, broadcast lookups, no Python rows, split hot keys."""

from __future__ import annotations

import pytest

from ledgerlens.plans import customers, reports


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = [
    reports.transaction_type_share,
    reports.category_share_by_type,
    reports.top_paying_customers,
    reports.customer_metric_summary,
    reports.scenario_count_distribution,
    reports.spend_band_distribution,
]


@pytest.mark.parametrize("job", REPORTS, ids=[j.__name__ for j in REPORTS])
def test_reports_broadcast_lookups_and_stay_in_the_jvm(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
    assert "PythonUDF" not in text and "EvalPython" not in text
    # the fact scan reads only the columns the report needs
    fact_scans = [line for line in text.splitlines() if "fact_transaction_2019" in line]
    assert fact_scans
    assert all("promotion_id" not in line and "platform_id" not in line for line in fact_scans)


def test_running_spend_partitions_by_customer_and_hour(spark, sf001):
    text = plan(customers.customer_running_spend(spark, sf001))
    assert "hashpartitioning(customer_id" in text and "_bucket" in text
    assert "Window" in text


def test_percentile_rank_ranks_inside_range_slices(spark, sf001):
    text = plan(customers.customer_spend_percentile_rank(spark, sf001))
    # the range-partitioned slices are materialised once and ranked per slice
    assert "ExistingRDD" in text
    assert "_slice" in text


def test_sessions_read_each_fact_table_once_and_shuffle_rows_once(spark, sf001):
    text = plan(customers.customer_sessions(spark, sf001))
    assert text.count("FileScan parquet") == 3  # two fact tables and the status lookup
    assert text.count("hashpartitioning(customer_id") == 2  # rows by hour, then the few sessions of each hour
