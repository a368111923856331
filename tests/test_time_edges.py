"""Jobs that look back or ahead in time, on rows made up to fall on and beside every edge."""

from __future__ import annotations

import datetime as dt
import os
import random
import shutil

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from ledgerlens.plans import incidents, mart, quality, trends, value
from ledgerlens.sources.schemas import FACT_COLUMNS
from ledgerlens.sources.tables import Tables
from ledgerlens.streaming import jobs
from tests.compare import assert_same_rows, duckdb_rows

MICRO = dt.timedelta(microseconds=1)
SPANS = [dt.timedelta(0), dt.timedelta(minutes=10), dt.timedelta(hours=1), dt.timedelta(hours=24), dt.timedelta(hours=72), dt.timedelta(days=30), dt.timedelta(days=60), dt.timedelta(days=90)]
START = dt.datetime(2019, 11, 30, 23, 50, tzinfo=dt.timezone.utc)


def made_up_facts(n: int, seed: int, moving: list[int]) -> pa.Table:
    """Rows of a few customers whose distances in time are the jobs' limits, or a microsecond more or less."""
    pick = random.Random(seed)
    rows = []
    for _ in range(n):
        at = START + sum((pick.choice(SPANS) for _ in range(2)), dt.timedelta(0)) + pick.choice([-1, 0, 0, 1]) * MICRO
        price, discount = pick.choice([0, 500, 500, 700, 900_000, 1_000_000]), pick.choice([0, 100])
        rows.append((pick.choice([None, *range(1, 7)]), pick.choice([None, 1, 1, 2, 3]), pick.choice([None, 11, 11, 12, 905, *moving]), pick.choice([None, 1, 99]),
                     pick.choice([None, " ", "spring", " SPRING ", "fall"]), 1, pick.choice([1, 1, 2, 0, -1, -2, 9]), price, discount, pick.choice([None, price, price]), at))
    rows += rows[: n // 10]
    schema = pa.schema([(c, pa.int64()) for c in FACT_COLUMNS]).set(4, pa.field("promotion_id", pa.string())).set(6, pa.field("status_id", pa.int32()))
    schema = schema.set(10, pa.field("transaction_time", pa.timestamp("us", "UTC")))
    return pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


@pytest.fixture(scope="module")
def edges(sf001, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("edges"))
    for name in ["dim_scenario", "dim_status", "dim_payment_channel", "dim_platform"]:
        shutil.copyfile(os.path.join(sf001, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    kinds = {r["transaction_type"].strip().lower(): r["scenario_id"] for r in pq.read_table(os.path.join(folder, "dim_scenario.parquet")).to_pylist()}
    for year in (2019, 2020):
        pq.write_table(made_up_facts(400, year, [kinds["top-up"], kinds["transfer"]]), os.path.join(folder, f"fact_transaction_{year}.parquet"))
    return folder


JOBS = [
    (incidents.suspected_double_charges, incidents.SUSPECTED_DOUBLE_CHARGES_SQL),
    (incidents.failed_transaction_recovery, incidents.FAILED_TRANSACTION_RECOVERY_SQL),
    (incidents.scenario_failure_hotspots, incidents.SCENARIO_FAILURE_HOTSPOTS_SQL),
    (incidents.rapid_money_movement, incidents.RAPID_MONEY_MOVEMENT_SQL),
    (value.promotion_uplift, value.PROMOTION_UPLIFT_SQL),
    (value.recurring_payments, value.RECURRING_PAYMENTS_SQL),
    (value.monthly_customer_snapshots, value.MONTHLY_CUSTOMER_SNAPSHOTS_SQL),
    (quality.yearly_report_restatement, quality.YEARLY_REPORT_RESTATEMENT_SQL),
    (mart.daily_transaction_mart, mart.DAILY_TRANSACTION_MART_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_edges_match_reference_sql(spark, edges, job, sql):
    got = job(spark, edges)
    columns, expected = duckdb_rows(edges, sql)
    assert got.columns == columns and expected
    assert_same_rows(got.collect(), expected)


def lifetime_values(rows) -> dict:
    """The same values from a fitted line and plain counts; ``rows`` are (customer, month, amount)."""
    end = max(m for _, m, _ in rows)
    paid = {}
    for customer, month, amount in rows:
        paid.setdefault(customer, {}).setdefault(month, []).append(amount)
    band = lambda idle: next(i for i, most in enumerate((0, 2, 5, 10**9)) if idle <= most)
    stayed = {}
    for months in paid.values():
        if then := [m for m in months if m <= end - 12]:
            stayed.setdefault(band(end - 12 - max(then)), []).append(max(months) > end - 12)
    out = {}
    for customer, months in paid.items():
        y = [sum(months.get(m, [0])) for m in range(min(months), end + 1)]
        slope, start = np.polyfit(range(len(y)), y, 1) if len(y) > 1 else (0, y[0])
        trend = sum(max(0, start + slope * x) for x in range(len(y), len(y) + 12))
        again = stayed.get(band(end - max(months)))
        share = sum(again) / len(again) if again else None
        out[customer] = (end - max(months), trend, share, share if share is None else trend * share)
    return out


def test_lifetime_value_equals_fitted_lines(spark):
    pick = random.Random(5)
    rows = [(c, 24230 + pick.randrange(pick.randint(1, 24)), pick.choice([-200, 0, 300, 9_000])) for c in range(60) for _ in range(pick.randint(1, 9))]
    rows.append((99, 24253, 700))
    paid = spark.createDataFrame(rows, "customer_id long, month int, amount long")
    got = {r.customer_id: tuple(r)[1:] for r in value.lifetime_value(paid).collect()}
    want = lifetime_values(rows)
    assert got.keys() == want.keys()
    for customer, expected in want.items():
        assert got[customer] == pytest.approx(expected, abs=0.01)


def test_a_late_file_changes_only_its_days(spark, edges, scratch, tmp_path):
    root = str(tmp_path)
    for name in os.listdir(edges):
        if name != "fact_transaction_2020.parquet":
            shutil.copyfile(os.path.join(edges, name), os.path.join(root, name))
    folder = os.path.join(root, "fact_transaction_2020.parquet")
    os.mkdir(folder)
    rows = pq.read_table(os.path.join(edges, "fact_transaction_2020.parquet"))
    pq.write_table(rows.slice(0, 200), os.path.join(folder, "part-0.parquet"))

    def check():
        kept = mart.refresh_daily_mart(spark, root, scratch)
        assert os.path.basename(mart.refresh_daily_mart(spark, root, scratch)) == os.path.basename(kept)  # nothing new, nothing done
        for job in (mart.daily_transaction_mart, mart.rejected_transactions):
            full = job(spark, root, os.path.join(scratch, f"full-{os.path.basename(kept)}"))
            assert_same_rows(job(spark, root, scratch).collect(), full.collect())
        return {r.day: r.run for r in spark.read.parquet(f"{kept}/days").collect()}

    before = check()
    late = rows.slice(200, 3)
    pq.write_table(late, os.path.join(folder, "part-1.parquet"))
    after = check()
    days = {t.date() for t in late.column("transaction_time").to_pylist()}
    assert {day for day in after if after[day] != before.get(day)} == days
    pq.write_table(rows.slice(100, 50), os.path.join(folder, "part-0.parquet"))  # replaced: all days anew
    assert len(set(check().values())) == 1


def test_level_periods_equal_all_splits():
    pick = np.random.default_rng(1)
    for k in range(40):
        values = np.repeat(pick.integers(0, 4, 4), pick.integers(1, 5, 4)).astype(float) + (k % 2) * pick.normal(0, 0.3)
        penalty = pick.choice([0.0, 0.5, 2.0])
        cost = lambda cuts: sum(((p - p.mean()) ** 2).sum() for p in np.split(values, cuts)) + penalty * len(cuts)
        splits = [[c for c in range(1, len(values)) if bits >> c & 1] for bits in range(0, 1 << len(values), 2)]
        fair = [c for c in splits if all(b - a >= min(2, len(values)) for a, b in zip([0, *c], [*c, len(values)]))]
        best = min(round(cost(c), 9) for c in fair)
        found = trends.level_periods(values, 2, penalty)
        assert found[0] == 0 and cost(found[1:]) == pytest.approx(best, abs=1e-8)
        assert len(found) - 1 == min(len(c) for c in fair if abs(cost(c) - best) < 1e-8)


def test_planted_shifts_are_found_and_steady_volume_has_none(spark):
    first, last = dt.date(2019, 1, 1), dt.date(2019, 12, 31)
    rows = [(kind, first + dt.timedelta(days=k), 100 + k % 3 + (40 if kind == "moves" and k >= 200 else 0)) for kind in ("steady", "moves") for k in range(365)]
    rows += [(None, first, 5), ("steady", dt.date(2021, 1, 1), 10**6)]
    found = trends.volume_shifts(spark.createDataFrame(rows, "transaction_type string, day date, n long"), first, last).collect()
    assert [r.first_day for r in found if r.transaction_type == "steady"] == [first]
    assert sorted(r.first_day for r in found if r.transaction_type == "moves") == [first, first + dt.timedelta(days=200)]
    assert {round(r.change, 2) for r in found if r.change is not None} >= {0.40}


def test_followed_failures_equal_the_batch_report_after_any_order_and_restart(spark, edges, scratch, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "BATCH_BYTES", 1)  # one file in each micro-batch
    root = str(tmp_path)
    for name in os.listdir(edges):
        if name.startswith("dim"):
            shutil.copyfile(os.path.join(edges, name), os.path.join(root, name))
        else:
            os.mkdir(os.path.join(root, name))
    parts = [(name, k, rows.slice(k * 150, 150)) for name in ("fact_transaction_2019.parquet", "fact_transaction_2020.parquet") for rows in [pq.read_table(os.path.join(edges, name))] for k in range(3)]
    for stop in (parts[1::2], parts[::2]):  # the second run takes up where the first stopped
        for name, k, rows in stop:
            pq.write_table(rows, os.path.join(root, name, f"part-{k}.parquet"))
        followed = jobs.stream_failed_payment_recovery(spark, root, scratch)
        t = Tables(spark, root)
        newest = t.facts().agg(F.max(F.unix_micros("transaction_time"))).first()[0]
        lost = F.when(newest - F.unix_micros("transaction_time") > 86_400_000_000, "lost").otherwise("open")
        expected = incidents.recovered_failures(t.facts(), t.status).select(
            *followed.columns[:-1], F.when(F.col("recovered_at").isNotNull(), "recovered").otherwise(lost).alias("outcome")
        )
        assert_same_rows(followed.collect(), expected.collect())
        assert len({r.outcome for r in followed.select("outcome").collect()}) > 1
