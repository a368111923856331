"""Jobs without reference SQL, checked against plain pandas over the same tables."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.scan import sessions
from ledgerlens.plans import breakdowns, customers, models, quality
from ledgerlens.sources.schemas import FACT_COLUMNS
from ledgerlens.sources.tables import Tables


def table(folder: str, name: str) -> pd.DataFrame:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pandas()


def norm(s: pd.Series) -> pd.Series:
    return s.str.rstrip(" ").str.lower()


@pytest.fixture(scope="module")
def pdata(sf001):
    f19 = table(sf001, "fact_transaction_2019").assign(source_year=2019)
    f20 = table(sf001, "fact_transaction_2020").assign(source_year=2020)
    facts = pd.concat([f19, f20], ignore_index=True)
    status = table(sf001, "dim_status")
    ok_codes = set(status.loc[norm(status.status_description) == "success", "status_id"])
    facts["is_success"] = facts.status_id.isin(ok_codes)
    scen = table(sf001, "dim_scenario").drop_duplicates()
    scen = scen.assign(transaction_type=norm(scen.transaction_type), category=norm(scen.category))
    return facts, scen


def test_customer_sessions_match_sequential_scan(spark, sf001, pdata):
    facts, _ = pdata
    rows = facts[facts.customer_id.notna()].sort_values(["customer_id", "transaction_time"])
    gap = rows.groupby("customer_id").transaction_time.diff()
    rows = rows.assign(start=(gap.isna() | (gap > pd.Timedelta(minutes=30))).astype(int))
    rows["session"] = rows.groupby("customer_id").start.cumsum()
    want = rows.groupby(["customer_id", "session"]).agg(
        first=("transaction_time", "min"), last=("transaction_time", "max"), n=("transaction_time", "size"), s=("is_success", "sum")
    )
    as_micros = lambda column: F.unix_micros(column).alias(column)
    got = customers.customer_sessions(spark, sf001).select(
        "customer_id", as_micros("session_start"), as_micros("session_end"), "transactions", "successes"
    )
    micros = lambda times: pd.to_datetime(times, utc=True).astype("datetime64[us, UTC]").astype("int64")
    expected = zip(want.index.get_level_values(0).astype(int), micros(want["first"]), micros(want["last"]), want.n, want.s)
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_sessions_join_up_across_hours(spark):
    minutes = {1: [0, 30, 59, 61, 89, 120, 151], 2: [50, 50, 81, 300]}  # 30 minutes continue a session, 31 do not
    rows = [(k, m * 60, 1) for k, times in minutes.items() for m in times]
    df = spark.createDataFrame(rows, "k int, s long, n int").withColumn("t", F.timestamp_seconds("s"))
    minute = lambda column: F.expr(f"unix_seconds({column}) div 60")
    got = sessions(df, "k", "t", 1800, ["n"]).select("k", minute("session_start"), minute("session_end"), "n")
    assert sorted(map(tuple, got.collect())) == [(1, 0, 89, 5), (1, 120, 120, 1), (1, 151, 151, 1), (2, 50, 50, 2), (2, 81, 81, 1), (2, 300, 300, 1)]


def test_volume_forecast_extends_a_least_squares_line(spark, sf001, pdata):
    facts, scen = pdata
    typed = facts[facts.is_success].merge(scen, on="scenario_id")
    months = pd.to_datetime(typed.transaction_time, utc=True).dt.tz_localize(None).dt.to_period("M")
    counts = typed.assign(month=months).groupby(["transaction_type", "month"]).size().unstack(fill_value=0)
    counts = counts.reindex(columns=pd.period_range(months.min(), months.max(), freq="M"), fill_value=0)
    x = np.arange(counts.shape[1])
    want = {}
    for kind, y in counts.iterrows():
        slope, start = np.polyfit(x, y.to_numpy(float), 1)
        for step in (1, 2, 3):
            want[kind, str(months.max() + step)] = (max(0.0, start + slope * (x[-1] + step)), slope)
    got = {
        (r.transaction_type, str(r.month)[:7]): (r.forecast_transactions, r.monthly_trend)
        for r in models.monthly_volume_forecast(spark, sf001).collect()
        if r.transaction_type is not None
    }
    assert got.keys() == want.keys()
    for key, pair in want.items():
        assert got[key] == pytest.approx(pair, abs=1e-6)


def test_rfm_scores_match_counting_definition(spark, sf001):
    got = customers.rfm_segments(spark, sf001).toPandas()
    n = len(got)
    for measure, score, worse_larger in [("recency_days", "r_score", True), ("frequency", "f_score", False), ("monetary", "m_score", False)]:
        v = got[measure].to_numpy()
        s = np.sort(v)
        if worse_larger:
            b = n - np.searchsorted(s, v, side="right")
        else:
            b = np.searchsorted(s, v, side="left")
        assert (got[score].to_numpy() == 1 + (5 * b) // n).all(), measure
    assert got[["r_score", "f_score", "m_score"]].isin([1, 2, 3, 4, 5]).all().all()


def test_scenario_co_usage_matches_pair_counts(spark, sf001, pdata):
    facts, _ = pdata
    ok = facts[facts.is_success & facts.customer_id.notna() & facts.scenario_id.notna()]
    sets = ok.groupby("customer_id").scenario_id.apply(lambda s: sorted(set(s)))
    counts: dict = {}
    for items in sets:
        for i, a in enumerate(items):
            for b in items[i + 1 :]:
                counts[(a, b)] = counts.get((a, b), 0) + 1
    users = ok.drop_duplicates(["customer_id", "scenario_id"]).scenario_id.value_counts()
    got = customers_pairs = models.scenario_co_usage(spark, sf001).toPandas()
    assert len(got) == len(counts)
    for r in customers_pairs.itertuples():
        assert counts[(r.scenario_a, r.scenario_b)] == r.customers
        want_lift = r.customers * len(sets) / (users[r.scenario_a] * users[r.scenario_b])
        assert math.isclose(r.lift, want_lift, rel_tol=1e-12)


def test_association_rules_hold_their_thresholds(spark, sf001, pdata):
    facts, _ = pdata
    ok = facts[facts.is_success & facts.customer_id.notna() & facts.scenario_id.notna()]
    baskets = [set(s) for s in ok.groupby("customer_id").scenario_id.apply(set)]
    n = len(baskets)

    def support(items):
        return sum(1 for b in baskets if items <= b) / n

    got = models.scenario_association_rules(spark, sf001).toPandas()
    for r in got.itertuples():
        x = set(r.antecedent)
        full = support(x | {r.consequent})
        assert list(r.antecedent) == sorted(r.antecedent)
        assert math.isclose(r.support, full, rel_tol=1e-9) and full >= 0.2
        assert math.isclose(r.confidence, full / support(x), rel_tol=1e-9) and r.confidence >= 0.5
        assert math.isclose(r.lift, r.confidence / support({r.consequent}), rel_tol=1e-9)
    # every frequent single-antecedent rule is present
    items = sorted({i for b in baskets for i in b})
    frequent = [i for i in items if support({i}) >= 0.2]
    expected = {
        (a, c)
        for a in frequent
        for c in frequent
        if a != c and support({a, c}) >= 0.2 and support({a, c}) / support({a}) >= 0.5
    }
    have = {(r.antecedent[0], r.consequent) for r in got.itertuples() if len(r.antecedent) == 1}
    assert have == expected


def test_kmeans_points_are_nearest_their_own_centroid(spark, sf001):
    got = models.customer_segments_kmeans(spark, sf001).toPandas()
    feats = ["f_trans", "f_amount", "f_categories"]
    centres = got.groupby("cluster")[feats].mean()
    x = got[feats].to_numpy()
    d = ((x[:, None, :] - centres.to_numpy()[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), [centres.index.get_loc(c) for c in got.cluster]]
    assert (own <= d.min(axis=1) + 1e-6).all()
    assert got.cluster.between(0, 4).all()


def _auc(scores, labels):
    order = np.argsort(scores)
    ranks = np.empty(len(scores))
    ranks[order] = np.arange(1, len(scores) + 1)
    pos = labels == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_churn_scores_held_out_customers_only(spark, sf001):
    got = models.churn_prediction(spark, sf001).toPandas()
    assert (got.customer_id % 5 == 0).all()
    assert got.churn_probability.between(0, 1).all()
    labels = got.churned.to_numpy()
    if min((labels == 1).sum(), (labels == 0).sum()) >= 20:
        assert _auc(got.churn_probability.to_numpy(), labels) >= 0.75


def test_outliers_use_lower_median_and_mad(spark, sf001, pdata):
    facts, _ = pdata
    rows = facts[facts.is_success & facts.scenario_id.notna() & facts.charged_amount.notna()]

    def lower_median(s):
        v = np.sort(s.to_numpy())
        return v[math.ceil(len(v) / 2) - 1]

    med = rows.groupby("scenario_id").charged_amount.apply(lower_median)
    dev = (rows.charged_amount - rows.scenario_id.map(med)).abs()
    mad = dev.groupby(rows.scenario_id).apply(lower_median)
    score = dev / rows.scenario_id.map(mad)
    want = rows[(rows.scenario_id.map(mad) > 0) & (score > 10)]
    got = breakdowns.amount_outliers_by_scenario(spark, sf001).toPandas()
    assert len(got) == len(want)
    assert sorted(got.transaction_id.dropna()) == sorted(want.transaction_id.dropna())


def test_late_arrival_profile_matches_file_order(spark, sf001):
    got = {(r.source_year, r.bucket): (r.rows, r.max_lateness_seconds) for r in quality.late_arrival_profile(spark, sf001).collect()}
    for year in (2019, 2020):
        t = table(sf001, f"fact_transaction_{year}").transaction_time
        us = (t - pd.Timestamp(0, tz="UTC")) // pd.Timedelta(microseconds=1)
        prior = us.cummax().shift(1)
        late = (prior - us).clip(lower=0).fillna(0)
        buckets = pd.cut(late, [-1, 0, 3.6e9 - 1, 8.64e10 - 1, np.inf], labels=["on time", "under 1 hour", "1 hour to 1 day", "1 day or more"])
        for name, grp in late.groupby(buckets, observed=True):
            assert got[(year, name)] == (len(grp), int(grp.max() // 1_000_000))


def test_approximate_jobs_meet_their_bounds(spark, sf001, pdata):
    facts, scen = pdata
    ok = facts[facts.is_success]
    exact_daily = ok[ok.customer_id.notna()].groupby(ok.transaction_time.dt.tz_convert("UTC").dt.date).customer_id.nunique()
    est = {r.event_date: r.estimated_customers for r in breakdowns.approx_daily_distinct_customers(spark, sf001).collect()}
    for day, n in exact_daily.items():
        assert abs(est[day] - n) <= 0.05 * n
    sample = breakdowns.stratified_sample_by_type(spark, sf001).toPandas()
    typed = ok.merge(scen[["scenario_id", "transaction_type"]], on="scenario_id", how="left")
    for t, n in typed.transaction_type.value_counts(dropna=False).items():
        k = (sample.transaction_type.isna() if pd.isna(t) else sample.transaction_type == t).sum()
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


@pytest.mark.parametrize("distinct", [0, 1, 2])
def test_few_distinct_customers_make_few_segments(spark, distinct):
    schema = "customer_id long, f_trans double, f_amount double, f_categories double"
    points = spark.createDataFrame([(i, float(i % distinct), 1.0, 2.0) for i in range(6 * bool(distinct))] if distinct else [], schema)
    found = models.kmeans_segments(points).collect()
    assert len(found) == 6 * bool(distinct)
    assert len({r.cluster for r in found}) == distinct == len({(r.f_trans, r.cluster) for r in found})


def test_sample_does_not_depend_on_file_splits(spark, sf001):
    sample = lambda: sorted(map(repr, breakdowns.stratified_sample_by_type(spark, sf001).collect()))
    one = sample()
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        assert sample() == one
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_outliers_leave_the_facts_in_place(spark, sf001):
    text = breakdowns.amount_outliers_by_scenario(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(scenario_id" not in text and "BroadcastHashJoin" in text


def test_latest_state_is_each_ids_last_attempt(spark, sf001):
    attempts = {}
    for r in Tables(spark, sf001).facts().select(*FACT_COLUMNS).where("transaction_id is not null").collect():
        attempts.setdefault(r.transaction_id, []).append(r)
    order = lambda r: (r.transaction_time, r.status_id == 1, r.status_id)
    got = quality.latest_transaction_state(spark, sf001).collect()
    assert len(got) == len(attempts)
    for r in got:
        last = max(attempts[r.transaction_id], key=order)
        assert order(r) == order(last) and r.attempts == len(attempts[r.transaction_id])


def test_approximate_quantiles_are_within_one_percent_in_rank(spark, sf001):
    totals = sorted(r.total_amount for r in customers._paying_totals_2019(Tables(spark, sf001)).collect())
    found = customers.approx_customer_spend_quantiles(spark, sf001).collect()
    assert [r[0] for r in found] and len(found) == 3
    for r in found:
        share = float(r[0])
        below, upto = (np.searchsorted(totals, r.value, side) / len(totals) for side in ("left", "right"))
        assert below - 0.01 <= share <= upto + 0.01
