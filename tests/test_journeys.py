"""Frequent sequences and recommendations, on customers made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import journeys


def followers(paths: dict[int, list[tuple[int, int]]], share: float) -> dict[tuple[int, ...], int]:
    """Every sequence that enough customers follow, by trying each scenario after each such sequence."""

    def follows(path, sequence):
        now = -1
        for scenario in sequence:
            later = [at for at, s in path if s == scenario and at > now]
            if not later:
                return False
            now = min(later)
        return True

    found, longest = {}, [()]
    scenarios = {s for path in paths.values() for _, s in path}
    while longest:
        tried = {(*begun, s): 0 for begun in longest for s in scenarios}
        for sequence in tried:
            tried[sequence] = sum(follows(path, sequence) for path in paths.values())
        longest = [q for q, n in tried.items() if n >= share * len(paths)]
        found |= {q: tried[q] for q in longest}
    return found


def uses(spark, paths):
    rows = [(c, s, at) for c, path in paths.items() for at, s in path]
    return spark.createDataFrame(rows, "customer_id long, scenario_id long, hour long").select(
        "customer_id", "scenario_id", F.timestamp_seconds(F.col("hour") * 3600).alias("transaction_time")
    )


@pytest.mark.parametrize("length", [1, 3, 10])
def test_frequent_sequences_equal_brute_force(spark, length):
    pick = random.Random(3)
    # Some rows share a time, some are repeated, and one customer has far more than the others.
    paths = {c: [(pick.randrange(60), pick.choice([1, 1, 2, 3])) for _ in range(300 if c == 0 else pick.randint(1, 8))] for c in range(20)}
    paths[1] += paths[1]
    want = followers(paths, 0.3)
    got = journeys.frequent_sequences(uses(spark, paths), 0.3, length).collect()
    assert {tuple(r.scenarios): r.customers for r in got} == {q: n for q, n in want.items() if len(q) > 1}
    assert len(got) == len({tuple(r.scenarios) for r in got}) and max(map(len, want)) > 3
    for r in got:
        assert r.support == r.customers / 20 and r.continued == r.customers / want[tuple(r.scenarios)[:-1]]


def test_no_customers_have_no_sequences(spark):
    assert journeys.frequent_sequences(uses(spark, {1: [(0, 1)]}).where("false")).collect() == []


def test_a_busy_customer_shrinks_to_what_short_sequences_need():
    pick = random.Random(4)
    path = pd.DataFrame({"customer_id": 1, "at": range(50_000), "scenario_id": [pick.randrange(5) for _ in range(50_000)]})
    halves = [path[:20_000], path[20_000:]]  # the state carries over from batch to batch
    kept = pd.concat(journeys.needed_rows(["customer_id"], 4)(halves))
    assert 20 <= len(kept) < 500


def test_recommendations_are_new_ranked_and_follow_like_customers(spark, sf001):
    # Customers use the scenarios 1 to 4 or 5 to 8; each of them has one left to try.
    used = [(c, s) for c in range(40) for s in (range(1, 5) if c % 2 else range(5, 9)) if s % 4 != c // 2 % 4]
    frame = spark.createDataFrame(used, "customer_id long, scenario_id long")
    scenarios = list(range(1, 10))
    weights = journeys.scenario_weights(frame, scenarios)
    assert np.diag(weights).tolist() == [0.0] * 9
    got = {}
    for r in journeys.recommend(frame, scenarios, weights).collect():
        got.setdefault(r.customer_id, {})[r.rank] = r.scenario_id
    for c in range(40):
        own = {s for who, s in used if who == c}
        assert sorted(got[c]) == [1, 2, 3, 4, 5] and not own & set(got[c].values())
        assert got[c][1] == next(s for s in (range(1, 5) if c % 2 else range(5, 9)) if s not in own)


def test_customers_with_little_left_get_all_of_it(spark):
    frame = spark.createDataFrame([(1, s) for s in (1, 2, 3)] + [(2, s) for s in (1, 2, 3, 4)], "customer_id long, scenario_id long")
    scenarios = [1, 2, 3, 4]
    got = journeys.recommend(frame, scenarios, journeys.scenario_weights(frame, scenarios)).collect()
    assert [tuple(r) for r in got] == [(1, 1, 4)]


def test_later_uses_count_the_second_year(spark, sf001, scratch):
    got = journeys.scenario_recommendations(spark, sf001, scratch)
    assert got.columns == ["customer_id", "rank", "scenario_id", "later_uses"]
    rows = got.collect()
    assert len({(r.customer_id, r.scenario_id) for r in rows}) == len({(r.customer_id, r["rank"]) for r in rows}) == len(rows)
    assert sum(r.later_uses for r in rows) > 0
