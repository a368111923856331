"""Operators over whole tables against brute force, on small rows made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F
from ledgerlens.llm import graph, near_duplicates, sharding, vector_search


def _components(texts: dict[int, str | None]) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    least = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for i in texts:
            for j in texts:
                alike = sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])
                if alike and least[j] < least[i]:
                    least[i], changed = least[j], True
    return least


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(5)
    base = [[rng.choice("abcdefghijklmnop") * rng.randint(1, 4) for _ in range(rng.choice([3, 40, 90]))] for _ in range(12)]
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n", 3: "a b", 4: "A  b"}
    for i in range(5, 120):
        words = list(rng.choice(base))
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = "changed"
        texts[i] = " ".join(words)
    rows = [(i, text, 0) for i, text in texts.items()] + [(None, "a b", 0), (3, "a b", 0)]
    found = near_duplicates.near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string, id int")).collect()
    assert len(found) == len(rows)
    assert {r.id: r.component_id for r in found} == _components(texts) | {None: None}


def test_copies_edited_in_different_places_equal_brute_force(spark):
    """Most shingles have many holders here, and many pairs are just above or below the limit."""
    rng = random.Random(11)
    base = [f"w{i}" for i in range(130)]
    texts = {}
    for i in range(90):
        words = list(base)
        for _ in range(rng.randint(2, 7)):
            words[rng.randrange(len(words))] = rng.choice(["often", "seldom", f"new{rng.randrange(10**6)}"])
        texts[i] = " ".join(words[: rng.randint(115, 130)])
    found = near_duplicates.near_duplicate_components(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    components = {r.id: r.component_id for r in found.collect()}
    assert components == _components(texts)
    assert 1 < len(set(components.values())) < len(texts)


def test_very_short_copies_are_always_linked(spark):
    """Three of four shingles are shared; about one pair in 270 has no band in common."""
    rows = [(2 * i + cut, " ".join(f"w{i}x{k}" for k in range(8 - cut))) for i in range(1500) for cut in (0, 1)]
    found = near_duplicates.near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.where("component_id <> id - id % 2").count() == 0


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates.near_duplicate_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.range(60).select(F.col("id").alias("u"), (F.col("id") + 1).alias("v"))
    assert {r.component for r in graph.components(edges).collect()} == {0}


def test_shards_fit_and_split_no_further_than_needed(spark):
    rows = [(i, "x" * (i % 50)) for i in range(500)] + [(7, "y" * 40)] * 200 + [(None, None), (1000, "z" * 5000)]
    found = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), limit=1000).toPandas()
    assert len(found) == len(rows)
    shards = found.groupby("shard").n_bytes.agg(["sum", "count"])
    assert ((shards["sum"] <= 1000) | (shards["count"] == 1)).all()
    names = sorted(shards.index)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    for name in names:  # each shard's parent was too large
        assert found[found.shard.str.startswith(name[:-1])].n_bytes.sum() > 1000
    assert sharding.assign_shards(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_rows_that_share_all_bits_keep_a_shard_each(spark):
    rows = spark.createDataFrame([(k, 60, "01" * 32) for k in range(5)] + [(9, 10, "1" * 64)], "id long, n_bytes long, bits string")
    placed = sharding._placed(rows, 100).collect()
    assert sorted(r.id for r in placed) == [0, 1, 2, 3, 4, 9] and len({r.shard for r in placed}) == 6


def test_vector_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 100)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 7)
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 8)
    x = np.random.default_rng(1).normal(size=(400, 6)).round(2)
    x[100:220] = x[0]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (None, x[0].tolist()), (920, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (940, [float("nan")] * 6)]
    found = vector_search.greatest_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=5)
    whole = np.floor(64 * x).astype(int)
    expected = {(q, rank + 1, i, -s) for q in range(0, 400, 20) for rank, (s, i) in enumerate(sorted((-int(whole[q] @ whole[i]), i) for i in range(400) if i != q)[:5])}
    assert {tuple(r) for r in found.collect()} == expected


def test_vector_search_takes_several_lengths_clashing_names_and_no_rows(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 30)
    rng = np.random.default_rng(2)
    # Clusters far apart in four dimensions, a few vectors of two, and one of a length of its own.
    x = [(8 * np.eye(4)[i % 4] + rng.normal(size=4)).round(2) for i in range(300)] + [rng.normal(size=2).round(2) for _ in range(41)] + [np.ones(3)]
    rows = [(i, v.tolist(), "text", 7) for i, v in enumerate(x)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, shard string, size int")
    found = vector_search.greatest_inner_products(table.union(table.where("vec_id = 20")), F.col("vec_id") % 20 == 0, k=5).collect()
    whole = [np.floor(64 * v).astype(int) for v in x]
    expected = set()
    for q in range(0, len(x), 20):
        others = [(-int(whole[q] @ whole[i]), i) for i in range(len(x)) if i != q and len(x[i]) == len(x[q]) for _ in range(1 + (i == 20))]
        expected |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(others)[:5])}
    assert {tuple(r) for r in found} == expected
    assert vector_search.greatest_inner_products(table.where("false"), F.col("vec_id") % 20 == 0).collect() == []


def test_queries_go_only_to_shards_that_can_reach_their_score():
    balls = {2: (np.array([[10.0, 0.0], [0.0, 10.0], [10.0, 0.0]]), np.array([1.0, 2.0, 1.0]), np.array([0, 1, 2]))}
    query = {"id": [1], "vector": [np.array([3, 0], "<i2").tobytes()], "width": [2], "size": [2]}
    sent = lambda least, first: [s for part in vector_search._send(balls, first)([pd.DataFrame(query | {"least": [least]})]) for s in part["shard"]]
    assert sent(0, True) == [0]  # bounds: 33, 6 and 33
    assert sent(7, False) == [2] and sent(6, False) == [1, 2] and sent(34, False) == []
