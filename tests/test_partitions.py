"""Tasks stay small however many rows there are."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlens.operators import scan
from ledgerlens.plans import journeys


def test_sessions_are_dealt_out_by_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(scan, "ROWS_PER_TASK", 20)
    rows = spark.range(2000).select((F.col("id") % 500).alias("who"), F.timestamp_seconds(F.col("id") * 10).alias("at"), F.lit(1).alias("n"))
    found = scan.sessions(rows, "who", "at", 1800, ["n"])
    assert found.rdd.getNumPartitions() == 100
    assert found.agg(F.sum("n")).first()[0] == 2000


def test_sequences_are_mined_from_partitions_by_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(scan, "ROWS_PER_TASK", 20)
    mined_from = []

    class Watched(journeys.PrefixSpan):
        def findFrequentSequentialPatterns(self, paths):
            mined_from.append(paths.rdd.getNumPartitions())
            return super().findFrequentSequentialPatterns(paths)

    monkeypatch.setattr(journeys, "PrefixSpan", Watched)
    uses = spark.range(1000).select((F.col("id") % 500).alias("customer_id"), F.floor(F.col("id") / 500).alias("scenario_id"), F.timestamp_seconds("id").alias("transaction_time"))
    found = journeys.frequent_sequences(uses, 0.5)
    assert mined_from == [50]
    assert [tuple(r) for r in found.collect()] == [([0, 1], 500, 1.0, 1.0)]
