"""Column expressions: percentage labels, spend bands, exact means, UTC parts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerlens.functions.stats import six_place_mean, truncated_mean
from ledgerlens.functions.text import SPEND_BAND_LABELS, percent_label, spend_band
from ledgerlens.functions.time import hour_start, iso_weekday, utc_date, utc_hour


def test_percent_label_rounds_half_up(spark):
    df = spark.createDataFrame(
        [(1, 32), (23, 160), (2, 3), (1, 1), (0, 4), (0, 0), (None, 4), (3391, 11272), (123456789, 123456790)],
        "n long, d long",
    )
    got = [r[0] for r in df.select(percent_label("n", "d")).collect()]
    assert got == ["3.13%", "14.38%", "66.67%", "100.00%", "0.00%", None, None, "30.08%", "100.00%"]


def test_spend_band_edges(spark):
    values = [None, -5, 0, 999999, 1000000, 1999999, 9000000, 9999999, 10000000, 10**12]
    df = spark.createDataFrame([(v,) for v in values], "t long")
    got = [r[0] for r in df.select(spend_band("t")).collect()]
    assert got == [None, "0-01M", "0-01M", "0-01M", "01M-02M", "01M-02M", "09M-10M", "09M-10M", "more > 10M", "more > 10M"]
    assert SPEND_BAND_LABELS[0] == "0-01M" and SPEND_BAND_LABELS[-1] == "more > 10M" and len(SPEND_BAND_LABELS) == 11


def test_exact_means_truncate_toward_zero(spark):
    df = spark.createDataFrame([(1,), (2,), (-7,), (None,)], "x long")
    row = df.agg(truncated_mean("x").alias("t"), six_place_mean("x").alias("s")).first()
    assert row["t"] == -1  # -4/3 truncates toward zero
    assert row["s"] == -1.333333
    big = spark.createDataFrame([(9_000_000_000_000_000,), (9_000_000_000_000_001,)], "x long")
    assert big.agg(truncated_mean("x")).first()[0] == 9_000_000_000_000_000
    empty = spark.createDataFrame([], "x long")
    assert empty.agg(truncated_mean("x"), six_place_mean("x")).first() == (None, None)


def test_utc_parts_ignore_session_time_zone(spark):
    ts = dt.datetime(2019, 12, 31, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        row = df.select(utc_date("ts"), utc_hour("ts"), iso_weekday("ts"), F.unix_micros(hour_start("ts"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row[0] == dt.date(2019, 12, 31)
    assert row[1] == 23
    assert row[2] == 2  # a Tuesday
    assert row[3] == int(dt.datetime(2019, 12, 31, 23, 0, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
