"""Time parsing: accepted written forms, junk and impossible dates as null, epoch
units judged per value, and timestamps assembled from parts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wattframe.functions.timeparse import parse_epoch, timestamp_from_parts, with_parsed_time
from wattframe.operators.series import UnreadableSourceError, check_parse_rates

T = dt.datetime


@pytest.mark.parametrize("text,expected", [
    ("2024-01-01 05:00:00", T(2024, 1, 1, 5)),
    ("2024-01-01T05:30:15", T(2024, 1, 1, 5, 30, 15)),
    (" 2024-01-01 05:00 ", T(2024, 1, 1, 5)),
    ("2024-02-29", T(2024, 2, 29)),
    ("1/2/2024 5:00", T(2024, 1, 2, 5)),
    ("12/31/2024", T(2024, 12, 31)),
    ("2023-02-29 00:00:00", None),
    ("13/02/2024 5:00", None),
    ("#VALUE!", None),
    ("n/a", None),
    ("", None),
    ("202401", None),
    ("2024-01-dd", None),
    ("dddd-dd-dd", None),
    ("d/d/dddd", None),
    ("2024-01-01 05:00:0d", None),
    (None, None),
])
def test_written_forms(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert with_parsed_time(df, "t", "ts").first()["ts"] == expected


def test_epochs_judged_per_value(spark):
    rows = [(1_704_085_200,), (1_704_085_200_000,), (42,), (None,), (50_000_000_000,)]
    got = [r["ts"] for r in spark.createDataFrame(rows, "e bigint")
           .select(parse_epoch("e").alias("ts")).collect()]
    assert got == [T(2024, 1, 1, 5), T(2024, 1, 1, 5), None, None, None]


def test_timestamp_from_parts(spark):
    rows = [(2024, None, None, None, None, None), (2024, 2, 31, 1, 0, 0),
            (2024, 3, 5, None, 30, None), (None, 1, 1, 0, 0, 0), (2024, 1, 1, 24, 0, 0)]
    df = spark.createDataFrame(rows, "y bigint, mo bigint, d bigint, h bigint, mi bigint, s bigint")
    got = [r[0] for r in df.select(timestamp_from_parts(
        F.col("y"), F.col("mo"), F.col("d"), F.col("h"), F.col("mi"), F.col("s"))).collect()]
    assert got == [T(2024, 1, 1), None, T(2024, 3, 5, 0, 30), None, None]


def test_mostly_unreadable_source_fails(spark):
    good = [("ok.csv", f"2024-01-01 {h:02d}:00") for h in range(10)] + [("ok.csv", "junk")]
    bad = [("bad.csv", "junk")] * 3 + [("bad.csv", "2024-01-01 00:00")]
    df = spark.createDataFrame(good + bad, "source_file string, time_text string")
    with pytest.raises(UnreadableSourceError, match="bad.csv"):
        check_parse_rates(df)
    check_parse_rates(df.filter(F.col("source_file") == "ok.csv"))
