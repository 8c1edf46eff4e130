"""Time functions: month shift, purchase-date parsing and month distances."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopstream.functions import epoch_date, hour_bucket, months_since, parse_purchase_time, shift_months, as_of_time

SHIFTS = [
    ("2019-09-02", "2019-10-02"),
    ("2019-01-31", "2019-02-28"),
    ("2019-02-28", "2019-03-31"),
    ("2019-09-30", "2019-10-31"),
    ("2020-02-28", "2020-03-28"),
    ("2024-01-29", "2024-02-29"),
    ("2024-01-30", "2024-02-29"),
    ("2024-02-29", "2024-03-31"),
    ("2024-03-31", "2024-04-30"),
]


def test_month_shift_keeps_month_ends(spark):
    df = spark.createDataFrame([(a,) for a, _ in SHIFTS], "d string")
    got = dict(df.select("d", shift_months(F.to_date("d")).cast("string").alias("s")).collect())
    assert got == dict(SHIFTS)


def test_dates_outside_the_range_are_null(spark):
    df = spark.createDataFrame([("9999-12-31",), ("9999-11-30",)], "d string")
    got = dict(df.select("d", shift_months(F.to_date("d")).alias("s")).collect())
    assert got == {"9999-12-31": None, "9999-11-30": dt.date(9999, 12, 31)}
    far = spark.createDataFrame([(9_000_000_000_000_000_000,), (253_402_300_799_999,)], "ms long")
    assert [r[0] for r in far.select(epoch_date(F.col("ms"))).collect()] == [None, dt.date(9999, 12, 31)]


def test_hour_and_day_buckets(spark):
    df = spark.createDataFrame([(v,) for v in (-1, 0, 3599999, 3600000, -3600001, 86399999, -86400000)], "ms long")
    rows = df.select("ms", hour_bucket(F.col("ms")).alias("h"), epoch_date(F.col("ms")).alias("d")).collect()
    got = {r.ms: (r.h, r.d) for r in rows}
    assert got[-1] == (0, dt.date(1969, 12, 31))
    assert got[3599999][0] == 0 and got[3600000][0] == 3600000
    assert got[-3600001][0] == -3600000
    assert got[86399999][1] == dt.date(1970, 1, 1)
    assert got[-86400000][1] == dt.date(1969, 12, 31)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2021-3-7", dt.datetime(2021, 3, 7)),
        ("2024-03-04 08:54:00", dt.datetime(2024, 3, 4, 8, 54)),
        ("2024-03-04T08:54", dt.datetime(2024, 3, 4, 8, 54)),
        ("  2024-03-04  ", dt.datetime(2024, 3, 4)),
        ("9999-12-31", dt.datetime(9999, 12, 31)),
        ("unknown", None),
        ("", None),
        ("2023-02-30", None),
        ("2024-13-01", None),
        ("24-03-01", None),
        ("2024-03", None),
        ("2024-03-04 8:54", None),
        ("2024-01-31 23:59:60", None),
        ("0000-01-01", None),
        ("0002-01-01", dt.datetime(2, 1, 1)),
    ],
)
def test_purchase_date_parsing(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_purchase_time(F.col("t")).alias("ts")).first().ts == expected


def test_months_since_matches_calendar_rule(spark):
    as_of = as_of_time("2024-06-01 00:00:00")
    cases = [
        ("2024-05-01", 1.0),
        ("2021-06-01", 36.0),
        ("2024-02-29", 4.0 + (1 - 29) / 31),
        ("2024-04-30", 2.0 + (1 - 30) / 31),
        ("2024-07-01", -1.0),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    got = dict(df.select("t", months_since(parse_purchase_time(F.col("t")), as_of).alias("m")).collect())
    for text, want in cases:
        assert got[text] == pytest.approx(round(want, 8), abs=1e-8)
    as_of_end = as_of_time("2024-04-30 00:00:00")
    df2 = spark.createDataFrame([("2024-02-29 13:00:00",)], "t string")
    assert df2.select(months_since(parse_purchase_time(F.col("t")), as_of_end)).first()[0] == 2.0


def test_dates_of_the_extreme_epoch_times_are_null(spark):
    df = spark.createDataFrame([(-(2**63),), (2**63 - 1,)], "ms long")
    assert [r.d for r in df.select(epoch_date(F.col("ms")).alias("d")).collect()] == [None, None]
