"""Column rules and exact arithmetic on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplytics.functions.dates import days_between, utc_month
from shoplytics.functions.exact import growth_pct, half_up_ratio, money, percent, round_money
from shoplytics.functions.rules import (
    age_band,
    frequency_segment,
    is_late,
    kept_value,
    lifecycle_status,
    lost_value,
    recency_segment,
    value_segment,
)
from shoplytics.functions.text import lower_trim, trim_ws, upper_trim

UTC = dt.timezone.utc


def _one(spark, column, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(column).collect()]


def test_trim_removes_unicode_padding(spark):
    rows = [(" a b ",), ("\ta b ",), ("  a b\n",), (None,), ("",)]
    assert _one(spark, trim_ws("s"), rows, "s string") == ["a b", "a b", "a b", None, ""]
    assert _one(spark, upper_trim("s"), [(" brasil\t",)], "s string") == ["BRASIL"]
    assert _one(spark, lower_trim("s"), [(" Ana@X.COM ",)], "s string") == ["ana@x.com"]


@pytest.mark.parametrize(
    "age,band",
    [(None, "unknown"), (-1, "unknown"), (0, "unknown"), (17, "unknown"), (18, "18-25"), (25, "18-25"),
     (26, "26-35"), (35, "26-35"), (36, "36-45"), (45, "36-45"), (46, "46-60"), (60, "46-60"),
     (61, "60+"), (120, "60+"), (130, "60+")],
)
def test_age_band_boundaries(spark, age, band):
    assert _one(spark, age_band("a"), [(age,)], "a bigint") == [band]


def test_segments(spark):
    days = [(None,), (0,), (30,), (31,), (90,), (91,), (-5,)]
    assert _one(spark, recency_segment("d"), days, "d bigint") == [
        "no_purchase", "active", "active", "at_risk", "at_risk", "churned", "active"]
    counts = [(None,), (0,), (1,), (2,), (3,), (4,), (5,), (9,)]
    assert _one(spark, frequency_segment("n"), counts, "n bigint") == [
        "no_purchase", "one_time", "one_time", "occasional", "frequent", "frequent", "very_frequent", "very_frequent"]
    values = [(None,), (0.0,), (-3.0,), (49.99,), (50.0,), (199.99,), (200.0,), (499.99,), (500.0,)]
    assert _one(spark, value_segment("v"), values, "v double") == [
        "no_purchase", "no_purchase", "low", "low", "medium", "medium", "high", "high", "premium"]
    lifecycle = spark.createDataFrame([(91, 1), (90, 1), (90, 2), (None, 1), (None, 3)], "d bigint, n bigint")
    got = [r[0] for r in lifecycle.select(lifecycle_status("d", "n")).collect()]
    assert got == ["churned", "new", "repeat", "new", "repeat"]


def test_money_rounds_exact_decimals_half_away_from_zero(spark):
    rows = [(1.005,), (499.995,), (0.004,), (-1.005,), (2.675,)]
    got = _one(spark, round_money(money("p")), rows, "p double")
    assert got == [1.01, 500.0, 0.0, -1.01, 2.68]


def test_half_up_ratio_is_exact_at_ties(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (-1, 8), (5, 0), (None, 2), (1, 200)], "n bigint, d bigint")
    got = [r[0] for r in df.select(half_up_ratio("n", "d", 2)).collect()]
    assert got == [0.13, 0.33, 0.67, -0.13, None, None, 0.01]
    pct = [r[0] for r in df.select(percent("n", "d", 1)).collect()]
    assert pct == [12.5, 33.3, 66.7, -12.5, None, None, 0.5]


def test_growth_pct(spark):
    df = spark.createDataFrame(
        [(150.0, None), (50.0, 150.0), (30.0, 50.0), (40.0, 30.0), (1.0, 0.0)], "c double, p double"
    )
    got = [r[0] for r in df.select(growth_pct("c", "p", 1)).collect()]
    assert got == [None, -66.7, -40.0, 33.3, None]


def test_kept_and_lost_values(spark):
    df = spark.createDataFrame(
        [(10.0, "Returned"), (10.0, "Cancelled"), (10.0, None), (10.0, "returned"), (None, "Returned"), (None, "Complete")],
        "p double, s string",
    )
    price = money("p")
    got = df.select(
        kept_value(price, "s", ("Returned", "Cancelled")).cast("double"),
        lost_value(price, "s", ("Returned", "Cancelled")).cast("double"),
    ).collect()
    assert [tuple(r) for r in got] == [(0.0, 10.0), (0.0, 10.0), (10.0, 0.0), (10.0, 0.0), (0.0, None), (None, 0.0)]


def test_calendar_days_cross_midnight_in_utc(spark):
    rows = [
        (dt.datetime(2024, 1, 31, 23, 59, tzinfo=UTC), dt.datetime(2024, 2, 1, 0, 1, tzinfo=UTC)),
        (dt.datetime(2024, 1, 31, 8, 0, tzinfo=UTC), dt.datetime(2024, 1, 30, 9, 0, tzinfo=UTC)),
        (dt.datetime(2024, 1, 31, 8, 0, tzinfo=UTC), None),
    ]
    df = spark.createDataFrame(rows, "a timestamp, b timestamp")
    got = df.select(days_between("a", "b"), is_late(days_between("a", "b")), utc_month("a")).collect()
    assert [tuple(r) for r in got] == [
        (1, False, dt.date(2024, 1, 1)),
        (-1, False, dt.date(2024, 1, 1)),
        (None, False, dt.date(2024, 1, 1)),
    ]


def test_dates_do_not_depend_on_session_zone(spark):
    ts = dt.datetime(2024, 1, 31, 23, 30, tzinfo=UTC)
    df = spark.createDataFrame([(ts,)], "a timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = df.select(utc_month("a"), days_between(F.lit(ts), F.lit(ts + dt.timedelta(hours=1)))).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tuple(got) == (dt.date(2024, 1, 1), 1)
