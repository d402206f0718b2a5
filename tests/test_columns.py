"""Scalar rules: times, numbers, keys, weeks and title normalisation."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from liftlog.functions import columns as C


def _one(spark, values, expr, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_wall_clock_accepts_case_and_leading_zeros(spark):
    got = _one(spark, ["Jul 5, 2026, 06:52 pm", "jul 05, 2026, 12:00 AM", "Jul 5, 2026, 12:00 PM"], C.parse_wall_clock)
    assert got == [dt.datetime(2026, 7, 5, 18, 52), dt.datetime(2026, 7, 5, 0, 0), dt.datetime(2026, 7, 5, 12, 0)]


def test_wall_clock_rejects_other_layouts(spark):
    bad = ["31 Jul 2026, 18:52", "July 31, 2026, 6:52 PM", "Feb 30, 2026, 1:00 PM", "", " Jul 5, 2026, 6:52 PM",
           "Jul 5, 2026, 6:52 PM x", "Jul 5, 2026, 6:52 PM", None]
    assert _one(spark, bad, C.parse_wall_clock) == [None] * len(bad)


def test_wall_clock_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert _one(spark, ["Mar 8, 2026, 2:30 AM"], C.parse_wall_clock) == [dt.datetime(2026, 3, 8, 2, 30)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_whole_number_rounds_half_away_from_zero(spark):
    got = _one(spark, ["137.5", "8.5", "2.4", "-2.5", "1e2", " 12 ", "n/a", "1,000", "", "-", "NaN"], C.whole_number)
    assert got == [Decimal(138), Decimal(9), Decimal(2), Decimal(-3), Decimal(100), Decimal(12), None, None, None, None, None]


def test_decimal_double_rejects_non_decimal_text(spark):
    assert _one(spark, ["2.5", " 10.25 ", "NaN", "inf", "1d", "n/a", ""], C.decimal_double) == [2.5, 10.25, None, None, None, None, None]


def test_surrogate_key_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("Dec 29, 2025, 6:00 PM", "Bench Press", "1"), ("x", None, "1")], "a string, b string, c string")
    got = [r[0] for r in df.select(C.surrogate_key("a", "b", "c")).collect()]
    assert got == ["a91bb59e8c7e55ffaf194bcfdc38671a", None]


def test_week_start_is_monday(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 4, 23, 59),), (dt.datetime(2026, 1, 5, 0, 0),)], "t timestamp_ntz")
    got = [r[0] for r in df.select(C.week_start("t")).collect()]
    assert got == [dt.datetime(2025, 12, 29), dt.datetime(2026, 1, 5)]


def test_normalize_title_groups_case_spacing_and_width(spark):
    titles = ["Bench Press (Barbell)", "  bench   press (barbell) ", "Ｂench Press (Barbell)", "BENCH PRESS (BARBELL)"]
    got = set(_one(spark, titles, C.normalize_title))
    assert got == {"bench press (barbell)"}
