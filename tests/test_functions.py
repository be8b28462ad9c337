"""Edge rows for the cleaning functions, built inline."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from funnelstar.functions.dates import parse_export_date, utc_date, whole_days_between
from funnelstar.functions.formats import count_text, money_text, percent_text
from funnelstar.functions.text import clean_email, has_value_flag, norm_name, parse_money


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_every_date_spelling_of_one_day(spark):
    spellings = ["2024-03-03", " 03/03/2024 ", "3/3/2024", "03/3/2024", "Mar 3 2024", "March 3, 2024", "mar 3, 2024",
                 "MAR 3 2024", "45354"]
    assert _one_col(spark, spellings, parse_export_date) == [dt.date(2024, 3, 3)] * len(spellings)


def test_unreadable_dates_are_null(spark):
    junk = ["", "   ", "x", "2027-13-01", "4535", "39999", "TBD", "Elio Belholt", "2024-02-30", "51000", None]
    assert _one_col(spark, junk, parse_export_date) == [None] * len(junk)


def test_future_dates_are_kept(spark):
    assert _one_col(spark, ["2029-05-01"], parse_export_date) == [dt.date(2029, 5, 1)]


def test_money(spark):
    got = _one_col(spark, ["$12,500", "12500.00", "12 500", "$12,500.00", "0", "$-900", "n/a", "TBD", "-", "", None],
                   parse_money)
    assert got == [Decimal("12500.00")] * 4 + [Decimal("0.00")] + [None] * 6


def test_names(spark):
    got = _one_col(spark, ["Lopez, Maria", " MARIA  lopez ", "Lopez,Maria", "maria", None], norm_name)
    assert got == ["maria lopez", "maria lopez", "maria lopez", "maria", None]


def test_email_and_quote_flags(spark):
    assert _one_col(spark, ["", "n/a", "N/A ", "-", " A@B.EXAMPLE "], clean_email) == [None] * 4 + ["a@b.example"]
    assert _one_col(spark, ["", " ", "n/a", "-", "TBD", "$1", None], has_value_flag) == [0, 0, 0, 0, 0, 1, 0]


def test_utc_helpers_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(dt.datetime(2026, 12, 31, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
        row = df.select(utc_date("t").alias("d"),
                        whole_days_between(F.col("t"), F.lit(dt.datetime(2027, 1, 2, 23, 0, tzinfo=dt.timezone.utc))).alias("n")).first()
        assert row.d == dt.date(2026, 12, 31)
        assert row.n == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_display_formats(spark):
    df = spark.createDataFrame([(1234, 1578349.5, 0.5364, None)], "c long, m double, r double, z double")
    row = df.select(count_text("c"), money_text("m"), percent_text("r"), money_text("z")).first()
    assert list(row) == ["1,234", "$1,578,350", "53.6%", "—"]
