import datetime as dt

from pyspark.sql import functions as F

from fundlake.functions.scalars import (
    decimal_text_to_double,
    decimal_text_to_float,
    html_cell_text,
    published_timestamp,
    quarter_start,
    utc_date,
)
from tests.helpers import ts


def test_float_scores_follow_32_bit_rounding(spark):
    df = spark.createDataFrame(
        [("0.1",), (" 0.5\t",), ("n/a",), ("NaN",), (None,), ("1.5f",), ("Infinity",), ("1e39",), ("-0.25",), ("",)],
        "s string",
    )
    got = [r[0] for r in df.select(decimal_text_to_float(F.col("s")).cast("double")).collect()]
    assert got == [0.10000000149011612, 0.5, None, None, None, None, None, None, -0.25, None]


def test_double_scores_keep_precision(spark):
    df = spark.createDataFrame([("0.1",), ("1e400",), ("abc",)], "s string")
    got = [r[0] for r in df.select(decimal_text_to_double(F.col("s"))).collect()]
    assert got == [0.1, None, None]


def test_cell_text_strips_markup_entities_and_white_space(spark):
    cells = [
        '<a href="x">AB&amp;C</a>\n',
        "  XYZ.B \t",
        "&lt;b&gt; &quot;Q&#39;s&quot;",
        "&amp;lt;",
        "0700\n",
    ]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(html_cell_text(F.col("c"))).collect()]
    assert got == ["AB&C", "XYZ.B", "<b> \"Q's\"", "&lt;", "0700"]


def test_dates_are_utc_whatever_the_session_zone(spark):
    df = spark.createDataFrame([(ts(2024, 3, 31, 23, 30),)], "t timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert df.select(utc_date(F.col("t"))).first()[0] == dt.date(2024, 3, 31)
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_date(F.col("t"))).first()[0] == dt.date(2024, 3, 31)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_published_text_is_a_utc_instant(spark):
    df = spark.createDataFrame([("20240205T153721",), ("garbage",), (None,)], "s string")
    got = [r[0] for r in df.select(F.unix_seconds(published_timestamp(F.col("s")))).collect()]
    assert got == [int(ts(2024, 2, 5, 15, 37, 21).timestamp()), None, None]


def test_quarter_start(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 31),), (dt.date(2023, 12, 31),)], "d date")
    assert [r[0] for r in df.select(quarter_start(F.col("d"))).collect()] == [dt.date(2024, 1, 1), dt.date(2023, 10, 1)]
