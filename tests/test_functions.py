"""Column expressions on hand-picked values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marketlens.functions import columns as C


def one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], f"v {schema}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_ticker_year_location(spark):
    assert one(spark, C.clean_ticker, "AB.C", "string") == "AB-C"
    assert one(spark, C.leading_year, "1999 (1901)", "string") == 1999
    assert one(spark, C.leading_year, "1997[4]", "string") == 1997
    assert one(spark, C.leading_year, "1885/1890", "string") == 1885
    assert one(spark, C.leading_year, "c. 1850", "string") is None
    assert one(spark, C.last_location, "Springfield, Ohio", "string") == "Ohio"
    assert one(spark, C.last_location, "Lake Orrin, Greywater County, Ohio", "string") == "Ohio"
    assert one(spark, C.last_location, "Bermuda", "string") == "Bermuda"


def test_iso_week(spark):
    assert one(spark, C.iso_week, dt.date(2024, 12, 30), "date") == 1
    assert one(spark, C.iso_week, dt.date(2021, 1, 3), "date") == 53


def test_significant_digits(spark):
    values = [123456789.0, 1234565.0, 100.0625, 0.0, None, -2.5e-7, 25.399999618530273]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(C.significant_digits("v")).collect()]
    assert got == [123457000.0, 1234560.0, 100.062, 0.0, None, -2.5e-7, 25.4]


def test_fill_sector(spark):
    rows = [("^X-USD", None), ("VOO", None), ("ABC-USD", None), ("ZZZ", None), ("SPY", " "), ("^IDX", "Tech")]
    df = spark.createDataFrame(rows, "ticker string, sector string")
    got = [r[0] for r in df.select(C.fill_sector("sector", "ticker")).collect()]
    assert got == ["Market Indexes", "ETF", "Crypto", None, " ", "Tech"]


def test_blank(spark):
    df = spark.createDataFrame([(None,), ("",), ("  ",), ("\t",), ("a",)], "s string")
    assert [r[0] for r in df.select(C.is_blank("s")).collect()] == [True, True, True, True, False]


def test_nan_to_null(spark):
    df = spark.createDataFrame([(float("nan"),), (1.5,), (None,)], "x double")
    assert [r[0] for r in df.select(C.nan_to_null("x")).collect()] == [None, 1.5, None]


def test_parse_date(spark):
    df = spark.createDataFrame([("2024-02-29",), ("not a date",), (None,)], "s string")
    assert [r[0] for r in df.select(C.parse_date("s")).collect()] == [dt.date(2024, 2, 29), None, None]
    import pytest

    with pytest.raises(Exception):
        df.select(C.parse_date("s", strict=True)).collect()
