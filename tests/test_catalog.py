"""Declared tables in Spark's catalog: empty, loaded, upserted and clustered."""

from __future__ import annotations

import pytest

from marketlens.functions.schemas import PRICES
from marketlens.plans import base, warehouse
from marketlens.sinks import catalog
from tests.builders import day


def price(ticker, n, close):
    return (day(n), ticker, 1.0, 2.0, 0.5, close, 10.0)


def test_tables_before_any_row(spark, workdir):
    catalog.create_tables(spark, "before_rows", workdir)
    described = catalog.describe_tables(spark, "before_rows").collect()
    assert [(r.table_name, r.column_name) for r in described if r.required] == [
        ("tickers_info", "ticker"), ("tickers_prices", "date"), ("tickers_prices", "ticker")
    ]
    assert {r.row_count for r in described} == {0} and len(described) == 6 + 7 + 15
    assert spark.sql("SELECT max(close) FROM before_rows.tickers_prices").first()[0] is None
    for rows in ([price("A", 0, 1.0), price("B", 0, 2.0)], [price("B", 0, 3.0), price("C", 1, 4.0)]):
        catalog.upsert_rows(spark, "before_rows", "tickers_prices", spark.createDataFrame(rows, PRICES), workdir, ("date", "ticker"))
    catalog.create_tables(spark, "before_rows", workdir)
    stored = spark.table("before_rows.tickers_prices")
    assert sorted((r.ticker, r.close) for r in stored.collect()) == [("A", 1.0), ("B", 3.0), ("C", 4.0)]
    with pytest.raises(Exception, match="NULL key"):
        catalog.replace_rows(spark, "before_rows", "tickers_prices", spark.createDataFrame([price(None, 0, 1.0)], PRICES), workdir)
    assert spark.table("before_rows.tickers_prices").count() == 3


def test_loaded_warehouse(spark, workdir, sf_small):
    # Adaptive execution would merge so few rows into one file.
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        _load_and_check(spark, workdir, sf_small)
    finally:
        spark.conf.set(merging, "true")


def _load_and_check(spark, workdir, sf_small):
    first = sorted(map(tuple, warehouse.create_tables(spark, sf_small, "loaded", workdir).collect()))
    assert first == sorted(map(tuple, warehouse.create_tables(spark, sf_small, "loaded", workdir).collect()))
    counts = {r[0]: r[-1] for r in first}
    assert counts == {
        "tickers_info": base.companies(spark, sf_small).count(), "tickers_prices": base.price_table(spark, sf_small).count(),
        "tickers_data": base.price_table(spark, sf_small).count(),
    }
    # Files hold ranges of tickers, so one ticker is in one or two of them.
    prices = spark.table("loaded.tickers_prices")
    assert len(prices.inputFiles()) > 2
    files = prices.selectExpr("ticker", "_metadata.file_name as file").distinct().groupBy("ticker").count()
    assert files.agg({"count": "max"}).first()[0] <= 2
    # Enriched bars are written where their indicators were computed: each ticker in one file.
    enriched = spark.table("loaded.tickers_data")
    assert len(enriched.inputFiles()) > 2
    files = enriched.selectExpr("ticker", "_metadata.file_name as file").distinct().groupBy("ticker").count()
    assert files.agg({"count": "max"}).first()[0] == 1
