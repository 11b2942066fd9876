"""Written outputs: JSON chart records, dated snapshots and the quarantine."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F
from marketlens.plans import base, charts, prices
from marketlens.sources import quotes
from marketlens.sources.tables import read_table


def test_series_records_parse_back_to_chart_values(spark, sf_small):
    feed = charts.chart_rows(base.enriched_metrics(spark, sf_small))
    series = charts.series_records(feed)
    assert series.count() == 4 * feed.count()
    by_key = {(r.ticker, r.time): r for r in feed.collect()}
    for r in series.collect():
        record = json.loads(r.record)
        row = by_key[(r.ticker, r.time)]
        assert record["time"] == r.time
        if r.series == "candle":
            assert set(record) == {"time", "open", "high", "low", "close", "volume", "candle_direction"}
            assert record["close"] == row.close and record["candle_direction"] == row.candle_direction
        else:
            assert set(record) == {"time", "value"}
            assert record["value"] == row[r.series]


def test_conformed_rows_split_into_valid_and_quarantine(spark, sf_small, workdir):
    bars = read_table(spark, sf_small, "quote_bars")
    requests = read_table(spark, sf_small, "quote_requests")
    written = prices.write_conformed(quotes.conform_quotes(bars, requests), workdir)
    valid = spark.read.parquet(written["valid"])
    quarantine = spark.read.parquet(written["quarantine"]) if os.path.exists(written["quarantine"]) else None
    assert valid.where(F.col("problem").isNotNull()).count() == 0
    bad = 0 if quarantine is None else quarantine.count()
    assert valid.count() + bad == bars.count() == written["rows"]
    assert bad == sum(written[p] for p in quotes.PROBLEMS)
    ingested = quotes.ingest_quotes(bars, requests)
    keyed = ingested.where(F.col("ticker").isNotNull()).count()
    assert valid.count() == keyed - written["nan_value"]
