"""The stored enriched bars after new, late and revised deliveries, against a full computation."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from marketlens.functions.schemas import ENRICHED_COLUMNS, PRICE_VALUES
from marketlens.plans import base, elt, market
from marketlens.sinks import tables
from marketlens.sinks.store import TableStore
from tests.builders import day, listing_html, ts, write_tables
from tests.test_enriched import same

COMPANY = ("A", "Company A", "Energy", "Oslo", 1990, "2001-01-01")


def bars(rng, tickers, days, fetch_id, share=0.8):
    """Bars on random days, so that months hold different numbers of rows."""
    fetched = ts("2024-01-01 00:00:00") + dt.timedelta(days=fetch_id)
    rows = []
    for ticker in tickers:
        for n in days:
            if rng.random() < share:
                close = rng.choice([None, *range(1, 50)])
                rows.append((day(n), ticker, 20.0, 50.0, 1.0, close and float(close), 10.0, fetched, fetch_id))
    return rows


def stored(store):
    return {(r.ticker, r.date): tuple(r) for r in tables.read_enriched(store).select(*ENRICHED_COLUMNS).collect()}


def computed(store):
    companies = store.read("tickers_info")
    return {(r.ticker, r.date): tuple(r) for r in base.enrich(tables.read_prices(store), companies).collect()}


def values(store):
    return {(r.ticker, r.date): tuple(r[c] for c in PRICE_VALUES) for r in tables.read_prices(store).collect()}


def _delivery(run, first, days, bad=False):
    """One request of a run and its clean bars; with ``bad``, one has no number for its close."""
    started = dt.datetime(2024, 3, 1) + dt.timedelta(days=run)
    request = (run, run, started, "duckdb", None, "A", day(0), None, started)
    rows = [(run, day(first + i), "A", 5.0, 6.0, 4.0, float("nan") if bad and i == 0 else run + 5.0 + i, None, 1.0, started) for i in range(days)]
    return request, rows


def test_load_days_without_bad_bars(spark, workdir):
    page = listing_html([["A", "Company A", "Energy", "Oil", "Oslo", "2001-01-01", "1", "1990"]])
    loads = [_delivery(1, 0, 20, bad=True), _delivery(2, 18, 4), _delivery(3, 21, 2)]
    for warehouse, first, last in ((f"{workdir}/mixed", 0, 3), (f"{workdir}/clean", 1, 2)):
        for upto in range(first + 1, last + 1):
            requests, rows = zip(*loads[first:upto])
            folder = write_tables(spark, f"{warehouse}-{upto}", quote_requests=list(requests), quote_bars=sum(rows, []),
                                  listing_pages=[(1, "u", day(0), ts("2024-01-01 00:00:00"), page)])
            report = elt.run_flow(spark, folder, warehouse)
            assert report["load"]["pending_runs"] == 1
            assert report["load"]["quarantined"]["nan_value"] == (upto == 1)
            expected = {tuple(r) for r in market.enrich_prices(spark, folder).collect()}
            assert set(stored(TableStore(spark, warehouse)).values()) == expected
            assert report["checks"]["stored_rows"] == len(expected)


def test_reports_read_the_stored_table_until_the_source_changes(spark, workdir, sf_small):
    for name in (*base.ENRICHED_FROM, "compare_requests"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").write.parquet(f"{workdir}/{name}.parquet")
    jobs = [market.ticker_history, market.yearly_by_sector, market.yearly_by_ticker, market.yearly_summary, market.yearly_analysis]

    def answers():
        return [sorted(map(repr, job(spark, workdir).select(F.col("*")).drop("avg_price", "ma_100", "macd").collect())) for job in jobs]

    computed_answers = answers()
    market.enrich_prices(spark, workdir)
    for job in jobs:
        assert not any("quote_bars" in f for f in job(spark, workdir).inputFiles())
    assert answers() == computed_answers
    spark.read.parquet(f"{sf_small}/quote_bars.parquet").limit(10).write.mode("append").parquet(f"{workdir}/quote_bars.parquet")
    assert any("quote_bars" in f for f in market.ticker_history(spark, workdir).inputFiles())
