"""Streaming jobs over bar files landing in a folder, with restarts."""

from __future__ import annotations

import datetime as dt

from marketlens.operators import constituents, versions
from marketlens.plans import base
from marketlens.sources import quotes
from marketlens.streaming import quotes as streams
from tests.builders import BARS_SCHEMA, listing_html, ts, write_tables

REQUESTS = [
    (1, 10, ts("2024-01-10 08:00:00"), "duckdb", None, "AAA", dt.date(2024, 1, 1), None, ts("2024-01-10 08:00:01")),
    (2, 20, ts("2024-02-10 08:00:00"), "duckdb", None, "AAA", dt.date(2024, 1, 1), None, ts("2024-02-10 08:00:01")),
]


def bars(fetch_id, fetched, close, days=range(1, 6), out_of_range=False):
    rows = [(fetch_id, dt.date(2024, 1, d), "AAA", 10.0, 12.0, 9.0, close + d, None, 5.0, ts(fetched)) for d in days]
    if out_of_range:
        rows.append((fetch_id, dt.date(2023, 12, 31), "AAA", 1.0, 1.0, 1.0, 1.0, None, 1.0, ts(fetched)))
    return rows


def land(spark, folder, name, rows):
    spark.createDataFrame(rows, BARS_SCHEMA).coalesce(1).write.parquet(f"{folder}/_landing_{name}")
    # Move the single data file into the watched folder under its own name.
    import glob
    import shutil

    part = glob.glob(f"{folder}/_landing_{name}/part-*.parquet")[0]
    shutil.copy(part, f"{folder}/quote_bars_{name}.parquet")


def source(spark, folder):
    page = listing_html([["AAA", "Triple A", "Utilities", "Power", "Springfield, Ohio", "2001-01-01", "1", "1990"]])
    write_tables(spark, folder, quote_requests=REQUESTS,
                 listing_pages=[(1, "u", dt.date(2024, 1, 1), ts("2024-01-01 00:00:00"), page)])
    return folder


def closes(df):
    return sorted((r.date.day, r.close) for r in df.collect())


def test_stream_upsert_with_late_delivery_and_restart(spark, workdir):
    folder = source(spark, f"{workdir}/raw")
    warehouse = f"{workdir}/wh"
    land(spark, folder, "1", bars(2, "2024-02-10 09:00:00", 100.0, out_of_range=True))
    first = streams.stream_quote_upsert(spark, folder, warehouse)
    assert closes(first) == [(d, 100.0 + d) for d in range(1, 6)]
    # A delivery that arrives later but was fetched earlier does not replace.
    land(spark, folder, "2", bars(1, "2024-01-10 09:00:00", 0.0))
    again = streams.stream_quote_upsert(spark, folder, warehouse)
    assert closes(again) == [(d, 100.0 + d) for d in range(1, 6)]


def test_stream_run_counts_restart_does_not_double_count(spark, workdir):
    folder = source(spark, f"{workdir}/raw")
    warehouse = f"{workdir}/wh"
    land(spark, folder, "1", bars(1, "2024-01-10 09:00:00", 0.0, out_of_range=True))
    streams.stream_run_counts(spark, folder, warehouse)
    land(spark, folder, "2", bars(2, "2024-02-10 09:00:00", 0.0, days=range(1, 3)))
    land(spark, folder, "3", bars(1, "2024-01-11 09:00:00", 0.0, days=range(6, 7)))
    out = {r.run_id: r for r in streams.stream_run_counts(spark, folder, warehouse).collect()}
    assert (out[10].bars_read, out[10].bars_selected) == (7, 6)
    assert out[10].last_fetched_at == ts("2024-01-11 09:00:00")
    assert (out[20].bars_read, out[20].bars_selected) == (2, 2)


def test_stream_enrich_equals_batch(spark, workdir):
    folder = source(spark, f"{workdir}/raw")
    warehouse = f"{workdir}/wh"
    land(spark, folder, "1", bars(1, "2024-01-10 09:00:00", 0.0, days=range(1, 20)))
    streams.stream_enrich_prices(spark, folder, warehouse)
    land(spark, folder, "2", bars(2, "2024-02-10 09:00:00", 50.0, days=range(5, 8)))
    streamed = sorted(tuple(r) for r in streams.stream_enrich_prices(spark, folder, warehouse).collect())
    landed = spark.read.option("pathGlobFilter", "quote_bars_*.parquet").parquet(folder)
    requests = spark.read.parquet(f"{folder}/quote_requests.parquet")
    prices = versions.prices(versions.latest_versions(quotes.ingested_bars(landed, requests)))
    companies = constituents.clean_constituents(spark.read.parquet(f"{folder}/listing_pages.parquet"))
    batch = sorted(tuple(r) for r in base.enrich(prices, companies).collect())
    assert streamed == batch
    assert len(streamed) == 9  # the run day ends the open request range


def test_continuous_trigger_picks_up_new_files(spark, workdir):
    folder = source(spark, f"{workdir}/raw")
    warehouse = f"{workdir}/wh"
    land(spark, folder, "1", bars(1, "2024-01-10 09:00:00", 0.0, days=range(1, 3)))
    query = streams.start_quote_upsert(spark, folder, warehouse, trigger={"processingTime": "1 second"})
    try:
        query.processAllAvailable()
        land(spark, folder, "2", bars(1, "2024-01-10 09:00:00", 0.0, days=range(3, 5)))
        query.processAllAvailable()
    finally:
        query.stop()
    from marketlens.sinks import tables
    from marketlens.sinks.store import TableStore

    assert tables.read_prices(TableStore(spark, warehouse)).count() == 4
