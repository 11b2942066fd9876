"""Versioned tables, the upsert rule and the restartable load flow."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.functions.schemas import ENRICHED_COLUMNS
from marketlens.operators import versions
from marketlens.plans import elt, market, prices
from marketlens.sinks import tables
from marketlens.sinks.store import TableStore
from tests.builders import day, listing_html, ts, write_tables

STORED = (
    "date date, ticker string, open double, high double, low double, close double, volume double, "
    "fetched_at timestamp_ntz, fetch_id bigint"
)


def batch(spark, rows):
    return spark.createDataFrame(rows, STORED)


def row(key, close, fetched, fid, d=0):
    return (day(d), key, 1.0, 2.0, 0.5, close, 10.0, ts(fetched), fid)


def table(store):
    return sorted((r.ticker, r.close) for r in versions.prices(tables.read_prices(store)).collect())


def test_upsert_replaces_and_keeps(spark, workdir):
    store = TableStore(spark, workdir)
    tables.upsert_prices(store, batch(spark, [row("a", 1.0, "2024-01-01 00:00:00", 1),
                                              row("b", 2.0, "2024-01-01 00:00:00", 1)]))
    incoming = batch(spark, [row("b", 20.0, "2024-02-01 00:00:00", 2), row("c", 30.0, "2024-02-01 00:00:00", 2)])
    tables.upsert_prices(store, incoming)
    assert table(store) == [("a", 1.0), ("b", 20.0), ("c", 30.0)]
    tables.upsert_prices(store, incoming)
    assert table(store) == [("a", 1.0), ("b", 20.0), ("c", 30.0)]



def test_older_delivery_does_not_replace_newer(spark, workdir):
    store = TableStore(spark, workdir)
    tables.upsert_prices(store, batch(spark, [row("a", 5.0, "2024-03-01 00:00:00", 9)]))
    tables.upsert_prices(store, batch(spark, [row("a", 1.0, "2024-01-01 00:00:00", 10)]))
    assert table(store) == [("a", 5.0)]
    # Same delivery time: the greater fetch id wins.
    tables.upsert_prices(store, batch(spark, [row("a", 7.0, "2024-03-01 00:00:00", 11)]))
    assert table(store) == [("a", 7.0)]


def test_all_null_version_still_wins(spark):
    rows = batch(spark, [row("a", 5.0, "2024-01-01 00:00:00", 1),
                         (day(0), "a", None, None, None, None, None, ts("2024-02-01 00:00:00"), 2)])
    got = versions.latest_versions(rows).first()
    assert got.close is None and got.fetch_id == 2


def test_null_key_rejects_batch_and_keeps_table(spark, workdir):
    store = TableStore(spark, workdir)
    tables.upsert_prices(store, batch(spark, [row("a", 1.0, "2024-01-01 00:00:00", 1)]))
    bad = batch(spark, [row("b", 2.0, "2024-01-02 00:00:00", 2), row(None, 3.0, "2024-01-02 00:00:00", 2)])
    with pytest.raises(Exception, match="NULL key"):
        tables.upsert_prices(store, bad)
    assert table(store) == [("a", 1.0)]


def test_order_of_batches_does_not_matter(spark, workdir):
    rows = [row("a", float(i), f"2024-01-0{i} 00:00:00", i) for i in range(1, 6)]
    forward, backward = TableStore(spark, f"{workdir}/f"), TableStore(spark, f"{workdir}/b")
    for r in rows:
        tables.upsert_prices(forward, batch(spark, [r]))
    for r in reversed(rows):
        tables.upsert_prices(backward, batch(spark, [r]))
    assert table(forward) == table(backward) == [("a", 5.0)]


def _flow_tables(spark, folder):
    # Made-up deliveries: two runs, a refetch that revises a bar, an
    # out-of-range bar, a NaN close and a request that delivered nothing.
    requests = [
        (1, 100, ts("2024-01-10 08:00:00"), "duckdb", None, "AAA", dt.date(2024, 1, 1), dt.date(2024, 1, 5),
         ts("2024-01-10 08:00:01")),
        (2, 100, ts("2024-01-10 08:00:00"), "duckdb", None, "^IDX", dt.date(2024, 1, 1), None,
         ts("2024-01-10 08:00:02")),
        (3, 200, ts("2024-02-10 08:00:00"), "duckdb", None, "AAA", dt.date(2024, 1, 3), None,
         ts("2024-02-10 08:00:01")),
        (4, 200, ts("2024-02-10 08:00:00"), "duckdb", None, "NOPE", dt.date(2024, 1, 3), None,
         ts("2024-02-10 08:00:02")),
    ]
    bars = []
    for i in range(4):
        bars.append((1, dt.date(2024, 1, 1 + i), "AAA", 10.0, 11.0, 9.0, 10.0 + i, None, 5.0, ts("2024-01-10 08:01:00")))
        bars.append((2, dt.date(2024, 1, 1 + i), "^IDX", 100.0, 101.0, 99.0, 100.0 + i, None, 0.0, ts("2024-01-10 08:02:00")))
    bars.append((1, dt.date(2024, 1, 6), "AAA", 1.0, 1.0, 1.0, 1.0, None, 1.0, ts("2024-01-10 08:01:00")))
    bars.append((3, dt.date(2024, 1, 4), "AAA", 10.0, 11.0, 9.0, 99.0, None, 5.0, ts("2024-02-10 08:01:00")))
    bars.append((3, dt.date(2024, 1, 5), "AAA", 10.0, 11.0, 9.0, float("nan"), None, 5.0, ts("2024-02-10 08:01:00")))
    page = listing_html([["AAA", "Triple A", "Utilities", "Power", "Springfield, Ohio", "2001-01-01", "1", "1990"]])
    pages = [(1, "u", dt.date(2024, 1, 1), ts("2024-01-01 00:00:00"), page)]
    return write_tables(spark, folder, quote_requests=requests, quote_bars=bars, listing_pages=pages)


def test_run_elt_twice_gives_same_tables(spark, workdir):
    source = _flow_tables(spark, f"{workdir}/raw")
    warehouse = f"{workdir}/wh"
    first = elt.run_flow(spark, source, warehouse)
    assert first["load"]["pending_runs"] == 2
    out1 = sorted(tuple(r) for r in tables.read_enriched(TableStore(spark, warehouse)).select(*ENRICHED_COLUMNS).collect())
    second = elt.run_flow(spark, source, warehouse)
    assert second["load"]["pending_runs"] == 0
    out2 = sorted(tuple(r) for r in tables.read_enriched(TableStore(spark, warehouse)).select(*ENRICHED_COLUMNS).collect())
    assert out1 == out2
    closes = {(r[0], r[1]): r[5] for r in out1}
    assert closes[(dt.date(2024, 1, 4), "AAA")] == 99.0
    assert closes[(dt.date(2024, 1, 5), "AAA")] is None
    assert (dt.date(2024, 1, 6), "AAA") not in closes
    sectors = {r[1]: r[-1] for r in out1}
    assert sectors == {"AAA": "Utilities", "^IDX": "Market Indexes"}
    assert first["checks"]["missing_tickers"] == 1
    quarantine = spark.read.parquet(f"{warehouse}/quarantine")
    assert sorted(r.problem for r in quarantine.collect()) == ["nan_value", "out_of_range"]


def test_run_elt_equals_enrich_prices(spark, workdir):
    source = _flow_tables(spark, f"{workdir}/raw")
    a = sorted(tuple(r) for r in elt.run_elt(spark, source).collect())
    b = sorted(tuple(r) for r in market.enrich_prices(spark, source).collect())
    assert a == b


def test_restart_skips_loaded_runs(spark, workdir):
    source = _flow_tables(spark, f"{workdir}/raw")
    warehouse = f"{workdir}/wh"
    store = TableStore(spark, warehouse)
    # A stop after the price table was written but before the ledger: the
    # restart merges those runs again, which changes nothing.
    tables.upsert_prices(store, prices.base.ingested(spark, source))
    report = elt.run_flow(spark, source, warehouse)
    assert report["load"]["pending_runs"] == 2
    assert tables.read_prices(store).count() == 9


def test_failed_write_keeps_previous_version(spark, workdir):
    store = TableStore(spark, workdir)
    store.replace("t", spark.range(3))
    boom = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        store.replace("t", boom)
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 2]


def test_upsert_rewrites_only_touched_months(spark, workdir):
    store = TableStore(spark, workdir)
    rows = [row("a", 1.0, "2024-01-01 00:00:00", 1, d=0), row("a", 2.0, "2024-01-01 00:00:00", 1, d=40)]
    tables.upsert_prices(store, batch(spark, rows))

    def january():
        return sorted(f for f in tables.read_prices(store).inputFiles() if "month=2024-01-01" in f)

    before = january()
    tables.upsert_prices(store, batch(spark, [row("a", 3.0, "2024-03-01 00:00:00", 2, d=41)]))
    assert january() == before
    assert table(store) == [("a", 1.0), ("a", 2.0), ("a", 3.0)]


@pytest.mark.parametrize("write", [tables.upsert_prices, tables.replace_prices, tables.append_prices])
def test_failed_price_write_keeps_the_table_and_can_be_repeated(spark, workdir, write, monkeypatch):
    store = TableStore(spark, workdir)
    tables.upsert_prices(store, batch(spark, [row("a", 1.0, "2024-01-01 00:00:00", 1, d=0)]))
    more = batch(spark, [row("a", 2.0, "2024-02-01 00:00:00", 2, d=1)])
    broken = more.withColumn("close", F.raise_error(F.lit("stop")).cast("double"))
    with pytest.raises(Exception):
        write(store, broken)
    assert table(store) == [("a", 1.0)]
    with monkeypatch.context() as stopped:
        stopped.setattr(tables.fs, "rename", lambda *_: False)
        with pytest.raises(RuntimeError):
            write(store, more)
    assert table(store) == [("a", 1.0)]
    write(store, more)
    assert table(store)[-1] == ("a", 2.0)


def test_bars_that_land_after_their_run_was_loaded(spark, workdir):
    full = _flow_tables(spark, f"{workdir}/raw")
    late = f"{workdir}/late"
    for name in ("quote_requests", "listing_pages", "quote_bars"):
        rows = spark.read.parquet(f"{full}/{name}.parquet")
        (rows.where("fetch_id != 2") if name == "quote_bars" else rows).write.parquet(f"{late}/{name}.parquet")
    warehouse = f"{workdir}/wh"
    assert {r.ticker for r in elt.run_elt(spark, late, warehouse).collect()} == {"AAA"}
    assert elt.run_flow(spark, full, warehouse)["load"]["pending_runs"] == 1
    stored = sorted(tuple(r) for r in tables.read_enriched(TableStore(spark, warehouse)).select(*ENRICHED_COLUMNS).collect())
    assert stored == sorted(tuple(r) for r in market.enrich_prices(spark, full).collect())
    assert elt.run_flow(spark, full, warehouse)["load"]["pending_runs"] == 0


def test_reload_then_append_and_views(spark, workdir):
    store = TableStore(spark, workdir)
    first = spark.createDataFrame([(day(0), "a", 1.0, 2.0, 0.5, 1.0, 10.0)] * 2,
                                  "date date, ticker string, open double, high double, low double, close double, "
                                  "volume double")
    assert tables.replace_prices(store, first)["rows_loaded"] == 2
    assert tables.append_prices(store, first)["rows_appended"] == 2
    assert tables.read_prices(store).count() == 4
    assert tables.replace_prices(store, first.limit(1))["rows_loaded"] == 1
    assert "tickers_prices" in tables.register_views(store)
    assert spark.sql("SELECT count(*) FROM tickers_prices").first()[0] == 1


def test_incremental_load_appends_only_newer_rows(spark, workdir):
    from marketlens.plans.prices import append_newer_rows

    store = TableStore(spark, workdir)
    tables.upsert_prices(store, batch(spark, [row("a", 1.0, "2024-01-01 00:00:00", 1, d=0),
                                              row("a", 2.0, "2024-01-01 00:00:00", 1, d=1)]))
    incoming = batch(spark, [row("a", 9.0, "2024-02-01 00:00:00", 2, d=1), row("a", 3.0, "2024-02-01 00:00:00", 2, d=2),
                             row("b", 4.0, "2024-02-01 00:00:00", 2, d=0)])
    append_newer_rows(store, incoming)
    assert table(store) == [("a", 1.0), ("a", 2.0), ("a", 3.0), ("b", 4.0)]
    append_newer_rows(store, incoming)
    assert table(store) == [("a", 1.0), ("a", 2.0), ("a", 3.0), ("b", 4.0)]
