"""Enriched bars and the reports over them, against values computed in plain
Python from the stored prices and the company list."""

from __future__ import annotations

import datetime as dt
import logging
import math
from collections import defaultdict
from statistics import mean

import pytest

from marketlens.functions.schemas import METRICS
from marketlens.plans import base, charts, elt, market
from marketlens.session import build_session
from marketlens.streaming import quotes as streams


def average(values):
    present = [v for v in values if v is not None]
    return mean(present) if present else None


def strength(rows):
    """100 - 100 / (1 + gains / losses) of the rows' own opens and closes."""
    moves = [r["close"] - r["open"] for r in rows if r["close"] is not None and r["open"] is not None]
    losses = -sum(m for m in moves if m < 0)
    return 100 - 100 / (1 + sum(m for m in moves if m > 0) / losses) if losses else None


def sector_of(ticker, companies):
    listed = companies.get(ticker)
    if listed is not None:
        return listed
    if ticker.startswith("^"):
        return "Market Indexes"
    return "ETF" if ticker in ("VOO", "SPY") else "Crypto" if ticker.endswith("-USD") else None


@pytest.fixture(scope="module", params=["sf_small", "odd_dir"])
def expected(spark, request):
    """The folder, and the enriched rows by ticker and date."""
    folder = request.getfixturevalue(request.param)
    companies = {r["ticker"]: r["sector"] for r in base.companies(spark, folder).collect()}
    series = defaultdict(list)
    for r in base.price_table(spark, folder).orderBy("ticker", "date").collect():
        series[r["ticker"]].append(r.asDict())
    out = {}
    for ticker, rows in series.items():
        for i, r in enumerate(rows):
            last = {n: average([x["close"] for x in rows[max(0, i + 1 - n) : i + 1]]) for n in (7, 10, 12, 20, 24, 30, 100)}
            r |= {f"ma_{n}": last[n] for n in (7, 10, 20, 30, 100)}
            r["macd"] = None if last[12] is None or last[24] is None else last[12] - last[24]
            r["rsi"] = strength(rows[max(0, i - 23) : i + 1])
            r["sector"] = sector_of(ticker, companies) if ticker is not None else None
            out[ticker, r["date"]] = r
    return folder, out


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-7)
    return a == b


@pytest.mark.parametrize("job", [market.enrich_prices, elt.run_elt, streams.stream_enrich_prices])
def test_enriched_bars(spark, expected, job):
    folder, rows = expected
    found = job(spark, folder).collect()
    assert len(found) == len(rows)
    for r in found:
        wanted = rows[r["ticker"], r["date"]]
        assert all(same(r[c], wanted[c]) for c in [*METRICS, "sector"]), (r, wanted)


def test_history_and_yearly_reports(spark, expected):
    folder, rows = expected
    start = dt.date(2020, 1, 1)
    index = [r for (ticker, date), r in sorted(rows.items()) if ticker == "^MKTX" and date >= start]
    history = market.ticker_history(spark, folder).collect()
    assert [r["date"] for r in history] == [r["date"] for r in index]
    assert all(same(a["ma_100"], b["ma_100"]) for a, b in zip(history, index))
    closes = defaultdict(list)
    for r in rows.values():
        closes["ticker", r["date"].year, r["ticker"]].append(r["close"])
        closes["sector", r["date"].year, r["sector"]].append(r["close"])
        if r["date"] >= start:
            closes["all", r["date"].year, None].append(r["close"])
    for kind, job in (("ticker", market.yearly_by_ticker), ("sector", market.yearly_by_sector)):
        found = {(kind, r["year"], r[kind]): r["avg_price"] for r in job(spark, folder).collect()}
        assert found.keys() == {k for k in closes if k[0] == kind}
        assert all(same(v, average(closes[k])) for k, v in found.items())
    summary = market.yearly_summary(spark, folder).collect()
    assert [(r["year"], r["count"]) for r in summary] == sorted((y, len(v)) for (k, y, _), v in closes.items() if k == "all")
    for r in market.sector_growth(spark, folder).collect():
        before = average(closes.get(("sector", r["year"] - 1, r["sector"]), []))
        assert same(r["growth"], r["avg_price"] / before - 1 if before else None)


def test_reported_numbers(spark, expected, caplog):
    folder, rows = expected
    with caplog.at_level(logging.INFO, "marketlens"):
        blank = market.missing_sector(spark, folder).count()
        charts.compare_tickers(spark, folder)
    assert blank == sum(not (r["sector"] or "").strip() for r in rows.values())
    assert f"missing sector: {blank} rows" in caplog.text and "invalid requests" in caplog.text


def test_comparisons(spark, expected):
    folder, rows = expected
    requests = spark.read.parquet(folder + "/compare_requests.parquet").dropDuplicates(["request_id"]).limit(40)
    wanted = {}
    for r in charts.valid_requests(requests).collect():
        for (ticker, date), bar in rows.items():
            for side in (1, 2):
                if ticker.upper() == r[f"t{side}"] and date >= r["start_date"]:
                    wanted.setdefault((r["request_id"], date), [None, None])[side - 1] = bar[r["metric"]]
    found = {(r[0], r[1]): [r[2], r[3]] for r in charts.compare(requests, base.enriched_metrics(spark, folder)).collect()}
    assert found.keys() == wanted.keys()
    assert all(same(a, b) for k in found for a, b in zip(found[k], wanted[k]))


def test_a_cluster_keeps_its_number_of_shuffle_partitions(monkeypatch):
    from marketlens import session

    settings = {}

    class Builder:
        def master(self, _):
            return self

        appName = master

        def config(self, key, value):
            settings[key] = value
            return self

        def getOrCreate(self):
            raise StopIteration

    monkeypatch.setattr(session, "SparkSession", type("Session", (), {"builder": Builder()}))
    with pytest.raises(StopIteration):
        build_session("spark://host:7077")
    assert "spark.sql.shuffle.partitions" not in settings
