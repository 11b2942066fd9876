"""Indicators on hand-computed series."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from marketlens.operators import indicators
from marketlens.plans import base, charts, market
from tests.builders import price_rows


def rows(df, order="date"):
    return [r.asDict() for r in df.orderBy(order).collect()]


def approx(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


MIXED_OPEN = [10.0, 12.0, 11.0, 11.0, 14.0, 12.0]
MIXED_CLOSE = [12.0, 11.0, 11.0, 14.0, 12.0, 18.0]


def test_mixed_series_stored_indicators(spark):
    prices = price_rows(spark, "T", MIXED_OPEN, MIXED_CLOSE)
    out = rows(indicators.add_stored_indicators(prices))
    ma7 = [12, 11.5, 11.333333, 12, 12, 13]
    rsi = [None, 66.666667, 66.666667, 83.333333, 62.5, 78.571429]
    for r, m, x in zip(out, ma7, rsi):
        assert approx(r["ma_7"], m)
        assert approx(r["rsi"], x)
        assert r["macd"] == 0.0


def test_mixed_series_features(spark):
    prices = price_rows(spark, "T", MIXED_OPEN, MIXED_CLOSE)
    out = rows(market.features(prices))
    ema20 = [12, 11.904762, 11.818594, 12.026347, 12.023838, 12.592996]
    momentum = [None, None, None, None, None, 6.0]
    ret = [-0.083333, 0.0, 0.272727, -0.142857, 0.5, None]
    for r, e, m, n in zip(out, ema20, momentum, ret):
        assert approx(r["ema_20"], e)
        assert approx(r["momentum"], m)
        assert approx(r["next_day_return"], n)
        assert r["ma_10"] is None and r["ma_20"] is None and r["volatility"] is None


def test_mixed_series_chart_directions(spark):
    prices = price_rows(spark, "T", MIXED_OPEN, MIXED_CLOSE)
    enriched = base.enrich(prices, spark.createDataFrame([], "ticker string, sector string"))
    out = rows(charts.chart_rows(enriched, start_date="2000-01-01"), "time")
    assert [r["candle_direction"] for r in out] == ["bull", "bear", "bull", "bull", "bear", "bull"]
    assert all(r["macd_line"] is None and r["macd_direction"] == "bear" for r in out)


RAMP_CLOSE = [float(i) for i in range(1, 31)]
RAMP_OPEN = [c - 0.5 for c in RAMP_CLOSE]


def test_ramp(spark):
    prices = price_rows(spark, "R", RAMP_OPEN, RAMP_CLOSE)
    stored = rows(indicators.add_stored_indicators(prices))
    assert approx(stored[29]["ma_7"], 27.0) and approx(stored[29]["ma_100"], 15.5)
    assert all(r["rsi"] is None for r in stored)
    assert all(approx(r["macd"], 0.0) for r in stored[:12])
    assert approx(stored[12]["macd"], 0.5)
    assert all(approx(r["macd"], 6.0) for r in stored[23:])
    feats = rows(market.features(prices))
    assert all(r["ma_10"] is None for r in feats[:9]) and approx(feats[9]["ma_10"], 5.5)
    assert all(r["volatility"] is None for r in feats[:19])
    assert all(approx(r["volatility"], math.sqrt(35)) for r in feats[19:])


def test_ramp_exponential_macd(spark):
    prices = price_rows(spark, "R", RAMP_OPEN, RAMP_CLOSE)
    enriched = base.enrich(prices, spark.createDataFrame([], "ticker string, sector string"))
    out = rows(charts.chart_rows(enriched, start_date="2000-01-01"), "time")
    assert all(r["macd_line"] is None for r in out[:11])
    assert all(approx(r["macd_line"], 3.0) for r in out[11:])
    assert all(r["macd_signal"] is None for r in out[:15])
    assert all(approx(r["macd_signal"], 3.0) and approx(r["macd_hist"], 0.0, 1e-9) for r in out[15:])
    assert all(r["macd_direction"] == "bull" for r in out[11:])


def test_only_down_days_give_zero_rsi(spark):
    prices = price_rows(spark, "D", [5.0, 4.0, 3.0], [4.0, 3.0, 2.0])
    assert [r["rsi"] for r in rows(indicators.add_stored_indicators(prices))] == [0.0, 0.0, 0.0]


def test_next_day_return_of_zero_close_is_null(spark):
    prices = price_rows(spark, "Z", [1.0, 1.0], [0.0, 5.0])
    assert [r["next_day_return"] for r in rows(market.features(prices))] == [None, None]


def test_tickers_do_not_affect_each_other(spark):
    one = price_rows(spark, "A", MIXED_OPEN, MIXED_CLOSE)
    two = price_rows(spark, "B", RAMP_OPEN, RAMP_CLOSE)
    alone = rows(indicators.add_stored_indicators(one))
    together = rows(indicators.add_stored_indicators(one.unionByName(two)).where(F.col("ticker") == "A"))
    assert alone == together


def test_rsi_stays_in_range_on_real_tables(spark, sf_mid):
    e = base.enriched(spark, sf_mid)
    bad = e.where(F.col("rsi").isNotNull() & ((F.col("rsi") < 0) | (F.col("rsi") > 100))).count()
    assert bad == 0


@pytest.mark.parametrize("partitions", [1, 7])
def test_partition_count_does_not_matter(spark, partitions):
    prices = price_rows(spark, "R", RAMP_OPEN, RAMP_CLOSE).repartition(partitions)
    out = rows(market.features(prices))
    assert approx(out[29]["ema_20"], rows(market.features(price_rows(spark, "R", RAMP_OPEN, RAMP_CLOSE)))[29]["ema_20"])
