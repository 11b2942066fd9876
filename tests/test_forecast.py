"""The return forecast learns a planted relation and is scored on later days."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from marketlens.plans import forecast


def test_forecast_recovers_planted_relation(spark):
    rng = random.Random(7)
    rows = []
    for t in range(4):
        for i in range(300):
            close = 50.0 + rng.random() * 50
            momentum = (rng.random() - 0.5) * 4
            ret = 0.3 * momentum / close + rng.gauss(0, 0.001)
            rows.append((f"T{t}", dt.date(2020, 1, 1) + dt.timedelta(days=i), close, close * 1.01, close * 0.99,
                         close, momentum, 1.0, ret))
    frame = spark.createDataFrame(
        rows, "ticker string, date date, close double, ma_10 double, ma_20 double, ema_20 double, "
              "momentum double, volatility double, next_day_return double")
    predicted, scores = forecast.forecast(frame, test_start="2020-09-01")
    splits = {r.split: r["count"] for r in predicted.groupBy("split").count().collect()}
    assert splits["test"] == 4 * (300 - 244) and splits["train"] == 4 * 244
    assert scores["rmse"] < 0.5 * scores["rmse_zero"]
    assert scores["sign_hit"] > 0.8


def test_forecast_on_stored_prices_runs(spark, sf_small):
    from marketlens.plans import base, market

    predicted, scores = forecast.forecast(market.features(base.price_table(spark, sf_small)))
    assert scores["test_rows"] > 0 and predicted.where("split = 'train'").count() > 0


def test_latest_bar_of_each_ticker_is_predicted(spark, sf_small):
    from marketlens.plans import base

    predicted = forecast.forecast_next_day_return(spark, sf_small)
    latest = predicted.groupBy("ticker").agg(F.max("date").alias("date"))
    stored = base.price_table(spark, sf_small).where("close > 0").groupBy("ticker").agg(F.max("date").alias("date"), F.count("*").alias("n"))
    assert latest.join(stored.where("n > 60"), ["ticker", "date"]).count() > 0.9 * stored.where("n > 60").count()
    assert predicted.where("split = 'new' and predicted_return is null").count() == 0
