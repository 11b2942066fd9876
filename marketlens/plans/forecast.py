"""Next-day return forecast from the feature frame.

Features are made scale-free (each relative to the day's close) so one
linear model serves cheap and expensive instruments alike.  The split is by
time: the model learns from earlier days and is scored on later ones, never
on rows it saw.  Training is Spark ML's distributed least squares.
"""

from __future__ import annotations

import datetime as dt
import logging

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.plans import base
from marketlens.plans.market import features
from marketlens.session import fresh_folder

log = logging.getLogger("marketlens")

FEATURES = ["rel_ma_10", "rel_ma_20", "rel_ema_20", "rel_momentum", "rel_volatility"]


def model_frame(feature_rows: DataFrame, *more: str) -> DataFrame:
    """Scale-free features, for rows where all are present, the label and any ``more`` columns.  A
    ticker's latest bar has no label yet; it is the one to forecast."""
    close = F.col("close")
    rel = {
        "rel_ma_10": F.try_divide(F.col("ma_10"), close) - 1,
        "rel_ma_20": F.try_divide(F.col("ma_20"), close) - 1,
        "rel_ema_20": F.try_divide(F.col("ema_20"), close) - 1,
        "rel_momentum": F.try_divide(F.col("momentum"), close),
        "rel_volatility": F.try_divide(F.col("volatility"), close),
    }
    frame = feature_rows.select("ticker", "date", "next_day_return", *more, *[v.alias(k) for k, v in rel.items()])
    complete = F.lit(True)
    for name in FEATURES:
        complete = complete & F.col(name).isNotNull() & ~F.isnan(name)
    return frame.where(complete)


def split_date(frame: DataFrame, train_share: float = 0.8):
    """The day before which ``train_share`` of the rows fall (approximate)."""
    epoch = dt.date(1970, 1, 1)
    ordinal = F.datediff(F.col("date"), F.lit(epoch))
    cut = frame.select(F.percentile_approx(ordinal, train_share, 10000)).first()[0]
    return None if cut is None else epoch + dt.timedelta(days=int(cut))


def forecast(feature_rows: DataFrame, test_start: str | None = None, reg: float = 1e-6) -> tuple[DataFrame, dict]:
    """Fit on days before ``test_start`` and predict every usable row.

    Returns the predictions (``ticker, date, next_day_return,
    predicted_return, split``; split is ``new`` where the next day is not known yet) and held-out scores: RMSE of the model, RMSE
    of always predicting 0, and the share of test days whose sign is right.  Without
    a day to learn from there are no predictions.
    """
    spark = feature_rows.sparkSession
    path = fresh_folder(spark, "forecast_features")
    model_frame(feature_rows).write.parquet(path)
    frame = spark.read.parquet(path)
    start = F.lit(test_start).cast("date") if test_start else F.lit(split_date(frame))
    labelled = frame.withColumn("split", 
        F.when(F.col("next_day_return").isNull(), "new").when(F.col("date") < start, "train").otherwise("test"),
    )
    if not labelled.where(F.col("split") == "train").take(1):
        nothing = labelled.limit(0).select("ticker", "date", "next_day_return", F.lit(0.0).alias("predicted_return"), "split")
        return nothing, {"test_rows": 0}
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(labelled)
    model = LinearRegression(
        featuresCol="features", labelCol="next_day_return", regParam=reg, elasticNetParam=0.0
    ).fit(assembled.where(F.col("split") == "train"))
    predicted = model.transform(assembled).select(
        "ticker", "date", "next_day_return", F.col("prediction").alias("predicted_return"), "split"
    )
    err = F.col("predicted_return") - F.col("next_day_return")
    scores = predicted.where(F.col("split") == "test").agg(
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sqrt(F.avg(F.col("next_day_return") ** 2)).alias("rmse_zero"),
        F.avg((F.signum("predicted_return") == F.signum("next_day_return")).cast("double")).alias("sign_hit"),
        F.count(F.lit(1)).alias("test_rows"),
    ).first().asDict()
    log.info("forecast held-out scores: %s", scores)
    return predicted, scores


def forecast_next_day_return(spark: SparkSession, source_dir: str, test_start: str | None = None) -> DataFrame:
    """Predicted next-day return for every usable stored bar."""
    predicted, _ = forecast(features(base.price_table(spark, source_dir)), test_start)
    return predicted


def monthly_errors(feature_rows: DataFrame, start: str = "2020-01-01", reg: float = 1e-9) -> DataFrame:
    """Test the forecast month by month from ``start``'s month on, each time learning
    only from rows whose next day was known before the month began.

    Least squares needs only sums of products.  One pass over the rows gives these by
    month; each month's model then comes from the sums of the months before it, and its
    error from the month's own.  So a longer test costs no further pass, and what reaches
    Spark's driver is one row for each month.
    """
    known = F.lead("date").over(Window.partitionBy("ticker").orderBy("date"))
    frame = model_frame(feature_rows.withColumn("known", known), "known").where(F.col("next_day_return").isNotNull())
    terms = [F.lit(1.0), *map(F.col, FEATURES), F.col("next_day_return")]
    pairs = [(i, j) for i in range(len(terms)) for j in range(i + 1)]
    sums = [F.sum(terms[i] * terms[j]) for i, j in pairs]
    month = F.date_trunc("month", "date").cast("date")
    learned = F.add_months(F.date_trunc("month", "known").cast("date"), 1)
    kinds = F.explode(F.array(F.struct(F.lit(0).alias("kind"), learned.alias("month")), F.struct(F.lit(1).alias("kind"), month.alias("month"))))
    rows = frame.withColumn("use", kinds).groupBy("use.month", "use.kind").agg(F.array(*sums).alias("sums")).orderBy("month", "kind").collect()

    def products(values: list[float]) -> np.ndarray:
        out = np.zeros((len(terms), len(terms)))
        for (i, j), value in zip(pairs, values):
            out[i, j] = out[j, i] = value
        return out

    seen, found = np.zeros((len(terms), len(terms))), []
    first = dt.date.fromisoformat(start).replace(day=1)
    for row in rows:
        own = products(row["sums"])
        if row["kind"] == 0:
            seen += own
        elif row["month"] >= first and seen[0, 0]:
            scale = np.sqrt(np.maximum(np.diag(seen)[:-1], 1e-300))
            scaled = seen[:-1, :-1] / np.outer(scale, scale) + reg * np.eye(len(scale))
            error = np.append(-np.linalg.solve(scaled, seen[:-1, -1] / scale) / scale, 1.0)
            n = float(own[0, 0])
            found.append((row["month"], round(float(seen[0, 0])), round(n), max(0.0, float(error @ own @ error) / n), float(own[-1, -1] / n)))
    return feature_rows.sparkSession.createDataFrame(
        found, "month date, learned_from long, forecasts long, model_error double, zero_error double"
    )


def forecast_backtest(spark: SparkSession, source_dir: str, start: str = "2020-01-01") -> DataFrame:
    """Would the next-day forecasts have been any good?  Errors by month, beside those of forecasting 0."""
    return monthly_errors(features(base.price_table(spark, source_dir)), start)
