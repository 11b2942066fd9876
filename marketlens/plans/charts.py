"""Chart data: per-day series with the exponential MACD, JSON records and
two-ticker comparisons."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import columns as C
from marketlens.functions.schemas import METRICS
from marketlens.operators import ema, indicators, versions
from marketlens.plans import base
from marketlens.sources.tables import read_table

log = logging.getLogger("marketlens")


DEFAULT_START = "2020-01-01"

CHART_COLUMNS = [
    "ticker", "time", *METRICS, "candle_direction", "macd_line", "macd_signal", "macd_hist", "macd_direction",
]


def chart_rows(enriched: DataFrame, start_date: str = DEFAULT_START, tickers: list[str] | None = None) -> DataFrame:
    """History with candle direction and the exponential MACD.

    Rows from ``start_date`` with a close form each ticker's series, so the
    EMAs restart at the first kept row.  Candles are bear when open > close
    and bull otherwise; MACD direction is bull when the line is above 0.
    """
    rows = enriched.where((F.col("date") >= F.lit(start_date).cast("date")) & F.col("close").isNotNull())
    if tickers is not None:
        rows = rows.where(F.col("ticker").isin(*tickers))
    rows = rows.select("ticker", "date", *METRICS)
    with_macd = ema.add_exponential_macd(rows)
    return with_macd.select(
        "ticker",
        C.format_date("date").alias("time"),
        *METRICS,
        F.when(F.col("open") > F.col("close"), "bear").otherwise("bull").alias("candle_direction"),
        "macd_line",
        "macd_signal",
        "macd_hist",
        F.when(F.col("macd_line") > 0, "bull").otherwise("bear").alias("macd_direction"),
    )


def chart_feed(spark: SparkSession, source_dir: str, start_date: str = DEFAULT_START,
               tickers: list[str] | None = None) -> DataFrame:
    return chart_rows(base.enriched_bars(spark, source_dir, sectors=False), start_date, tickers)


SERIES = ("candle", "macd_line", "macd_signal", "macd_hist")


def series_records(chart: DataFrame) -> DataFrame:
    """Four JSON records per chart row: the candle, and the MACD line, signal
    and histogram as ``{time, value}``.  NULLs are written as JSON null."""
    keep_nulls = {"ignoreNullFields": "false"}
    candle = F.to_json(
        F.struct("time", "open", "high", "low", "close", "volume", "candle_direction"), keep_nulls
    )

    def point(c: str) -> F.Column:
        return F.to_json(F.struct(F.col("time"), F.col(c).alias("value")), keep_nulls)

    entries = [F.struct(F.lit("candle").alias("series"), candle.alias("record"))] + [
        F.struct(F.lit(s).alias("series"), point(s).alias("record")) for s in SERIES[1:]
    ]
    return chart.select("ticker", "time", F.inline(F.array(*entries))).select("ticker", "series", "time", "record")


def chart_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return series_records(chart_feed(spark, source_dir))


def metric_value(metric: F.Column) -> F.Column:
    """The value of a named metric, chosen by comparing the name with each
    known metric; the text is never evaluated."""
    out = None
    for m in METRICS:
        out = F.when(metric == m, F.col(m)) if out is None else out.when(metric == m, F.col(m))
    return out


def valid_requests(requests: DataFrame) -> DataFrame:
    """Requests with a known metric and both tickers present, normalised."""
    metric = F.lower(F.trim(F.col("metric")))
    return requests.where(
        metric.isin(*METRICS) & F.col("ticker1").isNotNull() & F.col("ticker2").isNotNull()
    ).select(
        "request_id",
        metric.alias("metric"),
        F.upper(F.trim("ticker1")).alias("t1"),
        F.upper(F.trim("ticker2")).alias("t2"),
        F.coalesce(F.col("start_date"), F.lit(DEFAULT_START).cast("date")).alias("start_date"),
    )


#: Up to this many requests are sent to every task: about 30 bytes each.
SENT_TO_ALL = 5_000_000
#: A request has some thousand dates, so a task that answers a share of the dates as large
#: as this number of whole requests holds about a million rows.
REQUESTS_PER_TASK = 500


def _asked(valid: DataFrame) -> DataFrame:
    """Requests by what they ask for: for each ``key`` and ``metric`` the requests, their
    start dates and whether it is their first ticker, in three arrays of the same order."""
    legs = valid.select(
        "metric",
        F.struct("request_id", "start_date").alias("request"),
        F.inline(F.array(
            F.struct(F.lit(True).alias("first"), F.col("t1").alias("key")),
            F.struct(F.lit(False).alias("first"), F.col("t2").alias("key")),
        )),
    )
    grouped = legs.groupBy("key", "metric").agg(F.collect_list(F.struct("request.*", "first")).alias("legs"))
    return grouped.select("key", "metric", "legs.request_id", "legs.start_date", "legs.first")


def requested_keys(requests: DataFrame) -> DataFrame:
    """The upper-cased tickers that valid requests name."""
    valid = valid_requests(requests)
    keys = valid.select(F.explode(F.array("t1", "t2")).alias("key")).distinct()
    return F.broadcast(keys) if valid.count() <= SENT_TO_ALL else keys


def compare(requests: DataFrame, enriched: DataFrame) -> DataFrame:
    """One metric for two tickers on a shared date axis, per request.

    The enriched rows of requested tickers are spread by date, and all requests are sent
    to every task.  So both tickers' values of a request and date meet where they are:
    only the enriched rows move, not the answers, which are many times as many.  A date
    on which only one ticker traded keeps a NULL for the other.  With more than
    ``SENT_TO_ALL`` requests Spark chooses how to join them, and the answers may move.
    """
    valid = valid_requests(requests)
    count, asked = valid.count(), _asked(valid)
    if count <= SENT_TO_ALL:
        asked = F.broadcast(asked)
    shares = count // REQUESTS_PER_TASK + requests.sparkSession.sparkContext.defaultParallelism
    rows = (
        enriched.select(F.upper("ticker").alias("key"), "date", *METRICS)
        .join(requested_keys(requests), "key", "left_semi")
        .repartition(shares, "date")
    )
    matched = rows.join(asked, "key").select(
        "date", metric_value(F.col("metric")).alias("value"), F.inline(F.arrays_zip("request_id", "start_date", "first"))
    )
    return matched.where(F.col("date") >= F.col("start_date")).groupBy("request_id", "date").agg(
        F.max(F.when(F.col("first"), F.col("value"))).alias("value1"),
        F.max(F.when(~F.col("first"), F.col("value"))).alias("value2"),
    )


def count_invalid_requests(requests: DataFrame) -> int:
    """Number of logged requests that name an unknown metric or lack a ticker."""
    return requests.count() - valid_requests(requests).count()


def compare_tickers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Answer every logged comparison request."""
    requests = read_table(spark, source_dir, "compare_requests")
    log.info("compare: %d invalid requests", count_invalid_requests(requests))
    rows = base.stored_enriched(spark, source_dir)
    if rows is None:
        # Indicators are computed for the requested tickers only.
        bars = base.ingested(spark, source_dir).join(requested_keys(requests), F.upper("ticker") == F.col("key"), "left_semi")
        rows = indicators.add_stored_indicators(versions.prices(versions.latest_versions(bars)))
    return compare(requests, rows)
