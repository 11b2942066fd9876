"""Delivered bars and the requests that produced them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import columns as C
from marketlens.functions.schemas import PRICE_VALUES

# Columns of an ingested bar: its run and delivery, the price row, and the
# delivery time that orders versions of the same key.
INGEST_COLUMNS = ["run_id", "fetch_id", "date", "ticker", *PRICE_VALUES]


def request_end(requests: DataFrame | None = None) -> F.Column:
    """Exclusive end of a request; a NULL end means the run's calendar day."""
    return F.coalesce(F.col("end_date"), F.to_date(F.col("run_started_at")))


def in_requested_range() -> F.Column:
    return (F.col("date") >= F.col("start_date")) & (F.col("date") < request_end())


def _request_fields(requests: DataFrame) -> DataFrame:
    return requests.select("fetch_id", "run_id", "run_started_at", "start_date", "end_date")


def ingested_bars(bars: DataFrame, requests: DataFrame) -> DataFrame:
    """Bars inside their request's ``[start_date, end_date)``, NaN as NULL,
    with ``run_id`` and the delivery's ``fetched_at`` kept for versioning.

    The join is an equi-join on ``fetch_id``; the request table is one row per
    request, so adaptive execution broadcasts it when it is small and splits a
    hot delivery otherwise.  ``adj_close`` is never read.
    """
    joined = bars.select(
        "fetch_id", "date", "ticker", *PRICE_VALUES, "fetched_at"
    ).join(_request_fields(requests), "fetch_id", "inner")
    return joined.where(in_requested_range()).select(
        "run_id",
        "fetch_id",
        "date",
        "ticker",
        *[C.nan_to_null(c).alias(c) for c in PRICE_VALUES],
        "fetched_at",
        "run_started_at",
    )


def ingest_quotes(bars: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per kept delivered bar, repeats included."""
    return ingested_bars(bars, requests).select(*INGEST_COLUMNS)


def missing_tickers(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Requests whose delivery holds no bar at all, whatever its dates."""
    return requests.join(bars.select("fetch_id"), "fetch_id", "left_anti").select(
        "fetch_id", "run_id", "ticker"
    )


PROBLEMS = ("missing_key", "no_request", "out_of_range", "nan_value")


def is_in_range() -> F.Column:
    """Whether a conformed bar belongs into the price table: NaN values become NULL there."""
    return F.col("problem").isNull() | (F.col("problem") == "nan_value")


def conform_quotes(bars: DataFrame, requests: DataFrame, keep_run: bool = False) -> DataFrame:
    """Every delivered bar with the first problem that applies, or NULL.

    Problems, in order: a NULL date or ticker; no matching request; a date
    outside the requested range; a NaN price or volume.  NaN values are
    written as NULL; a NULL price alone is not a problem.  ``keep_run`` adds
    the request's ``run_id`` (NULL for bars without a request) and ``fetched_at``.
    """
    joined = bars.select("fetch_id", "date", "ticker", *PRICE_VALUES, *(["fetched_at"] if keep_run else [])).join(
        _request_fields(requests).withColumn("_known", F.lit(True)), "fetch_id", "left"
    )
    any_nan = None
    for c in PRICE_VALUES:
        test = F.isnan(F.col(c))
        any_nan = test if any_nan is None else (any_nan | test)
    problem = (
        F.when(F.col("date").isNull() | F.col("ticker").isNull(), F.lit("missing_key"))
        .when(F.col("_known").isNull(), F.lit("no_request"))
        .when(~F.coalesce(in_requested_range(), F.lit(False)), F.lit("out_of_range"))
        .when(any_nan, F.lit("nan_value"))
    )
    return joined.select(
        *(["run_id", "fetched_at"] if keep_run else []),
        "fetch_id",
        "date",
        "ticker",
        *[C.nan_to_null(c).alias(c) for c in PRICE_VALUES],
        problem.alias("problem"),
    )


#: Field names of a wide download and the columns they become.
WIDE_FIELDS = {"Open": "open", "High": "high", "Low": "low", "Close": "close", "Volume": "volume"}


def unpivot_quotes(frames: DataFrame) -> DataFrame:
    """Wide download frames -> one row per download, date and ticker.

    A line of ``frames`` holds one date's ``cells`` (``ticker, field, value``) of
    all tickers of the download.  Rows whose fields are all missing are kept, as a
    download returns them; NaN becomes NULL.  A line's cells are combined before
    the shuffle, so it moves rows, not cells.
    """
    cells = frames.select("frame_id", "line_id", "downloaded_at", "date", F.explode("cells").alias("cell"))
    fields = [
        F.max(F.when(F.col("cell.field") == field, C.nan_to_null("cell.value"))).alias(name)
        for field, name in WIDE_FIELDS.items()
    ]
    rows = cells.groupBy("frame_id", "line_id", "downloaded_at", "date", F.col("cell.ticker").alias("ticker")).agg(*fields)
    return rows.select("frame_id", "downloaded_at", "date", "ticker", *WIDE_FIELDS.values())
