"""File exports of the price table and its time-partitioned layout."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions import columns as C
from marketlens.functions.schemas import PRICE_COLUMNS, PRICE_VALUES, PRICES
from marketlens.sinks import fs

CSV_OPTIONS = {
    "header": "true", "encoding": "UTF-8", "escape": '"', "dateFormat": "yyyy-MM-dd",
    # Outer white space belongs to the text.
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def write_price_csv(prices: DataFrame, path: str, round_values: bool = True, mode: str = "errorifexists") -> None:
    """The price CSV cache: a header, ISO dates, and prices and volume rounded
    to six significant digits (ties to even) unless ``round_values`` is off.
    NULL is an empty field."""
    values = [C.significant_digits(c).alias(c) if round_values else F.col(c) for c in PRICE_VALUES]
    prices.select("date", "ticker", *values).write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_price_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read price CSV files by header name with the declared types."""
    raw = spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").csv(path)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in PRICES.fields])


def write_chunks(prices: DataFrame, path: str, chunk: int = 100_000) -> None:
    """CSV files of at most ``chunk`` rows, none empty.

    Spark writes a header-only file for an empty first partition, so the
    rows are range-partitioned by ticker and date first: every range holds
    rows, and each file covers a contiguous run of tickers.
    """
    ranged = prices.select(*PRICE_COLUMNS).repartitionByRange("ticker", "date")
    ranged.write.mode("errorifexists").options(**CSV_OPTIONS).option("maxRecordsPerFile", chunk).csv(path)


def write_sample(prices: DataFrame, path: str, n: int = 1000) -> None:
    """The first ``n`` rows by ticker, then date, as one CSV file."""
    first = prices.select(*PRICE_COLUMNS).orderBy("ticker", "date").limit(n)
    first.coalesce(1).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def write_parquet(prices: DataFrame, path: str) -> None:
    prices.select(*PRICE_COLUMNS).write.mode("errorifexists").parquet(path)


GRAINS = ("day", "month", "year")


def period_of(grain: str) -> F.Column:
    """The first day of the date's ``grain`` (the date itself for ``day``)."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")
    return F.date_trunc(grain, F.col("date")).cast("date")


def write_by_period(prices: DataFrame, path: str, grain: str = "month") -> list[str]:
    """Store prices with one folder per period and return the folders this
    write produced (one name per period present in ``prices``).

    The ``rebalance`` hint shuffles rows by period, so each task writes few
    period folders, and adaptive execution splits a period too large for one
    task and merges small ones.  Periods are counted while writing, so the
    folder names come back without a second pass over the rows.
    """
    with_period = prices.select(*PRICE_COLUMNS, period_of(grain).alias("period"))
    obs = Observation("periods")
    observed = with_period.observe(obs, F.collect_set(F.col("period").cast("string")).alias("periods"))
    (
        observed.hint("rebalance", "period")
        .sortWithinPartitions("period", "ticker", "date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("period")
        .parquet(path)
    )
    return sorted(f"{path.rstrip('/')}/period={p}" for p in obs.get["periods"])


def read_by_period(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType(list(PRICES.fields) + [T.StructField("period", T.DateType())])
    return spark.read.schema(schema).parquet(path).select(*PRICE_COLUMNS, "period")


def _month_end(first_day: dt.date) -> dt.date:
    nxt = (first_day.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return nxt - dt.timedelta(days=1)


def expired_months(folders: list[str], as_of: dt.date, days: int = 60) -> list[str]:
    """The monthly partition folders whose last day is before ``as_of - days``."""
    limit = as_of - dt.timedelta(days=days)
    expired = []
    for folder in folders:
        first_day = dt.date.fromisoformat(folder.rsplit("period=", 1)[1])
        if _month_end(first_day) < limit:
            expired.append(folder)
    return sorted(expired)


def drop_expired_months(spark: SparkSession, written: list[str], as_of: dt.date, days: int = 60) -> list[str]:
    """Delete the expired ones among the monthly partition folders that
    :func:`write_by_period` just wrote; kept partitions are not touched and
    nothing else is deleted."""
    gone = expired_months(written, as_of, days)
    for folder in gone:
        fs.delete(spark, folder)
    return gone
