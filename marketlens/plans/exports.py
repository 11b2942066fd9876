"""Export jobs: each writes the price table and returns the files read back,
which doubles as a round-trip check of the written form."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.schemas import PRICE_COLUMNS
from marketlens.plans import base
from marketlens.session import fresh_folder
from marketlens.sinks import files


def export_csv(spark: SparkSession, source_dir: str, round_values: bool = True,
               target: str | None = None) -> DataFrame:
    """Write the price CSV cache (six significant digits by default)."""
    path = target or fresh_folder(spark, "export_csv")
    files.write_price_csv(base.price_table(spark, source_dir), path, round_values)
    return files.read_price_csv(spark, path)


def export_chunks(spark: SparkSession, source_dir: str, chunk: int = 100_000,
                  target: str | None = None) -> DataFrame:
    """Write the price table as CSV files of at most ``chunk`` rows."""
    path = target or fresh_folder(spark, "export_chunks")
    files.write_chunks(base.price_table(spark, source_dir), path, chunk)
    return files.read_price_csv(spark, path)


def export_sample(spark: SparkSession, source_dir: str, n: int = 1000, target: str | None = None) -> DataFrame:
    """Write the first ``n`` price rows by ticker and date as one CSV file."""
    path = target or fresh_folder(spark, "export_sample")
    files.write_sample(base.price_table(spark, source_dir), path, n)
    return files.read_price_csv(spark, path)


def export_parquet(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write the price table as Parquet."""
    path = target or fresh_folder(spark, "export_parquet")
    files.write_parquet(base.price_table(spark, source_dir), path)
    return spark.read.parquet(path).select(*PRICE_COLUMNS)


def partition_by_time(spark: SparkSession, source_dir: str, grain: str = "month",
                      target: str | None = None) -> DataFrame:
    """Store prices with one folder per day, month or year."""
    path = target or fresh_folder(spark, "by_period")
    files.write_by_period(base.price_table(spark, source_dir), path, grain)
    return files.read_by_period(spark, path)


def retain_recent(spark: SparkSession, source_dir: str, as_of: str | None = None, days: int = 60,
                  target: str | None = None) -> DataFrame:
    """Store monthly partitions, then drop the months that ended before
    ``as_of - days`` (``as_of`` defaults to the latest stored date)."""
    path = target or fresh_folder(spark, "retained")
    prices = base.price_table(spark, source_dir)
    written = files.write_by_period(prices, path, "month")
    if as_of is None:
        latest = files.read_by_period(spark, path).agg(F.max("date")).first()[0]
        if latest is None:
            return files.read_by_period(spark, path)
        cutoff = latest
    else:
        cutoff = dt.date.fromisoformat(as_of)
    files.drop_expired_months(spark, written, cutoff, days)
    return files.read_by_period(spark, path)


# SQL stating what the export jobs read back, over the raw tables.

EXPORT_SAMPLE_SQL = f"""
SELECT * FROM ({base.PRICE_TABLE_SQL}) AS prices ORDER BY ticker, date LIMIT 1000
"""

PARTITION_BY_TIME_SQL = f"""
SELECT *, CAST(date_trunc('month', date) AS DATE) AS period FROM ({base.PRICE_TABLE_SQL}) AS prices
"""

RETAIN_RECENT_SQL = f"""
WITH p AS ({PARTITION_BY_TIME_SQL})
SELECT * FROM p
WHERE CAST(p.period + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE)
      >= CAST((SELECT max(date) FROM p) - INTERVAL 60 DAY AS DATE)
"""
