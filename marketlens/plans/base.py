"""The derived tables most jobs start from, built lazily from the raw tables.

``P`` is the keyed price table (one row per ticker and day, the latest
delivered version), ``C`` the current company list and ``E`` the enriched
bars.  They are plain lazy DataFrames: a consumer that keeps only one ticker
or a date range lets Catalyst push that filter down to the bar scan.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import constituents, indicators, sector, versions
from marketlens.session import workspace
from marketlens.sinks import tables
from marketlens.sinks.store import TableStore
from marketlens.sources import quotes
from marketlens.sources.tables import files_state, read_table


def ingested(spark: SparkSession, source_dir: str) -> DataFrame:
    bars = read_table(spark, source_dir, "quote_bars")
    requests = read_table(spark, source_dir, "quote_requests")
    return quotes.ingested_bars(bars, requests)


def stored_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """P with the version of each row (``fetched_at``, ``fetch_id``)."""
    return versions.latest_versions(ingested(spark, source_dir))


def price_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """P: ``date, ticker, open, high, low, close, volume``."""
    return versions.prices(stored_prices(spark, source_dir))


def companies(spark: SparkSession, source_dir: str) -> DataFrame:
    """C: the company list of the latest listing snapshot."""
    return constituents.clean_constituents(read_table(spark, source_dir, "listing_pages"))


def enrich(prices: DataFrame, companies_df: DataFrame, fill_sector: bool = True) -> DataFrame:
    """E from P and C: indicators over the whole history, then the sector."""
    return sector.attach_sector(indicators.add_stored_indicators(prices), companies_df, fill=fill_sector)


#: A ticker with more requests than this has many versions of each bar.
REFETCHED = 10


def prices_by_ticker(spark: SparkSession, source_dir: str) -> DataFrame:
    """P with each ticker's rows together, as the indicators need them, so rows move once.

    The versions of tickers that are fetched again and again, such as the main index, are
    merged beforehand; else they would all go to one task.
    """
    bars, requests = ingested(spark, source_dir), read_table(spark, source_dir, "quote_requests")
    often = requests.groupBy("ticker").count().where(F.col("count") > REFETCHED).select("ticker")
    merged = versions.latest_versions(bars.join(often, "ticker", "left_semi"))
    others = bars.join(often, "ticker", "left_anti").select(*merged.columns)
    return versions.prices(versions.latest_versions(merged.unionByName(others).repartition("ticker")))


def enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    return enrich(prices_by_ticker(spark, source_dir), companies(spark, source_dir))


#: The raw tables that the enriched bars come from.
ENRICHED_FROM = ("quote_bars", "quote_requests", "listing_pages")


def home(spark: SparkSession, source_dir: str) -> TableStore:
    """The warehouse that belongs to a source folder, under the shared work folder."""
    return TableStore(spark, f"{workspace(spark)}/warehouses/{hashlib.md5(source_dir.rstrip('/').encode()).hexdigest()}")


def stored_enriched(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame | None:
    """E as stored in ``warehouse`` (or the source folder's own), or None if it isn't
    there or the source has changed since.  A given warehouse whose table doesn't say
    which files it comes from, as when it is kept current by a stream, is taken as it is."""
    store = TableStore(spark, warehouse) if warehouse else home(spark, source_dir)
    current = tables.current_months(store, tables.ENRICHED_NAME)
    if not current.folders:
        return None
    noted = (current.built_from or {}).get("source")
    if noted is None:
        return tables.read_enriched(store) if warehouse else None
    return tables.read_enriched(store) if noted == files_state(spark, source_dir, ENRICHED_FROM) else None


def enriched_bars(spark: SparkSession, source_dir: str, warehouse: str | None = None, sectors: bool = True) -> DataFrame:
    """E, from the stored table if it is up to date, else computed from the raw
    tables.  Without ``sectors`` that column may be missing."""
    stored = stored_enriched(spark, source_dir, warehouse)
    if stored is not None:
        return stored
    return enriched(spark, source_dir) if sectors else enriched_metrics(spark, source_dir)


def enriched_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """E without its sector column.  Jobs that never read the sector use
    this: Spark cannot drop an outer join whose columns go unused, so this
    spares them parsing the listing pages and the company join."""
    return indicators.add_stored_indicators(price_table(spark, source_dir))


# SQL stating the same derived tables over the raw tables, for tests that
# compare the jobs with an independent engine.

# Bars inside their request's range, NaN as NULL, with run and version.
INGESTED_ROWS_SQL = """
SELECT r.run_id, b.fetch_id, b.date, b.ticker,
       CASE WHEN isnan(b.open) THEN NULL ELSE b.open END AS open,
       CASE WHEN isnan(b.high) THEN NULL ELSE b.high END AS high,
       CASE WHEN isnan(b.low) THEN NULL ELSE b.low END AS low,
       CASE WHEN isnan(b.close) THEN NULL ELSE b.close END AS close,
       CASE WHEN isnan(b.volume) THEN NULL ELSE b.volume END AS volume,
       b.fetched_at, r.run_started_at
FROM quote_bars AS b JOIN quote_requests AS r ON b.fetch_id = r.fetch_id
WHERE b.date >= r.start_date AND b.date < coalesce(r.end_date, CAST(r.run_started_at AS DATE))
"""

# P: the latest delivered version of each (ticker, date).
PRICE_TABLE_SQL = f"""
SELECT date, ticker, open, high, low, close, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, fetch_id DESC) AS version_rank
  FROM ({INGESTED_ROWS_SQL}) AS ingested) AS ranked
WHERE version_rank = 1
"""
