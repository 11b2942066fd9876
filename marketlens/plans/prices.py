"""Price jobs: ingest, validation, the keyed price table and load reports."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import columns as C
from marketlens.functions.schemas import PRICE_COLUMNS
from marketlens.operators import indicators, reports, versions
from marketlens.plans import base
from marketlens.session import fresh_folder
from marketlens.sinks import tables
from marketlens.sinks.store import TableStore
from marketlens.sources import quotes
from marketlens.sources.tables import read_table

log = logging.getLogger("marketlens")


def ingest_quotes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered bars inside their request's date range, one row per kept bar.

    Also logs the requests that delivered nothing (see :func:`missing_tickers`).
    """
    bars = read_table(spark, source_dir, "quote_bars")
    requests = read_table(spark, source_dir, "quote_requests")
    log.info("ingest: %d requests delivered no bar", quotes.missing_tickers(requests, bars).count())
    return quotes.ingest_quotes(bars, requests)


def unpivot_quotes(spark: SparkSession, source_dir: str) -> DataFrame:
    """All wide downloads as one row per download, date and ticker."""
    return quotes.unpivot_quotes(read_table(spark, source_dir, "wide_frames"))


def missing_tickers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Download requests that delivered no bar at all."""
    return quotes.missing_tickers(
        read_table(spark, source_dir, "quote_requests"), read_table(spark, source_dir, "quote_bars")
    )


def write_conformed(conformed: DataFrame, root: str) -> dict:
    """Write valid rows (declared types, ``problem`` NULL) and the
    quarantine (rows with a problem) in one pass over the data, counting the
    rows per problem while writing."""
    spark = conformed.sparkSession
    obs = Observation("conform")
    counted = conformed.observe(
        obs,
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col("problem") == p).alias(p) for p in quotes.PROBLEMS],
    )
    # One write, split into two folders by the partition column.
    labelled = counted.withColumn("_kind", F.when(F.col("problem").isNull(), "valid").otherwise("quarantine"))
    path = f"{root}/conformed"
    labelled.write.mode("errorifexists").partitionBy("_kind").parquet(path)
    metrics = dict(obs.get)
    log.info("conform: %s", metrics)
    return {"valid": f"{path}/_kind=valid", "quarantine": f"{path}/_kind=quarantine", **metrics}


def conform_quotes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate delivered bars, store valid and quarantined rows, and return
    every stored row with its problem (NULL for valid rows)."""
    bars = read_table(spark, source_dir, "quote_bars")
    requests = read_table(spark, source_dir, "quote_requests")
    conformed = quotes.conform_quotes(bars, requests)
    written = write_conformed(conformed, fresh_folder(spark, "conform"))
    return spark.read.schema(conformed.schema).parquet(written["valid"].rsplit("/", 1)[0]).select(*conformed.columns)


def upsert_prices(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Merge every delivered bar into ``tickers_prices`` and return the table."""
    store = TableStore(spark, warehouse or fresh_folder(spark, "warehouse"))
    tables.upsert_prices(store, base.ingested(spark, source_dir))
    return versions.prices(tables.read_prices(store))


def key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price keys delivered more than once within one run.

    Nearly all keys differ, so rows are dealt out by key before they are counted, in
    parts of about a million: no task holds more keys than that.
    """
    parts = 1 + read_table(spark, source_dir, "quote_bars").count() // 1_000_000
    return (
        base.ingested(spark, source_dir)
        .repartition(parts, "run_id", "ticker", "date")
        .groupBy("run_id", "ticker", "date")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run: requests, bars read, bars selected, and the distinct keys
    stored after the run (counting every run started at or before it)."""
    requests = read_table(spark, source_dir, "quote_requests")
    bars = read_table(spark, source_dir, "quote_bars")
    runs = requests.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("fetches"), F.max("run_started_at").alias("run_started_at")
    )
    delivered = bars.select("fetch_id", "date").join(requests.select("fetch_id", "run_id", "run_started_at", "start_date", "end_date"), "fetch_id")
    read = delivered.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("bars_read"), F.count_if(quotes.in_requested_range()).alias("bars_selected")
    )
    ingested = base.ingested(spark, source_dir)
    # A key counts from the first run that stored it; runs are ordered by start.
    first_seen = ingested.groupBy("ticker", "date").agg(F.min("run_started_at").alias("first_started"))
    new_keys = first_seen.groupBy("first_started").agg(F.count(F.lit(1)).alias("new_keys"))
    # Run starts join the key times with no new keys, so the running total
    # is read at each start time by an equi-join.
    events = new_keys.select(F.col("first_started").alias("at"), "new_keys").unionByName(
        runs.select(F.col("run_started_at").alias("at"), F.lit(0).cast("bigint").alias("new_keys"))
    )
    totals = reports.running_total(events, "at", "new_keys", "stored_after")
    stored_at = totals.withColumnRenamed("at", "run_started_at")
    return (
        runs.join(read, "run_id", "left")
        .join(stored_at, "run_started_at", "left")
        .select(
            "run_id",
            "fetches",
            F.coalesce("bars_read", F.lit(0)).cast("bigint").alias("bars_read"),
            F.coalesce("bars_selected", F.lit(0)).cast("bigint").alias("bars_selected"),
            F.coalesce("stored_after", F.lit(0)).cast("bigint").alias("stored_after"),
        )
    )


def latest_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest stored trading date per ticker."""
    return base.price_table(spark, source_dir).groupBy("ticker").agg(F.max("date").alias("latest_date"))


def price_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each stored bar's 24-row highest high and lowest low."""
    return indicators.add_price_channel(base.price_table(spark, source_dir))


def bars_since(spark: SparkSession, source_dir: str, start: str = "2024-10-01") -> DataFrame:
    """Stored bars on or after ``start`` with their ISO week number."""
    p = base.price_table(spark, source_dir)
    return p.where(F.col("date") >= F.lit(start).cast("date")).select(
        *PRICE_COLUMNS, C.iso_week("date").alias("week_number")
    )


def top_tickers_by_bars(spark: SparkSession, source_dir: str, k: int = 30) -> DataFrame:
    """The ``k`` tickers with the most stored bars, ties by ticker."""
    counts = base.price_table(spark, source_dir).groupBy("ticker").agg(F.count(F.lit(1)).alias("bars"))
    return reports.top_k(counts, k, [F.desc("bars"), F.asc("ticker")])


def profile_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Name, position, type and non-missing count of each raw bar column."""
    return reports.profile_columns(read_table(spark, source_dir, "quote_bars"))


def beat_benchmark(spark: SparkSession, source_dir: str, benchmark: str = "SPY",
                   start: str = "2024-01-01", end: str = "2024-12-31") -> DataFrame:
    """Total return of each ticker over ``[start, end]`` against the benchmark's."""
    window = F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")) & F.col("close").isNotNull()
    spans = total_returns(base.price_table(spark, source_dir).where(window))
    # The benchmark is planned on its own, so its ticker filter reaches the
    # bar scan instead of waiting for every ticker's aggregate.
    bench = total_returns(base.price_table(spark, source_dir).where(window & (F.col("ticker") == benchmark)))
    bench_return = bench.select("total_return").scalar()
    others = spans.where((F.col("ticker") != benchmark) & bench.exists())
    return others.select(
        "ticker",
        "first_date",
        "last_date",
        "total_return",
        bench_return.alias("benchmark_return"),
        (F.col("total_return") > bench_return).alias("beats"),
    )


def total_returns(rows: DataFrame) -> DataFrame:
    """Per ticker: first and last date with a close, and last / first - 1
    (NULL when the first close is 0)."""
    return rows.groupBy("ticker").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        (F.try_divide(F.max_by("close", "date"), F.min_by("close", "date")) - F.lit(1.0)).alias("total_return"),
    )


def _cutoff(value: str | dt.datetime) -> F.Column:
    return F.lit(value).cast("timestamp_ntz")


def incremental_load(spark: SparkSession, source_dir: str, cutoff: str = "2024-07-01 00:00:00",
                     warehouse: str | None = None) -> DataFrame:
    """Stored table from deliveries before ``cutoff``, plus only the newer
    bars of later deliveries: per ticker, dates after its latest stored date.
    Stored rows are never revised.  The stored table is written first and
    the new rows are appended to it, so rerunning with the same cutoff
    appends nothing."""
    rows = base.ingested(spark, source_dir)
    store = TableStore(spark, warehouse or fresh_folder(spark, "warehouse"))
    tables.upsert_prices(store, rows.where(F.col("fetched_at") < _cutoff(cutoff)))
    incoming = versions.latest_versions(rows.where(F.col("fetched_at") >= _cutoff(cutoff)))
    append_newer_rows(store, incoming)
    return tables.read_prices(store).select(*PRICE_COLUMNS)


def append_newer_rows(store: TableStore, incoming: DataFrame) -> dict:
    """Append the ``incoming`` rows (with their versions) dated after their
    ticker's latest stored date; a ticker not stored yet takes all its rows."""
    return tables.append_prices(store, newer_rows(tables.read_prices(store), incoming))


def newer_rows(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """The ``incoming`` rows dated after the latest stored date of their
    ticker (all rows of tickers not yet stored).  The latest dates are one
    row per ticker, joined to the incoming rows on the ticker."""
    latest = stored.groupBy("ticker").agg(F.max("date").alias("_latest"))
    return (
        incoming.join(latest, "ticker", "left")
        .where(F.col("_latest").isNull() | (F.col("date") > F.col("_latest")))
        .drop("_latest")
    )


def reload_prices(spark: SparkSession, source_dir: str, run_id: int | None = None,
                  warehouse: str | None = None) -> DataFrame:
    """Replace the price table with one run's in-range bars, repeats kept.

    The default run is the latest started (then the greatest id).  The table
    is written in one overwrite, clustered by month, ticker and date.
    """
    rows = base.ingested(spark, source_dir)
    if run_id is None:
        runs = read_table(spark, source_dir, "quote_requests").select("run_id", "run_started_at")
        chosen = runs.agg(F.max_by("run_id", F.struct("run_started_at", "run_id"))).scalar()
        rows = rows.where(F.col("run_id") == chosen)
    else:
        rows = rows.where(F.col("run_id") == F.lit(run_id))
    store = TableStore(spark, warehouse or fresh_folder(spark, "warehouse"))
    tables.replace_prices(store, rows.select(*PRICE_COLUMNS))
    return tables.read_prices(store).select(*PRICE_COLUMNS)


# SQL stating what the jobs above return, over the raw tables.

INGEST_QUOTES_SQL = f"""
SELECT run_id, fetch_id, date, ticker, open, high, low, close, volume FROM ({base.INGESTED_ROWS_SQL}) AS ingested
"""

CONFORM_QUOTES_SQL = """
SELECT b.fetch_id, b.date, b.ticker,
       CASE WHEN isnan(b.open) THEN NULL ELSE b.open END AS open,
       CASE WHEN isnan(b.high) THEN NULL ELSE b.high END AS high,
       CASE WHEN isnan(b.low) THEN NULL ELSE b.low END AS low,
       CASE WHEN isnan(b.close) THEN NULL ELSE b.close END AS close,
       CASE WHEN isnan(b.volume) THEN NULL ELSE b.volume END AS volume,
       CASE WHEN b.date IS NULL OR b.ticker IS NULL THEN 'missing_key'
            WHEN r.fetch_id IS NULL THEN 'no_request'
            WHEN NOT coalesce(b.date >= r.start_date
                              AND b.date < coalesce(r.end_date, CAST(r.run_started_at AS DATE)), false)
              THEN 'out_of_range'
            WHEN isnan(b.open) OR isnan(b.high) OR isnan(b.low) OR isnan(b.close) OR isnan(b.volume)
              THEN 'nan_value'
       END AS problem
FROM quote_bars AS b LEFT JOIN quote_requests AS r ON b.fetch_id = r.fetch_id
"""

UPSERT_PRICES_SQL = base.PRICE_TABLE_SQL

KEY_VIOLATIONS_SQL = f"""
SELECT run_id, ticker, date, count(*) AS copies
FROM ({base.INGESTED_ROWS_SQL}) AS ingested GROUP BY run_id, ticker, date HAVING count(*) > 1
"""

MISSING_TICKERS_SQL = """
SELECT r.fetch_id, r.run_id, r.ticker FROM quote_requests AS r
WHERE NOT EXISTS (SELECT 1 FROM quote_bars AS b WHERE b.fetch_id = r.fetch_id)
"""

ROW_COUNTS_SQL = f"""
WITH ingested AS ({base.INGESTED_ROWS_SQL}),
runs AS (SELECT run_id, count(*) AS fetches, max(run_started_at) AS run_started_at
         FROM quote_requests GROUP BY run_id),
reads AS (SELECT r.run_id, count(*) AS bars_read
          FROM quote_bars AS b JOIN quote_requests AS r ON b.fetch_id = r.fetch_id GROUP BY r.run_id),
selected AS (SELECT run_id, count(*) AS bars_selected FROM ingested GROUP BY run_id),
firsts AS (SELECT ticker, date, min(run_started_at) AS first_started FROM ingested GROUP BY ticker, date)
SELECT runs.run_id, runs.fetches,
       coalesce(reads.bars_read, 0) AS bars_read,
       coalesce(selected.bars_selected, 0) AS bars_selected,
       (SELECT count(*) FROM firsts WHERE firsts.first_started <= runs.run_started_at) AS stored_after
FROM runs LEFT JOIN reads ON runs.run_id = reads.run_id LEFT JOIN selected ON runs.run_id = selected.run_id
"""

LATEST_DATES_SQL = f"""
SELECT ticker, max(date) AS latest_date FROM ({base.PRICE_TABLE_SQL}) AS prices GROUP BY ticker
"""

PRICE_CHANNEL_SQL = f"""
SELECT ticker, date,
       max(high) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS highest,
       min(low) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS lowest
FROM ({base.PRICE_TABLE_SQL}) AS prices
"""

BARS_SINCE_SQL = f"""
SELECT date, ticker, open, high, low, close, volume, CAST(weekofyear(date) AS INTEGER) AS week_number
FROM ({base.PRICE_TABLE_SQL}) AS prices WHERE date >= DATE '2024-10-01'
"""

TOP_TICKERS_BY_BARS_SQL = f"""
SELECT ticker, bars, CAST(row_number() OVER (ORDER BY bars DESC, ticker) AS INTEGER) AS rank
FROM (SELECT ticker, count(*) AS bars FROM ({base.PRICE_TABLE_SQL}) AS prices GROUP BY ticker) AS counts
QUALIFY rank <= 30
"""

PROFILE_COLUMNS_SQL = """
SELECT * FROM (VALUES
  ('fetch_id', 1, 'bigint', (SELECT count(fetch_id) FROM quote_bars)),
  ('date', 2, 'date', (SELECT count(date) FROM quote_bars)),
  ('ticker', 3, 'string', (SELECT count(ticker) FROM quote_bars)),
  ('open', 4, 'double', (SELECT count(open) FROM quote_bars)),
  ('high', 5, 'double', (SELECT count(high) FROM quote_bars)),
  ('low', 6, 'double', (SELECT count(low) FROM quote_bars)),
  ('close', 7, 'double', (SELECT count(close) FROM quote_bars)),
  ('adj_close', 8, 'double', (SELECT count(adj_close) FROM quote_bars)),
  ('volume', 9, 'double', (SELECT count(volume) FROM quote_bars)),
  ('fetched_at', 10, 'timestamp', (SELECT count(fetched_at) FROM quote_bars))
) AS t(column_name, position, data_type, non_null)
"""

BEAT_BENCHMARK_SQL = f"""
WITH spans AS (
  SELECT ticker, min(date) AS first_date, max(date) AS last_date,
         CASE WHEN arg_min(close, date) = 0 THEN NULL
              ELSE arg_max(close, date) / arg_min(close, date) - 1 END AS total_return
  FROM ({base.PRICE_TABLE_SQL}) AS prices
  WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' AND close IS NOT NULL
  GROUP BY ticker)
SELECT s.ticker, s.first_date, s.last_date, s.total_return, b.total_return AS benchmark_return,
       s.total_return > b.total_return AS beats
FROM spans AS s JOIN spans AS b ON b.ticker = 'SPY'
WHERE s.ticker <> 'SPY'
"""

INCREMENTAL_LOAD_SQL = f"""
WITH ingested AS ({base.INGESTED_ROWS_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, date, fetched_at >= TIMESTAMP '2024-07-01 00:00:00'
                               ORDER BY fetched_at DESC, fetch_id DESC) AS version_rank
  FROM ingested),
stored AS (SELECT * FROM ranked WHERE version_rank = 1 AND fetched_at < TIMESTAMP '2024-07-01 00:00:00'),
incoming AS (SELECT * FROM ranked WHERE version_rank = 1 AND fetched_at >= TIMESTAMP '2024-07-01 00:00:00'),
latest AS (SELECT ticker, max(date) AS latest FROM stored GROUP BY ticker)
SELECT date, ticker, open, high, low, close, volume FROM stored
UNION ALL
SELECT i.date, i.ticker, i.open, i.high, i.low, i.close, i.volume
FROM incoming AS i LEFT JOIN latest AS l ON i.ticker = l.ticker
WHERE l.latest IS NULL OR i.date > l.latest
"""

RELOAD_PRICES_SQL = f"""
SELECT date, ticker, open, high, low, close, volume FROM ({base.INGESTED_ROWS_SQL}) AS ingested
WHERE run_id = (SELECT run_id FROM quote_requests ORDER BY run_started_at DESC, run_id DESC LIMIT 1)
"""
