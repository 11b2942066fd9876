"""Indicator tables and the analyses over them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions import columns as C
from marketlens.functions.schemas import COMPANY_COLUMNS, ENRICHED_COLUMNS, FEATURE_COLUMNS, METRICS
from marketlens.operators import ema, indicators, reports, sector
from marketlens.plans import base
from marketlens.session import fresh_folder
from marketlens.sinks import tables
from marketlens.sinks.store import TableStore
from marketlens.sources.tables import files_state

log = logging.getLogger("marketlens")

DEFAULT_START = "2020-01-01"
RECENT_START = "2024-10-01"


def enrich_prices(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Build ``tickers_data``: every stored bar with moving averages, the
    simple MACD, RSI and a sector.  The table is replaced as a whole,
    clustered by ticker and sector in each month.  By default it goes to the source folder's own
    warehouse, from which histories, yearly reports, charts and comparisons are then
    answered until the source changes."""
    store = TableStore(spark, warehouse) if warehouse else base.home(spark, source_dir)
    source = files_state(spark, source_dir, base.ENRICHED_FROM)
    tables.replace_enriched(store, base.enriched(spark, source_dir), {"source": source})
    return tables.read_enriched(store).select(*ENRICHED_COLUMNS)


def features(prices: DataFrame) -> DataFrame:
    """The feature frame: strict means, EMA 20, momentum, volatility and the
    next-day return.  The EMA step groups by ticker and reuses the window
    shuffle, so the job shuffles the prices once."""
    windowed = indicators.add_window_features(prices)
    return ema.add_ema(windowed, span=20, name="ema_20").select(*FEATURE_COLUMNS)


def price_features(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Compute and store the per-ticker feature frame; return the stored table."""
    store = TableStore(spark, warehouse or fresh_folder(spark, "warehouse"))
    store.replace("tickers_features", features(base.price_table(spark, source_dir)).sortWithinPartitions("ticker", "date"))
    return store.read("tickers_features").select(*FEATURE_COLUMNS)


def history(enriched: DataFrame, ticker: str = "^MKTX", start_date: str = DEFAULT_START,
            end_date: str | None = None) -> DataFrame:
    """One ticker's enriched rows from ``start_date`` (to ``end_date``), ascending.

    The ticker filter is on the window's partition column, so Catalyst pushes
    it below the indicator windows into the scan; the date filter stays above
    them, so indicators still see the whole history.
    """
    rows = enriched.where((F.col("ticker") == ticker) & (F.col("date") >= F.lit(start_date).cast("date")))
    if end_date is not None:
        rows = rows.where(F.col("date") <= F.lit(end_date).cast("date"))
    return rows.select("date", *METRICS).orderBy("date")


def ticker_history(spark: SparkSession, source_dir: str, ticker: str = "^MKTX",
                   start_date: str = DEFAULT_START, end_date: str | None = None) -> DataFrame:
    """One ticker's stored history with its indicators."""
    return history(base.enriched_bars(spark, source_dir, sectors=False), ticker, start_date, end_date)


def missing_sector(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enriched rows whose sector is NULL or blank after the fallback rules.

    The (few) rows are stored, so their number is reported without a second pass.
    """
    found, path = Observation("missing_sector"), fresh_folder(spark, "missing_sector")
    rows = sector.blank_sector_rows(base.enriched_bars(spark, source_dir))
    rows.observe(found, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    log.info("missing sector: %d rows", found.get["rows"])
    return spark.read.parquet(path)


def _filtered(enriched: DataFrame, sectors: list[str] | None, tickers: list[str] | None) -> DataFrame:
    if sectors is not None:
        enriched = enriched.where(F.col("sector").isin(*sectors))
    if tickers is not None:
        enriched = enriched.where(F.col("ticker").isin(*tickers))
    return enriched


def yearly_by(enriched: DataFrame, key: str, sectors: list[str] | None = None,
              tickers: list[str] | None = None) -> DataFrame:
    """Mean close per calendar year and ``key`` (a mean over bars)."""
    rows = _filtered(enriched, sectors, tickers)
    return rows.groupBy(C.calendar_year("date").alias("year"), key).agg(F.avg("close").alias("avg_price"))


def yearly_by_sector(spark: SparkSession, source_dir: str, sectors: list[str] | None = None,
                     tickers: list[str] | None = None) -> DataFrame:
    """Average close per year and sector; NULL and blank sectors are groups."""
    return yearly_by(base.enriched_bars(spark, source_dir), "sector", sectors, tickers)


def yearly_by_ticker(spark: SparkSession, source_dir: str, sectors: list[str] | None = None,
                     tickers: list[str] | None = None) -> DataFrame:
    """Average close per year and ticker."""
    rows = base.enriched_bars(spark, source_dir, sectors=sectors is not None)
    return yearly_by(rows, "ticker", sectors, tickers).select(
        "year", "ticker", "avg_price"
    )


def yearly_groups(enriched: DataFrame, sectors: list[str] | None, tickers: list[str] | None,
                  detail: str | None = None) -> DataFrame:
    """Mean close per year and ticker when that detail is asked for or only
    market indexes are, otherwise per year and sector.  An empty list filters nothing."""
    key = "ticker" if detail == "ticker" or sectors == ["Market Indexes"] else "sector"
    return yearly_by(enriched, key, sectors or None, tickers or None).select(
        "year", F.lit(key).alias("grouping"), F.col(key).alias("name"), "avg_price"
    )


def yearly_analysis(spark: SparkSession, source_dir: str, sectors: list[str] | None = None,
                    tickers: list[str] | None = None, detail: str | None = None,
                    warehouse: str | None = None) -> DataFrame:
    """Yearly prices, of the market indexes by default, grouped as suits the question.

    They come from the stored ``tickers_data`` if that is up to date."""
    return yearly_groups(base.enriched_bars(spark, source_dir, warehouse), ["Market Indexes"] if sectors is None else sectors, tickers, detail)


def yearly_summary(spark: SparkSession, source_dir: str, year: int = 2020) -> DataFrame:
    """Average close and bar count (NULL closes included) per year from ``year``."""
    e = base.enriched_bars(spark, source_dir, sectors=False)
    return (
        e.where(F.col("date") >= F.make_date(F.lit(year), F.lit(1), F.lit(1)))
        .groupBy(C.calendar_year("date").alias("year"))
        .agg(F.avg("close").alias("avg_price"), F.count(F.lit(1)).alias("count"))
        .orderBy("year")
    )


def ticker_means(prices: DataFrame, companies: DataFrame, start: str = RECENT_START) -> DataFrame:
    """Mean low, high and close per ticker since ``start``, with every
    company column (NULL for unlisted tickers)."""
    means = (
        prices.where(F.col("date") >= F.lit(start).cast("date"))
        .groupBy("ticker")
        .agg(F.avg("low").alias("low"), F.avg("high").alias("high"), F.avg("close").alias("close"))
    )
    return means.join(companies, "ticker", "left").select("ticker", "low", "high", "close", *COMPANY_COLUMNS[1:])


def ticker_means_with_company(spark: SparkSession, source_dir: str, start: str = RECENT_START) -> DataFrame:
    return ticker_means(base.price_table(spark, source_dir), base.companies(spark, source_dir), start)


def sector_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recently traded tickers per non-NULL sector."""
    means = ticker_means_with_company(spark, source_dir)
    return means.where(F.col("sector").isNotNull()).groupBy("sector").agg(F.count(F.lit(1)).alias("tickers"))


def mean_close_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten equal-width bins over per-ticker mean close of recent bars."""
    # The company columns play no part, so the means are binned directly.
    means = base.price_table(spark, source_dir).where(F.col("date") >= F.lit(RECENT_START).cast("date"))
    return reports.equal_width_histogram(means.groupBy("ticker").agg(F.avg("close").alias("close")), "close")


def most_volatile(feature_rows: DataFrame, k: int = 20) -> DataFrame:
    """Tickers ranked by their latest volatility relative to the 20-row mean."""
    usable = feature_rows.where(
        F.col("volatility").isNotNull() & F.col("ma_20").isNotNull() & (F.col("ma_20") != 0)
    )
    latest = usable.groupBy("ticker").agg(
        F.max_by(F.struct("date", "volatility", "ma_20"), "date").alias("r")
    )
    ranked = latest.select(
        "ticker",
        F.col("r.date").alias("date"),
        F.col("r.volatility").alias("volatility"),
        (F.col("r.volatility") / F.col("r.ma_20")).alias("relative_volatility"),
    )
    return reports.top_k(ranked, k, [F.desc("relative_volatility"), F.asc("ticker")])


def most_volatile_tickers(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    return most_volatile(features(base.price_table(spark, source_dir)), k)


def growth_by_sector(yearly: DataFrame) -> DataFrame:
    """Year-over-year change of each sector's average close, ranked per year.

    Only the directly preceding year counts; the NULL sector is a group of its own.
    """
    by_year = Window.partitionBy("sector").orderBy("year")
    before = F.when(F.lag("year").over(by_year) == F.col("year") - 1, F.lag("avg_price").over(by_year))
    growth = F.when(before != 0, F.try_divide(F.col("avg_price"), before) - F.lit(1.0))
    out = yearly.select("year", "sector", "avg_price", growth.alias("growth"))
    in_year = Window.partitionBy("year").orderBy(F.desc_nulls_last("growth"), F.asc_nulls_last("sector"))
    return out.withColumn("rank", F.row_number().over(in_year).cast("int"))


def sector_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return growth_by_sector(yearly_by(base.enriched_bars(spark, source_dir), "sector"))


# SQL stating what the jobs above return, over the raw tables (those that
# need no company list, which comes from HTML pages).

# The feature frame; the EMA is a recursive query over each ticker's rows.
PRICE_FEATURES_SQL = f"""
WITH RECURSIVE prices AS ({base.PRICE_TABLE_SQL}),
ordered AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS rn FROM prices),
ema(ticker, rn, value, gap) AS (
  SELECT ticker, rn, close, 0 FROM ordered WHERE rn = 1
  UNION ALL
  SELECT o.ticker, o.rn,
         CASE WHEN o.close IS NULL THEN ema.value
              WHEN ema.value IS NULL THEN o.close
              ELSE (pow(1 - 2.0 / 21, ema.gap + 1) * ema.value + 2.0 / 21 * o.close)
                   / (pow(1 - 2.0 / 21, ema.gap + 1) + 2.0 / 21) END,
         CASE WHEN o.close IS NULL AND ema.value IS NOT NULL THEN ema.gap + 1 ELSE 0 END
  FROM ema JOIN ordered AS o ON o.ticker = ema.ticker AND o.rn = ema.rn + 1)
SELECT o.date, o.ticker, o.open, o.high, o.low, o.close, o.volume,
       CASE WHEN count(o.close) OVER w10 = 10 THEN avg(o.close) OVER w10 END AS ma_10,
       CASE WHEN count(o.close) OVER w20 = 20 THEN avg(o.close) OVER w20 END AS ma_20,
       ema.value AS ema_20,
       o.close - lag(o.close, 5) OVER w AS momentum,
       CASE WHEN count(o.close) OVER w20 = 20 THEN stddev_samp(o.close) OVER w20 END AS volatility,
       lead(o.close) OVER w / nullif(o.close, 0) - 1 AS next_day_return
FROM ordered AS o JOIN ema ON o.ticker = ema.ticker AND o.rn = ema.rn
WINDOW w AS (PARTITION BY o.ticker ORDER BY o.date),
       w10 AS (PARTITION BY o.ticker ORDER BY o.date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
       w20 AS (PARTITION BY o.ticker ORDER BY o.date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

MOST_VOLATILE_TICKERS_SQL = f"""
WITH f AS (
  SELECT ticker, date,
         CASE WHEN count(close) OVER w20 = 20 THEN stddev_samp(close) OVER w20 END AS volatility,
         CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS ma_20
  FROM ({base.PRICE_TABLE_SQL}) AS prices
  WINDOW w20 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)),
latest AS (
  SELECT ticker, max(date) AS date, arg_max(volatility, date) AS volatility, arg_max(ma_20, date) AS ma_20
  FROM f WHERE volatility IS NOT NULL AND ma_20 IS NOT NULL AND ma_20 <> 0 GROUP BY ticker)
SELECT ticker, date, volatility, volatility / ma_20 AS relative_volatility,
       CAST(row_number() OVER (ORDER BY volatility / ma_20 DESC, ticker) AS INTEGER) AS rank
FROM latest QUALIFY rank <= 20
"""

MEAN_CLOSE_HISTOGRAM_SQL = f"""
WITH v AS (SELECT avg(close) AS x FROM ({base.PRICE_TABLE_SQL}) AS prices
           WHERE date >= DATE '2024-10-01' GROUP BY ticker HAVING avg(close) IS NOT NULL),
b AS (SELECT min(x) AS lo0, max(x) AS hi0 FROM v),
r AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - CASE WHEN lo0 = 0 THEN 0.001 ELSE abs(lo0) * 0.001 END
                  ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + CASE WHEN lo0 = 0 THEN 0.001 ELSE abs(lo0) * 0.001 END
                  ELSE hi0 END AS hi
      FROM b WHERE lo0 IS NOT NULL),
edges AS (SELECT k, lo + k * (hi - lo) / 10 AS e FROM r, range(0, 11) AS t(k)),
binned AS (SELECT 1 + (SELECT count(*) FROM edges WHERE k BETWEEN 1 AND 9 AND v.x > edges.e) AS bin FROM v)
SELECT CAST(lower_edge.k + 1 AS INTEGER) AS bin, lower_edge.e AS lower, upper_edge.e AS upper,
       (SELECT count(*) FROM binned WHERE binned.bin = lower_edge.k + 1) AS count
FROM edges AS lower_edge JOIN edges AS upper_edge ON upper_edge.k = lower_edge.k + 1
"""


# SQL over the raw tables plus a ``tickers_info`` relation (the company list,
# which comes from HTML pages and so is supplied from outside the SQL).

TICKER_MEANS_WITH_COMPANY_SQL = f"""
SELECT m.ticker, m.low, m.high, m.close, i.company, i.sector, i.location, i.founded_year, i.date_added
FROM (SELECT ticker, avg(low) AS low, avg(high) AS high, avg(close) AS close
      FROM ({base.PRICE_TABLE_SQL}) AS prices WHERE date >= DATE '2024-10-01' GROUP BY ticker) AS m
LEFT JOIN tickers_info AS i ON i.ticker = m.ticker
"""

SECTOR_COVERAGE_SQL = f"""
SELECT sector, count(*) AS tickers FROM ({TICKER_MEANS_WITH_COMPANY_SQL}) AS t
WHERE sector IS NOT NULL GROUP BY sector
"""
