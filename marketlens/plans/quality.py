"""Data-quality reports over deliveries, stored prices and the company list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.schemas import PRICE_VALUES
from marketlens.operators import constituents
from marketlens.plans import base
from marketlens.sources.tables import read_table


def revisions(ingested: DataFrame) -> DataFrame:
    """Keys whose close changed between deliveries.

    Per ``(ticker, date)``: the number of deliveries, the close of the first
    and of the latest delivery (by ``fetched_at``, then ``fetch_id``), and
    when the latest arrived.  Only keys delivered more than once whose close
    differs between the first and latest delivery are kept.  A hot key that
    every run refetches is combined map-side before the shuffle.
    """
    order = F.struct("fetched_at", "fetch_id")
    per_key = ingested.groupBy("ticker", "date").agg(
        F.count_distinct("fetch_id").alias("deliveries"),
        F.min_by("close", order).alias("first_close"),
        F.max_by("close", order).alias("last_close"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return per_key.where(
        (F.col("deliveries") > 1) & ~F.col("first_close").eqNullSafe(F.col("last_close"))
    ).select("ticker", "date", "deliveries", "first_close", "last_close", "last_fetched_at")


def delivery_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bars that later deliveries revised (provisional bars and corrections)."""
    return revisions(base.ingested(spark, source_dir))


def late_bars(ingested: DataFrame, loads: DataFrame) -> DataFrame:
    """Per run and day, the bars that arrived after the run's first successful load, and
    how many of them were new or changed the bar delivered before them.

    A key's deliveries are put in order by time; there is one for each fetch at most.
    """
    loaded = loads.where("exit_code = 0").groupBy("run_id").agg(F.min("started_at").alias("loaded_at"))
    bar = F.struct(*PRICE_VALUES)
    once = ingested.dropDuplicates(["fetch_id", "ticker", "date"])
    before = F.lag(bar).over(Window.partitionBy("ticker", "date").orderBy("fetched_at", "fetch_id"))
    late = once.select("run_id", "date", "fetched_at", bar.alias("bar"), before.alias("before")).join(loaded, "run_id")
    return late.where("fetched_at > loaded_at").groupBy("run_id", "date").agg(
        F.max("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("late_bars"), F.count_if(F.col("before").isNull()).alias("added"),
        F.count_if(F.col("before").isNotNull() & ~F.col("bar").eqNullSafe(F.col("before"))).alias("changed"),
    )


def late_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bars that a run's first load missed, and the days that they change."""
    return late_bars(base.ingested(spark, source_dir), read_table(spark, source_dir, "run_loads"))


def stale(prices: DataFrame, companies: DataFrame, days: int = 5) -> DataFrame:
    """Listed companies whose latest stored bar is more than ``days`` calendar
    days older than the latest bar of any ticker, or who have none."""
    latest = prices.groupBy("ticker").agg(F.max("date").alias("latest_date"))
    # Taken from the per-ticker maxima, so the subquery can reuse their shuffle.
    newest = latest.agg(F.max("latest_date")).scalar()
    joined = companies.select("ticker", "company", "sector").join(latest, "ticker", "left")
    behind = F.datediff(newest, F.col("latest_date"))
    return joined.where(F.col("latest_date").isNull() | (behind > days)).select(
        "ticker", "company", "sector", "latest_date", behind.alias("days_behind")
    )


def stale_tickers(spark: SparkSession, source_dir: str, days: int = 5) -> DataFrame:
    """Current companies that the price table has fallen behind on."""
    return stale(base.price_table(spark, source_dir), base.companies(spark, source_dir), days)


def membership_changes(snapshots: DataFrame) -> DataFrame:
    """Tickers that joined or left the list from one snapshot to the next.

    The snapshot dates (a handful a year) are numbered so each snapshot's
    rows meet the previous snapshot's by an equi-join on ``(date, ticker)``.
    """
    dates = snapshots.select("snapshot_date").distinct()
    order = Window.orderBy("snapshot_date")
    pairs = dates.select("snapshot_date", F.lag("snapshot_date").over(order).alias("previous_date"))
    now = snapshots.join(pairs, "snapshot_date").where(F.col("previous_date").isNotNull())
    before = snapshots.join(pairs.withColumnRenamed("snapshot_date", "next_date"),
                            snapshots["snapshot_date"] == F.col("previous_date"))
    current = now.select(
        F.col("snapshot_date"), "ticker", "company", "sector", F.lit(True).alias("_now")
    )
    earlier = before.select(
        F.col("next_date").alias("snapshot_date"), "ticker",
        F.col("company").alias("_old_company"), F.col("sector").alias("_old_sector"), F.lit(True).alias("_before"),
    )
    both = current.join(earlier, ["snapshot_date", "ticker"], "full")
    change = F.when(F.col("_before").isNull(), "joined").when(F.col("_now").isNull(), "left")
    return both.where(change.isNotNull()).select(
        "snapshot_date",
        "ticker",
        change.alias("change"),
        F.coalesce("company", "_old_company").alias("company"),
        F.coalesce("sector", "_old_sector").alias("sector"),
    )


def sector_membership_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickers that joined or left the constituent list between snapshots."""
    pages = read_table(spark, source_dir, "listing_pages")
    return membership_changes(constituents.snapshot_constituents(pages))


def gaps(prices: DataFrame, calendar_ticker: str = "^MKTX") -> DataFrame:
    """Trading days missing from each ticker's stored history.

    A ticker's expected days are the days between its first and latest bar
    on which ``calendar_ticker`` (the main index) has a bar, so weekends and
    exchange holidays are not gaps.  The prices are grouped once; a ticker's days and
    the index calendar are arrays no longer than the calendar.
    """
    held = prices.groupBy("ticker").agg(F.collect_set("date").alias("days"), F.min("date").alias("first"), F.max("date").alias("last"))
    calendar = prices.where(F.col("ticker") == calendar_ticker).agg(F.collect_set("date")).scalar()
    inside = F.filter("calendar", lambda day: day.between(F.col("first"), F.col("last")))
    return held.withColumn("calendar", calendar).select("ticker", F.explode(F.array_except(inside, "days")).alias("date"))


def price_gaps(spark: SparkSession, source_dir: str, calendar_ticker: str = "^MKTX") -> DataFrame:
    """Days the main index traded but a ticker, inside its own history, has no bar."""
    return gaps(base.price_table(spark, source_dir), calendar_ticker)


PRICE_GAPS_SQL = f"""
WITH prices AS ({base.PRICE_TABLE_SQL}),
spans AS (SELECT ticker, min(date) AS first_date, max(date) AS last_date FROM prices GROUP BY ticker),
days AS (SELECT ticker, CAST(unnest(generate_series(first_date, last_date, INTERVAL 1 DAY)) AS DATE) AS date
         FROM spans),
calendar AS (SELECT DISTINCT date FROM prices WHERE ticker = '^MKTX')
SELECT d.ticker, d.date FROM days AS d
WHERE d.date IN (SELECT date FROM calendar)
  AND NOT EXISTS (SELECT 1 FROM prices AS p WHERE p.ticker = d.ticker AND p.date = d.date)
"""


# SQL stating what delivery_revisions returns, over the raw tables.
DELIVERY_REVISIONS_SQL = f"""
WITH ranked AS (
  SELECT ticker, date, fetch_id, close, fetched_at,
         row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at, fetch_id) AS oldest,
         row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, fetch_id DESC) AS newest
  FROM ({base.INGESTED_ROWS_SQL}) AS ingested),
per_key AS (
  SELECT ticker, date, count(DISTINCT fetch_id) AS deliveries,
         max(CASE WHEN oldest = 1 THEN close END) AS first_close,
         max(CASE WHEN newest = 1 THEN close END) AS last_close,
         max(fetched_at) AS last_fetched_at
  FROM ranked GROUP BY ticker, date)
SELECT * FROM per_key WHERE deliveries > 1 AND first_close IS DISTINCT FROM last_close
"""

# Over the raw tables plus a ``tickers_info`` relation (the company list).
STALE_TICKERS_SQL = f"""
WITH prices AS ({base.PRICE_TABLE_SQL}),
latest AS (SELECT ticker, max(date) AS latest_date FROM prices GROUP BY ticker),
newest AS (SELECT max(date) AS d FROM prices)
SELECT i.ticker, i.company, i.sector, l.latest_date,
       CAST(date_diff('day', l.latest_date, (SELECT d FROM newest)) AS INTEGER) AS days_behind
FROM tickers_info AS i LEFT JOIN latest AS l ON l.ticker = i.ticker
WHERE l.latest_date IS NULL OR date_diff('day', l.latest_date, (SELECT d FROM newest)) > 5
"""

LATE_DELIVERIES_SQL = f"""
WITH loaded AS (SELECT run_id, min(started_at) AS loaded_at FROM run_loads WHERE exit_code = 0 GROUP BY run_id),
once AS (SELECT *, row(open, high, low, close, volume) AS bar FROM ({base.INGESTED_ROWS_SQL}) AS ingested
         QUALIFY row_number() OVER (PARTITION BY fetch_id, ticker, date) = 1),
placed AS (SELECT *, lag(bar) OVER w AS before, row_number() OVER w AS place FROM once
           WINDOW w AS (PARTITION BY ticker, date ORDER BY fetched_at, fetch_id))
SELECT p.run_id, p.date, l.loaded_at, count(*) AS late_bars, count(*) FILTER (place = 1) AS added,
       count(*) FILTER (place > 1 AND bar IS DISTINCT FROM before) AS changed
FROM placed AS p JOIN loaded AS l ON l.run_id = p.run_id WHERE p.fetched_at > l.loaded_at
GROUP BY p.run_id, p.date, l.loaded_at
"""
