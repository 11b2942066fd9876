"""How tickers, sectors and ticker sets have done: overview, indexes, comparisons
with a fund, and the best mix of a set.

All series are per ticker or set and no longer than the calendar.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.schemas import PRICE_COLUMNS
from marketlens.plans import base
from marketlens.session import fresh_folder
from marketlens.sources.tables import read_table
from marketlens.sources.universe import resolve_sets


def _day(value: str) -> Column:
    return F.lit(value).cast("date")


def _so_far(key: str) -> Window:
    return Window.partitionBy(key).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def overview(prices: DataFrame, as_of: str | None = None) -> DataFrame:
    """Each ticker's latest close, its change over a day, week, month and year, and the year's range.

    A change compares with the latest close dated that long before, or earlier; the
    day's with the row just before.  One shuffle by ticker serves both steps.
    """
    rows = prices.where("close > 0")
    if as_of is not None:
        rows = rows.where(F.col("date") <= _day(as_of))
    rows = rows.select("ticker", "date", "close", F.max("date").over(Window.partitionBy("ticker")).alias("latest"))
    latest = F.col("latest")

    def change(until: Column) -> Column:
        before = F.max_by("close", F.when(until, F.col("date")))
        return F.max_by("close", "date") / before - 1

    year = F.when(F.col("date") > F.add_months(latest, -12), F.col("close"))
    return rows.groupBy("ticker").agg(
        F.max("date").alias("date"), F.max_by("close", "date").alias("close"),
        change(F.col("date") < latest).alias("day_change"),
        change(F.col("date") <= F.date_sub(latest, 7)).alias("week_change"),
        change(F.col("date") <= F.add_months(latest, -1)).alias("month_change"),
        change(F.col("date") <= F.add_months(latest, -12)).alias("year_change"),
        F.max(year).alias("year_high"), F.min(year).alias("year_low"),
    )


def market_overview(spark: SparkSession, source_dir: str, as_of: str | None = None) -> DataFrame:
    return overview(base.price_table(spark, source_dir), as_of)


def with_returns(prices: DataFrame) -> DataFrame:
    """Rows with a close, and each one's return since the ticker's previous such row."""
    before = F.lag("close").over(Window.partitionBy("ticker").orderBy("date"))
    return prices.where("close > 0").withColumn("return", F.col("close") / before - 1)


def index_by_sector(enriched: DataFrame, start: str = "2020-01-01") -> DataFrame:
    """A daily index for each sector that grows by the plain mean of its tickers'
    returns, from 100 before the first day.  A ticker's price level plays no part."""
    days = with_returns(enriched).where((F.col("date") >= _day(start)) & F.col("return").isNotNull()).groupBy("sector", "date").agg(
        F.count(F.lit(1)).alias("members"), F.avg("return").alias("mean_return")
    )
    return days.withColumn("index_value", 100 * F.product(1 + F.col("mean_return")).over(_so_far("sector")))


def sector_index(spark: SparkSession, source_dir: str, start: str = "2020-01-01") -> DataFrame:
    return index_by_sector(base.enriched_bars(spark, source_dir), start)


def growth_and_fall(members: DataFrame, prices: DataFrame) -> DataFrame:
    """For each set (``set_id``, ``ticker``): its members with a price, the growth of
    equal money put into each at its first close, and the worst fall of the whole.

    A set's worth moves by the sum of its members' moves, so these are added up by day
    before anything is put in order.
    """
    own = Window.partitionBy("ticker").orderBy("date")
    worth = F.col("close") / F.first("close").over(own)
    moves = prices.where("close > 0").select("ticker", "date", worth.alias("worth"))
    moves = moves.withColumn("before", F.lag("worth").over(own))
    moves = moves.select("ticker", "date", F.coalesce(F.col("worth") - F.col("before"), F.lit(0.0)).alias("move"), F.col("before").isNull().alias("first"))
    days = members.select("set_id", "ticker").join(moves, "ticker").groupBy("set_id", "date").agg(
        F.sum("move").alias("move"), F.count_if("first").alias("joined")
    )
    size = F.sum("joined").over(Window.partitionBy("set_id"))
    days = days.withColumn("members", size).withColumn("worth", 1 + F.sum("move").over(_so_far("set_id")) / F.col("members"))
    fall = 1 - F.col("worth") / F.greatest(F.lit(1.0), F.max("worth").over(_so_far("set_id")))
    return days.withColumn("fall", fall).groupBy("set_id").agg(
        F.max("members").alias("members"), (F.max_by("worth", "date") - 1).alias("growth"), F.max("fall").alias("worst_fall")
    )


def set_performance(spark: SparkSession, source_dir: str, start: str = "2024-01-01", end: str = "2024-12-31",
                    benchmark: str = "SPY") -> DataFrame:
    """Growth and worst fall of every ticker set, beside those of a benchmark held alone."""
    sets = resolve_sets(read_table(spark, source_dir, "ticker_sets"), base.companies(spark, source_dir))
    prices = base.price_table(spark, source_dir).where(F.col("date").between(_day(start), _day(end)))
    alone = spark.createDataFrame([(0, benchmark)], "set_id long, ticker string")
    fund = growth_and_fall(alone, prices.where(F.col("ticker") == benchmark)).select(F.struct("growth", "worst_fall")).scalar()
    found = growth_and_fall(sets, prices).join(read_table(spark, source_dir, "ticker_sets").select("set_id", "set_name"), "set_id")
    return found.withColumn("fund", fund).select(
        "set_id", "set_name", "members", "growth", "worst_fall",
        F.col("fund.growth").alias("benchmark_growth"), F.col("fund.worst_fall").alias("benchmark_fall"),
    )


def _onto_simplex(w: np.ndarray) -> np.ndarray:
    """The nearest weights that are not negative and sum to 1."""
    falling = np.sort(w)[::-1]
    excess = (np.cumsum(falling) - 1) / np.arange(1, len(w) + 1)
    return np.maximum(w - excess[np.flatnonzero(falling > excess)[-1]], 0)


def best_weights(returns: np.ndarray, days: int, risk: float, margin: float = 0.001, rounds: int = 20_000) -> tuple[np.ndarray, float]:
    """Weights that maximise mean return less ``risk`` / 2 times the variance, and that value.

    ``returns`` has a row for each member; further ``days`` have no returns.  Accelerated
    projected gradient; the gap to the best single direction bounds what is still to be
    gained, and the search ends when that is below ``margin`` of the value.
    """
    mean = returns.sum(1) / days

    def slope(w: np.ndarray) -> np.ndarray:
        return mean - risk * (returns @ (w @ returns) / days - mean * (mean @ w))

    def value(w: np.ndarray) -> float:
        return float(mean @ w - risk / 2 * (((w @ returns) ** 2).sum() / days - (mean @ w) ** 2))

    # The largest eigenvalue of the covariances bounds how fast the slope changes.
    v = np.ones(len(mean))
    for _ in range(50):
        v = returns @ (v @ returns) / days
        v /= np.linalg.norm(v) or 1.0
    step = 1 / max(1.1 * risk * float(np.linalg.norm(returns @ (v @ returns) / days)), 1e-12)
    w = ahead = np.full(len(mean), 1 / len(mean))
    speed, best, reached = 1.0, w, value(w)
    for turn in range(rounds):
        new = _onto_simplex(ahead + step * slope(ahead))
        faster = (1 + np.sqrt(1 + 4 * speed**2)) / 2
        if (ahead - new) @ (new - w) > 0:
            faster, ahead = 1.0, new
        else:
            ahead = new + (speed - 1) / faster * (new - w)
        w, speed = new, faster
        if value(w) > reached:
            best, reached = w, value(w)
        if turn % 10 == 0:
            rise = slope(best)
            if rise.max() - rise @ best <= margin * abs(reached):
                break
    return best, reached


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _leading(rows: DataFrame, by: str, count: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("same").orderBy(F.desc(by), "ticker"))
    return rows.withColumn("place", place).where(F.col("place") <= count).select("same", "ticker")


def best_portfolios(members: DataFrame, prices: DataFrame, risk: float = 5.0, together: int = 400, margin: float = 0.002) -> DataFrame:
    """The best weights of each set (``set_id``, ``ticker``).

    Sets with the same members are solved once.  One task solves ``together`` members at
    most.  A larger set starts with those of the greatest mean return.  Spark then works
    out for every member how much the set would gain by more of it, and those that
    would add most join in, until none is left that adds more than ``margin`` of the value.
    """
    folder = fresh_folder(prices.sparkSession, "portfolios")
    closes = prices.where("close > 0").join(members.select("ticker").distinct(), "ticker", "left_semi").select("ticker", "date", "close")
    before = F.lag("close").over(Window.partitionBy("ticker").orderBy("date"))
    series = _stored(closes.withColumn("return", F.coalesce(F.col("close") / before - 1, F.lit(0.0))).groupBy("ticker").agg(
        F.array_sort(F.collect_list(F.struct("date", "return"))).alias("days"), F.sum("return").alias("total")
    ).where(F.size("days") > 1), f"{folder}/series")
    traded = members.select("set_id", "ticker").join(series.select("ticker"), "ticker", "left_semi")
    lists = traded.groupBy("set_id").agg(F.array_sort(F.collect_set("ticker")).alias("tickers"))
    lists = _stored(lists.withColumn("same", F.md5(F.to_json("tickers"))), f"{folder}/lists")
    distinct = lists.groupBy("same").agg(F.first("tickers").alias("tickers"))
    everyone = _stored(distinct.select("same", F.size("tickers").alias("size"), F.explode("tickers").alias("ticker")), f"{folder}/members")
    dates = everyone.join(series, "ticker").select("same", F.explode("days.date").alias("date")).distinct()
    lengths = _stored(dates.groupBy("same").agg(F.count(F.lit(1)).alias("length")), f"{folder}/lengths")

    def solve(table: pa.Table) -> pa.Table:
        days = table["days"].combine_chunks()
        dates, column = np.unique(days.values.field("date").to_numpy(zero_copy_only=False), return_inverse=True)
        returns = np.zeros((len(table), len(dates)))
        returns[np.repeat(np.arange(len(table)), np.diff(days.offsets.to_numpy())), column] = days.values.field("return").to_numpy()
        weights, reached = best_weights(returns, table["length"][0].as_py(), risk)
        return pa.table({"same": table["same"], "ticker": table["ticker"], "weight": weights, "utility": np.full(len(table), reached)})

    def gaining(chosen: DataFrame, solved: DataFrame) -> DataFrame:
        """Members of the larger sets that are not among the ``chosen`` and would add most to the solved weights."""
        held = solved.where("weight > 0").join(everyone.where(F.col("size") > together), ["same", "ticker"]).join(series, "ticker")
        moves = held.select("same", "weight", "utility", F.inline("days")).groupBy("same", "date").agg(
            F.sum(F.col("weight") * F.col("return")).alias("move"), F.first("utility").alias("utility")
        )
        moves = _stored(moves, f"{fresh_folder(prices.sparkSession, 'portfolio_moves')}")
        whole = moves.groupBy("same").agg(F.sum("move").alias("moved"), F.sum(F.col("move") ** 2).alias("squares"), F.first("utility").alias("utility"))
        mean = F.col("moved") / F.col("length")
        whole = whole.join(lengths, "same").select(
            "same", "length", "utility", mean.alias("mean"), (mean - risk * (F.col("squares") / F.col("length") - mean**2)).alias("level")
        )
        others = everyone.join(chosen, ["same", "ticker"], "left_anti").join(whole.select("same"), "same", "left_semi").join(series, "ticker")
        shared = others.select("same", "ticker", "total", F.inline("days")).join(moves.select("same", "date", "move"), ["same", "date"], "left")
        slopes = shared.groupBy("same", "ticker").agg(
            (F.first("total")).alias("total"), F.coalesce(F.sum(F.col("return") * F.col("move")), F.lit(0.0)).alias("product")
        ).join(whole, "same")
        own = F.col("total") / F.col("length")
        gain = own - risk * (F.col("product") / F.col("length") - own * F.col("mean")) - F.col("level")
        return _leading(slopes.withColumn("gain", gain).where(F.col("gain") > margin * F.abs("utility")), "gain", together // 4)

    chosen = _leading(everyone.join(series.select("ticker", "total"), "ticker"), "total", together)
    found, turn = None, 0
    while True:
        chosen = _stored(chosen, f"{folder}/chosen_{turn}")
        solved = _stored(chosen.join(series, "ticker").join(lengths, "same").select("same", "ticker", "days", "length").groupBy("same").applyInArrow(
            solve, "same string, ticker string, weight double, utility double"
        ), f"{folder}/solved_{turn}")
        more = _stored(gaining(chosen, solved), f"{folder}/more_{turn}")
        settled = solved.join(more, "same", "left_anti")
        found = settled if found is None else found.unionByName(settled)
        if more.isEmpty():
            break
        chosen, turn = chosen.join(more, "same", "left_semi").unionByName(more), turn + 1
    values = found.groupBy("same").agg(F.first("utility").alias("utility"))
    weights = everyone.select("same", "ticker").join(found.select("same", "ticker", "weight"), ["same", "ticker"], "left").join(values, "same")
    return lists.select("set_id", "same").join(weights, "same").select("set_id", "ticker", F.coalesce("weight", F.lit(0.0)).alias("weight"), "utility")


def optimal_portfolio(spark: SparkSession, source_dir: str, start: str = "2010-01-01", end: str = "2025-03-31",
                      budget: float = 25_000.0, risk: float = 5.0) -> DataFrame:
    """Spread ``budget`` over each ticker set's members so that past return, less a
    penalty for ``risk``, is greatest."""
    sets = resolve_sets(read_table(spark, source_dir, "ticker_sets"), base.companies(spark, source_dir))
    prices = base.price_table(spark, source_dir).where(F.col("date").between(_day(start), _day(end)))
    found = best_portfolios(sets, prices.select(*PRICE_COLUMNS), risk)
    return found.select("set_id", "ticker", "weight", (F.col("weight") * budget).alias("amount"), "utility")


# SQL stating what the jobs above return, over the raw tables; for those with sectors or
# sets, also over a ``tickers_info`` relation (the company list).

MARKET_OVERVIEW_SQL = f"""
WITH p AS (SELECT ticker, date, close FROM ({base.PRICE_TABLE_SQL}) AS prices WHERE close > 0),
l AS (SELECT ticker, max(date) AS date, arg_max(close, date) AS close FROM p GROUP BY ticker)
SELECT l.ticker, l.date, l.close,
       l.close / (SELECT arg_max(p.close, p.date) FROM p WHERE p.ticker = l.ticker AND p.date < l.date) - 1 AS day_change,
       l.close / (SELECT arg_max(p.close, p.date) FROM p WHERE p.ticker = l.ticker AND p.date <= l.date - INTERVAL 7 DAY) - 1 AS week_change,
       l.close / (SELECT arg_max(p.close, p.date) FROM p WHERE p.ticker = l.ticker AND p.date <= l.date - INTERVAL 1 MONTH) - 1 AS month_change,
       l.close / (SELECT arg_max(p.close, p.date) FROM p WHERE p.ticker = l.ticker AND p.date <= l.date - INTERVAL 1 YEAR) - 1 AS year_change,
       (SELECT max(p.close) FROM p WHERE p.ticker = l.ticker AND p.date > l.date - INTERVAL 1 YEAR) AS year_high,
       (SELECT min(p.close) FROM p WHERE p.ticker = l.ticker AND p.date > l.date - INTERVAL 1 YEAR) AS year_low
FROM l
"""

SECTOR_INDEX_SQL = f"""
WITH p AS (SELECT * FROM ({base.PRICE_TABLE_SQL}) AS prices WHERE close > 0),
r AS (SELECT ticker, date, close / lag(close) OVER (PARTITION BY ticker ORDER BY date) - 1 AS change FROM p),
s AS (SELECT r.*, CASE WHEN i.sector IS NOT NULL THEN i.sector WHEN r.ticker LIKE '^%' THEN 'Market Indexes'
                       WHEN r.ticker IN ('VOO', 'SPY') THEN 'ETF' WHEN r.ticker LIKE '%-USD' THEN 'Crypto' END AS sector
      FROM r LEFT JOIN tickers_info AS i ON i.ticker = r.ticker WHERE change IS NOT NULL AND date >= DATE '2020-01-01'),
d AS (SELECT sector, date, count(*) AS members, avg(change) AS mean_return FROM s GROUP BY sector, date)
SELECT *, 100 * exp(sum(ln(1 + mean_return)) OVER (PARTITION BY sector ORDER BY date)) AS index_value FROM d
"""
