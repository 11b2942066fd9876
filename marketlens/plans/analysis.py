"""Long-range analyses of daily bars: candles, splits, slumps, chart indicators
and the result of trading on a signal.

Every window and group runs per ticker, whose rows are bounded by the calendar,
and the steps of a job share one shuffle by ticker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from marketlens.plans import base
from marketlens.sources.tables import read_table

#: Old shares' price over new shares' price in the splits that are looked for.
SPLITS = [1.5, 2.0, 3.0, 4.0, 5.0, 10.0, 20.0]
#: A MACD up to this is 0 but for rounding.
FLAT = 0.000001


def _by_date() -> WindowSpec:
    return Window.partitionBy("ticker").orderBy("date")


def _so_far() -> WindowSpec:
    return _by_date().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def candles(prices: DataFrame, grain: str = "week") -> DataFrame:
    """One bar per ticker and ``week`` (from Monday) or ``month``.  Missing values
    are skipped column by column; ``bars`` counts every daily row."""
    if grain not in ("week", "month"):
        raise ValueError(f"grain must be week or month, not {grain!r}")
    return prices.groupBy("ticker", F.trunc("date", grain).alias("period")).agg(
        F.min_by("open", F.when(F.col("open").isNotNull(), F.col("date"))).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", F.when(F.col("close").isNotNull(), F.col("date"))).alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("bars"),
    )


def resample_bars(spark: SparkSession, source_dir: str, grain: str = "week") -> DataFrame:
    """Weekly or monthly candles of the price table."""
    return candles(base.price_table(spark, source_dir), grain)


def with_splits(appended: DataFrame) -> DataFrame:
    """The last appended version of each (ticker, date), with the usable close
    before it and ``ratio`` where the close jumps like a split (2 for 2-for-1)."""
    values = F.struct("open", "high", "low", "close", "volume")
    bars = appended.groupBy("ticker", "date").agg(F.max_by(values, F.struct("appended_at", "bar_id")).alias("bar"))
    before = _by_date().rowsBetween(Window.unboundedPreceding, -1)
    usable = (F.col("close") > 0) & ~F.isnan("close")
    jump = F.col("previous_close") / F.col("close")
    ratios = [F.when(jump.between(0.95 * r, 1.05 * r), F.lit(r)) for r in [*SPLITS, *(1 / s for s in SPLITS)]]
    return (
        bars.select("ticker", "date", "bar.*")
        .withColumn("previous_date", F.last(F.when(usable, F.col("date")), ignorenulls=True).over(before))
        .withColumn("previous_close", F.last(F.when(usable, F.col("close")), ignorenulls=True).over(before))
        .withColumn("ratio", F.when(usable, F.coalesce(*ratios)))
    )


def split_adjustments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which a ticker's close jumps by a split-like ratio."""
    rows = with_splits(read_table(spark, source_dir, "appended_bars")).where(F.col("ratio").isNotNull())
    return rows.select("ticker", "date", "previous_date", "previous_close", "close", "ratio")


def back_adjusted(appended: DataFrame) -> DataFrame:
    """The appended history on the price level of each ticker's last bars."""
    later = Window.partitionBy("ticker").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    rows = with_splits(appended).withColumn("factor", F.coalesce(F.product("ratio").over(later), F.lit(1.0)))

    def known(name: str) -> Column:
        return F.when(~F.isnan(name), F.col(name))

    prices = [(known(name) / F.col("factor")).alias(name) for name in ("open", "high", "low", "close")]
    return rows.select("date", "ticker", *prices, (known("volume") * F.col("factor")).alias("volume"), "factor")


def back_adjusted_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """An append-only history without the price jumps that splits leave in it."""
    return back_adjusted(read_table(spark, source_dir, "appended_bars"))


def drawdowns(prices: DataFrame, fall: float = 0.2) -> DataFrame:
    """Each stretch below a ticker's highest close so far that fell by ``fall`` or more.

    Every row at or above the highest close so far starts a stretch, as its peak."""
    rows = prices.where("close > 0").select("ticker", "date", "close")
    rows = rows.withColumn("at_top", F.col("close") >= F.max("close").over(_so_far()))
    rows = rows.withColumn("stretch", F.count_if("at_top").over(_so_far()))
    found = rows.groupBy("ticker", "stretch").agg(
        F.min("date").alias("peak_date"), F.max("close").alias("peak_close"),
        F.min_by("date", F.struct("close", "date")).alias("trough_date"), F.min("close").alias("trough_close"),
        (F.count(F.lit(1)) - 1).alias("bars"),
    )
    found = found.withColumn("recovery_date", F.lead("peak_date").over(Window.partitionBy("ticker").orderBy("stretch")))
    return found.where((F.col("bars") > 0) & (F.col("trough_close") <= (1 - fall) * F.col("peak_close"))).select(
        "ticker", "peak_date", "peak_close", "trough_date", "trough_close", "recovery_date",
        (1 - F.col("trough_close") / F.col("peak_close")).alias("depth"), "bars",
    )


def drawdown_history(spark: SparkSession, source_dir: str, fall: float = 0.2) -> DataFrame:
    """Every slump of a fifth or more, with its depth, length and recovery."""
    return drawdowns(base.price_table(spark, source_dir), fall)


def chart_indicators(prices: DataFrame) -> DataFrame:
    """Bollinger bands, average true range, stochastic oscillator and on-balance
    volume.  A value is missing when its rows are too few or any of them lacks an input."""

    def last(n: int, value: Column, *needs: str) -> Column:
        frame = _by_date().rowsBetween(1 - n, Window.currentRow)
        fewest = F.least(*[F.count(name).over(frame) for name in needs], F.lit(n))
        return F.when(fewest == n, value.over(frame))

    high, low, close, before = (F.col(name) for name in ("high", "low", "close", "before"))
    change = F.when(close > before, F.col("volume")).when(close < before, -F.col("volume"))
    ranges = F.greatest(high - low, F.abs(high - before), F.abs(low - before))
    rows = prices.withColumn("before", F.lag("close").over(_by_date()))
    rows = rows.withColumn("range", F.when(high.isNotNull() & low.isNotNull() & before.isNotNull(), ranges))
    rows = rows.select(
        "ticker", "date", "close",
        last(20, F.avg("close"), "close").alias("band_mid"), last(20, F.stddev_pop("close"), "close").alias("spread"),
        last(14, F.avg("range"), "range").alias("atr"),
        last(14, F.max("high"), "high", "low").alias("top"), last(14, F.min("low"), "high", "low").alias("bottom"),
        F.sum(F.coalesce(change, F.lit(0.0))).over(_so_far()).alias("obv"),
    )
    span = F.col("top") - F.col("bottom")
    rows = rows.withColumn("stoch_k", F.when(span != 0, 100 * (close - F.col("bottom")) / span))
    return rows.select(
        "ticker", "date", "band_mid", (F.col("band_mid") + 2 * F.col("spread")).alias("band_upper"),
        (F.col("band_mid") - 2 * F.col("spread")).alias("band_lower"), "atr", "stoch_k",
        last(3, F.avg("stoch_k"), "stoch_k").alias("stoch_d"), "obv",
    )


def technical_indicators(spark: SparkSession, source_dir: str) -> DataFrame:
    """The further indicators that traders chart, for every stored bar."""
    return chart_indicators(base.price_table(spark, source_dir))


def backtest(enriched: DataFrame, start: str = "2020-01-01") -> DataFrame:
    """Value of one unit held throughout, and of one invested only after days with a positive MACD."""
    rows = enriched.where((F.col("close") > 0) & (F.col("date") >= F.lit(start).cast("date"))).select(
        "ticker", "date", "close", F.coalesce(F.col("macd") > FLAT, F.lit(False)).alias("invested")
    )
    rows = rows.withColumn("gain", F.lead("close").over(_by_date()) / F.col("close"))
    rows = rows.withColumn("entry", ~F.lag("invested", 1, False).over(_by_date()))
    held = F.col("invested") & F.col("gain").isNotNull()
    return rows.groupBy("ticker").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        (F.max_by("close", "date") / F.min_by("close", "date")).alias("hold_value"),
        F.coalesce(F.product(F.when(held, F.col("gain"))), F.lit(1.0)).alias("signal_value"),
        F.count_if(held).alias("invested_rows"), F.count_if(held & F.col("entry")).alias("entries"),
    ).where("first_date < last_date")


def backtest_signals(spark: SparkSession, source_dir: str, start: str = "2020-01-01") -> DataFrame:
    """Whether following the stored MACD would have beaten holding each ticker."""
    return backtest(base.enriched_bars(spark, source_dir, sectors=False), start)
