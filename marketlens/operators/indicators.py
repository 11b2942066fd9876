"""Technical indicators over each ticker's bars ordered by date.

Frames count rows, not calendar days, end at the current row and are shorter
at the start of a series.  All indicators of one job are built in a single
``select`` over windows with the same partitioning and order, so Spark runs
one shuffle by ticker and one sort.  A ticker holds at most one bar per
calendar day, so a window partition is bounded by the length of the calendar
history (about 366 rows a year), not by the size of the data set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketlens.functions.schemas import PRICE_COLUMNS

# Periods of the stored moving averages, and of the RSI and channel sums.
MA_PERIODS = (7, 10, 20, 30, 100)
RSI_PERIOD = 24
CHANNEL_PERIOD = 24
# The stored MACD subtracts a 24-row mean from a 12-row mean.
MACD_FAST, MACD_SLOW = 12, 24


def by_ticker(key: str = "ticker", order: str = "date") -> WindowSpec:
    return Window.partitionBy(key).orderBy(order)


def trailing(n: int, key: str = "ticker", order: str = "date") -> WindowSpec:
    """The current row and the ``n - 1`` rows before it."""
    return by_ticker(key, order).rowsBetween(-(n - 1), Window.currentRow)


def moving_average(n: int, value: str = "close", min_periods: int = 1) -> Column:
    """Mean of the non-NULL values of the last ``n`` rows.

    ``min_periods=1`` averages short frames (NULL when none is present);
    ``min_periods=n`` needs ``n`` non-NULL values, as a strict rolling mean.
    """
    frame = trailing(n)
    mean = F.avg(value).over(frame)
    if min_periods <= 1:
        return mean
    return F.when(F.count(value).over(frame) >= min_periods, mean)


def rolling_gain(n: int = RSI_PERIOD) -> Column:
    """Sum of close - open on up days over the last ``n`` rows; other days add 0."""
    up = F.when(F.col("close") > F.col("open"), F.col("close") - F.col("open")).otherwise(F.lit(0.0))
    return F.sum(up).over(trailing(n))


def rolling_loss(n: int = RSI_PERIOD) -> Column:
    """Sum of open - close on down days over the last ``n`` rows; NULL without one."""
    down = F.when(F.col("open") > F.col("close"), F.col("open") - F.col("close"))
    return F.sum(down).over(trailing(n))


def rsi(n: int = RSI_PERIOD) -> Column:
    """100 - 100 / (1 + gain / loss) on the same day's open and close.

    Without a down day in the frame the loss is NULL and so is the RSI; with
    down days only it is 0.
    """
    ratio = F.try_divide(rolling_gain(n), rolling_loss(n))
    return F.lit(100.0) - F.try_divide(F.lit(100.0), F.lit(1.0) + ratio)


def macd_simple(fast: int = MACD_FAST, slow: int = MACD_SLOW) -> Column:
    """Mean close of the last ``fast`` rows minus that of the last ``slow`` rows."""
    return moving_average(fast) - moving_average(slow)


def highest(n: int = CHANNEL_PERIOD, value: str = "high") -> Column:
    return F.max(value).over(trailing(n))


def lowest(n: int = CHANNEL_PERIOD, value: str = "low") -> Column:
    return F.min(value).over(trailing(n))


def momentum(n: int = 5) -> Column:
    """Close minus the close ``n`` rows earlier."""
    return F.col("close") - F.lag("close", n).over(by_ticker())


def volatility(n: int = 20) -> Column:
    """Sample standard deviation of close over ``n`` rows, needing ``n`` values."""
    frame = trailing(n)
    return F.when(F.count("close").over(frame) >= n, F.stddev_samp("close").over(frame))


def next_day_return() -> Column:
    """Next row's close / close - 1; NULL on the last row and for a zero close."""
    return F.try_divide(F.lead("close").over(by_ticker()), F.col("close")) - F.lit(1.0)


def add_stored_indicators(prices: DataFrame, *more: Column) -> DataFrame:
    """Prices plus ``ma_7 … ma_100``, the simple ``macd`` and ``rsi``, and any ``more`` columns."""
    return prices.select(
        *PRICE_COLUMNS,
        *[moving_average(n).alias(f"ma_{n}") for n in MA_PERIODS],
        macd_simple().alias("macd"),
        rsi().alias("rsi"),
        *more,
    )


def add_price_channel(prices: DataFrame) -> DataFrame:
    return prices.select("ticker", "date", highest().alias("highest"), lowest().alias("lowest"))


def add_window_features(prices: DataFrame, *more: Column) -> DataFrame:
    """Strict 10- and 20-row means, momentum, volatility and next-day return, and any ``more`` columns."""
    return prices.select(
        *PRICE_COLUMNS,
        moving_average(10, min_periods=10).alias("ma_10"),
        moving_average(20, min_periods=20).alias("ma_20"),
        momentum().alias("momentum"),
        volatility().alias("volatility"),
        next_day_return().alias("next_day_return"),
        *more,
    )
