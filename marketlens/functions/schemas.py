"""Declared schemas of the stored tables.

Column order here is the order every job returns.
"""

from pyspark.sql import types as T

PRICE_COLUMNS = ["date", "ticker", "open", "high", "low", "close", "volume"]
PRICE_VALUES = ["open", "high", "low", "close", "volume"]

PRICES = T.StructType(
    [T.StructField("date", T.DateType()), T.StructField("ticker", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in PRICE_VALUES]
)

#: A delivered bar.  Deliveries since June 2024 lack the adjusted close.
DELIVERED_BARS = T.StructType(
    [T.StructField("fetch_id", T.LongType()), *PRICES.fields[:-1], T.StructField("adj_close", T.DoubleType()),
     PRICES["volume"], T.StructField("fetched_at", T.TimestampNTZType())]
)

#: Stored prices keep the delivery that they came with, and their month.
STORED_PRICES = T.StructType(
    [*PRICES, T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("fetch_id", T.LongType()),
     T.StructField("month", T.DateType())]
)

COMPANY_COLUMNS = ["ticker", "company", "sector", "location", "founded_year", "date_added"]

COMPANIES = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("founded_year", T.LongType()),
        T.StructField("date_added", T.StringType()),
    ]
)

# The twelve per-day metrics a ticker history or a comparison can show.
METRICS = [
    "open", "high", "low", "close", "volume",
    "ma_7", "ma_10", "ma_20", "ma_30", "ma_100", "macd", "rsi",
]

ENRICHED_COLUMNS = PRICE_COLUMNS + ["ma_7", "ma_10", "ma_20", "ma_30", "ma_100", "macd", "rsi", "sector"]

#: Enriched bars as stored, with their month.
ENRICHED = T.StructType(
    [*PRICES, *[T.StructField(c, T.DoubleType()) for c in METRICS[len(PRICE_VALUES) :]], T.StructField("sector", T.StringType()),
     T.StructField("month", T.DateType())]
)

FEATURE_COLUMNS = PRICE_COLUMNS + [
    "ma_10", "ma_20", "ema_20", "momentum", "volatility", "next_day_return",
]
