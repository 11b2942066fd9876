"""Keyed price versions: the upsert rule as an aggregate.

Of all versions of a ``(ticker, date)`` key, the one delivered last wins
(greatest ``fetched_at``, then greatest ``fetch_id``).  Because the rule is a
maximum, merging batches one by one, all at once, or in any order gives the
same table, and merging a batch twice changes nothing.  It runs as a grouped
``max`` with map-side partial aggregation, so a key that is refetched by every
run is combined before the shuffle instead of piling up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.schemas import PRICE_COLUMNS, PRICE_VALUES

# Stored price rows keep the version of their delivery next to the values.
VERSION_COLUMNS = ["fetched_at", "fetch_id"]
STORED_PRICE_COLUMNS = PRICE_COLUMNS + VERSION_COLUMNS


def latest_versions(rows: DataFrame, *by: str) -> DataFrame:
    """One row per ``(ticker, date)``: the whole row of the latest version.

    ``rows`` holds ``date, ticker``, the price values, ``fetched_at`` and
    ``fetch_id``.  A version whose prices are all NULL still wins.  Rows that are spread
    ``by`` columns which follow from the key, such as its month, stay where they are.
    """
    newest = F.max(F.struct(*VERSION_COLUMNS, *PRICE_VALUES)).alias("v")
    return rows.groupBy(*by, "ticker", "date").agg(newest).select(
        "date", "ticker", *[F.col("v")[c].alias(c) for c in PRICE_VALUES + VERSION_COLUMNS]
    )


def prices(stored: DataFrame) -> DataFrame:
    """The seven public price columns of a stored price table."""
    return stored.select(*PRICE_COLUMNS)
