"""Sector of each bar: the company's sector, else a rule on the symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import columns as C


def attach_sector(bars: DataFrame, companies: DataFrame, fill: bool = True) -> DataFrame:
    """Left join on the exact ticker; unmatched bars keep a NULL sector, which
    ``fill`` then sets from the symbol shape.  Blank sectors stay blank.

    The company list holds one row per listed ticker, so it is the small side;
    Catalyst broadcasts it while its estimated size is under the broadcast
    threshold and shuffles both sides otherwise.
    """
    joined = bars.join(companies.select("ticker", "sector"), "ticker", "left")
    sector = C.fill_sector("sector", "ticker") if fill else F.col("sector")
    return joined.select(*[c for c in bars.columns], sector.alias("sector"))


def blank_sector_rows(enriched: DataFrame) -> DataFrame:
    """Rows whose sector is NULL or only white space."""
    return enriched.where(C.is_blank("sector")).select("ticker", "date", "sector")
