"""Named ticker sets -> member tickers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolve_sets(sets: DataFrame, companies: DataFrame) -> DataFrame:
    """One row per ``(set_id, ticker)`` with the set's name.

    A non-empty list yields its distinct entries exactly as written (NULL
    entries dropped; unknown symbols kept).  An empty list means every listed
    company, so each such set is paired with the whole company list.  That
    pairing is the result itself, not a search: the output has one row per
    pair by definition.  Spark picks a broadcast nested loop when either side
    is small by its size estimate and a distributed cartesian product
    otherwise.
    """
    listed = (
        sets.where(F.size("tickers") > 0)
        .select("set_id", "set_name", F.explode("tickers").alias("ticker"))
        .where(F.col("ticker").isNotNull())
        .dropDuplicates(["set_id", "ticker"])
    )
    everyone = sets.where(F.size("tickers") == 0).select("set_id", "set_name")
    expanded = everyone.crossJoin(companies.select("ticker"))
    return listed.unionByName(expanded).select("set_id", "set_name", "ticker")
