"""Company list cleaning: listing-table rows -> ``tickers_info``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import columns as C
from marketlens.functions.schemas import COMPANY_COLUMNS
from marketlens.sources.listing import normalize_header, parse_pages


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its normalised form (``GICS Sector`` -> ``gics_sector``)."""
    return df.toDF(*[C.normalized_name(c) for c in df.columns])


def _cell(name: str) -> F.Column:
    return C.empty_to_null(F.col("norm")[name])


def companies_from_rows(rows: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Clean table rows into one company row per ticker (per ``by`` group).

    ``rows`` carries ``page_id``, ``fetched_at``, ``row_no`` and ``cells``.
    Headers match after lower-casing and turning spaces into underscores.
    When a ticker appears on several pages, the page fetched last wins, then
    the greatest page id; a ticker repeated within the winning page fails the
    job, since no rule can choose between the two rows.
    """
    norm = rows.where(F.col("row_no") > 0).withColumn(
        "norm", F.transform_keys("cells", lambda k, _v: normalize_header(k))
    )
    cleaned = norm.select(
        *by,
        "page_id",
        "fetched_at",
        C.clean_ticker(_cell("symbol")).alias("ticker"),
        _cell("security").alias("company"),
        _cell("gics_sector").alias("sector"),
        C.empty_to_null(C.last_location(_cell("headquarters_location"))).alias("location"),
        C.leading_year(_cell("founded")).alias("founded_year"),
        _cell("date_added").alias("date_added"),
    ).where(F.col("ticker").isNotNull())
    keys = [*by, "ticker"]
    newest_first = Window.partitionBy(*keys).orderBy(F.desc("fetched_at"), F.desc("page_id"))
    winners = cleaned.withColumn("_rank", F.rank().over(newest_first)).where(F.col("_rank") == 1)
    ties = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    guarded = F.when(
        ties > 1, F.raise_error(F.concat(F.lit("repeated ticker in one listing page: "), F.col("ticker")))
    ).otherwise(F.col("ticker"))
    return winners.withColumn("ticker", guarded).select(*by, *COMPANY_COLUMNS)


def latest_snapshot(pages: DataFrame) -> DataFrame:
    """Pages of the greatest snapshot date (a scalar subquery, no join)."""
    return pages.where(F.col("snapshot_date") == pages.agg(F.max("snapshot_date")).scalar())


def clean_constituents(pages: DataFrame) -> DataFrame:
    """Build the current company list from the latest snapshot's pages.

    Fails when no page of that snapshot holds a table, because an empty
    company list would silently strip every sector downstream.
    """
    rows = parse_pages(latest_snapshot(pages), keep=("fetched_at",))
    if rows.where(F.col("row_no") == 0).isEmpty():
        raise ValueError("no page of the latest snapshot holds a table")
    return companies_from_rows(rows)


def snapshot_constituents(pages: DataFrame) -> DataFrame:
    """The cleaned company list of every snapshot date, keyed by
    ``(snapshot_date, ticker)``; dates whose pages hold no table give no rows."""
    rows = parse_pages(pages, keep=("snapshot_date", "fetched_at"))
    return companies_from_rows(rows, by=("snapshot_date",))
