"""Readers of saved company lists, price caches and landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.schemas import COMPANIES, DELIVERED_BARS, PRICES
from marketlens.sinks import fs

CSV_READ_OPTIONS = {"header": "true", "escape": '"', "encoding": "UTF-8", "inferSchema": "false"}


def _has_broken_lines(spark: SparkSession, path: str | list[str], pattern: str) -> bool:
    """Whether a quoted field goes on in the next line, which leaves an odd number of
    quotes in both.  A carriage return inside a line may break it, too."""
    line = F.regexp_replace("value", "\r$", "")
    odd = (F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))) % 2 == 1
    lines = spark.read.option("lineSep", "\n").option("pathGlobFilter", pattern).text(path)
    return bool(lines.agg(F.max(odd | line.contains("\r"))).first()[0])


def _read_csv(spark: SparkSession, path: str | list[str], pattern: str = "*") -> DataFrame:
    """CSV files whose quoted fields may hold commas, doubled quotes and line breaks.

    Only files with such line breaks must each be read from start to end by one task;
    others are split, however large they are.
    """
    whole = str(_has_broken_lines(spark, path, pattern)).lower()
    return spark.read.options(**CSV_READ_OPTIONS, multiLine=whole, pathGlobFilter=pattern).csv(path)


def _by_header(raw: DataFrame, schema) -> DataFrame:
    """Bind columns by header name and cast each to its declared type; extra
    columns are ignored, a missing one fails.  Bad casts become NULL."""
    return raw.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schema.fields])


def read_constituents_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The saved company list, ``founded_year`` as an integer."""
    raw = _read_csv(spark, path)
    return _by_header(raw, COMPANIES)


def price_cache_path(cache_dir: str, start: str | None = None, end: str | None = None) -> str:
    """The range-named cache folder, or the default one without a range."""
    base = cache_dir.rstrip("/")
    return f"{base}/prices_{start}_{end}" if start and end else f"{base}/prices"


def scan_price_cache(spark: SparkSession, cache_dir: str, tickers: DataFrame, start_year: int = 2020,
                     start: str | None = None, end: str | None = None) -> DataFrame:
    """Replay cached prices: the range-named cache if present, else the
    default one; keep requested tickers (exact match, a ``ticker`` column of
    ``tickers``) from ``start_year`` on.  Only the year of a start counts."""
    path = price_cache_path(cache_dir, start, end)
    if not fs.exists(spark, path):
        path = price_cache_path(cache_dir)
    raw = _read_csv(spark, path)
    prices = _by_header(raw, PRICES)
    wanted = tickers.select("ticker").distinct()
    return prices.where(F.year("date") >= F.lit(start_year)).join(wanted, "ticker", "left_semi").select(
        *PRICES.fieldNames()
    )


SUPPORTED_FORMATS = ("csv", "parquet")


def scan_landed(spark: SparkSession, folder: str, fmt: str, schema=PRICES) -> DataFrame:
    """Read every file of ``fmt`` in ``folder`` as one table; files with other
    suffixes are skipped.  Formats other than csv and parquet are rejected
    before anything is read."""
    if fmt not in SUPPORTED_FORMATS:
        raise ValueError(f"unsupported file format {fmt!r}; expected one of {SUPPORTED_FORMATS}")
    if fmt == "csv":
        return _by_header(_read_csv(spark, folder, "*.csv"), schema)
    return _by_header(spark.read.option("pathGlobFilter", "*.parquet").parquet(folder), schema)


def union_prices(spark: SparkSession, paths: str | list[str], schema=DELIVERED_BARS) -> DataFrame:
    """Parquet price files of all ages as one table, repeats kept.

    Columns are matched by name, whatever their order in a file; a file that lacks one,
    such as the adjusted close, has NULL there.  The declared schema spares Spark looking
    into every file first, and columns that a query doesn't use are never read.
    """
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*([paths] if isinstance(paths, str) else paths))
