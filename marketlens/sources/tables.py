"""Access to the raw tables of a load, stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_TABLES = ("listing_pages", "quote_requests", "quote_bars", "ticker_sets", "compare_requests")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet``; filters and projections applied
    later are pushed into this scan by Catalyst."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def files_state(spark: SparkSession, source_dir: str, names: tuple[str, ...]) -> str | None:
    """A digest of the tables' files (paths, sizes and times), which changes when data
    arrive or are replaced; None if a table is missing.  No file is opened."""
    paths = [f"{source_dir.rstrip('/')}/{name}.parquet" for name in names]
    try:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    except AnalysisException:
        return None
    one = F.xxhash64("path", "modificationTime", "length")
    count, mixed = files.agg(F.count(F.lit(1)), F.bit_xor(one)).first()
    return f"{count}-{mixed}"
