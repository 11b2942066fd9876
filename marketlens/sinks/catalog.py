"""The warehouse's tables in Spark's catalog, declared before any data exists.

Each table is created from its declared schema, so it can be queried while empty.  A
load writes a new folder and then points the table at it: readers see the old rows or
the new ones, and a load that fails changes nothing.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.functions.schemas import COMPANIES, ENRICHED, ENRICHED_COLUMNS, PRICES
from marketlens.sinks.tables import reject_null_keys

#: Table property that names the columns which may not be NULL.
REQUIRED = "marketlens.required"


class Declared(NamedTuple):
    schema: StructType
    required: tuple[str, ...]
    #: Files hold ranges of these columns, so a filter on them opens few files.
    clustered_by: tuple[str, ...]


DECLARED = {
    "tickers_info": Declared(COMPANIES, ("ticker",), ("ticker",)),
    "tickers_prices": Declared(PRICES, ("date", "ticker"), ("ticker", "date")),
    "tickers_data": Declared(StructType([ENRICHED[c] for c in ENRICHED_COLUMNS]), (), ("ticker", "sector", "date")),
}


def _quoted(*names: str) -> str:
    return ".".join(f"`{name.replace('`', '``')}`" for name in names)


def create_tables(spark: SparkSession, namespace: str, root: str) -> None:
    """Create the namespace and those of its tables that are missing, with files under ``root``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(namespace)} LOCATION '{root}'")
    for name, declared in DECLARED.items():
        columns = ", ".join(f"{_quoted(f.name)} {f.dataType.simpleString()}" for f in declared.schema)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_quoted(namespace, name)} ({columns}) USING parquet "
            f"LOCATION '{root}/{name}/{uuid.uuid4().hex}' TBLPROPERTIES ('{REQUIRED}' = '{','.join(declared.required)}')"
        )


def required_columns(spark: SparkSession, namespace: str, name: str) -> list[str]:
    found = spark.sql(f"SHOW TBLPROPERTIES {_quoted(namespace, name)}").where(F.col("key") == REQUIRED).first()
    return [c for c in (found["value"] if found else "").split(",") if c]


def replace_rows(spark: SparkSession, namespace: str, name: str, rows: DataFrame, root: str, clustered: bool = False) -> None:
    """Make ``rows`` the table's content.  A NULL in a required column rejects them all.
    Rows that are ``clustered`` already are written as they lie; others are moved and sorted first."""
    table, declared = _quoted(namespace, name), DECLARED[name]
    if not clustered:
        rows = rows.repartitionByRange(*declared.clustered_by).sortWithinPartitions(*declared.clustered_by)
    checked, required = rows.select(*spark.table(table).columns), required_columns(spark, namespace, name)
    if required:
        checked = reject_null_keys(checked, tuple(required))
    path = f"{root}/{name}/{uuid.uuid4().hex}"
    checked.write.parquet(path)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")


def upsert_rows(spark: SparkSession, namespace: str, name: str, rows: DataFrame, root: str, keys: tuple[str, ...]) -> None:
    """Add ``rows``, in place of stored rows with the same ``keys``."""
    stored = spark.table(_quoted(namespace, name))
    kept = stored.join(rows.select(*keys), list(keys), "left_anti").select(*stored.columns)
    replace_rows(spark, namespace, name, kept.unionByName(rows.select(*stored.columns)), root)


def describe_tables(spark: SparkSession, namespace: str) -> DataFrame:
    """One row for each column of each table, as the catalog has them, with the table's number of rows."""
    found = []
    for name in DECLARED:
        table = spark.table(_quoted(namespace, name))
        required, count = required_columns(spark, namespace, name), table.count()
        found += [
            (name, place, field.name, field.dataType.simpleString(), field.name in required, count)
            for place, field in enumerate(table.schema, 1)
        ]
    return spark.createDataFrame(
        found, "table_name string, position int, column_name string, data_type string, required boolean, row_count bigint"
    )
