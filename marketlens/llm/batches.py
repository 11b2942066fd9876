"""Columns computed from whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.llm.hashing import parts_of


#: Rows of a batch that goes to a Python worker: a few megabytes of usual texts.
BATCH_ROWS = 1000
SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def limit_batches(spark: SparkSession) -> None:
    """Lower the session's number of rows in an Arrow batch, which is meant for short rows, to ``BATCH_ROWS``."""
    rows = int(spark.conf.get(SETTING))
    if rows <= 0 or rows > BATCH_ROWS:
        spark.conf.set(SETTING, BATCH_ROWS)


def append_columns(
    df: DataFrame, source: str, fields: str, compute: Callable[[list], list[pa.Array]], keep: list[str] | None = None
) -> DataFrame:
    """``df`` with new columns computed from column ``source``.

    ``fields`` declares the new columns (``"ids array<int>"``); ``compute`` gets
    the values of some rows and returns one Arrow array for each new column.
    An existing column of a new column's name is replaced.  ``keep`` names the
    old columns to return, all by default.
    """
    limit_batches(df.sparkSession)
    new = StructType.fromDDL(fields)
    taken = {name.lower() for name in new.names}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in taken]
    rows = df.select(F.col(f"`{source}`").alias("0"), *[F.col(f"`{c}`").alias(str(i)) for i, c in enumerate(kept, 1)])
    out = StructType([df.schema[c] for c in kept] + new.fields)
    names = out.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, values in parts_of(batch, 0):
                yield pa.RecordBatch.from_arrays([*part.columns[1:], *compute(values)], names=names)

    return rows.mapInArrow(run, out)
