"""Token totals by source, language and tokenizer, kept up to date by changes.

A change carries the document's count before and after it, so an insert, a
delete and a revised count all become signed amounts that simply add up.  A
batch is stored as its sums only; the totals are the sums over all batches.
Committing a batch again changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sinks import fs

KEYS = ["source", "lang", "tokenizer"]
SCHEMA = "source string, lang string, tokenizer string, n_docs long, n_tokens long"


def signed_sums(changes: DataFrame) -> DataFrame:
    """Documents and tokens that the changes add (or take away) for each key.

    ``old_tokens`` is missing for an insert, ``new_tokens`` for a delete.  Missing
    keys form groups of their own.  Each row is a change of its own, repeated or not.
    """
    old, new = F.col("old_tokens"), F.col("new_tokens")
    docs = new.isNotNull().cast("long") - old.isNotNull().cast("long")
    tokens = F.coalesce(new, F.lit(0)) - F.coalesce(old, F.lit(0))
    return changes.groupBy(*KEYS).agg(
        F.coalesce(F.sum(docs), F.lit(0)).alias("n_docs"), F.coalesce(F.sum(tokens), F.lit(0)).cast("long").alias("n_tokens")
    )


def _committed(spark: SparkSession, root: str, batch: str) -> str | None:
    """The folder of the batch's first whole write.  A write that broke off has no success marker."""
    for attempt in sorted(fs.list_names(spark, f"{root}/{batch}")):
        if fs.exists(spark, f"{root}/{batch}/{attempt}/_SUCCESS"):
            return f"{root}/{batch}/{attempt}"
    return None


def commit_batch(spark: SparkSession, root: str, batch: str, changes: DataFrame) -> bool:
    """Add a batch to the totals under ``root``; False if it was there already."""
    if _committed(spark, root, batch):
        return False
    signed_sums(changes).write.parquet(f"{root}/{batch}/{uuid.uuid4().hex}")
    return True


def read_totals(spark: SparkSession, root: str) -> DataFrame:
    """Current ``n_docs`` and ``n_tokens`` of every key that still has documents or tokens."""
    folders = [_committed(spark, root, batch) for batch in sorted(fs.list_names(spark, root))]
    folders = [f for f in folders if f]
    stored = spark.read.schema(SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], SCHEMA)
    sums = stored.groupBy(*KEYS).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
    return sums.where("n_docs != 0 or n_tokens != 0")
