"""Shards of near-equal size, by sampled splitters.

Documents are ordered by a hash of their text, so equal texts stand together.
Splitters drawn from a size-weighted sample of the keys cut this order into
many ranges of about equal bytes.  A key that is drawn as a splitter more than
once holds more than a range's worth of bytes (one text with very many copies);
its rows are dealt over the ranges between its splitters.  With the ranges'
exact sizes, every record's place in the order is known from sorting ranges
alone, and the shards are equal stretches of that order.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Sampled keys for each range: the sizes of ranges scatter by about an eighth.
DRAWS_PER_RANGE = 64


def _below(splitters: list[int], key: Column, or_equal: bool) -> Column:
    """How many of the 2^k - 1 sorted splitters are below ``key``, by binary search."""
    table, steps = F.lit(splitters), []
    step = (len(splitters) + 1) // 2
    while step:
        steps.append(step)
        step //= 2

    def advance(found: Column, step: Column) -> Column:
        splitter = F.get(table, found + step - 1)
        return F.when(splitter <= key if or_equal else splitter < key, found + step).otherwise(found)

    return F.aggregate(F.lit(steps), F.lit(0), advance)


def _splitters(rows: DataFrame, total: int, ranges: int) -> list[int]:
    """``ranges - 1`` quantiles of the keys, each key weighing as much as its bytes."""
    expected = F.col("size") * (ranges * DRAWS_PER_RANGE / total)
    chance = F.pmod(F.xxhash64("doc_id", "key", F.lit(11)), F.lit(1 << 30)) / (1 << 30)
    drawn = rows.select("key", F.floor(expected + chance).cast("int").alias("times")).where("times > 0")
    drawn = drawn.select("key", F.explode(F.array_repeat("key", F.col("times"))).alias("draw"))
    found = drawn.agg(F.percentile_approx("draw", [i / ranges for i in range(1, ranges)], 20 * ranges)).first()[0]
    return [int(k) for k in found] if found else [0] * (ranges - 1)


def shard_by_bytes(docs: DataFrame, shards: int = 16, ranges: int = 1024) -> DataFrame:
    """One row per document: ``doc_id``, ``size`` (UTF-8 bytes of the text and one
    more), ``text_crc32``, ``shard`` and ``slot``, its place in the shard.

    Sizes of shards differ by about a document.  Equal texts share a shard unless
    together they exceed a twentieth of one.  A missing text counts as empty;
    repeated rows are placed one by one; an empty table gives no rows.  ``ranges``
    is a power of two, many times ``shards``; more ranges make smaller sorts.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        # 52 bits, so that quantiles are exact keys
        F.shiftrightunsigned(F.xxhash64(text), 12).alias("key"),
    ).checkpoint()
    total = rows.agg(F.sum("size")).first()[0] or 1

    splitters = _splitters(rows, total, ranges)
    low, high = _below(splitters, F.col("key"), False), _below(splitters, F.col("key"), True)
    ranged = rows.withColumn("low", low).withColumn("high", high).withColumn(
        "range",
        F.when(F.col("high") - F.col("low") < 2, F.col("high")).otherwise(
            F.col("low") + 1 + F.pmod(F.xxhash64("doc_id", "size"), F.col("high") - F.col("low") - 1)
        ).cast("int"),
    ).drop("low", "high")
    held = {r["range"]: r for r in ranged.groupBy("range").agg(F.sum("size").alias("b"), F.count("*").alias("n")).collect()}
    bytes_before = F.lit([0, *accumulate(held[i]["b"] if i in held else 0 for i in range(ranges))])
    rows_before = F.lit([0, *accumulate(held[i]["n"] if i in held else 0 for i in range(ranges))])

    by_key = Window.partitionBy("range").orderBy("key")
    in_order = Window.partitionBy("range").orderBy("key", "doc_id", "size")
    copies = F.sum("size").over(Window.partitionBy("range", "key"))
    middle = F.when(
        copies * shards * 20 <= total,
        F.sum("size").over(by_key.rangeBetween(Window.unboundedPreceding, Window.currentRow)) - copies / 2,
    ).otherwise(F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size") / 2)
    placed = ranged.select(
        "doc_id", "size", "text_crc32",
        F.floor((F.get(bytes_before, F.col("range")) + middle) * shards / total).cast("int").alias("shard"),
        (F.get(rows_before, F.col("range")) + F.row_number().over(in_order) - 1).alias("place"),
    ).checkpoint()
    first = {r["shard"]: r["place"] for r in placed.groupBy("shard").agg(F.min("place").alias("place")).collect()}
    starts = F.lit([first.get(i, 0) for i in range(shards)])
    return placed.withColumn("slot", F.col("place") - F.get(starts, F.col("shard"))).drop("place")
