"""Report building blocks: top-k with ranks, equal-width histograms,
per-column profiles and calendar-bucketed running totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(counts: DataFrame, k: int, order: list[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (which must break ties), numbered from 1.

    ``orderBy().limit()`` runs as a distributed top-k: each partition keeps
    its best ``k`` rows and only those meet in the final merge.  The ranks are
    then numbered over at most ``k`` rows.
    """
    best = counts.orderBy(*order).limit(k)
    return best.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def histogram_edges(lo: float, hi: float, bins: int = 10) -> list[float]:
    """Edges ``e_k = lo + k * (hi - lo) / bins``, after widening a constant
    range by 0.1% of its magnitude each way (0.001 when it is 0)."""
    if lo == hi:
        pad = 0.001 if lo == 0 else abs(lo) * 0.001
        lo, hi = lo - pad, hi + pad
    return [lo + k * (hi - lo) / bins for k in range(bins + 1)]


def equal_width_histogram(values: DataFrame, value: str, bins: int = 10) -> DataFrame:
    """Ten (``bins``) equal-width bins between the least and greatest value.

    Bin ``k`` holds ``e_(k-1) < x <= e_k`` and bin 1 also holds the least
    value, so a value's bin is one more than the number of inner edges below
    it.  Empty bins are reported; no values give no rows.  The values are computed
    once and kept in a checkpoint: their bounds come from one aggregate, the counts from
    another.
    """
    spark = values.sparkSession
    present = values.select(F.col(value).cast("double").alias("x")).where(F.col("x").isNotNull()).checkpoint()
    lo, hi = present.agg(F.min("x"), F.max("x")).first()
    if lo is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, count bigint")
    edges = histogram_edges(lo, hi, bins)
    below = sum((F.col("x") > F.lit(e)).cast("int") for e in edges[1:-1])
    counts = present.select((F.lit(1) + below).cast("int").alias("bin")).groupBy("bin").count()
    # Bin numbers and edges come from the bounds, so empty bins appear.
    frame = spark.createDataFrame(
        [(k, edges[k - 1], edges[k]) for k in range(1, bins + 1)], "bin int, lower double, upper double"
    )
    return frame.join(counts, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")
    )


SQL_TYPE_NAMES = {
    "bigint": "bigint",
    "int": "integer",
    "date": "date",
    "string": "string",
    "double": "double",
    "timestamp": "timestamp",
    "timestamp_ntz": "timestamp",
}


def profile_columns(df: DataFrame) -> DataFrame:
    """Each column's name, position, SQL type name and non-NULL count.

    One aggregate computes all counts in a single pass; NaN counts as present.
    """
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"n{i}") for i, c in enumerate(df.columns)])
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(SQL_TYPE_NAMES.get(f.dataType.simpleString(), f.dataType.simpleString())).alias("data_type"),
            F.col(f"n{i}").cast("bigint").alias("non_null"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return counts.select(F.inline(F.array(*entries)))


def running_total(events: DataFrame, time_col: str, value_col: str, out: str = "running") -> DataFrame:
    """Running sum of ``value_col`` over ``time_col`` (ties included), per time.

    A global running sum would put every row in one task.  Instead the times
    are bucketed by calendar month: a window per month sums within it, and a
    window over the months (a few hundred rows a few decades) carries the
    totals of earlier months.  Every task is bounded by the calendar.
    """
    per_time = events.groupBy(time_col).agg(F.sum(value_col).alias("_v"))
    per_time = per_time.withColumn("_month", F.date_trunc("month", F.col(time_col)))
    within = Window.partitionBy("_month").orderBy(time_col).rowsBetween(Window.unboundedPreceding, 0)
    per_time = per_time.withColumn("_in_month", F.sum("_v").over(within))
    months = per_time.groupBy("_month").agg(F.sum("_v").alias("_month_total"))
    before = Window.orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    months = months.withColumn("_carry", F.coalesce(F.sum("_month_total").over(before), F.lit(0)))
    return per_time.join(months.select("_month", "_carry"), "_month").select(
        time_col, (F.col("_carry") + F.col("_in_month")).alias(out)
    )
