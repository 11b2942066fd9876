"""Connected components of a graph given as pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from marketlens.session import fresh_folder
from marketlens.sinks import fs


def connected_components(pairs: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id it is connected to) for every id
    in the pairs ``a``, ``b``.

    In each round every id takes the smallest of its neighbours' labels and of its
    label's own label, so the way to the smallest id about halves.  Each round is a
    table in the shared folder, so a lost executor costs one round at most, and the
    planner knows the true sizes; the previous round's table is removed.
    """
    spark = pairs.sparkSession
    folder = fresh_folder(spark, "components")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    edges = stored(pairs.select("a", "b").union(pairs.select("b", "a")).distinct(), "edges")
    labels = stored(edges.groupBy(F.col("a").alias("id")).agg(F.least(F.col("id"), F.min("b")).alias("component")), "0")
    step, changed = 0, True
    while changed:
        step, moved = step + 1, Observation()
        known = labels.select(F.col("id").alias("other"), F.col("component").alias("label"))
        near = edges.join(known, F.col("b") == F.col("other")).groupBy("a").agg(F.min("label").alias("near"))
        further = known.select(F.col("other").alias("via"), F.col("label").alias("end"))
        lower = labels.join(near, F.col("id") == F.col("a")).join(further, F.col("component") == F.col("via"))
        lower = lower.withColumn("least", F.least("component", "near", "end"))
        lower = lower.observe(moved, F.max(F.col("least") < F.col("component")).alias("any"))
        labels = stored(lower.select("id", F.col("least").alias("component")), str(step))
        changed = moved.get["any"]
        fs.delete(spark, f"{folder}/{step - 1}")
    return labels
