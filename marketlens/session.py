"""Spark session settings and the shared working folder.

Settings are chosen for large inputs: adaptive execution re-plans joins and
shuffle sizes at run time and splits skewed join partitions; Arrow carries the
few Python steps.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Listing pages are tens of kilobytes each; cap Arrow batches by bytes,
    # not only by rows, so a Python worker never holds a huge batch of them.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
}

WORKDIR_SETTING = "marketlens.workdir"


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, **extra: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect.

    Without ``shuffle_partitions`` a local session gets 8 and a cluster keeps its
    own setting: adaptive execution can merge partitions but not add any.
    """
    if shuffle_partitions is None and master.startswith("local"):
        shuffle_partitions = 8
    builder = SparkSession.builder.master(master).appName("marketlens")
    settings = dict(SCALE_SETTINGS)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings["spark.ui.enabled"] = "false"
    settings["spark.ui.showConsoleProgress"] = "false"
    settings.update(extra)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def workspace(spark: SparkSession) -> str:
    """The shared folder for tables, staging and stream checkpoints.

    ``marketlens.workdir`` wins when set; otherwise a folder under the
    cluster's ``spark.checkpoint.dir``.  There is deliberately no fallback to a
    machine-local temporary folder: on a cluster every executor must see it.
    """
    explicit = spark.conf.get(WORKDIR_SETTING, None)
    if explicit:
        return explicit.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir or marketlens.workdir on the session"
        )
    return base.rstrip("/") + "/marketlens"


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the workspace for one run of one job."""
    return f"{workspace(spark)}/{purpose}/{uuid.uuid4().hex[:12]}"
