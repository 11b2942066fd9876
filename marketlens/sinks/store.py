"""Keyed tables on plain Parquet with atomic replacement.

A table is a folder of numbered versions, ``<root>/<name>/v=000001`` and so
on.  A write always goes to a new version folder, and a version counts only
once Spark's job commit has written its ``_SUCCESS`` marker.  So a failed or
interrupted write leaves the previous version current, and a job may read a
table and replace it in the same plan (overwriting the path it reads would
delete its own input).  One writer per table is assumed; old versions stay
until their owner removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.sinks import fs

_PREFIX = "v="


class TableStore:
    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[int]:
        """Committed versions of a table, oldest first."""
        found = []
        for entry in fs.list_names(self.spark, self._table_dir(name)):
            if entry.startswith(_PREFIX) and entry[len(_PREFIX):].isdigit():
                path = f"{self._table_dir(name)}/{entry}"
                if fs.exists(self.spark, f"{path}/_SUCCESS"):
                    found.append(int(entry[len(_PREFIX):]))
        return sorted(found)

    def _version_dir(self, name: str, version: int) -> str:
        return f"{self._table_dir(name)}/{_PREFIX}{version:06d}"

    def current_path(self, name: str) -> str | None:
        versions = self.versions(name)
        return self._version_dir(name, versions[-1]) if versions else None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str) -> DataFrame | None:
        path = self.current_path(name)
        return self.spark.read.parquet(path) if path else None

    def _next_version(self, name: str) -> int:
        taken = [
            int(e[len(_PREFIX):])
            for e in fs.list_names(self.spark, self._table_dir(name))
            if e.startswith(_PREFIX) and e[len(_PREFIX):].isdigit()
        ]
        return (max(taken) + 1) if taken else 1

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the new current version and return its folder."""
        path = self._version_dir(name, self._next_version(name))
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path
