"""Small file-system helpers over the Hadoop FileSystem of the session, so the
same code works on local disk, HDFS and object stores."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of ``path``; empty when it is missing."""
    fs, p = _jvm_path(spark, path)
    if not fs.exists(p):
        return []
    return [status.getPath().getName() for status in fs.listStatus(p)]


def make_folder(spark: SparkSession, path: str) -> None:
    fs, p = _jvm_path(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, source: str, target: str) -> bool:
    """Move a file in one step; False when ``target`` exists already."""
    fs, p = _jvm_path(spark, source)
    to = _jvm_path(spark, target)[1]
    return not fs.exists(to) and bool(fs.rename(p, to))


def delete(spark: SparkSession, path: str) -> bool:
    """Delete a folder this library wrote in the same run."""
    fs, p = _jvm_path(spark, path)
    return bool(fs.delete(p, True))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _jvm_path(spark, path)
    stream = fs.create(p, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _jvm_path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return str(data)
