"""Folder checks on the cluster's file system (HDFS, object stores, local).

Spark has no DataFrame call for "does this folder exist"; these helpers use
the file system client of the running session, so they see the same storage
as the jobs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    hadoop_path, fs = _fs(spark, path)
    return bool(fs.exists(hadoop_path))


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is missing)."""
    hadoop_path, fs = _fs(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def finished(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names under ``path`` that start with ``prefix`` and were written to the end."""
    names = [name for name in children(spark, path) if name.startswith(prefix)]
    return [name for name in names if exists(spark, f"{path}/{name}/_SUCCESS")]


def path_of(spark: SparkSession, path: str) -> str:
    """``path`` in full, without the file system's name and host."""
    hadoop_path, fs = _fs(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def move_out(spark: SparkSession, source: str, target: str) -> None:
    """Give the only file of a folder a new name on the same file system, and remove the folder, now empty."""
    from_path, fs = _fs(spark, source)
    to_path, _ = _fs(spark, target)
    fs.mkdirs(to_path.getParent())
    if not fs.rename(from_path, to_path):
        raise OSError(f"cannot move {source} to {target}")
    fs.delete(from_path.getParent(), False)
