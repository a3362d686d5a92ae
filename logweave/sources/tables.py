"""Loading the stored log tables of a warehouse folder.

A warehouse folder holds one Parquet dataset per table, named
``<table>.parquet``: ``traffic_log``, ``login_events``, ``page_visits``,
``log_lines`` and ``prefix_buckets``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.sources.lines import lines_under


def load(spark: SparkSession, base: str, table: str) -> DataFrame:
    """The table ``table`` of the warehouse folder ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{table}.parquet")


def traffic_log(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "traffic_log")


def login_events(spark: SparkSession, base: str) -> DataFrame:
    """Login events with their file order columns ``(source_file, line_no)``."""
    return load(spark, base, "login_events")


def page_visits(spark: SparkSession, base: str) -> DataFrame:
    """Page visits that can be attributed: time and URL present."""
    visits = load(spark, base, "page_visits")
    return visits.where(F.col("access_time").isNotNull() & F.col("url").isNotNull())


def prefix_buckets(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "prefix_buckets")


def log_lines(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Stored raw lines ``(path, line_no, line)``, optionally under one folder."""
    lines = load(spark, base, "log_lines").select("path", "line_no", "line")
    return lines_under(lines, folder) if folder else lines
