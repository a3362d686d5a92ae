"""A typed table of traffic records, partitioned by day, that grows with its log files.

Every run adds one folder to each of three tables::

    root/rows/run=N/day=D       well-formed lines as typed records
    root/rejected/run=N         the other lines, with the reason
    root/files/run=N            the last line taken from every file

The last one is written at the end and makes the run count; what an interrupted run
left behind is replaced by the next.  A line is taken only if it lies behind the last one
taken from its file, so a repeated run adds nothing, and a file that has grown adds its new lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logweave import files
from logweave.config import bounded_broadcast
from logweave.sources.parsers import traffic_log_fields

COLUMNS = ["path", "line_no", "day", "ts", "phone", "mac", "client_ip", "host", "category", "up_packets", "down_packets", "up_flow",
           "down_flow", "status"]
SCHEMA = ("path string, line_no bigint, ts timestamp_ntz, phone string, mac string, client_ip string, host string, category string, "
          "up_packets bigint, down_packets bigint, up_flow bigint, down_flow bigint, status bigint, day date")
# Most log files whose last lines are sent to every task.
MAX_FILES = 200_000


def _read(spark: SparkSession, root: str, table: str, schema: str) -> DataFrame:
    """One of the tables, from the runs that were completed."""
    runs = files.finished(spark, f"{root}/files", "run=")
    if not runs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{root}/{table}").parquet(*[f"{root}/{table}/{run}" for run in runs])


def new_lines(lines: DataFrame, root: str) -> DataFrame:
    """The ``lines`` that no completed run has taken."""
    taken = _read(lines.sparkSession, root, "files", "path string, last_line bigint").groupBy("path").agg(F.max("last_line").alias("last_line"))
    known = lines.join(bounded_broadcast(taken, MAX_FILES), "path", "left")
    return known.where(F.col("last_line").isNull() | (F.col("line_no") > F.col("last_line"))).select("path", "line_no", "line")


def add_lines(lines: DataFrame, root: str) -> dict[str, int]:
    """Add the new ones of ``lines`` ``(path, line_no, line)`` to the tables; returns the numbers of ``normal`` and ``malformed`` lines."""
    spark, root = lines.sparkSession, root.rstrip("/")
    run = f"run={len(files.finished(spark, f'{root}/files', 'run='))}"
    added = new_lines(lines, root)
    if added.isEmpty():
        return {"normal": 0, "malformed": 0}
    seen = Observation("lines")
    bad = F.col("reason").isNotNull()
    parsed = traffic_log_fields(added)
    parsed.observe(seen, F.count_if(~bad).alias("normal"), F.count_if(bad).alias("malformed")).where(bad).select(
        "path", "line_no", "line", "reason").write.mode("overwrite").parquet(f"{root}/rejected/{run}")
    # Sorted ranges keep the number of files small, and spread a day with very many records over several.
    rows = parsed.where(~bad).select(*COLUMNS).repartitionByRange("day", "path", "line_no")
    rows.write.mode("overwrite").partitionBy("day").parquet(f"{root}/rows/{run}")
    added.groupBy("path").agg(F.max("line_no").alias("last_line")).write.mode("overwrite").parquet(f"{root}/files/{run}")
    return {name: int(n) for name, n in seen.get.items()}


def read_table(spark: SparkSession, root: str) -> DataFrame:
    """The records of all completed runs."""
    return _read(spark, root.rstrip("/"), "rows", SCHEMA).select(*COLUMNS)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """``(path, line_no, line, reason)`` of the lines that could not be parsed."""
    return _read(spark, root.rstrip("/"), "rejected", "path string, line_no bigint, line string, reason string")
