"""Traffic totals and active phones per hour, kept by a stream.

The collector re-sends records, sometimes days later.  The stream remembers every
``record_id`` in its checkpointed state, so a copy is dropped at any delay.  That state
grows with the number of records; with the RocksDB state store it lies on disk.

A late record belongs to the hour of its own time.  Each micro-batch stores what it adds,
per hour and phone, and then gives out anew the totals of the hours that it touched.
Reads take the latest total of each hour::

    out/parts/batch=N/day=D   sums per hour and phone of batch N
    out/merged/upto=N/day=D   the same of all batches up to N, written by ``compact_hours``
    out/updates/batch=N       totals of the hours that batch N touched
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave import files
from logweave.functions.times import start_of_hour
from logweave.streaming.common import run_to_end, write_batch

SUMS = ["records", "up_flow", "down_flow"]
PART_SCHEMA = "hour timestamp_ntz, phone string, records bigint, up_flow bigint, down_flow bigint, day date"
TOTAL_SCHEMA = "hour timestamp_ntz, records bigint, phones bigint, up_flow bigint, down_flow bigint, total_flow bigint"
# A batch that touches more hours than this reads the parts of all days.
MAX_LISTED_HOURS = 1000


def _sums(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in SUMS])


def hourly_parts(records: DataFrame) -> DataFrame:
    """Records summed per hour of their own time and phone."""
    hour = start_of_hour(F.col("ts")).alias("hour")
    return _sums(records.select(hour, "phone", F.lit(1).alias("records"), "up_flow", "down_flow"), "hour", "phone")


def hourly_totals(parts: DataFrame) -> DataFrame:
    """One row per hour from sums per hour and phone; records without a phone count in all columns but ``phones``."""
    per_phone = _sums(parts, "hour", "phone")
    totals = per_phone.groupBy("hour").agg(*[F.sum(c).alias(c) for c in SUMS], F.count("phone").alias("phones"))
    return totals.select("hour", "records", "phones", "up_flow", "down_flow", (F.col("up_flow") + F.col("down_flow")).alias("total_flow"))


def _merged_upto(spark: SparkSession, root: str) -> int | None:
    return max((int(n[len("upto="):]) for n in files.finished(spark, f"{root}/merged", "upto=")), default=None)


def _stored_parts(spark: SparkSession, root: str, last: int) -> DataFrame:
    """The parts of all batches up to ``last``: the newest merged ones and those stored since."""
    merged = _merged_upto(spark, root)
    # A batch can be repeated after a merge that already holds it; it is then read from there.
    rows = spark.read.schema(f"{PART_SCHEMA}, batch bigint").parquet(f"{root}/parts").where(F.col("batch") <= last)
    if merged is None:
        return rows.drop("batch")
    older = spark.read.schema(PART_SCHEMA).parquet(f"{root}/merged/upto={merged}")
    return rows.where(F.col("batch") > merged).drop("batch").unionByName(older)


def run_hourly_traffic_stream(stream: DataFrame, checkpoint: str, out: str, available_now: bool = True):
    """Keep hourly totals of a traffic stream under ``out``; restarting from ``checkpoint`` goes on without loss or repeats."""
    root = out.rstrip("/")
    usable = stream.where(F.col("up_flow").isNotNull() & F.col("down_flow").isNotNull())
    distinct = usable.select("record_id", "ts", "phone", "up_flow", "down_flow").dropDuplicates(["record_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = write_batch(hourly_parts(batch).withColumn("day", F.to_date("hour")), f"{root}/parts", batch_id, ["day"])
        touched = spark.read.schema(PART_SCHEMA).parquet(folder).select("hour", "day").distinct()
        hours = touched.limit(MAX_LISTED_HOURS + 1).collect()
        if not hours:
            return
        parts = _stored_parts(spark, root, batch_id)
        if len(hours) <= MAX_LISTED_HOURS:
            parts = parts.where(F.col("day").isin(sorted({r["day"] for r in hours})))
        write_batch(hourly_totals(parts.join(touched.select("hour"), "hour", "left_semi")), f"{root}/updates", batch_id)

    return run_to_end(distinct, checkpoint, handle, available_now=available_now)


def read_hourly_traffic(spark: SparkSession, out: str) -> DataFrame:
    """The latest totals of every hour: ``(hour, records, phones, up_flow, down_flow, total_flow)``."""
    folder = f"{out.rstrip('/')}/updates"
    if not files.children(spark, folder):
        return spark.createDataFrame([], TOTAL_SCHEMA)
    updates = spark.read.schema(f"{TOTAL_SCHEMA}, batch bigint").parquet(folder)
    values = [c for c in updates.columns if c not in ("hour", "batch")]
    return updates.groupBy("hour").agg(F.max_by(F.struct(*values), "batch").alias("t")).select("hour", *[f"t.{c}" for c in values])


def compact_hours(spark: SparkSession, out: str) -> int | None:
    """Merge the parts of all batches so far, so that later ones read each hour and phone once.

    Run it while the stream is stopped.  Nothing is deleted.  Returns the newest batch merged.
    """
    root = out.rstrip("/")
    batches = [int(n[len("batch="):]) for n in files.finished(spark, f"{root}/updates", "batch=")]
    newest = max(batches, default=None)
    if newest is not None and newest != _merged_upto(spark, root):
        merged = _sums(_stored_parts(spark, root, newest), "hour", "phone").withColumn("day", F.to_date("hour"))
        merged.write.mode("overwrite").partitionBy("day").parquet(f"{root}/merged/upto={newest}")
    return newest
