"""Running per-phone traffic totals: as a stream, and as daily merged batches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave import files
from logweave.config import materialize

from logweave.operators.traffic import flow_records, flow_sum, with_total_flow
from logweave.streaming.common import batch_folder, run_to_end, write_batch


def run_flow_sum_stream(stream: DataFrame, checkpoint: str, out: str, available_now: bool = True):
    """Maintain per-phone totals of a traffic stream.

    The totals are Spark streaming aggregation state (checkpointed).  Each
    micro-batch emits only the phones it changed, written to
    ``out/updates/batch=N``.  No watermark is set, so late records are never
    dropped.
    """
    totals = flow_sum(flow_records(stream))
    updates = f"{out.rstrip('/')}/updates"

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, updates, batch_id)

    return run_to_end(totals, checkpoint, handle, output_mode="update", available_now=available_now)


def _latest_base(spark: SparkSession, out: str) -> int | None:
    done = [int(n[len("upto="):]) for n in files.finished(spark, f"{out.rstrip('/')}/base", "upto=")]
    return max(done) if done else None


def read_stream_totals(spark: SparkSession, out: str) -> DataFrame:
    """The latest totals per phone: the newest compacted base plus later updates.

    Update folders up to the base are pruned by their ``batch`` value, so the
    read does not grow with the stream's history once it is compacted.
    """
    root = out.rstrip("/")
    base_id = _latest_base(spark, root)
    rows = ["phone", "up_flow", "down_flow", "total_flow", "batch"]
    parts = []
    if files.children(spark, f"{root}/updates"):
        updates = spark.read.parquet(f"{root}/updates")
        if base_id is not None:
            updates = updates.where(F.col("batch") > base_id)
        parts.append(updates.select(*rows))
    if base_id is not None:
        base = spark.read.parquet(f"{root}/base/upto={base_id}")
        parts.append(base.withColumn("batch", F.lit(base_id)).select(*rows))
    if not parts:
        return spark.createDataFrame([], "phone string, up_flow bigint, down_flow bigint, total_flow bigint")
    updates = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    latest = updates.groupBy("phone").agg(
        F.max_by(F.struct("up_flow", "down_flow", "total_flow"), "batch").alias("t")
    )
    return latest.select("phone", "t.up_flow", "t.down_flow", "t.total_flow")


def compact_stream_totals(spark: SparkSession, out: str) -> int | None:
    """Store the current totals as ``out/base/upto=B`` (B: the newest emitted batch).

    Nothing is deleted; later reads skip the update folders the base covers.
    Returns B, or None when nothing was emitted yet.
    """
    root = out.rstrip("/")
    ids = [int(n[len("batch="):]) for n in files.children(spark, f"{root}/updates") if n.startswith("batch=")]
    if not ids:
        return None
    newest = max(ids)
    if _latest_base(spark, root) == newest:
        return newest
    current = read_stream_totals(spark, root)
    current.write.mode("overwrite").parquet(f"{root}/base/upto={newest}")
    return newest


# ------------------------------------------------------------------ daily merge

# Totals with what they were before the newest day, so that day can be read again.
MERGED = ["phone", "up_flow", "down_flow", "total_flow", "last_batch"]


def _versions(spark: SparkSession, root: str) -> list[tuple[dt.date, int]]:
    """Newest day and run number of every merged version, finished or not, under ``root``."""
    names = [n[len("batch="):].partition(".") for n in files.children(spark, root) if n.startswith("batch=")]
    return sorted((dt.date.fromisoformat(day), int(run or 0)) for day, _, run in names)


def _version_folder(root: str, version: tuple[dt.date, int]) -> str:
    day, run = version
    return batch_folder(root, f"{day.isoformat()}.{run}" if run else day.isoformat())


def _latest_version(spark: SparkSession, root: str) -> tuple[dt.date, int] | None:
    done = [v for v in _versions(spark, root) if files.exists(spark, f"{_version_folder(root, v)}/_SUCCESS")]
    return done[-1] if done else None


def merge_daily_totals(traffic_log: DataFrame, root: str, stop_after: int | None = None) -> dt.date | None:
    """Merge the ingest days of ``traffic_log`` into the totals table under ``root``.

    A version of the table holds each phone's totals as of its newest day and,
    beside them, those before that day.  If the log still holds the newest day, the next
    run starts from the latter and reads that day again, with all later ones, so rows
    that arrive late on it count once and a repeated run changes nothing.  If the log
    starts after it, the day is closed as it was merged.  Earlier days are closed too.
    A run adds at most ``stop_after`` new days.  Returns the newest day.

    The work grows with the new rows plus the number of phones.  Every run writes a
    folder of its own, ``root/batch=<day>`` or ``root/batch=<day>.<run>``.
    """
    spark = traffic_log.sparkSession
    latest = _latest_version(spark, root)
    records = flow_records(traffic_log).withColumn("day", F.to_date("ingest_ts"))
    if latest:
        records = records.where(F.col("ingest_ts") >= F.lit(f"{latest[0].isoformat()} 00:00:00").cast("timestamp_ntz"))
    daily = materialize(records.groupBy("day", "phone").agg(
        F.sum("up_flow").alias("up_flow"), F.sum("down_flow").alias("down_flow")
    ))
    # One row per pending calendar day: bounded by the number of days, not by the data.
    days = sorted(r["day"] for r in daily.select("day").distinct().collect() if r["day"])
    new_days = [d for d in days if not latest or d > latest[0]][:stop_after]
    if not new_days and not (latest and latest[0] in days):
        return latest[0] if latest else None
    newest = new_days[-1] if new_days else latest[0]
    is_newest = F.col("day") == F.lit(newest.isoformat()).cast("date")
    parts = daily.where(F.col("day") <= F.lit(newest.isoformat()).cast("date")).select(
        "phone", "up_flow", "down_flow", F.col("day").alias("last_batch"), (~is_newest).alias("closed"))
    if latest:
        before = spark.read.parquet(_version_folder(root, latest))
        if latest[0] in days:
            before = before.where("closed_batch is not null").select(
                "phone", F.col("closed_up").alias("up_flow"), F.col("closed_down").alias("down_flow"), F.col("closed_batch").alias("last_batch"))
        parts = parts.unionByName(before.select("phone", "up_flow", "down_flow", "last_batch", F.lit(True).alias("closed")))
    merged = parts.groupBy("phone").agg(
        F.sum("up_flow").alias("up_flow"), F.sum("down_flow").alias("down_flow"), F.max("last_batch").alias("last_batch"),
        F.sum(F.when(F.col("closed"), F.col("up_flow"))).alias("closed_up"),
        F.sum(F.when(F.col("closed"), F.col("down_flow"))).alias("closed_down"),
        F.max(F.when(F.col("closed"), F.col("last_batch"))).alias("closed_batch"))
    run = 1 + max((r for day, r in _versions(spark, root) if day == newest), default=-1)
    table = with_total_flow(merged).select(*MERGED, "closed_up", "closed_down", "closed_batch")
    table.write.parquet(_version_folder(root, (newest, run)))
    return newest


def read_merged_totals(spark: SparkSession, root: str) -> DataFrame:
    """The totals table as of the latest finished run; without rows if no day was merged yet."""
    latest = _latest_version(spark, root)
    if not latest:
        return spark.createDataFrame([], "phone string, up_flow bigint, down_flow bigint, total_flow bigint, last_batch date")
    return spark.read.parquet(_version_folder(root, latest)).select(*MERGED)
