"""Stream sources and idempotent per-batch sinks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logweave import files


def table_stream(
    spark: SparkSession, base: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The Parquet table ``table`` of folder ``base`` read as a file stream.

    New files added to the table are picked up by later micro-batches.
    """
    path = f"{base.rstrip('/')}/{table}.parque[t]"
    schema = spark.read.parquet(f"{base.rstrip('/')}/{table}.parquet").schema
    return folder_stream(spark, path, schema, max_files_per_trigger)


def folder_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files under ``path`` (a folder or glob) read as a stream, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> str:
    """Write one micro-batch to its own folder, replacing an earlier attempt."""
    folder = batch_folder(root, batch_id)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    return folder


def run_to_end(
    stream: DataFrame,
    checkpoint: str,
    handle_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    available_now: bool = True,
) -> StreamingQuery:
    """Start ``stream`` with ``handle_batch`` per micro-batch.

    With ``available_now`` it processes everything available, in as many
    micro-batches as the source limits allow, and returns after stopping.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handle_batch)
    )
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def has_data(spark: SparkSession, root: str) -> bool:
    """True when at least one batch folder was written under ``root``."""
    return bool(files.children(spark, root))
