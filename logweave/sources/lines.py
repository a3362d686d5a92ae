"""Log lines as a ``(path, line_no, line)`` table.

Every parser in :mod:`logweave.sources.parsers` takes such a table, whether it
comes from text files (``read_text_lines``) or from a stored table of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def scan_text(spark: SparkSession, root: str, recursive: bool = True) -> DataFrame:
    """Raw text rows with the file, split start and scan id of each line.

    Columns: ``__file``, ``__block``, ``__id``, ``line`` and, for a
    non-recursive read of a ``key=value`` folder tree, the partition columns.
    A file scan's splits and the order of rows inside a split are fixed by
    the file listing, so a recomputed or retried scan yields the same ids;
    the raw text is never copied.
    """
    raw = spark.read.option("recursiveFileLookup", str(recursive).lower()).text(root)
    extra = [c for c in raw.columns if c != "value"]
    return raw.select(
        F.col("_metadata.file_path").alias("__file"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__id"),
        F.col("value").alias("line"),
        *extra,
    )


# Largest number of file splits whose offsets are sent to every task.  A split's
# row (path, start, first id, offset) takes about 150 bytes, so 1M splits is about
# 150 MB; 100 TB read in 256 MB splits is about 400k splits.
MAX_BROADCAST_SPLITS = 1_000_000


def split_bound(raw: DataFrame) -> int:
    """Upper bound on the file splits of a scan, known without reading it.

    Every split is a whole file or a piece of one inside one scan partition,
    so there are at most (files + partitions) of them.
    """
    return len(raw.inputFiles()) + raw.rdd.getNumPartitions()


def number_lines(raw: DataFrame, group: str, pieces: list[str], splits: int | None = None) -> DataFrame:
    """Add ``line_no``: 1-based position of each row inside ``group``.

    Rows of one piece (a file split) are contiguous and in order in the scan,
    so a row's position is its scan id minus the piece's first id, shifted by
    the row count of the group's earlier pieces (one small row per piece).
    ``splits`` bounds the number of pieces; when it is known and small the
    offsets are broadcast, so the lines themselves are never shuffled.
    """
    keys = [group, *pieces]
    sizes = raw.groupBy(*keys).agg(F.min("__id").alias("__first"), F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy(group).orderBy(*pieces).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(*keys, "__first", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__base"))
    if splits is not None and splits <= MAX_BROADCAST_SPLITS:
        sizes = F.broadcast(sizes)
    return raw.join(sizes, keys).withColumn(
        "line_no", F.col("__base") + F.col("__id") - F.col("__first") + 1
    ).drop("__first", "__base")


def read_text_lines(spark: SparkSession, root: str, recursive: bool = True, numbered: bool = True) -> DataFrame:
    """Every line of every file under ``root`` with its file path and position.

    Compressed files are decoded by suffix (``.gz``, ``.bz2``, ``.deflate``).
    With ``numbered`` (the default) ``line_no`` is the exact 1-based line
    number: a large file is read in several splits, each split's rows are
    numbered inside the split and shifted by the line count of the earlier
    splits of the same file, which takes a second, column-pruned scan.

    With ``numbered=False`` the text is read once and ``line_no`` is an order
    key ``struct(block, index)`` (split start, then position in the scan)
    that follows file order within each file.  That is all sequence pairing
    needs, at half the reading.
    """
    raw = scan_text(spark, root, recursive)
    if not numbered:
        index = F.col("__id") - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
        return raw.select(
            F.col("__file").alias("path"),
            F.struct(F.col("__block").alias("block"), index.alias("index")).alias("line_no"),
            "line",
        )
    numbered_rows = number_lines(raw, "__file", ["__block"], split_bound(raw))
    return numbered_rows.select(F.col("__file").alias("path"), "line_no", "line")


def lines_under(lines: DataFrame, folder: str) -> DataFrame:
    """Lines whose path starts with ``folder`` (pushed down to the scan)."""
    return lines.where(F.col("path").startswith(folder))


def base_name(path_col: str = "path"):
    """Text after the last '/' of a path."""
    return F.regexp_extract(F.col(path_col), "([^/]*)$", 1)
