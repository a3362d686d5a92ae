"""Exact, distributed row numbering and neighbour lookups.

``row_number()`` over a window without ``partitionBy`` pulls every row into
one task.  ``with_position`` instead sorts with a range shuffle, counts rows
per sorted partition, and adds each partition's offset (one small row per
partition) to the row's index inside its partition.

``ranked``, ``running`` and ``neighbours`` number, total or link rows inside a group while
splitting every group into chunks, so one hot key (a shared gateway, a test
phone) never lands whole in a single task.  Chunk boundaries are stitched
together through a table with one row per chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.config import materialize

_PARTITION = "__partition"
_ROW_ID = "__row_id"


def with_position(df: DataFrame, order: Sequence[Column | str], name: str = "position") -> DataFrame:
    """``df`` sorted by ``order`` with a bigint ``name`` numbering rows 1..n.

    The sort order must be total (unique keys) for the numbering to be
    deterministic.  The sorted rows are written once to the checkpoint folder
    so the partition ids and offsets describe exactly the rows that are
    returned, even if a task is retried.  The result keeps the range
    partitions of the sort, so reading its partitions in order (``collect``,
    a file write) yields rows in position order without another shuffle.
    """
    tagged = materialize(
        df.orderBy(*order)
        .withColumn(_PARTITION, F.spark_partition_id())
        .withColumn(_ROW_ID, F.monotonically_increasing_id())
    )
    sizes = tagged.groupBy(_PARTITION).agg(F.count(F.lit(1)).alias("__rows"))
    before = Window.orderBy(_PARTITION).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        _PARTITION, F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__offset")
    )
    # One row per partition: the broadcast side is bounded by the partition count.
    index_in_partition = F.col(_ROW_ID) - F.shiftleft(F.col(_PARTITION).cast("bigint"), 33)
    columns = [F.col(c) for c in df.columns]
    return (
        tagged.join(F.broadcast(offsets), _PARTITION)
        .select((F.col("__offset") + index_in_partition + 1).alias(name), *columns)
        .sortWithinPartitions(name)
    )


def ranked(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    chunk: Column,
    name: str = "rank",
) -> DataFrame:
    """Add ``name``: 1-based row number of each row within ``group`` by ``order``.

    ``chunk`` must be non-decreasing in ``order`` within a group (for example
    the hour of a timestamp).  Rows with equal ``order`` values are numbered
    in an arbitrary but consistent order.  Chunk sizes come from a count
    combined in every task, so only about one row per chunk and task moves.
    """
    keyed = df.withColumn("__chunk", chunk)
    parts = [*group, "__chunk"]
    counts = keyed.groupBy(*parts).agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy(*group).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*parts, F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__base"))
    inner = Window.partitionBy(*parts).orderBy(order)
    return (
        keyed.withColumn("__inner", F.row_number().over(inner))
        .join(offsets, parts)
        .withColumn(name, F.col("__base") + F.col("__inner"))
        .drop("__chunk", "__inner", "__base")
    )


def running(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    chunk: Column,
    value: str,
    kind: str,
    name: str,
) -> DataFrame:
    """Add ``name``: the ``'sum'`` or ``'max'`` of ``value`` over the earlier rows of each group, null for the first.

    ``chunk`` must be non-decreasing in ``order`` within a group.  Each chunk is
    totalled by itself, and the total of the chunks before it is added.  ``df``
    is read twice, so a costly one should be stored first.
    """
    total = {"sum": F.sum, "max": F.max}[kind]
    keyed = df.withColumn("__chunk", chunk)
    parts = [*group, "__chunk"]
    earlier = Window.partitionBy(*group).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    bases = keyed.groupBy(*parts).agg(total(value).alias("__total")).select(*parts, total("__total").over(earlier).alias("__base"))
    inner = Window.partitionBy(*parts).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    both = F.greatest("__base", "__inner") if kind == "max" else F.coalesce(F.col("__base") + F.col("__inner"), "__base", "__inner")
    out = keyed.withColumn("__inner", total(value).over(inner)).join(bases, parts)
    return out.withColumn(name, both).drop("__chunk", "__inner", "__base")


def neighbours(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    chunk: Column,
    payload: Column,
    prev_name: str = "prev",
    next_name: str | None = None,
) -> DataFrame:
    """Add the ``payload`` of the previous (and optionally next) row of each group.

    Rows are ordered by ``order`` (which must be unique within a group) and
    split by ``chunk``, a value non-decreasing in that order.  Inside a chunk
    a window supplies the neighbour; the first and last rows of a chunk take
    it from the adjacent non-empty chunk of the same group.  The chunk ends
    are found by a second, column-pruned read whose aggregate is combined in
    every task, so it shuffles about one row per chunk and task.
    """
    keyed = df.withColumn("__chunk", chunk).withColumn("__payload", payload)
    parts = [*group, "__chunk"]
    key = F.struct(*[F.col(c) for c in order])
    ends = keyed.groupBy(*parts).agg(
        F.max_by("__payload", key).alias("__last"),
        F.min_by("__payload", key).alias("__first"),
    )
    across = Window.partitionBy(*group).orderBy("__chunk")
    links = [*parts, F.lag("__last").over(across).alias("__before")]
    if next_name:
        links.append(F.lead("__first").over(across).alias("__after"))
    ends = ends.select(*links)
    inner = Window.partitionBy(*parts).orderBy(*order)
    out = keyed.withColumn("__lag", F.lag("__payload").over(inner))
    if next_name:
        out = out.withColumn("__lead", F.lead("__payload").over(inner))
    out = out.join(ends, parts)
    # Within a chunk only the first row lacks a predecessor and only the last a successor.
    out = out.withColumn(prev_name, F.coalesce("__lag", "__before"))
    drop = ["__chunk", "__payload", "__lag", "__before"]
    if next_name:
        out = out.withColumn(next_name, F.coalesce("__lead", "__after"))
        drop += ["__lead", "__after"]
    return out.drop(*drop)
