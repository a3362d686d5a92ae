"""Mixing sources to target weights, in words.

Every document gets a random key from a hash of its id.  Rows are range-sorted by
source and key, a running word count is taken inside each partition and shifted by
the partitions before it, and each source is cut where its budget is used up.  A
budget above the source's size repeats the whole source first.

A null source is a source of its own.  Null or empty texts have size 0 and are
never taken.  Rows alike in source, id and size share what the cut leaves to them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.storage import stored

WEIGHTS = (5.0, 2.0, 1.0)


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``(source, source_size, target)``: ``share`` of all words dealt by weight, at most ``most`` times a source's size.

    Sources take the weights in turn, by code point, null last.  The excess of full
    sources goes to the others by weight: sorted by size per weight, the full ones
    come first, so one pass of running sums finds them.  One row per source.
    """
    in_turn = Window.orderBy(F.col("source").asc_nulls_last())
    number = (F.row_number().over(in_turn) - 1) % len(weights)
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    dealt = by_source.select("*", F.element_at(F.array(*map(F.lit, weights)), (number + 1).cast("int")).alias("weight"))
    dealt = dealt.withColumn("cap", most * F.col("source_size"))
    order = Window.orderBy(F.col("cap") / F.col("weight"), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    # Full sources come first in this order, so the first source below its cap has the common level.
    leveled = dealt.withColumn("own", left / open_weight)
    below = F.when(F.col("own") * F.col("weight") < F.col("cap"), F.col("own"))
    target = F.least("cap", F.coalesce(F.first(below, ignorenulls=True).over(everything) * F.col("weight"), "cap"))
    return leveled.select("source", "source_size", target.alias("target"))


def _running(rows: DataFrame) -> DataFrame:
    """Range-sorted rows with their partition and the words before them in that partition and source."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, total = TaskContext.get().partitionId(), None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            source = batch.column("source").dictionary_encode()
            codes = source.indices.fill_null(-1).to_numpy()
            size = batch.column("size").to_numpy()
            heads = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
            before = np.cumsum(size) - size
            lengths = np.diff(np.append(heads, len(size)))
            start = before[heads]
            if last is not None and last == (batch.column("source")[0].as_py(),):
                start[0] -= total
            before = before - np.repeat(start, lengths)
            last, total = (batch.column("source")[-1].as_py(),), int(before[-1] + size[-1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.repeat(pa.scalar(part, pa.int32()), len(size)), pa.array(before)],
                                             [*batch.schema.names, "part", "before"])

    order = ["source", "key", "doc_id", "size"]
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(task, f"{kinds}, part int, before bigint")


def random_key(doc_id: Column, seed: int = 0) -> Column:
    return F.xxhash64(doc_id, F.lit(seed))


def plan_mix(sizes: DataFrame, seed: int = 0, share: float = 1.5, most: float = 2.0,
             weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """One row per source: its target, whole ``epochs`` and the row at which the last, partial epoch ends.

    ``sizes`` has ``doc_id``, ``source`` and ``size``.  Rows before
    ``(cut_key, cut_id, cut_size)`` are taken once more, the row itself with ``cut_words`` words.
    """
    targets = stored(source_targets(sizes, share, most, weights), "targets")
    # Rows of no size never hold a cut; rows alike in all columns are one step of the sum.
    steps = (sizes.where("size > 0").withColumn("key", random_key(F.col("doc_id"), seed))
             .groupBy("source", "key", "doc_id", F.col("size").alias("each")).agg(F.count("*").alias("rows"))
             .select("source", "key", "doc_id", (F.col("each") * F.col("rows")).alias("size"), "each", "rows"))
    running = stored(_running(steps), "running")
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (running.groupBy("source", "part").agg(F.sum("size").alias("words"))
              .select(F.col("source").alias("of"), F.col("part").alias("at"), F.coalesce(F.sum("words").over(before), F.lit(0)).alias("shift")))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = targets.withColumn("epochs", epochs.cast("bigint"))
    budgets = budgets.withColumn("rest", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("bigint"))
    limits = shifts.join(budgets.select(F.col("source").alias("named"), "rest"), F.col("of").eqNullSafe(F.col("named")))
    placed = running.join(limits, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("at")))
    start = F.col("before") + F.col("shift")
    cuts = placed.where((start < F.col("rest")) & (start + F.col("size") >= F.col("rest"))).select(
        F.col("source").alias("of"), F.col("key").alias("cut_key"), F.col("doc_id").alias("cut_id"), F.col("each").alias("cut_size"),
        F.floor((F.col("rest") - start) / F.col("rows")).alias("cut_words"))
    return stored(budgets.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").drop("of", "rest"), "mix")


def taken_words(sizes: DataFrame, mix: DataFrame, seed: int = 0) -> DataFrame:
    """``sizes`` with its source's columns of ``mix`` and ``taken``: the words that the mix uses, repeats counted."""
    own = mix.withColumnRenamed("source", "of")
    joined = sizes.join(own, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    place = F.struct(random_key(F.col("doc_id"), seed).alias("key"), F.col("doc_id"), F.col("size"))
    cut = F.struct(F.col("cut_key").alias("key"), F.col("cut_id").alias("doc_id"), F.col("cut_size").alias("size"))
    last = F.when(F.col("cut_key").isNull(), 0).when(place < cut, F.col("size")).when(place == cut, F.col("cut_words")).otherwise(0)
    taken = F.when(F.col("size") > 0, F.col("epochs") * F.col("size") + last).otherwise(0)
    return joined.withColumn("taken", taken.cast("bigint"))


def mix_documents(docs: DataFrame, seed: int = 0, share: float = 1.5, most: float = 2.0,
                  weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """The mixed documents, all columns kept, each as often as it is taken.

    Texts stay whole: the one document at a source's cut is used once more if at
    least half of it fits.  Texts are not shuffled, as each row needs only its source's cut.
    """
    sized = docs.select(F.struct("*").alias("row"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    mix = plan_mix(stored(sized.select("doc_id", "source", "size"), "sizes"), seed, share, most, weights)
    copies = F.when(F.col("size") > 0, F.floor(F.col("taken") / F.col("size") + 0.5)).otherwise(0).cast("int")
    repeated = taken_words(sized, mix, seed).select("row", F.explode(F.array_repeat(F.lit(0), copies)))
    return repeated.select("row.*")
