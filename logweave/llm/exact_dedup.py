"""Exact deduplication of texts against immutable snapshots.

Two texts are equal if they are identical without white space, which the SHA-256
digest of what remains decides.  Of equal texts the longest original stays, then
the smallest ``doc_id``.

A snapshot holds one row per distinct text, in buckets of bounded size, and a
static filter per bucket.  A new batch is first grouped by itself, so a text with
many copies is one row from there on.  Only digests that pass their bucket's filter
are joined with the exact rows.  Null texts count as empty; empty texts equal each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm import fuse_filter
from logweave.llm.labelled import fold
from logweave.llm.storage import id_text, stored

KEYS_PER_BUCKET = 250_000
LEAST_BUCKETS = 64


def digest_texts(docs: DataFrame, *more: str) -> DataFrame:
    """``(doc_id, digest, points)``, and ``more`` columns: SHA-256 of the text without white space, and its code points with it."""
    text = F.coalesce("text", F.lit(""))
    bare = F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")
    digest = F.unhex(F.sha2(bare, 256))
    return docs.select("doc_id", digest.alias("digest"), F.char_length(text).cast("bigint").alias("points"), *more)


def distinct_texts(digests: DataFrame) -> DataFrame:
    """One row per text: ``best``, the row that stays, and ``copies``."""
    return digests.groupBy("digest").agg(F.min(F.struct((-F.col("points")).alias("shorter"), "doc_id")).alias("best"),
                                         F.count("*").alias("copies"))


def write_snapshot(texts: DataFrame, path: str) -> None:
    """Store distinct texts with their buckets, and one filter per bucket."""
    spark = texts.sparkSession
    texts = stored(texts, "distinct")
    buckets = max(LEAST_BUCKETS, -(-texts.count() // KEYS_PER_BUCKET))
    keyed = texts.withColumn("key", F.xxhash64("digest")).withColumn("bucket", F.pmod("key", F.lit(buckets)).cast("int"))
    keyed.write.parquet(f"{path}/texts")
    spark.createDataFrame([(buckets,)], "buckets int").write.parquet(f"{path}/layout")

    def bucket_filter(group: pa.Table) -> pa.Table:
        made = fuse_filter.build(group["key"].to_numpy().view(np.uint64))
        return pa.table({"bucket": group["bucket"][:1], "seed": [made.seed], "segment": [made.segment], "bits": [made.table.tobytes()]})

    rows = spark.read.schema(keyed.schema).parquet(f"{path}/texts").select("bucket", "key")
    rows.groupBy("bucket").applyInArrow(bucket_filter, "bucket int, seed bigint, segment bigint, bits binary").write.parquet(f"{path}/filters")


def screen(batch: DataFrame, path: str) -> DataFrame:
    """Distinct texts of a new batch with ``maybe_known``: false only if the snapshot surely lacks the text."""
    spark = batch.sparkSession
    buckets = spark.read.parquet(f"{path}/layout").first()["buckets"]
    filters = spark.read.schema("bucket int, seed bigint, segment bigint, bits binary").parquet(f"{path}/filters")
    keyed = batch.withColumn("key", F.xxhash64("digest")).withColumn("bucket", F.pmod("key", F.lit(buckets)).cast("int"))
    names = batch.columns

    def ask(rows: pa.Table, stored_filter: pa.Table) -> pa.Table:
        found = np.zeros(rows.num_rows, bool)
        for f in stored_filter.to_pylist():
            table = np.frombuffer(f["bits"], np.uint8)
            found = fuse_filter.FuseFilter(f["seed"], f["segment"], table).holds(rows["key"].to_numpy().view(np.uint64))
        return rows.select(names).append_column("maybe_known", pa.array(found))

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in batch.schema)
    return keyed.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInArrow(ask, f"{kinds}, maybe_known boolean")


def merge(batch: DataFrame, path: str) -> DataFrame:
    """The distinct texts of snapshot and batch together, each with its best row and number of copies."""
    screened = stored(screen(batch, path), "screened")
    known = batch.sparkSession.read.schema(batch.schema).parquet(f"{path}/texts")
    new = screened.where("maybe_known").select("digest", F.col("best").alias("new_best"), F.col("copies").alias("new_copies"))
    # Texts that only resembled known ones come out of the exact join without a partner.
    joined = known.join(new, "digest", "full").select(
        "digest", F.least("best", "new_best").alias("best"),
        (F.coalesce("copies", F.lit(0)) + F.coalesce("new_copies", F.lit(0))).alias("copies"))
    return joined.unionByName(screened.where("not maybe_known").drop("maybe_known"))


def all_texts(digests: DataFrame, path: str) -> DataFrame:
    """The distinct texts of all rows: half of them form the snapshot under ``path``, the other half is screened against it."""
    half = fold(F.col("doc_id"), 2)
    write_snapshot(distinct_texts(digests.where(half == 0)), path)
    return stored(merge(distinct_texts(digests.where(half == 1)), path), "texts")


def stays() -> Column:
    """Whether a row joined with its text is the one that stays."""
    return F.col("doc_id").eqNullSafe(F.col("best.doc_id")) & (F.col("points") == -F.col("best.shorter"))


def find_duplicates(docs: DataFrame, path: str) -> DataFrame:
    """One row per document: ``keep_id``, ``group_size``, ``kept`` and the digest as ``text_sha256``.

    Repeated rows with one ``doc_id`` and equal texts of the same length are all marked as kept.
    """
    digests = stored(digest_texts(docs), "digests")
    return digests.join(all_texts(digests, path), "digest").select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), F.col("copies").alias("group_size"), stays().alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_duplicates(docs: DataFrame, path: str) -> DataFrame:
    """The documents without copies, all columns kept; of repeated rows one stays."""
    keys = ["digest", "points", "id"]  # the join and the removal of repeated rows share one shuffle of the texts by these
    texts = all_texts(stored(digest_texts(docs), "digests"), path)
    best = texts.select("digest", (-F.col("best.shorter")).alias("points"), id_text(F.col("best.doc_id")).alias("id"))
    rows = digest_texts(docs.select("doc_id", "text", F.struct("*").alias("row")), "row").withColumn("id", id_text(F.col("doc_id")))
    return rows.join(best, keys, "left_semi").dropDuplicates(keys).select("row.*")
