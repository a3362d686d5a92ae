"""Labelled documents for fitting the small models of this package."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Models are fitted on at most this many labelled rows, chosen by a hash of doc_id.
MAX_TRAINING_ROWS = 200_000


def fold(doc_id: Column, folds: int = 5) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``; null ids are in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def labels_of(labels: DataFrame, column: str) -> DataFrame:
    """One ``(doc_id, label)`` per labelled document as 0 or 1; with contradicting rows the larger one."""
    known = labels.where(F.col(column).isNotNull() & F.col("doc_id").isNotNull())
    return known.groupBy("doc_id").agg(F.max(F.col(column).cast("int")).alias("label"))


def training_rows(features: DataFrame, labels: DataFrame, column: str, held_out: int = 0,
                  max_rows: int = MAX_TRAINING_ROWS) -> pa.Table:
    """Feature rows with their ``label``, outside fold ``held_out``, at most ``max_rows`` of them."""
    rows = features.join(labels_of(labels, column), "doc_id").where(fold(F.col("doc_id")) != held_out)
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows).toArrow()
