"""From raw documents to token ids for training: filter, deduplicate, mix and encode.

``run(spark, folder)`` applies all stages to ``<folder>/documents.parquet``.  Every
stage is written to the shared scratch folder before the next one reads it, so a
lost executor costs at most the work of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.config import scratch_path
from logweave.llm import exact_dedup, mixing, near_dedup, pieces, quality_rules
from logweave.llm.statistics import COUNTS, RATIOS, measured_documents
from logweave.llm.storage import stored
from logweave.sources.tables import load


def keep_good_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that pass the repetition and length limits and the rules learned from ``labels``."""
    measured = stored(measured_documents(docs), "measured")
    statistics = measured.select("row.doc_id", *COUNTS, *RATIOS)
    rules = quality_rules.fit_rules(statistics, load(spark, base, "labels"))
    return quality_rules.judge(measured, rules).where("kept").select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each text, white space aside."""
    return exact_dedup.drop_duplicates(docs, scratch_path(spark, "snapshot"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Whole documents, some repeated, so that sources have their target shares."""
    return mixing.mix_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of every document, and the text decoded from them."""
    model = pieces.PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    decoded = pieces.round_trip(docs, model)
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "ids", F.col("decoded").alias("text"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the ``documents`` of a warehouse folder."""
    docs = load(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
