"""Named queries over the ``documents`` table of a warehouse folder, one row per document."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.config import scratch_path
from logweave.llm import quality_rules as rules
from logweave.llm import quality_trees as trees
from logweave.llm import (class_model, exact_dedup, lexical_search, mixing, near_dedup, page_archive, pieces, secrets, token_files, toxicity,
                          vector_clusters)
from logweave.llm.labelled import fold
from logweave.llm.statistics import document_statistics
from logweave.llm.storage import stored
from logweave.sources.tables import load


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Probability of good quality of every document, from boosted trees over its statistics."""
    statistics = stored(document_statistics(load(spark, base, "documents")), "statistics")
    scored = trees.score_quality(statistics, trees.fit_quality(statistics, load(spark, base, "labels")))
    return scored.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether the quality rules keep it."""
    statistics = stored(document_statistics(load(spark, base, "documents")), "statistics")
    judged = rules.judge(statistics, rules.fit_rules(statistics, load(spark, base, "labels")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "kept", "rule")


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def piece_tokens(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Number and digest of every document's SentencePiece ids, and the digest of the text decoded from them."""
    model = pieces.PieceModel.load(_tokenizer("piece_bpe_32k.model", tokenizers))
    decoded = pieces.round_trip(load(spark, base, "documents"), model)
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def token_offsets(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Place, length and checksum of every document's ids in token files, as read back from the files."""
    path = scratch_path(spark, "tokens")
    token_files.write_tokens(load(spark, base, "documents"), path, _tokenizer("byte_bpe_50k.json", tokenizers), end_id=2)
    stored_ids = token_files.read_tokens(spark, path)
    return stored_ids.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    docs = load(spark, base, "documents")
    sizes = stored(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "sizes")
    return mixing.taken_words(sizes, mixing.plan_mix(sizes)).select("doc_id", "size", "source_size", "target", "taken")


def exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """For every document, the one that stays of all texts equal to its own but for white space."""
    return exact_dedup.find_duplicates(load(spark, base, "documents"), scratch_path(spark, "snapshot"))


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Counts and places of passwords, keys and random strings in every document."""
    found = secrets.find_secrets(load(spark, base, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    # Known spans come sorted, and random ones overlap none of them.
    every = F.array_sort(F.concat("known", "random"), lambda a, b: F.coalesce(F.nullif(a["start"] - b["start"], F.lit(0)), _rank(a) - _rank(b)))
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(F.col("known")), 256).alias("base_sha256"),
                        listed(every).alias("spans"))


def _rank(span: Column) -> Column:
    return F.array_position(F.array(*map(F.lit, ["assign", "access", "hex", "random"])), span["kind"]).cast("int")


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Probability that a document is toxic, from abusive terms and whether their context quotes them."""
    docs, labels = load(spark, base, "documents"), load(spark, base, "labels")
    known = toxicity.evidence(docs, labels)
    terms = toxicity.learn_lexicon(stored(toxicity.label_words(known), "label-words"))
    hits = stored(toxicity.count_hits(docs, terms, toxicity.learn_contexts(known, terms)), "hits")
    score = toxicity.toxic_score(toxicity.fit_weights(hits, labels))
    return hits.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), score.alias("score"),
                       (score >= 0.5).cast("int").alias("predicted"), *toxicity.COUNTS)


def language_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """Log-probability of every document under a unigram and a class-based bigram model of four fifths of them."""
    held_out = fold(F.col("doc_id")) == 1
    scored = class_model.score_texts(load(spark, base, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The group of near-duplicates of every document, named by its smallest id."""
    return near_dedup.group_documents(load(spark, base, "documents")).drop("text_hash")


def best_documents(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents that match each text of ``benchmark`` best."""
    return lexical_search.search(load(spark, base, "documents"), load(spark, base, "benchmark"))


def embedding_clusters(spark: SparkSession, base: str) -> DataFrame:
    """The nearest of 16 centroids of every embedding after three rounds, and how far off the vectors are."""
    return vector_clusters.with_inertia(*vector_clusters.cluster_vectors(load(spark, base, "embeddings")))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Size, digest and record type of every page, as read back from an archive that stores equal pages once."""
    path = scratch_path(spark, "archive")
    page_archive.write_archive(load(spark, base, "pages"), path)
    return page_archive.read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
