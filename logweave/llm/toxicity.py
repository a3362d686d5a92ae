"""Toxicity: abusive terms, misspelled ones included, weighed by whether they are quoted.

The lexicon is learned from labelled documents: words, and stems of inflected
words, that occur almost only in toxic ones; of copies and near copies one document
counts, as any word of a much-copied document would seem telling.  Close spellings
that clean documents use are set aside.  The words in a window around a hit, and quotation
marks, give it a score that tells abuse from quotation; the words and their weights are learned
from the same documents.  A small logistic model turns the counts of a document into a probability.

A null text or one without words has no hits and gets the score of a document without any.
Repeated rows are scored alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm import lexicon
from logweave.llm.labelled import MAX_TRAINING_ROWS, fold, labels_of, training_rows
from logweave.llm.near_dedup import min_hashes, shingle_sets
from logweave.llm.storage import stored
from logweave.llm.words import COUNT_BYTES, Words, owners, slices, split_words

MARKS = ".,;:!?\"'()[]{}<>*_-«»„“”‘’…"
OPENING, CLOSING = tuple("\"'«„“‘"), tuple("\"'»“”’")
WINDOW = 8
STEM = (4, 12)
SIGNATURES = 32
ALIKE = 20  # of these values agree in 96 of 100 pairs at a similarity of 0.75; two adjacent ones always do
OUTSIDE, INSIDE = " outside", " inside"  # counted like words, which hold no spaces
QUOTATIONS = 10  # clean documents with a term in quotation marks that are assumed before any is seen
COUNTS = ["direct", "misspelled", "quoted"]


class Lexicon(NamedTuple):
    words: list[str]
    stems: list[str]
    harmless: list[str]


def plain(words: pa.Array) -> pa.Array:
    """Words in lower case without marks around them."""
    return pc.utf8_trim(pc.utf8_lower(words), characters=MARKS)


def later_copies(docs: DataFrame) -> DataFrame:
    """``doc_id`` of documents that are near copies of one with a smaller id, by most of their MinHash values.

    Each pair of adjacent values names a group, and a document is compared only with the first one of each of
    its groups, so the work grows with the number of documents even if all of them share a passage.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(batch.column("text"))
            full = [k for k, s in enumerate(sets) if len(s)]
            if full:
                values = min_hashes([sets[k] for k in full], SIGNATURES)
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").take(pa.array(full)),
                                                  "values": pa.array([v.tobytes() for v in values], pa.binary())})

    signed = stored(docs.select("doc_id", "text").mapInArrow(task, f"doc_id {kind}, values binary"), "signatures")
    rows = signed.withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(SIGNATURES // 2 - 1))))
    rows = rows.withColumn("pair", F.expr("substring(values, 8 * place + 1, 8)"))
    first = rows.groupBy("place", "pair").agg(F.min(F.struct("doc_id", "values")).alias("first"))
    met = rows.join(first, ["place", "pair"]).where("first.doc_id < doc_id").select("doc_id", "values", "first").distinct()
    same = F.expr(f"size(filter(sequence(0, {SIGNATURES - 1}), k -> substring(values, 4 * k + 1, 4) = substring(first.values, 4 * k + 1, 4)))")
    return met.where(same >= ALIKE).select("doc_id").distinct()


def evidence(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """``(doc_id, text, label)`` of labelled documents outside the held-out fold, near copies left out.

    At most ``max_rows`` labelled ids go to the tasks, so texts are not shuffled to find them.
    """
    known = labels_of(labels, "toxic").where(fold(F.col("doc_id")) != 0).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = stored(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id"), "labelled")
    copies = stored(later_copies(rows), "copies")  # no more than ``max_rows`` ids
    return rows.join(F.broadcast(copies), "doc_id", "left_anti")


def _documents_per_word(words: pa.Array, codes: np.ndarray, docs: np.ndarray, toxic: np.ndarray) -> pa.RecordBatch:
    """``(word, toxic, clean)``: in how many documents of either label each word occurs."""
    pairs = np.unique(docs.astype(np.int64) << 32 | codes)
    times = np.bincount(pairs & 0xFFFFFFFF, minlength=len(words))
    bad = np.bincount(pairs & 0xFFFFFFFF, toxic[pairs >> 32], len(words)).astype(np.int64)
    seen = np.flatnonzero(times)
    return pa.RecordBatch.from_pydict({"word": words.take(pa.array(seen)).cast(pa.string()), "toxic": bad[seen], "clean": (times - bad)[seen]})


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where("word != ''")


def label_words(known: DataFrame) -> DataFrame:
    """``(word, toxic, clean)``: in how many documents of ``evidence`` with either label each word occurs."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=COUNT_BYTES):
            words = split_words(batch.column("text"))
            coded = plain(words.vocabulary).dictionary_encode()
            yield _documents_per_word(coded.dictionary, coded.indices.to_numpy()[words.codes], owners(words.ptr), batch.column("label").to_numpy())

    return _summed(known.select("text", "label").mapInArrow(task, "word string, toxic bigint, clean bigint"))


def surprise(rate: float) -> Column:
    """How much likelier a term's counts are at its own share of toxic documents than at the overall ``rate``, as a logarithm."""
    toxic, clean = F.col("toxic"), F.col("clean")

    def part(count: Column, expected: float) -> Column:
        return F.when(count > 0, count * F.log(count / (toxic + clean) / expected)).otherwise(0.0)

    return part(toxic, rate) + part(clean, 1 - rate)


def telling(terms: DataFrame, precision: float = 0.9, chance: float = 0.1) -> list[str]:
    """All terms that lean to toxic documents beyond chance, however many terms are tried.

    Each needs several labelled documents as evidence, so the bound on those also bounds the terms.
    """
    total = terms.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.count("*").alias("n")).first()
    if not total["toxic"] or not total["clean"]:
        return []
    rate, needed = total["toxic"] / (total["toxic"] + total["clean"]), float(np.log(total["n"] / chance))
    kept = terms.where((F.col("toxic") / (F.col("toxic") + F.col("clean")) >= precision) & (surprise(rate) >= needed))
    return sorted(r["term"] for r in kept.select("term").collect())


def learn_lexicon(words: DataFrame) -> Lexicon:
    """Telling words and the shortest telling stems, with the close spellings that clean documents hold."""
    whole = telling(words.withColumnRenamed("word", "term"))
    lengths = F.sequence(F.lit(STEM[0]), F.least(F.lit(STEM[1]), F.char_length("word")))
    cut = words.where(F.char_length("word") >= STEM[0]).select("word", "toxic", "clean", F.explode(lengths).alias("length"))
    stems = telling(cut.groupBy(F.expr("substring(word, 1, length)").alias("term")).agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    stems = [s for s in stems if not any(s[:k] in set(stems) for k in range(STEM[0], len(s)))]
    trie = lexicon.build_trie(whole, stems)

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(lexicon.match(trie, batch.column("word")) == 1))

    # Bounded: a term has only so many spellings at distance one.
    harmless = words.where("clean > 0").select("word").mapInArrow(close, "word string").collect()
    return Lexicon(whole, stems, sorted(r["word"] for r in harmless))


def is_quoted(words: list[str], at: int) -> bool:
    """Whether a quotation opens before the word ``at`` and closes after it."""
    for k in range(at, -1, -1):
        if words[k].startswith(OPENING):
            return any(w.rstrip(".,;:!?").endswith(CLOSING) for w in words[at:])
        if k < at and words[k].rstrip(".,;:!?").endswith(CLOSING):
            return False
    return False


class Hits(NamedTuple):
    """Places of lexicon terms among the words of some texts."""

    words: Words
    bare: pa.Array  # the vocabulary in plain form
    at: np.ndarray
    doc: np.ndarray
    exact: np.ndarray
    marked: np.ndarray  # between quotation marks
    low: np.ndarray  # the window around each hit, end exclusive
    high: np.ndarray


def find_hits(texts: pa.Array, trie: dict, harmless: pa.Array) -> Hits:
    """All places where a text holds a term, correctly spelled or not."""
    words = split_words(texts)
    bare = plain(words.vocabulary)
    distance = lexicon.match(trie, bare)
    distance[(distance == 1) & pc.is_in(bare, value_set=harmless).to_numpy(zero_copy_only=False)] = lexicon.FAR
    at = np.flatnonzero(distance[words.codes] <= 1)
    doc = np.searchsorted(words.ptr, at, "right") - 1
    low, high = np.maximum(words.ptr[doc], at - WINDOW), np.minimum(words.ptr[doc + 1], at + WINDOW + 1)
    marked = np.zeros(len(at), bool)
    for k, (start, hit, end) in enumerate(zip(low.tolist(), at.tolist(), high.tolist(), strict=True)):
        marked[k] = is_quoted(words.vocabulary.take(pa.array(words.codes[start:end])).to_pylist(), hit - start)
    return Hits(words, bare, at, doc, distance[words.codes[at]] == 0, marked, low, high)


class Contexts(NamedTuple):
    """Log-odds that a term is abuse and not quotation: by quotation marks, and what each telling word nearby adds."""

    outside: float
    inside: float
    weights: dict[str, float]

    def score(self, hits: Hits) -> np.ndarray:
        """The log-odds of each hit, from its marks and the words of its window."""
        known = pc.index_in(hits.bare, value_set=pa.array(list(self.weights), hits.bare.type)).fill_null(len(self.weights)).to_numpy()
        adds = np.array([*self.weights.values(), 0.0])[known][hits.words.codes]
        total = np.concatenate([[0.0], np.cumsum(adds)])
        return np.where(hits.marked, self.inside, self.outside) + total[hits.high] - total[hits.low] - adds[hits.at]


def learn_contexts(known: DataFrame, terms: Lexicon, chance: float = 0.1) -> Contexts:
    """Compare the surroundings of terms in toxic and in clean documents of ``evidence``.

    Clean documents that hold a term mostly quote or report it.  A nearby word counts if it leans
    to either side beyond chance.  Without any evidence, quotation marks mean quotation.
    """
    trie, harmless = lexicon.build_trie(terms.words, terms.stems), pa.array(terms.harmless, pa.large_string())

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hits, toxic = find_hits(batch.column("text"), trie, harmless), batch.column("label").to_numpy()
            yield _documents_per_word(pa.array([OUTSIDE, INSIDE]), hits.marked.astype(np.int64), hits.doc, toxic)
            near = hits.at[:, None] + np.delete(np.arange(-WINDOW, WINDOW + 1), WINDOW)
            within = (near >= hits.low[:, None]) & (near < hits.high[:, None])
            coded = hits.bare.dictionary_encode()
            codes = coded.indices.to_numpy()[hits.words.codes[near[within]]]
            yield _documents_per_word(coded.dictionary, codes, np.repeat(hits.doc, within.sum(1)), toxic)

    counts = stored(_summed(known.select("text", "label").mapInArrow(task, "word string, toxic bigint, clean bigint")), "contexts")
    marks = {r["word"]: (r["toxic"], r["clean"]) for r in counts.where(F.col("word").isin(OUTSIDE, INSIDE)).collect()}
    (toxic, clean), (toxic_marked, clean_marked) = marks.get(OUTSIDE, (0, 0)), marks.get(INSIDE, (0, 0))
    outside, inside = np.log((toxic + 1) / (clean + 1)), np.log((toxic_marked + 1) / (clean_marked + QUOTATIONS))
    toxic, clean = toxic + toxic_marked, clean + clean_marked
    weights = {}
    if toxic and clean:
        rate = toxic / (toxic + clean)
        near = counts.where(~F.col("word").isin(OUTSIDE, INSIDE))
        telling_words = near.where(surprise(rate) >= float(np.log(max(near.count(), 1) / chance)))
        # Bounded like the terms: each word needs several labelled documents as evidence.
        for r in telling_words.orderBy("word").collect():
            weights[r["word"]] = float(np.log((r["toxic"] + rate) / (r["clean"] + 1 - rate)) - np.log(rate / (1 - rate)))
    return Contexts(float(outside), float(inside), weights)


def count_hits(docs: DataFrame, terms: Lexicon, contexts: Contexts) -> DataFrame:
    """Per document the hits of the lexicon: ``direct`` and ``misspelled`` abuse, terms ``quoted`` by their context, and ``n_words``."""
    trie, harmless = lexicon.build_trie(terms.words, terms.stems), pa.array(terms.harmless, pa.large_string())
    kind = docs.schema["doc_id"].dataType.simpleString()

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hits = find_hits(batch.column("text"), trie, harmless)
            abuse = contexts.score(hits) >= 0
            which = {"direct": abuse & hits.exact, "misspelled": abuse & ~hits.exact, "quoted": ~abuse}
            counts = {c: np.bincount(hits.doc[which[c]], minlength=batch.num_rows) for c in COUNTS}
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **counts, "n_words": np.diff(hits.words.ptr)})

    return docs.select("doc_id", "text").mapInArrow(
        task, f"doc_id {kind}, direct bigint, misspelled bigint, quoted bigint, n_words bigint")


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01, steps: int = 30) -> np.ndarray:
    """Weights by Newton steps, the constant last; without both labels, the smoothed share alone."""
    if len(np.unique(y)) < 2:
        return np.append(np.zeros(x.shape[1]), np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
    x = np.column_stack([x, np.ones(len(x))])
    weights, penalty = np.zeros(x.shape[1]), ridge * np.eye(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - penalty @ weights
        weights = weights + np.clip(np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, slope), -3, 3)
    return weights


def fit_weights(hits: DataFrame, labels: DataFrame) -> list[float]:
    """Fit the logistic model on the logarithms of the counts of labelled documents outside the held-out fold."""
    rows = training_rows(hits, labels, "toxic")
    x = np.log1p(np.stack([rows[c].to_numpy().astype(float) for c in COUNTS], 1))
    return fit_logistic(x, rows["label"].to_numpy()).tolist()


def toxic_score(weights: list[float]) -> Column:
    """The probability that a document with these hits is toxic."""
    logit = F.lit(weights[-1])
    for name, weight in zip(COUNTS, weights, strict=False):
        logit = logit + F.log1p(name) * weight
    return 1 / (1 + F.exp(-logit))
