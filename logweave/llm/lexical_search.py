"""Ranked search: the documents that match each of a set of query texts best.

Terms are runs of letters, digits and non-ASCII characters, A-Z lower-cased.  A
document scores ``weight * saturation`` for every query term it holds: the weight is
high for terms in few documents, and the saturation grows with the term's occurrences
``tf`` and falls with ``m``, which measures the document's length.

Every document is cut down to its terms that some query has, rarest first.  Sorted by
these paths, documents with a common start lie together and form a prefix tree, of which
each task holds one run.  A query walks its tree depth first.  The largest ``tf`` and the
smallest ``m`` below a branch limit what its documents can score, so branches that cannot
reach the best documents found so far are left out, and the result stays exact.

Queries are read in blocks of bounded size and every block is compared with all documents.
Null and empty texts have no terms and are never found; each query row is ranked by itself,
also if its id or text repeats.  Documents without an id come last among equal scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.storage import stored
from logweave.llm.words import Words, as_strings, owners, slices, split_words, text_bytes

# Bytes as terms see them: capitals lowered, other ASCII characters than letters and digits made spaces.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[[b for b in range(128) if not chr(b).isalnum()]] = 0x20
FOLD[ord("A"):ord("Z") + 1] += 32

# Text of the queries that are answered together, and of the documents in one tree, in bytes or terms.
BLOCK_BYTES = 1 << 20
TREE_TERMS = 4 << 20
# Runs of up to this many documents are scored at once; longer ones are cut in so many parts.
LEAF = 128
FANOUT = 16
# Terms of a path that decide which task gets a document.
HEAD = 6
NO_ID = (1 << 63) - 1


def split_terms(texts: pa.Array) -> Words:
    """The terms of ``texts``."""
    data, offsets = text_bytes(texts)
    return split_words(as_strings(FOLD[data], offsets))


class Queries(NamedTuple):
    """Some query texts: ``vocabulary[codes[i]]`` are the distinct terms of query ``i``, ``times[i]`` their occurrences in it."""

    ids: list
    vocabulary: pa.Array
    codes: list[np.ndarray]
    times: list[np.ndarray]


def query_blocks(items: DataFrame, size: int = BLOCK_BYTES) -> Iterator[Queries]:
    """The queries ``(item_id, text)`` in blocks of about ``size`` characters; the driver holds one at a time."""
    ids, texts, held = [], [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        ids.append(row["item_id"])
        texts.append(row["text"] or "")
        held += len(texts[-1])
        if held >= size:
            yield _queries(ids, texts)
            ids, texts, held = [], [], 0
    if ids:
        yield _queries(ids, texts)


def _queries(ids: list, texts: list[str]) -> Queries:
    words = split_terms(pa.array(texts, pa.string()))
    counted = [np.unique(words.codes[a:b], return_counts=True) for a, b in zip(words.ptr[:-1], words.ptr[1:])]
    return Queries(ids, words.vocabulary, [c for c, _ in counted], [n for _, n in counted])


def _lists(ptr: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ptr, pa.int32()), pa.array(values, pa.int32()))


def term_vectors(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """``(doc_id, n, terms, tf)`` of documents with a term: all their terms counted, and the places in ``vocabulary`` of those it holds."""
    def task(batches):
        for batch in slices(batches):
            words = split_terms(batch.column("text"))
            place = pc.index_in(words.vocabulary, value_set=vocabulary).fill_null(-1).to_numpy(zero_copy_only=False)
            codes = place[words.codes] if len(words.codes) else words.codes
            known = codes >= 0
            keys, tf = np.unique(owners(words.ptr)[known] * len(vocabulary) + codes[known], return_counts=True)
            ptr = np.searchsorted(keys, np.arange(batch.num_rows + 1) * len(vocabulary))
            n = np.diff(words.ptr)
            made = pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(n, pa.int64()),
                                               _lists(ptr, keys % max(1, len(vocabulary))), _lists(ptr, tf)], ["doc_id", "n", "terms", "tf"])
            yield made.filter(pa.array(n > 0))

    return docs.select("doc_id", "text").mapInArrow(task, "doc_id bigint, n bigint, terms array<int>, tf array<int>")


def saturation(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What a term adds to a score for each unit of its weight, in whole billionths of a thousandth."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * m)


def paths(vectors: DataFrame, rank: np.ndarray, n_docs: int, n_terms: int) -> DataFrame:
    """``(doc_id, m, path, tf)``: every document's terms by ``rank``, the rarest first."""
    def task(batches):
        for batch in batches:
            terms, tf = batch.column("terms"), batch.column("tf")
            ptr = np.concatenate([[0], np.cumsum(pc.list_value_length(terms).to_numpy())]).astype(np.int64)
            place = rank[terms.flatten().to_numpy()]
            order = np.lexsort((place, owners(ptr)))
            m = 25 + 75 * batch.column("n").to_numpy() * n_docs // n_terms
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(m), _lists(ptr, place[order]), _lists(ptr, tf.flatten().to_numpy()[order])],
                ["doc_id", "m", "path", "tf"])

    return vectors.where(F.size("terms") > 0).mapInArrow(task, "doc_id bigint, m bigint, path array<int>, tf array<int>")


class Branch(NamedTuple):
    """The parts of a run of documents, and what one unit of a term's weight can give at most in each.

    ``terms[ptr[i]:ptr[i + 1]]`` are the terms below part ``i``, beside them ``most`` from their largest ``tf`` and the least ``m``.
    """

    starts: np.ndarray
    ends: np.ndarray
    ptr: np.ndarray
    terms: np.ndarray
    most: np.ndarray


class PrefixTree:
    """A prefix tree over documents sorted by path; branches are laid out when a query first visits them."""

    def __init__(self, doc_id: np.ndarray, m: np.ndarray, ptr: np.ndarray, path: np.ndarray, tf: np.ndarray):
        self.doc_id, self.m, self.ptr, self.path, self.tf = doc_id, m, ptr, path, tf
        of = owners(ptr)
        self.worth = saturation(tf, m[of])
        depth = np.arange(len(path)) - ptr[of]
        length, before = np.diff(ptr), np.maximum(of - 1, 0)
        same = (of > 0) & (depth < length[before]) & (path == path[np.minimum(ptr[before] + depth, len(path) - 1)])
        # How many leading terms each document shares with the one before it.
        self.common = np.minimum.reduceat(np.where(same, length[of], depth), ptr[:-1])
        self.branches: dict[tuple[int, int], Branch] = {}

    def parts(self, start: int, end: int) -> np.ndarray:
        """Where to cut a run in about ``FANOUT`` parts: at the documents that share least with the one before."""
        step = -(-(end - start) // FANOUT)
        cuts = [start]
        for at in range(start + step, end, step):
            cuts.append(at + int(self.common[at:min(at + step // 2 + 1, end)].argmin()))
        return np.array(cuts)

    def branch(self, start: int, end: int) -> Branch:
        """The parts of the documents from ``start`` to ``end``."""
        if (start, end) not in self.branches:
            starts = self.parts(start, end)
            ends = np.append(starts[1:], end)
            span = slice(self.ptr[start], self.ptr[end])
            part = np.repeat(np.arange(len(starts)), self.ptr[ends] - self.ptr[starts])
            width = int(self.path.max()) + 1
            most_tf = np.zeros(len(starts) * width, np.int64)
            np.maximum.at(most_tf, part * width + self.path[span], self.tf[span])
            held = np.flatnonzero(most_tf)
            least_m = np.minimum.reduceat(self.m[start:end], starts - start)
            self.branches[start, end] = Branch(starts, ends, np.searchsorted(held, np.arange(len(starts)) * width), held % width,
                                               saturation(most_tf[held], least_m[held // width]))
        return self.branches[start, end]

    def scores(self, start: int, end: int, weight: np.ndarray) -> np.ndarray:
        """Exact scores of the documents from ``start`` to ``end``."""
        span = slice(self.ptr[start], self.ptr[end])
        return np.add.reduceat(weight[self.path[span]] * self.worth[span], self.ptr[start:end] - self.ptr[start])

    def search(self, weight: np.ndarray, best: Best) -> None:
        """Add the best documents for a query with the given ``weight`` for every term."""
        waiting = [(NO_ID, 0, len(self.doc_id))]
        while waiting:
            limit, start, end = waiting.pop()
            if limit < best.least:
                continue
            if end - start <= LEAF:
                best.add(self.scores(start, end, weight), self.doc_id[start:end])
                continue
            branch = self.branch(start, end)
            limits = np.add.reduceat(weight[branch.terms] * branch.most, branch.ptr)
            for i in np.argsort(limits, kind="stable").tolist():  # the most promising part is searched first
                waiting.append((int(limits[i]), int(branch.starts[i]), int(branch.ends[i])))


class Best:
    """The ``k`` best documents found for a query so far; of equal scores the smaller ids."""

    def __init__(self, k: int):
        self.k, self.least = k, 1
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        if not good.any():
            return
        scores, ids = np.concatenate([self.scores, scores[good]]), np.concatenate([self.ids, ids[good]])
        order = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self.k:
            self.least = int(self.scores[-1])


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[PrefixTree]:
    """Trees over runs of sorted documents with about ``TREE_TERMS`` terms each."""
    held, size = [], 0

    def tree():
        table = pa.Table.from_batches(held).combine_chunks()
        lists = table["path"].chunk(0)
        ptr = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())]).astype(np.int64)
        return PrefixTree(table["doc_id"].fill_null(NO_ID).to_numpy(), table["m"].to_numpy(), ptr, lists.flatten().to_numpy(),
                          table["tf"].chunk(0).flatten().to_numpy().astype(np.int64))

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            size += len(batch.column("path").flatten())
        if size >= TREE_TERMS:
            yield tree()
            held, size = [], 0
    if held:
        yield tree()


def search_block(docs: DataFrame, queries: Queries, k: int) -> DataFrame:
    """The ``k`` best documents for each query of a block; see :func:`search`."""
    vectors = stored(term_vectors(docs, queries.vocabulary), "term-vectors")
    total = vectors.agg(F.count("*").alias("docs"), F.sum("n").alias("terms")).first()
    n_docs, n_terms = total["docs"], total["terms"] or 1
    size = len(queries.vocabulary)
    df = np.zeros(size, np.int64)
    # One row per term of the block's queries.
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        df[row["term"]] = row["count"]
    by_rarity = np.argsort(df, kind="stable")
    rank = np.empty(size, np.int64)
    rank[by_rarity] = np.arange(size)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for d in df.tolist()], np.int64)
    wanted = [(rank[c], weights[c] * n) for c, n in zip(queries.codes, queries.times)]
    ids = queries.ids

    def task(batches):
        best = [Best(k) for _ in wanted]
        weight = np.zeros(size, np.int64)
        for tree in _trees(batches):
            for (terms, values), found in zip(wanted, best):
                weight[terms] = values
                tree.search(weight, found)
                weight[terms] = 0
        number = np.repeat(np.arange(len(best)), [len(b.ids) for b in best])
        yield pa.RecordBatch.from_pydict({
            "query": pa.array(number, pa.int64()), "item_id": pa.array([ids[i] for i in number], pa.int64()),
            "doc_id": pa.array(np.concatenate([b.ids for b in best]) if best else [], pa.int64()),
            "score": pa.array(np.concatenate([b.scores for b in best]) if best else [], pa.int64())})

    head = F.slice("path", 1, HEAD)
    ordered = paths(vectors, rank, n_docs, n_terms).repartitionByRange(head, "doc_id").sortWithinPartitions("path")
    found = ordered.mapInArrow(task, "query bigint, item_id bigint, doc_id bigint, score bigint")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select(
        "item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: for each query of ``items`` the ``k`` documents with the highest scores above 0."""
    found = docs.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    for queries in query_blocks(items):
        found = found.unionByName(search_block(docs, queries, k))
    return found
