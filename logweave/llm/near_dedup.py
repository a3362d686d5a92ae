"""Near-duplicate groups by MinHash and an LSH forest.

A document is the set of its distinct five-word shingles (A-Z in lower case); one
with fewer words is a single shingle, one without words is empty and linked with
nothing.  Documents are linked if the Jaccard similarity of their sets is 0.75 or
more, and groups are the connected components of the links.

Equal sets are one node from the start, however many copies there are.  Each tree
of the forest sorts all nodes by their MinHash values, beginning with values of its
own.  The neighbours of a node in that order share the longest prefix with it, so the
depth adapts: where few nodes share one value, all of them meet; where many do, as
with a passage that many documents hold, only those alike in more values stay close.
Neighbours whose sketches agree are compared on their full sets.

A partner can stand further away: edited copies of one text may each be close to it
but not to one another.  So runs of nodes with the same two first values that are
longer than a neighbourhood, and not yet in one group, are searched throughout, in
blocks.  Nodes already in one group are not compared, and one link joins two groups,
so links do not grow with the square of a run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.components import connected_components
from logweave.llm.storage import id_text, stored
from logweave.llm.words import mix, slices, split_words, window_hashes

WIDTH = 5
SIMILARITY = 75  # per cent
TREES = 16
DEPTH = 4
NEIGHBOURS = 6
# Sketches of nodes at the least similarity agree on 48 of 64 values on average, and on fewer than 33 about once in 50,000 pairs.
LEAST_AGREEMENT = 33
# Nodes at the least similarity share the two first values of no tree about once in 500,000 pairs.
PREFIX_BYTES = 8
BLOCK = 1 << 19  # shingles of a run that are compared at a time, with some more for each node
NODE_SHINGLES = 256


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    return np.array([int.from_bytes(hashlib.blake2b(w, digest_size=8).digest(), "little") for w in words.cast(pa.large_binary()).to_pylist()],
                    np.uint64)


def shingle_sets(texts: pa.Array, width: int = WIDTH) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text."""
    words = split_words(texts, lower=True)
    hashes = word_hashes(words.vocabulary)[words.codes]
    found = []
    for start, end in zip(words.ptr[:-1].tolist(), words.ptr[1:].tolist(), strict=True):
        found.append(np.unique(window_hashes(hashes[start:end], min(width, max(end - start, 1)))))
    return found


def node_of(shingles: np.ndarray) -> int:
    """The number of a set: equal for equal sets."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def min_hashes(sets: list[np.ndarray], count: int = TREES * DEPTH) -> np.ndarray:
    """``count`` MinHash values of each non-empty set, as 32-bit integers."""
    out = np.zeros((len(sets), count), np.uint32)
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])])[:-1].astype(np.int64)
    joined = np.concatenate(sets)
    for k, factor in enumerate(mix(np.arange(1000, 1000 + count)) | np.uint64(1)):
        out[:, k] = np.minimum.reduceat(joined * factor, starts) >> np.uint64(24)  # minima are small, so low bits tell them apart
    return out


def summarise(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_hash, n_shingles, node, values)`` per document; ``node`` and ``values`` are null for an empty set."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(batch.column("text"))
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            nodes, values = np.full(len(sets), None), np.full(len(sets), None)
            if len(full):
                values[full] = [row.tobytes() for row in min_hashes([sets[i] for i in full])]
                nodes[full] = [node_of(sets[i]) for i in full]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "text_hash": batch.column("text_hash"),
                                              "n_shingles": pa.array(sizes, pa.int64()), "node": pa.array(nodes, pa.int64()), "values": pa.array(values, pa.binary())})

    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(task, f"doc_id {kind}, text_hash bigint, n_shingles bigint, node bigint, values binary")


def _plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per node and tree: the tree's values as sort key, and a sketch of one byte per value, from the next tree's on."""
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.frombuffer(b"".join(batch.column("values").to_pylist()), np.uint32).reshape(batch.num_rows, -1)
        sketches = mix(values).astype(np.uint8)
        for tree in range(TREES):
            keys = values[:, tree * DEPTH:(tree + 1) * DEPTH].astype(">u4")
            sketch = np.roll(sketches, -(tree + 1) * DEPTH, axis=1)
            yield pa.RecordBatch.from_pydict({
                "tree": pa.repeat(pa.scalar(tree, pa.int32()), len(values)), "key": pa.array([k.tobytes() for k in keys], pa.binary()),
                "node": batch.column("node"), "sketch": pa.array([row.tobytes() for row in sketch], pa.binary())})


_ROW = "tree int, key binary, node bigint, sketch binary"


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of close nodes in a sorted partition, and its first and last rows, whose neighbours lie in others."""
    kept, first = None, True
    empty = {"a": pa.int64(), "b": pa.int64()}

    def border(rows: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*rows.columns, *(pa.nulls(rows.num_rows, t) for t in empty.values())], [*rows.schema.names, *empty])

    for batch in batches:
        if not batch.num_rows:
            continue
        if first:
            yield border(batch.slice(0, NEIGHBOURS))
            first = False
        rows = batch if kept is None else pa.Table.from_batches([kept, batch]).combine_chunks().to_batches()[0]
        keys = np.frombuffer(b"".join(rows.column("key").to_pylist()), ">u4").reshape(-1, DEPTH)[:, 0]
        sketches = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint8).reshape(len(keys), -1)
        trees, nodes = rows.column("tree").to_numpy(), rows.column("node").to_numpy()
        for gap in range(1, min(NEIGHBOURS + 1, len(keys))):
            at = np.flatnonzero((keys[gap:] == keys[:-gap]) & (trees[gap:] == trees[:-gap]))
            at = at[(sketches[at] == sketches[at + gap]).sum(1) >= LEAST_AGREEMENT]
            a, b = nodes[at], nodes[at + gap]
            pairs = {"a": np.minimum(a, b), "b": np.maximum(a, b)}
            yield pa.RecordBatch.from_arrays([*(pa.nulls(len(at), f.type) for f in batch.schema), *map(pa.array, pairs.values())],
                                             [*batch.schema.names, *empty])
        kept = rows.slice(max(0, rows.num_rows - NEIGHBOURS))
    if kept is not None:
        yield border(kept)


def candidate_pairs(nodes: DataFrame) -> DataFrame:
    """Distinct pairs ``(a, b)`` of nodes that are neighbours in some tree and have similar sketches."""
    order = ["tree", "key", "sketch", "node"]
    planted = nodes.select("node", "values").mapInArrow(_plant, _ROW)
    found = stored(planted.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_neighbours, f"{_ROW}, a bigint, b bigint"), "forest")
    borders = found.where("a is null").select("tree", "key", "node", "sketch")  # a few rows per partition
    across = borders.distinct().repartition(1).sortWithinPartitions(*order).mapInArrow(_neighbours, f"{_ROW}, a bigint, b bigint")
    return found.where("a is not null").select("a", "b").unionByName(across.where("a is not null").select("a", "b")).where("a < b").distinct()


def confirm(pairs: DataFrame, sets: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """The pairs whose full sets are at least ``similarity`` per cent alike."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = []
            for left, right in zip(batch.column("left"), batch.column("right"), strict=True):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (left, right))
                both = len(np.intersect1d(x, y, assume_unique=True))
                alike.append(100 * both >= similarity * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(task, "a bigint, b bigint")


def crowded_runs(nodes: DataFrame) -> DataFrame:
    """``(tree, prefix, node, n_shingles)`` of the runs in which some nodes are not neighbours."""
    prefix = F.expr(f"substring(values, {4 * DEPTH} * tree + 1, {PREFIX_BYTES})")
    rows = nodes.select("node", "n_shingles", "values", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
    rows = rows.select("tree", prefix.alias("prefix"), "node", "n_shingles")
    long = rows.groupBy("tree", "prefix").count().where(F.col("count") > NEIGHBOURS + 1).drop("count")
    return rows.join(long, ["tree", "prefix"])


def _links_between_groups(block: pa.Table) -> pa.Table:
    """Links ``(a, b)`` that join the groups of a block, or of two different blocks, of one run."""
    tree, (own, left, right) = block["tree"][0].as_py(), (block[c].to_numpy() for c in ("own", "left", "right"))
    values = np.frombuffer(b"".join(block["values"].to_pylist()), np.uint32).reshape(len(own), -1)
    sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in block["shingles"]]
    sizes = np.array([len(s) for s in sets])
    vocabulary, codes = np.unique(np.concatenate(sets), return_inverse=True)
    codes = np.split(codes, np.cumsum(sizes)[:-1])
    held, group, links = np.zeros(len(vocabulary), bool), block["component"].to_numpy().copy(), []
    for i in range(len(own) - 1):
        others = i + 1 + np.flatnonzero((group[i + 1:] != group[i]) & ((own[i + 1:] != own[i]) | (left[i] == right[i])))
        same = values[others] == values[i]
        met = (same[:, :tree * DEPTH:DEPTH] & same[:, 1:tree * DEPTH:DEPTH]).any(1)  # in the run of an earlier tree
        others = others[~met & (same.sum(1) >= LEAST_AGREEMENT)]
        if not len(others):
            continue
        held[codes[i]] = True
        both = np.add.reduceat(held[np.concatenate([codes[j] for j in others])], np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
        held[codes[i]] = False
        joined = np.unique(group[others[100 * both >= SIMILARITY * (sizes[i] + sizes[others] - both)]])
        links += [(group[i], other) for other in joined]
        group[np.isin(group, joined)] = group[i]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def links_in_runs(runs: DataFrame, groups: DataFrame, nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between components of ``groups`` that hold similar nodes of one run."""
    rows = runs.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    load = F.sum(F.col("n_shingles") + NODE_SHINGLES)
    open_runs = rows.groupBy("tree", "prefix").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.ceil(load / BLOCK).alias("blocks"))
    rows = rows.join(open_runs.where("low < high").drop("low", "high"), ["tree", "prefix"]).withColumn("own", F.expr("pmod(xxhash64(node), blocks)"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    rows = rows.withColumn("left", F.least("own", "other")).withColumn("right", F.greatest("own", "other"))
    full = rows.join(nodes.select("node", "values"), "node").join(sets, "node")
    full = full.select("tree", "prefix", "left", "right", "own", "component", "values", "shingles")
    return full.groupBy("tree", "prefix", "left", "right").applyInArrow(_links_between_groups, "a bigint, b bigint")


def _sets_of(docs: DataFrame) -> DataFrame:
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(batch.column("text"))
            yield pa.RecordBatch.from_pydict({"node": pa.array([node_of(s) for s in sets], pa.int64()),
                                              "shingles": pa.array([s.tobytes() for s in sets], pa.binary())})

    return docs.select("text").mapInArrow(task, "node bigint, shingles binary")


def group_documents(docs: DataFrame) -> DataFrame:
    """One row per document: ``text_hash``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` of its group) and ``kept``.

    Rows without an id are grouped only with equal sets, and lead no group that has other rows.
    """
    summary = stored(summarise(docs), "summaries")
    nodes = stored(summary.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("values").alias("values"),
                                                                            F.first("n_shingles").alias("n_shingles")), "nodes")
    pairs, runs = stored(candidate_pairs(nodes), "pairs"), stored(crowded_runs(nodes), "runs")
    involved = pairs.select(F.explode(F.array("a", "b")).alias("node")).union(runs.select("node")).distinct().join(nodes.select("node", "doc_id"), "node")
    texts = docs.select("doc_id", "text").join(involved.select("doc_id").distinct(), "doc_id", "left_semi")
    sets = stored(_sets_of(texts).dropDuplicates(["node"]), "sets")
    groups = connected_components(confirm(pairs, sets))
    wider = connected_components(links_in_runs(runs, groups, nodes, sets)).select(F.col("node").alias("component"), F.col("component").alias("wider"))
    placed = nodes.select("node", "doc_id").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    placed = placed.join(wider, "component", "left").withColumn("component", F.coalesce("wider", "component"))
    leaders = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_node = stored(placed.join(leaders, "component").select("node", "component_id"), "groups")
    found = summary.join(of_node, "node", "left")
    leader = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select("doc_id", "text_hash", "n_shingles", leader.alias("component_id"), F.col("doc_id").eqNullSafe(leader).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with one of each group, all columns kept; repeated rows are one document."""
    keys = ["id", "text_hash"]  # the join and the removal of repeated rows share one shuffle of the texts by these
    kept = group_documents(docs).where("kept").select(id_text(F.col("doc_id")).alias("id"), "text_hash").distinct()
    rows = docs.select(F.struct("*").alias("row"), id_text(F.col("doc_id")).alias("id"), F.xxhash64("text").alias("text_hash"))
    return rows.join(kept, keys, "left_semi").dropDuplicates(keys).select("row.*")
