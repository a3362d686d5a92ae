"""Connected components of a graph that stays in Spark."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.config import materialize


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the edges of each batch by one edge from every node to the smallest it is connected with there."""
    for batch in batches:
        ends = np.stack([batch.column(c).to_numpy() for c in ("a", "b")])
        nodes, places = np.unique(ends, return_inverse=True)
        a, b = places.reshape(2, -1)
        root = np.arange(len(nodes))
        while len(a):
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            np.minimum.at(root, high, low)
            while (root[root] != root).any():
                root = root[root]
            open_edges = root[a] != root[b]
            a, b = a[open_edges], b[open_edges]
        led = np.flatnonzero(root != np.arange(len(nodes)))
        yield pa.RecordBatch.from_pydict({"a": nodes[root[led]], "b": nodes[led]})


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Hang the larger (or else the smaller and equal) neighbours of every node under the smallest of all."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else edges.select(
        F.col("b").alias("a"), F.col("a").alias("b"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("node"), F.least("node", "least").alias("least"))
    hung = both.join(least, F.col("a") == F.col("node"))
    hung = hung.where(F.col("b") > F.col("a")).select(F.col("least").alias("a"), "b") if large else (
        hung.select(F.col("least").alias("a"), F.explode(F.array("a", "b")).alias("b")))
    return hung.where(F.col("a") < F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node with an edge; the component is its smallest node.

    ``edges`` has the long columns ``a`` and ``b``.  Tasks first shrink their own
    edges to trees; then alternating large and small stars merge these in a number
    of steps that grows with the logarithm of the graph.
    """
    edges = materialize(edges.mapInArrow(_forest, "a bigint, b bigint").distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        edges = materialize(_star(_star(edges, large=True), large=False))
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(
        edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
