"""Quality classifier: histogram gradient-boosted trees over document statistics.

Trees are complete binary trees stored as flat arrays, so a batch of documents
descends all of them with a few numpy look-ups per level.

Null and empty texts are scored like others, by statistics that are zero.  Repeated
rows get the same score, and each of them counts in training.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logweave.llm.labelled import training_rows
from logweave.llm.statistics import COUNTS, RATIOS

FEATURES = [*COUNTS, *RATIOS]


class Trees(NamedTuple):
    """``feature`` and ``threshold`` by tree and inner node, ``value`` by tree and leaf; ``prior`` in log-odds."""

    prior: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _best_splits(binned, node, slopes, curves, nodes: int, bins: int, penalty: float):
    """Per node, the feature and bin whose split lowers the loss most; bin ``bins`` sends all rows left."""
    gain, feature, cut = np.full(nodes, 1e-6), np.zeros(nodes, int), np.full(nodes, bins)
    for f in range(binned.shape[1]):
        at = node * bins + binned[:, f]
        g, h = (np.bincount(at, w, nodes * bins).reshape(nodes, bins).cumsum(1) for w in (slopes, curves))
        total_g, total_h = g[:, -1:], h[:, -1:]
        found = g**2 / (h + penalty) + (total_g - g)**2 / (total_h - h + penalty) - total_g**2 / (total_h + penalty)
        found[(h < 1) | (total_h - h < 1)] = 0
        best = found.argmax(1)
        top = found[np.arange(nodes), best]
        better = top > gain
        gain[better], feature[better], cut[better] = top[better], f, best[better]
    return feature, cut


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 64,
              penalty: float = 1.0) -> Trees:
    """Fit log-odds of ``y`` = 1; without rows of both labels the model is their smoothed share alone."""
    prior = float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
    inner = 2**depth - 1
    if len(np.unique(y)) < 2:
        return Trees(prior, np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, x.T, strict=True)], 1)
    logit, out = np.full(len(y), prior), ([], [], [])
    for _ in range(trees):
        p = _sigmoid(logit)
        slopes, curves = y - p, p * (1 - p)
        feature, threshold = np.zeros(inner, int), np.full(inner, np.inf)
        node = np.zeros(len(y), int)
        for level in range(depth):
            first = 2**level - 1
            f, cut = _best_splits(binned, node, slopes, curves, 2**level, bins, penalty)
            feature[first:first + len(f)] = f
            threshold[first:first + len(f)] = [edges[a][b] if b < len(edges[a]) else np.inf for a, b in zip(f, cut, strict=True)]
            node = 2 * node + (binned[np.arange(len(y)), f[node]] > cut[node])
        value = rate * np.bincount(node, slopes, inner + 1) / (np.bincount(node, curves, inner + 1) + penalty)
        logit = logit + value[node]
        for kept, new in zip(out, (feature, threshold, value), strict=True):
            kept.append(new)
    return Trees(prior, *map(np.array, out))


def score(model: Trees, x: np.ndarray) -> np.ndarray:
    """Probability of label 1 for every row of ``x``."""
    logit = np.full(len(x), model.prior)
    rows = np.arange(len(x))
    for feature, threshold, value in zip(model.feature, model.threshold, model.value, strict=True):
        node = np.zeros(len(x), int)
        while len(node) and node[0] < len(feature):
            node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
        logit += value[node - len(feature)] if len(node) else 0
    return _sigmoid(logit)


def matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.stack([rows.column(c).to_numpy().astype(float) for c in FEATURES], 1)


def fit_quality(statistics: DataFrame, labels: DataFrame) -> Trees:
    """Fit on the statistics of labelled documents outside the held-out fold."""
    rows = training_rows(statistics, labels, "quality")
    return fit_trees(matrix(rows), rows["label"].to_numpy())


def score_quality(statistics: DataFrame, model: Trees) -> DataFrame:
    """``(doc_id, score)`` per row of ``statistics``: the probability that the document is of good quality."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "score": score(model, matrix(batch))})

    kind = statistics.schema["doc_id"].dataType.simpleString()
    return statistics.mapInArrow(task, f"doc_id {kind}, score double")
