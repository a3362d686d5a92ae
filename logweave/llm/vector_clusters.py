"""Clustering vectors around centroids, without measuring every distance in every round.

Components are turned into whole numbers first, so all distances, sums and ties are exact.

Each vector keeps, for every centroid, the last distance measured and the round it dates
from.  All earlier positions of the centroids are kept too.  In a later round the centroid
has moved by the distance between its position then and now, in a straight line, so the
stored distance can be off by at most that much.  That is less than the sum of its moves in
between.  Only centroids that may still be nearest are measured again.

Vectors of another length, or with a null, infinite or undefined component, are left out.
Equal vectors are treated alike.  With fewer vectors than centroids, each starts one.
Components must stay below two million in size, so that squared distances fit 64 bits.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.storage import stored

STATE = "vec_id bigint, vector array<int>, cluster int, squared array<bigint>, measured array<int>"


def whole_vectors(embeddings: DataFrame, size: int = 64, scale: int = 64) -> DataFrame:
    """``(vec_id, vector)`` with components ``floor(scale * x)``, of vectors with ``size`` finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    return embeddings.where((F.size("embedding") == size) & finite).select("vec_id", whole.alias("vector"))


def first_centroids(vectors: DataFrame, k: int) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest digests, a random choice that reruns repeat."""
    chosen = vectors.orderBy(F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)).limit(k).collect()
    return np.array([r["vector"] for r in chosen], np.int64)


def _squared(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of each vector to the centroid beside it."""
    apart = vectors - centroids
    return np.einsum("ij,ij->i", apart, apart)


def reassign(vectors: np.ndarray, cluster: np.ndarray, squared: np.ndarray, measured: np.ndarray, history: np.ndarray) -> np.ndarray:
    """The nearest centroid of every vector; of equally near ones the smallest number.

    ``history[t, j]`` is centroid ``j`` in round ``t``.  ``squared`` and ``measured``, the last
    squared distances and their rounds, are brought up to date where a distance is measured.
    """
    now = len(history) - 1
    moved = np.sqrt(((history - history[now]) ** 2).sum(2))
    rows = np.arange(len(vectors))

    def measure(row: np.ndarray, centroid: np.ndarray) -> None:
        squared[row, centroid] = _squared(vectors[row], history[now, centroid])
        measured[row, centroid] = now

    def doubtful(row: np.ndarray) -> np.ndarray:
        """Which centroids may be as near as the vector's own."""
        drift = moved[measured[row], np.arange(history.shape[1])]
        distance, own = np.sqrt(squared[row]), cluster[row]
        at = np.arange(len(row))
        limit = distance[at, own] + drift[at, own]
        near = distance - drift <= (limit + 1e-6 * (1 + limit))[:, None]
        near[at, own] = False
        return near

    unsure = rows[doubtful(rows).any(1)]
    measure(unsure, cluster[unsure])
    near = doubtful(unsure)
    row, centroid = np.nonzero(near)
    measure(unsure[row], centroid)
    near[np.arange(len(unsure)), cluster[unsure]] = True
    found = cluster.copy()
    found[unsure] = np.where(near, squared[unsure], np.iinfo(np.int64).max).argmin(1)
    return found


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(-1, width)


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    ptr = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(ptr), pa.array(values.ravel(), kind))


def assign(state: DataFrame, history: np.ndarray) -> DataFrame:
    """The vectors with their nearest centroids; ``state`` comes from the last round or, at first, from :func:`whole_vectors`."""
    k, size = history.shape[1:]
    first = len(history) == 1

    def task(batches):
        for batch in batches:
            vectors = _matrix(batch.column("vector"), size)
            if first:
                squared = np.stack([_squared(vectors, c) for c in history[0]], 1)
                measured, cluster = np.zeros_like(squared), squared.argmin(1)
            else:
                squared, measured = _matrix(batch.column("squared"), k), _matrix(batch.column("measured"), k)
                cluster = reassign(vectors, batch.column("cluster").to_numpy().astype(np.int64), squared, measured, history)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vector"), pa.array(cluster, pa.int32()), _lists(squared, pa.int64()),
                 _lists(measured, pa.int32())], ["vec_id", "vector", "cluster", "squared", "measured"])

    return state.mapInArrow(task, STATE)


def moved_centroids(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid at the floor of its vectors' mean; those without vectors stay."""
    k, size = centroids.shape

    def task(batches):
        for batch in batches:
            cluster = batch.column("cluster").to_numpy()
            sums = np.zeros((k, size + 1), np.int64)  # the last one counts the vectors
            np.add.at(sums, cluster, np.pad(_matrix(batch.column("vector"), size), ((0, 0), (0, 1)), constant_values=1))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(k), pa.int32()), _lists(sums, pa.int64())], ["cluster", "sums"])

    sums = state.select("vector", "cluster").mapInArrow(task, "cluster int, sums array<bigint>").select("cluster", F.posexplode("sums"))
    total = np.zeros((k, size + 1), np.int64)
    for row in sums.groupBy("cluster", "pos").agg(F.sum("col").alias("total")).collect():  # one row per component of a centroid
        total[row["cluster"], row["pos"]] = row["total"]
    return np.where(total[:, -1:] > 0, total[:, :-1] // np.maximum(total[:, -1:], 1), centroids)


def cluster_vectors(embeddings: DataFrame, k: int = 16, rounds: int = 3, size: int = 64, scale: int = 64) -> tuple[DataFrame, np.ndarray]:
    """``(vec_id, cluster, distance)`` after ``rounds`` moves of ``k`` centroids, and the centroids; distances are squared."""
    vectors = stored(whole_vectors(embeddings, size, scale), "vectors")
    start = first_centroids(vectors, k)
    if not len(start):
        return vectors.selectExpr("vec_id", "0 as cluster", "0L as distance"), start
    history = start[None]
    state = stored(assign(vectors, history), "clusters")
    for _ in range(rounds):
        history = np.concatenate([history, moved_centroids(state, history[-1])[None]])
        state = stored(assign(state, history), "clusters")
    return distances(state, history[-1]), history[-1]


def distances(state: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``(vec_id, cluster, distance)``: each vector's squared distance to its own centroid."""
    def task(batches):
        for batch in batches:
            cluster = batch.column("cluster").to_numpy()
            found = _squared(_matrix(batch.column("vector"), centroids.shape[1]), centroids[cluster])
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("cluster"), pa.array(found)], ["vec_id", "cluster", "distance"])

    return state.select("vec_id", "vector", "cluster").mapInArrow(task, "vec_id bigint, cluster int, distance bigint")


def with_inertia(clustered: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the summed distances of each vector's cluster and of all, and the digest of its centroid's components."""
    clustered = stored(clustered, "distances")
    per_cluster = {r["cluster"]: r["sum(distance)"] for r in clustered.groupBy("cluster").sum("distance").collect()}  # one row per centroid
    rows = [(i, per_cluster.get(i, 0), sum(per_cluster.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
            for i, c in enumerate(centroids.tolist())]
    facts = clustered.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return clustered.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
