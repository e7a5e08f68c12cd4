"""Exact k-means clustering of whole-number vectors with bounded search.

For each vector the search remembers the two nearest centroids, an upper bound
of the distance to the nearest and a lower bound of the distance to all others.
When centroids move, bounds widen by as much; only where they meet are
distances computed again. That search starts from the closer of the two
remembered centroids and goes through its neighbours in order of distance. It
ends where the triangle inequality shows that no centroid further out can be
among the two nearest; every find shrinks that ball.

Bounds are floating-point numbers with a margin, but what they leave open is
decided by whole-number distances, so results are exact, ties included.

Rounds pass no state from one to the next: a task takes its vectors through all
centroids so far. The bounds make this cheap, much cheaper than moving two
bounds and two centroid numbers per vector through a shuffle in every round,
and a lost executor costs nothing but its own share of the current round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored

#: What rounding may add to a bound, as a share and as a distance.
MARGIN = 1e-9, 1e-6


def _squared(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    gaps = vectors - centroids
    return np.einsum("ij,ij->i", gaps, gaps)


class Search:
    """Keeps every vector of a block with its nearest centroid while centroids move."""

    def __init__(self, vectors: np.ndarray, centroids: np.ndarray):
        self.vectors, self.centroids = vectors, centroids
        self.first = np.zeros(len(vectors), np.int64)
        self.second = np.full(len(vectors), min(1, len(centroids) - 1))
        self.upper, self.lower = np.empty((2, len(vectors)))
        self._look_up(np.arange(len(vectors)))

    def move(self, centroids: np.ndarray) -> None:
        """Assign the vectors to the nearest of the moved ``centroids``."""
        if len(centroids) == 1:
            self.centroids = centroids
            return
        moved = np.sqrt(_squared(centroids, self.centroids)) * (1 + MARGIN[0])
        self.centroids = centroids
        furthest = np.argmax(moved)
        others = np.where(self.first == furthest, np.delete(moved, furthest).max(), moved[furthest])
        self.upper += moved[self.first] + MARGIN[1]
        self.lower -= others + MARGIN[1]
        self._look_up(np.flatnonzero(self.upper >= self.lower))

    def distances(self) -> np.ndarray:
        """Squared distance of every vector to its centroid."""
        return _squared(self.vectors, self.centroids[self.first])

    def _look_up(self, rows: np.ndarray) -> None:
        """Find the two nearest centroids of the given vectors, the smaller number first in a tie."""
        if len(self.centroids) == 1 or not len(rows):
            return
        vectors = self.vectors[rows]
        near, next_ = self.first[rows], self.second[rows]
        near_d, next_d = _squared(vectors, self.centroids[near]), _squared(vectors, self.centroids[next_])
        swap = (next_d < near_d) | ((next_d == near_d) & (next_ < near))
        near, next_ = np.where(swap, next_, near), np.where(swap, near, next_)
        near_d, next_d = np.where(swap, next_d, near_d), np.where(swap, near_d, next_d)

        between = np.sqrt(((self.centroids[:, None] - self.centroids) ** 2).sum(axis=2))
        order = np.argsort(between, axis=1, kind="stable")
        start, known, reach = near.copy(), next_.copy(), np.sqrt(near_d)
        inside = np.arange(len(rows))
        for place in range(len(self.centroids)):
            other = order[start[inside], place]
            ball = (reach[inside] + np.sqrt(next_d[inside])) * (1 + MARGIN[0]) + MARGIN[1]
            open_ = between[start[inside], other] <= ball
            inside, other = inside[open_], other[open_]
            if not len(inside):
                break
            fresh = (other != start[inside]) & (other != known[inside])
            at, c = inside[fresh], other[fresh]
            d = _squared(vectors[at], self.centroids[c])
            best = (d < near_d[at]) | ((d == near_d[at]) & (c < near[at]))
            better = ~best & ((d < next_d[at]) | ((d == next_d[at]) & (c < next_[at])))
            b = at[best]
            next_[b], next_d[b] = near[b], near_d[b]
            near[b], near_d[b] = c[best], d[best]
            next_[at[better]], next_d[at[better]] = c[better], d[better]
        self.first[rows], self.second[rows] = near, next_
        self.upper[rows], self.lower[rows] = np.sqrt(near_d), np.sqrt(next_d)


def _searches(batches: Iterator[pa.RecordBatch], history: list[np.ndarray]) -> Iterator[tuple[pa.RecordBatch, Search]]:
    """Every batch with its vectors taken through all centroids of ``history``."""
    for batch in batches:
        if len(batch):
            vectors = batch["components"].flatten().to_numpy().reshape(len(batch), -1)
            search = Search(vectors, history[0])
            for centroids in history[1:]:
                search.move(centroids)
            yield batch, search


def _means(vectors: DataFrame, history: list[np.ndarray]) -> np.ndarray:
    """The next centroids: floored means, and the old one where a cluster is empty."""
    k, width = history[0].shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(k, np.int64), np.zeros((k, width), np.int64)
        for _, search in _searches(batches, history):
            counts += np.bincount(search.first, minlength=k)
            for c in range(k):
                sums[c] += search.vectors[search.first == c].sum(axis=0)
        yield pa.record_batch([pa.array(range(k)), pa.array(counts), pa.array(list(sums))], ["cluster", "n", "sums"])

    parts = vectors.mapInArrow(run, "cluster long, n long, sums array<long>")
    totals = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("sums")[i]) for i in range(width))).alias("sums"))
    centroids = history[-1].copy()
    for row in totals.where("n > 0").collect():
        centroids[row.cluster] = [total // row.n for total in row.sums]
    return centroids


def centroid_clusters(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """Cluster ``vectors`` around ``k`` centroids and return every vector's cluster.

    ``vectors`` has ``vec_id`` and ``components``, arrays of whole numbers of one
    length; rows where either is null take no part. Clustering starts from the ``k`` vectors whose
    SHA-256 of ``seed:vec_id`` is smallest (all, if there are fewer). Each round
    assigns vectors to their nearest centroid, the smaller number in a tie, and
    moves centroids to the floored means; one without vectors stays.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``
    and ``inertia`` (its sum over the cluster and over all) and ``centroid``.
    Rows that repeat an id count and return each. Exact while squared distances
    and all sums stay below 2**63.
    """
    spark = vectors.sparkSession
    vectors = stored(vectors.select("vec_id", "components").dropna(), "vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(order, "components").limit(k).collect()
    history = [np.array([row.components for row in first], np.int64)]
    for _ in range(rounds if first else 0):
        history.append(_means(vectors, history))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, search in _searches(batches, history):
            columns = [batch["vec_id"], pa.array(search.first, pa.int32()), pa.array(search.distances())]
            yield pa.record_batch(columns, ["vec_id", "cluster", "distance"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    assigned = stored(vectors.mapInArrow(run, f"vec_id {kind}, cluster int, distance long"), "clusters")
    sums = {row.cluster: row.d for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}
    clusters = [(c, d, sum(sums.values()), history[-1][c].tolist()) for c, d in sums.items()]
    about = spark.createDataFrame(clusters, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    # One row per centroid, so k bounds what is broadcast.
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", *about.columns[1:])
