"""Clustering against plain whole-number k-means."""

import hashlib

import numpy as np
import pytest

from tallyclock.llm.centroids import Search, centroid_clusters

VECTORS = "vec_id long, components array<long>, cluster string, n int"


def slow_clusters(rows, k, rounds):
    rows = [(i, v) for i, v in rows if i is not None and v is not None]
    vectors = np.array([v for _, v in rows])
    order = sorted(range(len(rows)), key=lambda r: (hashlib.sha256(f"3:{rows[r][0]}".encode()).hexdigest(), rows[r][1]))
    centroids = vectors[order[:k]].copy()
    for _ in range(rounds):
        nearest = ((vectors[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        for c in set(nearest):
            members = vectors[nearest == c]
            centroids[c] = members.sum(axis=0) // len(members)
    squared = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    nearest, distance = squared.argmin(axis=1), squared.min(axis=1)
    return sorted(
        (i, int(c), int(d), int(distance[nearest == c].sum()), int(distance.sum()), centroids[c].tolist())
        for (i, _), c, d in zip(rows, nearest, distance)
    )


@pytest.mark.parametrize("spread, k", [(3, 8), (400, 5), (0, 3), (50, 1)])
def test_matches_plain_clustering(spark, spread, k):
    """Small spreads make many ties, none at all makes all vectors equal."""
    rng = np.random.default_rng(spread)
    rows = [(i, rng.integers(-spread, spread + 1, 6).tolist()) for i in range(400)]
    rows += [(7, rows[7][1]), (7, [spread] * 6), (None, [0] * 6), (900, None)]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], VECTORS)
    found = sorted(tuple(r) for r in centroid_clusters(table, k, 6).collect())
    assert found == slow_clusters(rows, k, 6)


def test_fewer_vectors_than_centroids(spark):
    rows = [(1, [5, 5]), (2, [9, 9])]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], VECTORS)
    assert sorted(r.distance for r in centroid_clusters(table, 8, 3).collect()) == [0, 0]
    assert centroid_clusters(table.limit(0)).count() == 0


def test_bounds_save_distances():
    rng = np.random.default_rng(1)
    centres = rng.integers(-9000, 9000, (8, 16))
    vectors = np.repeat(centres, 100, axis=0) + rng.integers(-9, 9, (800, 16))
    search = Search(vectors, centres)
    looked_up = []
    search._look_up = looked_up.append
    search.move(centres + 1)
    assert not len(looked_up[0])
