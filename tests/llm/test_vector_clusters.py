"""Clusters against plain rounds in whole numbers, and the bound on moved centroids against sampled points."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from tracklane.llm import storage, vector_clusters


def _vectors(n: int, size: int, spread: float) -> list[list[float]]:
    """Made-up vectors around a few centres."""
    rng = np.random.default_rng(4)
    centres = rng.normal(0, 1, (6, size))
    return (centres[rng.integers(0, 6, n)] + rng.normal(0, spread, (n, size))).tolist()


def _plain(rows: list[tuple], size: int, clusters: int, rounds: int) -> tuple[dict, list]:
    kept = [(k, [math.floor(1024 * x) for x in v]) for k, v in rows if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in order[:clusters]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centres))
    for _ in range(rounds):
        groups = [[] for _ in centres]
        for _, v in kept:
            groups[nearest(v)[1]].append(v)
        centres = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centres)]
    return sorted((repr(k), *nearest(v)[::-1]) for k, v in kept), centres


@pytest.mark.parametrize("spread", [0.2, 1.5])
def test_clusters_equal_plain_rounds(spark, spread):
    storage.ship(spark)
    size, vectors = 5, _vectors(700, 5, spread)
    odd = [None, [], [1.0] * 4, [1.0] * 6, [1.0, None, 1.0, 1.0, 1.0], [math.nan] * 5, [math.inf] * 5, [0.0] * 5, [0.0] * 5]
    rows = [*enumerate(vectors + odd), (None, vectors[0]), (3, vectors[3])]
    frame = spark.createDataFrame([(k, v, "clash") for k, v in rows], "vec_id long, embedding array<float>, cluster string")
    rows = [(r.vec_id, r.embedding) for r in frame.collect()]  # as single-precision numbers
    want, centres = _plain(rows, size, 8, 10)
    found, centroids = vector_clusters.cluster(frame.repartition(4), size=size)
    assert centroids.tolist() == centres
    assert sorted((repr(r.vec_id), r.cluster, r.distance) for r in found.collect()) == want


def test_few_and_no_vectors(spark):
    storage.ship(spark)
    frame = spark.createDataFrame([(1, [0.5, 1.0]), (2, [9e30, 0.0])], "vec_id long, embedding array<double>")
    found, centroids = vector_clusters.cluster(frame, size=2)
    assert {r.distance for r in found.collect()} == {0} and centroids.max() == vector_clusters.LARGEST
    assert vector_clusters.cluster(frame.limit(0), size=2)[0].count() == 0


def test_moved_centroid_comes_no_closer_than_the_bound():
    rng = np.random.default_rng(8)
    tighter = 0
    for _ in range(300):
        centre, old, new = rng.normal(0, 3, (3, 4))
        new, radius = old + (new - old) * 0.3, rng.uniform(0, 3)
        ways = rng.normal(0, 1, (400, 4))
        points = centre + radius * ways / np.linalg.norm(ways, axis=1, keepdims=True)
        gained = np.linalg.norm(points - old, axis=1) - np.linalg.norm(points - new, axis=1)
        bound = vector_clusters.closer(centre, radius, old, new)
        assert gained.max() <= bound + 1e-9 and bound <= np.linalg.norm(new - old) + 1e-9
        tighter += bound < 0.8 * np.linalg.norm(new - old)
    assert tighter > 100


def test_bounds_spare_most_comparisons(spark):
    storage.ship(spark)
    frame = spark.createDataFrame(list(enumerate(_vectors(2000, 16, 0.1))), "vec_id long, embedding array<double>")
    state = vector_clusters.whole_points(frame, "vec_id", "embedding", 16)
    centroids = vector_clusters.first_centroids(state)
    spheres = vector_clusters.Spheres(centroids, np.zeros(8), centroids)
    state = vector_clusters._store(state, spheres)
    moved, radius, _ = vector_clusters._totals(state, spheres)
    compared = vector_clusters._totals(state, vector_clusters.Spheres(centroids, radius, centroids + 3))[2]
    assert compared < 1000 and moved.shape == centroids.shape
