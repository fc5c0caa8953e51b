"""Exact k-means over stored vectors that skips most distance computations.

Vectors, centroids and distances are whole numbers, so every machine and every
partitioning gives the same clusters.  A stored state table holds each vector's
cluster and a lower bound of its distance to all other centroids, as of some
round.  The vectors of a cluster lie in a sphere.  When a centroid has moved
since, planar geometry bounds how much closer it can have come to any point of
that sphere, which is often far less than it has moved, and the lower bounds
are loosened by that much only.  A vector that is still nearer to its own
centroid keeps it; only the others are compared with every centroid.

The state is only read between the rounds that write it anew, so a lost
executor costs no more than its tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklane.llm import storage

SIZE = 64
CLUSTERS = 8
ROUNDS = 10
SCALE = 1024
SEED = 3
# rounds that store the state anew; the centroids move most in the first ones
STORED = (0, 2, 4, 8)
# larger components count as this much, so that sums of squares fit into 64 bits
LARGEST = 2**27
# spares the bounds from rounding errors
MARGIN = 1e-9

STATE = "id long, point array<int>, home int, others double"


@dataclass
class Spheres:
    """Where the centroids were when the state was stored, how far their vectors lay, and where they are now."""

    stored: np.ndarray
    radius: np.ndarray
    centroids: np.ndarray

    def loosening(self) -> np.ndarray:
        """How much closer any other centroid can have come to the vectors of each cluster."""
        out = np.zeros(len(self.stored))
        for i, (centre, radius) in enumerate(zip(self.stored.astype(float), self.radius)):
            for j, (old, new) in enumerate(zip(self.stored.astype(float), self.centroids.astype(float))):
                if i != j:
                    out[i] = max(out[i], closer(centre, radius, old, new))
        return out


def closer(centre: np.ndarray, radius: float, old: np.ndarray, new: np.ndarray) -> float:
    """The most by which a move from ``old`` to ``new`` can shorten the distance to a point of a sphere.

    Seen from the middle of the move, a point at angle a to its direction
    comes closer by at most the length of the move times cos(a).  In the plane
    through the move and the sphere's centre, the smallest such angle is the
    centre's own less the half-angle under which the sphere appears.
    """
    move = float(np.linalg.norm(new - old))
    away = centre - (old + new) / 2
    far = float(np.linalg.norm(away))
    if not move or far <= radius:
        return move
    angle = np.arccos(np.clip(away @ (new - old) / (far * move), -1, 1)) - np.arcsin(radius / far)
    return move * float(np.clip(np.cos(max(angle, 0.0)), 0, 1))


def _distances(points: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    away = points - centroid
    return np.einsum("ij,ij->i", away, away)


def _assign(batch: pa.RecordBatch, spheres: Spheres, loosening: np.ndarray) -> tuple:
    """Points of a batch, each with its nearest centroid, its distance, a lower bound to all others, and
    whether it was compared with every centroid."""
    centroids = spheres.centroids
    points = batch.column("point").flatten().to_numpy().astype(np.int64).reshape(len(batch), -1)
    home = batch.column("home").to_numpy().astype(np.int64)
    others = batch.column("others").to_numpy() - loosening[home]
    distance = _distances(points, centroids[home])
    unsure = np.flatnonzero(np.sqrt(distance) * (1 + MARGIN) >= others * (1 - MARGIN))
    if len(unsure):
        all_of = np.stack([_distances(points[unsure], c) for c in centroids], axis=1)
        home[unsure] = all_of.argmin(axis=1)  # the first of equal ones
        distance[unsure] = all_of.min(axis=1)
        np.put_along_axis(all_of, home[unsure][:, None], np.iinfo(np.int64).max, axis=1)
        others = others.copy()
        others[unsure] = np.sqrt(all_of.min(axis=1))
    return points, home, distance, others, unsure


def _over(state: DataFrame, spheres: Spheres, schema: str, result) -> DataFrame:
    """Assign every vector of ``state``; ``result(batch, ...)`` makes a batch of ``schema`` of each batch."""
    loosening = spheres.loosening()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield result(batch, *_assign(batch, spheres, loosening))

    return state.mapInArrow(run, schema)


def whole_points(vectors: DataFrame, key: str, vector: str, size: int = SIZE, scale: int = SCALE) -> DataFrame:
    """The state before the first round: vectors of ``size`` finite components in whole numbers, without a cluster."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.equal(pc.list_value_length(batch.column(1)), size).fill_null(False))
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), size)
            keep = np.isfinite(values).all(axis=1)
            points = np.clip(np.floor(values[keep] * scale), -LARGEST, LARGEST).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(points) + 1) * size, pa.int32()), pa.array(points.ravel()))
            ids = batch.column(0).filter(pa.array(keep))
            none = pa.array(np.zeros(len(points), np.int32)), pa.array(np.full(len(points), -np.inf))
            yield pa.RecordBatch.from_arrays([ids, lists, *none], names=["id", "point", "home", "others"])

    return vectors.select(F.col(key).cast("long"), F.col(vector).cast("array<double>")).mapInArrow(run, STATE)


def first_centroids(points: DataFrame, clusters: int = CLUSTERS, seed: int = SEED) -> np.ndarray:
    """The points whose seeded id has the smallest hash."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"), 256)
    rows = points.orderBy(draw, "point").limit(clusters).select("point").collect()
    return np.array([r.point for r in rows], np.int64)


def _store(state: DataFrame, spheres: Spheres) -> DataFrame:
    def result(batch: pa.RecordBatch, points, home, distance, others, unsure) -> pa.RecordBatch:
        columns = [batch.column("id"), batch.column("point"), pa.array(home.astype(np.int32)), pa.array(others)]
        return pa.RecordBatch.from_arrays(columns, names=["id", "point", "home", "others"])

    return storage.store(_over(state, spheres, STATE, result), "vectors")


def _totals(state: DataFrame, spheres: Spheres) -> tuple[np.ndarray, np.ndarray, int]:
    """The moved centroids, the radius of every cluster, and how many vectors were compared with every centroid."""
    count = len(spheres.centroids)

    def result(batch: pa.RecordBatch, points, home, distance, others, unsure) -> pa.RecordBatch:
        rows = []
        for c in np.unique(home):
            mine = home == c
            rows.append((c, int(mine.sum()), int(distance[mine].max()), int(np.isin(np.flatnonzero(mine), unsure).sum()), points[mine].sum(axis=0)))
        kinds = pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())
        columns = [pa.array(list(x), kind) for x, kind in zip(zip(*rows), kinds)]
        return pa.RecordBatch.from_arrays(columns, names=["home", "n", "far", "unsure", "sums"])

    found = _over(state, spheres, "home int, n long, far long, unsure long, sums array<long>", result)
    size = spheres.centroids.shape[1]
    sums = F.array(*[F.sum(F.col("sums")[k].cast("decimal(38,0)")) for k in range(size)])
    rows = found.groupBy("home").agg(
        F.sum("n").alias("n"), F.max("far").alias("far"), F.sum("unsure").alias("unsure"), sums.alias("sums")
    ).collect()
    moved, radius = spheres.centroids.copy(), np.zeros(count)
    for r in rows:  # one row per cluster; a cluster without vectors stays where it is
        moved[r.home] = [int(s) // r.n for s in r.sums]
        radius[r.home] = np.sqrt(float(r.far)) * (1 + MARGIN)
    return moved, radius, sum(r.unsure for r in rows)


def cluster(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", size: int = SIZE, clusters: int = CLUSTERS,
    rounds: int = ROUNDS, scale: int = SCALE, seed: int = SEED,
) -> tuple[DataFrame, np.ndarray]:
    """``key, cluster, distance`` (squared) of every vector, and the final centroids.

    Vectors of another size, or with a missing or infinite component, are left
    out; components beyond LARGEST count as LARGEST.  With fewer vectors than
    clusters there is one cluster per vector, and none without vectors.
    Repeated rows and rows without a key are clustered like any other.
    """
    state = whole_points(vectors, key, vector, size, scale)
    centroids = first_centroids(state, clusters, seed)
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], f"`{key}` long, cluster int, distance long"), centroids
    spheres = Spheres(centroids, np.zeros(len(centroids)), centroids)
    for turn in range(rounds):
        if turn in STORED:
            state = _store(state, spheres)
            spheres = Spheres(spheres.centroids, np.full(len(centroids), np.inf), spheres.centroids)
            moved, radius, _ = _totals(state, spheres)
            spheres.radius = radius
        else:
            moved, _, _ = _totals(state, spheres)
        spheres = Spheres(spheres.stored, spheres.radius, moved)

    def result(batch: pa.RecordBatch, points, home, distance, others, unsure) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(home.astype(np.int32)), pa.array(distance)], names=[key, "cluster", "distance"]
        )

    return _over(state, spheres, f"`{key}` long, cluster int, distance long", result), spheres.centroids


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster and distance of every vector, with the spread of its cluster and of all, and its centroid's checksum."""
    found, centroids = cluster(storage.read(spark, folder, "embeddings"))
    found = storage.store(found, "clusters")
    spread = {r.cluster: r.spread for r in found.groupBy("cluster").agg(F.sum("distance").alias("spread")).collect()}
    of_cluster = F.array(*[F.lit(spread.get(c, 0)).cast("long") for c in range(len(centroids))])
    names = F.array(*[F.sha2(F.lit(",".join(map(str, c))).cast("binary"), 256) for c in centroids.tolist()])
    return found.select(
        "vec_id", "cluster", "distance",
        F.get(of_cluster, F.col("cluster")).cast("long").alias("cluster_inertia"),
        F.lit(sum(spread.values())).cast("long").alias("inertia"),
        F.get(names, F.col("cluster")).cast("string").alias("centroid_sha256"),
    )
