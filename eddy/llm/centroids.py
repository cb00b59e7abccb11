"""Cluster vectors around centroids, comparing a vector with all of them only where needed.

Vectors are turned into whole numbers, so every sum, mean and distance is exact and does
not depend on how the rows are dealt to tasks. Between rounds each vector keeps a lower
bound on its distance to every centroid but its own. When the centroids have moved, that
bound is loosened by how much nearer a moved centroid can have come to any vector of the
cluster. Seen from where the centroid was, the cluster lies within a cone; a move aside of
the cone, or away from it, brings the centroid nearer by less than the length of the move.
Vectors whose own centroid is then not clearly the nearest are compared with all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.session import stored

SCALE = 64  # a component x becomes the whole number floor(64 * x)
_STATE = "vec_id long, x array<long>, cluster int, distance long, others double"
_FIELDS = ["vec_id", "x", "cluster", "distance", "others"]
# Bounds are rounded numbers: a vector keeps its cluster unseen only beyond this margin.
_MARGIN = 1e-6


def whole_vectors(vectors: DataFrame, dimensions: int, column: str = "embedding") -> DataFrame:
    """vec_id and whole-number vector ``x`` of the rows with exactly ``dimensions`` finite entries."""
    x = F.col(column)
    good = (F.size(x) == dimensions) & F.forall(x, lambda c: F.coalesce(
        ~F.isnan(c) & (F.abs(c) != float("inf")), F.lit(False)))
    return vectors.where(F.coalesce(good, F.lit(False))).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform(x, lambda c: F.floor(c.cast("double") * SCALE)).alias("x"))


def first_centroids(vectors: DataFrame, clusters: int) -> np.ndarray:
    """The vectors whose ids have the smallest sha256 of ``1:<vec_id>``, in that order."""
    order = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    return np.array([r["x"] for r in vectors.orderBy(order).limit(clusters).collect()], np.int64)


def loosening(before: np.ndarray, after: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """How much nearer any centroid but its own can have come to a vector of each cluster.

    ``radius`` bounds the distance of a cluster's vectors to its centroid in ``before``. For
    a vector v and a centroid that moves from p to q, |v - q| >= |v - p| - |q - p| cos(a), a
    being the angle at p between v and q: the distance is convex in q. The smallest such
    angle is the one to the cluster's centre less half the cone's opening.
    """
    result = np.full(len(before), -np.inf)
    moved = (after - before).astype(float)
    length = np.sqrt((moved**2).sum(axis=1))
    for own, centre in enumerate(before):
        toward = (centre - before).astype(float)
        away = np.sqrt((toward**2).sum(axis=1))
        apart = (length > 0) & (away > radius[own])  # else the cone opens on all sides
        cosine = (moved * toward).sum(axis=1) / np.where(apart, length * away, 1)
        opening = np.arcsin(np.minimum(radius[own] / np.where(away > 0, away, 1), 1))
        angle = np.maximum(np.arccos(np.clip(cosine, -1, 1)) - opening, 0)
        nearer = np.where(apart, length * np.cos(angle), length)
        nearer[own] = -np.inf
        result[own] = nearer.max()
    return result


def _assigned(x: np.ndarray, centroids: np.ndarray, cluster: np.ndarray,
              others: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Exact nearest centroids: cluster, squared distance, bound on the others, and how many
    vectors were compared with all. ``cluster`` is -1 where nothing is known yet."""
    cluster, others = cluster.copy(), others.copy()
    distance = ((x - centroids[np.maximum(cluster, 0)]) ** 2).sum(axis=1)
    unclear = np.flatnonzero((cluster < 0) | (np.sqrt(distance) * (1 + _MARGIN) + _MARGIN >= others))
    if len(unclear):
        every = np.stack([((x[unclear] - c) ** 2).sum(axis=1) for c in centroids], axis=1)
        best = every.argmin(axis=1)  # the first of equals
        rows = np.arange(len(unclear))
        cluster[unclear], distance[unclear] = best, every[rows, best]
        if len(centroids) > 1:
            far = every.astype(float)
            far[rows, best] = np.inf
            others[unclear] = np.sqrt(far.min(axis=1))
        else:
            others[unclear] = np.inf
    return cluster, distance, others, len(unclear)


def assign(state: DataFrame, centroids: np.ndarray, loosened: np.ndarray | None = None) -> DataFrame:
    """Give every vector of ``state`` its nearest centroid, ties to the smaller number."""
    shared = state.sparkSession.sparkContext.broadcast((centroids, loosened))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids, loosened = shared.value
        for batch in batches:
            if not len(batch):
                continue
            x = batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
            cluster = batch["cluster"].to_numpy(zero_copy_only=False)
            others = batch["others"].to_numpy(zero_copy_only=False)
            if loosened is not None:
                others = others - loosened[cluster]
            cluster, distance, others, _ = _assigned(x, centroids, cluster, others)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["x"], pa.array(cluster, pa.int32()),
                 pa.array(distance, pa.int64()), pa.array(others)], _FIELDS)

    return state.select(*_FIELDS).mapInArrow(run, _STATE)


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3,
                    dimensions: int = 64) -> DataFrame:
    """Cluster the rows of ``vectors`` (vec_id, embedding) in a fixed number of rounds.

    Only vectors with exactly ``dimensions`` finite entries take part; their entries times 64
    should stay below 2**27, so that squared distances fit in 64 bits. Each round assigns
    every vector to its nearest centroid and moves every centroid that has vectors to the
    floor of their mean; then vectors are assigned once more. Returns vec_id, cluster,
    distance (squared), cluster_inertia, inertia and centroid, one row for each row taken;
    repeated rows count each, and an empty table gives an empty one. With fewer rows than
    clusters there are as many clusters as rows.
    """
    whole = stored(whole_vectors(vectors, dimensions).select(
        "*", F.lit(-1).alias("cluster"), F.lit(0).cast("long").alias("distance"),
        F.lit(0.0).alias("others")), "whole-vectors")
    centroids, state, loosened = first_centroids(whole, clusters), whole, None
    if not len(centroids):
        centroids = np.zeros((1, dimensions), np.int64)
    for _ in range(rounds):
        state = stored(assign(state, centroids, loosened), "clustered-vectors")
        # One row for each cluster: its size, radius and the sum of every component.
        sums = state.groupBy("cluster").agg(F.count("*"), F.max("distance"), *[
            F.sum(F.col("x")[i]) for i in range(dimensions)]).collect()
        moved, radius = centroids.copy(), np.zeros(len(centroids))
        for number, count, farthest, *total in sums:
            moved[number] = [part // count for part in total]
            radius[number] = np.sqrt(farthest) * (1 + _MARGIN)
        loosened = loosening(centroids, moved, radius)
        centroids = moved
    final = stored(assign(state, centroids, loosened).drop("x", "others"), "clustered-vectors")
    inertia = {r["cluster"]: r["sum"] for r in final.groupBy("cluster").agg(
        F.sum("distance").alias("sum")).collect()}
    about = final.sparkSession.createDataFrame(
        [(i, inertia.get(i, 0), sum(inertia.values()), c.tolist()) for i, c in enumerate(centroids)],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return final.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
