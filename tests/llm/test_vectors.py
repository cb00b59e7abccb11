"""Centroid clustering and whitening against plain numpy."""

import hashlib

import numpy as np
import pytest

from eddy.llm import centroids, whitening

NAN, INF = float("nan"), float("inf")
SCHEMA = "vec_id long, embedding array<float>, cluster string, x int"  # with names the code uses


def frame(spark, points, odd=()):
    rows = [(i, None if p is None else [None if c is None else float(c) for c in p], "a", 1)
            for i, p in [*enumerate(points), *odd]]
    return spark.createDataFrame(rows, SCHEMA)


def brute_clusters(points, clusters, rounds):
    x = {i: np.floor(64 * np.asarray(p, np.float32).astype(float)).astype(int) for i, p in enumerate(points)}
    order = sorted(x, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:clusters]
    centres, every = np.array([x[i] for i in order]), np.array([x[i] for i in range(len(points))])
    for turn in range(rounds + 1):
        away = ((every[:, None] - centres[None]) ** 2).sum(axis=2)
        nearest = away.argmin(axis=1)
        if turn < rounds:
            centres = np.array([every[nearest == i].sum(axis=0) // max(1, (nearest == i).sum())
                                if (nearest == i).any() else c for i, c in enumerate(centres)])
    return nearest, away.min(axis=1), centres


@pytest.mark.parametrize("rounds", [0, 1, 3, 8])
def test_clusters_equal_brute_force(spark, rounds):
    rand = np.random.default_rng(rounds)
    points = rand.normal(size=(6, 8))[rand.integers(0, 6, 500)] + 0.3 * rand.normal(size=(500, 8))
    points[5] = points[9] = points[11]  # repeated vectors
    points[20:60] = np.round(points[20:60])  # ties
    odd = [(9001, None), (9002, [1.0] * 7), (9003, [NAN] * 8), (9004, [None] * 8), (9005, [INF] * 8), (9006, [])]
    rows = centroids.cluster_vectors(frame(spark, points, odd), 7, rounds, 8).orderBy("vec_id").collect()
    nearest, away, centres = brute_clusters(points, 7, rounds)
    assert [r["vec_id"] for r in rows] == list(range(500))
    assert [r["cluster"] for r in rows] == nearest.tolist()
    assert [r["distance"] for r in rows] == away.tolist()
    assert all(r["inertia"] == away.sum() for r in rows)
    assert all(r["cluster_inertia"] == away[nearest == r["cluster"]].sum() for r in rows)
    assert all(r["centroid"] == centres[r["cluster"]].tolist() for r in rows)


def test_loosened_bounds_hold_and_spare_comparisons():
    rand = np.random.default_rng(1)
    centres = rand.integers(-400, 400, (12, 16))
    x = centres[rand.integers(0, 12, 4000)] + rand.integers(-60, 60, (4000, 16))
    cluster, distance, others, seen = centroids._assigned(x, centres, np.full(4000, -1), np.zeros(4000))
    assert seen == 4000
    moved = centres + rand.integers(-40, 40, centres.shape)
    radius = np.array([np.sqrt(distance[cluster == i].max()) for i in range(12)])
    loose = centroids.loosening(centres, moved, radius)
    full = np.sqrt(((moved - centres) ** 2).sum(axis=1))
    every = np.sqrt(((x[:, None] - moved[None]) ** 2).sum(axis=2))
    every[np.arange(4000), cluster] = np.inf
    assert (every.min(axis=1) >= others - loose[cluster] - 1e-6).all()
    assert all(loose[i] < np.delete(full, i).max() for i in range(12))  # less than the full drift
    again = centroids._assigned(x, moved, cluster, others - loose[cluster])
    assert (again[0] == ((x[:, None] - moved[None]) ** 2).sum(axis=2).argmin(axis=1)).all()
    assert again[3] < 400


def test_few_or_no_vectors_to_cluster(spark):
    few = centroids.cluster_vectors(frame(spark, np.eye(3)), 16, 3, 3).collect()
    assert sorted(r["cluster"] for r in few) == [0, 1, 2] and all(r["inertia"] == 0 for r in few)
    assert centroids.cluster_vectors(frame(spark, []), 16, 3, 3).count() == 0


@pytest.mark.parametrize("values", [
    [5.0, 4.0, 1.0, 0.5], [3.0] * 6, [2.0] * 3 + [1.0] * 3, [0.0] * 4 + [1.0, 2.0],
    [1e6, 1.0, 1.0 + 1e-12, 1e-6], [7.0]])
def test_directions_are_eigenvectors(values):
    turn, _ = np.linalg.qr(np.random.default_rng(2).normal(size=(len(values),) * 2))
    matrix = turn @ np.diag(values) @ turn.T
    found, vectors = whitening.principal_directions((matrix + matrix.T) / 2)
    assert np.allclose(found, sorted(values, reverse=True), rtol=0, atol=1e-14 * max(values) * 8)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-14 * max(values) * 16


def test_whitening_equals_numpy(spark):
    rand = np.random.default_rng(6)
    points = (rand.normal(size=(300, 6)) @ rand.normal(size=(6, 6))).astype(np.float32)
    points[7] = points[8]  # counts once in the fit
    odd = [(9001, None), (9003, [NAN] * 6), (9004, [1.0] * 5 + [None]), (9005, [-INF] * 6), (9006, [])]
    rows = whitening.whiten(frame(spark, points, odd), 4).orderBy("vec_id", "component").collect()
    x = np.floor(64 * points.astype(float)).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh((fit - sums / n).T @ (fit - sums / n) / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    assert [(r["vec_id"], r["component"]) for r in rows] == [(i, c) for i in range(300) for c in range(1, 5)]
    found = np.array([r["whitened"] for r in rows]).reshape(300, 4)
    expected = (x - sums / n) @ vectors[:, :4] / np.sqrt(values[:4])
    assert np.abs(found - expected * np.sign((found * expected).sum(axis=0))).max() < 1e-8
    assert [r["deviation"] for r in rows[::4]] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert all(r["n"] == n and r["identity_error"] < 1e-10 for r in rows)
    assert np.allclose([r["explained"] for r in rows[:4]], values[:4] / values.sum())


def test_whitening_of_other_lengths_and_flat_or_missing_data(spark):
    mixed = frame(spark, [[0, 1], [2, 5], [4, 1], [1, 2, 3], [3, 2, 1], [3, 2, 1]])
    found = whitening.whiten(mixed).collect()
    assert {r["vec_id"]: r["n"] for r in found} == {0: 3, 1: 3, 2: 3, 3: 2, 4: 2, 5: 2}
    assert whitening.whiten(frame(spark, [[1, 2]] * 5)).count() == 0  # nothing varies
    assert whitening.whiten(frame(spark, [])).count() == 0
