"""Whiten vectors: turn them so that their components are uncorrelated and of unit variance.

The principal directions come from spectral divide-and-conquer. The polar factor of the
covariance less a shift has the eigenvalues +1 and -1, for the directions whose variance
lies above and below the shift. It gives a projector on either part, and each part is split
again until single directions remain. The polar factor is found by dynamically weighted
Halley steps with QR decompositions, which need few steps even where a variance lies close
to the shift. The directions are then sent to all tasks, which project their rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.session import stored

SCALE, OFFSET = 64, 1_000_000  # an entry c becomes the whole number floor(64 * c) + 1000000
_EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix that is not singular."""
    size = len(a)
    x = a / np.linalg.norm(a)
    try:  # a lower bound of its singular values
        low = max(1 / np.linalg.norm(np.linalg.inv(x)), _EPS)
    except np.linalg.LinAlgError:
        low = _EPS
    for _ in range(40):
        d = (4 * (1 / low**2 - 1) / low**2) ** (1 / 3) if low < 1 else 0.0
        root = np.sqrt(1 + d)
        a_ = root + np.sqrt(max(8 - 4 * d + 8 * (2 - low**2) / (low**2 * root), 0)) / 2
        b = (a_ - 1) ** 2 / 4
        c = a_ + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
        new = b / c * x + (a_ - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        new = (new + new.T) / 2
        done = np.linalg.norm(new - x) < 1e-14 * size and abs(1 - low) < 1e-12
        low = min(1.0, low * (a_ + b * low**2) / (1 + c * low**2))
        x = new
        if done:
            break
    return x


def principal_directions(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and unit eigenvectors as columns.

    A part whose variances are equal to rounding is not split: there every direction is an
    eigenvector.
    """
    whole = np.linalg.norm(covariance)

    def split(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size = len(a)
        middle = np.trace(a) / size
        if size == 1 or np.linalg.norm(a - middle * np.eye(size)) <= 4 * _EPS * max(whole, 1e-300):
            return np.diag(a).copy(), np.eye(size)
        # The mean variance has some on either side; near-misses are moved off the shift.
        polar = polar_factor(a - middle * np.eye(size))
        above = int(round((size + np.trace(polar)) / 2))
        above = min(max(above, 1), size - 1)
        projector = (polar + np.eye(size)) / 2
        # Columns of the projector span the upper part; the longest ones come first.
        order = np.argsort(-np.diag(projector), kind="stable")
        basis, _ = np.linalg.qr(projector[:, order[:above]])
        for _ in range(2):  # subspace steps clean the basis where columns were nearly parallel
            basis, _ = np.linalg.qr(projector @ basis)
        full, _ = np.linalg.qr(np.hstack([basis, np.eye(size)]))
        turned = full.T @ a @ full
        parts = [split((p + p.T) / 2) for p in (turned[:above, :above], turned[above:, above:])]
        return (np.concatenate([values for values, _ in parts]),
                np.hstack([full[:, :above] @ parts[0][1], full[:, above:] @ parts[1][1]]))

    values, vectors = split(covariance)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


class Directions(NamedTuple):
    """What whitens the vectors of one length."""

    count: int  # different vectors that it was fitted on
    sums: np.ndarray  # of their entries, less the offset
    vectors: np.ndarray  # directions as columns, divided by their deviation
    explained: np.ndarray  # share of the variance along each direction
    identity_error: float


def whole_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """vec_id and whole-number vector ``x`` of the rows that hold nothing but finite numbers."""
    x = F.col(column)
    good = (F.size(x) > 0) & F.forall(x, lambda c: F.coalesce(
        ~F.isnan(c) & (F.abs(c) != float("inf")), F.lit(False)))
    return vectors.where(F.coalesce(good, F.lit(False))).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform(x, lambda c: F.floor(c.cast("double") * SCALE) + OFFSET).alias("x"))


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and vectors, less the offset, for each length of vector in the batch."""
    starts = batch["x"].offsets.to_numpy()
    entries = batch["x"].values.to_numpy(zero_copy_only=False)
    lengths = np.diff(starts)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, entries[starts[rows][:, None] + np.arange(length)] - OFFSET


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts, sums and sums of products of a task's vectors, by length, in whole numbers."""
    found: dict[int, list] = {}
    for batch in batches:
        for _, x in _by_length(batch):
            largest = int(np.abs(x).max(initial=0))
            if largest**2 * len(x) < 2**53:  # so the faster product is exact too
                products = (x.T.astype(float) @ x.astype(float)).astype(np.int64)
            else:
                products = x.T @ x
            held = found.setdefault(x.shape[1], [0, 0, 0])
            found[x.shape[1]] = [held[0] + len(x), held[1] + x.sum(axis=0), held[2] + products]
    for length, (count, sums, products) in found.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([length], pa.int32()),
             pa.array([np.concatenate([[count], sums, products.ravel()])], pa.list_(pa.int64()))],
            ["length", "totals"])


def fit_directions(whole: DataFrame, components: int) -> dict[int, Directions]:
    """The leading directions of the different vectors in ``whole``, for each length.

    Sums are added up in whole numbers, so the covariance is that of the centred vectors
    to the last bit. Directions without variance are left out.
    """
    totals = whole.select("x").distinct().mapInArrow(_moments, "length int, totals array<long>")
    totals = totals.select("length", F.posexplode("totals").alias("at", "part")).groupBy(
        "length", "at").agg(F.sum("part").alias("total"))
    rows = totals.groupBy("length").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("at", "total"))), lambda r: r["total"])
        .alias("totals")).collect()
    result = {}
    for length, (count, *rest) in rows:
        sums, products = np.array(rest[:length], object), np.array(rest[length:], object)
        exact = count * products.reshape(length, length) - np.outer(sums, sums)
        covariance = (exact / count**2).astype(float)
        values, vectors = principal_directions(covariance)
        trace = float(np.trace(covariance))
        kept = np.flatnonzero(values[:components] > 1e-12 * max(trace, 1e-300))
        vectors = vectors[:, kept] / np.sqrt(values[kept])
        unit = vectors.T @ covariance @ vectors
        error = float(np.abs(unit - np.eye(len(kept))).max(initial=0))
        result[length] = Directions(count, sums.astype(np.int64), vectors,
                                    values[kept] / (trace or 1.0), error)
    return result


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Project the rows of ``vectors`` (vec_id, embedding) on their leading directions.

    Rows that are null or hold null or non-finite entries are left out; vectors of different
    lengths are whitened apart. Repeated vectors count once in the fit. Returns a row for
    each vector and component, numbered from 1 by falling variance: vec_id, component, n
    (vectors fitted on), deviation (squared distance of n times the vector from the sums of
    all), whitened, explained (share of the variance) and identity_error, the largest entry
    of the whitened covariance less the identity. Directions without variance give no rows.
    """
    whole = stored(whole_vectors(vectors), "whole-vectors")
    models = fit_directions(whole, components)
    error = max((m.identity_error for m in models.values()), default=0.0)
    shared = whole.sparkSession.sparkContext.broadcast(models)
    names = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["vec_id"].to_numpy(zero_copy_only=False)
            for rows, x in _by_length(batch):
                model = shared.value[x.shape[1]]
                kept = model.vectors.shape[1]
                away = model.count * x - model.sums
                whitened = (away / model.count) @ model.vectors
                columns = [np.repeat(ids[rows], kept), np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x)),
                           np.full(len(x) * kept, model.count), np.repeat((away**2).sum(axis=1), kept),
                           whitened.ravel(), np.tile(model.explained, len(x)),
                           np.full(len(x) * kept, error)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    return whole.mapInArrow(project, "vec_id long, component int, n long, deviation long, "
                                     "whitened double, explained double, identity_error double")
