"""K-means over (lat, lon) for one or several numbers of clusters at once.

A single fit may settle in a poor arrangement. So all points are first summed up in a
bounded number of grid cells, many starts are tried on the cells in parallel tasks, and
the cheapest one for each number of clusters is refined over all points. One pass refines
every number of clusters: it is a plain aggregation, with at most one row for each centre
coming back.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.numeric import is_finite
from eddy.session import stored

# Cells that the points are summed up in, at most, and the smallest cell in degrees. Cells
# grow fourfold until they are few enough.
MAX_CELLS = 10_000
SMALLEST_CELL = 0.001
CELL_SIZES = 24
STARTS = 24
Centres = list[tuple[float, float]]


def weighted_points(pickups: DataFrame) -> DataFrame:
    """Each distinct finite (lat, lon) with the number of pickups there, as ``n``."""
    return pickups.where(is_finite(F.col("lat")) & is_finite(F.col("lon"))) \
        .groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("n"))


def summary_cells(points: DataFrame, max_cells: int = MAX_CELLS) -> np.ndarray:
    """Mean position and weight of the points in each of at most about ``max_cells`` cells."""
    def cell(size: float):
        return F.struct(F.floor(F.col("lat") / size).alias("i"), F.floor(F.col("lon") / size).alias("j"))

    sizes = [SMALLEST_CELL * 4.0 ** i for i in range(CELL_SIZES)]
    found = points.agg(*[F.approx_count_distinct(cell(s)) for s in sizes]).first()
    size = next((s for s, n in zip(sizes, found, strict=True) if n <= max_cells), sizes[-1])
    cells = points.groupBy(cell(size)).agg(
        F.sum(F.col("lat") * F.col("n")) / F.sum("n"), F.sum(F.col("lon") * F.col("n")) / F.sum("n"),
        F.sum("n"))
    return np.array([row[1:] for row in cells.collect()], float).reshape(-1, 3)


def _squared(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centres[None]) ** 2).sum(axis=2)


def fit_cells(cells: np.ndarray, k: int, seed: int) -> tuple[float, np.ndarray]:
    """Cost and centres of one weighted k-means run that starts with spread-out cells."""
    rand = np.random.default_rng(seed)
    points, weight = cells[:, :2], cells[:, 2]
    centres = points[rand.choice(len(points), 1, p=weight / weight.sum())]
    while len(centres) < k:
        share = weight * _squared(points, centres).min(axis=1)
        tries = points[rand.choice(len(points), 4, p=share / share.sum())]
        costs = [weight @ _squared(points, np.vstack([centres, t])).min(axis=1) for t in tries]
        centres = np.vstack([centres, tries[int(np.argmin(costs))]])
    for _ in range(100):
        away = _squared(points, centres)
        nearest = away.argmin(axis=1)
        held = np.bincount(nearest, weight, k)
        sums = np.stack([np.bincount(nearest, weight * points[:, i], k) for i in (0, 1)], axis=1)
        moved = np.where(held[:, None] > 0, sums / np.maximum(held, 1)[:, None], centres)
        if np.allclose(moved, centres, rtol=0, atol=1e-6):
            break
        centres = moved
    return float(weight @ _squared(points, centres).min(axis=1)), centres


def best_starts(points: DataFrame, counts: Sequence[int], starts: int = STARTS,
                seed: int = 1) -> dict[int, Centres]:
    """For each number of clusters the cheapest of ``starts`` fits over the summary cells."""
    spark = points.sparkSession
    cells = spark.sparkContext.broadcast(summary_cells(points))

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(int(k), *fit_cells(cells.value, int(k), seed + int(start)))
                    for k, start in zip(batch["k"], batch["start"], strict=True)
                    if k <= len(cells.value)]
            yield pd.DataFrame([(k, cost, centres.ravel()) for k, cost, centres in rows],
                               columns=["k", "cost", "centres"])

    tasks = spark.range(0, starts, numPartitions=min(starts, 64)).select(
        F.explode(F.array(*[F.lit(k) for k in counts])).alias("k"), F.col("id").alias("start"))
    fits = tasks.mapInPandas(fit, "k int, cost double, centres array<double>")
    best = fits.groupBy("k").agg(F.min_by("centres", "cost").alias("centres")).collect()
    return {row["k"]: list(zip(row["centres"][::2], row["centres"][1::2], strict=True)) for row in best}


def with_nearest(points: DataFrame, centres: dict[int, Centres]) -> DataFrame:
    """``points`` once for each number of clusters k, with the nearest of its centres as
    ``cluster`` (ties to the smaller number) and the squared distance to it as ``away``."""
    def nearest(k: int):
        squares = [F.struct((F.pow(F.col("lat") - F.lit(a), 2) + F.pow(F.col("lon") - F.lit(b), 2))
                            .alias("away"), F.lit(i).alias("cluster"))
                   for i, (a, b) in enumerate(centres[k])]
        best = F.least(*squares) if len(squares) > 1 else squares[0]
        return F.struct(F.lit(k).alias("k"), best.alias("at"))

    return points.withColumn("_fit", F.explode(F.array(*[nearest(k) for k in centres]))).select(
        *points.columns, "_fit.k", "_fit.at.cluster", "_fit.at.away")


def centre_rows(spark: SparkSession, centres: dict[int, Centres]) -> DataFrame:
    """One row for each centre: k, cluster, lat and lon."""
    return spark.createDataFrame([(k, i, float(a), float(b)) for k, found in centres.items()
                                  for i, (a, b) in enumerate(found)],
                                 "k int, cluster int, lat double, lon double")


def refine(points: DataFrame, centres: dict[int, Centres], tol: float = 1e-5,
           max_iter: int = 10_000) -> dict[int, Centres]:
    """Move every centre to the mean of its points until none moves more than ``tol``.

    A centre without points goes to the point farthest from its own centre. Fits that
    still move after ``max_iter`` passes are an error.
    """
    centres, moving = dict(centres), dict(centres)
    for _ in range(max_iter):
        if not moving:
            return centres
        rows = with_nearest(points, moving).groupBy("k", "cluster").agg(
            (F.sum(F.col("lat") * F.col("n")) / F.sum("n")).alias("lat"),
            (F.sum(F.col("lon") * F.col("n")) / F.sum("n")).alias("lon"),
            F.max(F.struct("away", "lat", "lon")).alias("far")).collect()
        for k, old in list(moving.items()):
            means = {r["cluster"]: (r["lat"], r["lon"]) for r in rows if r["k"] == k}
            far = sorted((r["far"] for r in rows if r["k"] == k), reverse=True)
            new = [means.get(i) for i in range(len(old))]
            for i in [i for i, c in enumerate(new) if c is None]:
                new[i] = tuple(far.pop(0)[1:]) if far and far[0][0] > 0 else old[i]
            centres[k] = moving[k] = new
            if max(max(abs(a - c), abs(b - d)) for (a, b), (c, d) in zip(old, new, strict=True)) <= tol:
                del moving[k]
    raise RuntimeError(f"k-means has not converged within {max_iter} passes; raise max_iter or tol")


def fit_centres(pickups: DataFrame, counts: Sequence[int], seed: int = 1, tol: float = 1e-5,
                max_iter: int = 10_000) -> dict[int, Centres]:
    """Fitted centres for each number of clusters in ``counts``.

    Pickups without finite coordinates are skipped, and repeats count each. With no more
    distinct points than clusters, every distinct point is a centre. An empty input has no
    centres.
    """
    points = stored(weighted_points(pickups), "weighted-points")
    few = [(r["lat"], r["lon"]) for r in points.limit(max(counts) + 1).collect()]
    fitted = {k: sorted(few) for k in counts if len(few) <= k}
    rest = [k for k in counts if k not in fitted]
    if rest:
        starts = best_starts(points, rest, seed=seed)
        # So close together that they share cells: the points themselves are the starts.
        starts |= {k: few[:k] for k in rest if k not in starts}
        fitted |= refine(points, starts, tol, max_iter)
    return fitted
