"""Trip clustering jobs: fixed-centre labelling and reports, the seeded split,
k-means fitting, model save/load and raw line parsing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.numeric import is_finite
from eddy.functions.trips import PICKUP_TIME_FORMAT
from eddy.operators import clustering, kmeans
from eddy.operators.sinks import cached_view
from eddy.session import new_run_dir, stored
from eddy.sources.tables import read_table

# Eight pickup-area centres (lat, lon), numbered 0..7.
DEFAULT_CENTRES = (
    (40.60, -74.00), (40.66, -73.95), (40.71, -74.07), (40.75, -73.99),
    (40.79, -73.91), (40.84, -74.14), (40.69, -73.81), (40.86, -73.97),
)


def _pickups(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pickups")


def kmeans_assign_fixed(spark: SparkSession, folder: str,
                        centres: Sequence[tuple[float, float]] = DEFAULT_CENTRES) -> DataFrame:
    """Every pickup with coordinates labelled with the nearest given centre."""
    return clustering.assign_fixed(_pickups(spark, folder), centres).select(
        "dt", "lat", "lon", "base", "prediction")


def pickups_by_hour_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """Pickups per hour of day and nearest fixed centre (unparseable times form a null hour)."""
    return clustering.hour_cluster_counts(kmeans_assign_fixed(spark, folder))


def pickups_by_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """Pickups per nearest fixed centre."""
    return clustering.cluster_counts(kmeans_assign_fixed(spark, folder))


def busiest_hour_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty (hour, cluster) pairs with the most pickups, ranked."""
    return clustering.busiest(pickups_by_hour_cluster(spark, folder), 20)


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Pickups with coordinates split 70/30 into train and test by a seeded draw per row."""
    trips = clustering.with_coordinates(_pickups(spark, folder)).select("dt", "lat", "lon", "base")
    return clustering.label_split(trips)


def fit_on_training_split(spark: SparkSession, folder: str, k: int = 8) -> KMeansModel:
    labelled = train_test_split(spark, folder)
    return clustering.fit_kmeans(labelled.where(F.col("split") == "train"), k)


def kmeans_fit_centres(spark: SparkSession, folder: str) -> DataFrame:
    """Fit k = 8 on the training split, save the model, list its centres."""
    model = fit_on_training_split(spark, folder)
    model.write().overwrite().save(f"{new_run_dir(spark, 'kmeans-model')}/model")
    return clustering.centres_frame(spark, model.clusterCenters())


# The report over the registered view of labelled test pickups.
HOUR_CLUSTER_REPORT_SQL = f"""
SELECT hour(try_to_timestamp(dt, '{PICKUP_TIME_FORMAT}')) AS hour, prediction, count(*) AS count
FROM {{view}}
GROUP BY 1, 2
"""


def trip_clustering_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on the 70% split, label the 30% test split, register the labelled rows
    as a cached view and report pickups per hour and cluster with Spark SQL.

    The split is stored once and the report is stored before the view is released."""
    labelled = stored(train_test_split(spark, folder), "split-pickups")
    model = clustering.fit_kmeans(labelled.where(F.col("split") == "train"))
    scored = clustering.predict(model, labelled.where(F.col("split") == "test"))
    with cached_view(scored.select("dt", "lat", "lon", "base", "prediction"),
                     "trip_predictions") as view:
        return stored(spark.sql(HOUR_CLUSTER_REPORT_SQL.format(view=view)), "trip-report")


CLUSTER_COUNTS = (2, 4, 6, 8, 10, 12)


def choose_cluster_count(spark: SparkSession, folder: str,
                         counts: Sequence[int] = CLUSTER_COUNTS) -> DataFrame:
    """Fit several numbers of clusters to all pickups; each centre with its pickups and cost."""
    pickups = _pickups(spark, folder)
    centres = kmeans.fit_centres(pickups, counts)
    found = kmeans.with_nearest(kmeans.weighted_points(pickups), centres).groupBy("k", "cluster").agg(
        F.sum("n").alias("pickups"), F.sum(F.col("away") * F.col("n")).alias("cost"))
    return kmeans.centre_rows(spark, centres).join(found, ["k", "cluster"], "left").select(
        "k", "cluster", "lat", "lon", F.coalesce("pickups", F.lit(0)).cast("bigint").alias("pickups"),
        F.coalesce("cost", F.lit(0.0)).alias("cost"))


def retrain_trip_model(spark: SparkSession, folder: str,
                       saved: Sequence[tuple[float, float]] = DEFAULT_CENTRES,
                       path: str | None = None) -> DataFrame:
    """Fit new centres on 70% of the pickups and compare them with the saved ones on the rest;
    the model that fits the rest better is saved at ``path`` for later jobs."""
    finite = _pickups(spark, folder).select("lat", "lon").where(
        is_finite(F.col("lat")) & is_finite(F.col("lon")))
    split = stored(clustering.label_split(finite), "split-pickups")
    fitted = kmeans.fit_centres(split.where("split = 'train'"), [len(saved)])[len(saved)]
    models = {0: [tuple(c) for c in saved], 1: fitted}
    rows = split.groupBy("lat", "lon", "split").agg(F.count(F.lit(1)).alias("n"))
    parts = [(part, F.col("split") == part) for part in ("train", "test")]
    found = kmeans.with_nearest(rows, {k: c for k, c in models.items() if c}).groupBy("k", "cluster").agg(
        *[F.sum(F.when(here, F.col("n"))).alias(f"{part}_pickups") for part, here in parts],
        *[F.sum(F.when(here, F.col("away") * F.col("n"))).alias(f"{part}_cost") for part, here in parts])
    report = stored(kmeans.centre_rows(spark, models).join(found, ["k", "cluster"], "left").fillna(0), "model-report")
    cost = {r["k"]: r["cost"] for r in report.groupBy("k").agg(F.sum("test_cost").alias("cost")).collect()}
    best = 1 if 1 in cost and cost[1] < cost[0] else 0
    clustering.save_centres(spark, models[best], path or f"{new_run_dir(spark, 'trip-model')}/model")
    return report.select(
        F.when(F.col("k") == 0, "saved").otherwise("new").alias("model"), "cluster", "lat", "lon",
        "train_pickups", "test_pickups", "train_cost", "test_cost", (F.col("k") == best).alias("in_use"))


def kmeans_model_save_load(spark: SparkSession, folder: str) -> DataFrame:
    """Save a fitted model, reload it as another job would, and label every pickup."""
    path = f"{new_run_dir(spark, 'kmeans-model')}/model"
    fit_on_training_split(spark, folder).write().save(path)
    loaded = KMeansModel.load(path)
    return clustering.predict(loaded, _pickups(spark, folder)).select(
        "dt", "lat", "lon", "base", F.col("prediction").cast("int").alias("prediction"))


def parse_trip_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed trips from raw lines; lines that do not parse go to a rejects table."""
    lines = read_table(spark, folder, "pickup_lines")
    good, _ = clustering.parse_lines_once(lines, f"{new_run_dir(spark, 'trip-lines')}/parsed")
    return good


def _centre_sql(centres) -> str:
    dists = ", ".join(
        f"({i}, sqrt(pow(lat - {a}, 2) + pow(lon - {b}, 2)))" for i, (a, b) in enumerate(centres))
    return dists


NEAREST_FIXED_CENTRE_SQL = f"""
SELECT dt, lat, lon, base,
       (SELECT i FROM (VALUES {_centre_sql(DEFAULT_CENTRES)}) AS c(i, d) ORDER BY d, i LIMIT 1)::INTEGER
         AS prediction
FROM pickups WHERE lat IS NOT NULL AND lon IS NOT NULL
"""

HOUR_CLUSTER_COUNTS_SQL = f"""
SELECT hour(try_strptime(dt, '%m/%d/%Y %H:%M:%S'))::INTEGER AS hour, prediction, count(*) AS count
FROM ({NEAREST_FIXED_CENTRE_SQL}) GROUP BY ALL
"""

CLUSTER_COUNTS_SQL = f"""
SELECT prediction, count(*) AS count FROM ({NEAREST_FIXED_CENTRE_SQL}) GROUP BY prediction
"""

BUSIEST_HOUR_CLUSTERS_SQL = f"""
SELECT row_number() OVER (ORDER BY count DESC, hour ASC NULLS LAST, prediction)::INTEGER AS rank,
       hour, prediction, count
FROM ({HOUR_CLUSTER_COUNTS_SQL}) ORDER BY rank LIMIT 20
"""

# Java's \s (which includes the vertical tab) spelled out for DuckDB's regex engine.
_BLANKS = r"[ \t\n\x0B\f\r]"
_DECIMAL_RE = rf"^{_BLANKS}*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?{_BLANKS}*$"

PARSED_TRIP_LINES_SQL = f"""
WITH f AS (SELECT line_id,
                  CASE WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
                       ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS fs
           FROM pickup_lines)
SELECT line_id, fs[1] AS dt, trim(fs[2], ' \t\n\x0b\f\r')::DOUBLE AS lat,
       trim(fs[3], ' \t\n\x0b\f\r')::DOUBLE AS lon, fs[4] AS base
FROM f
WHERE len(fs) >= 4 AND regexp_matches(fs[2], '{_DECIMAL_RE}')
  AND regexp_matches(fs[3], '{_DECIMAL_RE}')
"""

SCORED_LINES_SQL = f"""
SELECT line_id, lat, lon,
       (SELECT i FROM (VALUES {_centre_sql(DEFAULT_CENTRES)}) AS c(i, d) ORDER BY d, i LIMIT 1)::INTEGER
         AS prediction
FROM ({PARSED_TRIP_LINES_SQL})
"""

HOURLY_DEMAND_SQL = f"""
SELECT date_trunc('hour', try_strptime(dt, '%m/%d/%Y %H:%M:%S'))::TIMESTAMP AS hour_start, prediction,
       count(*) AS pickups
FROM ({PARSED_TRIP_LINES_SQL}) JOIN ({SCORED_LINES_SQL}) USING (line_id) GROUP BY ALL
"""
