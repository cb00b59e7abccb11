"""K-means clustering of pickup locations with Spark MLlib, plus the cluster reports.

Features are the raw (lat, lon) degrees, Euclidean distance. Training points are
stored once for the iterations of the fit; each iteration compares them with k
centres and aggregates k partial sums, so the fit scales with the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.mllib.clustering import KMeansModel as CentresModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.functions.trips import nearest_centre, parse_trip_line, pickup_hour
from eddy.operators.kmeans import fit_centres
from eddy.operators.quarantine import split_outcomes

FEATURES = "features"
SPLIT_SEED = 5043
TRAIN_WEIGHT = 0.7
# Equal rows that are written out again at a time.
COPY_BLOCK = 10_000


def with_coordinates(trips: DataFrame) -> DataFrame:
    """Pickups whose lat and lon are both present ((0, 0) is kept)."""
    return trips.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def assemble(trips: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=["lat", "lon"], outputCol=FEATURES).transform(trips)


def label_split(trips: DataFrame, train_weight: float = TRAIN_WEIGHT,
                seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``split`` = 'train' with probability ``train_weight`` per row, else 'test'.

    The draw depends on the seed, the row's values and its number among equal rows, so
    every reading of the same rows gives the same split, however they are ordered, stored
    or dealt to tasks. Equal rows are counted where they are read and written out again
    in blocks, so a row repeated very often takes little memory.
    """
    columns = trips.columns
    counted = trips.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    blocks = counted.withColumn("_from", F.explode(F.sequence(
        F.lit(0).cast("bigint"), F.col("_copies") - 1, F.lit(COPY_BLOCK))))
    rows = blocks.withColumn("_copy", F.explode(F.sequence(
        "_from", F.least(F.col("_from") + F.lit(COPY_BLOCK), "_copies") - 1)))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_copy", *columns), 11) / F.lit(2.0 ** 53)
    return rows.select(*columns, F.when(draw < F.lit(train_weight), F.lit("train"))
                       .otherwise(F.lit("test")).alias("split"))


def fit_kmeans(train: DataFrame, k: int = 8, seed: int = SPLIT_SEED, max_iter: int = 10_000,
               tol: float = 1e-5) -> KMeansModel:
    """Fit k-means on (lat, lon) from many starts and return it as an MLlib model.

    The fit ends when no centre moves more than ``tol`` degrees, which leaves every centre
    within ``tol`` of the mean of its points; one that still moves after ``max_iter`` passes
    is an error.
    """
    centres = fit_centres(train, [k], seed, tol, max_iter)[k]
    if not centres:
        raise ValueError("there are no pickups with coordinates to fit")
    # A model of k points with k clusters has those points as its centres.
    return KMeans(k=max(2, len(centres)), initMode="random", maxIter=1, featuresCol=FEATURES,
                  predictionCol="prediction").fit(assemble(centres_frame(train.sparkSession, centres)))


def centres_frame(spark: SparkSession, centres: Sequence[Sequence[float]]) -> DataFrame:
    """Centres as rows (cluster, lat, lon); k rows, built on the driver."""
    rows = [(i, float(c[0]), float(c[1])) for i, c in enumerate(centres)]
    return spark.createDataFrame(rows, "cluster int, lat double, lon double")


def assign_fixed(trips: DataFrame, centres: Sequence[tuple[float, float]]) -> DataFrame:
    """Label each pickup with the nearest given centre (ties to the lower number)."""
    return with_coordinates(trips).withColumn(
        "prediction", nearest_centre(F.col("lat"), F.col("lon"), centres))


def predict(model: KMeansModel, trips: DataFrame) -> DataFrame:
    """Label pickups with a fitted or loaded model (works on streams too)."""
    return model.transform(assemble(with_coordinates(trips))).drop(FEATURES)


def hour_cluster_counts(labelled: DataFrame) -> DataFrame:
    return (labelled.withColumn("hour", pickup_hour(F.col("dt")))
            .groupBy("hour", "prediction").agg(F.count(F.lit(1)).alias("count")))


def cluster_counts(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("prediction").agg(F.count(F.lit(1)).alias("count"))


def busiest(hour_counts: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` (hour, cluster) pairs: count desc, hour asc (null last), cluster asc."""
    order = [F.col("count").desc(), F.col("hour").asc_nulls_last(), F.col("prediction").asc()]
    top = hour_counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "hour", "prediction", "count")
def parse_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(trips, rejects) from raw comma-separated pickup lines."""
    parsed = lines.withColumn("p", parse_trip_line(F.col("line")))
    good = parsed.where(F.col("p.reason").isNull()).select(
        "line_id", F.col("p.dt").alias("dt"), F.col("p.lat").alias("lat"),
        F.col("p.lon").alias("lon"), F.col("p.base").alias("base"))
    rejects = parsed.where(F.col("p.reason").isNotNull()).select(
        "line_id", "line", F.col("p.reason").alias("reason"))
    return good, rejects



def parse_lines_once(lines: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """(trips, rejects) parsed in one pass and written below ``folder``."""
    parsed = lines.withColumn("p", parse_trip_line(F.col("line")))
    rows = parsed.select("line_id", "line", F.col("p.dt").alias("dt"),
                         F.col("p.lat").alias("lat"), F.col("p.lon").alias("lon"),
                         F.col("p.base").alias("base"), F.col("p.reason").alias("reason"))
    accepted, rejects = split_outcomes(rows, folder)
    return (accepted.select("line_id", "dt", "lat", "lon", "base"),
            rejects.select("line_id", "line", "reason"))


def load_centres(spark: SparkSession, path: str) -> list[tuple[float, float]]:
    """Centres of a saved cluster model, in cluster-number order: a fitted
    ``KMeansModel`` or a model saved from given centres (the RDD-API format).
    k rows, so they are read to the driver and applied as a Column expression."""
    try:
        centres = KMeansModel.load(path).clusterCenters()
    except Exception:  # not the DataFrame-API format: read the given-centres format
        centres = CentresModel.load(spark.sparkContext, path).clusterCenters
    return [(float(c[0]), float(c[1])) for c in centres]


def save_centres(spark: SparkSession, centres: Sequence[tuple[float, float]], path: str) -> None:
    """Save given centres as a cluster model that ``load_centres`` reads back in order."""
    CentresModel([list(c) for c in centres]).save(spark.sparkContext, path)


def score_with_centres(trips: DataFrame, centres: Sequence[tuple[float, float]]) -> DataFrame:
    """Label trips with the nearest centre (ties to the lower number); works on streams."""
    return trips.withColumn("prediction", nearest_centre(F.col("lat"), F.col("lon"), centres))
