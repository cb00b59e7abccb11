"""Streaming removal of redelivered readings: one row per (sensor_id, ts_ms),
the copy that arrived first.

The first copy is a minimum, kept per key in Spark's state store: earliest
arrival, then the smallest temperature (NaN after every number, null last). A
copy arriving later than the kept one never changes it, so each key is emitted
when first seen and again only if a copy with the same arrival time but a
smaller temperature turns up in a later batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eddy.streaming.updates import current_values, start_updates

KEY = ["sensor_id", "ts_ms"]
FIRST_SCHEMA = "sensor_id string, ts_ms bigint, temperature double, arrival_ms bigint"


def first_copies(readings: DataFrame) -> DataFrame:
    pick = F.min(F.struct(
        F.col("arrival_ms").alias("a"),
        F.col("temperature").isNull().alias("n"),
        F.col("temperature").alias("t"))).alias("p")
    return readings.groupBy(*KEY).agg(pick).select(
        *KEY, F.col("p.t").alias("temperature"), F.col("p.a").alias("arrival_ms"))


def start_dedup(readings: DataFrame, output: str, checkpoint: str,
                available_now: bool = True) -> StreamingQuery:
    return start_updates(first_copies(readings), output, checkpoint, available_now)


def read_first_copies(spark: SparkSession, output: str) -> DataFrame:
    return current_values(spark, output, FIRST_SCHEMA, KEY)
