"""Window averages under Spark's own watermark, and what it keeps compared with the rule
that is applied reading by reading.

Spark moves its watermark between micro-batches only, and a batch is still checked against
the watermark of the batch before it. So it lets through late readings that the
per-reading rule drops; the comparison shows which windows they change, and by how much.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eddy.functions.sensors import floored_celsius
from eddy.operators.sensors import DELAY_MS, WINDOW_MS, classify_late, finite_readings
from eddy.streaming.updates import current_values, start_updates

KEPT_SCHEMA = "sensor_id string, window_start timestamp, avg_celsius double, readings bigint"
_WINDOW = ["sensor_id", "window_start"]


def start_watermarked_average(readings: DataFrame, output: str, checkpoint: str,
                              size_ms: int = WINDOW_MS, delay_ms: int = DELAY_MS,
                              available_now: bool = True, partitions: int | None = None) -> StreamingQuery:
    """Average a stream of readings per sensor and window, late ones dropped by Spark.

    The open windows are kept in ``partitions`` parts, by default the session's shuffle partitions.
    """
    timed = finite_readings(readings).select(
        "sensor_id", F.timestamp_millis("ts_ms").alias("at"), floored_celsius(F.col("temperature")).alias("c"))
    averages = timed.withWatermark("at", f"{delay_ms} milliseconds").groupBy(
        "sensor_id", F.window("at", f"{size_ms} milliseconds")).agg(
        F.avg("c").alias("avg_celsius"), F.count(F.lit(1)).alias("readings"))
    return start_updates(averages.select("sensor_id", F.col("window.start").alias("window_start"),
                                         "avg_celsius", "readings"), output, checkpoint, available_now,
                         partitions=partitions)


def read_watermarked_averages(spark: SparkSession, output: str) -> DataFrame:
    return current_values(spark, output, KEPT_SCHEMA, _WINDOW)


def compare_watermarks(readings: DataFrame, averages: DataFrame, size_ms: int = WINDOW_MS,
                       delay_ms: int = DELAY_MS) -> DataFrame:
    """For each sensor and window with a finite reading: its readings, how many the
    per-reading rule and the stream that gave ``averages`` keep, and the mean of either."""
    on_time = F.when(~F.col("late"), F.col("c"))
    windows = classify_late(readings, size_ms, delay_ms).groupBy(
        "sensor_id", F.timestamp_millis("ws").alias("window_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.count(on_time).alias("kept_by_reading_rule"),
        F.avg(on_time).alias("avg_by_reading_rule"))
    kept = averages.select(*_WINDOW, F.col("readings").alias("kept"), F.col("avg_celsius").alias("avg_by_batch_rule"))
    return windows.join(kept, _WINDOW, "left").select(
        *_WINDOW, "readings", "kept_by_reading_rule",
        F.coalesce("kept", F.lit(0)).cast("bigint").alias("kept_by_batch_rule"),
        "avg_by_reading_rule", "avg_by_batch_rule")
