"""Scoring raw pickup lines with a saved cluster model, and counting demand, as streams.

Each micro-batch parses its lines, quarantines the ones that do not parse and
labels the rest with the nearest centre of the model, computed as a Column
expression over the model's k centres (no Python worker). All outputs are
written per batch id, so a re-run batch replaces its own files.

The demand stream counts the labelled pickups per hour and cluster in Spark's state
store and publishes each count that changed as a record keyed by hour and cluster. A
record carries the whole count, so publishing one again after a failure does no harm.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eddy.functions.records import utf8_text
from eddy.functions.trips import pickup_hour_start
from eddy.operators.clustering import parse_lines, score_with_centres
from eddy.sources.live import write_log
from eddy.streaming.batches import BATCH_COLUMN, read_batches, write_batch

LINE_SCHEMA = "line_id bigint, file string, line_no int, line string"
SCORED_SCHEMA = "line_id bigint, lat double, lon double, prediction int"
REJECT_SCHEMA = "line_id bigint, line string, reason string"
DEMAND_TOPIC = "pickupDemand"
DEMAND_KEY = "hour_start timestamp, prediction int"
DEMAND_SCHEMA = "topic string, key binary, value binary"


def read_lines_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    return (spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def start_scoring(lines: DataFrame, centres: Sequence[tuple[float, float]], folder: str,
                  available_now: bool = True) -> StreamingQuery:
    def score(batch: DataFrame, batch_id: int) -> None:
        good, rejects = parse_lines(batch)
        scored = score_with_centres(good, centres).select("line_id", "lat", "lon", "prediction")
        write_batch(scored, f"{folder}/scored", batch_id)
        write_batch(rejects, f"{folder}/rejects", batch_id)

    writer = lines.writeStream.foreachBatch(score).option("checkpointLocation",
                                                          f"{folder}/checkpoint")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_scored(spark: SparkSession, folder: str) -> DataFrame:
    return read_batches(spark, f"{folder}/scored", SCORED_SCHEMA).drop("batch_id")


def lines_of_log(records: DataFrame) -> DataFrame:
    """Pickup lines from log records: the value is the line, the key its id if it is a number."""
    return records.select(utf8_text(F.col("key")).try_cast("bigint").alias("line_id"),
                          utf8_text(F.col("value")).alias("line"))


def start_demand(lines: DataFrame, centres: Sequence[tuple[float, float]], folder: str,
                 bootstrap: str | None = None, topic: str = DEMAND_TOPIC,
                 available_now: bool = True) -> list[StreamingQuery]:
    """Publish the running number of pickups per hour and cluster, and keep the rejected lines.

    Counts go to ``topic`` of the live log at ``bootstrap``, if given, and always to a table
    below ``folder``, which also holds the rejects. The two queries returned read ``lines``
    each with a checkpoint of its own. Lines whose pickup time does not parse count for a
    null hour; a null line is a reject.
    """
    good, rejects = parse_lines(lines.withColumn("line", F.coalesce("line", F.lit(""))))
    demand = score_with_centres(good, centres).groupBy(
        pickup_hour_start(F.col("dt")).alias("hour_start"), "prediction").agg(
        F.count(F.lit(1)).alias("pickups"))
    records = demand.select(F.lit(topic).alias("topic"),
                            F.to_json(F.struct("hour_start", "prediction")).cast("binary").alias("key"),
                            F.col("pickups").cast("string").cast("binary").alias("value"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{folder}/demand", batch_id)
        if bootstrap:
            write_log(read_batches(batch.sparkSession, f"{folder}/demand", DEMAND_SCHEMA).where(
                F.col(BATCH_COLUMN) == batch_id), bootstrap)

    writers = [
        records.writeStream.outputMode("update").foreachBatch(publish).option(
            "checkpointLocation", f"{folder}/demand-checkpoint"),
        rejects.writeStream.foreachBatch(
            lambda batch, batch_id: write_batch(batch, f"{folder}/rejects", batch_id)).option(
            "checkpointLocation", f"{folder}/rejects-checkpoint")]
    return [(w.trigger(availableNow=True) if available_now else w).start() for w in writers]


def read_demand(spark: SparkSession, folder: str) -> DataFrame:
    """hour_start, prediction and pickups as last published."""
    published = read_batches(spark, f"{folder}/demand", DEMAND_SCHEMA)
    latest = published.groupBy("key").agg(F.max_by("value", BATCH_COLUMN).alias("value"))
    return latest.select(F.from_json(utf8_text(F.col("key")), DEMAND_KEY).alias("pair"),
                         utf8_text(F.col("value")).cast("bigint").alias("pickups")).select("pair.*", "pickups")
