"""Reading and writing a live log through Spark's Kafka source and sink.

They come with the package ``spark-sql-kafka-0-10``, which a session must be started with.
Records arrive in the same schema as archived ones, so every record job takes either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eddy.sources.records import kafka_options

LOG_FORMAT = "kafka"


def _record_columns() -> list[Column]:
    return [F.col(c) for c in ("topic", "partition", "offset", "key", "value")] + [
        F.col("timestamp").alias("ts")]


def read_log(spark: SparkSession, bootstrap: str, **selection) -> DataFrame:
    """The records that the log holds now; ``selection`` is that of ``kafka_options``."""
    return spark.read.format(LOG_FORMAT).options(**kafka_options(bootstrap, **selection)).load() \
        .select(*_record_columns())


def read_log_stream(spark: SparkSession, bootstrap: str, **selection) -> DataFrame:
    """The log's records as a stream."""
    return spark.readStream.format(LOG_FORMAT).options(**kafka_options(bootstrap, **selection)) \
        .load().select(*_record_columns())


def write_log(records: DataFrame, bootstrap: str) -> None:
    """Append records (topic, key, value and, to choose it, partition) to a live log.

    With an ``offset`` column, each partition's records are sent by one task in that order.
    """
    if "offset" in records.columns:
        lanes = records.select("topic", "partition").distinct().count()
        records = records.repartition(max(1, lanes), "topic", "partition").sortWithinPartitions(
            "topic", "partition", "offset")
    columns = [c for c in ("topic", "partition", "key", "value") if c in records.columns]
    records.select(*columns).write.format(LOG_FORMAT).option("kafka.bootstrap.servers", bootstrap).save()


def start_log_writer(records: DataFrame, bootstrap: str, checkpoint: str) -> StreamingQuery:
    """Append a stream of records (topic, key, value and, to choose it, partition) to a live log."""
    return (records.writeStream.format(LOG_FORMAT).option("kafka.bootstrap.servers", bootstrap)
            .option("checkpointLocation", checkpoint).start())
