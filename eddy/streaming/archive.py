"""Copying log records into an archive, with at-least-once or exactly-once
delivery, and consumption in bounded batches.

* At least once: each micro-batch is appended to the archive, and only then is
  the batch committed in the checkpoint. A failure between the two repeats the
  batch on restart, so records may appear twice but are never lost.
* Exactly once: each batch writes the records that no earlier batch delivered,
  then one small file with its positions. Readers see only batches whose positions
  are stored, so a batch is visible whole or not at all. The archive numbers its own
  batches after the last one with positions and knows the records it holds, so a
  repeated batch, a lost checkpoint or a new reader neither loses nor repeats any.
* Bounded intervals: a micro-batch is cut into intervals of at most so many records, in
  log order. A task consumes one interval and stores it with its progress in one step. A
  batch that runs again after a failure goes on with the intervals that are not stored.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eddy.functions.records import audit_line, utf8_text
from eddy.operators.offsets import next_offsets
from eddy.operators.scan import ordered_scan
from eddy.session import stored
from eddy.sources.records import RECORD_ID, RECORD_SCHEMA, distinct_records, topics_filter
from eddy.streaming.batches import batch_path, last_batch_id, read_batches, write_batch
from eddy.streaming.delivered import first_deliveries

RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]
POSITION_SCHEMA = "topic string, partition int, next_offset bigint, metadata string"


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def start_archive_at_least_once(records: DataFrame, archive: str, checkpoint: str,
                                available_now: bool = True) -> StreamingQuery:
    """Append every micro-batch to ``archive``; progress is saved after the write."""
    def append(batch: DataFrame, batch_id: int) -> None:
        batch.select(*RECORD_COLUMNS).write.mode("append").parquet(archive)

    writer = records.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def start_archive_exactly_once(records: DataFrame, archive: str, checkpoint: str,
                               available_now: bool = True) -> StreamingQuery:
    """Write each distinct record once below ``archive``, together with the positions.

    What the archive holds decides what is new, not the checkpoint. A live log is best
    read from the archive's own positions (``starting_offsets(stored_positions(...))``).
    """
    def store(batch: DataFrame, _: int) -> None:
        spark = batch.sparkSession
        last = last_batch_id(spark, f"{archive}/positions")
        number = 0 if last is None else last + 1
        fresh = first_deliveries(batch.select(*RECORD_COLUMNS), f"{archive}/delivered", number)
        write_batch(distinct_records(fresh), f"{archive}/records", number)
        written = spark.read.schema(RECORD_SCHEMA).parquet(
            batch_path(f"{archive}/records", number))
        # One row per log partition; as a single file they appear all at once.
        write_batch(next_offsets(written).coalesce(1), f"{archive}/positions", number)

    writer = records.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """The records of an archive with at-least-once delivery."""
    return spark.read.schema(RECORD_SCHEMA).parquet(archive)


def read_exactly_once_archive(spark: SparkSession, archive: str) -> DataFrame:
    """The records of every batch whose positions are stored."""
    complete = read_batches(spark, f"{archive}/positions", POSITION_SCHEMA).select("batch_id")
    return read_batches(spark, f"{archive}/records", RECORD_SCHEMA).join(
        complete.distinct(), "batch_id", "left_semi").select(*RECORD_COLUMNS)


def stored_positions(spark: SparkSession, archive: str) -> DataFrame:
    """Progress kept with an exactly-once archive: next offset to read per partition."""
    return read_batches(spark, f"{archive}/positions", POSITION_SCHEMA).groupBy(
        "topic", "partition").agg(F.max("next_offset").alias("next_offset"))


PROGRESS_INTERVAL = 1_000
CONSUMED_SCHEMA = T.StructType([*RECORD_SCHEMA.fields, T.StructField("interval", T.LongType())])
INTERVALS_SCHEMA = "next_interval bigint"


def _not_stored(numbered: DataFrame, path: str) -> DataFrame:
    """The records of intervals that an earlier attempt of the batch has not stored in ``path``."""
    try:
        done = numbered.sparkSession.read.schema(CONSUMED_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return numbered
    # The intervals are written to the folder that they are looked up in.
    return numbered.join(stored(done.select("interval").distinct(), "stored-intervals"), "interval", "left_anti")


def start_bounded_consumer(records: DataFrame, folder: str, interval: int = PROGRESS_INTERVAL,
                           available_now: bool = True) -> StreamingQuery:
    """Consume records in intervals of at most ``interval``, each stored with its progress.

    After a failure no stored interval is consumed again, only what the tasks then running had
    read of theirs. Intervals are numbered from 0 over all micro-batches.
    """
    def consume(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first = 0 if batch_id == 0 else spark.read.schema(INTERVALS_SCHEMA).parquet(
            batch_path(f"{folder}/intervals", batch_id - 1)).first()[0]
        counted = ordered_scan(batch.select(*RECORD_COLUMNS), [], RECORD_ID, {"n": ("count", None)})
        intervals = -(-counted.count() // interval)
        numbered = counted.withColumn("interval", F.floor((F.col("n") - 1) / interval) + first)
        path = batch_path(f"{folder}/consumed", batch_id)
        # Version 2 of the committer puts each task's file in place when the task ends, not the job.
        _not_stored(numbered, path).select(*CONSUMED_SCHEMA.names).repartitionById(
            max(1, intervals), (F.col("interval") - first).cast("int")).write.mode("append").option(
            "mapreduce.fileoutputcommitter.algorithm.version", 2).parquet(path)
        write_batch(spark.createDataFrame([(first + intervals,)], INTERVALS_SCHEMA),
                    f"{folder}/intervals", batch_id)

    writer = records.writeStream.foreachBatch(consume).option(
        "checkpointLocation", f"{folder}/checkpoint")
    return _trigger(writer, available_now).start()


def _consumed(spark: SparkSession, folder: str) -> DataFrame:
    return read_batches(spark, f"{folder}/consumed", CONSUMED_SCHEMA).withColumn(
        "batch_id", F.col("interval")).drop("interval")


def read_consumed(spark: SparkSession, folder: str) -> DataFrame:
    """Every consumed record with ``batch_id``, the interval that consumed it (copies of a
    record in one interval appear once)."""
    return _consumed(spark, folder).dropDuplicates([*RECORD_ID, "batch_id"])


def read_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Progress saved with each interval: batch_id (the interval), topic, partition, next offset
    to read and the number of distinct records the interval consumed from the partition."""
    return (_consumed(spark, folder)
            .groupBy("batch_id", "topic", "partition")
            .agg((F.max("offset") + F.lit(1)).alias("next_offset"),
                 F.count_distinct("offset").alias("records")))


AUDIT_SCHEMA = ("topic string, partition int, offset bigint, key string, value string, "
                "audit string")


def start_audit(records: DataFrame, topics: list[str], output: str, checkpoint: str,
                available_now: bool = True) -> StreamingQuery:
    """Consume the named topics as a record stream and write one audit line per
    record (keys and values decoded as UTF-8, null printed as ``null``), also if the
    record is delivered again in a later batch."""
    def audit(batch: DataFrame, batch_id: int) -> None:
        picked = distinct_records(first_deliveries(
            batch.where(topics_filter(topics)), f"{output}/delivered", batch_id))
        key, value = utf8_text(F.col("key")), utf8_text(F.col("value"))
        lines = picked.select("topic", "partition", "offset", key.alias("key"),
                              value.alias("value"),
                              audit_line(F.col("topic"), F.col("partition"), F.col("offset"),
                                         key, value).alias("audit"))
        write_batch(lines, f"{output}/lines", batch_id)

    writer = records.writeStream.foreachBatch(audit).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def read_audit(spark: SparkSession, output: str) -> DataFrame:
    return read_batches(spark, f"{output}/lines", AUDIT_SCHEMA).drop("batch_id")
