"""Streaming word counts per 5-second window of arrival time, handed to a user
sink as ``word:count`` lines when each window closes.

Lines arrive in stream order of their arrival stamp, so a window is complete
once a line stamped at or after its end has arrived. Each micro-batch
(``foreachBatch``) adds its counts to the still-open windows of the previous
batch, passes every window that is now complete to the sink, and keeps the
rest as open-window state. State, output and sink writes are keyed by batch id,
so a batch re-run after a failure replaces its own files.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eddy.functions.text import split_whitespace
from eddy.operators.wordcount import word_count_line
from eddy.streaming.batches import batch_path, last_batch_id, read_batches, write_batch

WINDOW = "5 seconds"
LINE_SCHEMA = "line_id bigint, line string, arrived_at timestamp"
COUNT_SCHEMA = ("window_start timestamp, window_end timestamp, word string, count bigint, "
                "line string")
# One state table per batch: open window counts (kind 'window') and one row
# (kind 'carry') holding the newest arrival stamp seen so far.
STATE_SCHEMA = ("kind string, window_start timestamp, window_end timestamp, word string, "
                "count bigint, newest timestamp")
WINDOW_COLUMNS = ["window_start", "window_end", "word", "count"]

Sink = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class WindowedCountRun:
    """Folders of one streaming windowed word count."""

    output: str
    lines: str
    state: str
    checkpoint: str

    @classmethod
    def at(cls, folder: str) -> "WindowedCountRun":
        base = folder.rstrip("/")
        return cls(f"{base}/output", f"{base}/lines", f"{base}/state", f"{base}/checkpoint")


def text_sink(folder: str) -> Sink:
    """The default user sink: the batch's ``word:count`` lines as text files."""
    def sink(counts: DataFrame, batch_id: int) -> None:
        counts.select("line").write.mode("overwrite").text(batch_path(folder, batch_id))
    return sink


def _latest(*stamps):
    present = [s for s in stamps if s is not None]
    return max(present) if present else None


def _window_counts(lines: DataFrame, splitter: Callable[[Column], Column]) -> DataFrame:
    words = lines.select(F.window("arrived_at", WINDOW).alias("w"),
                         F.explode(splitter(F.col("line"))).alias("word"))
    return words.groupBy(F.col("w.start").alias("window_start"),
                         F.col("w.end").alias("window_end"), "word").agg(
        F.count(F.lit(1)).alias("count"))


def _with_lines(counts: DataFrame) -> DataFrame:
    return counts.withColumn("line", word_count_line(F.col("word"), F.col("count")))


def start_windowed_word_count(lines: DataFrame, run: WindowedCountRun, sink: Sink | None = None,
                              splitter: Callable[[Column], Column] = split_whitespace,
                              available_now: bool = True) -> StreamingQuery:
    """Run the windowed count over a stream of (line_id, line, arrived_at)."""
    deliver = sink or text_sink(run.lines)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts = _window_counts(batch, splitter)
        newest = batch.agg(F.max("arrived_at")).first()[0]
        if batch_id > 0:
            state = spark.read.schema(STATE_SCHEMA).parquet(batch_path(run.state, batch_id - 1))
            previous = state.where(F.col("kind") == F.lit("window")).select(*WINDOW_COLUMNS)
            counts = previous.unionByName(counts).groupBy("window_start", "window_end", "word") \
                .agg(F.sum("count").alias("count"))
            before = state.where(F.col("kind") == F.lit("carry")).first()["newest"]
            newest = _latest(newest, before)
        counts = counts.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            closed = F.lit(False) if newest is None else F.col("window_end") <= F.lit(newest)
            complete = _with_lines(counts.where(closed)).persist(StorageLevel.MEMORY_AND_DISK)
            deliver(complete, batch_id)
            write_batch(complete, run.output, batch_id)
            complete.unpersist()
            still_open = counts.where(~closed).select(
                F.lit("window").alias("kind"), *WINDOW_COLUMNS,
                F.lit(None).cast("timestamp").alias("newest"))
            carry = spark.createDataFrame([("carry", None, None, None, None, newest)], STATE_SCHEMA)
            write_batch(still_open.unionByName(carry), run.state, batch_id)
        finally:
            counts.unpersist()

    writer = lines.writeStream.foreachBatch(handle).option("checkpointLocation", run.checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def close_open_windows(spark: SparkSession, run: WindowedCountRun, sink: Sink | None = None) -> None:
    """The input has ended: deliver every window still open after the last batch
    (written as the batch after it, so a repeated call replaces itself)."""
    last = last_batch_id(spark, run.state)
    if last is None:
        return
    state = spark.read.schema(STATE_SCHEMA).parquet(batch_path(run.state, last))
    rest = _with_lines(state.where(F.col("kind") == F.lit("window")).select(*WINDOW_COLUMNS))
    (sink or text_sink(run.lines))(rest, last + 1)
    write_batch(rest, run.output, last + 1)


def read_window_counts(spark: SparkSession, run: WindowedCountRun) -> DataFrame:
    return read_batches(spark, run.output, COUNT_SCHEMA).drop("batch_id")
