"""Partitioned-log records in the record schema, from a live topic or an archive.

Live topics are read with Spark's Kafka source; the option builders below give
subscribe / pattern / assign / starting-offset options in its format. Archived
records (any DataFrame with topic, partition, offset, key, value[, ts]) get the
same selections as Column filters, which reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("ts", T.TimestampType()),
])
RECORD_ID = ["topic", "partition", "offset"]


def read_records_stream(spark, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Archived records in the record schema as a stream, oldest files first."""
    return (spark.readStream.schema(RECORD_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); redelivered copies are identical."""
    return records.dropDuplicates(RECORD_ID)


def topics_filter(topics: Iterable[str]) -> Column:
    return F.col("topic").isin(list(topics))


def pattern_filter(pattern: str) -> Column:
    """Whole-name, case-sensitive regular-expression match on the topic."""
    return F.col("topic").rlike(f"^(?:{pattern})\\z")


def partitions_filter(pairs: Iterable[tuple[str, int]]) -> Column:
    """Exactly the listed (topic, partition) pairs, as one list of partitions per topic."""
    partitions: dict[str, list[int]] = {}
    for topic, partition in pairs:
        partitions.setdefault(topic, []).append(partition)
    cond = F.lit(False)
    for topic, numbers in partitions.items():
        cond = cond | ((F.col("topic") == F.lit(topic)) & F.col("partition").isin(numbers))
    return cond


def subscribe(records: DataFrame, topics: Iterable[str]) -> DataFrame:
    """Every partition of the named topics, one row per record."""
    return distinct_records(records.where(topics_filter(topics)))


def subscribe_pattern(records: DataFrame, pattern: str) -> DataFrame:
    return distinct_records(records.where(pattern_filter(pattern)))


def assign(records: DataFrame, pairs: Iterable[tuple[str, int]]) -> DataFrame:
    """Explicitly assigned partitions, without any group bookkeeping."""
    return distinct_records(records.where(partitions_filter(
        [(str(topic), int(partition)) for topic, partition in pairs])))


def starting_offsets(positions: DataFrame) -> dict[str, dict[int, int]]:
    """Stored positions (one row per partition: topic, partition, next_offset) in the form
    that ``kafka_options`` takes as ``starting``."""
    starts: dict[str, dict[int, int]] = {}
    for topic, partition, offset in positions.select("topic", "partition", "next_offset").collect():
        starts.setdefault(topic, {})[partition] = offset
    return starts


def kafka_options(bootstrap: str, *, topics: Iterable[str] | None = None,
                  pattern: str | None = None,
                  partitions: Iterable[tuple[str, int]] | None = None,
                  starting: str | Mapping[str, Mapping[int, int]] | None = None,
                  max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    """Options for ``spark.readStream.format("kafka")`` selecting what to read.

    ``starting`` is "earliest", "latest", or {topic: {partition: offset}} where
    each offset is the next one to read (inclusive).
    """
    chosen = [x is not None for x in (topics, pattern, partitions)]
    if sum(chosen) != 1:
        raise ValueError("give exactly one of topics, pattern or partitions")
    opts = {"kafka.bootstrap.servers": bootstrap}
    if topics is not None:
        opts["subscribe"] = ",".join(topics)
    elif pattern is not None:
        opts["subscribePattern"] = pattern
    else:
        grouped: dict[str, list[int]] = {}
        for topic, partition in partitions:
            grouped.setdefault(topic, []).append(int(partition))
        opts["assign"] = json.dumps(grouped, sort_keys=True)
    if starting is not None:
        if isinstance(starting, str):
            opts["startingOffsets"] = starting
        else:
            opts["startingOffsets"] = json.dumps(
                {t: {str(p): int(o) for p, o in offs.items()} for t, offs in starting.items()},
                sort_keys=True)
    if max_offsets_per_trigger is not None:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts
