"""Consumer-position operators over record tables and stored commits.

A stored position always means "the next offset to read". Every per-partition
table here has one row per (topic, partition), so it is bounded by the number
of partitions, never by the number of records.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.operators.joins import lookup_join
from eddy.sources.records import distinct_records, topics_filter

NO_METADATA = "no metadata"
PARTITION = ["topic", "partition"]


def next_offsets(records: DataFrame, metadata: str = NO_METADATA) -> DataFrame:
    """Resume point per partition after processing ``records``: greatest offset + 1."""
    return records.groupBy(*PARTITION).agg(
        (F.max("offset") + F.lit(1)).alias("next_offset"),
        F.lit(metadata).alias("metadata"))


def as_commits(positions: DataFrame, group_id: str) -> DataFrame:
    """Positions (topic, partition, next_offset, metadata) as commit rows of a
    consumer group, stamped now, in the schema a restarting consumer reads."""
    return positions.select(F.lit(group_id).alias("group_id"), *PARTITION, "next_offset",
                            "metadata", F.current_timestamp().alias("committed_at"))


def commit_positions(positions: DataFrame, group_id: str, store: str) -> DataFrame:
    """Append the positions to a commit store and return the group's current
    positions as read back from it (what the group resumes from)."""
    as_commits(positions, group_id).write.mode("append").parquet(store)
    commits = positions.sparkSession.read.parquet(store)
    return current_positions(commits.where(F.col("group_id") == F.lit(group_id)))


def partition_bounds(records: DataFrame) -> DataFrame:
    """Earliest and last offset and distinct record count of every non-empty partition."""
    return records.groupBy(*PARTITION).agg(
        F.min("offset").alias("earliest_offset"),
        F.max("offset").alias("last_offset"),
        F.count_distinct("offset").alias("records"))


def current_positions(commits: DataFrame) -> DataFrame:
    """Latest commit per (group, topic, partition): greatest committed_at, then the
    greater next_offset, then the greatest metadata (null smallest)."""
    pick = F.max(F.struct(
        F.col("committed_at").alias("at"),
        F.col("next_offset").alias("pos"),
        F.col("metadata").isNotNull().alias("has_meta"),
        F.col("metadata").alias("meta"))).alias("c")
    return (commits.groupBy("group_id", *PARTITION).agg(pick)
            .select("group_id", *PARTITION,
                    F.col("c.pos").alias("next_offset"),
                    F.col("c.meta").alias("metadata"),
                    F.col("c.at").alias("committed_at")))


def group_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Lag of every group in every non-empty partition of each topic it committed to."""
    bounds = partition_bounds(distinct_records(records))
    groups = commits.select("group_id", "topic").distinct()
    positions = current_positions(commits).select(
        "group_id", *PARTITION, F.col("next_offset").alias("committed"))
    end = F.col("last_offset") + F.lit(1)
    committed = F.col("committed")
    lag = (F.when(committed.isNull() | (committed < F.col("earliest_offset")), F.col("records"))
           .when(committed > end, F.lit(0).cast("bigint"))
           .otherwise(end - committed))
    return (groups.join(bounds, "topic")
            .join(positions, ["group_id", *PARTITION], "left")
            .select("group_id", *PARTITION, end.alias("end_offset"), "committed",
                    lag.alias("lag")))


def _group_positions(commits: DataFrame, group: str) -> DataFrame:
    return (current_positions(commits.where(F.col("group_id") == F.lit(group)))
            .select(*PARTITION, F.col("next_offset").alias("position")))


def resume_starts(records: DataFrame, commits: DataFrame, group: str,
                  reset: str = "latest") -> DataFrame:
    """Start offset (inclusive) per partition of ``records`` for ``group``.

    The stored position is used when earliest <= position <= last + 1; otherwise
    ``reset`` decides: "earliest" reads everything, "latest" reads nothing new.
    """
    if reset not in ("earliest", "latest"):
        raise ValueError("reset must be 'earliest' or 'latest'")
    bounds = partition_bounds(records)
    pos = F.col("position")
    in_range = pos.isNotNull() & (pos >= F.col("earliest_offset")) & \
        (pos <= F.col("last_offset") + F.lit(1))
    fallback = F.col("earliest_offset") if reset == "earliest" else F.col("last_offset") + F.lit(1)
    return (bounds.join(_group_positions(commits, group), PARTITION, "left")
            .select(*PARTITION, F.when(in_range, pos).otherwise(fallback).alias("start_offset")))


def read_from(records: DataFrame, starts: DataFrame) -> DataFrame:
    """Records at or after each partition's start offset (partitions without a start: none)."""
    return (lookup_join(records, starts, PARTITION, "inner")
            .where(F.col("offset") >= F.col("start_offset")).drop("start_offset"))


def resume_from_committed(records: DataFrame, commits: DataFrame, group: str,
                          topics: Iterable[str], reset: str = "latest") -> DataFrame:
    """Records a group reads when it resumes at its stored positions."""
    recs = distinct_records(records.where(topics_filter(topics)))
    return read_from(recs, resume_starts(recs, commits, group, reset))


def seek_starts(records: DataFrame, commits: DataFrame, group: str, shift: int) -> DataFrame:
    """Start per partition: stored position (or end) moved by ``shift``, clamped to
    [earliest, last + 1]."""
    bounds = partition_bounds(records)
    end = F.col("last_offset") + F.lit(1)
    base = F.coalesce(F.col("position"), end)
    start = F.least(F.greatest(base + F.lit(shift), F.col("earliest_offset")), end)
    return (bounds.join(_group_positions(commits, group), PARTITION, "left")
            .select(*PARTITION, start.alias("start_offset")))


def seek_relative(records: DataFrame, commits: DataFrame, group: str,
                  topics: Iterable[str], shift: int) -> DataFrame:
    """Rewind (negative shift) or skip records from the group's stored positions."""
    recs = distinct_records(records.where(topics_filter(topics)))
    return read_from(recs, seek_starts(recs, commits, group, shift))
