"""Publishing keyed records to a partitioned log, as table jobs.

Records are projected to the outgoing schema (topic, partition, key, value),
checked before sending, and given the offsets the log assigns: each partition
continues after its last stored offset, in a stated order. Offsets are numbered
with the distributed ordered scan, so a partition that receives a third of the
records is still numbered by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.functions.records import utf8_bytes
from eddy.functions.routing import default_partition
from eddy.operators.joins import lookup_join
from eddy.operators.offsets import next_offsets
from eddy.operators.scan import ordered_scan
from eddy.session import stored

# Largest serialized key plus value (bytes) a record may have to be sent.
MAX_RECORD_BYTES = 1_048_576


def outgoing(df: DataFrame, topic: str, key: Column, value: Column, partitions: int) -> DataFrame:
    """Add the outgoing record columns; the partition is the default producer's."""
    return df.withColumns({
        "topic": F.lit(topic),
        "key": utf8_bytes(key),
        "value": utf8_bytes(value),
    }).withColumn("partition", default_partition(F.col("key"), partitions))


def send_status(key_text: Column, value_text: Column, max_bytes: int = MAX_RECORD_BYTES) -> Column:
    """'null_value', 'too_large' or 'sent' for one record."""
    size = F.coalesce(F.octet_length(key_text), F.lit(0)) + F.octet_length(value_text)
    return (F.when(value_text.isNull(), F.lit("null_value"))
            .when(size > F.lit(max_bytes), F.lit("too_large"))
            .otherwise(F.lit("sent")))


def assign_offsets(outgoing_records: DataFrame, log: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Offsets each new record gets when appended after the log's existing records
    of the same topic and partition (0 for an empty partition), in ``order``."""
    ends = next_offsets(log.select("topic", "partition", "offset")).select(
        "topic", "partition", F.col("next_offset").alias("_base"))
    numbered = ordered_scan(outgoing_records, ["topic", "partition"], list(order),
                            {"_n": ("count", None)})
    return (lookup_join(numbered, ends, ["topic", "partition"], "left")
            .withColumn("offset", F.coalesce(F.col("_base"), F.lit(0).cast("bigint"))
                        + F.col("_n") - F.lit(1))
            .drop("_base", "_n"))


RECEIPT_COLUMNS = ["id", "topic", "partition", "offset"]


def append_with_receipts(numbered: DataFrame, topic_folder: str) -> DataFrame:
    """Append the records (outgoing schema plus their offsets) to the topic table
    and return one receipt per record, read back from what was written."""
    numbered.select("topic", "partition", "offset", "key", "value", "id") \
        .write.mode("append").parquet(topic_folder)
    return numbered.sparkSession.read.parquet(topic_folder).select(*RECEIPT_COLUMNS)


def publish_or_reject(status: DataFrame, topic: str, partitions: int, topic_folder: str,
                      errors_folder: str) -> DataFrame:
    """Write records whose status is not 'sent' to the errors table and publish the
    rest; returns the status rows (computed once, shared by both writes)."""
    status = stored(status, "send-status")
    status.where(F.col("status") != F.lit("sent")).write.mode("append").parquet(errors_folder)
    sent = status.where(F.col("status") == F.lit("sent"))
    outgoing(sent, topic, F.col("name"), F.col("country"), partitions) \
        .select("topic", "partition", "key", "value").write.mode("append").parquet(topic_folder)
    return status
