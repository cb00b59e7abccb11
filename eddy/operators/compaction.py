"""Log compaction: the latest value per key, with tombstones removing keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.functions.records import utf8_text


def compact(records: DataFrame) -> DataFrame:
    """Per (topic, partition, key bytes) the record with the greatest offset; keys
    whose latest value is null are deleted. Null keys are ignored. Redelivered
    copies are identical, so the max needs no de-duplication first."""
    latest = (records.where(F.col("key").isNotNull())
              .groupBy("topic", "partition", "key")
              .agg(F.max(F.struct("offset", "value", "ts")).alias("r")))
    return latest.where(F.col("r.value").isNotNull()).select(
        "topic", "partition", "key", F.col("r.value").alias("value"),
        F.col("r.offset").alias("offset"), F.col("r.ts").alias("ts"))


def customer_countries(compacted: DataFrame) -> DataFrame:
    """Compacted customer-country records as text."""
    return compacted.select("partition", utf8_text(F.col("key")).alias("customer"),
                            utf8_text(F.col("value")).alias("country"), "offset", "ts")


def customers_per_country(compacted_text: DataFrame) -> DataFrame:
    """Distinct customers per country."""
    return compacted_text.groupBy("country").agg(F.count_distinct("customer").alias("customers"))
