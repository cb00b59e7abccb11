"""Routing records to partitions: key grouping, range splits, the default
producer partitioner, and hot-key isolation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eddy.functions.records import utf8_text
from eddy.functions.routing import default_partition, hot_key_partition
from eddy.operators.joins import lookup_join
from eddy.session import stored

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def partition_by_key(df: DataFrame, partitions: int, *keys: str) -> DataFrame:
    """Bring rows with equal keys into the same Spark partition."""
    return df.repartition(partitions, *keys)


def partition_by_range(df: DataFrame, partitions: int, *cols: str) -> DataFrame:
    """Split rows into ``partitions`` ordered, sampled ranges of ``cols``."""
    return df.repartitionByRange(partitions, *cols)


def dense_index(df: DataFrame, name: str = "row_index") -> DataFrame:
    """Number rows 0..n-1 without a global sort or a single-task window.

    Rows keep their place in their Spark partition; each partition's start is a
    prefix sum over per-partition counts (one row per partition). Both are read from
    one stored copy, since a second evaluation may deal rows to other partitions.
    """
    tagged = stored(df.withColumn("_mid", F.monotonically_increasing_id()), "numbered-rows")
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part")
                                    .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_start"))
    local = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (lookup_join(tagged.withColumn("_part", part), starts, "_part", "inner")
            .withColumn(name, F.col("_start") + local)
            .drop("_mid", "_part", "_start"))


def route_default(records: DataFrame, partitions: int = 6) -> DataFrame:
    """``new_partition`` as the default producer assigns it: keyed records by
    murmur2, null keys round-robin so their per-partition counts differ by <= 1."""
    keyed = records.where(F.col("key").isNotNull()).withColumn(
        "new_partition", default_partition(F.col("key"), partitions))
    unkeyed = dense_index(records.where(F.col("key").isNull()), "_i").withColumn(
        "new_partition", F.pmod(F.col("_i"), F.lit(partitions)).cast("int")).drop("_i")
    return keyed.unionByName(unkeyed)


def route_hot_key(records: DataFrame, hot_key: str, partitions: int = 6) -> DataFrame:
    """Hot key to the last partition, the rest hashed over the others; keyless
    records are rejected (dropped from the routed output)."""
    return (records.where(F.col("key").isNotNull())
            .withColumn("new_partition",
                        hot_key_partition(utf8_text(F.col("key")), F.col("key"), hot_key, partitions)))


def partition_load(routed: DataFrame, router: str, partitions: int,
                   weight: str | None = None) -> DataFrame:
    """Records per target partition 0..n-1, zero counts included; ``weight`` names
    a column of pre-aggregated record counts."""
    spark = routed.sparkSession
    slots = spark.range(partitions).select(F.col("id").cast("int").alias("partition"))
    amount = F.count(F.lit(1)) if weight is None else F.sum(weight)
    counts = routed.groupBy(F.col("new_partition").alias("partition")).agg(
        amount.alias("records"))
    return (slots.join(counts, "partition", "left")
            .select(F.lit(router).alias("router"), "partition",
                    F.coalesce("records", F.lit(0)).cast("bigint").alias("records")))
