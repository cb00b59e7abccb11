"""A restartable consumer that counts records per country.

Counts and read positions lie in the same rows, and a run replaces the rows of a log
partition in one atomic step. So the counts of a partition cover exactly its records below
its position at every moment, and a run that starts anew, after whatever failure, goes on
from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eddy.functions.records import utf8_text
from eddy.operators.joins import lookup_join
from eddy.session import stored
from eddy.streaming.committed import read_parts, replace_parts

COUNT_SCHEMA = "partition int, country string, records bigint, next_offset bigint"


def read_country_counts(spark: SparkSession, table: str) -> DataFrame:
    """Records per partition and country so far, with the partition's next offset to read."""
    return read_parts(spark, table, COUNT_SCHEMA, "partition")


def count_new_records(records: DataFrame, table: str) -> None:
    """Add the records of one topic that lie at or past the stored positions to ``table``.

    ``records`` holds the topic from the stored positions on at least, each partition
    without holes; what lies before them is skipped and repeats count once. A null value
    counts for a null country. Partitions without new records keep their rows.
    """
    counts = read_country_counts(records.sparkSession, table)
    starts = counts.groupBy("partition").agg(F.max("next_offset").alias("start"))
    fresh = lookup_join(records.select("partition", "offset", "value"), starts, "partition") \
        .where(F.col("start").isNull() | (F.col("offset") >= F.col("start")))
    found = stored(fresh.dropDuplicates(["partition", "offset"]).groupBy(
        "partition", utf8_text(F.col("value")).alias("country")).agg(
        F.count(F.lit(1)).alias("records"), (F.max("offset") + 1).alias("next_offset")), "new-counts")
    ends = F.broadcast(found.groupBy("partition").agg(F.max("next_offset").alias("next_offset")))
    both = counts.join(ends.select("partition"), "partition", "left_semi").unionByName(found)
    totals = both.groupBy("partition", "country").agg(F.sum("records").alias("records"))
    if not found.isEmpty():
        replace_parts(totals.join(ends, "partition"), table, "partition")


def start_country_counter(records: DataFrame, table: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Count a stream of one topic's records. ``table`` decides what is new, so a lost
    checkpoint does no harm."""
    writer = records.writeStream.foreachBatch(
        lambda batch, _: count_new_records(batch, table)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
