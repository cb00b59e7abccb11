"""Jobs on whole topics: counting with stored positions, moving a topic to more partitions,
restoring an archive, and reading on after topics have grown.

``bootstrap`` is the address of a live log; without it, topics are tables of records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators import offsets, routing
from eddy.operators.joins import lookup_join
from eddy.operators.scan import ordered_scan
from eddy.plans.records import CUSTOMER_COUNTRIES
from eddy.session import new_run_dir, stored
from eddy.sources.live import read_log, write_log
from eddy.sources.records import distinct_records, topics_filter
from eddy.sources.tables import read_table
from eddy.streaming.counter import count_new_records, read_country_counts


def _topic(spark: SparkSession, folder: str, topic: str, bootstrap: str | None) -> DataFrame:
    if bootstrap:
        return read_log(spark, bootstrap, topics=[topic])
    return read_table(spark, folder, "topic_records").where(topics_filter([topic]))


def _publish(records: DataFrame, name: str, bootstrap: str | None) -> DataFrame:
    """Publish records with their partitions and offsets; returns them as a stored table."""
    published = stored(records, name)
    if bootstrap:
        write_log(published, bootstrap)
    return published


def country_counter(spark: SparkSession, folder: str, table: str | None = None,
                    bootstrap: str | None = None) -> DataFrame:
    """Count the customer-country records that ``table`` has not counted yet, and return all
    counts with the position that each partition is read up to."""
    table = table or f"{new_run_dir(spark, 'country-counts')}/table"
    count_new_records(_topic(spark, folder, CUSTOMER_COUNTRIES, bootstrap), table)
    return read_country_counts(spark, table)


def grow_topic_partitions(spark: SparkSession, folder: str, topic: str = CUSTOMER_COUNTRIES,
                          partitions: int = 20, bootstrap: str | None = None) -> DataFrame:
    """Publish a topic's records to a new topic with more partitions.

    Records with one key meet in one partition, where they keep the order of their old
    offsets. Returns where every record was and where it went.
    """
    records = routing.route_default(distinct_records(_topic(spark, folder, topic, bootstrap)), partitions)
    placed = ordered_scan(records, ["new_partition"], ["offset", "partition"], {"_n": ("count", None)})
    published = _publish(placed.select(
        F.lit(f"{topic}-{partitions}").alias("topic"), F.col("new_partition").alias("partition"),
        (F.col("_n") - 1).alias("offset"), "key", "value",
        F.col("partition").alias("old_partition"), F.col("offset").alias("old_offset")),
        "grown-topic", bootstrap)
    return published.select(F.col("old_partition").alias("partition"), F.col("old_offset").alias("offset"),
                            F.col("partition").alias("new_partition"), F.col("offset").alias("new_offset"))


def restore_topic_archive(spark: SparkSession, folder: str, store: str | None = None,
                          bootstrap: str | None = None) -> DataFrame:
    """Publish archived records to an empty log and carry the stored positions over.

    Every record goes to the partition it had, numbered from 0 in its old order. Records and
    positions are ordered together: a position moves to the number of records before it. The
    new positions are appended to the commits at ``store``.
    """
    records = distinct_records(read_table(spark, folder, "topic_records"))
    commits = offsets.current_positions(read_table(spark, folder, "consumer_commits"))
    events = records.select("topic", "partition", "offset", F.lit(1).alias("is_record"), "key", "value") \
        .unionByName(commits.select("topic", "partition", F.col("next_offset").alias("offset"),
                                    F.lit(0).alias("is_record"), "group_id", "metadata"),
                     allowMissingColumns=True)
    ranked = stored(ordered_scan(events, ["topic", "partition"], ["offset", "is_record"],
                                 {"before": ("sum", "is_record")}), "restored-order")
    _publish(ranked.where("is_record = 1").select(
        "topic", "partition", (F.col("before") - 1).alias("offset"), "key", "value"),
        "restored-log", bootstrap)
    moved = ranked.where("is_record = 0").select(
        "group_id", "topic", "partition", F.col("offset").alias("old_offset"),
        F.col("before").alias("new_offset"), "metadata")
    moved.select("group_id", "topic", "partition", F.col("new_offset").alias("next_offset"), "metadata",
                 F.current_timestamp().alias("committed_at")).write.mode("append").parquet(
        store or f"{new_run_dir(spark, 'restored-positions')}/commits")
    return moved.drop("metadata")


def read_new_records(records: DataFrame, store: str, group: str) -> DataFrame:
    """What a group has not read yet, given the commits at ``store``; then store how far it is.

    A partition without a stored position is read from its first record. ``start_offset``
    is the stored position. Repeats count once.
    """
    spark = records.sparkSession
    positions = offsets.current_positions(spark.read.parquet(store).where(F.col("group_id") == group)) \
        .select("topic", "partition", F.col("next_offset").alias("start_offset"))
    start = F.col("start_offset")
    found = stored(distinct_records(lookup_join(records, positions, ["topic", "partition"]).where(
        start.isNull() | (F.col("offset") >= start))), "new-records")
    offsets.as_commits(offsets.next_offsets(found), group).write.mode("append").parquet(store)
    return found


def seek_after_topic_change(spark: SparkSession, folder: str, group: str = "record-archiver") -> DataFrame:
    """Read all archived records and store the positions, then read only what the topics and
    their new partitions have gained since."""
    store = f"{new_run_dir(spark, 'stored-offsets')}/commits"
    archived = read_table(spark, folder, "topic_records")
    offsets.commit_positions(offsets.next_offsets(archived), group, store)
    grown = archived.unionByName(read_table(spark, folder, "topic_growth"))
    return read_new_records(grown, store, group).select(
        "topic", "partition", "offset", "start_offset", "key", "value")


_COUNTRY_RECORDS = """
  SELECT DISTINCT partition, "offset", key, value FROM topic_records WHERE topic = 'customerCountries'
"""

COUNTRY_COUNTS_SQL = f"""
WITH r AS ({_COUNTRY_RECORDS})
SELECT partition, decode(value) AS country, count(*) AS records,
       max(max("offset")) OVER (PARTITION BY partition) + 1 AS next_offset
FROM r GROUP BY partition, decode(value)
"""

RESTORED_POSITIONS_SQL = """
WITH r AS (SELECT DISTINCT topic, partition, "offset" FROM topic_records),
     c AS (SELECT DISTINCT group_id, topic, partition,
                  first_value(next_offset) OVER (PARTITION BY group_id, topic, partition
                      ORDER BY committed_at DESC, next_offset DESC) AS old_offset
           FROM consumer_commits)
SELECT group_id, c.topic, c.partition, old_offset, count(r."offset") AS new_offset
FROM c LEFT JOIN r ON r.topic = c.topic AND r.partition = c.partition AND r."offset" < old_offset
GROUP BY ALL
"""

NEW_RECORDS_SQL = """
WITH s AS (SELECT topic, partition, max("offset") + 1 AS start_offset FROM topic_records GROUP BY ALL),
     r AS (SELECT topic, partition, "offset", key, value FROM topic_records
           UNION SELECT topic, partition, "offset", key, value FROM topic_growth)
SELECT topic, partition, "offset", start_offset, key, value
FROM r LEFT JOIN s USING (topic, partition) WHERE start_offset IS NULL OR "offset" >= start_offset
"""
