"""Jobs over archived partitioned-log records and stored consumer commits:
reading by topic / pattern / partition / stored position, offset bookkeeping,
compaction, routing and publishing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.records import audit_line, one_entry_json, utf8_text
from eddy.functions.routing import (default_partition_of_hash, hot_key_partition_of_hash,
                                    murmur2)
from eddy.operators import compaction, offsets, publish, routing
from eddy.operators.sinks import write_version
from eddy.session import new_run_dir, stored
from eddy.sources import records as rec
from eddy.sources.tables import read_table

CUSTOMER_COUNTRIES = "customerCountries"
DEFAULT_GROUP = "country-counter"
DEFAULT_ASSIGNMENT = ((CUSTOMER_COUNTRIES, 0), (CUSTOMER_COUNTRIES, 3))
HOT_KEY = "Velmora Supply"


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_records")


def _commits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "consumer_commits")


def audit_records(records: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Decoded key/value and one audit line per record of the named topics."""
    picked = rec.subscribe(records, topics)
    key, value = utf8_text(F.col("key")), utf8_text(F.col("value"))
    return picked.select(
        "topic", "partition", "offset", key.alias("key"), value.alias("value"),
        audit_line(F.col("topic"), F.col("partition"), F.col("offset"), key, value).alias("audit"))


def consume_topics_audit_batch(spark: SparkSession, folder: str,
                               topics: Sequence[str] = (CUSTOMER_COUNTRIES,)) -> DataFrame:
    """The audit over the archived records in one batch pass."""
    return audit_records(_records(spark, folder), topics)


def records_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer-country record as a one-entry JSON object mapping key to value."""
    picked = rec.subscribe(_records(spark, folder), [CUSTOMER_COUNTRIES])
    return picked.select("partition", "offset", one_entry_json(
        utf8_text(F.col("key")), utf8_text(F.col("value"))).alias("json"))


def subscribe_topic_pattern(spark: SparkSession, folder: str, pattern: str = "test.*") -> DataFrame:
    """Every record of the topics whose whole name matches ``pattern``."""
    return rec.subscribe_pattern(_records(spark, folder), pattern).select(
        "topic", "partition", "offset", "key", "value", "ts")


def assign_partitions(spark: SparkSession, folder: str,
                      pairs: Sequence[tuple[str, int]] = DEFAULT_ASSIGNMENT) -> DataFrame:
    """Every record of an explicitly assigned list of (topic, partition) pairs."""
    return rec.assign(_records(spark, folder), pairs).select(
        "topic", "partition", "offset", "key", "value")


def resume_from_committed_offsets(spark: SparkSession, folder: str, group: str = DEFAULT_GROUP,
                                  topics: Sequence[str] = (CUSTOMER_COUNTRIES,),
                                  reset: str = "latest") -> DataFrame:
    """Records a consumer group reads when it resumes at its stored positions, falling back to the
    earliest or latest record where a position is missing or out of range."""
    return offsets.resume_from_committed(
        _records(spark, folder), _commits(spark, folder), group, topics, reset).select(
        "topic", "partition", "offset", "key", "value")


def seek_relative(spark: SparkSession, folder: str, group: str = DEFAULT_GROUP,
                  topics: Sequence[str] = (CUSTOMER_COUNTRIES,), shift: int = -100) -> DataFrame:
    """Records read after moving each partition's stored position by ``shift``, clamped to the
    partition's bounds."""
    return offsets.seek_relative(
        _records(spark, folder), _commits(spark, folder), group, topics, shift).select(
        "topic", "partition", "offset")


# Consumer group whose progress the archive reader stores.
ARCHIVE_GROUP = "record-archiver"


def next_offsets(spark: SparkSession, folder: str, group: str = ARCHIVE_GROUP) -> DataFrame:
    """Resume points after processing every record, committed to a commit store in
    the schema a restarting consumer reads, and returned as read back."""
    store = f"{new_run_dir(spark, 'stored-offsets')}/commits"
    stored = offsets.commit_positions(offsets.next_offsets(_records(spark, folder)), group, store)
    return stored.select("topic", "partition", "next_offset", "metadata")


def topic_partition_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest and last offset and distinct record count of every non-empty partition."""
    return offsets.partition_bounds(_records(spark, folder))


def current_committed_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """The current stored position of every group in every partition it has committed."""
    return offsets.current_positions(_commits(spark, folder))


def consumer_group_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How far each group is behind the end of every partition of the topics it committed to."""
    return offsets.group_lag(_commits(spark, folder), _records(spark, folder))


def compacted_customer_countries(records: DataFrame) -> DataFrame:
    return compaction.customer_countries(compaction.compact(
        records.where(rec.topics_filter([CUSTOMER_COUNTRIES]))))


def compact_customer_countries(spark: SparkSession, folder: str) -> DataFrame:
    """The compacted table, written as a new version replacing the previous one."""
    table = f"{new_run_dir(spark, 'compacted-countries')}/table"
    return write_version(compacted_customer_countries(_records(spark, folder)), table)


def customers_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customers per country in the compacted customer-country topic."""
    return compaction.customers_per_country(compacted_customer_countries(_records(spark, folder)))


def route_default_partition(spark: SparkSession, folder: str, n: int = 6) -> DataFrame:
    """The partition the default producer gives every record: murmur2 of the key, null keys spread
    evenly."""
    distinct = rec.distinct_records(_records(spark, folder))
    return routing.route_default(distinct, n).select("topic", "partition", "offset", "new_partition")


def route_hot_key_partition(spark: SparkSession, folder: str, hot_key: str = HOT_KEY,
                            n: int = 6) -> DataFrame:
    """Hot-key routing of the customer-country records: the hot key alone in the last partition."""
    picked = rec.subscribe(_records(spark, folder), [CUSTOMER_COUNTRIES])
    return routing.route_hot_key(picked, hot_key, n).select("partition", "offset", "new_partition")


def hot_key_partition_load(spark: SparkSession, folder: str, hot_key: str = HOT_KEY,
                           n: int = 6) -> DataFrame:
    """Records per partition under default and hot-key routing, zero counts included.

    Each key is hashed once; both routers derive their partition from that hash.
    """
    keyed = rec.subscribe(_records(spark, folder), [CUSTOMER_COUNTRIES]).where(
        F.col("key").isNotNull()).select("key", murmur2(F.col("key")).alias("_hash"))
    routed = keyed.select(
        default_partition_of_hash(F.col("_hash"), n).alias("default"),
        hot_key_partition_of_hash(utf8_text(F.col("key")), F.col("_hash"), hot_key, n)
        .alias("hot_key"))
    load = stored(routed.groupBy("default", "hot_key").agg(F.count(F.lit(1)).alias("records")),
                  "partition-load")
    default = routing.partition_load(load.select(F.col("default").alias("new_partition"),
                                                 "records"), "default", n, weight="records")
    hot = routing.partition_load(load.select(F.col("hot_key").alias("new_partition"),
                                             "records"), "hot_key", n, weight="records")
    return default.unionByName(hot)


# Receipt order of newly published customer-country records within a partition.
PUBLISH_ORDER = ["updated_at", "id", "name", "email", "fax_number", "country"]


def publish_customer_countries(spark: SparkSession, folder: str, n: int = 6) -> DataFrame:
    """Append each contact's country to the topic and return one receipt per record."""
    contacts = read_table(spark, folder, "customer_contacts").where(F.col("country").isNotNull())
    out = publish.outgoing(contacts, CUSTOMER_COUNTRIES, F.col("name"), F.col("country"), n)
    log = _records(spark, folder).where(rec.topics_filter([CUSTOMER_COUNTRIES]))
    topic = f"{new_run_dir(spark, 'published-countries')}/topic"
    return publish.append_with_receipts(publish.assign_offsets(out, log, PUBLISH_ORDER), topic)


def publish_with_rejects(spark: SparkSession, folder: str, n: int = 6) -> DataFrame:
    """Status of every record; rejects go to an errors table, the rest are published."""
    contacts = read_table(spark, folder, "customer_contacts")
    status = contacts.select("id", "name", "country", "updated_at", "email", "fax_number",
                             publish.send_status(F.col("name"), F.col("country")).alias("status"))
    run = new_run_dir(spark, "publish-with-rejects")
    return publish.publish_or_reject(status, CUSTOMER_COUNTRIES, n, f"{run}/topic",
                                     f"{run}/errors").select("id", "name", "country", "status")


_DISTINCT_COUNTRY_RECORDS = """
  SELECT DISTINCT topic, partition, "offset", key, value, ts
  FROM topic_records WHERE topic = 'customerCountries'
"""

AUDIT_LINES_SQL = f"""
WITH r AS ({_DISTINCT_COUNTRY_RECORDS})
SELECT topic, partition, "offset", decode(key) AS key, decode(value) AS value,
       'topic = ' || topic || ', partition = ' || partition || ', offset = ' || "offset"
       || ', customer = ' || coalesce(decode(key), 'null')
       || ', country = ' || coalesce(decode(value), 'null') AS audit
FROM r
"""

ONE_ENTRY_JSON_SQL = f"""
WITH r AS ({_DISTINCT_COUNTRY_RECORDS})
SELECT partition, "offset",
       CASE WHEN key IS NULL THEN NULL WHEN value IS NULL THEN '{{}}'
            ELSE json_object(decode(key), decode(value))::VARCHAR END AS json
FROM r
"""

PATTERN_RECORDS_SQL = """
SELECT DISTINCT topic, partition, "offset", key, value, ts
FROM topic_records WHERE regexp_full_match(topic, 'test.*')
"""

ASSIGNED_RECORDS_SQL = """
SELECT DISTINCT topic, partition, "offset", key, value
FROM topic_records
WHERE (topic = 'customerCountries' AND partition = 0) OR (topic = 'customerCountries' AND partition = 3)
"""

_GROUP_START = """
  r AS (SELECT DISTINCT topic, partition, "offset", key, value
        FROM topic_records WHERE topic = 'customerCountries'),
  b AS (SELECT topic, partition, min("offset") AS e, max("offset") AS l FROM r GROUP BY ALL),
  p AS (SELECT topic, partition, next_offset AS pos FROM (
          SELECT *, row_number() OVER (PARTITION BY topic, partition
                                       ORDER BY committed_at DESC, next_offset DESC) AS rn
          FROM consumer_commits WHERE group_id = 'country-counter') WHERE rn = 1)
"""

RESUMED_RECORDS_SQL = f"""
WITH {_GROUP_START},
  s AS (SELECT b.topic, b.partition,
               CASE WHEN p.pos IS NOT NULL AND p.pos BETWEEN b.e AND b.l + 1 THEN p.pos
                    ELSE b.l + 1 END AS st
        FROM b LEFT JOIN p USING (topic, partition))
SELECT r.topic, r.partition, r."offset", r.key, r.value
FROM r JOIN s USING (topic, partition) WHERE r."offset" >= s.st
"""

SHIFTED_RECORDS_SQL = f"""
WITH {_GROUP_START},
  s AS (SELECT b.topic, b.partition,
               least(greatest(coalesce(p.pos, b.l + 1) - 100, b.e), b.l + 1) AS st
        FROM b LEFT JOIN p USING (topic, partition))
SELECT r.topic, r.partition, r."offset"
FROM r JOIN s USING (topic, partition) WHERE r."offset" >= s.st
"""

NEXT_OFFSETS_SQL = """
SELECT topic, partition, max("offset") + 1 AS next_offset, 'no metadata' AS metadata
FROM topic_records GROUP BY topic, partition
"""

PARTITION_BOUNDS_SQL = """
SELECT topic, partition, min("offset") AS earliest_offset, max("offset") AS last_offset,
       count(DISTINCT "offset") AS records
FROM topic_records GROUP BY topic, partition
"""

_CURRENT_COMMITS = """
  SELECT group_id, topic, partition, next_offset, metadata, committed_at FROM (
    SELECT *, row_number() OVER (
        PARTITION BY group_id, topic, partition
        ORDER BY committed_at DESC, next_offset DESC, metadata DESC NULLS LAST) AS rn
    FROM consumer_commits) WHERE rn = 1
"""

CURRENT_COMMITS_SQL = _CURRENT_COMMITS

GROUP_LAG_SQL = f"""
WITH b AS (SELECT topic, partition, min("offset") AS e, max("offset") AS l,
                  count(DISTINCT "offset") AS n
           FROM topic_records GROUP BY topic, partition),
     g AS (SELECT DISTINCT group_id, topic FROM consumer_commits),
     c AS ({_CURRENT_COMMITS})
SELECT g.group_id, g.topic, b.partition, b.l + 1 AS end_offset, c.next_offset AS committed,
       CASE WHEN c.next_offset IS NULL OR c.next_offset < b.e THEN b.n
            WHEN c.next_offset > b.l + 1 THEN 0
            ELSE b.l + 1 - c.next_offset END AS lag
FROM g JOIN b USING (topic)
LEFT JOIN c ON c.group_id = g.group_id AND c.topic = g.topic AND c.partition = b.partition
"""

_COMPACTED = f"""
  SELECT partition, decode(key) AS customer, decode(value) AS country, "offset", ts FROM (
    SELECT *, row_number() OVER (PARTITION BY partition, key ORDER BY "offset" DESC) AS rn
    FROM ({_DISTINCT_COUNTRY_RECORDS}) WHERE key IS NOT NULL)
  WHERE rn = 1 AND value IS NOT NULL
"""

COMPACTED_SQL = _COMPACTED

CUSTOMERS_PER_COUNTRY_SQL = f"""
SELECT country, count(DISTINCT customer) AS customers FROM ({_COMPACTED}) GROUP BY country
"""

SEND_STATUS_SQL = """
SELECT id, name, country,
       CASE WHEN country IS NULL THEN 'null_value'
            WHEN coalesce(strlen(name), 0) + strlen(country) > 1048576 THEN 'too_large'
            ELSE 'sent' END AS status
FROM customer_contacts
"""

DISTINCT_RECORDS_SQL = """
SELECT DISTINCT topic, partition, "offset", key, value, ts FROM topic_records
"""
