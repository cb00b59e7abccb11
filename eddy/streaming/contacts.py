"""Streaming contact synchronisation: decode customer-contact messages from the
log and keep the latest decoded state per customer id.

Each micro-batch is decoded once with the writer schemas of the registry
(loaded when the job starts); undecodable records go to the quarantine and the
batch's winner per id is upserted into the current table. The current table is
kept as an upsert log: every batch writes its winners under its batch id, and
the current row of an id is the greatest of its versions, so repeated records
and re-run batches change nothing. Every few batches the log is compacted into
a snapshot (one row per id) covering all batches up to then; the current table
is the latest snapshot merged with the newer batches only.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eddy.operators.avro import decode_framed
from eddy.sources.records import distinct_records
from eddy.streaming.batches import read_batches, write_batch

CONTACT_FIELDS = ["schema_id", "name", "email", "fax_number"]
CURRENT_COLUMNS = ["id", "schema_id", "name", "email", "fax_number", "partition", "offset"]
UPSERT_SCHEMA = ("id int, ts timestamp, partition int, offset bigint, schema_id int, "
                 "name string, email string, fax_number string")
REJECT_SCHEMA = "partition int, offset bigint, reason string"
# Batches between two compactions of the upsert log.
COMPACT_EVERY = 8


def latest_per_id(decoded: DataFrame) -> DataFrame:
    """Per id the record with the greatest (ts, partition, offset)."""
    win = F.max(F.struct("ts", "partition", "offset", *CONTACT_FIELDS)).alias("w")
    return decoded.groupBy("id").agg(win).select(
        "id", *[F.col(f"w.{c}").alias(c) for c in ["ts", "partition", "offset", *CONTACT_FIELDS]])


def _latest_snapshot(spark: SparkSession, folder: str, before: int | None = None) -> int | None:
    """Last batch id covered by a snapshot (below ``before`` if given)."""
    try:
        snaps = spark.read.parquet(f"{folder}/snapshots")
    except Exception:  # no snapshot written yet
        return None
    if before is not None:
        snaps = snaps.where(F.col("through") < F.lit(before))
    row = snaps.agg(F.max("through")).first()
    return None if row is None or row[0] is None else int(row[0])


def _merged(spark: SparkSession, folder: str, through: int | None,
            upto: int | None = None) -> DataFrame:
    """Latest version per id from the snapshot ``through`` plus newer upserts."""
    upserts = read_batches(spark, f"{folder}/upserts", UPSERT_SCHEMA)
    if through is not None:
        upserts = upserts.where(F.col("batch_id") > F.lit(through))
    if upto is not None:
        upserts = upserts.where(F.col("batch_id") <= F.lit(upto))
    rows = upserts.drop("batch_id")
    if through is not None:
        snapshot = spark.read.schema(UPSERT_SCHEMA).parquet(
            f"{folder}/snapshots/through={through}")
        rows = snapshot.unionByName(rows)
    return latest_per_id(rows)


def compact(spark: SparkSession, folder: str, through: int) -> None:
    """Write the snapshot covering every batch up to ``through`` (replacing an
    earlier attempt of the same snapshot)."""
    previous = _latest_snapshot(spark, folder, before=through)
    (_merged(spark, folder, previous, upto=through).write.mode("overwrite")
     .parquet(f"{folder}/snapshots/through={through}"))


def start_contact_sync(records: DataFrame, registry, folder: str,
                       available_now: bool = True,
                       compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Run the sync over a stream of log records; ``folder`` holds the upsert log
    (``upserts``), its snapshots, the quarantine (``rejects``) and the checkpoint."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_framed(distinct_records(batch).select("partition", "offset", "ts", "value"),
                                "value", registry).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(decoded.where(F.col("reason").isNotNull())
                        .select("partition", "offset", "reason"), f"{folder}/rejects", batch_id)
            write_batch(latest_per_id(decoded.where(F.col("reason").isNull())),
                        f"{folder}/upserts", batch_id)
        finally:
            decoded.unpersist()
        if (batch_id + 1) % compact_every == 0:
            compact(batch.sparkSession, folder, batch_id)

    writer = (records.writeStream.foreachBatch(handle)
              .option("checkpointLocation", f"{folder}/checkpoint"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_current_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """The current table: one row per id, its winning record's decoded fields."""
    return _merged(spark, folder, _latest_snapshot(spark, folder)).select(*CURRENT_COLUMNS)


def read_rejected_contacts(spark: SparkSession, folder: str) -> DataFrame:
    return read_batches(spark, f"{folder}/rejects", REJECT_SCHEMA).drop("batch_id")
