"""Remember which log records earlier micro-batches delivered, in one bit per record.

A log may deliver a record again in any later batch. The offsets seen so far are kept as
bitmaps of 32,768 offsets each, one table per batch id: most hold the offsets of their own
batch, and every sixteenth holds all offsets up to then, so a batch reads sixteen tables
at most. A batch that runs again reads only the tables of the batches before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.streaming.batches import batch_path, write_batch

SUMMARY_EVERY = 16
BITMAP = ["topic", "partition", "bucket"]
BITMAP_SCHEMA = "topic string, partition int, bucket bigint, seen binary"


def _united(bitmaps: DataFrame) -> DataFrame:
    return bitmaps.groupBy(*BITMAP).agg(F.bitmap_or_agg("seen").alias("seen"))


def first_deliveries(batch: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """The records of ``batch`` that no earlier batch delivered.

    Copies within the batch all stay. ``folder`` holds the bitmaps; batch ids start at 0
    and follow each other, as Spark numbers micro-batches.
    """
    bucket, bit = F.bitmap_bucket_number("offset"), F.bitmap_bit_position("offset")
    current = batch.groupBy("topic", "partition", bucket.alias("bucket")).agg(
        F.bitmap_construct_agg(bit).alias("seen"))
    if batch_id == 0:
        write_batch(current, folder, batch_id)
        return batch
    since = max(0, batch_id // SUMMARY_EVERY * SUMMARY_EVERY - 1)
    earlier = _united(batch.sparkSession.read.schema(BITMAP_SCHEMA).parquet(
        *[batch_path(folder, i) for i in range(since, batch_id)]))
    summary = batch_id % SUMMARY_EVERY == SUMMARY_EVERY - 1
    write_batch(_united(earlier.unionByName(current)) if summary else current, folder, batch_id)

    # Bit p of a bitmap is bit p % 8 of byte p / 8; ISO-8859-1 turns a byte into its number.
    byte = F.ascii(F.decode(F.substring("seen", (F.col("bit") / 8).cast("int") + 1, F.lit(1)),
                            "ISO-8859-1"))
    repeated = F.col("seen").isNotNull() & (
        F.floor(byte / F.pow(F.lit(2), F.col("bit") % 8)) % 2 == 1)
    return batch.withColumns({"bucket": bucket, "bit": bit}).join(earlier, BITMAP, "left") \
        .where(~repeated).select(*batch.columns)
