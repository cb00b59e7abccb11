"""Stateful streaming aggregations whose updated rows are written per micro-batch.

Spark keeps the per-key aggregate in its state store (checkpointed, so it
survives restarts); in update mode every micro-batch emits the keys whose
aggregate changed. Each batch's updates go to their own folder, replaced if the
batch runs again, so the folder holds every emitted version exactly once. The
current value of a key is its version from the greatest batch id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eddy.session import shuffle_partitions
from eddy.streaming.batches import BATCH_COLUMN, read_batches, write_batch


def start_updates(aggregated: DataFrame, output: str, checkpoint: str,
                  available_now: bool = True, query_name: str | None = None,
                  partitions: int | None = None) -> StreamingQuery:
    """Run a streaming aggregation in update mode, writing each batch's updated rows.

    Every batch saves the state of each partition, changed or not. Where batches are small
    and many, few ``partitions`` (by default the session's shuffle partitions) save most of
    their time.
    """
    writer = (aggregated.writeStream.outputMode("update")
              .foreachBatch(lambda batch, batch_id: write_batch(batch, output, batch_id))
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    with shuffle_partitions(aggregated.sparkSession, partitions):
        return writer.start()


def current_values(spark: SparkSession, output: str, schema: str, key: Sequence[str]) -> DataFrame:
    """Latest emitted version of every key."""
    updates = read_batches(spark, output, schema)
    value_cols = [c for c in updates.columns if c not in (*key, BATCH_COLUMN)]
    latest = F.max_by(F.struct(*value_cols), F.col(BATCH_COLUMN)).alias("_v")
    return updates.groupBy(*key).agg(latest).select(*key, *[F.col(f"_v.{c}").alias(c)
                                                            for c in value_cols])
