"""Micro-batch bookkeeping shared by the streaming jobs.

Jobs that write from ``foreachBatch`` key every file they write by the batch
id, under ``<folder>/batch_id=<n>``, and overwrite that folder when a batch
runs again. Spark re-runs a batch only when its commit was not recorded, so
after any failure and restart each batch's output exists exactly once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

BATCH_COLUMN = "batch_id"
# Spark's error conditions for a missing folder and for one without any data file.
NOTHING_WRITTEN = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def batch_path(folder: str, batch_id: int) -> str:
    return f"{folder.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(batch_path(folder, batch_id))


def read_batches(spark: SparkSession, folder: str,
                 schema: str | T.StructType | None = None) -> DataFrame:
    """All batch folders below ``folder`` as one table with a ``batch_id`` column."""
    reader = spark.read.option("basePath", folder)
    if isinstance(schema, T.StructType):
        reader = reader.schema(T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())]))
    elif schema is not None:
        reader = reader.schema(f"{schema}, {BATCH_COLUMN} bigint")
    return reader.parquet(folder)


def last_batch_id(spark: SparkSession, folder: str) -> int | None:
    """Greatest batch id written below ``folder`` (one number, from folder names), or None
    where nothing was written yet. Any other reading error is raised."""
    try:
        row = read_batches(spark, folder).agg(F.max(BATCH_COLUMN)).first()
    except AnalysisException as error:
        if error.getCondition() not in NOTHING_WRITTEN:
            raise
        return None
    return None if row is None or row[0] is None else int(row[0])


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait until a query started with ``availableNow`` has consumed its input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
