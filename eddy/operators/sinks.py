"""Batch sinks used by the jobs: an ordered output, a text-line user sink, a
table replaced by a new version, and a merge target with versioned snapshots.
Sinks never delete what is already there: a new version supersedes the old."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.operators.routing import partition_by_range


def write_ordered(df: DataFrame, order: Sequence[Column], folder: str) -> DataFrame:
    """Write ``df`` globally sorted (range-partitioned, so part files follow the
    order by name) and return the written rows in that order."""
    df.orderBy(*order).write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.parquet(folder).orderBy(*order)


def write_ranges(df: DataFrame, order: Sequence[str], files: int, folder: str) -> DataFrame:
    """Write ``df`` as about ``files`` files of like size that follow each other in ``order``.

    Returns one row for each file with rows: file_no from 0, rows, and the values of ``order``
    in its first and last row (structs ``first`` and ``last``).
    """
    partition_by_range(df, files, *order).sortWithinPartitions(*order).write.parquet(folder)
    ends = F.struct(*order)
    held = df.sparkSession.read.schema(df.schema).parquet(folder).select(
        F.col("_metadata.file_path").alias("file"), ends.alias("at")).groupBy("file").agg(
        F.count(F.lit(1)).alias("rows"), F.min("at").alias("first"), F.max("at").alias("last"))
    # One row for each file, numbered in one task.
    number = F.row_number().over(Window.orderBy("first", "last")) - 1
    return held.select(number.alias("file_no"), "rows", "first", "last")


def text_line_sink(folder: str) -> Callable[[DataFrame], None]:
    """A user sink that appends one text line per row (the ``line`` column)."""
    def sink(df: DataFrame) -> None:
        df.select("line").write.mode("append").text(folder)
    return sink


def write_version(df: DataFrame, table: str) -> DataFrame:
    """Write ``df`` as a new version of the table at ``table``
    (``<table>/version=<epoch ms>``), superseding the earlier versions without
    deleting them, and return the new version's rows."""
    path = f"{table}/version={time.time_ns() // 1_000_000}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_latest_version(spark: SparkSession, table: str) -> DataFrame:
    """The current version of a table written with ``write_version``."""
    versions = spark.read.option("basePath", table).parquet(table)
    latest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == F.lit(latest)).drop("version")


def merge_into(spark: SparkSession, target: str, version: int, changes: DataFrame,
               merge: Callable[[DataFrame | None, DataFrame], DataFrame], schema: str) -> DataFrame:
    """Merge ``changes`` into the table at ``target`` and write the result as the
    next version (``<target>/version=<n>``); earlier versions stay readable."""
    current = None
    if version > 1:
        current = spark.read.schema(schema).parquet(f"{target}/version={version - 1}")
    merged = merge(current, changes)
    merged.write.mode("errorifexists").parquet(f"{target}/version={version}")
    return spark.read.schema(schema).parquet(f"{target}/version={version}")


@contextmanager
def cached_view(df: DataFrame, name: str) -> Iterator[str]:
    """Register ``df`` as a cached temporary view while the block runs, and give its name.

    Both the view and its cached rows are released at the end, so what is read from it
    must be computed or stored inside the block.
    """
    view = f"{name}_{uuid.uuid4().hex[:8]}"
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    cached.createOrReplaceTempView(view)
    try:
        yield view
    finally:
        df.sparkSession.catalog.dropTempView(view)
        cached.unpersist()
