"""Load the named Parquet tables a job works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; the schema comes from the Parquet footer."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
