"""Keyed running state over ordered records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.operators.scan import ordered_scan


def keyed_running_sum(df: DataFrame, key: str, order: list[str], value: str,
                      out: str = "running_sum") -> DataFrame:
    """Each row carries the 64-bit running sum of ``value`` within its key
    (all null keys form one key), in ``order``."""
    return ordered_scan(df, [key], order, {out: ("sum", F.col(value).cast("bigint"))})
