"""Hash-based choices among rows: held-out parts, bounded samples, uniform numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Marked documents that a classifier chooses its training texts from: 12 bytes each.
MARKED_ROWS = 200_000


def id_remainder(doc_id: Column, parts: int) -> Column:
    """crc32 of the id written as text, modulo ``parts``; a null id counts as ''."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % parts


def uniform(seed: int, *key: Column | str) -> Column:
    """A number in [0, 1) that depends on ``key`` and ``seed`` alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 11) / F.lit(2.0**53)


def bounded_sample(rows: DataFrame, max_rows: int, *key: Column | str) -> DataFrame:
    """All of ``rows``, or about ``max_rows`` of them picked by a hash of ``key``."""
    count = rows.count()
    return rows if count <= max_rows else rows.where(uniform(11, *key) < max_rows / count)


def with_label(docs: DataFrame, labels: DataFrame, label: str,
               max_marks: int = MARKED_ROWS) -> DataFrame:
    """doc_id, text and label (0 or 1) of the documents that ``labels`` marks.

    Repeated marks of a document count once, as the highest; null ids and marks are none.
    About ``max_marks`` marks are used at most, picked by a hash of the id. That bounds
    what is broadcast, so the texts stay where they are read.
    """
    marks = labels.select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("label")) \
        .dropna().groupBy("_id").agg(F.max("label").alias("label"))
    marks = F.broadcast(bounded_sample(marks, max_marks, "_id"))
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.join(marks, F.col("doc_id") == F.col("_id")).drop("_id")
