"""Streaming word count: running totals per word over text files arriving in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eddy.functions.text import word_tokens
from eddy.streaming.updates import current_values, start_updates

TOTALS_SCHEMA = "word string, count bigint"


def read_lines_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Lines of text files as a stream (declared one-column schema, newline-separated)."""
    return (spark.readStream.schema("value string").option("lineSep", "\n")
            .option("maxFilesPerTrigger", files_per_batch).text(folder))


def running_word_totals(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Lower-case, split on non-word characters, running count per word."""
    words = lines.select(F.explode(word_tokens(F.col(line_col))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def start_word_count(lines: DataFrame, output: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Emit the updated totals of each micro-batch to ``output``."""
    return start_updates(running_word_totals(lines), output, checkpoint, available_now)


def read_word_totals(spark: SparkSession, output: str) -> DataFrame:
    return current_values(spark, output, TOTALS_SCHEMA, ["word"])
