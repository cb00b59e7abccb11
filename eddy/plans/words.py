"""Word-count jobs over text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eddy.functions.text import split_spaces, split_whitespace
from eddy.operators import wordcount
from eddy.operators.sinks import text_line_sink, write_ordered
from eddy.session import new_run_dir
from eddy.sources.tables import read_table

# Stream order of the text lines.
LINE_ORDER = ["arrived_at", "line_id"]


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_lines")


def batch_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Counts written as one ordered output (count descending, then word)."""
    counts = wordcount.batch_word_count(_lines(spark, folder))
    return write_ordered(counts, wordcount.count_order(),
                         f"{new_run_dir(spark, 'batch-word-count')}/counts")


def streaming_word_count_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Final totals of the streaming word count, in one batch pass."""
    return wordcount.lower_word_count(_lines(spark, folder))


def word_count_running_updates(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token occurrence with the count of its word so far in stream order (arrival,
    line, position)."""
    return wordcount.running_word_counts(_lines(spark, folder), LINE_ORDER).select(
        "line_id", "position", "word", "running_count")


def _windowed(spark: SparkSession, folder: str, splitter, job: str) -> DataFrame:
    """Window counts, each handed to a user sink as a word:count text line."""
    counts = wordcount.windowed_word_count(_lines(spark, folder), "arrived_at", splitter)
    return wordcount.deliver(counts, text_line_sink(f"{new_run_dir(spark, job)}/lines"))


def windowed_word_count(spark: SparkSession, folder: str) -> DataFrame:
    return _windowed(spark, folder, split_whitespace, "windowed-word-count")


def windowed_space_word_count(spark: SparkSession, folder: str) -> DataFrame:
    return _windowed(spark, folder, split_spaces, "windowed-space-word-count")


def _java_split(sep_class: str) -> str:
    """DuckDB: split at each separator, trailing empty tokens dropped."""
    return f"""CASE WHEN s = '' THEN ['']
            WHEN regexp_replace(s, '{sep_class}+$', '') = '' THEN []::VARCHAR[]
            ELSE string_split_regex(regexp_replace(s, '{sep_class}+$', ''), '{sep_class}') END"""


BATCH_WORD_COUNT_SQL = f"""
WITH t AS (SELECT regexp_replace(line, '[^A-Za-z0-9 ]', '', 'g') AS s FROM text_lines),
     w AS (SELECT unnest({_java_split('[ ]')}) AS word FROM t)
SELECT word, count(*) AS count FROM w GROUP BY word
"""

# U+0130 lower-cases to 'i' plus U+0307 under full Unicode case mapping.
_LOWER_LINE = "lower(replace(line, chr(304), 'i' || chr(775)))"

LOWER_WORD_COUNT_SQL = f"""
WITH w AS (SELECT unnest(string_split_regex({_LOWER_LINE}, '[^A-Za-z0-9_]+')) AS word FROM text_lines)
SELECT word, count(*) AS count FROM w WHERE word <> '' GROUP BY word
"""

RUNNING_WORD_COUNTS_SQL = f"""
WITH t AS (SELECT line_id, arrived_at,
                  list_filter(string_split_regex({_LOWER_LINE}, '[^A-Za-z0-9_]+'), lambda x: x <> '') AS ws
           FROM text_lines),
     w AS (SELECT line_id, arrived_at, unnest(ws) AS word,
                  unnest(range(0, len(ws))) AS position FROM t)
SELECT line_id, position::INTEGER AS position, word,
       count(*) OVER (PARTITION BY word ORDER BY arrived_at, line_id, position
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_count
FROM w
"""


def _windowed_sql(sep_class: str) -> str:
    return f"""
WITH t AS (SELECT line AS s,
                  epoch_us(arrived_at) - (epoch_us(arrived_at) % 5000000) AS ws FROM text_lines),
     w AS (SELECT ws, unnest({_java_split(sep_class)}) AS word FROM t)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end,
       word, count(*) AS count, word || ':' || count(*) AS line
FROM w GROUP BY ws, word
"""


WINDOWED_WORD_COUNT_SQL = _windowed_sql("[ \\t\\n\\x0B\\f\\r]")
WINDOWED_SPACE_WORD_COUNT_SQL = _windowed_sql("[ ]")
