"""Word counts: batch totals, per-occurrence running counts and 5 s windows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.functions.text import split_whitespace, strip_punctuation, word_tokens
from eddy.operators.scan import ordered_scan
from eddy.session import stored


def count_words(words: DataFrame) -> DataFrame:
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def batch_word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Strip punctuation, split on single whitespace, count case-sensitive words."""
    words = lines.select(F.explode(split_whitespace(strip_punctuation(F.col(line_col)))).alias("word"))
    return count_words(words)


def count_order() -> list[Column]:
    """Descending count, then word by code point."""
    return [F.col("count").desc(), F.col("word").asc()]


def by_count(counts: DataFrame) -> DataFrame:
    """Counts in ``count_order`` (a distributed range sort)."""
    return counts.orderBy(*count_order())


def lower_word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lower-cased non-word-split totals (the streaming word count's final state)."""
    return count_words(lines.select(F.explode(word_tokens(F.col(line_col))).alias("word")))


def running_word_counts(lines: DataFrame, order: list[str], line_col: str = "line") -> DataFrame:
    """One row per kept token with the count of its word so far in stream order
    (``order`` columns, then token position)."""
    tokens = lines.select(*order, F.posexplode(word_tokens(F.col(line_col))).alias("position", "word"))
    return ordered_scan(tokens, ["word"], [*order, "position"], {"running_count": ("count", None)})


def windowed_word_count(lines: DataFrame, time_col: str,
                        splitter: Callable[[Column], Column] = split_whitespace,
                        window: str = "5 seconds", line_col: str = "line") -> DataFrame:
    """Counts per tumbling window of ``time_col`` and word, with a ``word:count`` line."""
    words = lines.select(F.window(F.col(time_col), window).alias("w"),
                         F.explode(splitter(F.col(line_col))).alias("word"))
    counts = words.groupBy("w", "word").agg(F.count(F.lit(1)).alias("count"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "word", "count", word_count_line(F.col("word"), F.col("count")).alias("line"))


def word_count_line(word: Column, count: Column) -> Column:
    return F.concat(word, F.lit(":"), count.cast("string"))


def deliver(counts: DataFrame, sink: Callable[[DataFrame], None]) -> DataFrame:
    """Hand the computed counts to a user sink once, then return them as written.

    The counts are stored so the sink and the caller share one computation.
    """
    counts = stored(counts, "word-counts")
    sink(counts)
    return counts
