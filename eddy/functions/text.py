"""Text expressions: punctuation stripping and the three tokenizers of the
word-count jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a whitespace split separates on: space, tab, newline, vertical tab,
# form feed and carriage return (Java's \s). Other blanks such as U+3000 are kept.
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"
SPACE_CLASS = "[ ]"
# Runs of anything but ASCII letters, digits and underscore separate words.
NON_WORD_RUN = "[^A-Za-z0-9_]+"


def strip_punctuation(line: Column) -> Column:
    """Delete every character other than ASCII letters, digits and the space."""
    return F.regexp_replace(line, "[^A-Za-z0-9 ]", "")


def split_each(line: Column, separator_class: str) -> Column:
    """Split at every single separator character, dropping trailing empty tokens:
    an empty string gives [''] and a string of separators only gives []."""
    trimmed = F.regexp_replace(line, f"{separator_class}+\\z", "")
    return (F.when(line == F.lit(""), F.array(F.lit("")))
            .when(trimmed == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, separator_class, -1)))


def split_whitespace(line: Column) -> Column:
    return split_each(line, WHITESPACE_CLASS)


def split_spaces(line: Column) -> Column:
    return split_each(line, SPACE_CLASS)


def word_tokens(line: Column) -> Column:
    """Lower-case, split on runs of non-word characters, drop empty tokens."""
    return F.filter(F.split(F.lower(line), NON_WORD_RUN, -1), lambda t: t != F.lit(""))
