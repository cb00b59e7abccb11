"""Quality rules for documents, and for the hosts they come from.

A document fails by its own counts (too short, too repetitive). A host is judged by how
many of its documents fail, shrunk towards the usual rate by a beta prior estimated from
all hosts, so that a host with few documents is not condemned by one of them. Everything
is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.session import stored

WORD_BREAKS = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
# Percentage of words in repeated three-word windows beyond which a document fails.
MOST_REPEATED = 50
# Shrunk failure rate beyond which a host's documents are all dropped.
WORST_HOST_RATE = 0.5


def text_counts(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (long).

    n_dup_lines counts lines with a word that equal an earlier line; n_repeat_words the
    words that lie in a window of three words found twice or more in the text. Windows
    are compared by 64-bit hashes. A null text has no words. Takes the columns doc_id,
    source and text, and replaces the text by its counts.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.filter(F.split(text, WORD_BREAKS), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    hashed = docs.select(
        "doc_id", "source",
        F.transform(words, lambda w: F.xxhash64(w)).alias("words"),
        lines.alias("lines"),
        F.length(F.regexp_replace(text, WORD_BREAKS, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"))

    starts = F.when(F.size("words") >= 3, F.sequence(F.lit(0), F.size("words") - 3)) \
        .otherwise(F.array().cast("array<int>"))
    plain = hashed.withColumn("plain", F.transform(starts, lambda i: F.xxhash64(
        *[F.get("words", i + k) for k in range(3)])))
    # Only texts with a repeated window need to know where their windows are.
    ordered = plain.withColumn("windows", F.when(
        F.size(F.array_distinct("plain")) < F.size("plain"), F.sort_array(F.transform(
            "plain", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))))

    def repeated(item: Column, i: Column) -> Column:
        same = [F.get("windows", i + step)["hash"].eqNullSafe(item["hash"]) for step in (-1, 1)]
        return same[0] | same[1]

    covered = F.flatten(F.transform(F.filter("windows", repeated), lambda x: F.array(
        x["at"], x["at"] + 1, x["at"] + 2)))
    return ordered.select(
        "doc_id", "source", F.size("words").cast("long").alias("n_words"), "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.greatest(F.size(F.array_distinct(covered)), F.lit(0)).cast("long")
        .alias("n_repeat_words"))


def host_rates(judged: DataFrame) -> DataFrame:
    """Failure rate of each host (source) after shrinkage, from rows with base_failed.

    The prior's mean and strength come from the hosts' own rates by their moments; where
    these differ no more than chance would have it, every host gets the common rate.
    """
    hosts = stored(judged.where(F.col("source").isNotNull()).groupBy("source").agg(
        F.count("*").alias("docs"), F.sum(F.col("base_failed").cast("long")).alias("failed")),
        "host-failures")
    rate = F.col("failed") / F.col("docs")
    docs, failed, spread, parts = hosts.agg(
        F.coalesce(F.sum("docs"), F.lit(0)), F.coalesce(F.sum("failed"), F.lit(0)),
        F.coalesce(F.var_pop(rate), F.lit(0.0)), F.coalesce(F.avg(1 / F.col("docs")), F.lit(1.0))
    ).first()
    mean = (failed + 1) / (docs + 2)
    chance = mean * (1 - mean)
    beyond = spread - chance * parts  # variance of the hosts' true rates
    strength = min(max(chance / beyond - 1, 1.0), docs + 1.0) if beyond > 0 else docs + 1.0
    return hosts.select("source", ((F.col("failed") + mean * strength) /
                                   (F.col("docs") + strength)).alias("host_rate"))


def apply_rules(docs: DataFrame, worst_host_rate: float = WORST_HOST_RATE) -> DataFrame:
    """Counts and verdicts per row of ``docs`` (doc_id, text, source).

    base_failed marks documents that fail by themselves; kept is false for these and for
    all documents of a host whose shrunk failure rate exceeds ``worst_host_rate``. A
    document without a source is judged by itself alone. Repeated rows are judged each.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    judged = stored(text_counts(docs).withColumn("base_failed", failed), "rule-counts")
    hosts = stored(host_rates(judged), "host-rates")
    passed = F.coalesce(F.col("host_rate") <= worst_host_rate, F.lit(True))
    return judged.join(hosts, "source", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & passed).alias("kept"), "host_rate")
