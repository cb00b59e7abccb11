"""Score texts with a hashed maximum-entropy language model.

The chance of a word is that of its class given the words before, times that of its group
within the class given the words before, times that of the word within its group. Classes
are word endings, and the words of a class are dealt into groups by their hash. Both choices
start from corpus frequencies, which a softmax with hashed features changes: the word before,
the word two before, the last two endings, and the endings one and three before. The weights
have a row for every word seen often enough to learn from, so they grow with the corpus.
They are trained by gradient steps on all training texts, each task on its share, and the
tasks' weights are averaged between passes. Within a group, words have their smoothed corpus
frequency, so the counts cover every word of every training text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.splits import uniform
from eddy.llm.tokenfiles import located
from eddy.llm.words import mix, word_hashes
from eddy.session import new_run_dir, stored

CLASSES = 64
GROUPS = 16  # of the words of a class
GROUP_FEATURES = 2  # groups depend on the two words before, not on endings
ENDINGS = 4096  # word endings are told apart by as many hash values
ENDING_BYTES = 2
# Hashed features have a row for each word with so many occurrences, and never fewer than this.
LEARNABLE_COUNT = 10
LEAST_ROWS = 1 << 14
RANGE_ROWS = 1024  # rows whose weights are averaged together
# Shares of the training texts that successive passes learn from; every text counts once.
PASSES = (0.25, 0.75)
STEP_TOKENS = 2048
LEARNING_RATE = 1.0
# Words whose counts every task holds (16 bytes each); the counts of others are joined.
COMMON_WORDS = 500_000
# Tokens counted together before they are sent on.
COUNTED_TOKENS = 4_000_000

# Runs of equal feature rows in a step are added place by place up to this length.
SHORT_RUN = 8

_END = np.uint64(1)
_SEEDS = np.arange(1, 5, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)


class Level(NamedTuple):
    """One of the choices behind a word: its class, or its group within the class."""

    weights: np.ndarray  # feature rows by choices
    frequencies: np.ndarray  # natural log, for each earlier choice


class LanguageModel(NamedTuple):
    """What the tasks need: classes of endings, weights, totals and common words."""

    classes: np.ndarray  # by ending; the end of a text comes last
    levels: list[Level]
    totals: np.ndarray  # log10 of the smoothed number of tokens, by class and group
    words: np.ndarray  # hashes of common words, rising
    counts: np.ndarray  # log10 of their smoothed counts


class TokenGroup(NamedTuple):
    """Tokens of consecutive texts; each text ends with the end token."""

    first: int
    words: np.ndarray
    endings: np.ndarray
    offsets: np.ndarray


def token_groups(texts: pa.Array) -> Iterator[TokenGroup]:
    """Words and endings of whole texts, group by group; a null text has the end alone."""
    for (first, words, offsets), (_, endings, _) in zip(
            word_hashes(texts), word_hashes(texts, last=ENDING_BYTES), strict=True):
        endings = (endings % np.uint64(ENDINGS)).astype(np.int64)
        yield TokenGroup(first, np.insert(words, offsets[1:], _END),
                         np.insert(endings, offsets[1:], ENDINGS),
                         offsets + np.arange(len(offsets)))


class Choice(NamedTuple):
    """What was chosen for each token at one level, and what the choice may depend on."""

    rows: np.ndarray  # of the weights, one column for each feature
    earlier: np.ndarray
    chosen: np.ndarray


def features(group: TokenGroup) -> np.ndarray:
    """Hashed features of each token, from the tokens before it in its text."""
    place = np.arange(len(group.words)) - np.repeat(group.offsets[:-1], np.diff(group.offsets))

    def before(values: np.ndarray, steps: int) -> np.ndarray:
        shifted = np.zeros(len(values), np.uint64)
        shifted[steps:] = values[:-steps]
        shifted[place < steps] = 0
        return shifted

    endings = group.endings.astype(np.uint64) + np.uint64(2)
    one, two, three = (before(endings, k) for k in (1, 2, 3))
    found = np.stack([before(group.words, 1), before(group.words, 2),
                      one * np.uint64(8192) + two, one * np.uint64(8192) + three], axis=1)
    return mix(found + _SEEDS)


def choices(group: TokenGroup, classes: np.ndarray, rows: int) -> list[Choice]:
    """The class of every token, then its group, with their features among ``rows`` rows."""
    found, of_class = features(group), classes[group.endings]
    within = mix(found[:, :GROUP_FEATURES] + of_class.astype(np.uint64)[:, None])
    return [Choice((found % np.uint64(rows)).astype(np.int64), np.zeros_like(of_class), of_class),
            Choice((within % np.uint64(rows)).astype(np.int64), of_class,
                   (group.words % np.uint64(GROUPS)).astype(np.int64))]


def steps(choice: Choice) -> Iterator[Choice]:
    """The choices of consecutive runs of tokens."""
    for at in range(0, len(choice.rows), STEP_TOKENS):
        yield Choice(*(part[at:at + STEP_TOKENS] for part in choice))


def _scores(level: Level, choice: Choice) -> np.ndarray:
    """Natural log of every possible choice's chance up to a constant; the largest is 0."""
    scores = level.frequencies.take(choice.earlier, axis=0)
    for column in range(choice.rows.shape[1]):
        scores += level.weights.take(choice.rows[:, column], axis=0)
    scores -= scores.max(axis=1, keepdims=True)
    return scores


def log_chances(level: Level, choice: Choice) -> np.ndarray:
    """Log10 of the chance of what was chosen, token by token."""
    def chances(part: Choice) -> np.ndarray:
        scores = _scores(level, part)
        return scores[np.arange(len(scores)), part.chosen] - np.log(np.exp(scores).sum(axis=1))

    return np.concatenate([chances(part) for part in steps(choice)]).astype(float) / np.log(10)


def add_runs(values: np.ndarray, order: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Sums of ``values[order]`` over the runs that start at ``begins``.

    Most runs are short. These are added place by place for all runs at once, which is
    several times faster than ``np.add.reduceat``; that adds what longer runs have left.
    """
    lengths = np.diff(begins, append=len(order))
    sums = values.take(order[begins], axis=0)
    for place in range(1, SHORT_RUN):
        longer = np.flatnonzero(lengths > place)
        sums[longer] += values.take(order[begins[longer] + place], axis=0)
    longer = np.flatnonzero(lengths > SHORT_RUN)
    if len(longer):
        left = lengths[longer] - SHORT_RUN
        starts = np.cumsum(left) - left
        places = np.arange(left.sum()) + np.repeat(begins[longer] + SHORT_RUN - starts, left)
        sums[longer] += np.add.reduceat(values.take(order[places], axis=0), starts, axis=0)
    return sums


def learn(level: Level, squares: np.ndarray, seen: np.ndarray, choice: Choice) -> None:
    """One gradient step on a run of tokens, with a step length for every feature row."""
    slope = np.exp(_scores(level, choice))
    slope /= slope.sum(axis=1, keepdims=True)
    slope[np.arange(len(slope)), choice.chosen] -= 1
    # Sorting row and place as one number is faster than a stable argsort.
    rows = choice.rows
    sorted_rows, order = np.divmod(np.sort(rows.ravel() * rows.size + np.arange(rows.size)), rows.size)
    begins = np.concatenate(([0], np.flatnonzero(sorted_rows[1:] != sorted_rows[:-1]) + 1))
    sums = add_runs(slope, order // rows.shape[1], begins)
    touched = sorted_rows[begins]
    squares[touched] += np.einsum("ij,ij->i", sums, sums)
    sums *= (LEARNING_RATE / np.sqrt(squares[touched] + 10.0))[:, None]
    level.weights[touched] -= sums
    seen[touched] += np.diff(begins, append=len(order))


def count_words(texts: DataFrame) -> DataFrame:
    """word (hash), ending and n (occurrences) over all ``texts``, ends of text included."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, endings, held = [], [], 0
        for batch in chain(batches, [None]):
            if batch is not None:
                for group in token_groups(batch.column(0)):
                    words.append(group.words), endings.append(group.endings)
                    held += len(group.words)
            if held >= COUNTED_TOKENS or batch is None and held:
                found, at, n = np.unique(np.concatenate(words), return_index=True,
                                         return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)),
                     pa.array(np.concatenate(endings)[at].astype(np.int16)), pa.array(n)],
                    ["word", "ending", "n"])
                words, endings, held = [], [], 0

    return texts.select("text").mapInArrow(count, "word long, ending short, n long") \
        .groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n"))


def save_weights(levels: list[Level], path: str) -> None:
    """Write the weights of all levels to one file, row after row."""
    store, inside = located(path)
    store.create_dir(inside.rpartition("/")[0], recursive=True)
    with store.open_output_stream(inside) as out:
        for level in levels:
            for first in range(0, len(level.weights), RANGE_ROWS):
                out.write(level.weights[first:first + RANGE_ROWS].tobytes())


def load_weights(path: str | None, rows: int, frequencies: list[np.ndarray]) -> list[Level]:
    """Levels with weights of their own, as saved in ``path``; without a path all are 0."""
    levels = [Level(np.zeros((rows, known.shape[1]), np.float32), known) for known in frequencies]
    if path is not None:
        store, inside = located(path)
        with store.open_input_stream(inside) as file:
            for level in levels:
                for first in range(0, rows, RANGE_ROWS):
                    part = level.weights[first:first + RANGE_ROWS]
                    part[:] = np.frombuffer(file.read(part.nbytes), np.float32).reshape(part.shape)
    return levels


def train(texts: DataFrame, classes: np.ndarray, frequencies: list[np.ndarray], rows: int) -> list[Level]:
    """Learn the weights of ``rows`` features for every level from all ``texts``, pass by pass.

    All weights start at 0, where each choice has its corpus frequency (natural logs in
    ``frequencies``, by level).

    In a pass every task reads the weights so far from a file, so that it holds them once,
    and takes gradient steps over its share; rows are then averaged by how often each task saw them, range by range in
    several tasks. There are no more training tasks than processors, so what is sent
    grows with the rows alone.
    """
    spark = texts.sparkSession
    frequencies = [known.astype(np.float32) for known in frequencies]
    levels, saved = load_weights(None, rows, frequencies), None
    schema = "level int, first long, places binary, seen binary, weights binary"
    sent = pa.schema([("level", pa.int32()), ("first", pa.int64()),
                      *((name, pa.binary()) for name in ("places", "seen", "weights"))])
    begin = 0.0
    for share in PASSES:
        def descend(batches: Iterator[pa.RecordBatch], saved=saved) -> Iterator[pa.RecordBatch]:
            own = load_weights(saved, rows, frequencies)
            squares = [np.zeros(rows, np.float32) for _ in own]
            seen = [np.zeros(rows) for _ in own]
            for batch in batches:
                for group in token_groups(batch.column(0)):
                    for number, choice in enumerate(choices(group, classes, rows)):
                        for part in steps(choice):
                            learn(own[number], squares[number], seen[number], part)
            for number, level in enumerate(own):
                for first in range(0, rows, RANGE_ROWS):
                    places = np.flatnonzero(seen[number][first:first + RANGE_ROWS])
                    if len(places):
                        yield pa.RecordBatch.from_pylist([{
                            "level": number, "first": first, "places": places.tobytes(),
                            "seen": seen[number][first + places].tobytes(),
                            "weights": level.weights[first + places].tobytes()}], sent)

        def average(parts: pa.Table) -> pa.Table:
            total, seen = 0.0, np.zeros(RANGE_ROWS)
            for part in parts.to_pylist():
                places, n = np.frombuffer(part["places"], np.int64), np.frombuffer(part["seen"])
                own = np.zeros((RANGE_ROWS, len(part["weights"]) // (4 * len(places))))
                own[places] = np.frombuffer(part["weights"], np.float32).reshape(len(places), -1) * n[:, None]
                total = total + own
                seen[places] += n
            places = np.flatnonzero(seen)
            means = (total[places] / seen[places, None]).astype(np.float32)
            return pa.Table.from_pylist([{
                "level": parts["level"][0].as_py(), "first": parts["first"][0].as_py(),
                "places": places.tobytes(), "seen": seen[places].tobytes(), "weights": means.tobytes()}], sent)

        place = uniform(23, "text")
        part = texts.where((place >= begin) & (place < begin + share)).select("text")
        learnt = part.coalesce(spark.sparkContext.defaultParallelism).mapInArrow(descend, schema)
        means = stored(learnt.groupBy("level", "first").applyInArrow(average, schema), "class-weights")
        for row in means.select("level", "first", "places", "weights").toLocalIterator():
            places = np.frombuffer(row["places"], np.int64)
            levels[row["level"]].weights[row["first"] + places] = np.frombuffer(
                row["weights"], np.float32).reshape(len(places), -1)
        begin += share
        if begin < 1:
            saved = f"{new_run_dir(spark, 'shared-weights')}/weights.bin"
            save_weights(levels, saved)
    return levels


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score the whole texts of ``docs`` by a model of the texts in ``training``.

    Returns per row of ``docs`` its doc_id, n_tokens (words and one end), n_known (those
    found in training), train_tokens, base_score (log10 probability under smoothed word
    frequencies alone) and score (the model's). Null texts are empty; without training
    texts every token is unknown.
    """
    training = training.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    counts = stored(count_words(training), "word-counts")
    # At most one row for each ending and group.
    by_ending = counts.groupBy("ending", F.pmod("word", F.lit(GROUPS))).agg(
        F.sum("n"), F.count("*"), F.count_if(F.col("n") >= LEARNABLE_COUNT)).collect()
    grouped, distinct = np.zeros((ENDINGS + 1, GROUPS)), np.zeros((ENDINGS + 1, GROUPS))
    for ending, group, n, v, _ in by_ending:
        grouped[ending, group], distinct[ending, group] = n, v
    tokens = grouped.sum(axis=1)
    feature_rows = max(LEAST_ROWS, sum(learnable for *_, learnable in by_ending))
    # The most frequent endings are classes of their own, the others share the rest.
    classes = np.arange(ENDINGS + 1) % (CLASSES // 8)
    own = CLASSES - CLASSES // 8 - 1
    classes[np.argsort(-tokens[:-1], kind="stable")[:own]] = np.arange(own) + CLASSES // 8
    classes[-1] = CLASSES - 1
    n_tokens, n_words = np.zeros((CLASSES, GROUPS)), np.zeros((CLASSES, GROUPS))
    np.add.at(n_tokens, classes, grouped)
    np.add.at(n_words, classes, distinct)
    frequencies = [np.log(n / n.sum(axis=1, keepdims=True))
                   for n in (n_tokens.sum(axis=1)[None] + 0.5, n_tokens + 0.5)]
    totals = np.log10(n_tokens + 0.5 * (n_words + 1))

    # Common words are those with a count that at most COMMON_WORDS words reach.
    levels = counts.groupBy("n").count().orderBy(F.desc("n")).limit(COMMON_WORDS).toPandas()
    within = levels["n"][levels["count"].cumsum() <= COMMON_WORDS]
    common = counts.where(F.col("n") >= int(within.min())) if len(within) else counts.limit(0)
    common = common.select("word", "n").toArrow()
    words = common.column("word").to_numpy().view(np.uint64)
    order = np.argsort(words)
    model = docs.sparkSession.sparkContext.broadcast(LanguageModel(
        classes, train(training, classes, frequencies, feature_rows), totals,
        words[order],
        np.log10(common.column("n").to_numpy()[order] + 0.5)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = model.value
        for batch in batches:
            for group in token_groups(batch.column("text")):
                chosen = choices(group, known.classes, feature_rows)
                likely = sum(map(log_chances, known.levels, chosen))
                likely -= known.totals[chosen[1].earlier, chosen[1].chosen]
                at = np.searchsorted(known.words, group.words)
                at[at == len(known.words)] = 0
                found = known.words[at] == group.words if len(known.words) else at > 0
                counted = np.zeros(len(at))
                counted[found] = known.counts[at[found]]
                begins = group.offsets[:-1]
                rare = np.concatenate(([0], np.cumsum(~found)))[group.offsets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(group.first, len(begins)),
                     pa.array(np.diff(group.offsets)), pa.array(np.add.reduceat(likely, begins)),
                     pa.array(np.add.reduceat(counted, begins)),
                     pa.array(np.add.reduceat(found.astype(np.int64), begins)),
                     pa.ListArray.from_arrays(pa.array(rare.astype(np.int32)), pa.array(
                         group.words[~found].view(np.int64)))],
                    ["doc_id", "n_tokens", "in_group", "counted", "common", "rare"])

    scored = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                                F.col("text").cast("string").alias("text")).mapInArrow(
        score, "doc_id long, n_tokens long, in_group double, counted double, common long, "
               "rare array<long>").withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = scored.select("row", F.explode("rare").alias("word")).join(
        counts.select("word", "n"), "word", "left").groupBy("row").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_counted"),
        F.count("n").alias("rare_known"))
    n, v = float(tokens.sum()), float(distinct.sum())
    counted = F.col("counted") + F.coalesce("rare_counted", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("common") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(int(n)).cast("long").alias("train_tokens"),
        (counted - F.col("n_tokens") * float(np.log10(n + 0.5 * (v + 1)))).alias("base_score"),
        (counted + F.col("in_group")).alias("score"))
