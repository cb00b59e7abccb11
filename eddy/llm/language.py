"""Identify the language of texts: known words first, shorter letter runs for the rest."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.splits import bounded_sample
from eddy.session import stored

UNDETERMINED = "und"
# Labelled texts that the model is fitted on, at most; which ones depends on a hash alone.
TRAINING_ROWS = 20_000
# Words of the model: the most frequent of each language in the training texts.
WORDS_PER_LANGUAGE = 50_000
LONGEST_GRAM = 4
# Unseen words whose scores a task remembers.
REMEMBERED_WORDS = 100_000

# Letters alone, as in the counting of words: signs such as ½ or ① are none.
_WORD = regex.compile(r"\p{L}+")


class LanguageModel(NamedTuple):
    """Log frequencies by language: of words, and of letter runs of each length."""

    languages: list[str]
    words: list[str]
    scores: np.ndarray  # one row per word
    grams: list[dict[str, int]]  # of length 1, 2, ...: their rows in ``gram_scores``
    gram_scores: np.ndarray


def letter_runs(word: str, length: int) -> list[str]:
    """The runs of ``length`` letters of a word, its ends marked by spaces."""
    word = f" {word} "
    return [word[i:i + length] for i in range(len(word) - length + 1)]


def fit_language(texts: DataFrame, max_rows: int = TRAINING_ROWS,
                 words_per_language: int = WORDS_PER_LANGUAGE) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of ``texts``; rows without either are skipped.

    About ``max_rows`` texts are used at most, picked by a hash of the text. Words are counted
    per language by Spark; the most frequent ones come to the driver, where the letter
    runs are counted over them.
    """
    labelled = texts.select(F.col("lang").cast("string"), F.col("text").cast("string")).dropna()
    words = stored(bounded_sample(labelled, max_rows, "text").select(
        "lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)")))
        .alias("word")).groupBy("lang", "word").count(), "language-words")
    totals = {lang: n for lang, n in words.groupBy("lang").agg(F.sum("count")).collect()}
    languages = sorted(totals)
    counts: dict[str, np.ndarray] = {}
    grams: list[Counter] = [Counter() for _ in range(LONGEST_GRAM)]
    for i, lang in enumerate(languages):
        top = words.where(F.col("lang") == lang).orderBy(F.desc("count"), "word") \
            .limit(words_per_language).select("word", "count").collect()
        for word, count in top:
            counts.setdefault(word, np.zeros(len(languages)))[i] = count
            for length, seen in enumerate(grams, 1):
                for gram in letter_runs(word, length):
                    seen[gram, i] += math.sqrt(count)

    sizes = np.array([float(totals[lang]) for lang in languages])
    table = np.array(list(counts.values())).reshape(len(counts), len(languages))
    known = np.log((table + 0.5) / (sizes + 0.5 * len(counts)))
    runs, run_scores = [], []
    for seen in grams:
        table: dict[str, np.ndarray] = {}
        for (gram, i), count in seen.items():
            table.setdefault(gram, np.zeros(len(languages)))[i] = count
        total = sum(table.values(), np.zeros(len(languages)))
        common = [g for g, c in table.items() if c.sum() >= 2]
        runs.append({g: row for row, g in enumerate(common, len(run_scores))})
        run_scores += [np.log((table[g] + 0.5) / (total + 0.5 * len(table))) for g in common]
    return LanguageModel(languages, list(counts), known, runs,
                         np.array(run_scores).reshape(len(run_scores), len(languages)))


class _WordRows(dict):
    """Row numbers of words in ``scores``; an unseen word gets a row of its own, from the
    longest of its letter runs that the model knows."""

    def __init__(self, model: LanguageModel):
        super().__init__((word, row) for row, word in enumerate(model.words))
        self._model = model
        unseen = np.zeros((REMEMBERED_WORDS, len(model.languages)))
        self.scores = np.concatenate([model.scores, unseen])

    def __missing__(self, word: str) -> int:
        row = self[word] = len(self)
        self.scores[row] = 0
        for length in range(LONGEST_GRAM, 0, -1):
            table = self._model.grams[length - 1]
            found = [table[g] for g in letter_runs(word, length) if g in table]
            if found:  # plain sums, since numpy is slow on so few numbers
                scores = self._model.gram_scores[found].T.tolist()
                self.scores[row] = [sum(of_language) / len(found) for of_language in scores]
                break
        return row

    def total(self, words: list[str]) -> np.ndarray:
        """The sum of the words' scores."""
        total = np.zeros(self.scores.shape[1])
        for at in range(0, len(words), REMEMBERED_WORDS // 2):
            part = words[at:at + REMEMBERED_WORDS // 2]
            if len(self) + len(part) > len(self.scores):  # forget the unseen words
                self.clear()
                self.update((word, row) for row, word in enumerate(self._model.words))
            total += self.scores[[self[word] for word in part]].sum(axis=0)
        return total


def language_scorer(spark: SparkSession, model: LanguageModel) -> Callable[[Column | str], Column]:
    """A function from a text column to a struct (lang_pred, score).

    lang_pred is the language in which the words are likeliest, or ``und`` with score 0
    for a null text, one without letters, or a model without languages. The score, 0 to
    1, is that language's probability with the evidence damped for long texts, so it is
    low where no language stands out. Ties go to the first language by name.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        languages, rows = shared.value.languages, _WordRows(shared.value)
        for texts in batches:
            result = []
            for text in texts:
                words = _WORD.findall(text.lower()) if text else []
                if not words or not languages:
                    result.append((UNDETERMINED, 0.0))
                    continue
                total = rows.total(words) / math.sqrt(len(words))
                best = int(total.argmax())
                result.append((languages[best], float(1 / np.exp(total - total[best]).sum())))
            yield pd.DataFrame(result, columns=["lang_pred", "score"])

    return score
