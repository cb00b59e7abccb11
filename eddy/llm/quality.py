"""Score the quality of documents from simple statistics of their text.

Random Fourier features turn the statistics into a space where a linear model acts like
a Gaussian-kernel one. Its ridge solution needs only sums over rows, which every
partition computes by itself; an isotonic curve then turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.splits import bounded_sample, uniform
from eddy.llm.words import word_hashes
from eddy.session import stored

# Labelled rows that the model is fitted on, about, at most.
TRAINING_ROWS = 50_000
FOURIER_FEATURES = 256
BLOCK_BYTES = 512

# Classes of bytes whose shares describe a text.
_CLASSES = [range(65, 91), range(97, 123), range(48, 58), b" \t\r\v\f", b"\n", b"!?", b"|",
            b"#*$%&<>^~@=+_\\", b".,;:'\"()-/[]{}", range(128, 256)]
_CLASS = np.zeros(256, np.int64)
for _number, _bytes in enumerate(_CLASSES, 1):
    _CLASS[list(_bytes)] = _number
STATISTICS = 2 * (len(_CLASSES) + 1) + 4


class QualityModel(NamedTuple):
    """Scaling, random projection, ridge weights and calibration curve."""

    mean: np.ndarray
    deviation: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of numbers per text: shares of byte classes overall and in the block where
    each is highest, log length, word length, and how varied the words are."""
    texts = pc.fill_null(texts, "")
    found = np.zeros((len(texts), STATISTICS))
    n = len(_CLASSES) + 1
    for i, text in enumerate(texts.cast(pa.large_binary())):
        classes = _CLASS[np.frombuffer(text.as_buffer(), np.uint8)]
        if not len(classes):
            continue
        blocks = np.arange(len(classes)) // BLOCK_BYTES
        counts = np.bincount(blocks * n + classes, minlength=(blocks[-1] + 1) * n).reshape(-1, n)
        found[i, :n] = counts.sum(axis=0) / len(classes)
        whole = counts[:-1] if len(counts) > 1 else counts
        found[i, n:2 * n] = (whole / whole.sum(axis=1, keepdims=True)).max(axis=0)
        found[i, 2 * n] = np.log1p(len(classes))
    for first, hashes, offsets in word_hashes(texts):
        for i in range(len(offsets) - 1):
            words = hashes[offsets[i]:offsets[i + 1]]
            if len(words):
                _, counts = np.unique(words, return_counts=True)
                found[first + i, 2 * n + 1:] = (
                    np.log1p(np.expm1(found[first + i, 2 * n]) / len(words)),
                    len(counts) / len(words) ** 0.8, counts.max() / len(words))
    return found


def _fourier(model: QualityModel, rows: np.ndarray) -> np.ndarray:
    scaled = np.clip((rows - model.mean) / model.deviation, -8, 8)
    waves = np.cos(scaled @ model.directions + model.phases) * np.sqrt(2 / len(model.phases))
    return np.hstack([waves, np.ones((len(rows), 1))])


def isotonic(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising step curve nearest to ``labels``: block centres and their means."""
    order = np.argsort(scores, kind="stable")
    blocks: list[list[float]] = []  # label sum, count, score sum
    for score, label in zip(scores[order].tolist(), labels[order].tolist(), strict=True):
        blocks.append([label, 1.0, score])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    sums = np.array(blocks)
    return sums[:, 2] / sums[:, 1], (sums[:, 0] + 0.01) / (sums[:, 1] + 0.02)


def fit_quality(labelled: DataFrame, max_rows: int = TRAINING_ROWS,
                features: int = FOURIER_FEATURES, ridge: float = 1e-2,
                seed: int = 5) -> QualityModel:
    """Learn from rows of ``text`` and ``label`` (1: good), about ``max_rows`` at most.

    Four fifths of them, picked by a hash, give the ridge weights and the rest the
    calibration curve. Without rows every text scores one half.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = text_statistics(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), batch.column("fitted"), pa.array(list(rows))],
                ["label", "fitted", "row"])

    rows = stored(bounded_sample(labelled, max_rows, "text").select(
        "label", (uniform(seed, "text") < 0.8).alias("fitted"), "text").mapInArrow(
        describe, "label int, fitted boolean, row array<double>"), "quality-rows")
    moments = rows.select(F.posexplode("row")).groupBy("pos").agg(
        F.avg("col"), F.stddev_pop("col")).orderBy("pos").collect()
    random = np.random.default_rng(seed)
    scale = 1 / np.sqrt(STATISTICS)  # kernel width for statistics of unit deviation
    model = QualityModel(
        np.array([m[1] for m in moments] or np.zeros(STATISTICS)),
        np.array([m[2] for m in moments] or np.ones(STATISTICS)) + 1e-3,
        random.normal(0, scale, (STATISTICS, features)), random.uniform(0, 2 * np.pi, features),
        np.zeros(features + 1), (np.array([0.0]), np.array([0.5])))
    if not moments:
        return model

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((features + 1, features + 2))
        for batch in batches:
            x = _fourier(model, np.stack(batch["row"].to_list()))
            total += x.T @ np.column_stack([x, batch["label"].to_numpy(float)])
        yield pd.DataFrame({"sums": [total.ravel()]})

    parts = rows.where("fitted").mapInPandas(sums, "sums array<double>").toPandas()["sums"]
    total = np.sum(parts.to_list(), axis=0).reshape(features + 1, features + 2)
    penalty = ridge * np.eye(features + 1)
    penalty[-1, -1] = 1e-9
    model = model._replace(weights=np.linalg.solve(total[:, :-1] + penalty, total[:, -1]))
    rest = rows.where("not fitted").toPandas()
    if len(rest):
        scores = _fourier(model, np.stack(rest["row"].to_list())) @ model.weights
        model = model._replace(curve=isotonic(scores, rest["label"].to_numpy(float)))
    return model


def quality_scorer(spark: SparkSession, model: QualityModel) -> Callable[[Column | str], Column]:
    """A function from a text column to the probability, 0 to 1, that a text is good.

    The whole text counts. A null text is scored like an empty one.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = shared.value
        return pa.array(np.interp(_fourier(found, text_statistics(texts)) @ found.weights,
                                  *found.curve))

    return score
