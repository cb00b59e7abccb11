"""Score texts for toxicity by how well two compression dictionaries shorten them.

One zstandard dictionary is trained on what is special to toxic texts, one on ordinary
text. Each short window of a text is compressed with both; where the toxic dictionary
saves bytes, the window reads like toxic text. How many windows must save how much is
calibrated on labelled texts that the dictionaries compressing them have not seen.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.splits import uniform
from eddy.session import stored

# Labelled texts that the dictionaries and thresholds are fitted on, about, at most.
TOXIC_ROWS, ORDINARY_ROWS = 4_000, 8_000
WINDOW = 9  # characters: a space and the first eight letters of a word
OPENINGS = (5, 6, 7, 8)
# Least evidence (log-likelihood ratio) that an opening is special to toxic texts.
LEAST_EVIDENCE = 30.0
DICTIONARY_BYTES = 16_384
DICTIONARY_WINDOWS = 50_000
REMEMBERED_WINDOWS = 1_000_000
# Every window is led by these bytes, which both dictionaries end with, so that even a
# short window is stored compressed and a difference of one byte shows.
_LEAD = bytes(range(1, 32))
_LOWEST, _HIGHEST = -8, 20
# A word's opening with the space before it, or a further piece of a long word.
_PIECES = re.compile(f" [^ ]{{1,{WINDOW - 1}}}|[^ ]{{1,{WINDOW}}}")


class ToxicityModel(NamedTuple):
    """Dictionary contents, and the weights of a window's saving in a text's score."""

    toxic: bytes
    ordinary: bytes
    weights: np.ndarray
    share: float = 0.0  # of toxic texts in the corpus; the score of a text without words


def windows(text: str) -> list[str]:
    """The lower-cased words of a text, each cut into pieces of a window's length."""
    return _PIECES.findall(" ".join(["", *text.lower().split()]))


def spread(window: str) -> bytes:
    """Write every run of four bytes in full, so that a shared stem saves more bytes."""
    data = window.encode("utf-8", "replace")
    return b"".join([data[i:i + 4] for i in range(max(1, len(data) - 3))])


def _train(counted: list[tuple[str, int]]) -> bytes:
    """A dictionary of windows, each weighted by its count; ``counted`` is in falling order.

    What training selects can be a small and chance part of the windows, so the commonest
    ones follow it and fill half of the dictionary.
    """
    total = sum(n for _, n in counted) or 1
    scale = min(1.0, 2 * DICTIONARY_WINDOWS / total)
    samples = [spread(w) for w, n in counted for _ in range(max(1, round(n * scale)))]
    common = bytearray()
    for window, _ in counted:
        data = spread(window)
        if len(common) + len(data) > DICTIONARY_BYTES // 2:
            break
        common = data + common  # the nearest to the end are the cheapest to refer to
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES // 2, samples).as_bytes()
        trained = trained[-DICTIONARY_BYTES // 2 + 300:]  # the content without its coding tables
    except zstandard.ZstdError:  # too few samples to train on
        trained = b""
    return trained + bytes(common)


def _compressor(content: bytes) -> Callable[[bytes], bytes]:
    shared = zstandard.ZstdCompressionDict(content + _LEAD, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    shared.precompute_compress(level=3)
    return zstandard.ZstdCompressor(level=3, dict_data=shared, write_content_size=False,
                                    write_dict_id=False).compress


class _Savings(dict):
    """Bytes that the toxic dictionary saves on a window, as a bin number."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self._toxic, self._ordinary = _compressor(model.toxic), _compressor(model.ordinary)

    def __missing__(self, window: str) -> int:
        data = _LEAD + spread(window)
        saved = len(self._ordinary(data)) - len(self._toxic(data))
        if len(self) >= REMEMBERED_WINDOWS:
            self.clear()
        found = self[window] = min(max(saved, _LOWEST), _HIGHEST) - _LOWEST
        return found

    def features(self, text: str | None) -> np.ndarray:
        """Square roots of the share of windows at each saving, and a constant."""
        bins = [self[w] for w in windows(text)] if text else []
        counts = np.bincount(np.array(bins, np.int64), minlength=_HIGHEST - _LOWEST + 1)
        return np.append(np.sqrt(counts / max(1, len(bins))), 1.0)


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0,
                 steps: int = 100) -> np.ndarray:
    """Weights of a logistic regression; the last feature is constant.

    ``ridge`` penalises the weights of features scaled to unit deviation. Newton steps are
    halved until they lower the loss, so the fit converges from any data.
    """
    scale = np.maximum(features.std(axis=0), 1e-3)
    middle = features.mean(axis=0)
    scale[-1], middle[-1] = 1.0, 0.0
    features = (features - middle) / scale
    penalty = np.full(features.shape[1], ridge)
    penalty[-1] = 1e-3
    weights = np.zeros(features.shape[1])

    def loss(weights: np.ndarray) -> float:
        odds = features @ weights
        return float((np.logaddexp(0, odds) - labels * odds).sum() + penalty @ weights**2 / 2)

    now = loss(weights)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (labels - p) - penalty * weights
        step = np.linalg.solve((features.T * (p * (1 - p))) @ features + np.diag(penalty), slope)
        while (new := loss(weights + step)) > now and np.abs(step).max() > 1e-9:
            step /= 2
        if now - new < 1e-9 * max(1.0, now):
            break
        weights, now = weights + step, new
    weights = weights / scale
    weights[-1] -= middle @ weights
    return weights


def _sample(labelled: DataFrame, toxic_rows: int, ordinary_rows: int) -> DataFrame:
    """text, label and kept_out (true for a third) of a bounded number of unlike texts.

    Texts that share their smallest five-word hash are copies or near-copies of each other.
    One of them is used, so that a text that was copied often weighs no more than others
    and never meets a dictionary that was trained on its copy.
    """
    texts = labelled.withColumn("hash", F.xxhash64("text"))
    counts = {r["label"]: r["n"] for r in texts.groupBy("label").agg(
        F.count_distinct("hash").alias("n")).collect()}
    share = F.when(F.col("label") == 1, toxic_rows / max(1, counts.get(1, 0))).otherwise(
        ordinary_rows / max(1, counts.get(0, 0)))
    words = F.split(F.lower("text"), r"\s+")
    runs = F.transform(F.sequence(F.lit(1), F.greatest(F.size("words") - 4, F.lit(1))),
                       lambda i: F.xxhash64(F.slice(F.col("words"), i, 5)))
    chosen = texts.where(uniform(11, "hash") < share).withColumn("words", words)
    return chosen.groupBy(F.array_min(runs).alias("run")).agg(
        F.max_by(F.struct("text", "label"), F.struct("label", "hash")).alias("kept")).select(
        "kept.*", (uniform(12, "run") < 1 / 3).alias("kept_out"))


def _train_dictionaries(texts: DataFrame, toxic: int, ordinary: int) -> ToxicityModel:
    """Dictionaries from ``texts``, of which ``toxic`` are toxic and ``ordinary`` are not.

    The toxic one is trained on the windows whose opening letters are found in toxic texts
    far more often than in others.
    """
    joined = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower("text"), r"(?U)\s+", " ")))
    found = F.array_distinct(F.regexp_extract_all(joined, F.lit(_PIECES.pattern), F.lit(0)))
    counted = stored(texts.select("label", F.explode(found).alias("window")).groupBy("window").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("ordinary")),
        "toxicity-windows")
    openings = F.explode(F.array_distinct(F.array(
        *[F.substring("window", 1, n) for n in OPENINGS]))).alias("opening")
    expected = (F.col("toxic") + F.col("ordinary")) * (toxic / (toxic + ordinary))
    rest = F.col("toxic") + F.col("ordinary") - expected
    evidence = 2 * (F.col("toxic") * F.log(F.col("toxic") / expected) + F.when(
        F.col("ordinary") > 0, F.col("ordinary") * F.log(F.col("ordinary") / rest)).otherwise(0))
    special = counted.select(openings, "toxic", "ordinary").where(
        F.length("opening") >= min(OPENINGS)).groupBy("opening").agg(
        F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")).where(
        F.col("toxic") > expected).select("opening", evidence.alias("evidence"))
    # Small samples hold no strong evidence; there the best openings have to do.
    special = special.orderBy(F.desc("evidence"), "opening").limit(5_000).collect()
    strong = {r.opening for r in special if r.evidence >= LEAST_EVIDENCE} or \
        {r.opening for r in special[:50]}
    chosen = counted.select("*", openings).where(F.col("opening").isin(*strong)) if strong else counted
    top = [[(r.window, r.n) for r in rows.orderBy(F.desc("n"), "window").limit(
        DICTIONARY_WINDOWS).collect()] for rows in (
        chosen.groupBy("window").agg(F.max("toxic").alias("n")).where("n > 0"),
        counted.select("window", F.col("ordinary").alias("n")).where("n > 0"))]
    return ToxicityModel(_train(top[0]), _train(top[1]), np.zeros(0))


def fit_toxicity(labelled: DataFrame, toxic_rows: int = TOXIC_ROWS,
                 ordinary_rows: int = ORDINARY_ROWS) -> ToxicityModel:
    """Learn from rows of ``text`` and ``label`` (1: toxic).

    About ``toxic_rows`` toxic and ``ordinary_rows`` other texts are used at most, picked by
    a hash of the text; near-copies count once. The dictionaries are trained on two thirds
    of them, and how much saving tells toxic texts apart is learnt on the last third.
    """
    spark = labelled.sparkSession
    all_toxic, all_texts = labelled.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("*")).first()
    texts = stored(_sample(labelled, toxic_rows, ordinary_rows), "toxicity-sample")
    sizes = {(r["kept_out"], r["label"]): r["count"]
             for r in texts.groupBy("kept_out", "label").count().collect()}
    share = all_toxic / max(1, all_texts)
    if len(sizes) < 4:  # too few texts to learn from: every text scores the known share
        odds = float(np.log((share + 1e-3) / (1 - share + 1e-3)))
        return ToxicityModel(b"toxic", b"ordinary", np.append(
            np.zeros(_HIGHEST - _LOWEST + 1), odds), share)

    model = _train_dictionaries(texts.where("not kept_out"), sizes[False, 1], sizes[False, 0])
    shared = spark.sparkContext.broadcast(model)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        savings = _Savings(shared.value)
        for rows in batches:
            yield pd.DataFrame({"label": rows["label"], "features": [
                savings.features(t) for t in rows["text"]]})

    rows = texts.where("kept_out").select("label", "text").mapInPandas(
        describe, "label int, features array<double>").toPandas()
    weights = fit_logistic(np.stack(rows["features"].to_list()), rows["label"].to_numpy(float))
    # The sample holds toxic texts at another rate than the corpus: correct the odds.
    weights[-1] += np.log(all_toxic / (all_texts - all_toxic) * sizes[True, 0] / sizes[True, 1])
    return model._replace(weights=weights, share=share)


def toxicity_scorer(spark: SparkSession, model: ToxicityModel) -> Callable[[Column | str], Column]:
    """A function from a text column to a score from 0 to 1, higher where likelier toxic.

    Every window of the whole text counts. A null text or one without words says nothing
    and gets the share of toxic texts in the training corpus.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        savings, weights = _Savings(shared.value), shared.value.weights
        for texts in batches:
            values = np.array([savings.features(t) @ weights for t in texts], float)
            scores = 1 / (1 + np.exp(-np.clip(values, -30, 30)))
            yield pd.Series([score if text and not text.isspace() else shared.value.share
                             for score, text in zip(scores, texts, strict=True)], dtype=float)

    return score
