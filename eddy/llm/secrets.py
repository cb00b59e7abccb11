"""Find passwords, keys and tokens in texts, by fixed patterns and by a learned tagger.

Three patterns find the plain cases. A linear-chain conditional random field then tags the
pieces of every run of characters that could be a secret as its begin, its inside or as
outside. It looks at the shape of a piece and of its run, at the words around it and at
the text as a whole, and learns from the runs in which the patterns found something.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.splits import bounded_sample, uniform
from eddy.session import stored

KINDS = ("assign", "access", "hex", "learned")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                     r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
_HEX = re.compile("[0-9a-f]{24,}")
LEAST_VALUE = 6  # characters after an assignment

# A learned secret has this many characters at least, with letters and digits among them.
LEAST_RUN = 8
_RUN = re.compile(rf"\S{{{LEAST_RUN},}}")
_PIECE = re.compile(r"[^\W\d_]+|\d+|[^\w\s]|_")
_DIGIT, _LETTER = re.compile(r"\d"), re.compile(r"[^\W\d_]")
BEFORE, AFTER = 40, 20  # characters around a run that its neighbouring words are taken from

# Texts that training looks through, and runs that it learns from, about, at most.
TRAINING_TEXTS = 50_000
TRAINING_RUNS = 4_000
LONGEST_TRAINING_RUN = 200  # pieces
BEGIN, INSIDE, OUTSIDE = range(3)
Span = tuple[int, int, int]  # start, end, number of the kind


class Run(NamedTuple):
    """The pieces of one run: where each lies in the text, and its features."""

    places: list[tuple[int, int]]
    features: list[list[str]]


class SecretModel(NamedTuple):
    """Scores of the three tags for each feature, and of each tag after each other one."""

    weights: dict[str, tuple[float, float, float]]
    steps: list[list[float]]


def pattern_spans(text: str) -> tuple[list[Span], list[tuple[int, int]]]:
    """What the patterns match, and the secrets inside these matches."""
    assigned = [m for m in _ASSIGN.finditer(text) if len(m[2]) >= LEAST_VALUE]
    others = [(*m.span(), kind) for kind, pattern in ((1, _ACCESS), (2, _HEX))
              for m in pattern.finditer(text)]
    spans = sorted([(*m.span(), 0) for m in assigned] + others, key=lambda s: (s[0], s[2]))
    return spans, [m.span(2) for m in assigned] + [(a, b) for a, b, _ in others]


def _kind(piece: str) -> str:
    if piece.isdigit():
        return "9"
    if not piece.isalpha():
        return piece
    return "a" if piece.islower() else "A" if piece.isupper() else "Aa"


def runs(text: str) -> Iterator[Run]:
    """Every run of the text that could hold a secret, with the features of its pieces."""
    about = None
    for match in _RUN.finditer(text):
        run = match[0]
        if run.isalpha() or not _DIGIT.search(run) or not _LETTER.search(run):
            continue
        if about is None:  # of the whole text
            about = [f"assigns {min(3, text.count('=') * 200 // len(text))}",
                     f"symbols {min(3, sum(map(text.count, '{};<>')) * 100 // len(text))}"]
        start, end = match.span()
        before = [w.lower() for w in _PIECE.findall(text[max(0, start - BEFORE):start])[-3:]]
        after = [w.lower() for w in _PIECE.findall(text[end:end + AFTER])[:2]]
        found = [(m.start(), m.end(), m[0]) for m in _PIECE.finditer(run)]
        kinds = [_kind(piece) for _, _, piece in found]
        words = [*before, *[piece.lower() for _, _, piece in found], *after]
        mixed = len(found) * 10 // len(run)
        shape = [*about, f"run {min(5, len(run) // 8)} {mixed}", f"mail {'@' in run}"]
        features = []
        for i, (a, b, piece) in enumerate(found):
            at = i + len(before)
            features.append([
                *shape, f"is {kinds[i]}", f"long {min(b - a, 8)}",
                f"hex {not piece.lower().strip('0123456789abcdef')}",
                f"near {kinds[i - 1] if i else ''} {kinds[i]} {kinds[i + 1] if i + 1 < len(kinds) else ''}",
                *[f"word {back} {words[at - back]}" for back in (1, 2, 3)
                  if at >= back and words[at - back].isalpha()],
                *([f"next {words[at + 1]}"] if at + 1 < len(words) and words[at + 1].isalpha() else [])])
        yield Run([(start + a, start + b) for a, b, _ in found], features)


def _tags(run: Run, secrets: list[tuple[int, int]]) -> list[int]:
    """The right tag of every piece, given where the secrets are."""
    tags = [OUTSIDE] * len(run.places)
    for start, end in secrets:
        inside = [i for i, (a, b) in enumerate(run.places) if start <= a and b <= end]
        for i in inside:
            tags[i] = INSIDE
        if inside:
            tags[inside[0]] = BEGIN
    return tags


def best_tags(model: SecretModel, features: list[list[str]]) -> list[int]:
    """The likeliest tags of a run's pieces, by Viterbi's algorithm."""
    steps, none = model.steps, (0.0, 0.0, 0.0)
    scores, came = [0.0, -1e9, 0.0], []  # a secret does not begin with its inside
    for i, names in enumerate(features):
        found = [model.weights.get(name, none) for name in names]
        own = [sum(w[tag] for w in found) for tag in range(3)]
        if i:
            back = [max(range(3), key=lambda old, tag=tag: scores[old] + steps[old][tag])
                    for tag in range(3)]
            came.append(back)
            own = [own[tag] + scores[back[tag]] + steps[back[tag]][tag] for tag in range(3)]
        else:
            own = [a + b for a, b in zip(own, scores, strict=True)]
        scores = own
    tags = [max(range(3), key=scores.__getitem__)]
    for back in reversed(came):
        tags.append(back[tags[-1]])
    return tags[::-1]


def learned_spans(model: SecretModel, text: str, known: list[Span]) -> list[Span]:
    """Secrets that the model finds outside the ``known`` spans."""
    spans, at = [], 0
    known = sorted(known)
    for run in runs(text):
        tags = best_tags(model, run.features)
        begins = [i for i, tag in enumerate(tags) if tag == BEGIN]
        for i in begins:
            last = i
            while last + 1 < len(tags) and tags[last + 1] == INSIDE:
                last += 1
            start, end = run.places[i][0], run.places[last][1]
            while at < len(known) and known[at][1] <= start:
                at += 1
            free = all(b <= start or a >= end for a, b, _ in itertools.takewhile(
                lambda span, end=end: span[0] < end, known[at:]))
            if free and end - start >= LEAST_RUN:
                spans.append((start, end, KINDS.index("learned")))
    return spans


def fit_chain(features: list[list[list[str]]], tags: list[list[int]], ridge: float = 0.5,
              rounds: int = 120) -> SecretModel:
    """Fit the field to runs of tagged pieces by gradient steps on its likelihood."""
    counts = Counter(name for run in features for piece in run for name in piece)
    names = [name for name, n in counts.items() if n > 1]
    number = {name: i for i, name in enumerate(names)}
    longest, width = max(map(len, features)), max(len(p) for run in features for p in run)
    ids = np.full((longest, len(features), width), len(names))
    want = np.full((longest, len(features)), -1)
    for r, (run, right) in enumerate(zip(features, tags, strict=True)):
        want[:len(run), r] = right
        for t, piece in enumerate(run):
            found = [number[name] for name in piece if name in number]
            ids[t, r, :len(found)] = found
    real = want >= 0
    target = (want[..., None] == np.arange(3)).astype(float)
    pairs = np.einsum("tra,trb->ab", target[:-1], target[1:])
    values = np.zeros((len(names) + 1 + 3, 3))  # features, padding, steps between tags
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for turn in range(1, rounds + 1):
        steps = values[-3:]
        own = values[ids].sum(axis=2)
        own[0, :, INSIDE] -= 1e9
        ahead, behind = own.copy(), np.zeros_like(own)
        for t in range(1, longest):  # pieces past a run's end pass its scores on
            ahead[t] = np.where(real[t, :, None], own[t] + np.logaddexp.reduce(
                ahead[t - 1][:, :, None] + steps, axis=1), ahead[t - 1])
            back = longest - 1 - t
            behind[back] = np.where(real[back + 1, :, None], np.logaddexp.reduce(
                steps + (own[back + 1] + behind[back + 1])[:, None, :], axis=2), 0)
        total = np.logaddexp.reduce(ahead[-1], axis=1)
        share = np.exp(ahead + behind - total[:, None]) * real[..., None]
        both = np.exp(ahead[:-1][..., None] + steps + (own[1:] + behind[1:])[:, :, None, :]
                      - total[:, None, None]) * real[1:, :, None, None]
        slope = -ridge * values
        error = target - share
        for tag in range(3):
            slope[:len(names) + 1, tag] += np.bincount(
                ids.ravel(), np.repeat(error[..., tag].ravel(), width), len(names) + 1)
        slope[-3:] += pairs - both.sum(axis=(0, 1))
        slope[len(names)] = 0
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        values += 0.1 * (mean / (1 - 0.9**turn)) / (np.sqrt(spread / (1 - 0.99**turn)) + 1e-6)
    return SecretModel({name: tuple(values[i].tolist()) for name, i in number.items()},
                       values[-3:].tolist())


def fit_secrets(docs: DataFrame, max_texts: int = TRAINING_TEXTS,
                max_runs: int = TRAINING_RUNS) -> SecretModel | None:
    """Learn from the runs in ``text`` where the patterns do and do not find secrets.

    About ``max_texts`` texts are looked through and ``max_runs`` different runs of either
    sort are used at most, picked by a hash. Every run is also learnt from without the words
    around it, so that its shape alone can give a secret away. None without secrets.
    """
    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                _, secrets = pattern_spans(text)
                for run in runs(text):
                    tags = _tags(run, secrets)
                    if len(tags) <= LONGEST_TRAINING_RUN:
                        rows.append((["\t".join(piece) for piece in run.features], tags, BEGIN in tags))
            yield pd.DataFrame(rows, columns=["features", "tags", "secret"])

    texts = bounded_sample(docs.select(F.col("text").cast("string")).dropna(), max_texts, "text")
    found = stored(texts.mapInPandas(
        collect, "features array<string>, tags array<int>, secret boolean").distinct(), "secret-runs")
    counts = {r["secret"]: r["count"] for r in found.groupBy("secret").count().collect()}
    if not counts.get(True):
        return None
    rows = [row for secret, count in counts.items() for row in found.where(
        (F.col("secret") == secret) & (uniform(5, "features") < max_runs / count)).collect()]
    full = [[piece.split("\t") for piece in row["features"]] for row in rows]
    bare = [[[n for n in piece if not n.startswith(("word", "next"))] for piece in run] for run in full]
    return fit_chain(full + bare, [row["tags"] for row in rows] * 2)


def secret_finder(spark: SparkSession, model: SecretModel | None) -> Callable[[Column | str], Column]:
    """A function from a text column to a struct of what was found in the whole text.

    n_assign, n_access and n_hex count the matches of each pattern. ``base`` lists them as
    kind:start:end by start and then by kind, joined by commas, in characters with the end
    exclusive; ``spans`` lists them together with the learned ones. A null or empty text
    has none.
    """
    shared = spark.sparkContext.broadcast(model)

    def listed(spans: list[Span]) -> str:
        return ",".join(f"{KINDS[kind]}:{a}:{b}" for a, b, kind in spans)

    @F.pandas_udf("n_assign long, n_access long, n_hex long, base string, spans string")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                base, _ = pattern_spans(text or "")
                more = learned_spans(shared.value, text, base) if text and shared.value else []
                both = sorted(base + more, key=lambda s: (s[0], s[2])) if more else base
                kinds = [kind for _, _, kind in base]
                rows.append((*map(kinds.count, range(3)), listed(base), listed(both)))
            yield pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base", "spans"])

    return find
