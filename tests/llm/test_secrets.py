"""Secrets in texts. All credentials, keys and addresses here are made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from eddy.llm import secrets

WORDS = "the river runs under old stone walls and turns a mill near open fields".split()


def code(rand, length=40):
    return "".join(rand.choice("0123456789abcdef") for _ in range(length))


@pytest.fixture(scope="module")
def model(spark):
    rand, texts = random.Random(3), []
    for i in range(600):
        words = [rand.choice(WORDS) for _ in range(40)]
        words[10] = f"{rand.choice(WORDS)}.{rand.randint(10, 99)}@mail{rand.randint(0, 9)}.example.com"
        words[20] = f"item{rand.randint(100, 999)}"
        if i % 3 == 0:
            words[30] = f'token = "{code(rand)}"'
        texts.append((" ".join(words),))
    return secrets.fit_secrets(spark.createDataFrame(texts, "text string"))


def found(spark, model, texts):
    find = secrets.secret_finder(spark, model)
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    return [r["f"] for r in rows.select("i", find("text").alias("f")).orderBy("i").collect()]


def test_patterns_match_leftmost_without_overlap(spark):
    cases = {
        'x token = "abcdef12" y': ("assign:2:19", (1, 0, 0)),
        "é PassWord:hunter2x": ("assign:2:19", (1, 0, 0)),
        "token=short": ("", (0, 0, 0)),
        "secret=token: abcdefgh": ("", (0, 0, 0)),  # the first match is too short and is used up
        "AKIA" + "A1" * 8: ("access:0:20", (0, 1, 0)),
        "AKIA" + "A1" * 7 + "A": ("", (0, 0, 0)),
        "api-key=abcdefgh apiKey=abcdefgh": ("assign:17:32", (1, 0, 0)),
        "z" + "0a" * 12: ("hex:1:25", (0, 0, 1)),
        "token=" + "0a" * 12: ("assign:0:30,hex:6:30", (1, 0, 1)),
        "\u017fecret=abcdefgh to\u212aen=abcdefgh": ("", (0, 0, 0)),  # a long s and the Kelvin sign
    }
    rows = found(spark, None, list(cases))
    for row, (spans, counts) in zip(rows, cases.values(), strict=True):
        assert (row["base"], row["n_assign"], row["n_access"], row["n_hex"]) == (spans, *counts)
        assert row["spans"] == row["base"]


def test_tagger_finds_secrets_that_no_pattern_knows(spark, model):
    rand = random.Random(9)
    hidden = [code(rand, 20) for _ in range(30)]
    texts = [f'{" ".join(WORDS)} use "{h}" here' for h in hidden]
    hits = sum(f"learned:{t.index(h)}:{t.index(h) + 20}" in r["spans"]
               for t, h, r in zip(texts, hidden, found(spark, model, texts), strict=True))
    assert hits >= 27
    plain = [f"{w} and.{n}@mail{n % 7}.example.com item{n} of 2024-05-12" for n, w in enumerate(WORDS * 5, 10)]
    assert sum(r["spans"] != "" for r in found(spark, model, plain)) <= 2


def test_learned_spans_stay_clear_of_the_patterns(spark, model):
    text = 'token = "' + code(random.Random(1)) + '" next'
    row = found(spark, model, [text])[0]
    assert row["spans"] == row["base"] and row["n_assign"] == row["n_hex"] == 1


def test_viterbi_finds_the_best_of_all_taggings():
    rand = random.Random(5)
    for _ in range(50):
        weights = {name: tuple(rand.gauss(0, 2) for _ in range(3)) for name in "abcd"}
        chain = secrets.SecretModel(weights, [[rand.gauss(0, 2) for _ in range(3)] for _ in range(3)])
        pieces = [[rand.choice("abcde") for _ in range(2)] for _ in range(5)]

        def score(tags):
            own = sum(weights[n][t] for t, names in zip(tags, pieces, strict=True) for n in names if n in weights)
            return own + sum(chain.steps[a][b] for a, b in zip(tags, tags[1:], strict=False))

        every = [[n // 3**k % 3 for k in range(5)] for n in range(3**5)]
        best = max((t for t in every if t[0] != secrets.INSIDE), key=score)
        assert secrets.best_tags(chain, pieces) == best


def test_odd_texts(spark, model):
    texts = [None, "", " \n", "a1" * 300_000, "x " * 200_000 + "token=abcdef99", "=;1a" * 50]
    rows = found(spark, model, texts)
    assert [r["n_assign"] for r in rows] == [0, 0, 0, 0, 1, 0]
    assert rows[0]["spans"] == rows[1]["spans"] == ""
    assert re.fullmatch("assign:400000:400014", rows[4]["base"])
    empty = spark.createDataFrame([], "text string")
    assert secrets.fit_secrets(empty) is None
    assert empty.select(secrets.secret_finder(spark, None)("text")).count() == 0
    assert secrets.fit_secrets(spark.createDataFrame([("plain words",)] * 3, "text string")) is None
