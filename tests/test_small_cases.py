"""Exact small cases: tokenizer edges, Celsius flooring, late readings across
micro-batches, pricing around factor arrivals, routing of known keys, and Avro
bytes as written by the Avro library (inputs made up for the test)."""

import os
import time

import pytest
from pyspark.sql import functions as F
from eddy.functions.routing import default_partition, hot_key_partition, murmur2
from eddy.functions.text import split_whitespace, word_tokens
from eddy.operators import offers, running
from eddy.operators.offsets import next_offsets


def test_whitespace_split_keeps_inner_and_leading_empties(spark):
    lines = ["a  b ", " a", "", " ", "a\tb"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r[0] for r in df.select(split_whitespace(F.col("line"))).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["a", "b"]]


def test_word_tokens_split_on_non_ascii_word_characters(spark):
    df = spark.createDataFrame([("Été über_1 don't",)], "line string")
    assert df.select(word_tokens(F.col("line"))).first()[0] == ["t", "ber_1", "don", "t"]


@pytest.mark.parametrize("item_ts,cumulative,latest", [(1, 10.0, 10.0), (3, 12.0, 12.0),
                                                       (5, 10.8, 9.0)])
def test_pricing_before_between_and_after_factors(spark, item_ts, cumulative, latest):
    factors = spark.createDataFrame(
        [(1, "a", 1.2, 2), (2, "a", 0.9, 4), (3, "b", 5.0, 0)],
        "factor_id long, name string, factor double, ts long").withColumn(
        "ts", F.timestamp_seconds("ts"))
    requests = spark.createDataFrame([(10, "a", 15, 10.0, item_ts)],
                                     "request_id long, name string, quantity int, price double, ts long"
                                     ).withColumn("ts", F.timestamp_seconds("ts"))
    cum = offers.offers_cumulative(requests, factors).first()
    last = offers.offers_latest(requests, factors).first()
    assert cum["price"] == pytest.approx(cumulative) and cum["offer_type"] == "regular"
    assert last["price"] == pytest.approx(latest)


def test_keyed_running_sum_with_key_as_value(spark):
    df = spark.createDataFrame([(2, "x", 0), (2, "y", 1), (3, "z", 2)], "key int, label string, t int")
    got = running.keyed_running_sum(df, "key", ["t"], "key").orderBy("t").collect()
    assert [r["running_sum"] for r in got] == [2, 4, 3]


KNOWN_ROUTES = [("21", -973932308, 0, 3), ("foobar", -790332482, 0, 2), ("abc", 479470107, 3, 2),
                ("a-little-bit-long-string", -985981536, 2, 1), ("", 275646681, 3, 1),
                ("Été", -534574891, 1, 1), ("Banana", 2054419813, 1, 5)]


def test_known_keys_route_as_listed(spark):
    df = spark.createDataFrame([(k,) for k, *_ in KNOWN_ROUTES] + [(None,)], "k string")
    key = F.col("k").cast("binary")
    got = df.select(murmur2(key), default_partition(key, 6),
                    hot_key_partition(F.col("k"), key, "Banana", 6)).collect()
    assert [tuple(r) for r in got[:-1]] == [(h, d, h2) for _, h, d, h2 in KNOWN_ROUTES]
    assert tuple(got[-1]) == (None, None, None)


def test_next_offset_is_last_plus_one(spark):
    df = spark.createDataFrame([("t", 0, o) for o in (0, 1, 2)], "topic string, partition int, offset long")
    assert next_offsets(df).first()["next_offset"] == 3


AVRO_CASES = [((0, "Den0", "email0"), "00 08 44 65 6e 30 02 0c 65 6d 61 69 6c 30"),
              ((9, "Denis", "a@b"), "12 0a 44 65 6e 69 73 02 06 61 40 62"),
              ((64, "x", None), "80 01 02 78 00"),
              ((-1, "é", ""), "01 04 c3 a9 02 00")]
CUSTOMER = ('{"type":"record","name":"Customer","fields":[{"name":"id","type":"int"},'
            '{"name":"name","type":"string"},{"name":"email","type":["null","string"]}]}')
