"""Inputs that once lost rows, repeated windows, or passed where they should not.

All rows are made up for the tests."""

import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from eddy.functions.text import split_spaces
from eddy.functions.trips import split_fields
from eddy.operators.readings import decode_readings
from eddy.operators.routing import route_default
from eddy.operators.scan import ordered_scan
from eddy.plans import offers


def test_round_robin_keeps_every_record_of_a_large_table(spark):
    records = spark.range(0, 1_200_000, 1, 40).select(
        F.lit(None).cast("binary").alias("key"), F.sha2(F.col("id").cast("string"), 512).alias("value"))
    counts = [r["count"] for r in route_default(
        records.where(F.length("value") > 0).repartition(50, "value"), 6)
        .groupBy("new_partition").count().collect()]
    assert sum(counts) == 1_200_000
    assert max(counts) - min(counts) <= 1


def test_running_sum_reads_changed_tables_again(spark, tmp_path):
    path = str(tmp_path / "price_requests.parquet")

    def write(quantity):
        frame = pd.DataFrame({"request_id": [1], "name": ["a"], "quantity": [quantity], "price": [1.0],
                              "ts": pd.to_datetime(["2026-03-02"]).astype("datetime64[us]")})
        frame.astype({"quantity": "int32"}).to_parquet(path)  # from outside Spark

    write(2)
    first = offers.keyed_running_sum(spark, str(tmp_path)).collect()
    write(10)
    second = offers.keyed_running_sum(spark, str(tmp_path)).collect()
    assert [2] == [v for v in first[0].asDict().values() if v in (2, 10)][-1:]
    assert [10] == [v for v in second[0].asDict().values() if v in (2, 10)][-1:]


def test_scan_leaves_nothing_cached(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 2)], "k string, v int")
    spark.catalog.clearCache()
    ordered_scan(rows, ["k"], ["v"], {"s": ("sum", "v")}).collect()
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


GOOD = json.dumps({"id": "s", "timestamp": 5, "temperature": 1.5})


@pytest.mark.parametrize(("value", "valid"), [
    (GOOD, True), (f" {GOOD} ", True), (f"{GOOD} garbage", False), (GOOD + GOOD, False),
    (f"{GOOD},{GOOD}", False), ("", False), (f"[{GOOD}]", False), (f"{GOOD},0] junk", False),
    (f"{GOOD}}} junk", False), (f'{GOOD},"a":1}} junk', False), (f"{GOOD}] junk", False)])
def test_only_a_single_json_object_is_a_reading(spark, value, valid):
    rows = spark.createDataFrame([(value.encode(),)], "value binary")
    reason = decode_readings(rows).select("reason", "ts_ms").collect()[0]
    assert (reason["reason"] is None) == valid
    assert reason["ts_ms"] == (5 if valid else None)


@pytest.mark.parametrize("end", ["\r", "\u0085", " "])
def test_separators_before_a_line_end_are_not_trailing(spark, end):
    row = spark.createDataFrame([(f"a  b {end}", f"d,1,2,{end}")], "words string, fields string").select(
        split_spaces(F.col("words")), split_fields(F.col("fields"))).collect()[0]
    assert row[0] == ["a", "", "b", end]
    assert row[1] == ["d", "1", "2", end]
