"""Jobs on whole topics: counts with stored positions, restarts, moved and grown topics, and the
options that a live log is read and written with. The records are made up for the tests."""

import base64
import datetime as dt
import json
from collections import defaultdict
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F

from eddy.operators import offsets
from eddy.plans import topics
from eddy.sources import live
from eddy.sources.records import RECORD_SCHEMA, read_records_stream
from eddy.sources.tables import read_table
from eddy.streaming import counter
from eddy.streaming.batches import run_available


def record(offset, value, partition=0, key=b"k"):
    return "t", partition, offset, key, value, dt.datetime(2026, 3, 2)


LOG = [record(1, b"A"), record(2, b"B"), record(2, b"B"), record(5, None), record(1, b"A", 1),
       record(7, b"A"), record(9, b"\xff"), record(4, b"C", 1), record(0, b"B", 2)]


def brute_counts(rows):
    counts, ends = defaultdict(int), defaultdict(int)
    for _, p, o, _, v, _ in set(rows):
        counts[p, None if v is None else v.decode(errors="replace")] += 1
        ends[p] = max(ends[p], o + 1)
    return sorted(((p, c, n, ends[p]) for (p, c), n in counts.items()), key=repr)


def counted(spark, table):
    return sorted(map(tuple, counter.read_country_counts(spark, table).collect()), key=repr)


@pytest.mark.parametrize("cut", range(1, len(LOG)))
def test_counter_goes_on_where_it_stopped(spark, tmp_path, cut):
    table = str(tmp_path / "counts")
    # Within a partition, the first run has read everything below its position.
    for rows in (LOG[:cut], LOG, LOG):
        counter.count_new_records(spark.createDataFrame(rows, RECORD_SCHEMA), table)
        assert counted(spark, table) == brute_counts(rows)


def test_streamed_counter_needs_no_checkpoint_to_be_right(spark, tmp_path):
    table, source = str(tmp_path / "counts"), str(tmp_path / "in")
    for attempt, rows in enumerate((LOG[:5], LOG[5:])):
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        run_available(counter.start_country_counter(
            read_records_stream(spark, source), table, str(tmp_path / f"checkpoint-{attempt}")))
    assert counted(spark, table) == brute_counts(LOG)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_grown_topic_keeps_keys_together_and_in_order(spark, data_root, name):
    folder = f"{data_root}/{name}"
    keys = {(r["partition"], r["offset"]): None if r["key"] is None else bytes(r["key"])
            for r in read_table(spark, folder, "topic_records").where("topic = 'customerCountries'").collect()}
    moved = topics.grow_topic_partitions(spark, folder, partitions=5).collect()
    assert sorted((r["partition"], r["offset"]) for r in moved) == sorted(keys)
    new, last, home = defaultdict(list), {}, {}
    for r in sorted(moved, key=lambda r: (r["new_partition"], r["new_offset"])):
        new[r["new_partition"]].append(r["new_offset"])
        key = keys[r["partition"], r["offset"]]
        if key is not None:
            assert home.setdefault(key, r["new_partition"]) == r["new_partition"]
            assert last.get((key, r["partition"]), -1) < r["offset"]
            last[key, r["partition"]] = r["offset"]
    assert all(found == list(range(len(found))) for found in new.values())


def test_restored_positions_are_stored_for_consumers(spark, odd_tables, tmp_path):
    moved = topics.restore_topic_archive(spark, odd_tables, str(tmp_path / "commits"))
    current = offsets.current_positions(spark.read.parquet(str(tmp_path / "commits")))
    names = ["group_id", "topic", "partition"]
    assert sorted(current.select(*names, "next_offset").collect()) == \
        sorted(moved.select(*names, "new_offset").collect())


def test_a_third_read_without_growth_finds_nothing(spark, tmp_path):
    store = str(tmp_path / "commits")
    first, grown = (spark.createDataFrame(rows, RECORD_SCHEMA) for rows in (LOG[:5], LOG))
    offsets.commit_positions(offsets.next_offsets(first), "g", store)
    found = topics.read_new_records(grown, store, "g")
    assert sorted((r["partition"], r["offset"], r["start_offset"]) for r in found.collect()) == [
        (0, 7, 6), (0, 9, 6), (1, 4, 2), (2, 0, None)]
    assert topics.read_new_records(grown, store, "g").count() == 0


def test_live_log_is_read_with_the_selected_options(monkeypatch):
    # Spark's Kafka package is not part of a plain installation, so the session is a stand-in.
    cases = [
        ({"topics": ["a", "b"]}, {"subscribe": "a,b"}),
        ({"pattern": "a.*", "starting": "latest"}, {"subscribePattern": "a.*", "startingOffsets": "latest"}),
        ({"partitions": [("a", 0), ("a", 2)], "starting": {"a": {0: 5, 2: 7}}, "max_offsets_per_trigger": 9},
         {"assign": '{"a": [0, 2]}', "startingOffsets": '{"a": {"0": 5, "2": 7}}', "maxOffsetsPerTrigger": "9"})]
    for selection, options in cases:
        for read, source in ((live.read_log, "read"), (live.read_log_stream, "readStream")):
            session = MagicMock()
            monkeypatch.setattr(live, "_record_columns", list)
            read(session, "host:9092", **selection)
            reader = getattr(session, source)
            reader.format.assert_called_once_with("kafka")
            reader.format().options.assert_called_once_with(**{"kafka.bootstrap.servers": "host:9092", **options})


def test_records_go_to_a_live_log_with_their_partitions_in_order(spark, monkeypatch, tmp_path):
    # Files stand in for the log: one task writes each partition, in offset order.
    monkeypatch.setattr(live, "LOG_FORMAT", "json")
    records = spark.createDataFrame([("t", p, o, b"k", str(o).encode()) for o in range(50, 0, -1) for p in (0, 1, 2)],
                                    "topic string, partition int, offset long, key binary, value binary")
    monkeypatch.setattr("pyspark.sql.readwriter.DataFrameWriter.save",
                        lambda self: self._jwrite.save(str(tmp_path / "log")))
    live.write_log(records, "host:9092")
    sent = spark.read.json(str(tmp_path / "log")).select("*", F.col("_metadata.file_path").alias("file"))
    assert set(sent.columns) == {"topic", "partition", "key", "value", "file"}
    assert sent.groupBy("partition").agg(F.count_distinct("file").alias("n")).where("n > 1").count() == 0
    for name in {r["file"] for r in sent.select("file").collect()}:
        rows = spark.read.text(name).collect()
        seen = [(r["partition"], int(base64.b64decode(r["value"])))
                for r in (json.loads(row["value"]) for row in rows)]
        assert seen == sorted(seen)
