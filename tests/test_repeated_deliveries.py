"""Records that a log delivers again in later micro-batches (made up for the test)."""

import datetime as dt
from collections import Counter

import pytest

from eddy.operators.offsets import next_offsets
from eddy.sources.records import RECORD_SCHEMA, read_records_stream, starting_offsets
from eddy.streaming import archive
from eddy.streaming.batches import last_batch_id, run_available
from eddy.streaming.delivered import SUMMARY_EVERY, first_deliveries


def record(offset, partition=0, topic="t", value=b"v"):
    return topic, partition, offset, b"k", value, dt.datetime(2026, 3, 2)


def deliver(spark, folder, rows):
    spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_a_record_is_passed_on_by_its_first_batch_alone(spark, tmp_path):
    folder, seen = str(tmp_path / "seen"), set()
    for batch_id in range(SUMMARY_EVERY + 3):
        offsets = {0, 7, batch_id, batch_id + 1, 32_767 * batch_id, 32_768 * batch_id + 1}
        batch = spark.createDataFrame([record(o, p) for o in offsets for p in (0, 1)], RECORD_SCHEMA)
        for _ in range(2 if batch_id in (1, SUMMARY_EVERY - 1) else 1):  # a batch may run again
            got = sorted((r.partition, r.offset)
                         for r in first_deliveries(batch, folder, batch_id).collect())
            assert got == sorted((p, o) for p in (0, 1) for o in offsets - seen)
        seen |= offsets


def test_audit_has_one_line_for_a_record_delivered_twice(spark, tmp_path):
    source, output, checkpoint = (str(tmp_path / n) for n in ("in", "out", "checkpoint"))
    for rows in ([record(1), record(2)], [record(2), record(3), record(3)]):
        deliver(spark, source, rows)
        run_available(archive.start_audit(read_records_stream(spark, source), ["t"], output, checkpoint))
    assert sorted(r.offset for r in archive.read_audit(spark, output).collect()) == [1, 2, 3]


@pytest.mark.parametrize("lost", [["commit"], ["commit", "positions"]])
def test_archive_holds_each_record_once_after_a_failure(spark, tmp_path, lost):
    source, folder, checkpoint = (str(tmp_path / n) for n in ("in", "archive", "checkpoint"))

    def run():
        run_available(archive.start_archive_exactly_once(
            read_records_stream(spark, source), folder, checkpoint))

    for rows in ([record(5), record(6), record(1, 1)], [record(6), record(9), record(9)]):
        deliver(spark, source, rows)
        run()
    # The last batch was written, but its end (and perhaps its positions) never recorded.
    for path in (tmp_path / "checkpoint/commits").glob("*1*"):
        path.unlink()
    if "positions" in lost:
        for path in (tmp_path / "archive/positions/batch_id=1").iterdir():
            path.unlink()
        before = archive.read_exactly_once_archive(spark, folder)
        assert sorted(r.offset for r in before.collect()) == [1, 5, 6]
    deliver(spark, source, [record(9), record(12)])
    run()
    records = archive.read_exactly_once_archive(spark, folder)
    assert sorted((r.partition, r.offset) for r in records.collect()) == [(0, 5), (0, 6), (0, 9), (0, 12), (1, 1)]
    assert sorted(archive.stored_positions(spark, folder).collect()) == \
        sorted(next_offsets(records).drop("metadata").collect())


def test_an_archive_goes_on_from_its_own_positions_without_a_checkpoint(spark, tmp_path):
    source, folder = str(tmp_path / "in"), str(tmp_path / "archive")
    for attempt, rows in enumerate(([record(5), record(6)], [record(6), record(9)], [record(10)])):
        deliver(spark, source, rows)
        run_available(archive.start_archive_exactly_once(
            read_records_stream(spark, source), folder, str(tmp_path / f"checkpoint-{attempt}")))
    found = archive.read_exactly_once_archive(spark, folder)
    assert sorted(r.offset for r in found.collect()) == [5, 6, 9, 10]
    assert starting_offsets(archive.stored_positions(spark, folder)) == {"t": {0: 11}}


def test_only_a_missing_folder_means_that_no_batch_was_written(spark, tmp_path):
    assert last_batch_id(spark, str(tmp_path / "none")) is None
    (tmp_path / "broken" / "batch_id=3").mkdir(parents=True)
    (tmp_path / "broken" / "batch_id=3" / "part-0.parquet").write_bytes(b"not a parquet file")
    with pytest.raises(Exception):
        last_batch_id(spark, str(tmp_path / "broken"))


def test_a_restarted_consumer_goes_on_after_the_stored_intervals(spark, tmp_path):
    job = tmp_path / "job"
    spark.range(0, 95).selectExpr("'t' topic", "cast(id % 2 as int) partition", "id offset", "cast(null as binary) key",
                                  "cast(null as binary) value", "timestamp_seconds(0) ts") \
        .write.parquet(str(tmp_path / "in"))

    def consume():
        run_available(archive.start_bounded_consumer(
            read_records_stream(spark, str(tmp_path / "in"), files_per_batch=100), str(job), interval=10))
        return {f.name: f.stat().st_mtime_ns for f in (job / "consumed" / "batch_id=0").glob("part-*.parquet")}

    before = consume()
    assert len(before) >= 10 and len(list((job / "checkpoint" / "commits").glob("[0-9]*"))) == 1
    # As if the consumer had failed with two of its intervals not stored.
    lost = sorted(before)[3:5]
    for file in [*((job / "consumed" / "batch_id=0") / name for name in lost),
                 *(job / "checkpoint" / "commits").glob("*0*")]:
        file.unlink()
    after = consume()
    assert {name: at for name, at in after.items() if name in before} == {
        name: at for name, at in before.items() if name not in lost}
    rows = archive.read_consumed(spark, str(job)).collect()
    assert sorted(r["offset"] for r in rows) == list(range(95))
    sizes = Counter(r["batch_id"] for r in rows)
    assert sorted(sizes) == list(range(10)) and max(sizes.values()) == 10
