"""Partitioning operators: equal keys share a partition, and range partitions
are ordered (made-up rows with one heavy key for the test)."""

from pyspark.sql import functions as F

from eddy.operators.routing import partition_by_key, partition_by_range


def _rows(spark):
    rows = [(i, "heavy" if i % 3 == 0 else f"k{i % 17}", (i * 7919) % 1000) for i in range(3000)]
    return spark.createDataFrame(rows, "id long, k string, v long")


def test_equal_keys_share_one_partition(spark):
    parted = partition_by_key(_rows(spark), 8, "k").withColumn("p", F.spark_partition_id())
    per_key = parted.groupBy("k").agg(F.countDistinct("p").alias("n")).collect()
    assert all(r["n"] == 1 for r in per_key)
    assert parted.count() == 3000


def test_range_partitions_are_ordered(spark):
    parted = partition_by_range(_rows(spark), 8, "v").withColumn("p", F.spark_partition_id())
    bounds = sorted((r["p"], r["lo"], r["hi"]) for r in parted.groupBy("p").agg(
        F.min("v").alias("lo"), F.max("v").alias("hi")).collect())
    assert len(bounds) > 1
    assert all(a[2] <= b[1] for a, b in zip(bounds, bounds[1:]))


def test_long_assignment_lists_read_the_same_records(spark, small_tables):
    from eddy.sources import records as rec
    from eddy.sources.tables import read_table
    records = read_table(spark, small_tables, "topic_records")
    # Made-up assignment: real pairs plus many that hold no records.
    pairs = [("customerCountries", p) for p in (0, 3)] + [("nowhere", p) for p in range(100)]
    few = rec.assign(records, pairs[:2])
    many = rec.assign(records, pairs)
    assert sorted(few.collect()) == sorted(many.collect())
    assert few.count() > 0
