"""Session defaults and shared-folder helpers.

Jobs never invent machine-local scratch space: anything they persist between
steps (stream checkpoints, staged tables, saved models) goes below the shared
folder that the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Adaptive execution: coalesce small shuffle partitions, split skewed join keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (dedup keys, per-name running state) can outgrow executor
    # memory; RocksDB keeps it on local disk and commits changelogs per batch.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "eddy", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession with the defaults the jobs assume (UTC, AQE on)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session.

    On a cluster the setting is required. A single-machine session (``local``
    master) without it gets a fresh private folder, set on the session so every
    later step of the same session uses it too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="eddy-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-reused folder for one run of ``job`` below the shared root."""
    return f"{shared_root(spark)}/eddy-{job}-{uuid.uuid4().hex[:12]}"


def stored(frame: DataFrame, job: str) -> DataFrame:
    """Write ``frame`` to a fresh folder below the shared root and return the copy.

    The copy has no lineage behind it, survives lost executors, is never mistaken
    for a later run's result, and tells Spark its real size, so the next join is
    planned (and broadcast, if small enough) on measured bytes.
    """
    spark = frame.sparkSession
    path = new_run_dir(spark, job)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def shuffle_partitions(spark: SparkSession, number: int | None) -> Iterator[None]:
    """Shuffle into ``number`` partitions while the block runs; None changes nothing.

    A streaming query keeps the number that it was first started with, also for its state.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    if number is not None:
        spark.conf.set(name, number)
    try:
        yield
    finally:
        spark.conf.set(name, before)
