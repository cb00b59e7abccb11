"""Streaming pricing and running sums with per-name state across micro-batches.

Requests and price factors are connected into one event stream (a tagged
union, ``operators.offers.connect``), keyed by item name and ordered by
(ts, factors before requests, id). Each micro-batch (``foreachBatch``):

1. runs the distributed ordered scan over its own events, so a name holding a
   large share of the batch is still spread over many tasks;
2. joins every row to the state its name reached after the earlier batches
   (one row per name, broadcast when its measured size allows) and combines
   the two running values;
3. writes the output rows and the new per-name state (previous state folded
   with this batch's totals) under its batch id.

The aggregates are:

* ``product``: each request is priced with the product of every earlier factor
  of its name;
* ``last``: each request takes the latest earlier factor, default 1.0;
* ``sum``: each request carries the running sum of quantities.

State is a table written per batch id, and every write replaces an earlier
attempt of the same batch, so a stopped or failed query resumes exactly where
its checkpoint says. Events must arrive in stream order, as the connected log
delivers them. The snapshot pricing reads the factor table again for every
micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eddy.operators.joins import lookup_join
from eddy.operators.offers import FACTOR_SIDE, REGULAR, factor_snapshot, offers_from_snapshot
from eddy.operators.scan import combine, group_totals, ordered_scan
from eddy.streaming.batches import batch_path, read_batches, write_batch

EVENT_ORDER = ["ts", "side", "seq"]
CONNECTED_SCHEMA = ("name string, ts timestamp, side int, seq bigint, factor double, "
                    "request_id bigint, price double")
REQUEST_SCHEMA = "request_id bigint, name string, quantity int, price double, ts timestamp"
FACTOR_SCHEMA = "factor_id bigint, name string, factor double, ts timestamp"
KEY = ["name"]


def read_stream(spark: SparkSession, folder: str, schema: str, files_per_batch: int = 1) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream with a declared schema."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def _state_schema(kind: str) -> str:
    return f"name string, state {'bigint' if kind == 'sum' else 'double'}"


def keyed_running(batch: DataFrame, kind: str, value: str, order: list[str],
                  previous: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """(rows with ``state`` = running value of their name, new per-name state).

    ``previous`` is the per-name state after the earlier batches (name, state).
    """
    aggs = {"state": (kind, value)}
    scanned = ordered_scan(batch, KEY, order, aggs)
    totals = group_totals(batch, KEY, order, aggs)
    if previous is None:
        return scanned, totals
    carried = previous.withColumnRenamed("state", "_carried")
    rows = lookup_join(scanned, carried, KEY, "left", null_safe=True)
    rows = rows.withColumn("state", combine(kind, F.col("_carried"), F.col("state"))).drop("_carried")
    both = (previous.withColumn("_o", F.lit(0))
            .unionByName(totals.withColumn("_o", F.lit(1))))
    fold = {"sum": F.sum("state"), "product": F.product("state"),
            "last": F.max_by("state", F.when(F.col("state").isNotNull(), F.col("_o")))}[kind]
    return rows, both.groupBy(*KEY).agg(fold.alias("state"))


def start_keyed(events: DataFrame, kind: str, value: str, order: list[str],
                keep: Callable[[DataFrame], DataFrame], folder: str,
                available_now: bool = True) -> StreamingQuery:
    """Run a keyed running aggregate over an event stream; ``keep`` turns the
    scanned rows into output rows. ``folder`` holds output, state and checkpoint."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            previous = None
            if batch_id > 0:
                previous = spark.read.schema(_state_schema(kind)).parquet(
                    batch_path(f"{folder}/state", batch_id - 1))
            rows, state = keyed_running(batch, kind, value, order, previous)
            write_batch(keep(rows), f"{folder}/output", batch_id)
            write_batch(state, f"{folder}/state", batch_id)
        finally:
            batch.unpersist()

    writer = events.writeStream.foreachBatch(handle).option("checkpointLocation",
                                                            f"{folder}/checkpoint")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _offers(kind: str, default: float = 1.0) -> Callable[[DataFrame], DataFrame]:
    def keep(rows: DataFrame) -> DataFrame:
        factor = F.coalesce(F.col("state"), F.lit(default))
        cols = ["request_id", "name", F.lit(REGULAR).alias("offer_type"),
                (F.col("price") * factor).alias("price")]
        if kind == "last":
            cols.append(factor.alias("factor"))
        return rows.where(F.col("side") != F.lit(FACTOR_SIDE)).select(*cols)
    return keep


def start_pricing(events: DataFrame, kind: str, folder: str,
                  available_now: bool = True) -> StreamingQuery:
    """Price the requests of a connected event stream (``kind``: product or last).

    Requests without a name match no factor: their factor column is cleared, so
    the null name's state never holds a factor.
    """
    if kind not in ("product", "last"):
        raise ValueError("kind must be 'product' or 'last'")
    priced = events.withColumn("factor", F.when(F.col("name").isNotNull(), F.col("factor")))
    return start_keyed(priced, kind, "factor", EVENT_ORDER, _offers(kind), folder, available_now)


def start_running_sum(requests: DataFrame, folder: str,
                      available_now: bool = True) -> StreamingQuery:
    """Running quantity per name (null names form one key), in (ts, request_id) order."""
    values = requests.withColumn("quantity_64", F.col("quantity").cast("bigint"))

    def keep(rows: DataFrame) -> DataFrame:
        return rows.select("request_id", "name", "quantity", F.col("state").alias("running_sum"))

    return start_keyed(values, "sum", "quantity_64", ["ts", "request_id"], keep, folder,
                       available_now)


def read_output(spark: SparkSession, folder: str) -> DataFrame:
    return read_batches(spark, f"{folder}/output").drop("batch_id")


def start_snapshot_pricing(requests: DataFrame, factors_folder: str, output: str,
                           checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Price a request stream against the current factor snapshot.

    The factor table is read again for every micro-batch, so a changed table is
    picked up by the next batch; its snapshot (one row per name) is broadcast
    after a size check, so the requests are never shuffled.
    """
    def price(batch: DataFrame, batch_id: int) -> None:
        factors = batch.sparkSession.read.schema(FACTOR_SCHEMA).parquet(factors_folder)
        write_batch(offers_from_snapshot(batch, factor_snapshot(factors)), output, batch_id)

    writer = requests.writeStream.foreachBatch(price).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
