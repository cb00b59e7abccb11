"""Temporal joins that price item requests against a stream of price factors.

Both inputs are merged into one order per item name: by ts, factors before
requests at equal ts, then by id. Names are compared exactly. Requests with a
null name match no factor. The running state per name is computed with the
distributed ordered scan, so a name holding a large share of the traffic is
still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.operators.joins import lookup_join
from eddy.operators.scan import ordered_scan

REGULAR = "regular"
FACTOR_SIDE, REQUEST_SIDE = 0, 1


def connect(requests: DataFrame, factors: DataFrame) -> DataFrame:
    """Tagged union of both sides: (name, ts, side, seq, factor, request_id, price)."""
    f = factors.select("name", "ts", F.lit(FACTOR_SIDE).alias("side"),
                       F.col("factor_id").alias("seq"), "factor")
    r = requests.select("name", "ts", F.lit(REQUEST_SIDE).alias("side"),
                        F.col("request_id").alias("seq"), "request_id", "price")
    return f.unionByName(r, allowMissingColumns=True)


def _priced(requests: DataFrame, factors: DataFrame, kind: str) -> DataFrame:
    merged = connect(requests.where(F.col("name").isNotNull()), factors)
    scanned = ordered_scan(merged, ["name"], ["ts", "side", "seq"], {"state": (kind, "factor")})
    named = scanned.where(F.col("side") == F.lit(REQUEST_SIDE)).select(
        "request_id", "name", "price", "state")
    unnamed = requests.where(F.col("name").isNull()).select(
        "request_id", "name", "price", F.lit(None).cast("double").alias("state"))
    return named.unionByName(unnamed)


def offers_cumulative(requests: DataFrame, factors: DataFrame) -> DataFrame:
    """Each request's price times every earlier factor of its name (none: unchanged)."""
    return _priced(requests, factors, "product").select(
        "request_id", "name", F.lit(REGULAR).alias("offer_type"),
        (F.col("price") * F.coalesce(F.col("state"), F.lit(1.0))).alias("price"))


def offers_latest(requests: DataFrame, factors: DataFrame, default: float = 1.0) -> DataFrame:
    """As-of join: the latest non-null factor of the name before the request."""
    factor = F.coalesce(F.col("state"), F.lit(default))
    return _priced(requests, factors, "last").select(
        "request_id", "name", F.lit(REGULAR).alias("offer_type"),
        (F.col("price") * factor).alias("price"), factor.alias("factor"))


def factor_snapshot(factors: DataFrame) -> DataFrame:
    """Current factor per name: greatest ts, ties to the greatest factor_id (non-null only)."""
    return (factors.where(F.col("factor").isNotNull()).groupBy("name")
            .agg(F.max_by("factor", F.struct("ts", "factor_id")).alias("snapshot_factor")))


def offers_from_snapshot(requests: DataFrame, snapshot: DataFrame, default: float = 1.0) -> DataFrame:
    """Price every request with its name's snapshot factor; the snapshot (one row per
    name, size-checked) is broadcast so the requests are never shuffled."""
    joined = lookup_join(requests, snapshot, "name", "left")
    factor = F.coalesce(F.col("snapshot_factor"), F.lit(default))
    return joined.select("request_id", "name", F.lit(REGULAR).alias("offer_type"),
                         (F.col("price") * factor).alias("price"), factor.alias("factor"))
