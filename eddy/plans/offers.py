"""Pricing jobs: item requests joined to the price-factor stream per name,
and the keyed running quantity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eddy.operators import offers, running
from eddy.sources.tables import read_table


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "price_requests")


def _factors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "price_factors")


def offers_cumulative(spark: SparkSession, folder: str) -> DataFrame:
    """Each request priced with every earlier factor of its name, over whole tables with the
    distributed ordered scan."""
    return offers.offers_cumulative(_requests(spark, folder), _factors(spark, folder))


def offers_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Each request priced with the latest earlier factor of its name (default 1.0), over whole
    tables."""
    return offers.offers_latest(_requests(spark, folder), _factors(spark, folder))


def offers_broadcast_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    snapshot = offers.factor_snapshot(_factors(spark, folder))
    return offers.offers_from_snapshot(_requests(spark, folder), snapshot)


def keyed_running_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Each request with the running sum of quantities of its name, over whole tables."""
    return running.keyed_running_sum(_requests(spark, folder), "name", ["ts", "request_id"],
                                     "quantity").select("request_id", "name", "quantity",
                                                        "running_sum")


_CONNECTED = """
  u AS (SELECT name, ts, 0 AS side, factor_id AS seq, factor, NULL::BIGINT AS request_id,
               NULL::DOUBLE AS price FROM price_factors
        UNION ALL
        SELECT name, ts, 1, request_id, NULL, request_id, price FROM price_requests)
"""

# The product is folded left to right in stream order (list + list_reduce).
CUMULATIVE_OFFERS_SQL = f"""
WITH {_CONNECTED},
  w AS (SELECT *, list(factor) OVER (PARTITION BY name ORDER BY ts, side, seq
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fs
        FROM u)
SELECT request_id, name, 'regular' AS offer_type,
       price * list_reduce(list_prepend(1.0::DOUBLE, list_filter(fs, lambda x: x IS NOT NULL)),
                           lambda a, b: a * b) AS price
FROM w WHERE side = 1
"""

LATEST_OFFERS_SQL = f"""
WITH {_CONNECTED},
  w AS (SELECT *, last_value(factor IGNORE NULLS) OVER (
                    PARTITION BY name ORDER BY ts, side, seq
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS lf
        FROM u)
SELECT request_id, name, 'regular' AS offer_type, price * coalesce(lf, 1.0) AS price,
       coalesce(lf, 1.0) AS factor
FROM w WHERE side = 1
"""

SNAPSHOT_OFFERS_SQL = """
WITH s AS (SELECT name, factor FROM (
             SELECT *, row_number() OVER (PARTITION BY name ORDER BY ts DESC, factor_id DESC) AS rn
             FROM price_factors WHERE factor IS NOT NULL) WHERE rn = 1)
SELECT r.request_id, r.name, 'regular' AS offer_type, r.price * coalesce(s.factor, 1.0) AS price,
       coalesce(s.factor, 1.0) AS factor
FROM price_requests r LEFT JOIN s ON r.name = s.name
"""

RUNNING_QUANTITY_SQL = """
SELECT request_id, name, quantity,
       sum(quantity::BIGINT) OVER (PARTITION BY name ORDER BY ts, request_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_sum
FROM price_requests
"""
