"""Row-set comparison between Spark results and DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EPOCH = dt.datetime(1970, 1, 1)
_EPOCH_UTC = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _micros(value):
    if value.tzinfo is None:
        return (value - _EPOCH) // dt.timedelta(microseconds=1)
    return (value - _EPOCH_UTC) // dt.timedelta(microseconds=1)


def _canon(value):
    if value is None:
        return None
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else value
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dt.datetime):
        return _micros(value)
    return value


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(field.name).cast("timestamp")).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return [tuple(_canon(v) for v in row) for row in df.select(*cols).collect()]


def duckdb_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duckdb_rows(con, sql: str) -> list[tuple]:
    return [tuple(_canon(v) for v in row) for row in con.execute(sql).fetchall()]


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, round(v, 6)))
        elif isinstance(v, (int, bool)):
            key.append((2, v))
        else:
            key.append((3, str(v)))
    return key


def _same(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or a == "NaN" or b == "NaN":
            return a == b
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], tol: float = 1e-9):
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a_sorted = sorted(actual, key=_sort_key)
    e_sorted = sorted(expected, key=_sort_key)
    for ra, re_ in zip(a_sorted, e_sorted):
        assert len(ra) == len(re_), f"width {ra} vs {re_}"
        assert all(_same(x, y, tol) for x, y in zip(ra, re_)), f"{ra} != {re_}"
