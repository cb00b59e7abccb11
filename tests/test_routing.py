"""Partition routing and publishing checked against a plain-Python MurmurHash2."""

import collections

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eddy.functions.routing import murmur2
from eddy.plans import records as plans
from tests.frames import spark_rows


def py_murmur2(data: bytes) -> int:
    """Plain-Python 32-bit MurmurHash2 (seed 0x9747b28c), signed result."""
    m, length = 0x5BD1E995, len(data)
    h = (0x9747B28C ^ length) & 0xFFFFFFFF
    for i in range(length // 4):
        k = int.from_bytes(data[4 * i:4 * i + 4], "little")
        k = (k * m) & 0xFFFFFFFF
        k ^= k >> 24
        k = (k * m) & 0xFFFFFFFF
        h = ((h * m) & 0xFFFFFFFF) ^ k
    tail, rest = length & ~3, length % 4
    if rest == 3:
        h ^= data[tail + 2] << 16
    if rest >= 2:
        h ^= data[tail + 1] << 8
    if rest >= 1:
        h ^= data[tail]
        h = (h * m) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * m) & 0xFFFFFFFF
    h ^= h >> 15
    return h - (1 << 32) if h >= (1 << 31) else h


# Published test vectors of the producer's hash.
KNOWN = {b"21": -973932308, b"foobar": -790332482, b"a-little-bit-long-string": -985981536,
         b"a-little-bit-longer-string": -1486304829, b"abc": 479470107}


def test_plain_python_hash_matches_known_vectors():
    assert {k: py_murmur2(k) for k in KNOWN} == KNOWN


def test_column_hash_matches_plain_python(spark):
    # Made-up keys for the test: empty, every tail length, non-ASCII, high bytes.
    keys = [b"", b"a", b"ab", b"abc", b"abcd", b"abcde", "Zoë Ångström".encode(),
            bytes(range(256)), b"\xff\xfe\xfd", *KNOWN]
    df = spark.createDataFrame([(k,) for k in keys], "k binary")
    got = [r[0] for r in df.select(murmur2(F.col("k"))).collect()]
    assert got == [py_murmur2(k) for k in keys]
    assert df.select(murmur2(F.lit(None).cast("binary"))).first()[0] is None


def _distinct_records(folder, topic=None):
    out = {}
    for r in pq.read_table(f"{folder}/topic_records.parquet").to_pylist():
        if topic is None or r["topic"] == topic:
            out[(r["topic"], r["partition"], r["offset"])] = r
    return out


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_route_default_partition(spark, folder):
    recs = _distinct_records(folder)
    got = {(r[0], r[1], r[2]): r[3] for r in spark_rows(plans.route_default_partition(spark, folder))}
    assert set(got) == set(recs)
    null_counts = collections.Counter()
    for rid, r in recs.items():
        if r["key"] is None:
            null_counts[got[rid]] += 1
        else:
            assert got[rid] == (py_murmur2(r["key"]) & 0x7FFFFFFF) % 6
    counts = [null_counts.get(p, 0) for p in range(6)]
    assert max(counts) - min(counts) <= 1


def test_data_sits_where_the_default_hash_puts_it(spark, folder):
    recs = _distinct_records(folder, "customerCountries")
    keyed = [r for r in recs.values() if r["key"] is not None]
    same = sum((py_murmur2(r["key"]) & 0x7FFFFFFF) % 6 == r["partition"] for r in keyed)
    assert same >= 0.95 * len(keyed)


def _hot_key_partition(key, hot="Velmora Supply", n=6):
    if key.decode("utf-8", errors="replace") == hot:
        return n - 1
    return abs(py_murmur2(key)) % (n - 1)


def test_route_hot_key_partition(spark, folder):
    recs = _distinct_records(folder, "customerCountries")
    expected = sorted((p, o, _hot_key_partition(r["key"]))
                      for (_, p, o), r in recs.items() if r["key"] is not None)
    assert sorted(spark_rows(plans.route_hot_key_partition(spark, folder))) == expected


def test_hot_key_partition_load(spark, folder):
    recs = [r for r in _distinct_records(folder, "customerCountries").values()
            if r["key"] is not None]
    default = collections.Counter((py_murmur2(r["key"]) & 0x7FFFFFFF) % 6 for r in recs)
    hot = collections.Counter(_hot_key_partition(r["key"]) for r in recs)
    expected = sorted([("default", p, default.get(p, 0)) for p in range(6)]
                      + [("hot_key", p, hot.get(p, 0)) for p in range(6)])
    assert sorted(spark_rows(plans.hot_key_partition_load(spark, folder))) == expected


def _null_first(v):
    return (0, "") if v is None else (1, v)


def test_publish_receipts_continue_each_partition(spark, folder):
    contacts = [r for r in pq.read_table(f"{folder}/customer_contacts.parquet").to_pylist()
                if r["country"] is not None]
    ends = collections.defaultdict(lambda: -1)
    for (_, p, o) in _distinct_records(folder, "customerCountries"):
        ends[p] = max(ends[p], o)
    order = ["updated_at", "id", "name", "email", "fax_number", "country"]
    contacts.sort(key=lambda r: [_null_first(r[c]) for c in order])
    expected, next_offset = [], {}
    for r in contacts:
        p = (py_murmur2(r["name"].encode()) & 0x7FFFFFFF) % 6
        off = next_offset.get(p, ends[p] + 1)
        next_offset[p] = off + 1
        expected.append((p, off, r))
    got = spark_rows(plans.publish_customer_countries(spark, folder))
    assert sorted((g[2], g[3]) for g in got) == sorted((p, o) for p, o, _ in expected)
    # Rows that tie on the whole order are interchangeable; compare ids per position.
    by_pos = {(p, o): r["id"] for p, o, r in expected}
    assert all(by_pos[(g[2], g[3])] == g[0] and g[1] == "customerCountries" for g in got)
