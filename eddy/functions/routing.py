"""Record-to-partition routing expressions.

``murmur2`` is the public 32-bit MurmurHash2 variant that the default producer
partitioner applies to serialized key bytes. Spark's built-in ``hash`` is a
different function (Murmur3), and murmur2's block loop is sequential, so it is
computed in an Arrow-batched pandas UDF: every key of one length in a batch is
one row of a numpy matrix, and each 4-byte block is mixed for all those keys in
one vectorized step (numpy 32-bit arithmetic wraps exactly as the hash requires).
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# MurmurHash2 parameters used by the default producer partitioner.
MURMUR2_SEED = 0x9747B28C
MURMUR2_MULTIPLIER = 0x5BD1E995
MURMUR2_SHIFT = 24


def murmur2_values(keys: pd.Series) -> pd.Series:
    """Signed 32-bit murmur2 of each byte string (null stays null)."""
    values = keys.tolist()
    n = len(values)
    out = np.zeros(n, dtype=np.uint32)
    lengths = np.fromiter((-1 if v is None else len(v) for v in values), dtype=np.int64, count=n)
    m = np.uint32(MURMUR2_MULTIPLIER)
    for length in np.unique(lengths[lengths >= 0]).tolist():
        rows = np.nonzero(lengths == length)[0]
        data = np.frombuffer(b"".join(bytes(values[i]) for i in rows), dtype=np.uint8)
        data = data.reshape(len(rows), length)
        h = np.full(len(rows), (MURMUR2_SEED ^ length) & 0xFFFFFFFF, dtype=np.uint32)
        blocks, rest = divmod(length, 4)
        if blocks:
            words = np.ascontiguousarray(data[:, :blocks * 4]).view("<u4")
            for j in range(blocks):
                k = words[:, j] * m
                k ^= k >> np.uint32(MURMUR2_SHIFT)
                k *= m
                h = (h * m) ^ k
        tail = blocks * 4
        if rest >= 3:
            h ^= data[:, tail + 2].astype(np.uint32) << np.uint32(16)
        if rest >= 2:
            h ^= data[:, tail + 1].astype(np.uint32) << np.uint32(8)
        if rest >= 1:
            h ^= data[:, tail].astype(np.uint32)
            h *= m
        h ^= h >> np.uint32(13)
        h *= m
        h ^= h >> np.uint32(15)
        out[rows] = h
    result = pd.Series(out.view(np.int32), dtype="Int32")
    result[lengths < 0] = pd.NA
    return result


@functools.cache
def _murmur2_udf():
    return pandas_udf(murmur2_values, "int")


def murmur2(key: Column) -> Column:
    """Signed 32-bit murmur2 of binary ``key`` as an int; null for a null key."""
    return _murmur2_udf()(key)


def default_partition_of_hash(hashed: Column, partitions: int) -> Column:
    """(murmur2 & 0x7fffffff) mod n, from a computed murmur2 value."""
    return F.pmod(hashed.bitwiseAND(F.lit(0x7FFFFFFF)), F.lit(partitions))


def hot_key_partition_of_hash(key_text: Column, hashed: Column, hot_key: str,
                              partitions: int) -> Column:
    """The hot key gets the last partition; other keys |murmur2| mod (n - 1), the
    absolute value taken in 64 bits. Null keys give null (they are rejected)."""
    if partitions < 2:
        raise ValueError("hot-key routing needs at least two partitions")
    spread = F.pmod(F.abs(hashed.cast("long")), F.lit(partitions - 1)).cast("int")
    return (F.when(key_text.isNull(), F.lit(None).cast("int"))
            .when(key_text == F.lit(hot_key), F.lit(partitions - 1))
            .otherwise(spread))


def default_partition(key: Column, partitions: int) -> Column:
    """Keyed records: (murmur2 & 0x7fffffff) mod n."""
    return default_partition_of_hash(murmur2(key), partitions)


def hot_key_partition(key_text: Column, key_bytes: Column, hot_key: str, partitions: int) -> Column:
    """Hot-key routing computed from the key bytes."""
    return hot_key_partition_of_hash(key_text, murmur2(key_bytes), hot_key, partitions)
