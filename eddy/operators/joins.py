"""Joins to small derived tables whose size Spark cannot know beforehand."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eddy.session import stored


def lookup_join(big: DataFrame, small: DataFrame, on, how: str = "left",
                null_safe: bool = False) -> DataFrame:
    """Join ``big`` to a derived lookup table ``small``.

    The lookup side, usually an aggregate, is stored once in the shared folder. Spark
    then plans the join on its real size: a small table is broadcast, a larger one
    shuffled, with adaptive execution splitting skewed keys. With ``null_safe`` the key
    columns (names in ``on``) also match when both are null, so a null key is a key of
    its own.
    """
    small = stored(small, "lookup")
    if not null_safe:
        return big.join(small, on, how)
    keys = [on] if isinstance(on, str) else list(on)
    renamed = small.withColumnsRenamed({k: f"_lookup_{k}" for k in keys})
    cond = [big[k].eqNullSafe(renamed[f"_lookup_{k}"]) for k in keys]
    return big.join(renamed, cond, how).drop(*[f"_lookup_{k}" for k in keys])
