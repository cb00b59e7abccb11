"""Ordered running aggregates within groups, safe for very large groups.

A plain ``Window.partitionBy(group).orderBy(...)`` sends a whole group to one
task, so one hot key (a third of all rows) would sit on a single executor.
``ordered_scan`` instead range-partitions rows by (group, order), computes each
running aggregate locally inside every (range partition, group) chunk, then
adds the totals of the earlier chunks of the same group -- a two-level
distributed prefix scan. Chunks are bounded by the range partition size and
the chunk-summary table has about (#groups + #partitions) rows.

Plan: the full input is shuffled by range, then by (chunk, group) for the
local window; the windowed rows are stored once in the shared folder and feed
both the chunk totals (partly aggregated before they move) and the final join
with the chunk prefixes, which are small and broadcast when they fit.

Supported kinds (inclusive of the current row, in order):
    "count"   -- number of rows so far
    "sum"     -- running sum of non-null values (null until the first value)
    "product" -- running product of non-null values (null until the first value)
    "last"    -- latest non-null value so far
Rows that tie on every order column may be scanned in either order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddy.session import stored

_LOCAL_AGG = {
    "count": lambda c: F.count(F.lit(1)),
    "sum": lambda c: F.sum(c),
    "product": lambda c: F.product(c),
    "last": lambda c: F.last(c, ignorenulls=True),
}


def combine(kind: str, before: Column, local: Column) -> Column:
    """Running value after ``before`` (earlier rows) followed by ``local``."""
    if kind in ("count", "sum"):
        return F.when(before.isNull(), local).when(local.isNull(), before).otherwise(before + local)
    if kind == "product":
        return F.when(before.isNull(), local).when(local.isNull(), before).otherwise(before * local)
    return F.coalesce(local, before)


def ordered_scan(df: DataFrame, group: Sequence[str], order: Sequence[Column | str],
                 aggs: Mapping[str, tuple[str, Column | str | None]],
                 partitions: int | None = None) -> DataFrame:
    """Add one column per entry of ``aggs`` ({name: (kind, value column)})."""
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = (df.repartitionByRange(partitions, *group, *order_cols) if partitions
              else df.repartitionByRange(*group, *order_cols))
    ranged = ranged.withColumn("_chunk", F.spark_partition_id())
    keys = ["_chunk", *group]
    w_local = (Window.partitionBy(*keys).orderBy(*order_cols)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local_cols = {}
    for name, (kind, value) in aggs.items():
        if value is None:
            value_col = F.lit(1)
        else:
            value_col = F.col(value) if isinstance(value, str) else value
        local_cols[f"_l_{name}"] = _LOCAL_AGG[kind](value_col).over(w_local)
    # Rows are numbered in window order to find each chunk's last row exactly, even
    # among rows that tie on every order column. Chunks and numbers depend on how the
    # rows were dealt out, so both uses must read the same copy.
    local = stored(ranged.withColumns(local_cols)
                   .withColumn("_pos", F.monotonically_increasing_id()), "ordered-scan")
    chunk_aggs = [F.max_by(F.col(f"_l_{name}"), F.col("_pos")).alias(f"_c_{name}")
                  for name in aggs]

    w_before = (Window.partitionBy(*group).orderBy("_chunk")
                .rowsBetween(Window.unboundedPreceding, -1))
    chunks = local.groupBy(*keys).agg(*chunk_aggs)
    before_cols = []
    for name, (kind, _) in aggs.items():
        prior = F.col(f"_c_{name}")
        if kind == "last":
            before_cols.append(F.last(prior, ignorenulls=True).over(w_before).alias(f"_b_{name}"))
        elif kind == "product":
            before_cols.append(F.product(prior).over(w_before).alias(f"_b_{name}"))
        else:
            before_cols.append(F.sum(prior).over(w_before).alias(f"_b_{name}"))
    befores = chunks.select(*[F.col(k).alias(f"_k_{i}") for i, k in enumerate(keys)], *before_cols)

    # Null-safe on the group columns: a null key is a group of its own.
    cond = [local[k].eqNullSafe(befores[f"_k_{i}"]) for i, k in enumerate(keys)]
    joined = local.join(befores, cond, "left").drop(*[f"_k_{i}" for i in range(len(keys))])
    out = {name: combine(kind, F.col(f"_b_{name}"), F.col(f"_l_{name}"))
           for name, (kind, _) in aggs.items()}
    drop = ["_chunk", "_pos"] + [f"_l_{n}" for n in aggs] + [f"_b_{n}" for n in aggs]
    return joined.withColumns(out).drop(*drop)


def group_totals(df: DataFrame, group: Sequence[str], order: Sequence[Column | str],
                 aggs: Mapping[str, tuple[str, Column | str | None]]) -> DataFrame:
    """One row per group with each aggregate over all its rows (the value a
    running aggregate reaches at the group's last row)."""
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    cols = []
    for name, (kind, value) in aggs.items():
        value_col = F.lit(1) if value is None else (F.col(value) if isinstance(value, str) else value)
        if kind == "last":
            cols.append(F.max_by(value_col, F.when(value_col.isNotNull(), F.struct(*order_cols)))
                        .alias(name))
        else:
            cols.append(_LOCAL_AGG[kind](value_col).alias(name))
    return df.groupBy(*group).agg(*cols)


def neighbour_value(df: DataFrame, group: Sequence[str], order: str, block: Column, value: Column,
                    following: bool = False) -> DataFrame:
    """Add ``neighbour``: ``value`` in the row before each row of its group (or after it, with
    ``following``), null where there is none.

    ``order`` must tell the rows of a group apart, and ``block`` must grow with it, such as
    the day of a time. Each block is looked at by itself and only its last value is handed
    on, so a group holding a third of all rows is spread over many tasks. ``df`` is read
    twice and should be stored.
    """
    keys, pick = [*group, "_block"], F.min_by if following else F.max_by

    def ordered(*by: str, then: str):
        return Window.partitionBy(*by).orderBy(F.col(then).desc() if following else F.col(then))

    rows = df.withColumns({"_block": block, "_value": F.struct(value.alias("v"))})
    ends = rows.groupBy(*keys).agg(pick("_value", order).alias("_end")).withColumn(
        "_handed", F.lag("_end").over(ordered(*group, then="_block"))).drop("_end")
    near = F.coalesce(F.lag("_value").over(ordered(*keys, then=order)), F.col("_handed"))
    return rows.join(ends, keys).withColumn("neighbour", near["v"]).drop("_block", "_value", "_handed")
