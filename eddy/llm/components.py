"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.session import stored


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], count: int) -> DataFrame:
    """Inner join of ``rows``, at most ``count``, with ``groups``: one row per key and its ``size``.

    Groups of more than a thousandth of ``count``, fewer than a thousand, are broadcast, so
    their rows stay where they are; the shuffle meets only small groups.
    """
    large = F.col("size") * 1000 > count
    hot = F.broadcast(groups.where(large))
    rest = rows.join(hot.select(*keys), keys, "left_anti").join(groups.where(~large), keys)
    return rows.join(hot, keys).unionByName(rest)


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node that has a link with the smallest node of its component.

    ``links`` has the columns a and b; null ends, loops and repeats are ignored. Nodes
    are hung under ever smaller neighbours, in turn under those of all their neighbours
    and those of their smaller ones, until every component is a star around its smallest
    node. The steps needed grow with the logarithm of the longest chain. Returns node
    and component.
    """
    stars = stored(links.where("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("under")).distinct(), "links")
    state, count = None, stars.count()
    while True:
        both = stars.union(stars.select("under", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("under")).alias("least"),
                                         F.count("*").alias("size"))
        large = stored(join_groups(both, least, ["node"], 2 * count).where("under > node").select(
            F.col("under").alias("node"), F.col("least").alias("under")).distinct(), "links")
        least = large.groupBy("node").agg(F.min("under").alias("least"), F.count("*").alias("size"))
        small = join_groups(large, least, ["node"], 2 * count).select(F.explode(F.array(
            F.struct("node", F.col("least").alias("under")),
            F.struct(F.col("under").alias("node"), F.col("least").alias("under")))).alias("link"))
        stars = stored(small.select("link.*").where("node != under").distinct(), "links")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "under").cast("decimal(38,0)"))).first()
        if now == state:
            return stars.select("node", F.col("under").alias("component"))
        state, count = now, now[0]
