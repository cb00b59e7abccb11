"""Mix sources to target weights by repeating documents a random number of times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.llm.splits import uniform
from eddy.session import stored


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None,
                 temperature: float = 0.5) -> DataFrame:
    """The mean number of times a document of each source is to be repeated.

    A source's share is its part of all characters. Its target share is its entry in
    ``weights`` (sources without an entry, and documents without a source, get none) or,
    without weights, its share to the power ``temperature``, which lifts small sources.
    Targets are scaled to sum to one, so the mix is about as long as the input.
    """
    sizes = docs.groupBy("source").agg(
        F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).cast("double").alias("size"))
    if weights is None:
        target: Column = F.pow("size", F.lit(float(temperature)))
    else:
        known = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) \
            if weights else F.create_map().cast("map<string,double>")
        target = F.coalesce(known[F.col("source")].cast("double"), F.lit(0.0))
    sizes = stored(sizes.withColumn("target", target), "source-sizes")
    size, targets = sizes.agg(F.sum("size"), F.sum("target")).first()
    scale = size / targets if targets else 0.0
    return sizes.select("source", (F.col("target") / F.col("size") * scale).alias("rate"))


def poisson_table(rate: Column) -> Column:
    """Cumulative probabilities of 0, 1, 2, ... repetitions at a mean ``rate``.

    Terms are computed in logarithms, so large rates do not underflow, up to where the
    rest is below the resolution of a double.
    """
    top = (rate + 12 * F.sqrt(rate) + 30).cast("int")
    start = F.struct((-rate).alias("log"), F.array(F.exp(-rate)).alias("sums"))

    def add(state: Column, k: Column) -> Column:
        log = state["log"] + F.log(rate) - F.log(k.cast("double"))
        return F.struct(log.alias("log"), F.concat(
            state["sums"], F.array(F.element_at(state["sums"], -1) + F.exp(log))).alias("sums"))

    table = F.aggregate(F.sequence(F.lit(1), top), start, add, lambda state: state["sums"])
    return F.when(rate > 0, table).otherwise(F.array(F.lit(1.0)))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None,
                temperature: float = 0.5, seed: int = 1) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target shares.

    A document's count is the inverse Poisson distribution at its source's rate, taken
    at a number hashed from its id and text, so a rerun gives the same mix. The result
    has the columns of ``docs``, in an order shuffled over the whole corpus. Null texts
    count as empty, a null source is a source of its own, and repeated rows get equal
    counts. An empty table stays empty.
    """
    rates = stored(source_rates(docs, weights, temperature).withColumn(
        "table", poisson_table(F.col("rate"))), "source-rates")
    wide = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
    joined = wide.join(rates, F.col("doc.source").eqNullSafe(rates["source"]))
    drawn = uniform(seed, "doc.doc_id", "doc.text")
    counted = joined.select("doc", F.size(F.filter(
        "table", lambda p: p <= drawn)).alias("count")).where("count > 0")
    copies = counted.select("doc", F.explode(F.sequence(F.lit(1), "count")).alias("copy"))
    place = uniform(seed + 1, "doc.doc_id", "doc.text", "copy")
    shuffled = copies.withColumn("place", place).repartition("place").sortWithinPartitions("place")
    return shuffled.select("doc.*")
