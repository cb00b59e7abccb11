"""Approximate nearest neighbours by learned partitions.

A neighbour graph over a sample of the vectors is cut into balanced parts that separate
few neighbours. A small network learns to tell a vector's part; it then files every
vector under its likeliest part and sends a query to as many of its likeliest parts as
sampled vectors kept out of its training needed for the wanted recall. Within these parts the search is exact.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddy.llm.splits import bounded_sample
from eddy.session import stored

SAMPLE_ROWS = 16_000
PARTS = 32
GRAPH_NEIGHBOURS = 10
HIDDEN = 128
# Recall that the number of searched parts is chosen for, on vectors kept out of training:
# one for every so many that the parts are learnt from.
WANTED_RECALL = 0.98
TRAINED_PER_KEPT = 4
# Vectors and queries that one task compares.
BLOCK_VECTORS, BLOCK_QUERIES = 20_000, 4_000


class Router(NamedTuple):
    """A network with one hidden layer, and the number of parts a query visits."""

    size: int
    first: np.ndarray
    second: np.ndarray
    visits: int


def _directions(vectors: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.hstack([vectors / lengths, np.log(lengths), np.ones_like(lengths)])


def part_chances(router: Router, vectors: np.ndarray) -> np.ndarray:
    """Log probability of each part (up to a constant), one row per vector."""
    hidden = np.maximum(_directions(vectors) @ router.first, 0)
    return np.hstack([hidden, np.ones((len(vectors), 1))]) @ router.second


def neighbour_graph(vectors: np.ndarray, count: int) -> np.ndarray:
    """Each vector's ``count`` others with the largest inner product."""
    found = np.empty((len(vectors), count), np.int64)
    for at in range(0, len(vectors), 500):
        scores = vectors[at:at + 500] @ vectors.T
        scores[np.arange(len(scores)), np.arange(at, at + len(scores))] = -np.inf
        found[at:at + 500] = np.argpartition(-scores, count - 1, axis=1)[:, :count]
    return found


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int, sweeps: int = 8) -> np.ndarray:
    """Split the graph into ``parts`` of nearly equal size that cut few of its links.

    The start halves the vectors again and again along their main direction; sweeps then
    move vectors to the part that most of their neighbours are in, while it has room.
    """
    part = np.zeros(len(vectors), np.int64)
    made = 1
    while made < parts:
        for number in range(made):
            rows = np.flatnonzero(part == number)
            centred = vectors[rows] - vectors[rows].mean(axis=0) if len(rows) else vectors[rows]
            main = np.linalg.eigh(centred.T @ centred)[1][:, -1]
            part[rows[np.argsort(centred @ main)[len(rows) // 2:]]] += made
        made *= 2
    room = int(np.ceil(1.1 * len(vectors) / made))
    ends = np.concatenate([np.repeat(np.arange(len(graph)), graph.shape[1]), graph.ravel()])
    others = np.concatenate([graph.ravel(), np.repeat(np.arange(len(graph)), graph.shape[1])])
    for _ in range(sweeps):
        near = np.bincount(ends * made + part[others], minlength=len(graph) * made).reshape(-1, made)
        gain = near.max(axis=1) - near[np.arange(len(graph)), part]
        sizes = np.bincount(part, minlength=made)
        for i in np.argsort(-gain, kind="stable")[:np.count_nonzero(gain)]:
            to = near[i].argmax()
            if sizes[to] < room:
                sizes[part[i]] -= 1
                sizes[to] += 1
                part[i] = to
    return part


def _train_router(vectors: np.ndarray, targets: np.ndarray, epochs: int = 30) -> Router:
    """Fit the network to the spread of each vector's neighbours over the parts (Adam)."""
    random = np.random.default_rng(1)
    x = _directions(vectors)
    weights = [random.normal(0, np.sqrt(2 / x.shape[1]), (x.shape[1], HIDDEN)),
               random.normal(0, 0.1, (HIDDEN + 1, targets.shape[1]))]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    step = 0
    for epoch in range(epochs):
        for rows in np.array_split(random.permutation(len(x)), max(1, len(x) // 256)):
            hidden = np.hstack([np.maximum(x[rows] @ weights[0], 0), np.ones((len(rows), 1))])
            scores = hidden @ weights[1]
            chances = np.exp(scores - scores.max(axis=1, keepdims=True))
            slope = (chances / chances.sum(axis=1, keepdims=True) - targets[rows]) / len(rows)
            inner = (slope @ weights[1][:-1].T) * (hidden[:, :-1] > 0)
            step += 1
            for w, (m, v), g in zip(weights, moments, (x[rows].T @ inner, hidden.T @ slope), strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g**2 - v)
                w -= 0.003 * (1 - epoch / epochs) * (m / (1 - 0.9**step)) / (
                    np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return Router(vectors.shape[1], *weights, visits=targets.shape[1])


def fit_router(vectors: np.ndarray, parts: int = PARTS, recall: float = WANTED_RECALL) -> Router:
    """Learn the parts from a sample and how many of them a query has to visit."""
    kept = np.random.default_rng(2).permutation(len(vectors)) % (TRAINED_PER_KEPT + 1) == 0
    unseen, vectors = vectors[kept], vectors[~kept]
    if len(vectors) < 8 * parts:  # too few to divide: one part that every query visits
        return Router(vectors.shape[1], np.zeros((vectors.shape[1] + 2, 1)), np.zeros((2, 1)), 1)
    graph = neighbour_graph(vectors, GRAPH_NEIGHBOURS)
    part = balanced_parts(vectors, graph, parts)
    targets = np.zeros((len(vectors), part.max() + 1))
    np.add.at(targets, (np.arange(len(vectors)), part), 1)
    for column in graph.T:
        np.add.at(targets, (np.arange(len(vectors)), part[column]), 1)
    router = _train_router(vectors, targets / targets.sum(axis=1, keepdims=True))
    # Most vectors of a large table are new to the network, queries and neighbours alike.
    # There are fewer unseen vectors, so as near ones as in training are fewer too.
    graph = neighbour_graph(unseen, -(-GRAPH_NEIGHBOURS // TRAINED_PER_KEPT))
    chances = part_chances(router, unseen)
    filed = chances.argmax(axis=1)
    # Rank, for a vector as a query, of the part that each of its neighbours is filed under.
    rank = np.argsort(np.argsort(-chances, axis=1), axis=1)
    needed = np.sort(rank[np.arange(len(unseen))[:, None], filed[graph]].ravel())
    return router._replace(visits=int(needed[int(recall * (len(needed) - 1))]) + 1)


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding (doubles) without null, zero, non-finite or unnamed vectors."""
    number = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), number.alias("embedding")) \
        .where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False))
               & F.exists("embedding", lambda x: x != 0))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def best_of(ids: np.ndarray, vectors: np.ndarray, query_id: int, query: np.ndarray,
            scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest inner products but the query's own; ties to smaller ids."""
    scores = np.where(ids == query_id, -np.inf, scores)
    last = -np.partition(-scores, count - 1)[count - 1] if len(scores) > count else -np.inf
    near = np.flatnonzero((scores >= last - 1e-9 * max(1.0, abs(last)) if last > -np.inf else
                           ids != query_id) & (ids != query_id))
    exact = (vectors[near] * query).sum(axis=1)  # equal vectors get equal sums
    order = np.lexsort((ids[near], -exact))[:count]
    return ids[near][order], exact[order]


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 20,
            sample_rows: int = SAMPLE_ROWS, parts: int = PARTS) -> DataFrame:
    """The ``count`` nearest of ``vectors`` to each of ``queries`` by inner product.

    Both have vec_id and embedding; a vector is never its own neighbour. Returns
    query_id, rank (from 1), vec_id and score, in double precision, ties to the smaller
    vec_id. Null, zero and non-finite vectors take no part. Repeated ids count once. The
    parts are learnt from about ``sample_rows`` vectors of the commonest length; every
    vector is filed, and a query visits more parts where its own hold fewer than ``count``
    others. Vectors of every other length are a part by themselves, which only queries of
    that length visit, so these are searched exactly.
    """
    spark = vectors.sparkSession
    rows, asked = usable(vectors), usable(queries).dropDuplicates(["vec_id"])
    sampled = sample_rows + sample_rows // TRAINED_PER_KEPT
    length = F.size("embedding")
    lengths = [n for n, _ in sorted(rows.groupBy(length).count().collect(), key=lambda r: (-r[1], r[0]))]
    size, others = (lengths[0], lengths[1:]) if lengths else (1, [])
    fits = length == size
    sample = bounded_sample(rows.where(fits), sampled, "vec_id").select("embedding").toArrow().column(0)
    router = fit_router(np.array(sample.to_pylist(), float).reshape(-1, size), parts)
    learnt = router.second.shape[1]
    shared = spark.sparkContext.broadcast(router)

    @F.arrow_udf("array<int>")
    def ranked_parts(embeddings: pa.Array) -> pa.Array:
        """The parts of each vector, likeliest first."""
        if not len(embeddings):
            return pa.array([], pa.list_(pa.int32()))
        chances = part_chances(shared.value, _matrix(pa.chunked_array([embeddings])))
        return pa.array(list(np.argsort(-chances, axis=1, kind="stable").astype(np.int32)))

    def with_own_part(vectors: DataFrame) -> DataFrame:
        """The vectors of other lengths; their parts follow the learnt ones."""
        place = F.array_position(F.array(*map(F.lit, others)), length)
        return vectors.where(place > 0).withColumn("part", (place + (learnt - 1)).cast("int"))

    filed = rows.where(fits).withColumn("part", ranked_parts("embedding")[0])
    filed = stored(filed.unionByName(with_own_part(rows)) if others else filed, "filed-vectors")
    sizes = np.zeros(learnt + len(others), np.int64)
    for part, n in filed.groupBy("part").count().collect():
        sizes[part] = n
    held = F.array(*[F.lit(int(n)) for n in sizes])

    # A part is visited if it is among the likeliest, or if those before it hold too few.
    routed = asked.where(fits).withColumn("parts", ranked_parts("embedding"))
    before = F.transform("parts", lambda p, i: F.aggregate(
        F.slice("parts", 1, i), F.lit(0).cast("long"), lambda n, q: n + F.get(held, q)))
    visited = routed.withColumn("before", before).select("vec_id", "embedding", F.explode(F.filter(
        "parts", lambda p, i: (i < router.visits) | (F.get("before", i) <= count))).alias("part"))
    visited = stored((visited.unionByName(with_own_part(asked)) if others else visited)
                     .withColumnRenamed("vec_id", "query_id"), "routed-queries")
    asking = np.zeros(len(sizes), np.int64)
    for part, n in visited.groupBy("part").count().collect():
        asking[part] = n

    def blocks(counts: np.ndarray, most: int) -> Column:
        needed = F.array(*[F.lit(int(max(1, -(-n // most)))) for n in counts])
        return F.get(needed, F.col("part")).cast("long")

    def each(blocks: Column) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))

    vector_blocks, query_blocks = blocks(sizes, BLOCK_VECTORS), blocks(asking, BLOCK_QUERIES)
    left = filed.select("part", F.pmod(F.xxhash64("vec_id"), vector_blocks).alias("block"),
                        each(query_blocks).alias("asked"), "vec_id", "embedding")
    right = visited.select("part", each(vector_blocks).alias("block"),
                           F.pmod(F.xxhash64("query_id"), query_blocks).alias("asked"),
                           "query_id", "embedding")

    def search(found: pa.Table, wanted: pa.Table) -> pa.Table:
        rows = []
        if len(found) and len(wanted):
            ids, first = np.unique(found.column("vec_id").to_numpy(), return_index=True)
            candidates, points = _matrix(found.column("embedding"))[first], _matrix(wanted.column("embedding"))
            for at in range(0, len(points), 100):
                scores = points[at:at + 100] @ candidates.T
                for i, query_id in enumerate(wanted.column("query_id")[at:at + 100].to_pylist()):
                    near, score = best_of(ids, candidates, query_id, points[at + i], scores[i], count)
                    rows.append((np.full(len(near), query_id), near, score))
        columns = [np.concatenate(c) for c in zip(*rows, strict=True)] or \
            [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    group = ["part", "block", "asked"]
    near = left.groupBy(*group).cogroup(right.groupBy(*group)).applyInArrow(
        search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count) \
        .select("query_id", "rank", "vec_id", "score")
