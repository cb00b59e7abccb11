"""Find near-duplicate documents by MinHash, and the groups that they form.

Documents are linked when the sets of their five-word shingles have a Jaccard
similarity of at least 0.75. Documents with equal sets are one class from the start.
Bands of the MinHash signatures propose candidates; their signatures are compared batch
by batch, and a pair is dropped as soon as its similarity is, by the posterior given the
matches so far, unlikely to reach the threshold. The links that remain are confirmed on
the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.components import connected_components, join_groups
from eddy.llm.words import mix, word_hashes
from eddy.session import stored

SHINGLE_WORDS = 5
LEAST_PERCENT = 75
# 32 bands of 5 hashes: a pair at the threshold shares no band in 1 of 6,000 cases.
BANDS, BAND_HASHES = 32, 5
# More hashes than the bands need tell pairs just below the threshold from those above.
HASHES = 480
# Chance that a pair above the threshold is dropped, or wrongly taken as sure, at a look.
MISS = 1e-4
BATCH_HASHES = 32
# Members of a bucket that one comparison takes at a time.
BLOCK_ROWS = 256

_random = np.random.default_rng(3)
_SHINGLE = _random.integers(0, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTORS = _random.integers(0, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_TERMS = _random.integers(0, 2**32, HASHES, dtype=np.uint32)
_BAND = _random.integers(0, 2**63, BAND_HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct 64-bit shingle hashes of each text, in order.

    A text with fewer than five words has them all as its one shingle; a text without
    words, or a null one, has none.
    """
    for _, hashes, offsets in word_hashes(texts):
        shingles = np.zeros(max(0, len(hashes) - SHINGLE_WORDS + 1), np.uint64)
        for k, factor in enumerate(_SHINGLE):
            shingles += hashes[k:k + len(shingles)] * factor
        shingles = mix(shingles)
        for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            if end - begin >= SHINGLE_WORDS:
                yield np.unique(shingles[begin:end - SHINGLE_WORDS + 1])
            elif end > begin:
                short = hashes[begin:end] * _SHINGLE[:end - begin]
                yield mix(short.sum(keepdims=True) + np.uint64(end - begin))
            else:
                yield np.zeros(0, np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set that is not empty."""
    least = np.full(HASHES, 2**32 - 1, np.uint32)
    for at in range(0, len(shingles), 1024):
        part = (shingles[at:at + 1024] >> np.uint64(32)).astype(np.uint32)
        np.minimum(least, (part[:, None] * _FACTORS + _TERMS).min(axis=0), out=least)
    return least


def sketches(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, digest (two numbers that stand for the set), bands and signature.

    The signature keeps one byte of each hash, then four of each band's key. Sets without shingles have no digest.
    """
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, low, high, bands, signatures = [], [], [], [], []
            for shingles in shingle_sets(batch.column("text")):
                sizes.append(len(shingles))
                if not len(shingles):
                    low.append(None), high.append(None), bands.append(None), signatures.append(None)
                    continue
                least = signature(shingles)
                low.append(int(shingles.sum().view(np.int64)))
                high.append(int(mix(shingles + _SHINGLE[0]).sum().view(np.int64)))
                keys = least[:BANDS * BAND_HASHES].reshape(BANDS, BAND_HASHES).astype(np.uint64) * _BAND
                bands.append(mix(keys.sum(axis=1) + np.arange(BANDS, dtype=np.uint64)).view(np.int64))
                signatures.append((least & np.uint32(255)).astype(np.uint8).tobytes()
                                  + np.array(bands[-1]).astype(np.uint32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(low, pa.int64()),
                 pa.array(high, pa.int64()), pa.array(bands, pa.list_(pa.int64())),
                 pa.array(signatures, pa.binary())],
                ["doc_id", "n_shingles", "low", "high", "bands", "signature"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("string").alias("text")).mapInArrow(
        sketch, "doc_id long, n_shingles long, low long, high long, bands array<long>, "
                "signature binary")


def match_bounds(looked: int, miss: float = MISS) -> tuple[int, int]:
    """How few of ``looked`` matches rule a pair out, and how many make it sure.

    Under a uniform prior the similarity has a beta posterior, whose tail equals a
    binomial sum. Single bytes also match by chance in 1 of 256 cases.
    """
    at_least = LEAST_PERCENT / 100
    p = at_least + (1 - at_least) / 256
    below, total = [], 0.0  # posterior chance that the similarity reaches p, by matches
    for k in range(looked + 1):
        total += math.comb(looked + 1, k) * p**k * (1 - p) ** (looked + 1 - k)
        below.append(total)
    return (sum(chance < miss for chance in below),
            next((k for k, chance in enumerate(below) if chance > 1 - miss), looked + 1))


def forest(nodes: int, a: np.ndarray, b: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The heaviest spanning forest: positions of its links, and each node's tree."""
    tree = np.arange(nodes)
    order = np.argsort(weight, kind="stable")
    a, b, chosen = a[order], b[order], []
    alive = np.arange(len(a))
    while len(alive):
        best = np.full(nodes, -1)
        np.maximum.at(best, tree[a[alive]], alive)
        np.maximum.at(best, tree[b[alive]], alive)
        roots = np.flatnonzero(best >= 0)
        links = best[roots]
        chosen.append(np.unique(links))
        other = tree[a[links]] + tree[b[links]] - roots
        parent = np.arange(nodes)
        parent[roots] = other
        pair = (parent[parent[roots]] == roots) & (roots < other)  # both chose one link
        parent[roots[pair]] = roots[pair]
        while (parent != parent[parent]).any():
            parent = parent[parent]
        tree = parent[tree]
        alive = alive[tree[a[alive]] != tree[b[alive]]]
    return order[np.concatenate(chosen)] if chosen else np.zeros(0, np.int64), tree


def _compare(groups: np.ndarray, nodes: np.ndarray, trees: np.ndarray, sides: np.ndarray,
             bands: np.ndarray, signatures: np.ndarray, every: bool) -> tuple[np.ndarray, np.ndarray]:
    """Links worth confirming among the rows of each group (rows come group by group).

    Of all pairs that are not ruled out, only a spanning forest of the most similar ones
    is returned; with ``every``, sure pairs alone form it, and all others that join trees
    are added, each only in the first band that its two documents share.
    """
    keys = signatures[:, HASHES:].copy().view(np.uint32)
    found_a, found_b, found_n = [], [], []
    for step in range(1, len(groups)):
        a = np.flatnonzero(groups[:-step] == groups[step:])
        if not len(a):
            break
        b = a + step
        keep = (trees[a] != trees[b]) & ((sides[a] != sides[b]) | (sides[a] == 2))
        a, b = a[keep], b[keep]
        matches = np.zeros(len(a), np.int64)
        for at in range(0, HASHES, BATCH_HASHES):
            part = slice(at, at + BATCH_HASHES)
            matches = matches + (signatures[a, part] == signatures[b, part]).sum(axis=1)
            keep = matches >= _BOUNDS[at + BATCH_HASHES][0]
            a, b, matches = a[keep], b[keep], matches[keep]
        if every:
            keep = (keys[a] == keys[b]).argmax(axis=1) == bands[a]
            a, b, matches = a[keep], b[keep], matches[keep]
        found_a.append(a), found_b.append(b), found_n.append(matches)
    if not found_a:
        return nodes[:0], nodes[:0]
    a, b, n = np.concatenate(found_a), np.concatenate(found_b), np.concatenate(found_n)
    sure = np.flatnonzero(n >= (_BOUNDS[HASHES][1] if every else 0))
    links, tree = forest(len(groups), a[sure], b[sure], n[sure])
    picked = np.concatenate([sure[links], np.flatnonzero(tree[a] != tree[b])])
    return nodes[a[picked]], nodes[b[picked]]


_BOUNDS = {n: match_bounds(n) for n in range(BATCH_HASHES, HASHES + 1, BATCH_HASHES)}


def compare_groups(members: DataFrame, every: bool) -> DataFrame:
    """Compare the members of each group and return the links (a, b) worth confirming:
    a forest of the likeliest, or with ``every`` all that may join trees.

    ``members`` has bucket, block and other (together the group), band, node, tree (nodes of
    one tree are linked already), side (0 or 1 if only pairs across sides are wanted,
    else 2) and signature. Groups are of bounded size.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in chain(batches, [None]):
            table = pa.Table.from_batches([b for b in (held, batch) if b is not None]) \
                if held is not None or batch is not None else None
            if table is None or not len(table):
                continue
            keys = np.stack([table.column(c).to_numpy() for c in ("bucket", "block", "other")])
            new = np.concatenate(([True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
            groups = np.cumsum(new)
            # The last group may go on in the next batch.
            size = len(table) if batch is None else int(np.searchsorted(groups, groups[-1]))
            rest = table.slice(size).combine_chunks().to_batches()
            held = rest[0] if rest else None
            if size < 2:
                continue
            done = table.slice(0, size)
            signatures = np.frombuffer(b"".join(done.column("signature").to_pylist()), np.uint8)
            a, b = _compare(groups[:size], *(done.column(c).to_numpy() for c in (
                "node", "tree", "side", "band")), signatures.reshape(size, -1), every)
            links = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(links[0]), pa.array(links[1])], ["a", "b"])

    group = ["bucket", "block", "other"]
    return members.select(*group, "band", "node", "tree", "side", "signature").repartition(*group) \
        .sortWithinPartitions(*group).mapInArrow(compare, "a long, b long").distinct()


def confirm(links: DataFrame, docs: DataFrame) -> DataFrame:
    """Keep the links whose documents' full shingle sets are similar enough."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = [s.view(np.int64) for s in shingle_sets(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(shingles, pa.list_(pa.int64()))],
                ["doc_id", "shingles"])

    wanted = stored(links.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "wanted")
    found = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                               F.col("text").cast("string").alias("text"))
                   .join(wanted, "doc_id", "left_semi")
                   .mapInArrow(sets, "doc_id long, shingles array<long>"), "shingles")
    both = links.join(found.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left")), "a") \
        .join(found.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right")), "b")
    shared = F.size(F.array_intersect("left", "right"))
    union = F.size("left") + F.size("right") - shared
    return both.where(100 * shared >= LEAST_PERCENT * union).select("a", "b").distinct()


def _unlinked_pairs(shared: DataFrame, trees: DataFrame) -> DataFrame:
    """Groups that bring together every pair of a bucket that is not linked yet.

    The members outside a bucket's largest tree meet all of its members, block by block,
    so a bucket whose members are nearly all linked costs little more than its size.
    """
    members = shared.join(trees, shared["node"] == trees["doc_id"], "left").select(
        shared["*"], F.coalesce("component", "node").alias("tree"))
    sizes = members.groupBy("bucket", "tree").count().groupBy("bucket").agg(
        F.max_by("tree", F.struct("count", "tree")).alias("largest"),
        (F.sum("count") - F.max("count")).alias("outside")).where("outside > 0")
    members = members.join(sizes, "bucket").withColumn(
        "outer_blocks", F.ceil(F.col("outside") / BLOCK_ROWS).cast("int"))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    outer = F.sequence(F.lit(0), F.col("outer_blocks") - 1)
    resident = members.select("bucket", "block", F.explode(outer).alias("other"), "band", "node",
                              "tree", F.lit(0).alias("side"))
    visiting = members.where("tree != largest").select(
        "bucket", F.explode(every).alias("block"),
        F.pmod(F.xxhash64("node"), "outer_blocks").cast("int").alias("other"), "band",
        "node", "tree", F.lit(1).alias("side"))
    return resident.unionByName(visiting)


def _attach(members: DataFrame, links: DataFrame, rows: int) -> DataFrame:
    """doc_id and component of every member, from the links between classes.

    ``members`` has doc_id and node, the smallest id of its class, in at most ``rows`` rows. Copies take no part in
    the search for components; only an id with several texts links their classes.
    """
    several = members.groupBy("doc_id").agg(F.min("node").alias("least"), F.max("node").alias("most")) \
        .where("least < most").select("doc_id")
    across = members.join(several, "doc_id").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    components = connected_components(links.union(across))
    classes = stored(members.groupBy("node").agg(F.count("*").alias("size")).join(
        components, "node", "left").withColumn("component", F.coalesce("component", "node")), "class-components")
    return join_groups(members, classes, ["node"], rows).select("doc_id", "component").distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) into near-duplicate components.

    Returns per row doc_id, n_shingles (size of its set), component_id (the smallest
    doc_id reachable over links, its own included) and kept (doc_id = component_id).
    Rows that share a doc_id count as one document, linked by any of their texts. A
    document without words links with nothing; one without an id neither, and it is kept
    with a null component.
    """
    all_sketches = stored(sketches(docs), "sketches")
    filled = all_sketches.where("doc_id is not null and n_shingles > 0")
    count = filled.count()
    # Equal sets need no comparison: each class is represented by its smallest id.
    classes = stored(filled.groupBy("low", "high").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("size")), "classes")
    members = stored(join_groups(filled.select("doc_id", "low", "high"), classes, ["low", "high"], count)
                     .select("doc_id", "node").distinct(), "class-members")

    kept = filled.join(classes.withColumn("doc_id", F.col("node")), ["low", "high", "doc_id"])
    nodes = stored(kept.dropDuplicates(["low", "high", "node"]).select(
        "node", "bands", "signature"), "class-signatures")
    in_bands = nodes.select("node", F.posexplode("bands").alias("band", "bucket"))
    buckets = in_bands.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK_ROWS).cast("int")
    shared = stored(in_bands.join(buckets, "bucket").select(
        "bucket", "band", "node", blocks.alias("blocks"),
        F.pmod(F.xxhash64("node", "bucket"), blocks).cast("int").alias("block")), "buckets")
    signatures = nodes.select("node", "signature")
    # Most links are found by a forest within blocks; then what is still apart is compared.
    first = compare_groups(shared.join(signatures, "node").select(
        "bucket", "block", F.lit(0).alias("other"), "band", "node", F.col("node").alias("tree"),
        F.lit(2).alias("side"), "signature"), every=False)
    links = stored(confirm(stored(first, "candidates"), docs), "confirmed")
    trees = connected_components(links).withColumnRenamed("node", "doc_id")
    rest = compare_groups(_unlinked_pairs(shared, trees).join(signatures, "node"), every=True)
    links = links.union(stored(confirm(stored(rest, "candidates"), docs), "confirmed"))

    found = F.coalesce("component", "doc_id")
    return all_sketches.select("doc_id", "n_shingles").join(_attach(members, links, count), "doc_id", "left").select(
        "doc_id", "n_shingles", found.alias("component_id"),
        F.coalesce(F.col("doc_id") == found, F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, any columns, with one document of each near-duplicate group.

    The one with the smallest doc_id stays, once if its row is repeated. Rows without an
    id all stay.
    """
    found = stored(near_duplicates(docs), "near-duplicates")
    dropped = stored(found.where("not kept").select("doc_id").distinct(), "dropped")
    repeated = stored(found.where("kept and doc_id is not null").groupBy("doc_id").agg(
        F.count("*").alias("rows")).where("rows > 1").select("doc_id"), "repeated")
    rest = docs.join(dropped, "doc_id", "left_anti")
    if repeated.isEmpty():
        return rest
    once = rest.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return rest.join(repeated, "doc_id", "left_anti").unionByName(once)
