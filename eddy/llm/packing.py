"""Pack documents into training sequences of bounded size with few gaps.

Texts are encoded, cut into pieces no longer than a sequence, and placed by vector
best-fit: a sequence has room for so many tokens, so many pieces and so much
attention cost (the sum of squared piece lengths), and each piece goes where, of all
sequences that can take it, it leaves the smallest weighted residual.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eddy.llm.tokens import text_encoder
from eddy.session import stored

SEQUENCE_TOKENS = 2048
# Pieces packed together in one task. A group ends with at most a few part-filled
# sequences, so with thousands of pieces the loss is far below one in a thousand.
GROUP_PIECES = 8192
# Groups that one task packs, one after the other. Their rows are small, so tasks sized by
# bytes would get hundreds.
TASK_GROUPS = 8
# Texts whose ids a task holds at a time.
ENCODED_ROWS = 500


def token_pieces(docs: DataFrame, tokenizer: Broadcast, end_id: int,
                 sequence_tokens: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Encode whole texts (null: empty), append ``end_id``, and cut what is too long.

    One row per piece: doc_id, piece (from 0), start (ids before it), length, the
    unsigned crc32 of its ids as little-endian 32-bit integers and, with ``with_ids``,
    the ids themselves. Only a document longer than a sequence has several pieces.
    Repeated rows are encoded each; an empty table gives an empty one.
    """
    fields = "doc_id long, piece int, start long, length long, ids_crc32 long"
    schema = T.StructType.fromDDL(fields + (", ids array<int>" if with_ids else ""))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer.value)
        for batch in (b.slice(at, ENCODED_ROWS) for b in batches for at in range(0, len(b), ENCODED_ROWS)):
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids = encoder.ids(text, end_id)
                for piece, start in enumerate(range(0, len(ids), sequence_tokens)):
                    part = ids[start:start + sequence_tokens].astype("<u4")
                    row = (doc_id, piece, start, len(part), zlib.crc32(part))
                    rows.append((*row, part.astype(np.int32)) if with_ids else row)
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(),
                     pa.list_(pa.int32())][:len(schema)]
            columns = list(zip(*rows, strict=True)) or [[]] * len(schema)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], schema.names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, schema)


def best_fit(lengths: np.ndarray, capacity: tuple[float, float, float],
             weights: tuple[float, float, float]) -> tuple[np.ndarray, np.ndarray]:
    """Place pieces, longest first, and return each one's sequence and offset in it.

    ``capacity`` is (tokens, pieces, attention cost) of a sequence. Among the open
    sequences with room in all three, the piece takes the one whose residual after it
    has the smallest weighted norm; ties go to the oldest. A piece that fits nowhere
    opens a sequence, also one that is over a capacity by itself.
    """
    full = np.asarray(capacity, float)
    scale = np.asarray(weights, float) / full**2
    room = np.empty((len(lengths), 3))
    number = np.empty(len(lengths), np.int64)  # of the open sequences
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    used = opened = 0
    smallest = lengths.min(initial=0)
    for i in np.argsort(-lengths, kind="stable"):
        need = np.array([lengths[i], 1.0, float(lengths[i]) ** 2])
        left = room[:used] - need
        norm = np.where((left >= 0).all(axis=1), left**2 @ scale, np.inf)
        at = int(norm.argmin()) if used else 0
        if not used or norm[at] == np.inf:
            at, used = used, used + 1
            room[at], number[at] = full, opened
            opened += 1
        bins[i], offsets[i] = number[at], full[0] - room[at, 0]
        room[at] -= need
        if room[at, 0] < smallest or room[at, 1] < 1 or room[at, 2] < float(smallest) ** 2:
            used -= 1  # nothing fits any more: close it, keeping the others in order
            room[at:used] = room[at + 1:used + 1]
            number[at:used] = number[at + 1:used + 1]
    return bins, offsets


def pack(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS,
         max_pieces: int | None = None, max_attention: float | None = None,
         weights: tuple[float, float, float] = (1.0, 0.01, 0.01),
         group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add sequence_id and offset to ``pieces`` (rows with a ``length``).

    Rows are dealt at random into groups of about ``group_pieces``, so no source or length
    gathers in one task, and each group is packed by ``best_fit``. Only row numbers and
    lengths go through it; their places are joined back to the stored pieces. By default
    only the token capacity binds. Offsets run without gaps from 0. Repeated rows are placed
    each, an empty table gives an empty one, and columns of ``pieces`` that are called
    sequence_id or offset are replaced.
    """
    capacity = (sequence_tokens, max_pieces or sequence_tokens,
                max_attention or float(sequence_tokens) ** 2)
    pieces = stored(pieces.drop("sequence_id", "offset").withColumn(
        "_row", F.monotonically_increasing_id()), "token-pieces")
    groups = max(1, round(pieces.count() / group_pieces))

    def place(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = best_fit(rows["length"].to_numpy(np.int64), capacity, weights)
        return pd.DataFrame({"_row": rows["_row"], "sequence_id": key[0] * 2**32 + bins,
                             "offset": offsets})

    group = F.pmod(F.xxhash64("_row"), F.lit(groups)).alias("_group")
    places = pieces.select("_row", "length", group).repartition(
        -(-groups // TASK_GROUPS), "_group").groupBy("_group").applyInPandas(
        place, "_row long, sequence_id long, offset long")
    return pieces.join(places, "_row").drop("_row")
