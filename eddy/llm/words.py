"""Hash every word of a batch of texts with numpy, whole texts at a time.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return; A-Z count as a-z. All words of about a megabyte of text are
hashed together: letters become random 64-bit numbers, and the hash of a word is
the difference of two prefix sums, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GROUP_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_LETTERS = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every bit of the result is usable."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, GROUP_BYTES), base, np.uint64)
        table[0] = 1
        table = _powers[base] = np.multiply.accumulate(table)
    return table[:size]


def _hash_bytes(data: np.ndarray, offsets: np.ndarray,
                last: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in ``data``, and where each text's words start among them."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)  # a text may begin at this byte
    edge[offsets] = True
    starts = np.flatnonzero(inside & np.concatenate(([True], ~inside[:-1] | edge[1:-1])))
    ends = np.flatnonzero(inside & np.concatenate((~inside[1:] | edge[1:-1], [True]))) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTERS[data] * _power_table(_BASE, len(data)), out=sums[1:])
    begins = starts if last is None else np.maximum(starts, ends - last)
    hashes = (sums[ends] - sums[begins]) * _power_table(_INVERSE, len(data))[begins]
    return mix(hashes), np.searchsorted(starts, offsets)


def _hash_long(data: np.ndarray, last: int | None) -> np.ndarray:
    """Word hashes of one long text, cut at spaces into pieces of bounded size."""
    parts, at = [], 0
    while at < len(data):
        end = min(at + GROUP_BYTES, len(data))
        while end < len(data):  # move the cut to the next space
            spaces = np.flatnonzero(_SPACE[data[end:end + GROUP_BYTES]])
            if len(spaces):
                end += int(spaces[0])
                break
            end = min(end + GROUP_BYTES, len(data))
        parts.append(_hash_bytes(data[at:end], np.array([0, end - at]), last)[0])
        at = end
    return np.concatenate(parts)


def word_hashes(texts: pa.Array,
                last: int | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first text, word hashes, word offsets) for groups of consecutive texts.

    Text ``first + i`` of a group has the words ``hashes[offsets[i]:offsets[i + 1]]``.
    A null text has none. With ``last``, only the last so many bytes of a word count.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        until = int(np.searchsorted(offsets, offsets[first] + GROUP_BYTES, "right")) - 1
        until = min(max(until, first + 1), len(texts))
        span = data[offsets[first]:offsets[until]]
        if until == first + 1 and len(span) > GROUP_BYTES:
            hashes = _hash_long(span, last)
            yield first, hashes, np.array([0, len(hashes)])
        else:
            yield first, *_hash_bytes(span, offsets[first:until + 1] - offsets[first], last)
        first = until
