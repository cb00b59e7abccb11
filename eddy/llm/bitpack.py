"""Fixed-width bit packing of token ids, and a file format built on it.

A vocabulary of n ids needs w = bits of (n - 1); eight ids then fill exactly w bytes,
lowest bits first. A file holds, in little-endian order:

    magic "TOKB", w (u32), ids per block (u32), documents (u64), ids (u64)
    documents + 1 numbers (u64): where each document begins, in ids
    blocks + 1 numbers (u64): where each block begins, in bytes from the first block
    the blocks, each packed by itself

so that any document can be read by fetching only the blocks it lies in.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np

MAGIC = b"TOKB"
BLOCK_IDS = 1 << 16
_HEAD = struct.Struct("<4sIIQQ")


def width_of(vocabulary: int) -> int:
    """Bits that hold every id below ``vocabulary``."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, width: int) -> bytes:
    """``ids`` at ``width`` bits each; the last group of eight is filled with zeros."""
    lanes = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    lanes.reshape(-1)[:len(ids)] = ids
    out = np.zeros((len(lanes), width), np.uint8)
    for lane in range(8):
        first = lane * width
        for byte in range(first // 8, (first + width - 1) // 8 + 1):
            shift = 8 * byte - first
            value = lanes[:, lane] >> np.uint64(shift) if shift >= 0 else \
                lanes[:, lane] << np.uint64(-shift)
            out[:, byte] |= value.astype(np.uint8)
    return out.tobytes()


def unpack(data: bytes, width: int, count: int) -> np.ndarray:
    """The first ``count`` ids of a packed block."""
    packed = np.frombuffer(data, np.uint8).reshape(-1, width).astype(np.uint64)
    lanes = np.zeros((len(packed), 8), np.uint64)
    for lane in range(8):
        first = lane * width
        for byte in range(first // 8, (first + width - 1) // 8 + 1):
            shift = 8 * byte - first
            lanes[:, lane] |= packed[:, byte] << np.uint64(shift) if shift >= 0 else \
                packed[:, byte] >> np.uint64(-shift)
    return (lanes & np.uint64((1 << width) - 1)).astype(np.uint32).reshape(-1)[:count]


class Writer:
    """Collects documents, packing each block as it fills, and writes one file."""

    def __init__(self, width: int, block_ids: int = BLOCK_IDS):
        self._width, self._block_ids = width, block_ids
        self._starts, self._blocks = [0], []
        self._open: list[np.ndarray] = []
        self._waiting = 0

    def add(self, ids: np.ndarray) -> None:
        self._starts.append(self._starts[-1] + len(ids))
        self._open.append(ids)
        self._waiting += len(ids)
        if self._waiting >= self._block_ids:
            whole = np.concatenate(self._open)
            full = len(whole) // self._block_ids * self._block_ids
            for at in range(0, full, self._block_ids):
                self._blocks.append(pack(whole[at:at + self._block_ids], self._width))
            self._open, self._waiting = [whole[full:]], len(whole) - full

    def write(self, file: BinaryIO) -> int:
        """Write everything added and return the number of ids."""
        if self._waiting:
            self._blocks.append(pack(np.concatenate(self._open), self._width))
            self._open, self._waiting = [], 0
        file.write(_HEAD.pack(MAGIC, self._width, self._block_ids, len(self._starts) - 1,
                              self._starts[-1]))
        file.write(np.array(self._starts, "<u8").tobytes())
        file.write(np.cumsum([0, *map(len, self._blocks)]).astype("<u8").tobytes())
        for block in self._blocks:
            file.write(block)
        return self._starts[-1]


class Reader:
    """Random access to the documents of a file that supports ``seek``."""

    def __init__(self, file: BinaryIO):
        self._file = file
        magic, self._width, self._block_ids, self.documents, ids = _HEAD.unpack(
            file.read(_HEAD.size))
        if magic != MAGIC:
            raise ValueError("not a packed token file")
        blocks = -(-ids // self._block_ids)
        self.starts = np.frombuffer(file.read(8 * (self.documents + 1)), "<u8").astype(np.int64)
        self._offsets = np.frombuffer(file.read(8 * (blocks + 1)), "<u8").astype(np.int64)
        self._body = _HEAD.size + 8 * (self.documents + blocks + 2)
        self._last: tuple[int, np.ndarray] = (-1, np.zeros(0, np.uint32))

    def _block(self, number: int) -> np.ndarray:
        if self._last[0] != number:
            begin, end = self._offsets[number:number + 2].tolist()
            self._file.seek(self._body + begin)
            count = min(self._block_ids, int(self.starts[-1]) - number * self._block_ids)
            self._last = number, unpack(self._file.read(end - begin), self._width, count)
        return self._last[1]

    def ids(self, document: int) -> np.ndarray:
        """The ids of the file's ``document``-th document, counted from 0."""
        begin, end = self.starts[document:document + 2].tolist()
        parts = [np.zeros(0, np.uint32)]
        for number in range(begin // self._block_ids, -(-end // self._block_ids)):
            at = number * self._block_ids
            parts.append(self._block(number)[max(0, begin - at):end - at])
        return np.concatenate(parts)
