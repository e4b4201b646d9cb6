"""Words of text columns as NumPy arrays, for operators that work on Arrow batches.

A word is a maximal run of bytes other than the six ASCII space characters.
Spaces are single bytes in UTF-8, so cutting bytes is the same as cutting
characters.  All texts of a batch are cut and hashed together, without a Python
loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\x0b\x0c\r"
_STEP = 4096
_BASE = 0x9E3779B97F4A7C15
_U64 = (1 << 64) - 1

SPACE = np.zeros(256, bool)
SPACE[list(SPACES)] = True


def _powers(base: int, n: int) -> np.ndarray:
    out, x = np.empty(n, np.uint64), 1
    for i in range(n):
        out[i] = x
        x = x * base & _U64
    return out


_LOW = _powers(_BASE, _STEP)
_INVERSE_LOW = _powers(pow(_BASE, -1, 1 << 64), _STEP)
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit of the input reaches every bit of the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Spans:
    """Hashes of byte ranges of one buffer: equal ranges hash alike wherever they lie."""

    def __init__(self, data: np.ndarray, lower: bool) -> None:
        codes = (_LOWER_CODES if lower else _BYTE_CODES)[data]
        rows = -(-len(data) // _STEP)
        high = _powers(pow(_BASE, _STEP, 1 << 64), rows + 1)
        self._inverse_high = _powers(pow(_BASE, -_STEP, 1 << 64), rows + 1)
        for r in range(rows):
            part = codes[r * _STEP:(r + 1) * _STEP]
            part *= _LOW[:len(part)]
            part *= high[r]
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes, out=self._sums[1:])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        shift = _INVERSE_LOW[start % _STEP] * self._inverse_high[start // _STEP]
        return mix((self._sums[end] - self._sums[start]) * shift + (end - start).astype(np.uint64))


class Words(NamedTuple):
    """Words of several texts. Text i has words first[i] to first[i + 1]."""

    data: np.ndarray      # bytes of all texts
    offsets: np.ndarray   # text i has bytes offsets[i] to offsets[i + 1]
    start: np.ndarray     # first byte of each word
    end: np.ndarray       # byte after each word
    first: np.ndarray
    hashes: np.ndarray    # 64 bits for each word
    spans: Spans

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array, lower: bool = True, space: np.ndarray = SPACE) -> Words:
    """Cut every text of a column into words. ``lower`` hashes A-Z as a-z; ``space`` marks
    the bytes between words."""
    data, offsets = text_bytes(column)
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(space[data], out=inside[1:-1])
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    start = np.flatnonzero(inside[1:] & (cut | ~inside[:-1]))
    end = np.flatnonzero(inside[:-1] & (cut | ~inside[1:]))
    spans = Spans(data, lower)
    return Words(data, offsets, start, end, np.searchsorted(start, offsets), spans.hashes(start, end), spans)


def small_batches(batches: Iterator[pa.RecordBatch], column: str,
                  max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each hold ``max_bytes`` at most, or are one text.

    Memory then follows the longest text instead of the batch size.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, at = np.cumsum(lengths, dtype=np.int64), 0
        while at < len(ends):
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(at, to - at)
            at = to
