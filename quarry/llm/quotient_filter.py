"""Counting quotient filters: multisets of 64-bit fingerprints in few bytes.

The high bits of a fingerprint are its quotient, the rest its remainder.  One bit for each
quotient tells whether any fingerprint has it, and the remainders of a quotient lie side by
side in order, with one bit for each that marks the last.  A remainder that occurs more than
once fills two slots and has a counter.  So filters hold their fingerprints exactly and in
order, and several of them merge without loss.
"""

from __future__ import annotations

import numpy as np

_HEADER = 3


def _sums(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sorted values with their summed counts."""
    if not len(values):
        return values, counts
    order = np.argsort(values, kind="stable")  # merges runs that are sorted already
    values, counts = values[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    return values[first], np.add.reduceat(counts, first)


def count(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct fingerprints in order, and how often each occurs."""
    return _sums(fingerprints.astype(np.uint64), np.ones(len(fingerprints), np.int64))


def pack(fingerprints: np.ndarray, counts: np.ndarray, width: int) -> bytes:
    """A filter of distinct sorted fingerprints that are below ``2 ** width``."""
    bits = min(max(len(fingerprints), 1).bit_length(), width - 1)
    shift = np.uint64(width - bits)
    quotient = fingerprints >> shift
    slots = np.repeat(np.arange(len(fingerprints)), 1 + (counts > 1))
    used = np.zeros(1 << bits, bool)
    used[quotient] = True
    last = np.ones(len(slots), bool)
    last[:-1] = quotient[slots[1:]] != quotient[slots[:-1]]
    remainder = fingerprints[slots] & np.uint64((1 << int(shift)) - 1)
    size = -(-int(shift) // 8)
    counters = counts[counts > 1]
    header = np.array([bits, len(slots), len(counters)], "<u8")
    return b"".join([header.tobytes(), np.packbits(used).tobytes(), np.packbits(last).tobytes(),
                     remainder.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size].tobytes(),
                     counters.astype("<i8").tobytes()])


def unpack(data: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints and counts of a filter."""
    bits, slots, counters = (int(x) for x in np.frombuffer(data, "<u8", _HEADER))
    size, at = -(-(width - bits) // 8), 8 * _HEADER

    def flags(n: int) -> np.ndarray:
        nonlocal at
        part = np.frombuffer(data, np.uint8, -(-n // 8), at)
        at += len(part)
        return np.unpackbits(part, count=n).astype(bool)

    quotients, last = np.flatnonzero(flags(1 << bits)), flags(slots)
    remainder = np.zeros((slots, 8), np.uint8)
    remainder[:, :size] = np.frombuffer(data, np.uint8, slots * size, at).reshape(slots, size)
    run = np.cumsum(last) - last
    values = (quotients[run].astype(np.uint64) << np.uint64(width - bits)) | remainder.view("<u8")[:, 0]
    again = np.zeros(slots + 1, bool)
    again[1:-1] = values[1:] == values[:-1]
    counts = np.ones(slots, np.int64)
    counts[again[1:]] = np.frombuffer(data, "<i8", counters, at + slots * size)
    return values[~again[:-1]], counts[~again[:-1]]


def merge(filters: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints and summed counts of several filters."""
    parts = [unpack(data, width) for data in filters]
    return _sums(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]))
