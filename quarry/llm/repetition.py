"""Quality rules on repetition inside a text, from a suffix array over its words.

Texts that repeat themselves (lists of boilerplate, loops of one phrase,
duplicated passages) make poor training data.  The suffix array finds every
maximal repeated passage of a text whatever its length, where counts of fixed
n-grams see one length only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import Words, mix, small_batches, split_words

SYMBOLS = b"#*$%&|<>"
WINDOW = 3

_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
             "covered_words", "longest_repeat"]


def _ranks(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort order by ``keys`` (the first counts most) and dense ranks from 1 along it."""
    order = np.lexsort(keys[::-1]) if len(keys) > 1 else np.argsort(keys[0])
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[order[1:]] != k[order[:-1]] for k in keys], axis=0)
    return order, np.cumsum(new)


def _repeated_windows(keys: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which words start a window of ``WINDOW`` words that occurs twice or more in its text."""
    n = len(keys)
    out = np.zeros(n, bool)
    inside = np.flatnonzero(np.arange(n) + WINDOW <= last)
    window = sum(mix(keys[inside + k] + np.uint64(k)) * np.uint64(2 * k + 3) for k in range(WINDOW))
    order, rank = _ranks(window)
    out[inside[order]] = np.bincount(rank)[rank] > 1
    return out


def longest_repeats(words: Words) -> np.ndarray:
    """For each word, the length of the longest passage that starts there and occurs
    elsewhere in the same text (0 if shorter than ``WINDOW`` words).

    This is a suffix array by prefix doubling.  A suffix whose first window occurs once
    has no repeat, so only the others, and the suffixes right after their windows, are
    sorted.  Neighbours in suffix order share the longest prefixes.
    """
    n = len(words.start)
    longest = np.zeros(n, np.int64)
    if not n:
        return longest
    last = np.repeat(words.first[1:], np.diff(words.first))
    keys = words.hashes + mix(words.text_of_word().astype(np.uint64) + np.uint64(1))
    repeated = _repeated_windows(keys, last)
    sorted_too = repeated.copy()
    sorted_too[WINDOW:] |= repeated[:-WINDOW]
    at = np.flatnonzero(sorted_too)
    if not len(at):
        return longest

    def ahead(values: np.ndarray, frm: np.ndarray, by: np.ndarray | int) -> np.ndarray:
        """``values`` some words after ``frm``; 0 past the end of the text."""
        to = frm + by
        return np.where(to < last[frm], values[np.minimum(to, n - 1)], 0)

    order, rank = _ranks(*(ahead(keys, at, k) for k in range(WINDOW)))
    levels = []    # levels[k] ranks the WINDOW * 2**k words from each position
    while True:
        ranks = np.zeros(n, np.int64)
        ranks[at[order]] = rank
        levels.append(ranks)
        if rank[-1] == len(at):
            break
        order, rank = _ranks(ranks[at] * (n + 1) + ahead(ranks, at, WINDOW << (len(levels) - 1)))
    a, b = at[order[:-1]], at[order[1:]]
    common = np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        here = ahead(levels[k], a, common)
        common += np.where((here > 0) & (here == ahead(levels[k], b, common)), WINDOW << k, 0)
    going = common > 0
    for _ in range(WINDOW - 1):
        here = ahead(keys, a, common)
        going &= (here > 0) & (here == ahead(keys, b, common))
        common += going
    np.maximum.at(longest, a, common)
    np.maximum.at(longest, b, common)
    return longest


def _sums(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``flags`` between consecutive positions of ``first``."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[first])


def _covered(start: np.ndarray, length: np.ndarray, n: int) -> np.ndarray:
    """Which of n words lie in at least one span."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, start, 1)
    np.add.at(edges, start + length, -1)
    return np.cumsum(edges[:-1]) > 0


def _duplicate_lines(words: Words) -> np.ndarray:
    """Per text, the lines that hold a word and equal an earlier line."""
    if not len(words.start):
        return np.zeros(len(words.first) - 1, np.int64)
    breaks = np.flatnonzero(words.data == 10)
    start = np.unique(np.concatenate([words.offsets[:-1], breaks + 1]))
    start = start[start < len(words.data)]
    end = np.append(start[1:], len(words.data))
    end = end - ((end > start) & (words.data[end - 1] == 10))
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[filled], end[filled]
    text = np.searchsorted(words.offsets, start, "right") - 1
    keys = words.spans.hashes(start, end) ^ mix(text.astype(np.uint64) + np.uint64(1))
    _, kept = np.unique(keys, return_index=True)
    again = np.ones(len(keys), bool)
    again[kept] = False
    return np.bincount(text[again], minlength=len(words.offsets) - 1)


def measure(texts: pa.Array, min_repeat: int) -> dict[str, np.ndarray]:
    """Counts for each text of a column; see :func:`repetition_measures`."""
    words = split_words(texts, lower=False)
    n = len(words.start)
    longest = longest_repeats(words)
    repeated = np.flatnonzero(longest)
    long = np.flatnonzero(longest >= min_repeat)
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True
    starts_char = (words.data & 0xC0) != 0x80
    chars = np.concatenate([[0], np.cumsum(starts_char, dtype=np.int64)])
    texts_with = np.flatnonzero(np.diff(words.first))
    most = np.zeros(len(words.first) - 1, np.int64)
    if n:
        most[texts_with] = np.maximum.reduceat(longest, words.first[texts_with])
    return {
        "n_words": np.diff(words.first),
        "word_chars": _sums(chars[words.end] - chars[words.start], words.first),
        "n_symbols": _sums(symbol[words.data], words.offsets),
        "n_dup_lines": _duplicate_lines(words),
        "n_repeat_words": _sums(_covered(repeated, np.full(len(repeated), WINDOW), n), words.first),
        "covered_words": _sums(_covered(long, longest[long], n), words.first),
        "longest_repeat": most,
    }


def repetition_measures(docs: DataFrame, text: str = "text", min_repeat: int = 10) -> DataFrame:
    """Add counts of words, symbols and repetition to every row.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (characters of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words in three-word windows that occur twice or more),
    ``covered_words`` (words in repeated passages of at least ``min_repeat`` words) and
    ``longest_repeat`` (words).  A null or empty text has zeros.  Input columns with
    these names are replaced; all others, and repeated rows, are kept.
    """
    docs = docs.drop(*_MEASURES)
    schema = ", ".join([*(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema),
                        *(f"{m} bigint" for m in _MEASURES)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text):
            counts = measure(batch.column(text), min_repeat)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(counts[m], pa.int64()) for m in _MEASURES)],
                names=[*batch.schema.names, *_MEASURES])

    return docs.mapInArrow(run, schema)


def judge_repetition(docs: DataFrame, text: str = "text", min_words: int = 50, max_repeat_percent: int = 50,
                     min_repeat: int = 10, max_covered: float = 0.25, max_longest: int = 100) -> DataFrame:
    """Add the measures and the columns ``base_failed`` and ``kept``.

    ``base_failed`` marks texts under ``min_words`` words or with more than
    ``max_repeat_percent`` percent of their words in repeated three-word windows.
    Of the others, those are kept whose repeated passages cover at most
    ``max_covered`` of the words, the longest being at most ``max_longest`` words.
    """
    measured = repetition_measures(docs.drop("base_failed", "kept"), text, min_repeat)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    fine = (F.col("covered_words") <= max_covered * F.col("n_words")) & (F.col("longest_repeat") <= max_longest)
    return measured.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & fine)
