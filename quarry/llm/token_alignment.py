"""Align the tokens of two tokenizers and count which tokens stand for each other.

Every token points to the token of the other tokenizer that covers its last byte, the
farthest to the right that it overlaps.  Following pointers twice as far in each round takes
all tokens of a group to the same last token, where both tokenizers end together.

Neither tokenizer joins a word to the space after it, so a piece of text from one such space
to the next has the same tokens everywhere, and a task aligns each piece once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import small_batches
from quarry.session import computed_once

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
MOST_LETTERS = 4_000_000  # letters of the pieces that a worker remembers
HELD = 4_000_000          # links that a task holds to count them
FREQUENT = 1 << 20        # pairs whose counts every task receives, at most

_PLAIN = re.compile(r"\s(?: |\Z)")
_CUT = re.compile(r"(?<=\S)(?= )")


class Piece(NamedTuple):
    """Tokens of a piece of text, or none if the tokenizers lose some of its bytes."""

    groups: str
    n_first: int
    n_second: int
    links: bytes  # a pair of packed ids for each group


def group_ends(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of two tokenizations, the number of the group it belongs to.

    Both are given by the end offsets of their tokens over the same bytes.
    """
    # a token's last byte lies in the other's first token that ends after it
    ahead = np.searchsorted(second, first - 1, "right") + len(first)
    back = np.searchsorted(first, second - 1, "right")
    own = np.arange(len(second)) + len(first)
    to = np.concatenate([ahead, np.where(first[back] > second, back, own)])
    while True:
        further = to[to]
        if np.array_equal(further, to):
            break
        to = further
    last = np.unique(to, return_inverse=True)[1]
    return last[:len(first)], last[len(first):]


def _byte_letters() -> dict[str, int]:
    """The printable characters that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Aligner:
    """Encodes and aligns texts with a byte-level and a sentence-piece tokenizer."""

    def __init__(self, folder: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        import sentencepiece
        from tokenizers import Tokenizer

        self._first = Tokenizer.from_file(os.path.join(folder, BYTE_TOKENIZER))
        self._first.encode_special_tokens = True  # their names in a text are plain text
        self._second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_TOKENIZER))
        letters = _byte_letters()
        self._first_bytes = {i: bytes(map(letters.__getitem__, t)) if set(t) <= letters.keys() else t.encode()
                             for t, i in self._first.get_vocab(with_added_tokens=True).items()}
        names = [self._second.id_to_piece(i) for i in range(self._second.get_piece_size())]
        self._second_bytes = [bytes([int(n[3:5], 16)]) if self._second.is_byte(i) else n.replace("▁", " ").encode()
                              for i, n in enumerate(names)]
        self._space = self._second.piece_to_id("▁")
        self._cuts = not any(re.search("[^▁]▁", n) for n in names)
        self.dtype = np.dtype("<u2" if max(len(names), max(self._first_bytes) + 1) <= 1 << 16 else "<u4")
        self._known: dict[str, Piece | None] = {}
        self._letters = 0

    def cut(self, text: str) -> list[str]:
        """Pieces of a text, each without the space before it."""
        if not self._cuts:
            return [text]
        if _PLAIN.search(text) is None and text[:1] != " ":
            return text.split(" ")
        return [piece[1:] for piece in _CUT.split(" " + text)]

    def _align(self, pieces: list[str]) -> Iterator[Piece | None]:
        first = [e.ids for e in self._first.encode_batch_fast([" " + p for p in pieces], add_special_tokens=False)]
        second = self._second.encode(pieces, num_threads=1)
        # the tokenizer adds a space before each text, but not to an empty one
        second = [ids if p else [self._space] for p, ids in zip(pieces, second)]
        sound = []
        for p, a, b in zip(pieces, first, second):
            whole = (" " + p).encode()
            sound.append(b"".join(map(self._first_bytes.__getitem__, a)) == whole
                         == b"".join(map(self._second_bytes.__getitem__, b)))
        a_ids = [i for ids, ok in zip(first, sound) if ok for i in ids]
        b_ids = [i for ids, ok in zip(second, sound) if ok for i in ids]
        a_end = np.cumsum([len(self._first_bytes[i]) for i in a_ids], dtype=np.int64)
        b_end = np.cumsum([len(self._second_bytes[i]) for i in b_ids], dtype=np.int64)
        a_group, b_group = group_ends(a_end, b_end) if a_ids else (a_end, b_end)
        # positions after the last token of each group
        a_to = (np.flatnonzero(np.diff(a_group, append=-1)) + 1).tolist()
        b_to = (np.flatnonzero(np.diff(b_group, append=-1)) + 1).tolist()
        a_text, b_text = list(map(str, a_ids)), list(map(str, b_ids))
        group = a_at = b_at = 0
        for a, b, ok in zip(first, second, sound):
            if not ok:
                yield None
                continue
            groups, links, end = [], [], a_at + len(a)
            while a_at < end:
                to, other = a_to[group], b_to[group]
                groups.append(f"{','.join(a_text[a_at:to])}|{','.join(b_text[b_at:other])}")
                links += a_ids[to - 1], b_ids[other - 1]
                a_at, b_at, group = to, other, group + 1
            yield Piece(";".join(groups), len(a), len(b), np.array(links, self.dtype).tobytes())

    def align(self, texts: list[str | None]) -> Iterator[Piece | None]:
        """The aligned tokens of each text; None for null, empty and lossy texts."""
        cut = [self.cut(t) if t else [] for t in texts]
        if self._letters > MOST_LETTERS:
            self._known.clear()
            self._letters = 0
        new = list(set().union(*cut).difference(self._known))
        self._known.update(zip(new, self._align(new)))
        self._letters += sum(map(len, new))
        for pieces in cut:
            found = list(map(self._known.__getitem__, pieces))
            if not found or None in found:
                yield None
            else:
                groups, first, second, links = zip(*found)
                yield Piece(";".join(groups), sum(first), sum(second), b"".join(links))


@lru_cache(1)
def aligner(folder: str) -> Aligner:
    """One aligner for all tasks of a Python worker."""
    return Aligner(folder)


def aligned_tokens(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", folder: str | None = None) -> DataFrame:
    """The groups of tokens that both tokenizers of ``folder`` end together, one row per document.

    ``groups`` reads like ``a1,a2|b1;a3|b2,b3``, with the ids of the byte-level tokenizer before
    each bar; ``n_a`` and ``n_b`` count the tokens, and ``links`` packs the last id of each side
    for every group.  ``folder`` is that of ``TOKENIZER_DIR`` by default.  Null and empty texts,
    and texts that a tokenizer can't give back byte for byte, have no tokens.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    source = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("_text"))
    schema = f"id {source.schema['id'].dataType.simpleString()}, n_a bigint, n_b bigint, groups string, links binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = Piece("", 0, 0, b"")
        for batch in small_batches(batches, "_text"):
            found = [p or none for p in aligner(folder).align(batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([p.n_first for p in found], pa.int64()),
                 pa.array([p.n_second for p in found], pa.int64()), pa.array([p.groups for p in found], pa.string()),
                 pa.array([p.links for p in found], pa.binary())], names=["id", "n_a", "n_b", "groups", "links"])

    return source.mapInArrow(run, schema)


def _pairs(column: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """All links of a batch as 64-bit numbers, and the row of each."""
    found = column.to_pylist()
    ids = np.frombuffer(b"".join(found), dtype).astype(np.int64).reshape(-1, 2)
    return ids[:, 0] << 32 | ids[:, 1], np.repeat(np.arange(len(found)), [len(x) // (2 * dtype.itemsize) for x in found])


def pair_counts(links: DataFrame, dtype: np.dtype) -> DataFrame:
    """How often each ``pair`` of ids is linked (``n``), and whether no other pair with the
    same second id is linked more often (``best``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def rows() -> pa.RecordBatch:
            pairs, n = np.unique(np.concatenate([*held, np.empty(0, np.int64)]), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n, pa.int64())], names=["pair", "n"])

        for batch in small_batches(batches, "links"):
            held.append(_pairs(batch.column(0), dtype)[0])
            if sum(map(len, held)) > HELD:
                yield rows()
                held.clear()
        yield rows()

    counts = links.select("links").mapInArrow(run, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = computed_once(counts.withColumn("second", F.col("pair").bitwiseAND((1 << 32) - 1)))
    most = counts.groupBy("second").agg(F.max("n").alias("most"))
    return counts.join(most, "second").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def _frequent_from(counts: DataFrame, most: int) -> int:
    """The smallest power of two that at most ``most`` pairs reach with their counts."""
    sizes = counts.groupBy(F.length(F.bin("n")).alias("bits")).count().orderBy(F.desc("bits")).collect()
    total, least = 0, 1 << 62
    for row in sizes:
        total += row["count"]
        if total > most:
            break
        least = 1 << (row["bits"] - 1)
    return least


def token_alignment(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", folder: str | None = None,
                    frequent: int = FREQUENT) -> DataFrame:
    """How well the two tokenizations of each document fit the corpus, one row per document.

    Columns are the id, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links that are
    the most frequent of their second id), ``count_sum`` (the counts of all links added up) and
    ``groups_sha256`` (of ``groups`` in :func:`aligned_tokens`, empty without tokens).  Repeated
    rows count each time, other columns are ignored, and an empty table gives an empty one.

    Counts of the most frequent pairs, ``frequent`` at most, are sent to every task.  Links of
    rarer pairs are joined with their counts.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    dtype = aligner(folder).dtype
    aligned = aligned_tokens(docs, doc_id, text, folder)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    base = computed_once(aligned.select("id", "n_a", "n_b", digest.alias("groups_sha256"), "links"))
    base = base.withColumn("row", F.monotonically_increasing_id())
    counts = computed_once(pair_counts(base, dtype))
    least = _frequent_from(counts, frequent)
    top = counts.filter(F.col("n") >= least).orderBy("pair").toArrow()
    pairs, n, best = (top.column(c).to_numpy() for c in ("pair", "n", "best"))

    def places(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(pairs, found), max(len(pairs) - 1, 0))
        return at, pairs[at] == found if len(pairs) else np.zeros(len(found), bool)

    def add_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "links"):
            found, row = _pairs(batch.column("links"), dtype)
            at, known = places(found)
            at, of = at[known], row[known]
            total, good = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            np.add.at(total, of, n[at])
            np.add.at(good, of, best[at])
            rest = batch.drop_columns(["links"])
            yield pa.RecordBatch.from_arrays(
                [*rest.columns, pa.array(np.bincount(row, minlength=len(batch)), pa.int64()), pa.array(good),
                 pa.array(total)], names=[*rest.schema.names, "n_links", "n_best", "count_sum"])

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "links"):
            found, row = _pairs(batch.column("links"), dtype)
            left = ~places(found)[1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(batch.column("row").to_numpy()[row[left]]), pa.array(found[left])], names=["row", "pair"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in base.drop("links").schema.fields)
    scored = base.mapInArrow(add_frequent, f"{fields}, n_links bigint, n_best bigint, count_sum bigint")
    if not counts.filter(F.col("n") < least).isEmpty():
        more = (base.select("row", "links").mapInArrow(rare, "row bigint, pair bigint").join(counts, "pair")
                .groupBy("row").agg(F.sum("n").alias("_sum"), F.count_if("best").alias("_best")))
        scored = (scored.join(more, "row", "left")
                  .withColumn("n_best", F.col("n_best") + F.coalesce("_best", F.lit(0)))
                  .withColumn("count_sum", F.col("count_sum") + F.coalesce("_sum", F.lit(0))))
    return scored.select(F.col("id").alias(doc_id), "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links",
                         "n_best", "count_sum", "groups_sha256")
