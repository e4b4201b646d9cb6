"""Pack documents into token sequences of fixed length by the sum-of-squares rule.

Each document goes to the open sequence whose new fill level keeps the squared counts of
sequences per level smallest.  Levels stay evenly used, so later documents of any size
find a sequence that they complete.  Every task packs the documents it reads, without a
shuffle, and closes all its sequences at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.subwords import encoder, tokenizer_path, utf8
from quarry.llm.words import small_batches

END_ID = 2
MOST_OPEN = 2048


class Piece(NamedTuple):
    """Consecutive tokens of one document."""

    doc_id: Any
    start: int
    ids: bytes
    doc_tokens: int

    def cut(self, tokens: int) -> tuple[Piece, Piece]:
        return (self._replace(ids=self.ids[:4 * tokens]),
                self._replace(ids=self.ids[4 * tokens:], start=self.start + tokens))


class Packer:
    """Open sequences by fill level, and the rows of closed ones."""

    def __init__(self, size: int, first_id: int) -> None:
        self.size, self.next_id = size, first_id
        self.counts = np.zeros(2 * size, np.int64)   # open sequences by level; full ones count nothing
        self.open: dict[int, list[list[Piece]]] = {}
        self.rows: list[tuple] = []

    def close(self, pieces: list[Piece]) -> None:
        at = 0
        for p in pieces:
            self.rows.append((p.doc_id, p.start, len(p.ids) // 4, p.ids, p.doc_tokens, self.next_id, at))
            at += len(p.ids) // 4
        self.next_id += 1

    def add(self, piece: Piece) -> None:
        while len(piece.ids) >= 4 * self.size:
            whole, piece = piece.cut(self.size)
            self.close([whole])
        n = len(piece.ids) // 4
        if not n:
            return
        # change in the sum of squares when a sequence moves from level h to level h + n
        levels = self.counts[:self.size - n + 1]
        change = 2 * (self.counts[n:self.size + 1] - levels)
        change[:-1] += 1                             # a full sequence leaves the sum
        change[levels == 0] = 4 * MOST_OPEN
        change[0] = 2 * self.counts[n]               # a new sequence
        level = int(change.argmin())
        pieces = self.open[level].pop() if level else []
        self.counts[level] -= level > 0
        pieces.append(piece)
        if level + n == self.size:
            self.close(pieces)
        else:
            self.open.setdefault(level + n, []).append(pieces)
            self.counts[level + n] += 1
            if self.counts.sum() > MOST_OPEN:
                self.fill_up()

    def fill_up(self) -> list[Piece]:
        """Complete the fullest open sequences with the contents of the emptiest, cutting
        documents where needed. Returns the pieces that are left, under one sequence."""
        rest = [pieces for level in sorted(self.open) for pieces in self.open[level]]
        self.open.clear()
        self.counts[:] = 0
        spare: list[Piece] = []
        while rest:
            pieces = rest.pop()
            room = self.size - sum(len(p.ids) for p in pieces) // 4
            while room and (spare or rest):
                if not spare:
                    spare = rest.pop(0)
                piece = spare.pop()
                if len(piece.ids) > 4 * room:
                    piece, later = piece.cut(room)
                    spare.append(later)
                pieces.append(piece)
                room -= len(piece.ids) // 4
            if room:
                spare = pieces
                break
            self.close(pieces)
        if spare:
            level = sum(len(p.ids) for p in spare) // 4
            self.open[level], self.counts[level] = [spare], 1
        return spare

    def finish(self) -> None:
        """Close everything; the last pieces make sequences of powers of two, without padding."""
        left = self.fill_up()[::-1]
        while left:
            total = sum(len(p.ids) for p in left) // 4
            room = 1 << (total.bit_length() - 1)
            pieces = []
            while room:
                piece = left.pop()
                if len(piece.ids) > 4 * room:
                    piece, later = piece.cut(room)
                    left.append(later)
                pieces.append(piece)
                room -= len(piece.ids) // 4
            self.close(pieces)


def pack_documents(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", size: int = 4096,
                   tokenizer: str | None = None) -> DataFrame:
    """One row per piece: ``doc_id``, ``start``, ``length``, ``ids``, ``doc_tokens``, ``sequence_id``, ``offset``.

    A document is its subword ids and an end id.  ``ids`` holds the piece as packed
    little-endian unsigned 32-bit numbers, ``start`` counts the document's tokens before
    it, and ``offset`` those of the sequence.  Sequences have ``size`` tokens, apart from a
    few per task that have a smaller power of two.  A null or empty text is the end id
    alone; repeated rows and null ids are packed like any other.
    """
    path = tokenizer or tokenizer_path()
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    end = np.array([END_ID], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(size, TaskContext.get().partitionId() << 32)
        id_type = None

        def packed() -> pa.RecordBatch:
            columns = list(zip(*packer.rows))
            packer.rows = []
            types = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in small_batches(batches, "text"):
            id_type = batch.schema.field("doc_id").type
            encoded = encoder(path).encode(utf8(batch.column("text")))
            for key, ids in zip(batch.column("doc_id").to_pylist(), encoded):
                packer.add(Piece(key, 0, ids + end, len(ids) // 4 + 1))
            if packer.rows:
                yield packed()
        packer.finish()
        if packer.rows:
            yield packed()

    return source.mapInArrow(run, f"doc_id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, "
                                  "sequence_id bigint, offset bigint")
