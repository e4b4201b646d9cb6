"""Groups of documents whose texts are equal but for white space.

Every input partition counts the fingerprints of its texts in counting quotient filters, cut
into sections by the highest bits.  Merged by section, they tell which fingerprints occur more
than once.  Only texts with such a fingerprint are compared byte by byte, by grouping on the
text itself; copies within a partition are counted before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm import quotient_filter
from quarry.session import computed_once

SPACES = " \t\n\x0b\x0c\r"
SECTION = 1 << 20  # fingerprints that a merged section holds on average, at most
HELD = 1 << 22     # fingerprints that a task holds before it writes its filters
MARKS = 1 << 20    # rows of the broadcast table of repeated fingerprints, at most


def _bare(text: str) -> Column:
    return F.translate(F.coalesce(F.col(text), F.lit("")), SPACES, "")


def repeated_fingerprints(rows: DataFrame, total: int) -> DataFrame:
    """Column ``fingerprint``: those that occur more than once among ``total`` rows."""
    top = min((total // SECTION).bit_length(), 31)
    width = 64 - top

    def filters(found: list[np.ndarray]) -> pa.RecordBatch:
        values, counts = quotient_filter.count(np.concatenate(found))
        section = (values >> np.uint64(width)).astype(np.int64) if top else np.zeros(len(values), np.int64)
        cuts = [0, *(np.flatnonzero(section[1:] != section[:-1]) + 1).tolist(), len(values)]
        low = values & np.uint64((1 << width) - 1)
        packed = [quotient_filter.pack(low[a:b], counts[a:b], width) for a, b in zip(cuts, cuts[1:])]
        return pa.RecordBatch.from_arrays(
            [pa.array(section[cuts[:-1]], pa.int64()), pa.array(packed, pa.binary())], names=["section", "filter"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for batch in batches:
            if len(batch):
                found.append(batch.column(0).to_numpy().view(np.uint64))
                held += len(batch)
            if held >= HELD:
                yield filters(found)
                found, held = [], 0
        if held:
            yield filters(found)

    def merge(table: pa.Table) -> pa.Table:
        values, counts = quotient_filter.merge(table.column("filter").to_pylist(), width)
        high = np.uint64(table.column("section")[0].as_py() << width)
        return pa.table({"fingerprint": (values[counts > 1] | high).view(np.int64)})

    return (rows.select("fingerprint").mapInArrow(count, "section bigint, filter binary")
            .groupBy("section").applyInArrow(merge, "fingerprint bigint"))


def _marks(fingerprints: DataFrame) -> DataFrame:
    """The low bits of fingerprints as a bit set of at most ``MARKS`` rows of 64 bits."""
    bit = F.expr("shiftleft(1L, cast(fingerprint & 63 AS int))")
    return (fingerprints.groupBy((F.shiftright("fingerprint", 6).bitwiseAND(MARKS - 1)).alias("mark"))
            .agg(F.bit_or(bit).alias("bits")))


def copy_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if they are identical without ASCII white space.  A null text is empty,
    and empty texts equal each other.  The row with the longest original text is kept, then
    the one with the smallest id; rows without an id come last.  Rows that share an id and a
    text are kept or dropped together.  Texts of any length are compared whole.  Other
    columns are ignored.

    The broadcast table of repeated fingerprints has a fixed size.  When billions repeat, it
    lets more single texts through to the comparison, which then finds that they are alone.
    """
    full, bare = F.coalesce(F.col(text), F.lit("")), _bare(text)
    rows = computed_once(docs.select(F.col(doc_id).alias("id"), F.length(full).alias("n_chars"),
                                     F.xxhash64(bare).alias("fingerprint"), F.sha2(bare, 256).alias("digest")))
    marks = computed_once(_marks(repeated_fingerprints(rows, rows.count())))
    texts = docs.select(F.col(doc_id).alias("id"), F.length(full).alias("n_chars"), bare.alias("bare"))
    texts = texts.withColumn("fingerprint", F.xxhash64("bare"))
    suspects = texts.join(
        F.broadcast(marks), (F.shiftright("fingerprint", 6).bitwiseAND(MARKS - 1) == F.col("mark"))
        & F.expr("shiftright(bits, cast(fingerprint & 63 AS int)) & 1 = 1"))
    groups = (suspects.groupBy("bare")
              .agg(F.count(F.lit(1)).alias("size"),
                   F.min(F.struct(-F.col("n_chars"), F.col("id").isNull(), F.col("id").alias("id"))).alias("first"))
              .filter("size > 1")
              .select(F.sha2("bare", 256).alias("digest"), "size", F.col("first.id").alias("first")))
    single = F.col("size").isNull()
    keep = F.when(single, F.col("id")).otherwise(F.col("first"))
    return rows.join(groups, "digest", "left").select(
        F.col("id").alias(doc_id), keep.alias("keep_id"), F.coalesce("size", F.lit(1)).alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of :func:`copy_groups`, all columns unchanged."""
    gone = copy_groups(docs, doc_id, text).filter("NOT kept").select(
        F.col(doc_id).alias("_gone_id"), F.col("text_sha256").alias("_gone_text"))
    same = docs[doc_id].eqNullSafe(gone["_gone_id"]) & (F.sha2(_bare(text), 256) == gone["_gone_text"])
    return docs.join(gone, same, "left_anti")
