"""Approximate nearest neighbours by cosine, with multiprobe p-stable hashing.

Vectors of length 1 are projected on random directions, and each projection is cut into
slots of equal width.  A bucket is one slot per direction.  How far a near vector lies
from a query in each projection is normally distributed, so every bucket around the query
has a known chance to hold it.  Queries visit buckets in the order of that chance until
enough of it is covered.  Candidates of all tables are compared by their exact cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranking import top_n_per_group
from quarry.session import computed_once

TABLES = 4
WIDTH = 1.5
BUCKET = 1000        # vectors that a bucket should hold on average
CROWD = 20_000       # larger buckets are dealt into parts
COVERED = 0.97       # chance to visit a near vector's bucket in some table
SAMPLE = 64
BLOCK = 1024
MOST_BUCKETS = 4096
_NEEDED = 1 - (1 - COVERED) ** (1 / TABLES)  # the same chance for one table
_REACH = 3

_GRID = np.linspace(-8, 8, 4001)
_NORMAL = np.array([0.5 * (1 + math.erf(x / math.sqrt(2))) for x in _GRID])


class Hashing(NamedTuple):
    """Directions and shifts of every table, and the distance at which neighbours are expected."""

    directions: np.ndarray   # tables, dimensions, hashes
    shifts: np.ndarray
    distance: float

    def slots(self, vectors: np.ndarray, table: int) -> np.ndarray:
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return (unit @ self.directions[table] + self.shifts[table]) / WIDTH


def _names(slots: np.ndarray) -> np.ndarray:
    """A 64-bit name for each bucket."""
    name = np.full(slots.shape[:-1], 17, np.uint64)
    for k in range(slots.shape[-1]):
        name = (name ^ slots[..., k].astype(np.int64).astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        name ^= name >> np.uint64(29)
    return name.astype(np.int64)


def _likeliest(at: np.ndarray, distance: float) -> tuple[np.ndarray, np.ndarray]:
    """Chance to hold a neighbour, and slots, of the ``MOST_BUCKETS`` likeliest buckets around a place."""
    home = np.floor(at)
    offsets = np.arange(-_REACH, _REACH + 1)
    chance, slots = np.ones(1), np.zeros((1, 0))
    for place, slot in zip(at - home, home):
        edges = (np.append(offsets, _REACH + 1) - place) * WIDTH / distance
        step = np.diff(np.interp(edges, _GRID, _NORMAL))
        chance = (chance[:, None] * step).ravel()
        slots = np.column_stack([np.repeat(slots, len(offsets), 0), np.tile(slot + offsets, len(slots))])
        # the best buckets have the best beginnings
        best = np.argsort(-chance, kind="stable")[:MOST_BUCKETS]
        chance, slots = chance[best], slots[best]
    return chance, slots


def buckets_to_visit(hashing: Hashing, query: np.ndarray, table: int) -> np.ndarray:
    """Names of the likeliest buckets for a neighbour of one query, best first."""
    chance, slots = _likeliest(hashing.slots(query[None], table)[0], hashing.distance)
    return _names(slots[:int(np.searchsorted(np.cumsum(chance), _NEEDED)) + 1])


def hashes_for(size: int, distance: float) -> int:
    """Hashes that leave about ``BUCKET`` of ``size`` vectors in a bucket, or as many as the visits allow.

    With more hashes, the list of buckets to visit would end before the chance ``COVERED`` is
    reached.  With fewer, buckets are larger and are dealt into parts.
    """
    hashes = max(0, round(math.log(max(size / BUCKET, 1)) / math.log(math.sqrt(2 * math.pi * math.e) / WIDTH)))
    places = np.random.default_rng(2).uniform(size=(24, hashes))
    while hashes and min(_likeliest(place[:hashes], distance)[0].sum() for place in places) < _NEEDED:
        hashes -= 1
    return hashes


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _best(queries: np.ndarray, vectors: np.ndarray, nodes: np.ndarray, n: int) -> tuple[np.ndarray, ...]:
    """Place of the query, node and exact cosine of each query's ``n`` nearest vectors."""
    found = []
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    for at in range(0, len(queries), 256):
        part = queries[at:at + 256]
        cosines = part @ vectors.T / np.sqrt(np.einsum("ij,ij->i", part, part))[:, None] / norms
        least = np.partition(cosines, -min(n, len(nodes)), axis=1)[:, -min(n, len(nodes))]
        row, column = np.nonzero(cosines >= least[:, None])
        found.append((row + at, nodes[column], cosines[row, column]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _exhaustive(queries: list, classes: DataFrame, n: int) -> DataFrame:
    """``query_id``, ``node`` and ``score`` of the nearest classes for a block of query rows."""
    ids = np.array([r["query_id"] for r in queries])
    shared = classes.sparkSession.sparkContext.broadcast(np.array([r["vector"] for r in queries], np.float64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                row, node, score = _best(shared.value, _matrix(batch.column("vector")), batch.column("node").to_numpy(), n)
                yield pa.record_batch({"query_id": ids[row], "node": node, "score": score})

    found = classes.select("node", "vector").mapInArrow(run, "query_id bigint, node bigint, score double")
    return top_n_per_group(found, ["query_id"], [F.desc("score"), F.col("node")], n).drop("rank")


def _fit(classes: DataFrame, queries: DataFrame, n: int) -> Hashing:
    """Hashing for the number of vectors, and the distance of neighbours of a few queries."""
    sample = queries.orderBy(F.xxhash64("query_id")).limit(SAMPLE).collect()
    last = _exhaustive(sample, classes, n).groupBy("query_id").agg(F.min("score").alias("score")).collect()
    distances = [math.sqrt(max(2 - 2 * r["score"], 0)) for r in last]
    distance = max(float(np.quantile(distances, 0.8)), 1e-3)
    hashes = hashes_for(classes.count(), distance)
    rng = np.random.default_rng(1)
    dimensions = len(sample[0]["vector"])
    return Hashing(rng.normal(size=(TABLES, dimensions, hashes)), rng.uniform(0, WIDTH, (TABLES, hashes)), distance)


def _candidates(classes: DataFrame, queries: DataFrame, hashing: Hashing, n: int) -> DataFrame:
    shared = classes.sparkSession.sparkContext.broadcast(hashing)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in range(TABLES if batch.num_rows else 0):
                names = _names(np.floor(shared.value.slots(_matrix(batch.column("vector")), t)))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(names), t, np.int32)), pa.array(names), *batch.columns],
                                                 names=["table", "bucket", "node", "vector"])

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector")) if batch.num_rows else []
            for t in range(TABLES):
                for i, vector in enumerate(vectors):
                    names = buckets_to_visit(shared.value, vector, t)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(names), t, np.int32)), pa.array(names),
                         *(c.take(pa.array(np.full(len(names), i))) for c in batch.columns)],
                        names=["table", "bucket", "query_id", "vector"])

    kind = dict(classes.dtypes)["vector"]
    rows = classes.select("node", "vector").mapInArrow(index, f"table int, bucket bigint, node bigint, vector {kind}")
    probes = queries.select("query_id", "vector").mapInArrow(
        probe, f"table int, bucket bigint, query_id bigint, vector {kind}")
    parts = computed_once(rows.groupBy("table", "bucket").count()
                          .select("table", "bucket", F.ceil(F.col("count") / CROWD).alias("parts")))
    rows = (rows.join(parts, ["table", "bucket"])
            .select("table", "bucket", F.expr("pmod(xxhash64(node), parts)").alias("part"), "node", "vector"))
    probes = (probes.join(parts.toDF("table", "bucket", "dealt"), ["table", "bucket"])
              .select("table", "bucket", F.expr("explode(sequence(0L, dealt - 1))").alias("part"), "query_id", "vector"))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "node": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64())})
        row, node, score = _best(_matrix(left.column("vector").combine_chunks()), _matrix(right.column("vector").combine_chunks()),
                                 right.column("node").to_numpy(), n)
        return pa.table({"query_id": left.column("query_id").to_numpy()[row], "node": node, "score": score})

    key = ["table", "bucket", "part"]
    return (probes.groupBy(*key).cogroup(rows.groupBy(*key))
            .applyInArrow(compare, "query_id bigint, node bigint, score double")
            .groupBy("query_id", "node").agg(F.max("score").alias("score")))


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 5, vec_id: str = "vec_id",
                       embedding: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows found for every row where ``is_query`` holds, itself left out.

    Columns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the cosine in double
    precision; equal scores go by ``vec_id``.  If there are fewer than ``k`` other vectors,
    all are returned.  Rows with a null id and vectors that are null, zero, of another
    length than most, or hold a null or non-finite number take no part.  Equal vectors
    are indexed once.  Repeated ids count once for each different vector.
    """
    fine = F.expr(f"forall(`{embedding}`, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) "
                  f"and exists(`{embedding}`, x -> x != 0)")
    rows = (vectors.select(F.col(vec_id).cast("bigint").alias("vec_id"), F.col(embedding).alias("vector"),
                           F.coalesce(is_query, F.lit(False)).alias("asks")).filter("vec_id is not null").filter(fine))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    empty = vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    if usual is None:
        return empty
    rows = rows.filter(F.size("vector") == usual["n"])
    # of equal vectors, only the smallest ids can be among the nearest
    firsts = top_n_per_group(rows.select("vec_id", "vector").distinct(), ["vector"], [F.col("vec_id")], k + 1)
    classes = computed_once(firsts.groupBy("vector").agg(F.min("vec_id").alias("node"), F.collect_list("vec_id").alias("members")))
    queries = computed_once(rows.filter("asks").select(F.col("vec_id").alias("query_id"), "vector").distinct())
    if queries.isEmpty():
        return empty

    def ranked(found: DataFrame) -> DataFrame:
        near = top_n_per_group(found, ["query_id"], [F.desc("score"), F.col("node")], k + 1).drop("rank")
        members = near.join(classes.select("node", F.explode("members").alias("vec_id")), "node").filter("vec_id != query_id")
        return top_n_per_group(members, ["query_id"], [F.desc("score"), F.col("vec_id")], k).select(
            "query_id", "rank", "vec_id", "score")

    result = computed_once(ranked(_candidates(classes, queries, _fit(classes, queries, k), k + 1)))
    # lone queries may have found too few: they are compared with all vectors, block by block
    others = min(k, classes.select(F.explode("members")).count() - 1)
    full = result.groupBy("query_id").count().filter(F.col("count") >= others)
    lone = computed_once(queries.join(full, "query_id", "left_anti"))
    result = result.join(lone, "query_id", "left_anti")
    block = []
    for row in lone.toLocalIterator():
        block.append(row)
        if len(block) == BLOCK:
            result, block = result.union(ranked(_exhaustive(block, classes, k + 1))), []
    return result.union(ranked(_exhaustive(block, classes, k + 1))) if block else result
