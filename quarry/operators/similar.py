"""The most similar other vectors of every vector, by dot product.

Vectors are dealt into cells of near ones.  Every vector is compared with the cells that
promise the largest products.  How many these must be is measured: for some vectors, the
true result is found by full search, and the cells that hold it are counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranking import top_n_per_group
from quarry.session import computed_once

CELL = 2000          # vectors that a cell should hold
MOST_CELLS = 4096
FITTED = 50_000      # vectors that the cells are fitted on
TRIED = 200          # vectors whose true result is searched in full
FOUND = 0.985        # part of these results that the visited cells must hold
BLOCK = 8192         # vectors of each side that one task compares at a time


class Cells(NamedTuple):
    """Centres of the cells, the greatest squared length, and how many vectors each cell holds."""

    centres: np.ndarray
    longest: float
    held: np.ndarray
    visits: int = 1

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each vector.  One more number makes all vectors equally long, so that near means a large product."""
        rest = np.sqrt(np.maximum(self.longest - np.einsum("ij,ij->i", vectors, vectors), 0))
        near = np.column_stack([vectors, rest]) @ self.centres.T - 0.5 * np.einsum("ij,ij->i", self.centres, self.centres)
        return near.argmax(axis=1)

    def order(self, vectors: np.ndarray) -> np.ndarray:
        """All cells for each vector, the one with the largest expected product first."""
        return np.argsort(-(vectors @ self.centres[:, :-1].T), axis=1, kind="stable")

    def visited(self, vectors: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cells to visit: ``visits`` for each row, or more until they hold ``least`` vectors."""
        order = self.order(vectors)
        before = np.cumsum(self.held[order], axis=1) - self.held[order]
        row, place = np.nonzero((np.arange(order.shape[1]) < self.visits) | (before < least))
        return row, order[row, place]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _largest(asked: np.ndarray, vectors: np.ndarray, nodes: np.ndarray, n: int) -> tuple[np.ndarray, ...]:
    """Row of ``asked``, node and product of the ``n`` largest products of each row, ties included."""
    found = []
    n = min(n, len(nodes))
    for at in range(0, len(asked), 512):
        products = asked[at:at + 512] @ vectors.T
        row, column = np.nonzero(products >= np.partition(products, -n, axis=1)[:, -n, None])
        found.append((row + at, nodes[column], products[row, column]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _fit(classes: DataFrame, cell: int, n: int) -> tuple[Cells, DataFrame]:
    """Cells for ``classes`` (``node``, ``vector``), and the classes with their ``cell``."""
    sc = classes.sparkSession.sparkContext
    size, longest = classes.agg(F.count(F.lit(1)), F.max(F.expr("aggregate(vector, 0D, (s, x) -> s + x * x)"))).first()
    wanted = min(-(-size // cell), MOST_CELLS)
    dims = len(classes.first()["vector"])
    centres = np.zeros((1, dims + 1))
    if wanted > 1:
        level = F.expr(f"array(sqrt(greatest({longest!r}D - aggregate(vector, 0D, (s, x) -> s + x * x), 0D)))")
        some = classes.orderBy(F.xxhash64("node")).limit(FITTED).select(array_to_vector(F.concat("vector", level)).alias("features"))
        centres = np.array(KMeans(k=wanted, maxIter=8, seed=1).fit(computed_once(some)).clusterCenters())
    cells = Cells(centres, longest, np.zeros(len(centres), np.int64))
    shared = sc.broadcast(cells)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared.value.home(_matrix(batch.column("vector"))).astype(np.int32))],
                                                 names=["node", "vector", "cell"])

    placed = computed_once(classes.select("node", "vector").mapInArrow(place, "node bigint, vector array<double>, cell int"))
    for row in placed.groupBy("cell").count().collect():
        cells.held[row["cell"]] = row["count"]

    tried = placed.orderBy(F.xxhash64("node", F.lit(1))).limit(TRIED).collect()
    asked = sc.broadcast(np.array([r["vector"] for r in tried]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                row, at, score = _largest(asked.value, _matrix(batch.column("vector")), np.arange(batch.num_rows), n)
                yield pa.record_batch({"row": row, "cell": batch.column("cell").take(pa.array(at)), "score": score})

    true = top_n_per_group(placed.mapInArrow(search, "row bigint, cell int, score double"), ["row"], [F.desc("score")], n).collect()
    places = np.argsort(cells.order(asked.value), axis=1)
    needed = np.sort([places[r["row"], r["cell"]] for r in true])
    return cells._replace(visits=int(needed[int(np.ceil(FOUND * len(needed))) - 1]) + 1), placed


def _compared(cells: Cells, placed: DataFrame, n: int, kind: str = "double") -> DataFrame:
    """``asker``, ``node`` and ``score``: the ``n`` largest products of every class in the cells it visits.

    Every vector travels to many cells, as numbers of the type ``kind`` that it was given in."""
    sc = placed.sparkSession.sparkContext
    shared = sc.broadcast(cells)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(cells.held), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                visited = shared.value.visited(_matrix(batch.column("vector").slice(at, 1024)), n)[1]
                total += np.bincount(visited, minlength=len(total))
        yield pa.record_batch({"cell": np.arange(len(total)), "n": total})

    visitors = np.zeros(len(cells.held), np.int64)
    for row in placed.select("vector").mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        visitors[row["cell"]] = row["n"]
    # visitors and members of a cell are dealt into blocks, and every two blocks meet in one group
    blocks = sc.broadcast((np.maximum(-(-visitors // BLOCK), 1), np.maximum(-(-cells.held // BLOCK), 1)))

    def deal(asking: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, other = blocks.value if asking else blocks.value[::-1]
            for whole in batches:
                for at in range(0, whole.num_rows, 256):
                    batch = whole.slice(at, 256)
                    if asking:
                        row, cell = shared.value.visited(_matrix(batch.column("vector")), n)
                    else:
                        row, cell = np.arange(batch.num_rows), batch.column("cell").to_numpy()
                    mine = batch.column("deal").to_numpy()[row] % own[cell]
                    for k in range(int(other[cell].max())):
                        used = np.flatnonzero(other[cell] > k)
                        sides = [mine[used], np.full(len(used), k)]
                        take = pa.array(row[used])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(cell[used].astype(np.int32)), *(pa.array(x) for x in (sides if asking else sides[::-1])),
                             batch.column("node").take(take), batch.column("vector").take(take)],
                            names=["cell", "visitors", "members", "node", "vector"])

        dealt = placed.select("node", F.col("vector").cast(f"array<{kind}>"), "cell", F.expr("xxhash64(node) & 9223372036854775807").alias("deal"))
        return dealt.mapInArrow(run, f"cell int, visitors bigint, members bigint, node bigint, vector array<{kind}>")

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        row, node, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        if left.num_rows and right.num_rows:
            row, node, score = _largest(_matrix(left.column("vector").combine_chunks()), _matrix(right.column("vector").combine_chunks()),
                                        right.column("node").to_numpy(), n)
        return pa.table({"asker": left.column("node").to_numpy()[row], "node": node, "score": score})

    key = ["cell", "visitors", "members"]
    found = (deal(True).groupBy(*key).cogroup(deal(False).groupBy(*key))
             .applyInArrow(compare, "asker bigint, node bigint, score double"))
    return top_n_per_group(found, ["asker"], [F.desc("score"), F.col("node")], n).drop("rank")


def most_similar(vectors: DataFrame, k: int = 10, id_col: str = "vec_id", vec_col: str = "embedding", cell: int = CELL) -> DataFrame:
    """For every vector, the ``k`` others with the largest dot products: id, ``neighbor_id``, ``score`` and ``rank``.

    Nearly all true pairs are found (at least 95% are expected), and every vector gets ``k``
    rows, or all others if fewer.  Equal scores go by ``neighbor_id``.  Only vectors of equal
    length are compared; each length is searched on its own.  Rows with a null id and vectors
    that are null, empty, or hold a null or a number that isn't finite are left out.  Of rows
    that share an id, one counts.  Equal vectors are searched once.
    """
    fine = f"size(`{vec_col}`) > 0 and forall(`{vec_col}`, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    rows = computed_once(vectors.filter(F.col(id_col).isNotNull() & F.expr(fine)).groupBy(F.col(id_col).cast("bigint").alias("id"))
                         .agg(F.min(F.col(vec_col).cast("array<double>")).alias("vector")))
    kind = "float" if dict(vectors.dtypes)[vec_col] == "array<float>" else "double"
    result = vectors.sparkSession.createDataFrame([], f"`{id_col}` bigint, neighbor_id bigint, score double, rank int")
    for length in sorted(r[0] for r in rows.select(F.size("vector")).distinct().collect()):
        own = rows.filter(F.size("vector") == length)
        # of equal vectors, only the smallest ids can be among the results
        firsts = top_n_per_group(own, ["vector"], [F.col("id")], k + 1)
        members = computed_once(firsts.withColumn("node", F.expr("min(id) over (partition by vector)")).select("node", "id", "vector"))
        cells, placed = _fit(members.filter("id = node").select("node", "vector"), cell, k + 1)
        near = _compared(cells, placed, k + 1, kind).join(members.select("node", F.col("id").alias("neighbor_id")), "node")
        near = top_n_per_group(near, ["asker"], [F.desc("score"), F.col("neighbor_id")], k + 1).select("asker", "neighbor_id", "score")
        named = own.join(members.filter("id = node").select("vector", F.col("node").alias("asker")), "vector").select("id", "asker")
        pairs = named.join(near, "asker").filter("id != neighbor_id")
        result = result.union(top_n_per_group(pairs, ["id"], [F.desc("score"), F.col("neighbor_id")], k)
                              .select("id", "neighbor_id", "score", "rank"))
    return result
