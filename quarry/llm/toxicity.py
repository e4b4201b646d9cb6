"""Toxicity by nearest labelled examples, under exact TF-IDF cosine.

A bounded sample of labelled documents makes the examples, and all their words are terms.
Terms that the two labels use differently weigh more.
The examples lie in an inverted index cut into blocks, with the largest weight of each term
in every block that has it.  A search visits blocks by their best possible cosine, a few at
a time, and stops when no other can hold a nearer example.  The neighbours vote by distance,
and a logistic curve turns votes into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import SPACE, small_batches, split_words
from quarry.operators.ranking import top_n_per_group

BLOCK = 64
FIRST_BLOCKS = 8  # blocks that a search visits at first; each further step takes four times as many
NEIGHBOURS = 15
EXAMPLES = 3000
EVEN_OUT = 5         # added to both rates of a term in a thousand examples, so that rare terms tell little
LEAST_WEIGHT = 1e-3

_BETWEEN = SPACE.copy()
_BETWEEN[:128] = [not chr(i).isalnum() for i in range(128)]


def _terms(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Distinct terms and their counts for each text."""
    words = split_words(texts, space=_BETWEEN)
    return [np.unique(words.hashes[a:b], return_counts=True) for a, b in zip(words.first, words.first[1:])]


def _spread(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of several ranges, one range after the other, and the length of each."""
    size = end - start
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum()), size


class ExampleIndex:
    """Labelled examples as a block-max inverted index, with the calibration of their votes.

    Examples are grouped into blocks, and a cell holds a term's weights in one block.
    """

    def __init__(self, ids: list, toxic: np.ndarray, weight: np.ndarray,
                 documents: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """``weight``: how many labelled documents each example stands for."""
        n = len(ids)
        self.terms, used = np.unique(np.concatenate([t for t, _ in documents] or [np.empty(0, np.uint64)]), return_counts=True)
        self.idf = (np.log((n + 1) / (used + 1)) + 1) * self._telling(toxic, documents)
        vectors = [self.vector(*d) for d in documents]
        told = [i for i in range(n) if len(vectors[i][0])]
        # examples with the same heaviest term lie together, so that few blocks can be near
        told.sort(key=lambda i: (int(vectors[i][0][vectors[i][1].argmax()]), i))
        self.ids, self.toxic, self.weight = [ids[i] for i in told], toxic[told], weight[told]
        self.blocks = -(-len(told) // BLOCK)
        owner = np.repeat(np.arange(len(told)), np.array([len(vectors[i][0]) for i in told], int))
        term = np.concatenate([vectors[i][0] for i in told] or [[]]).astype(int)
        value = np.concatenate([vectors[i][1] for i in told] or [[]])
        order = np.lexsort((owner, term))
        term, self.owner, self.value = term[order], owner[order].astype(np.int32), value[order]
        block = self.owner // BLOCK
        new = np.ones(len(term), bool)
        new[1:] = (term[1:] != term[:-1]) | (block[1:] != block[:-1])
        start = np.flatnonzero(new)
        self.cell_block, self.cell_first = block[start], np.append(start, len(term))
        self.cell_most = np.maximum.reduceat(self.value, start) if len(start) else self.value
        self.first = np.searchsorted(term[start], np.arange(len(self.terms) + 1))
        silent = [i for i in range(n) if not len(vectors[i][0])]
        self.rest = float((weight[silent] @ toxic[silent] + 0.1) / (weight[silent].sum() + 1)) if n else 0.0
        votes = np.array([self.vote(*vectors[i], leave=k)[0] for k, i in enumerate(told)])
        self.slope, self.shift = _logistic(votes, self.toxic, self.weight)

    def _telling(self, toxic: np.ndarray, documents: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """How differently the two labels use each term: the squared log ratio of its rates.

        Without it, a few rude words would be lost among the hundreds that texts share by
        chance.  The least weight keeps every word in the search.
        """
        label = np.repeat(toxic, [len(t) for t, _ in documents]) if documents else toxic
        at = np.searchsorted(self.terms, np.concatenate([t for t, _ in documents] or [self.terms]))
        rates = [1000 * np.bincount(at, own, len(self.terms)) / max(total, 1)
                 for own, total in ((label, toxic.sum()), (~label, (~toxic).sum()))]
        return np.log((rates[0] + EVEN_OUT) / (rates[1] + EVEN_OUT)) ** 2 + LEAST_WEIGHT

    def vector(self, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Known terms of a text and their TF-IDF weights, of length 1."""
        at = np.minimum(np.searchsorted(self.terms, terms), max(len(self.terms) - 1, 0))
        known = self.terms[at] == terms if len(self.terms) else np.zeros(len(terms), bool)
        at = at[known]
        value = (1 + np.log(counts[known])) * self.idf[at]
        return at, value / np.sqrt(value @ value) if len(at) else value

    def nearest(self, terms: np.ndarray, values: np.ndarray, leave: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The exactly nearest examples and their cosines; equal cosines go by place in the index."""
        cells, size = _spread(self.first[terms], self.first[terms + 1])
        values, block = np.repeat(values, size), self.cell_block[cells]
        bounds = np.bincount(block, values * self.cell_most[cells], self.blocks)
        order = np.argsort(-bounds, kind="stable")
        examples, cosines, at, step = np.empty(0, int), np.empty(0), 0, FIRST_BLOCKS
        while at < self.blocks:
            least = cosines[-1] - 1e-12 if len(cosines) == NEIGHBOURS else 0
            open_blocks = order[at:at + step]
            open_blocks = open_blocks[(bounds[open_blocks] > 0) & (bounds[open_blocks] >= least)]
            if not len(open_blocks):
                break
            visited = np.zeros(self.blocks, bool)
            visited[open_blocks] = True
            own = visited[block]
            found, size = _spread(self.cell_first[cells[own]], self.cell_first[cells[own] + 1])
            sums = np.bincount(self.owner[found], np.repeat(values[own], size) * self.value[found], len(self.ids))
            if leave >= 0:
                sums[leave] = 0
            near = np.flatnonzero(sums > max(least, 0))
            examples, cosines = np.append(examples, near), np.append(cosines, sums[near])
            best = np.lexsort((examples, -cosines.round(12)))[:NEIGHBOURS]
            examples, cosines = examples[best], cosines[best]
            at, step = at + step, 4 * step
        return examples, cosines

    def vote(self, terms: np.ndarray, values: np.ndarray, leave: int = -1) -> tuple[float, np.ndarray]:
        """Toxic share of the neighbours, near ones counting more, and the neighbours."""
        examples, cosines = self.nearest(terms, values, leave)
        near = self.weight[examples] / (1.1 - np.minimum(cosines, 1))
        return (float(near @ self.toxic[examples] / near.sum()) if len(near) else self.rest), examples

    def score(self, terms: np.ndarray, counts: np.ndarray) -> tuple[float, list]:
        """Probability of the toxic label and the ids of the three nearest examples."""
        known, values = self.vector(terms, counts)
        if not len(known):
            return self.rest, []
        vote, examples = self.vote(known, values)
        return float(1 / (1 + np.exp(-self.slope * vote - self.shift))), [self.ids[i] for i in examples[:3]]


def _logistic(votes: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve through the votes, lightly held towards votes as they are."""
    line = np.array([6.0, -3.0])
    x = np.stack([votes, np.ones(len(votes))], 1)
    start = line.copy()
    for _ in range(30 if len(votes) else 0):
        p = 1 / (1 + np.exp(-x @ line))
        slope = x.T @ (weight * (toxic - p)) - 0.5 * (line - start)
        line = line + np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + 0.5 * np.eye(2), slope).clip(-2, 2)
        line[0] = max(line[0], 0)
    return float(line[0]), float(line[1])


def fit_examples(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id",
                 label: str = "toxic", most: int = EXAMPLES) -> ExampleIndex:
    """Index of at most ``most`` labelled documents of each label, chosen by a hash of their ids.

    ``labels`` holds ``doc_id`` and ``label`` (1 toxic, 0 not).  Rows with a null in either
    take no part, nor do ids with both labels.
    """
    known = (labels.select(F.col(doc_id).alias("doc_id"), F.col(label).cast("int").alias("toxic")).dropna()
             .groupBy("doc_id").agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("other"))
             .filter("toxic = other").drop("other"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    # hashes beyond these bounds can't be among the smallest, so few rows meet for each label
    near = F.lit(False)
    for value, size in sizes.items():
        bound = min((2 * most + 100) / size, 1.0) * 2.0 ** 64 - 2.0 ** 63
        near |= (F.col("toxic") == value) & (F.xxhash64("doc_id").cast("double") <= bound)
    chosen = top_n_per_group(known.filter(near), ["toxic"], [F.xxhash64("doc_id"), F.col("doc_id")], most).drop("rank")
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(F.broadcast(chosen), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            found = _terms(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("toxic"), pa.array([t.tobytes() for t, _ in found], pa.binary()),
                 pa.array([c.astype(np.int64).tobytes() for _, c in found], pa.binary())],
                names=["doc_id", "toxic", "terms", "counts"])

    kind = source.schema["doc_id"].dataType.simpleString()
    rows = sorted(source.mapInArrow(run, f"doc_id {kind}, toxic int, terms binary, counts binary").collect())
    toxic = np.array([r["toxic"] for r in rows], bool)
    taken = np.bincount(toxic, minlength=2)
    weight = np.array([sizes[r["toxic"]] / taken[r["toxic"]] for r in rows])
    documents = [(np.frombuffer(r["terms"], np.uint64), np.frombuffer(r["counts"], np.int64)) for r in rows]
    return ExampleIndex([r["doc_id"] for r in rows], toxic, weight / max(weight.sum(), 1) * len(rows), documents)


def score_toxicity(docs: DataFrame, index: ExampleIndex, text: str = "text") -> DataFrame:
    """Add ``score`` (probability of the toxic label) and ``evidence`` (ids of the nearest examples).

    A text without any word of the examples, null and empty ones included, gets the toxic share of
    such examples and no evidence.  Input columns with these names are replaced; all
    others, and repeated rows, are kept.
    """
    docs = docs.drop("score", "evidence")
    shared = docs.sparkSession.sparkContext.broadcast(index)
    kind = "string" if index.ids and isinstance(index.ids[0], str) else "bigint"
    schema = ", ".join([*(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema),
                        f"score double, evidence array<{kind}>"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text):
            found = [shared.value.score(*d) for d in _terms(batch.column(text))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([s for s, _ in found], pa.float64()),
                 pa.array([e for _, e in found], pa.list_(pa.string() if kind == "string" else pa.int64()))],
                names=[*batch.schema.names, "score", "evidence"])

    return docs.mapInArrow(run, schema)
