"""Near-duplicate documents by word shingles: an LSH forest proposes pairs, full sets confirm them.

Each text is the set of its runs of five words.  Texts with equal sets form one class,
so copies cost one row each however many there are.  Every class gets a MinHash
signature, cut into several trees.  In each tree, classes are sorted by their part of the
signature, and neighbours in a region with a common prefix are candidates.  Regions with
many members are cut at a longer prefix.  Candidate pairs are then compared on their full
shingle sets, and links form groups.

In crowded regions, near copies can have other texts between them in every tree.  The texts
there are also joined on their rarest shingles, which finds every link between two groups:
sets as similar as wanted always share one of these.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.words import Words, mix, small_batches, split_words
from quarry.session import computed_once
from quarry.operators.ranking import top_n_per_group

SHINGLE = 5
SIMILARITY_PERCENT = 75
TREES = 20
DEPTH = 6
SHARED = 3
CROWD = 20_000
REACH = 2
SLOTS = 1 << 19      # counters for the frequencies of shingles
PART = 2000          # holders of a shingle that one part of the join compares with all others
BANDS = 16           # sizes of one band differ by 6% at most
_BITS = [f"bits{k}" for k in range(8)]

_rng = np.random.default_rng(5)
_FLIPS = _rng.integers(0, 1 << 32, TREES * DEPTH, dtype=np.uint32)
_FACTORS = _rng.integers(0, 1 << 31, TREES * DEPTH, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``SHINGLE`` words and the first run of each text (with a last
    end).  A text with fewer words is one run; one without words has none."""
    n = len(words.start)
    counts = np.diff(words.first)
    runs = np.where(counts >= SHINGLE, counts - SHINGLE + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(runs)])
    at = np.repeat(words.first[:-1] - first[:-1], runs) + np.arange(first[-1])
    length = np.repeat(np.minimum(counts, SHINGLE), runs)
    total = length.astype(np.uint64)
    for k in range(SHINGLE):
        word = words.hashes[np.minimum(at + k, max(n - 1, 0))] if n else total
        total += np.where(k < length, word, 0).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15 ** (k + 1) % (1 << 64))
    return mix(total), first


def _set_key(runs: np.ndarray) -> bytes:
    """128 bits that name a set of shingle hashes."""
    return np.array([runs.sum(), mix(runs ^ np.uint64(0xD1B54A32D192ED03)).sum()]).tobytes()


def _sketch_batch(texts: pa.Array) -> list[pa.Array]:
    """Set size, 128-bit key of the set and MinHash signature (big-endian) of each text."""
    runs, first = shingles(split_words(texts))
    filled = np.flatnonzero(np.diff(first))
    sizes = np.zeros(len(texts), np.int64)
    keys = [None] * len(texts)
    for i in filled:
        own = np.unique(runs[first[i]:first[i + 1]])
        sizes[i], keys[i] = len(own), _set_key(own)
    short = (runs >> np.uint64(32)).astype(np.uint32)
    lows = np.zeros((len(texts), TREES * DEPTH), ">u4")
    if len(filled):
        for k in range(TREES * DEPTH):
            lows[filled, k] = np.minimum.reduceat((short ^ _FLIPS[k]) * _FACTORS[k], first[filled])
    paths = [row.tobytes() if size else None for row, size in zip(lows, sizes)]
    return [pa.array(sizes), pa.array(keys, pa.binary()), pa.array(paths, pa.binary())]


def shingle_sketches(docs: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """Columns ``keep`` with ``n_shingles``, ``set_key`` and ``signature`` of each text."""
    source = docs.select(*keep, F.col(text).alias("_text"))
    schema = ", ".join([*(f"`{c}` {source.schema[c].dataType.simpleString()}" for c in keep),
                        "n_shingles bigint, set_key binary, signature binary"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "_text"):
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *_sketch_batch(batch.column("_text"))],
                                             names=[*keep, "n_shingles", "set_key", "signature"])

    return source.mapInArrow(run, schema)


def candidate_pairs(classes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct pairs ``a`` < ``b`` of ``node`` that are neighbours in some tree, and the
    regions (``tree``, ``region``, ``node``, ``members``) with more than one member.

    ``classes`` has ``node`` and ``signature``.  Within a region (a common prefix of
    ``SHARED`` values) each node meets the next ``REACH`` nodes in sorted order.  A
    region of more than ``CROWD`` nodes is cut at the next value of the prefix, and one
    whose whole paths agree is dealt into parts at random, differently in each tree.
    """
    width = 4 * DEPTH
    trees = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1)))
    paths = (classes.select("node", "signature", trees.alias("tree"))
             .select("node", "tree", F.expr(f"substring(signature, tree * {width} + 1, {width})").alias("path")))

    def regions(rows: DataFrame, depth: int) -> DataFrame:
        keyed = rows.withColumn("region", F.expr(f"substring(path, 1, {4 * depth})"))
        sizes = keyed.groupBy("tree", "region").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
        return computed_once(keyed.join(sizes, ["tree", "region"]))

    def neighbours(rows: DataFrame, *part: Column) -> DataFrame:
        order = Window.partitionBy("tree", "region", *part).orderBy("path", "node")
        after = F.array(*(F.lead("node", k).over(order) for k in range(1, REACH + 1)))
        return (rows.select("node", after.alias("after")).select("node", F.explode("after").alias("other")).filter("other is not null")
                .select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")))

    widest = rest = regions(paths, SHARED)
    found = []
    for depth in range(SHARED, DEPTH + 1):
        rest = rest if depth == SHARED else regions(rest, depth)
        found.append(neighbours(rest.filter(F.col("members") <= CROWD)))
        rest = rest.filter(F.col("members") > CROWD)
        if rest.isEmpty():
            break
        if depth == DEPTH:
            part = F.pmod(F.xxhash64("node", "tree"), F.ceil(F.col("members") / CROWD))
            found.append(neighbours(rest, part))
        rest = rest.select("node", "tree", "path")
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.union(more)
    return computed_once(pairs.distinct()), widest.select("tree", "region", "node", "members")


def _frequent_shingles(texts: DataFrame) -> np.ndarray:
    """How many texts hold the shingles of each slot, at least 1."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int32)
        for whole in batches:
            for batch in small_batches(iter([whole]), "text"):
                runs, first = shingles(split_words(batch.column("text")))
                for a, b in zip(first, first[1:]):
                    np.add.at(counts, (np.unique(runs[a:b]) % np.uint64(SLOTS)).astype(np.int64), 1)
        used = np.flatnonzero(counts)
        for at in range(0, len(used), 1 << 16):
            part = used[at:at + (1 << 16)]
            yield pa.record_batch({"slot": part, "n": counts[part].astype(np.int64)})

    found = (texts.select("text").mapInArrow(run, "slot bigint, n bigint")
             .groupBy("slot").agg(F.sum("n").alias("n")).filter("n > 1").toArrow())
    counts = np.ones(SLOTS, np.int32)
    counts[found.column("slot").to_numpy()] = found.column("n").to_numpy()
    return counts


def rare_shingles(texts: DataFrame) -> DataFrame:
    """The rarest quarter, plus one, of each text's shingles, without those no other text has.

    Two sets that reach the similarity share at least one of them, because all texts order
    their shingles alike.  ``texts`` has ``node``, ``component``, ``family`` and ``text``.
    Instead of the text, the result has ``shingle``, the set size ``n`` and ``rest``, the
    number of shingles from this one on.  The columns ``bits`` tell for 512 slots whether an
    odd number of the set's shingles falls there: two sets differ in at least as many
    shingles as in these bits.
    """
    shared = texts.sparkSession.sparkContext.broadcast(_frequent_shingles(texts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in small_batches(iter([whole]), "text"):
                runs, first = shingles(split_words(batch.column("text")))
                rare, at, sizes, rest = [], [], [], []
                bits = np.zeros((batch.num_rows, len(_BITS)), np.int64)
                for i, node in enumerate(batch.column("node").to_pylist()):
                    own = np.unique(runs[first[i]:first[i + 1]])
                    if _set_key(own) != node:  # an id that was given twice brought another text
                        continue
                    n = len(own)
                    counts = shared.value[(own % np.uint64(SLOTS)).astype(np.int64)]
                    order = np.argsort(counts, kind="stable")[:n - -(-SIMILARITY_PERCENT * n // 100) + 1]
                    places = np.flatnonzero(counts[order] > 1)
                    odd = np.bincount((own >> np.uint64(32)).astype(np.int64) % (64 * len(_BITS)), minlength=64 * len(_BITS)) & 1
                    bits[i] = np.packbits(odd.astype(bool)).view(np.int64)
                    rare.append(own[order[places]])
                    at.append(np.full(len(places), i))
                    sizes.append(np.full(len(places), n))
                    rest.append(n - places)
                if rare:
                    rows = np.concatenate(at).astype(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [*(batch.column(c).take(pa.array(rows)) for c in ("node", "component", "family")),
                         *(pa.array(np.concatenate(x).astype(np.int64)) for x in (rare, sizes, rest)),
                         *(pa.array(bits[rows, k]) for k in range(len(_BITS)))],
                        names=["node", "component", "family", "shingle", "n", "rest", *_BITS])

    return texts.select("node", "component", "family", "text").mapInArrow(
        run, ", ".join(["node binary, component binary, family bigint, shingle bigint, n bigint, rest bigint", *(f"{b} bigint" for b in _BITS)]))


def rare_meetings(rare: DataFrame) -> DataFrame:
    """Rows ``a`` and ``b`` of :func:`rare_shingles` with a common shingle, different groups and fitting sizes.

    If the shingle is the first that two sets share, its place bounds what they share, and so
    the size of a partner.  The smaller set of a pair must allow a partner of its own size at
    least.  Where a template makes up most of many pages but too little to make them similar,
    none of them does, and no two of them meet.
    """
    most = f"({100 + SIMILARITY_PERCENT} * rest - {SIMILARITY_PERCENT} * n) div {SIMILARITY_PERCENT}"
    mixed = (rare.groupBy("shingle").agg(F.max(F.struct("family", "component")).alias("largest"), F.count(F.lit(1)).alias("holders"),
                                         F.min("component").alias("least"), F.max("component").alias("last"))
             .filter("least != last")
             .select("shingle", F.col("largest.component").alias("largest"), F.ceil(F.col("holders") / PART).alias("parts")))
    holders = computed_once(rare.join(mixed, "shingle").withColumn("most", F.expr(most)))
    own = F.struct("node", "component", "n", "rest", "most", *_BITS)

    def band(size: str) -> Column:
        return F.floor(F.log(size) * BANDS)

    # members of a shingle's largest group meet only the holders outside of it
    smaller = (holders.filter("most >= n")
               .select("shingle", "parts", own.alias("a"), F.expr("explode(if(component = largest, array(true), array(true, false)))").alias("outside"))
               .select("shingle", "parts", "outside", "a", F.explode(F.sequence(band("a.n"), band("a.most"))).alias("band"))
               .select("shingle", "outside", "band", "a", F.expr("explode(sequence(0L, parts - 1))").alias("part")))
    larger = holders.select("shingle", F.expr("component != largest").alias("outside"), band("n").alias("band"),
                            F.expr("pmod(xxhash64(node), parts)").alias("part"), own.alias("b"))
    return (smaller.join(larger, ["shingle", "outside", "band", "part"])
            .filter("a.component != b.component and b.n between a.n and a.most and a.n <= b.most").select("a", "b"))


def pairs_between_groups(regions: DataFrame, groups: DataFrame, texts: DataFrame) -> DataFrame:
    """All pairs of different groups in crowded regions that can reach the similarity.

    The holders of a shingle outside its largest group meet all its holders, so a group
    that is already linked costs nothing, however large.
    """
    crowded = regions.filter(F.col("members") > REACH + 1).select("node").distinct()
    named = computed_once(crowded.join(groups, "node", "left").select("node", F.coalesce("component", "node").alias("component")))
    families = named.groupBy("component").agg(F.count(F.lit(1)).alias("family"))
    rare = computed_once(rare_shingles(computed_once(texts.join(named.join(families, "component"), "node"))))
    # two sets differ in at least as many shingles as their bits do
    differing = " + ".join(f"bit_count(a.{k} ^ b.{k})" for k in _BITS)
    possible = f"{100 + SIMILARITY_PERCENT} * ({differing}) <= {100 - SIMILARITY_PERCENT} * (a.n + b.n)"
    return (rare_meetings(rare).filter(possible)
            .select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b")).distinct())


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in small_batches(iter([whole]), "text_a"):
            sets = [shingles(split_words(batch.column(c))) for c in ("text_a", "text_b")]
            keep = np.zeros(batch.num_rows, bool)
            nodes = zip(batch.column("a").to_pylist(), batch.column("b").to_pylist())
            for i, keys in enumerate(nodes):
                a, b = (np.unique(runs[first[i]:first[i + 1]]) for runs, first in sets)
                either = len(np.union1d(a, b))
                # ids that were given twice may bring another text: its key differs
                keep[i] = (100 * (len(a) + len(b) - either) >= SIMILARITY_PERCENT * either
                           and keys == (_set_key(a), _set_key(b)))
            yield batch.select(["a", "b"]).filter(pa.array(keep))


def confirm_links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose shingle sets reach the similarity. ``texts`` has ``node`` and ``text``."""
    left = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(
        _confirmed, f"a {dict(pairs.dtypes)['a']}, b {dict(pairs.dtypes)['b']}")


def near_duplicate_groups(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Words are lower-cased (A-Z) and cut at ASCII space.  Documents are linked when their
    sets of five-word runs have a Jaccard similarity of at least 0.75; a text of fewer
    words is one run.  ``component_id`` is the smallest id in a document's group of links,
    and ``kept`` marks the document with that id.  Null, empty and blank texts have no
    runs and stay alone.  Repeated rows share a group.  A null id is never a group's
    smallest; a text that only rows without id hold is grouped with equal sets alone, has
    a null ``component_id`` and is kept.
    """
    ids = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    sketches = computed_once(shingle_sketches(ids, "text", ["doc_id"]))
    alone = sketches.filter("set_key is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    rows = sketches.filter("set_key is not null")
    classes = rows.groupBy(F.col("set_key").alias("node")).agg(
        F.min("doc_id").alias("first_id"), F.first("signature").alias("signature"))
    pairs, regions = candidate_pairs(classes)
    wanted = regions.select("node").distinct()
    holders = computed_once(top_n_per_group(rows.select("doc_id", F.col("set_key").alias("node")).join(wanted, "node", "left_semi"),
                                            ["node"], [F.col("doc_id")], 1).select("doc_id", "node"))
    texts = computed_once(ids.join(holders, "doc_id").select("node", "text"))
    links = computed_once(confirm_links(pairs, texts))
    groups = connected_components(links)
    new = computed_once(confirm_links(pairs_between_groups(regions, groups, texts), texts))
    if not new.isEmpty():
        groups = connected_components(links.union(new))
    smallest = (classes.select("node", "first_id").join(groups, "node", "left")
                .select("node", "first_id", F.coalesce("component", "node").alias("component")))
    firsts = smallest.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = smallest.join(firsts, "component").select(F.col("node").alias("set_key"), "component_id")
    joined = rows.join(named, "set_key").select("doc_id", "n_shingles", "component_id")
    return joined.union(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id.

    Of rows that repeat both id and text, one stays.  Rows without an id are dropped only
    as such repeats.  All columns are kept.
    """
    ids = near_duplicate_groups(docs, text, doc_id).groupBy("doc_id").agg(F.max("kept").alias("kept"))
    gone = ids.filter(~F.col("kept")).select(F.col("doc_id").alias(doc_id))
    return docs.join(gone, doc_id, "left_anti").select(docs.columns).dropDuplicates([doc_id, text])
