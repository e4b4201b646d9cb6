"""Words one edit apart, and the common form that each rare spelling stands for.

One edit leaves the first or the second half of a word untouched.  So words meet in blocks
that share their first letters, and once more, reversed, in blocks that share their last.  A
block is a sorted list.  For each word, the rest of the list is scanned with an edit matrix
of three cells a row: rows for the letters that neighbours in the list share are kept, and
as soon as a row holds nothing below two edits, all words with that beginning are skipped.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import small_batches
from quarry.session import computed_once

# letters of Latin-1 from U+00C0 on, the signs for times and division included
_RUN = re.compile(rb"[a-z\xc0-\xff]+")
_HELD = 500_000  # words that a task counts before it hands them on
_LAST = chr(0x10FFFF)


def count_words(docs: DataFrame, text: str = "text", least_length: int = 6) -> DataFrame:
    """Each distinct ``word`` of at least ``least_length`` letters and its occurrences ``n``.

    Words are the longest runs of A-Z, a-z and U+00C0 to U+00FF, with A-Z lower-cased.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            words = [w.decode("latin-1") for w in counts]
            return pa.RecordBatch.from_arrays(
                [pa.array(words, pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

        for batch in small_batches(batches, "_text"):
            for value in batch.column(0).to_pylist():
                if value:
                    # other letters become question marks, which end a run as they do themselves
                    runs = _RUN.findall(value.encode("latin-1", "replace").lower())
                    counts.update([r for r in runs if len(r) >= least_length])
            if len(counts) > _HELD:
                yield rows()
                counts.clear()
        yield rows()

    found = docs.select(F.col(text).alias("_text")).mapInArrow(run, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def _shared(a: str, b: str) -> int:
    n = 0
    for x, y in zip(a, b):
        if x != y:
            break
        n += 1
    return n


def one_edit_apart(words: list[str], known: int) -> Iterator[tuple[int, int]]:
    """Positions of all pairs of sorted distinct words that one edit separates.

    All words begin with the same ``known`` letters, at least one.
    """
    shared = [0, *map(_shared, words, words[1:])]
    for i, word in enumerate(words[:-1]):
        letters, size = word + "\0\0", len(word)
        # row d: edits from the other word's first d letters to this word's first d - 1, d and d + 1
        rows = [(1, 0, 1)]
        j = i + 1
        while j < len(words):
            other = words[j]
            del rows[shared[j] - known + 1:]
            depth = known + len(rows) - 1
            left, here, right = rows[-1]
            while depth < len(other):
                letter = other[depth]
                left, before = min(left + (letter != letters[depth - 1]), here + 1), here
                here = min(before + (letter != letters[depth]), right + 1, left + 1)
                right = min(right + (letter != letters[depth + 1]), here + 1) if depth + 1 <= size else 2
                depth += 1
                rows.append((left, here, right))
                if left > 1 and here > 1 and right > 1 or depth > size + 1:
                    j = bisect_left(words, other[:depth] + _LAST, j + 1)
                    break
            else:
                more = len(other) - size
                if (here if more == 0 else left if more == 1 else right if more == -1 else 2) == 1:
                    yield i, j
                j += 1


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words one edit apart, each in both directions, from ``word`` and ``n``.

    Columns ``word``, ``near`` and ``near_n``.  Words must be distinct and have at least two
    letters.  A task holds one block at a time: words that share half of their letters.
    """
    # a fixed number, because small rows take long here and would otherwise be merged into few tasks
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    half = F.floor(F.length("word") / 2).cast("int")
    lower = F.floor((F.length("word") - 1) / 2).cast("int")
    # a word also meets those that are one letter shorter
    blocks = words.select("word", "n", F.explode(F.array_distinct(F.array(half, lower))).alias("known"))
    sides = F.array(F.struct(F.lit(False).alias("back"), F.col("word").alias("letters")),
                    F.struct(F.lit(True).alias("back"), F.reverse("word").alias("letters")))
    rows = (blocks.filter("known > 0").select("n", "known", F.explode(sides).alias("side"))
            .select("side.back", F.expr("left(side.letters, known)").alias("start"), "side.letters", "n")
            .repartition(tasks, "back", "start").sortWithinPartitions("back", "start", "letters"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[str, str, int]] = []

        def pairs() -> pa.RecordBatch:
            columns = list(zip(*found)) or [[], [], []]
            return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()),
                                               pa.array(columns[2], pa.int64())], names=["word", "near", "near_n"])

        all_rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
        for (back, start), block in groupby(all_rows, key=lambda r: r[:2]):
            _, _, letters, counts = zip(*block)
            if len(letters) < 2:
                continue
            known, step = len(start), -1 if back else 1
            for i, j in one_edit_apart(list(letters), known):
                a, b = letters[i][::step], letters[j][::step]
                shorter = min(len(a), len(b))
                # longer words meet again in their own block, and a pair with equal halves met forwards
                if shorter // 2 == known and not (back and a[:known] == b[:known]):
                    found += (a, b, counts[j]), (b, a, counts[i])
                    if len(found) > 50_000:
                        yield pairs()
                        found.clear()
        yield pairs()

    return rows.mapInArrow(run, "word string, near string, near_n bigint")


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``word`` to ``form`` until a word has none: columns ``word`` and ``root``.

    Each round doubles the distance, so a chain of n forms takes about log2(n) rounds.
    """
    ends = computed_once(forms.select("word", F.col("form").alias("root")))
    while True:
        on = ends.select(F.col("word").alias("_word"), F.col("root").alias("_beyond"))
        further = computed_once(ends.join(on, F.col("root") == F.col("_word"), "left"))
        ends = further.select("word", F.coalesce("_beyond", "root").alias("root"))
        if further.filter("_beyond IS NOT NULL").isEmpty():
            return ends


def spelling_variants(docs: DataFrame, text: str = "text", least_length: int = 6, least_count: int = 5,
                      times: int = 5) -> DataFrame:
    """The words of a corpus with the common form of each rare spelling.

    Columns ``word``, ``n`` (occurrences), ``n_near`` (words one edit away), ``form`` (the most
    frequent of these, ties to the smaller, if it occurs ``times`` as often as the word),
    ``form_n`` and ``root`` (the last form when forms are followed, or the word itself).  Null
    and empty texts have no words, repeated rows count each time, and other columns are ignored.
    """
    words = computed_once(count_words(docs, text, least_length).filter(F.col("n") >= least_count))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    common = -F.col("best.n") >= times * F.col("n")
    found = computed_once(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("best.word")).alias("form"),
        F.when(common, -F.col("best.n")).alias("form_n")))
    roots = last_forms(found.filter("form IS NOT NULL"))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
