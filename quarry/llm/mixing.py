"""Mix sources to target weights by temperature, as blocks that each hold the whole mixture.

Source shares are raised to an exponent between 0 (all sources alike) and 1 (as found).
The exponent is searched so that the weights reach an entropy, unless a source would then
be repeated too often.  Every source is laid out as passes over a random order of its
documents, and each pass is cut into blocks by token budget.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.subwords import token_counts, tokenizer_path
from quarry.session import computed_once

CELLS = 64
_PARTS = 16


def _spot(keys: list[str]):
    """A number in [0, 1) for each row, the same in every run."""
    return F.pmod(F.xxhash64(F.lit("mix"), *keys), F.lit(1 << 40)) / float(1 << 40)


def find_exponent(shares: DataFrame, target_entropy: float, most_passes: float) -> float:
    """The exponent for ``shares`` (column ``share``, summing to 1).

    Entropy falls and the ratio of passes between sources falls as the exponent grows
    from 0 to 1.  The result is the smallest exponent whose entropy is at most
    ``target_entropy`` times the largest possible, and at which no source is passed over
    more than ``most_passes`` times as often as another.  The interval is narrowed by
    one aggregation over all sources for ``_PARTS`` exponents at a time.
    """
    low, high = 0.0, 1.0
    for _ in range(6):
        tried = [low + (high - low) * k / _PARTS for k in range(_PARTS)]
        share = F.col("share")
        sums = [f(F.pow(share, F.lit(x)) * y) for x in tried for f, y in ((F.sum, F.lit(1.0)), (F.sum, F.log(share)))]
        row = shares.agg(F.count(F.lit(1)), F.min("share"), F.max("share"), *sums).first()
        if not row[0] or row[1] == row[2]:
            return 1.0
        top = math.log(row[0]) * target_entropy

        def fits(k: int) -> bool:
            total, logs = row[3 + 2 * k], row[4 + 2 * k]
            entropy = math.log(total) - tried[k] * logs / total
            return entropy <= top and (row[2] / row[1]) ** (1 - tried[k]) <= most_passes

        first = next((k for k in range(_PARTS) if fits(k)), _PARTS)
        if first == 0:
            return low
        low, high = tried[first - 1], tried[first] if first < _PARTS else high
    return high


def mix_sources(docs: DataFrame, source: str = "source", text: str = "text", keys: tuple[str, ...] = ("doc_id",),
                target_entropy: float = 0.99, most_passes: float = 1.5, block_tokens: int = 1 << 22,
                budget_tokens: int | None = None, tokenizer: str | None = None) -> DataFrame:
    """The rows of the mixture: all columns of ``docs`` with ``weight``, ``pass`` and ``block``.

    ``weight`` is the source's share of the mixture in tokens, ``pass`` counts earlier
    uses of the document, and ``block`` names one of the equal parts of the mixture, each
    with the same weights.  Without ``budget_tokens`` the mixture is the smallest that
    uses every document at least once.  A smaller budget leaves documents out.
    ``keys`` and the source decide a document's place in the random order.

    A null source counts as the source ``''``.  Sources whose texts are all empty get
    the weight of a single token.  Repeated rows stay, side by side.  Input columns named
    like an added one are replaced.
    """
    docs = docs.drop("weight", "pass", "block")
    name = F.coalesce(F.col(source).cast("string"), F.lit(""))
    spot = _spot([*keys, source])
    tokens = token_counts(docs, F.col(text), [name.alias("_source"), F.floor(spot * CELLS).alias("_cell")],
                          tokenizer or tokenizer_path())
    cells = computed_once(tokens.groupBy("_source", "_cell").agg(F.sum("n_tokens").alias("tokens")))
    sizes = cells.groupBy("_source").agg(F.greatest(F.sum("tokens"), F.lit(1)).alias("size"))
    everything = sizes.agg(F.sum("size")).first()[0] or 1
    shares = computed_once(sizes.withColumn("share", F.col("size") / everything))
    exponent = find_exponent(shares, target_entropy, most_passes)
    total, fewest = shares.agg(F.sum(F.pow("share", F.lit(exponent))),
                               F.max(F.pow("share", F.lit(1 - exponent)))).first()
    total, fewest = total or 1.0, fewest or 1.0
    budget = budget_tokens or everything * fewest * total
    blocks = math.ceil(budget / block_tokens)
    weighted = shares.select("_source", "size", (F.pow("share", F.lit(exponent)) / total).alias("weight"))
    before = Window.partitionBy("_source").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    layout = (cells.withColumn("_before", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
              .join(weighted, "_source")
              .select("_source", "_cell", "weight",
                      (F.col("_before") / F.col("size")).alias("_from"), (F.col("tokens") / F.col("size")).alias("_part"),
                      (F.col("weight") * budget / F.col("size")).alias("_passes")))
    # own columns are numbered meanwhile, so that none clashes and unused ones aren't read
    numbered = {f"own{i}": c for i, c in enumerate(docs.columns)}
    placed = (docs.select(*(F.col(f"`{c}`").alias(n) for n, c in numbered.items()), name.alias("_source"), spot.alias("_spot"))
              .withColumn("_cell", F.floor(F.col("_spot") * CELLS))
              .join(layout, ["_source", "_cell"])
              .withColumn("_at", F.col("_from") + F.col("_part") * (F.col("_spot") * CELLS - F.col("_cell")))
              .withColumn("pass", F.explode(F.sequence(F.lit(0), F.ceil("_passes").cast("int")))))
    # each pass starts elsewhere in the order, so that a last part takes other documents
    turned = F.col("_at") + F.col("pass") * 0.6180339887498949
    reached = (F.col("pass") + turned - F.floor(turned)) / F.col("_passes")
    return (placed.withColumn("_reached", reached).filter("_reached < 1 - 1e-9 or pass = 0 and _passes >= 1 - 1e-9")
            .withColumn("block", F.least(F.floor(F.col("_reached") * blocks), F.lit(blocks - 1)))
            .select(*(F.col(n).alias(c) for n, c in numbered.items()), "weight", "pass", "block"))


def in_mixture_order(mixture: DataFrame, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The mixture laid out block after block, each in random order, ready to be written."""
    return (mixture.repartitionByRange("block", F.xxhash64(*keys, "pass"))
            .sortWithinPartitions("block", F.xxhash64(*keys, "pass")))
