"""Exact token totals, quantiles and truncated totals for every context limit.

Documents are counted by encoded length.  The histogram has one row per length that
occurs, so its suffix sums are small work whatever the corpus holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.subwords import token_counts, tokenizer_path
from quarry.session import computed_once

_BLOCK = 1024


def length_histogram(docs: DataFrame, text: str = "text", tokenizer: str | None = None) -> DataFrame:
    """``length`` in tokens and the number of ``documents`` that have it.

    Null and empty texts have length 0; repeated rows count each time.
    """
    counts = token_counts(docs, F.col(text), [], tokenizer or tokenizer_path())
    return counts.groupBy(F.col("n_tokens").alias("length")).agg(F.count(F.lit(1)).alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """Add to each length what a context limit of that many tokens means.

    ``documents_from`` and ``tokens_from`` count the documents of at least this length,
    ``truncated_total`` is the number of tokens left when every document is cut at this
    length, and ``quantile`` is the share of documents up to this length.
    """
    staged = computed_once(histogram).withColumn("_block", F.floor(F.col("length") / _BLOCK))
    totals = staged.groupBy("_block").agg(
        F.sum("documents").alias("_documents"), F.sum(F.col("length") * F.col("documents")).alias("_tokens"))
    later = Window.orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    after = totals.select(
        "_block",
        F.coalesce(F.sum("_documents").over(later), F.lit(0)).alias("_documents_after"),
        F.coalesce(F.sum("_tokens").over(later), F.lit(0)).alias("_tokens_after"),
        F.sum("_documents").over(everything).alias("_all_documents"),
        F.sum("_tokens").over(everything).alias("_all_tokens"))
    own = Window.partitionBy("_block").orderBy(F.desc("length"))
    summed = staged.join(after, "_block").select(
        "length", "documents", "_all_documents", "_all_tokens",
        (F.col("_documents_after") + F.sum("documents").over(own)).alias("documents_from"),
        (F.col("_tokens_after") + F.sum(F.col("length") * F.col("documents")).over(own)).alias("tokens_from"))
    shorter = F.col("_all_tokens") - F.col("tokens_from")
    return summed.select(
        "length", "documents", "documents_from", "tokens_from",
        (shorter + F.col("length") * F.col("documents_from")).alias("truncated_total"),
        (1 - (F.col("documents_from") - F.col("documents")) / F.col("_all_documents")).alias("quantile"))


def truncated_total(limits: DataFrame, limit: int) -> DataFrame:
    """One row with the ``total`` tokens left when documents are cut at any ``limit``."""
    shorter = F.sum(F.when(F.col("length") < limit, F.col("length") * F.col("documents")))
    longer = F.sum(F.when(F.col("length") >= limit, F.col("documents"))) * limit
    return limits.agg((F.coalesce(shorter, F.lit(0)) + F.coalesce(longer, F.lit(0))).alias("total"))
