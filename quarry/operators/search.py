"""A stored word index of texts, and ranked searches in it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ranking import top_n_per_group

WORD_PARTS = 256


def _words(text: Column) -> Column:
    """The runs of letters and decimal digits of a text, in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))


def _part(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(WORD_PARTS)).cast("int")


def write_word_index(texts: DataFrame, text: str, folder: str, doc_id: str = "doc_id") -> None:
    """Write how often each word occurs in each text, and the size of the collection.

    Postings are partitioned by a hash of the word, so that a search reads only those of its
    words.  Texts without a word aren't part of the collection.
    """
    cut = texts.select(F.col(doc_id).alias("doc_id"), _words(F.col(text)).alias("words")).filter(F.size("words") > 0)
    counts = (cut.select("doc_id", F.size("words").alias("n_words"), F.explode("words").alias("word"))
              .groupBy("word", "doc_id", "n_words").agg(F.count(F.lit(1)).alias("times")))
    part = _part(F.col("word"))
    (counts.withColumn("part", part).repartition("part", F.pmod(F.xxhash64("doc_id"), F.lit(8)))
     .sortWithinPartitions("part", "word").write.partitionBy("part").parquet(f"{folder}/words"))
    cut.agg(F.count(F.lit(1)).alias("texts"), F.avg(F.size("words")).alias("mean_words")).write.parquet(f"{folder}/size")


def search_word_index(spark: SparkSession, folder: str, queries: list[str], k: int = 20) -> DataFrame:
    """The ``k`` best texts for each query: ``query_no``, ``rank``, ``doc_id`` and ``score`` (BM25).

    Rare words count more, repeated ones count less each time, and long texts need more of
    them.  Only texts that share a word with the query are found.
    """
    asked = spark.createDataFrame(list(enumerate(queries, 1)), "query_no int, query string").select(
        "query_no", F.explode(F.array_distinct(_words(F.col("query")))).alias("word"))
    words = sorted({row["word"] for row in asked.collect()})
    parts = [row[0] for row in asked.select(_part(F.col("word"))).distinct().collect()]
    if not words:
        return spark.createDataFrame([], "query_no int, rank int, doc_id string, score double")
    found = spark.read.parquet(f"{folder}/words").filter(F.col("part").isin(parts) & F.col("word").isin(words))
    size = spark.read.parquet(f"{folder}/size").first()
    spread = found.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rare = F.log(1 + (F.lit(size["texts"]) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    often = 2.2 * F.col("times") / (F.col("times") + 0.3 + 0.9 * F.col("n_words") / F.lit(size["mean_words"]))
    scored = (found.join(F.broadcast(asked.join(spread, "word")), "word").groupBy("query_no", "doc_id")
              .agg(F.round(F.sum(rare * often), 6).alias("score")))
    return top_n_per_group(scored, ["query_no"], [F.desc("score"), F.asc("doc_id")], k).select(
        "query_no", "rank", "doc_id", "score")
