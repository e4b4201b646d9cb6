"""Jobs that apply the corpus operators to whole landed tables.

Each takes the session and the folder of the tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.exact_copies import copy_groups
from quarry.llm.lengths import context_limits, length_histogram
from quarry.llm.mixing import mix_sources
from quarry.llm.near_duplicates import near_duplicate_groups
from quarry.llm.neighbours import nearest_neighbours
from quarry.llm.packing import pack_documents
from quarry.llm.repetition import judge_repetition
from quarry.llm.token_alignment import token_alignment
from quarry.llm.toxicity import fit_examples, score_toxicity
from quarry.llm.url_filter import judge_urls, parse_rules
from quarry.sources.tables import read_table

URL_RULES = """
    allow org/
    block example.org/es/
    block example.org/en/1
    allow com/fr/
    block com/de/
"""
TOXIC_FROM = 0.7


def vector_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return nearest_neighbours(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents each block of the source mixture holds."""
    docs = read_table(spark, base_dir, "documents")
    return mix_sources(docs).select("doc_id", "source", "weight", "pass", "block")


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule and verdict of every page's URL."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url")
    return judge_urls(pages, parse_rules(URL_RULES)).select("page_id", "host", "path", "rule", "verdict", "score")


def _fold(parts: int) -> Column:
    """A fixed part of the documents, by their ids."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, with every third left out of the examples."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    index = fit_examples(docs, read_table(spark, base_dir, "labels").filter(_fold(3) != 1))
    scored = score_toxicity(docs, index).drop("text")
    return (scored.withColumn("held_out", F.coalesce(_fold(3) == 1, F.lit(False)))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every token of every document lies in the training sequences."""
    packed = pack_documents(read_table(spark, base_dir, "documents"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, base_dir, "documents"))


def repetition_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return judge_repetition(docs).drop("text")


def token_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token totals for every context limit, one row per document length."""
    return context_limits(length_histogram(read_table(spark, base_dir, "documents")))


def aligned_tokenizers(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document."""
    return token_alignment(read_table(spark, base_dir, "documents"))


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays, for every document."""
    return copy_groups(read_table(spark, base_dir, "documents"))
