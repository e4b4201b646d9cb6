"""From raw documents to packed training sequences, one written table per stage.

``STAGES`` lists the stages in order.  Each takes the session, the documents that the
stage before it wrote and the folder of the landed tables, and returns a DataFrame.  All
but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.mixing import in_mixture_order, mix_sources
from quarry.llm.near_duplicates import drop_near_duplicates
from quarry.llm.packing import pack_documents
from quarry.llm.repetition import judge_repetition
from quarry.llm.toxicity import fit_examples, score_toxicity
from quarry.session import work_path
from quarry.sources.tables import read_table

TOXIC_FROM = 0.7


def _held(docs: DataFrame, *used: str) -> DataFrame:
    """The columns that a stage needs, and all columns but the text as ``own``, so that none is
    mistaken for one that the stage adds."""
    return docs.select("text", *used, F.struct(*(c for c in docs.columns if c != "text")).alias("own"))


def _own(held: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again."""
    return held.select(*(F.col("text") if c == "text" else F.col("own")[c].alias(c) for c in docs.columns))


def without_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that score under the toxic threshold."""
    index = fit_examples(docs, read_table(spark, base_dir, "labels"))
    return _own(score_toxicity(_held(docs), index).filter(F.col("score") < TOXIC_FROM), docs)


def without_repetitive(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the repetition rules."""
    return _own(judge_repetition(_held(docs)).filter("kept"), docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Every document at least once, small sources more often, in the order of the mixture."""
    return _own(in_mixture_order(mix_sources(_held(docs, "doc_id", "source"))), docs)


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pieces of documents with their place in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("repetition", without_repetitive),
    ("near_duplicates", without_near_duplicates),
    ("mixture", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; every stage's table stays in the job folder."""
    docs = read_table(spark, base_dir, "documents")
    folder = work_path(spark, f"corpus-{uuid.uuid4().hex}")
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
