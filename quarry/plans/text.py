"""Jobs over narratives, documents, conversations, pages and embeddings."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import combine, search, similar, vectors
from quarry.operators import text as ops
from quarry.session import work_path
from quarry.sinks import files, tables
from quarry.sources import texts
from quarry.sources.tables import read_table


def narrative_text_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned narrative text."""
    return ops.narrative_clean(read_table(spark, base_dir, "narratives"))


def narrative_document_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """One nested narrative document per text."""
    return ops.narrative_documents(read_table(spark, base_dir, "narratives"))


def write_narrative_documents(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Write the documents as Parquet, the document JSON keyed by ``doc_id``
    and the flat event table."""
    docs = narrative_document_build(spark, base_dir).persist()
    try:
        files.write_parquet(docs, f"{out_dir}/documents")
        files.write_parquet(ops.document_json(docs), f"{out_dir}/document_json")
        files.write_parquet(ops.flatten_events(docs), f"{out_dir}/events")
    finally:
        docs.unpersist()


def flatten_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per sentence event of every narrative."""
    return ops.flatten_events(narrative_document_build(spark, base_dir))


def embed_text(spark: SparkSession, base_dir: str, dims: int = 64) -> DataFrame:
    """A unit-length embedding per narrative, close for narratives on the same subject."""
    return vectors.trained_embeddings(read_table(spark, base_dir, "narratives"), "text", dims)


def case_search(spark: SparkSession, base_dir: str, k: int = 20,
                queries: tuple[str, ...] = ("harassed by my manager", "retaliated after the complaint")) -> DataFrame:
    """The narratives that best match each described incident, from a word index stored for further searches."""
    folder = work_path(spark, f"narrative-words-{uuid.uuid4().hex}")
    search.write_word_index(narrative_text_clean(spark, base_dir), "clean_text", folder)
    return search.search_word_index(spark, folder, list(queries), k)


def max_similarity(spark: SparkSession, base_dir: str, query_ids: tuple[int, ...] = (0, 1, 2)) -> DataFrame:
    """Candidate vectors ranked by their best dot product with the query vectors."""
    return vectors.max_similarity(read_table(spark, base_dir, "embeddings"), list(query_ids))


def similar_cases(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """For every stored vector, the ``k`` most similar other ones."""
    return similar.most_similar(read_table(spark, base_dir, "embeddings"), k)


def keyword_lines(spark: SparkSession, base_dir: str, keywords: tuple[str, ...] = ("license",)) -> DataFrame:
    """Document lines that mention a keyword."""
    return ops.keyword_lines(read_table(spark, base_dir, "documents"), list(keywords))


def sentence_chunks(spark: SparkSession, base_dir: str, prefix: tuple[str, str] | None = None) -> DataFrame:
    """Speech-synthesis chunks of every document."""
    return ops.sentence_chunks(read_table(spark, base_dir, "documents"), "text", prefix)


def keyword_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Document lines and conversation turns as one cleaned keyword corpus."""
    return ops.keyword_corpus([
        ("documents", read_table(spark, base_dir, "documents"), ["text"], True),
        ("conversations", read_table(spark, base_dir, "conversations"), ["text"], False),
    ])


def page_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resolved and classified links of the downloaded pages."""
    return ops.page_links(read_table(spark, base_dir, "pages"))


def union_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """All narratives, documents and conversations as one table that names each row's input."""
    names = ["narratives", "documents", "conversations"]
    return combine.union_inputs([read_table(spark, base_dir, n).select(F.lit(n).alias("input"), "*") for n in names])


def term_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Search terms of the landed keyword and taxonomy lists."""
    return texts.listed_terms(read_table(spark, base_dir, "term_files"))


def sql_table_sink(spark: SparkSession, base_dir: str, table: str = "clean_narratives",
                   if_exists: str = "replace") -> DataFrame:
    """Write the clean narratives to the SQL table ``table`` and, as JSON documents, to
    ``{table}_documents``; return both texts of every record as read back.

    ``if_exists`` is ``replace``, ``append`` or ``fail``, which changes neither table if
    one is there.
    """
    stored = f"{table}_documents"
    if if_exists == "fail" and (found := [t for t in (table, stored) if spark.catalog.tableExists(t)]):
        raise ValueError(f"already there: {', '.join(found)}")
    records = narrative_text_clean(spark, base_dir)
    tables.write_table(records, table, if_exists, work_path(spark, "tables", table))
    tables.write_documents(records, stored, "doc_id", work_path(spark, "tables", stored), if_exists)
    documents = spark.table(stored).select("doc_id", F.get_json_object("document", "$.clean_text").alias("document_text"))
    return spark.table(table).join(documents, "doc_id").select("doc_id", "clean_text", "document_text")
