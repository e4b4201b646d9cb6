"""Incremental runs over landed stage files and crawled catalog responses."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quarry.session import work_path
from quarry.streaming import incremental


def _landed(spark: SparkSession, base_dir: str, name: str) -> tuple[str, StructType]:
    """Path and columns of a landed table, which is one Parquet file or a folder of them.

    A stream takes a single file only by a pattern, so the path is one that fits nothing else.
    """
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    return f"{path[:-1]}[t]", spark.read.parquet(path).schema


def _state(spark: SparkSession, job: str, base_dir: str) -> str:
    return work_path(spark, job, hashlib.sha1(base_dir.encode()).hexdigest()[:12])


def stage_incremental_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the landed stage files not read yet; returns everything ingested
    so far.  State lives under the session's shared work folder."""
    landed, schema = _landed(spark, base_dir, "stage_records")
    state = _state(spark, "stage_incremental_ingest", base_dir)
    return incremental.ingest_incremental(spark, landed, f"{state}/table", f"{state}/checkpoint", schema)


def catalog_stream_dedupe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append each newly crawled product id once to the durable product table."""
    landed, schema = _landed(spark, base_dir, "catalog_pages")
    state = _state(spark, "catalog_stream_dedupe", base_dir)
    return incremental.stream_dedupe(spark, landed, f"{state}/table", f"{state}/checkpoint", schema)


def alert_current_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge newly landed feed pages into the durable alert table; returns each alert's newest version."""
    landed, schema = _landed(spark, base_dir, "alert_pages")
    state = _state(spark, "alert_current_table", base_dir)
    return incremental.current_alerts(spark, landed, f"{state}/table", f"{state}/checkpoint", f"{state}/without_id", schema)
