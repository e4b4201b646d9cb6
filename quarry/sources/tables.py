"""Plain table scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored as ``{base_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def table_scan(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read a table by its extension: Parquet, CSV or TSV; anything else is read
    as CSV.  Text files are read with every column as a string.  Without
    ``multi_line``, for files whose values hold no line breaks, large text files
    are split over tasks."""
    lower = path.lower().rstrip("/")
    if lower.endswith(".parquet") or lower.endswith(".pq"):
        return spark.read.parquet(path)
    sep = "\t" if lower.endswith(".tsv") else ","
    return spark.read.csv(path, header=True, sep=sep, multiLine=multi_line, escape='"')
