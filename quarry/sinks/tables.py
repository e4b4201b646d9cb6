"""SQL table sinks: rows and whole documents into catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MODES = {"replace": "overwrite", "append": "append", "fail": "errorifexists"}


def write_table(df: DataFrame, table: str, mode: str = "replace", path: str | None = None) -> None:
    """Write rows to the SQL table ``table``: ``replace`` its rows,
    ``append`` to them, or ``fail`` when it exists.  With ``path`` the
    table's files live there (an external table on shared storage)."""
    writer = df.write.mode(_MODES[mode]).format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def write_documents(df: DataFrame, table: str, id_col: str, path: str | None = None, mode: str = "append") -> None:
    """Write ``(id, document)`` rows: each row stored whole as one JSON
    document (nested fields and nulls kept) under its id."""
    docs = df.select(F.col(id_col).alias("doc_id"),
                     F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]),
                               {"ignoreNullFields": "false"}).alias("document"))
    write_table(docs, table, mode, path)
