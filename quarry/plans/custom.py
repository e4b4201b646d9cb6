"""User code run inside a job, shown on raw spreadsheet rows (``sheet_rows``)."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from quarry.operators import extend
from quarry.sources.tables import read_table


def _upper_cells(batch: pd.DataFrame) -> pd.DataFrame:
    batch = batch.copy()
    batch["cells"] = [[None if c is None else str(c).upper() for c in cells] for cells in batch["cells"]]
    return batch


def _non_blank(batch: pd.DataFrame) -> pd.DataFrame:
    keep = [any(c is not None and str(c).strip() for c in cells) for cells in batch["cells"]]
    return batch[keep]


def _explode_cells(batch: pd.DataFrame) -> pd.DataFrame:
    rows = [(f, r, i, c) for f, r, cells in zip(batch["file_name"], batch["row_no"], batch["cells"])
            for i, c in enumerate(cells) if c is not None and str(c).strip()]
    return pd.DataFrame(rows, columns=["file_name", "row_no", "pos", "cell"])


def _file_summary(group: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"file_name": [group["file_name"].iloc[0]], "n_rows": [group["row_no"].nunique()],
                         "n_cells": [len(group)]})


def custom_transform(spark: SparkSession, base_dir: str) -> DataFrame:
    """A user-code chain: map (upper-case every cell), filter (drop blank
    rows), expand (one row per non-blank cell) and aggregate (rows and cells
    per file), each step a pandas function Spark runs on executors."""
    rows = read_table(spark, base_dir, "sheet_rows")
    schema = "file_name string, row_no bigint, cells array<string>"
    mapped = extend.map_batches(rows, _upper_cells, schema)
    kept = extend.map_batches(mapped, _non_blank, schema)
    cells = extend.map_batches(kept, _explode_cells, "file_name string, row_no bigint, pos int, cell string")
    return extend.aggregate_groups(cells.select("file_name", "row_no"), ["file_name"], _file_summary,
                                   "file_name string, n_rows bigint, n_cells bigint")
