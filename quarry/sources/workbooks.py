"""Spreadsheet workbooks (.xlsx) read as numbered cell rows.

Files are listed with the ``binaryFile`` source and each workbook is opened
inside a task with the standard library (zip + XML).  Only the first sheet
is read.  A workbook that cannot be opened is reported with a status instead
of failing the job.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG = "{http://schemas.openxmlformats.org/package/2006/relationships}"
WORKBOOK_SCHEMA = "file_name string, row_no bigint, cells array<string>, status string, error string"


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{_MAIN}t"))


def first_sheet_rows(data: bytes) -> list[tuple[int, list[str | None]]]:
    """``(row_no from 0, cells)`` of the first sheet of an .xlsx workbook."""
    z = zipfile.ZipFile(io.BytesIO(data))
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find(f"{_MAIN}sheets/{_MAIN}sheet")
    rid = sheet.get(f"{_REL}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.iter(f"{_PKG}Relationship") if r.get("Id") == rid)
    path = target.lstrip("/") if target.startswith("/") else "xl/" + target
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        shared = [_text(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml")).iter(f"{_MAIN}si")]
    out = []
    for row in ET.fromstring(z.read(path)).iter(f"{_MAIN}row"):
        cells: dict[int, str | None] = {}
        for c in row.iter(f"{_MAIN}c"):
            kind, v = c.get("t"), c.find(f"{_MAIN}v")
            if kind == "inlineStr":
                val = _text(c.find(f"{_MAIN}is"))
            elif kind == "s" and v is not None:
                val = shared[int(v.text)]
            else:
                val = v.text if v is not None else None
            cells[_col_index(c.get("r"))] = val
        width = max(cells) + 1 if cells else 0
        out.append((int(row.get("r")) - 1, [cells.get(i) for i in range(width)]))
    return out


def _read_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        for name, content in zip(b["file_name"], b["content"]):
            rows = []
            try:
                for no, cells in first_sheet_rows(bytes(content)):
                    rows.append((name, no, cells, "ok", None))
            except Exception as exc:
                rows.append((name, None, None, "failed", f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(rows, columns=["file_name", "row_no", "cells", "status", "error"])


def read_workbooks(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """Cell rows of the first sheet of every workbook below ``folder``, with
    ``status`` ok, or one ``failed`` row (and its error) per bad workbook."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(folder)
             .select(F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"), "content"))
    return files.mapInPandas(_read_batches, WORKBOOK_SCHEMA)


def cell_rows(scan: DataFrame) -> DataFrame:
    """The cell table ``(file_name, row_no, cells)`` of the readable workbooks."""
    return scan.filter(F.col("status") == "ok").select("file_name", "row_no", "cells")
