"""Spreadsheet workbooks (``.xlsx``) read as one table, first sheet of each.

Submissions arrive as a folder of workbooks. Spark has no spreadsheet
source, so files are read with the ``binaryFile`` source (one row per file)
and each file's first sheet is unpacked inside ``mapInPandas`` with the
standard library's ``zipfile`` and XML parser: files are parsed in parallel
on executors and nothing passes through the driver. A workbook is a zip of
XML parts; the first sheet is the first ``<sheet>`` of ``xl/workbook.xml``,
found through ``xl/_rels/workbook.xml.rels``.

Cell values come out as text: shared and inline strings as written, numbers
in their stored form, booleans as ``TRUE``/``FALSE``. The first row of the
sheet is the header (blank header cells become ``column_<i>``); wholly
blank rows are skipped. Column names are probed from the headers (one small
aggregate), and a column missing from a workbook is NULL there.
"""

from __future__ import annotations

import io
import posixpath
import re
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

ROW_SCHEMA = "source_file string, row long, header array<string>, cells array<string>"


def _text(node: ET.Element | None) -> str:
    """All ``<t>`` text under a string item (plain or rich text)."""
    if node is None:
        return ""
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref or "")
    if not letters:
        return -1
    n = 0
    for ch in letters.group(0):
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    sheet = book.find(f"{_MAIN}sheets/{_MAIN}sheet")
    if sheet is None:
        raise ValueError("workbook has no sheet")
    rel_id = sheet.get(f"{_REL}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target", "")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    raise ValueError(f"workbook relationship {rel_id!r} not found")


def sheet_rows(content: bytes) -> list[list[str | None]]:
    """Rows of the first sheet of one workbook, as lists of text (None for empty cells)."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in zf.namelist():
            shared = [_text(si) for si in ET.fromstring(zf.read("xl/sharedStrings.xml")).iter(f"{_MAIN}si")]
        sheet = ET.fromstring(zf.read(_first_sheet_path(zf)))
    rows: list[list[str | None]] = []
    for row in sheet.iter(f"{_MAIN}row"):
        cells: dict[int, str | None] = {}
        for pos, c in enumerate(row.iter(f"{_MAIN}c")):
            idx = _column_index(c.get("r", ""))
            idx = pos if idx < 0 else idx
            kind = c.get("t", "n")
            v = c.find(f"{_MAIN}v")
            if kind == "s":
                value = shared[int(v.text)] if v is not None and v.text is not None else None
            elif kind == "inlineStr":
                value = _text(c.find(f"{_MAIN}is"))
            elif kind == "b":
                value = None if v is None else ("TRUE" if v.text == "1" else "FALSE")
            else:
                value = None if v is None else v.text
            cells[idx] = value
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def _unique(names: list[str]) -> list[str]:
    """Repeated header names get ``.1``, ``.2`` ... suffixes, as spreadsheet readers do."""
    seen: dict[str, int] = {}
    out = []
    for n in names:
        k = seen.get(n, 0)
        out.append(n if k == 0 else f"{n}.{k}")
        seen[n] = k + 1
    return out


def _unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for path, content in zip(batch["path"], batch["content"]):
            rows = sheet_rows(bytes(content))
            if not rows:
                continue
            header = _unique([h if h not in (None, "") else f"column_{i}" for i, h in enumerate(rows[0])])
            for n, r in enumerate(rows[1:], start=1):
                if all(v in (None, "") for v in r):
                    continue
                cells = (r + [None] * len(header))[: len(header)]
                out.append((path, n, header, cells))
        yield pd.DataFrame(out, columns=["source_file", "row", "header", "cells"])


def read_workbook_rows(spark: SparkSession, path: str, *, glob: str = "*.xlsx") -> DataFrame:
    """One row per data row of each workbook's first sheet: file, row number, header and cells."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
    return files.select("path", "content").mapInPandas(_unpack, ROW_SCHEMA)


def read_workbooks(
    spark: SparkSession,
    path: str,
    *,
    glob: str = "*.xlsx",
    columns: list[str] | None = None,
    with_source: bool = False,
) -> DataFrame:
    """All workbooks under ``path`` stacked into one table of text columns, named by header.

    Pass ``columns`` to skip the header probe (which parses the files once
    more) when the expected columns are known.
    """
    rows = read_workbook_rows(spark, path, glob=glob)
    named = rows.select("source_file", "row", F.map_from_arrays("header", "cells").alias("m"))
    names = list(columns) if columns is not None else None
    if names is None:
        probe = rows.select(F.posexplode("header").alias("at", "name")).groupBy("name").agg(F.min("at").alias("at"))
        names = [r["name"] for r in probe.orderBy("at", "name").collect()]
    cols = [F.col("m")[n].alias(n) for n in names]
    return named.select(*(["source_file", "row"] if with_source else []), *cols)
