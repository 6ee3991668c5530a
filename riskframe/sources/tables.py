"""Table scans with an explicit row order, and header conformance.

Several jobs keep "the first row" of a key, where first means first in the
landed file. Spark has no implicit row order, so every scan adds ``_ord``: a
struct of the file path and the row's position inside that file. It is
derived from Parquet's ``_metadata.row_index``, which is computed by the
reader, survives predicate pushdown and column pruning, and orders files by
name, then rows by position.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ORDER_COL = "_ord"


def with_row_order(df: DataFrame, order_col: str = ORDER_COL) -> DataFrame:
    """Add ``order_col`` = (file path, row index) to a file-based Parquet scan."""
    return df.withColumn(
        order_col,
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("row"),
        ),
    )


def read_table(spark: SparkSession, path: str, *, order_col: str | None = ORDER_COL) -> DataFrame:
    """Read a Parquet table; add the row-order column unless ``order_col`` is None."""
    df = spark.read.parquet(path)
    return with_row_order(df, order_col) if order_col else df


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def snake_case(name: str) -> str:
    """Lower-case; runs of non-alphanumerics become ``_``; ``_`` trimmed at both ends."""
    return re.sub(r"[^0-9a-z]+", "_", name.lower()).strip("_")


def conform_columns(df: DataFrame, *, keep: tuple[str, ...] = (ORDER_COL,)) -> DataFrame:
    """Rename every column to snake case; raise when two headers collide.

    Columns named in ``keep`` (the row-order column) keep their names.
    """
    new_names = []
    for c in df.columns:
        new_names.append(c if c in keep else snake_case(c))
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, new_names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both conform to {new!r}")
        seen[new] = old
    if new_names == df.columns:
        return df
    return df.toDF(*new_names)


def first_present(df: DataFrame, candidates: tuple[str, ...] | list[str]) -> str | None:
    """First candidate column name present in ``df`` (case-insensitive), else None."""
    lower = {c.lower(): c for c in df.columns}
    for cand in candidates:
        if cand.lower() in lower:
            return lower[cand.lower()]
    return None
