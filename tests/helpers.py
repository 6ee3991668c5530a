"""Builders for small in-memory test tables with an explicit row order."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A DataFrame of ``rows`` with ``_ord`` = (file, row) in list order."""
    names = []
    for field in schema.split(","):
        field = field.strip()
        names.append(field[1:field.index("`", 1)] if field.startswith("`") else field.split(" ")[0])
    data = [tuple(r.get(n) for n in names) + (i,) for i, r in enumerate(rows)]
    df = spark.createDataFrame(data, schema + ", _i long")
    return df.withColumn("_ord", F.struct(F.lit("f").alias("file"), F.col("_i").alias("row"))).drop("_i")


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def rows_of(df_or_rows, cols=None):
    """Sorted list of tuples with floats rounded, for multiset comparison."""
    rows = df_or_rows.collect() if hasattr(df_or_rows, "collect") else df_or_rows
    out = []
    for r in rows:
        d = r.asDict() if hasattr(r, "asDict") else dict(r)
        keys = cols or list(d)
        out.append(tuple(_norm(d[k]) for k in keys))
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))
