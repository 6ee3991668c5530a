"""Sources and sinks: landed files in their native layouts, read as tables.

Every reader is a Spark scan; nested payloads are unnested with ``explode``
and friends on executors. Nothing is parsed on the driver except, where a
layout names its columns in the data, one header row per scan.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions import standardize as S
from riskframe.sources.tables import ORDER_COL, conform_columns

# Text treated as missing in delimited files, as common CSV readers do.
CSV_NULL_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def read_csv_table(
    spark: SparkSession,
    path: str,
    *,
    keep: Sequence[str] | None = None,
    null_tokens: Sequence[str] = CSV_NULL_TOKENS,
    multi_line: bool = False,
    order_col: str = ORDER_COL,
) -> DataFrame:
    """Headered CSV as all-string columns, missing tokens as NULL, with row order.

    ``keep`` restricts the output to columns whose snake-case name is listed.
    ``multi_line`` is opt-in because it stops Spark from splitting files.
    """
    df = spark.read.csv(path, header=True, escape='"', multiLine=multi_line, inferSchema=False)
    df = conform_columns(df)
    if keep is not None:
        df = df.select(*[c for c in df.columns if c in set(keep)])
    tokens = list(null_tokens)
    df = df.select(*[F.when(F.col(c).isin(tokens), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c) for c in df.columns],
                   F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                            F.monotonically_increasing_id().alias("row")).alias(order_col))
    return df


def read_json_records(
    spark: SparkSession,
    path: str,
    *,
    schema: T.StructType | str | None = None,
    timestamp_columns: Sequence[str] = (),
) -> DataFrame:
    """Files holding JSON arrays of objects: one row per element, one column per key.

    Keys missing from an element give NULL. ``timestamp_columns`` hold ISO
    text and are parsed to ``timestamp_ntz``.
    """
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.json(path)
    for c in timestamp_columns:
        if c in df.columns:
            df = df.withColumn(c, S.parse_timestamp(F.col(c), df.schema[c].dataType))
    return df


def read_geojson_properties(spark: SparkSession, path: str) -> DataFrame:
    """GeoJSON feature collections: one row per feature's ``properties``; geometry dropped."""
    raw = spark.read.option("multiLine", True).json(path)
    return raw.select(F.explode("features").alias("f")).select("f.properties.*")


def read_feature_pages(spark: SparkSession, path: str, *, multi_line: bool = False) -> DataFrame:
    """Feature-service response pages: one row per ``features[].attributes``.

    Pages are JSON objects ``{"features": [{"attributes": {...}}]}``, one per
    line (or one per file with ``multi_line``).
    """
    raw = spark.read.option("multiLine", multi_line).json(path)
    return raw.select(F.explode("features").alias("f")).select("f.attributes.*")


def read_header_arrays(spark: SparkSession, path: str) -> DataFrame:
    """Census-style responses: per file, an array of arrays whose first array is the header.

    Every value stays text. Columns are those of all headers together, in
    header order; a file without some column has NULL there.
    """
    files = spark.read.option("wholetext", True).text(path)
    arr = files.select(F.from_json("value", "array<array<string>>").alias("a"))
    headers = arr.select(F.posexplode(F.col("a")[0]).alias("at", "name")).groupBy("name").agg(F.min("at").alias("at"))
    names = [r["name"] for r in headers.orderBy("at", "name").collect()]
    if not names:
        return spark.createDataFrame([], T.StructType([]))
    rows = arr.select(
        F.col("a")[0].alias("h"), F.explode(F.slice("a", 2, F.size("a"))).alias("r")
    ).select(F.map_from_arrays("h", "r").alias("m"))
    return rows.select(*[F.col("m")[n].alias(n) for n in names])


def write_table(df: DataFrame, path: str, *, fmt: str = "parquet", mode: str = "errorifexists") -> str:
    """Write ``df`` to ``path`` (Parquet, or CSV with a header) and return the path."""
    writer = df.write.mode(mode)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.parquet(path)
    return path


def output_root(spark: SparkSession, *subdirs: str) -> str:
    """A fresh folder under the cluster's shared ``spark.checkpoint.dir`` for this run.

    Each call returns a new, unique path, so a run never overwrites or
    deletes what another run wrote.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("spark.checkpoint.dir is not set; pass an explicit output folder")
    parts = [base.rstrip("/"), "riskframe", *subdirs, uuid.uuid4().hex]
    return "/".join(parts)
