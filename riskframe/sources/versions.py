"""Published tables that later runs find again.

A folder holds numbered versions. A version becomes current when its marker file is
created, after all its tables are written, so readers see either all of a version or
none of it, and a run that breaks off changes nothing. Nothing is overwritten or
deleted. Earlier versions stay readable for whoever is reading them.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMPLETE"
VERSION = re.compile(r"v(\d{10})-[0-9a-f]{8}")


def _folder(spark: SparkSession, path: str):
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at, at.getFileSystem(spark._jsc.hadoopConfiguration())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder on any file system Spark reads; none if there is no such folder."""
    at, fs = _folder(spark, path)
    return sorted(f.getPath().getName() for f in fs.listStatus(at)) if fs.exists(at) else []


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the latest complete version, or None."""
    for name in reversed(list_names(spark, root)):
        if VERSION.fullmatch(name) and MARKER in list_names(spark, f"{root}/{name}"):
            return f"{root}/{name}"
    return None


@contextmanager
def new_version(spark: SparkSession, root: str) -> Iterator[str]:
    """A folder to write tables to; it becomes the current version when the block ends without an error."""
    last = max((int(m[1]) for m in map(VERSION.fullmatch, list_names(spark, root)) if m), default=0)
    folder = f"{root}/v{last + 1:010d}-{uuid.uuid4().hex[:8]}"
    yield folder
    at, fs = _folder(spark, f"{folder}/{MARKER}")
    if not fs.createNewFile(at):
        raise FileExistsError(str(at))


def read_published(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All tables of the current version by name; none before the first one."""
    folder = current_version(spark, root)
    names = list_names(spark, folder) if folder else []
    return {name: spark.read.parquet(f"{folder}/{name}") for name in names if not name.startswith("_")}


def publish_tables(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write ``tables`` as a new version and return them read back."""
    with new_version(spark, root) as folder:
        for name, table in tables.items():
            table.write.parquet(f"{folder}/{name}")
    return {name: spark.read.parquet(f"{folder}/{name}") for name in tables}
