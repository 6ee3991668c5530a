"""Helpers shared by the corpus operators: stored tables and Arrow text buffers."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from riskframe.sources import io

ROWS_HELD = 256
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Later actions then start from files that outlive any executor instead of
    repeating the work behind ``df``.
    """
    spark = df.sparkSession
    path = io.write_table(df, io.output_root(spark, name))
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def held(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` stored like ``stored`` does, but only for as long as the block runs."""
    spark = df.sparkSession
    path = io.write_table(df, io.output_root(spark, name))
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def shared(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """``value`` on every worker, until the block ends."""
    sent = spark.sparkContext.broadcast(value)
    try:
        yield sent
    finally:
        sent.destroy()


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def brief_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the block, what a query has shuffled leaves the disks when the query ends."""
    return _setting(spark, SHUFFLE_CLEANUP, "true")


def small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the block, workers get texts in batches of few rows, of which Spark and they each hold copies."""
    return _setting(spark, BATCH_ROWS, "1000")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, longer if ``df`` has a column of that name."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column end to end, and where each row starts.

    The second array has one entry more than there are rows. A null text
    counts as empty.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def text_values(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each row of a text column; a null text counts as empty.

    Few rows are held at a time, so that a worker needs little more than the column.
    """
    for start in range(0, len(column), ROWS_HELD):
        yield from pc.fill_null(column.slice(start, ROWS_HELD).cast(pa.large_binary()), b"").to_pylist()
