"""Arrays of values that travel between tasks as one row for each shard.

Tables with a row for each word of each text are dear to shuffle row by row.
Here tasks collect the values for each shard in arrays, and whole shards are then
worked on with NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Values of a column that a task collects before it hands them on.
ENTRIES = 1 << 18
#: Shards are numbered in 16 bits.
MOST_SHARDS = 1 << 16
#: What shards tell of texts or words is added up in so many groups. Each shard hands a row to
#: each group, so their number is fixed: if it grew too, rows would grow with the square of the input.
GROUPS = 64
_LOW = (1 << 31) - 1


def shard_column(value: str, shards: int) -> Column:
    """The shard of each hash in a column, as ``pack`` deals them."""
    return (F.col(value).bitwiseAND(F.lit(_LOW)) % shards).cast("int")


def names(schema: str) -> list[str]:
    """The column names of a schema."""
    return [field.split()[0] for field in schema.split(", ")]


def packed(by: np.ndarray, columns: list[np.ndarray], shards: int, schema: str) -> pa.RecordBatch:
    """Rows of a shard and an array for each column; ``by`` has the hashes to deal by."""
    # Sorting numbers of 16 bits takes time in proportion to how many there are.
    shard = ((by.view(np.int64) & _LOW) % shards).astype(np.uint16)
    order = np.argsort(shard, kind="stable")
    sizes = np.bincount(shard, minlength=shards)
    filled = np.flatnonzero(sizes)
    offsets = pa.array(np.concatenate(([0], np.cumsum(sizes[filled]))).astype(np.int32))
    lists = [pa.ListArray.from_arrays(offsets, pa.array(c[order])) for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(filled.astype(np.int32)), *lists], names=names(schema))


def pack(found: Iterator[tuple[np.ndarray, ...]], shards: int, schema: str) -> Iterator[pa.RecordBatch]:
    """``packed`` for many arrays one after the other; the first of each tuple has the hashes to deal by."""
    kept, size = [], 0
    for columns in found:
        kept.append(columns)
        size += len(columns[0])
        if size >= ENTRIES:
            by, *joined = map(np.concatenate, zip(*kept, strict=True))
            kept, size = [], 0
            yield packed(by, joined, shards, schema)
    if size:
        by, *joined = map(np.concatenate, zip(*kept, strict=True))
        yield packed(by, joined, shards, schema)


def unpack(table: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    """The columns of a shard's rows, each as one array."""
    chunks = [c.chunks if isinstance(c, pa.ChunkedArray) else [c] for c in table.columns[1:]]
    return [np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in column]) for column in chunks]


def added(key: np.ndarray, columns: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Each key once, and the sums of its values in each column."""
    key, of = np.unique(key, return_inverse=True)
    return key, [np.bincount(of, c, len(key)) for c in columns]


def sums(rows: DataFrame, schema: str) -> DataFrame:
    """For each value of the first packed column the sums of the others.

    Workers hold the sums and few of the rows, however many there are.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, kept, size = None, [], 0
        for batch in batches:
            for at in range(len(batch)):
                kept.append(unpack(batch.slice(at, 1)))
                size += len(kept[-1][0])
                # Adding up costs a sort of all sums so far, so new values wait until they are as many.
                if size >= max(ENTRIES, len(total[0]) if total else 0):
                    total, kept, size = _joined(total, kept), [], 0
        key, *columns = _joined(total, kept)
        for at in range(0, len(key), ENTRIES):
            yield pa.RecordBatch.from_arrays([pa.array(c[at : at + ENTRIES]) for c in (key, *columns)], names=names(schema))

    return rows.groupBy("shard").applyInArrow(add, schema)


def _joined(total: list[np.ndarray] | None, kept: list[list[np.ndarray]]) -> list[np.ndarray]:
    key, *columns = map(np.concatenate, zip(*([total] if total else []), *kept, strict=True))
    key, columns = added(key, columns)
    return [key, *columns]
