"""Counts of byte contexts in texts, and scoring of texts against tables over contexts.

A context is the few bytes before a byte. Every text starts after ``depth``
line feeds, so its first bytes have a context too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.tables import text_values

#: Bytes of text that are looked at together; longer texts go alone.
CHUNK = 1 << 19


def _runs(texts: Iterator[bytes]) -> Iterator[list[bytes]]:
    """Texts in their order, in lists of up to ``CHUNK`` bytes."""
    run, size = [], 0
    for text in texts:
        if run and size + len(text) > CHUNK:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


def grams(column: pa.Array, depth: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield first row, text boundaries and codes of runs of rows.

    A code is a byte with the ``depth`` bytes before it, first byte highest.
    Codes of row ``first + i`` lie between boundaries ``2 * i`` and ``2 * i + 1``;
    those of ``depth`` line feeds follow each row.
    """
    pad, first = b"\n" * depth, 0
    for texts in _runs(text_values(column)):
        data = np.frombuffer(pad + pad.join([*texts, b""]), np.uint8)
        codes = np.zeros(len(data) - depth, np.uint32)
        for at in range(depth + 1):
            codes <<= np.uint32(8)
            codes |= data[at : at + len(codes)]
        lengths = np.array([len(t) for t in texts])
        ends = np.cumsum(lengths + depth) - depth
        yield first, np.stack((ends - lengths, ends), 1).ravel(), codes
        first += len(texts)


def _added(counts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    codes, at = np.unique(np.concatenate([c for c, _ in counts]), return_inverse=True)
    return codes, np.bincount(at, np.concatenate([n for _, n in counts]), len(codes)).astype(np.int64)


def gram_counts(docs: DataFrame, text_col: str, group_col: str, *, depth: int) -> DataFrame:
    """``grp``, ``context``, ``byte`` and count ``n`` over all texts of each group.

    Counts are added up within each task before they are shuffled.
    """
    texts = docs.select(F.col(group_col).cast("string").alias("grp"), F.col(text_col).alias("text"))

    def count(batches):
        totals: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        for batch in batches:
            names, of = np.unique(np.array(batch.column(0).to_pylist(), object).astype(str), return_inverse=True)
            for i, name in enumerate(names.tolist()):
                rows = batch.column(1).take(pa.array(np.flatnonzero(of == i)))
                for _, bounds, codes in grams(rows, depth):
                    inside = np.ones(len(codes), bool)
                    inside[(bounds[1::2, None] + np.arange(depth)).ravel()] = False
                    found = totals.setdefault(name, [])
                    found.append(np.unique(codes[inside], return_counts=True))
                    # Adding up costs a sort of all that is known so far, so new counts wait until they are as many.
                    if sum(len(c) for c, _ in found[1:]) > max(len(found[0][0]), CHUNK):
                        found[:] = [_added(found)]
        for name, counts in totals.items():
            found, n = _added(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(found)), pa.array((found >> 8).astype(np.int64)),
                 pa.array((found & 255).astype(np.int32)), pa.array(n)],
                names=["grp", "context", "byte", "n"],
            )

    counted = texts.mapInArrow(count, "grp string, context long, byte int, n long")
    return counted.groupBy("grp", "context", "byte").agg(F.sum("n").alias("n"))


class ContextTable:
    """Bits that each byte costs after each context, for one or more models.

    ``contexts`` lists the known contexts of full depth; row 0 of ``bits``
    serves all others with the same last byte where ``shorter`` has none.
    """

    def __init__(self, depth: int, rows: np.ndarray, bits: np.ndarray):
        self.depth = depth
        self.rows = rows
        self.bits = bits

    def cost(self, column: pa.Array) -> np.ndarray:
        """Total bits of each text under each model."""
        out = np.zeros((len(column), self.bits.shape[1]))
        for first, bounds, codes in grams(column, self.depth):
            at = self.rows[codes >> 8].astype(np.int64) << 8 | (codes & 255)
            for model in range(self.bits.shape[1]):
                total = np.concatenate(([0.0], np.cumsum(self.bits[at, model], dtype=np.float64)))
                out[first : first + len(bounds) // 2, model] = total[bounds[1::2]] - total[bounds[::2]]
        return out
