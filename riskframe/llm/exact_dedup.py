"""Exact deduplication of texts behind a two-pass Bloom filter.

Two texts are equal when they are identical after lower-casing A-Z. The first
pass counts, for every text's hash, a few cells of a filter and keeps the
cells that were hit at least twice. The second pass tests each row against
those cells: a row with a cell that only it has hit cannot have a twin and goes
straight through, and only the others are shuffled and grouped by digest.

The filter grows with the number of rows up to ``max_filter_bits``, which
bounds what is broadcast. A filter that is too small for its rows lets more
unique rows into the shuffle; it never changes the result.

Defined cases: a null text is an empty text, and all empty texts are equal; a
null id ranks below every other id; of rows that share both text and the
largest id exactly one stays; an empty table gives an empty result; columns
beyond the id and the text are carried along whatever their names.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.llm.tables import stored, text_values

#: Cells that each hash sets.
CELLS = 2
#: Filter bits for each row, before rounding up to a power of two.
BITS_PER_ROW = 16


@F.arrow_udf(T.StringType())
def text_digest(text: pa.Array) -> pa.Array:
    """SHA-256 of the text with A-Z lower-cased, as lower-case hex."""
    return pa.array([hashlib.sha256(t.lower()).hexdigest() for t in text_values(text)], pa.string())


def _cells(digest, bits: int):
    """Filter cells of a digest: separate slices of one 64-bit hash."""
    h = F.xxhash64(digest)
    return [F.shiftrightunsigned(h, 32 * i).bitwiseAND(F.lit(bits - 1)) for i in range(CELLS)]


def repeated_cells(digests: DataFrame, *, max_filter_bits: int = 1 << 29) -> np.ndarray:
    """First pass: a bitmap of the cells hit at least twice by the ``digest`` column."""
    rows = digests.count()
    bits = 1 << min(max(16, (BITS_PER_ROW * rows - 1).bit_length()), max_filter_bits.bit_length() - 1)
    hits = digests.select(F.explode(F.array(*_cells("digest", bits))).alias("cell")).groupBy("cell").count()
    pages = (
        hits.where("count > 1")
        .groupBy(F.bitmap_bucket_number("cell").alias("page"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bitmap"))
    )
    # Spark numbers bitmap pages so that position 0 of page 1 is value 1; value 0 has page 0.
    size = 4096
    bitmap = np.zeros(bits // 8 + 2 * size, np.uint8)
    for page in pages.toLocalIterator():
        bitmap[page["page"] * size : (page["page"] + 1) * size] = np.frombuffer(page["bitmap"], np.uint8)
    return bitmap


def maybe_repeated(digests: DataFrame, bitmap: np.ndarray):
    """Second pass: a predicate on ``digest`` that is true for every text with a twin."""
    bits = (len(bitmap) // 4096 - 2) * 4096 * 8
    shared = digests.sparkSession.sparkContext.broadcast(bitmap)

    @F.arrow_udf("boolean")
    def hit(page: pa.Array, position: pa.Array) -> pa.Array:
        at = page.to_numpy(zero_copy_only=False) * 32768 + position.to_numpy(zero_copy_only=False)
        return pa.array((shared.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1)

    found = F.lit(True)
    for cell in _cells("digest", bits):
        found = found & hit(F.bitmap_bucket_number(cell), F.bitmap_bit_position(cell))
    return found


def mark_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the document that stands for its text.

    Returns ``doc_id``, ``keep_id`` (id of the row that stays), ``group_size``,
    ``kept`` and ``text_sha256`` of the lower-cased text.
    """
    rows = stored(
        docs.select(F.col(id_col).alias("doc_id"), text_digest(F.col(text_col)).alias("digest"))
        .withColumn("row", F.monotonically_increasing_id()),
        "text_digests",
    )
    maybe = maybe_repeated(rows, repeated_cells(rows))
    marked = rows.withColumn("maybe", maybe)
    unique = marked.where(~F.col("maybe")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), F.col("digest").alias("text_sha256"),
    )
    candidates = marked.where("maybe").drop("maybe")
    groups = candidates.groupBy(F.col("digest").alias("text_sha256")).agg(
        F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size")
    )
    repeated = candidates.join(groups, F.col("digest") == F.col("text_sha256")).select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256",
    )
    return unique.unionByName(repeated)


def drop_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each text, columns unchanged.

    Rows without a twin never leave their partition.
    """
    rows = docs.select(F.struct("*").alias("doc"), text_digest(F.col(text_col)).alias("digest"))
    maybe = maybe_repeated(rows, repeated_cells(stored(rows.select("digest"), "text_digests")))
    marked = rows.withColumn("maybe", maybe)
    candidates = marked.where("maybe")
    best = candidates.groupBy(F.col("digest").alias("text_sha256")).agg(F.max(f"doc.{id_col}").alias("keep_id"))
    kept = candidates.join(
        best, (F.col("digest") == F.col("text_sha256")) & F.col(f"doc.{id_col}").eqNullSafe(F.col("keep_id"))
    ).dropDuplicates(["digest"])
    return marked.where(~F.col("maybe")).select("doc.*").unionByName(kept.select("doc.*"))
