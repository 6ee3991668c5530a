"""Mixing sources to target weights by entropy balancing.

Every source gets a target number of words. Among all ways to reweight the
documents that meet the targets, entropy balancing takes the one that stays
closest to taking each document once: a document of ``size`` words is taken at
the rate exp(multiplier * size), with one multiplier for each source, up to a
limit. A source that has to shrink thus loses its longest documents first, and
one that has to grow repeats them. Newton iterations on the convex dual find
the multipliers; Spark adds up the moments that each step needs, from counts
of documents by source and size.

Rates then become whole copies. Documents of a source and similar size are
ordered by size and the fraction of a copy is carried along that order, so
neighbours balance each other; a last step moves copies of a few documents of
assorted sizes to meet the target closely.

Sources stay in tables throughout, so there may be as many as web hosts.

Defined cases: a null text or one without words has size 0, and is kept once;
a null source is a source of its own, after all others; repeated rows count as
documents of their own; a corpus without words has targets of 0; an empty
table gives an empty result; other columns are not read.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.llm.tables import stored, text_values
from riskframe.operators.joins import with_rank

#: Parts that documents of one source and size are ranked in.
RANK_PARTS = 64
#: Bands of document sizes, for each doubling of the size, along which fractions of copies are carried.
BANDS = 8
#: Documents for each source, power of two of the size, and fate that the last step may move.
MOVABLE = 8


@F.arrow_udf(T.LongType())
def word_count(text: pa.Array) -> pa.Array:
    """Number of runs without ASCII white space."""
    return pa.array([len(t.split()) for t in text_values(text)], pa.int64())


def weigh_sources(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """``sources`` with a ``weight``: ``weights`` in turn, by code point of ``source``, null last."""
    # Ranks count from the last source, so the number of named ones turns them round.
    named = sources.where("source is not null").count()
    number = F.coalesce(named - F.col("from_last"), F.lit(named))
    turn = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.pmod(number, F.lit(len(weights))) + 1).cast("int"))
    return with_rank(sources, "source", "from_last").select("source", "source_size", number.alias("source_no"), turn.alias("weight"))


def token_targets(sources: DataFrame, max_repeat: float) -> DataFrame:
    """``sources`` with the ``target`` of each: all words shared by ``weight``, none above ``max_repeat`` times its ``source_size``.

    What a full source can't take goes to the others by weight. All sources
    that aren't full get the same number of words for each unit of weight, so
    that number is all there is to find; it only grows, and stops when no
    further source is full.
    """
    share, before = F.lit(0.0), -1
    while True:
        full = share * F.col("weight") > max_repeat * F.col("source_size")
        found = sources.agg(
            F.count_if(full).alias("full"),
            (F.sum("source_size") - max_repeat * F.sum(F.when(full, F.col("source_size")).otherwise(0))).alias("left"),
            F.sum(F.when(~full, F.col("weight"))).alias("open"),
        ).first()
        if found["full"] == before or not found["open"]:
            return sources.withColumn("target", F.when(full, max_repeat * F.col("source_size")).otherwise(share * F.col("weight")).cast("double"))
        share, before = F.lit(found["left"] / found["open"]), found["full"]


def balance(counts: DataFrame, sources: DataFrame, max_repeat: float, *, tolerance: float = 1e-7) -> DataFrame:
    """``sources`` with the ``multiplier`` at which each takes its ``target`` words.

    ``counts`` has the number ``n`` of documents for each ``source_no`` and
    ``size`` above 0. The dual of a source has the slope target - words taken,
    which Newton's method brings to 0. Its root lies between bounds known from
    the start; a step that would leave them halves the distance instead.
    """
    ratio = F.col("target") / F.col("source_size")
    state = sources.where("target > 0").select(
        "source_no", "target",
        F.when(ratio >= max_repeat, math.log(max_repeat)).otherwise(0.0).alias("multiplier"),
        F.least(F.log(ratio), F.lit(0.0)).alias("low"),
        F.when(ratio > 1, math.log(max_repeat)).otherwise(0.0).alias("high"),
        F.lit(False).alias("met"),
    )
    m, gap = F.col("multiplier"), F.col("target") - F.col("taken")
    rate = F.exp(m * F.col("size"))
    words = F.col("n") * F.col("size") * F.least(rate, F.lit(float(max_repeat)))
    change = F.when(rate < max_repeat, F.col("n") * F.col("size") * F.col("size") * rate).otherwise(0.0)
    # Decimal sums don't depend on the order of their rows, so that reruns agree.
    sums = [F.sum(c.cast("decimal(38,6)")).cast("double").alias(name) for c, name in ((words, "taken"), (change, "change"))]
    low, high = F.when(gap > 0, m).otherwise(F.col("low")), F.when(gap > 0, F.col("high")).otherwise(m)
    # The logarithm of the words taken is nearly straight where the words themselves grow exponentially.
    step = m + F.log(F.col("target") / F.col("taken")) * F.col("taken") / F.col("change")
    while True:
        moments = counts.join(state.where("not met"), "source_no").groupBy("source_no").agg(*sums)
        known = state.join(moments, "source_no", "left").withColumn(
            "met", F.col("met") | (F.abs(gap) <= tolerance * F.col("target")) | (F.col("high") - F.col("low") < 1e-15)
        )
        inside = (step > low) & (step < high)
        following = F.when(F.col("met"), m).when(inside, step).otherwise((low + high) / 2)
        state = stored(
            known.select("source_no", "target", following.alias("multiplier"), low.alias("low"), high.alias("high"), "met"),
            "multipliers",
        )
        if state.where("not met").isEmpty():
            return sources.join(state.select("source_no", "multiplier"), "source_no", "left").fillna(0.0, ["multiplier"])


def _settle(rows: pd.DataFrame, max_copies: int) -> pd.DataFrame:
    """Move single copies of the given documents while that brings the source nearer to its target."""
    gap = float(rows["gap"].iloc[0])
    step = np.concatenate((rows["size"], -rows["size"])).astype(float)
    free = np.concatenate((rows["copies"] < max_copies, rows["copies"] > 0))
    moved = np.zeros(len(rows), np.int64)
    while free.any():
        best = int(np.where(free, abs(gap - step), np.inf).argmin())
        if abs(gap - step[best]) >= abs(gap):
            break
        gap -= step[best]
        at = best % len(rows)
        moved[at] = 1 if best < len(rows) else -1
        free[[at, at + len(rows)]] = False
    return pd.DataFrame({"row": rows["row"], "moved": moved})[moved != 0]


def mix_sources(
    docs: DataFrame,
    *,
    weights: tuple[float, ...] = (5, 2, 1),
    max_repeat: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per document with how often the mix takes it.

    Sources in code-point order get ``weights`` in turn. Returns ``doc_id``,
    ``size``, ``source_size``, ``target`` (both of the document's source),
    ``copies`` and ``taken`` (copies times size).
    """
    sized = stored(
        docs.select(
            F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")
        ).withColumn("row", F.monotonically_increasing_id()),
        "document_sizes",
    )
    sources = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "source_sizes")
    sources = stored(token_targets(stored(weigh_sources(sources, weights), "source_weights"), max_repeat), "source_targets")
    by_source = sources.withColumnRenamed("source", "name")
    counts = sized.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n"))
    counts = stored(counts.join(by_source, F.col("source").eqNullSafe(F.col("name"))).select("source_no", "size", "n"), "size_counts")
    by_source = stored(balance(counts, by_source, max_repeat), "source_rates")

    rate = F.round(F.least(F.exp(F.col("multiplier") * F.col("size")), F.lit(float(max_repeat))), 9)
    part = F.pmod(F.xxhash64("doc_id"), F.lit(RANK_PARTS))
    sized = (
        sized.join(by_source, F.col("source").eqNullSafe(F.col("name")))
        .select("doc_id", "row", "source_no", "size", "source_size", "target", rate.alias("rate"), part.alias("part"))
    )
    classes = sized.where("size > 0").groupBy("source_no", "size", "part").agg((F.count("*") * F.first("rate")).alias("copies"))
    band = Window.partitionBy("source_no", F.floor(F.log2("size") * BANDS)).orderBy("size", "part")
    before = F.coalesce(F.sum("copies").over(band.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    classes = classes.select("source_no", "size", "part", before.alias("before"))
    rank = F.row_number().over(Window.partitionBy("source_no", "size", "part").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id"))
    upto = F.col("before") + F.col("rank") * F.col("rate") + 0.5
    copies = F.least(F.floor(upto) - F.floor(F.col("before") + (F.col("rank") - 1) * F.col("rate") + 0.5), F.lit(max_repeat))
    columns = ["doc_id", "row", "source_no", "size", "source_size", "target"]
    rounded = stored(
        sized.where("size > 0").withColumn("rank", rank).join(classes, ["source_no", "size", "part"])
        .select(*columns, copies.alias("copies"))
        .unionByName(sized.where("size = 0").select(*columns, F.lit(1).cast("long").alias("copies"))),
        "rounded_copies",
    )

    gaps = rounded.groupBy("source_no").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("gap"))
    kind = Window.partitionBy("source_no", F.floor(F.log2("size")), "copies").orderBy(F.xxhash64("doc_id"), "row")
    movable = (
        rounded.where("size > 0")
        .withColumn("nth", F.row_number().over(kind))
        .where(F.col("nth") <= MOVABLE)
        .join(gaps, "source_no")
        .select("source_no", "row", "size", "copies", "gap")
    )
    moves = movable.groupBy("source_no").applyInPandas(lambda rows: _settle(rows, max_repeat), "row long, moved long")
    final = F.col("copies") + F.coalesce("moved", F.lit(0))
    return (
        rounded.join(moves, "row", "left")
        .select("doc_id", "size", "source_size", "target", final.alias("copies"), (final * F.col("size")).alias("taken"))
    )


def repeat_documents(docs: DataFrame, mixed: DataFrame, *, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with every row as often as ``mixed`` has copies of its id, columns unchanged.

    Rows that share an id share its copies: each gets their mean, rounded up or
    down by its place in the table.
    """
    copies = mixed.groupBy(F.col("doc_id").alias("mixed_id")).agg(F.avg("copies").alias("mixed_copies"))
    place = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(1 << 20)) / float(1 << 20)
    rows = docs.select(F.struct("*").alias("doc"), place.alias("place")).join(copies, F.col(f"doc.{id_col}").eqNullSafe(F.col("mixed_id")))
    times = F.floor(F.col("mixed_copies") + F.col("place")).cast("int")
    return rows.select("doc", F.explode(F.array_repeat(F.lit(0), times))).select("doc.*")
