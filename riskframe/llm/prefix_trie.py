"""The prefix trie of conversations that are put together from others' beginnings.

A rebuilt conversation starts with the first turns of a base conversation and
goes on with its own. The trie has a node for each distinct beginning, so it
tells what a cache of prefixes saves, or where dialogues branch.

No rebuilt text is ever made. Every turn stands for a function
``x -> factor * x + term`` modulo 2^64 with an odd factor, and a run of turns for
their composition. Such functions form a group: from the compositions of the first
turns of each stored conversation follows that of any run between two turns, and
the beginning of a rebuilt conversation is its base's head followed by such a run.
Equal functions make a node. That they stand for equal turns is then checked
through the 128-bit references of the stored turns: if all members of every node
agree on their last one, they agree on all. Should two sequences collide, all is
repeated with other functions.

What a node tells of its subtree is a sum over the conversations that pass
through it. Each node counts for its smallest conversation, which is also the
smallest of all nodes below it that it passes, so one depth per conversation
tells which of its nodes count for it, and no pass over levels is needed.

Defined cases: turns of a conversation are ordered by ``turn``, null first, then
by role and text (32 characters, then the reference); null roles and texts count
as empty; rows without ``conv_id`` belong to no conversation; repeated rows are
turns of their own; a conversation may be as long as the table, since the sorted
pass cuts it anywhere; an empty table gives an empty result; other columns are not
read. The ids of the conversations that end at one node are hashed in order, a
node by one task, without being held.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from riskframe.llm.tables import stored

MODULUS = 1 << 64
#: A turn, its place in the conversation, and words and composition ``x -> scale * (x + shift)`` up to it.
TURNS = "conv_id long, ref_1 long, ref_2 long, words long, place long, total long, scale long, shift long"


def _inverse(odd: np.ndarray) -> np.ndarray:
    """Inverse of odd numbers modulo 2^64; each step doubles the right bits."""
    found = odd.copy()
    for _ in range(5):
        found *= np.uint64(2) - odd * found
    return found


def _unsigned(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).view(np.uint64)


def _compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Place, words and composition of sorted turns since their conversation's first turn in this partition."""
    part, at, last = TaskContext.get().partitionId(), 0, None
    place, total, scale, shift = 0, 0, np.uint64(1), np.uint64(0)
    for batch in batches:
        if not batch.num_rows:
            continue
        conv, rows = batch["conv_id"].to_numpy(), np.arange(batch.num_rows)
        scales = np.cumprod(np.concatenate(([scale], _unsigned(batch["factor"]) | np.uint64(1))))
        shifts = np.cumsum(np.concatenate(([shift], _unsigned(batch["term"]) * _inverse(scales[1:]))))
        totals = np.cumsum(np.concatenate(([total], batch["words"].to_numpy())))
        # What ran up to the row before a conversation's first is taken off its turns.
        first = np.maximum.accumulate(np.where(np.concatenate(([conv[0] != last], conv[1:] != conv[:-1])), rows, -1))
        ongoing = first < 0
        before = np.where(ongoing, np.uint64(1), scales[first])
        shifts = before * (shifts[1:] - np.where(ongoing, np.uint64(0), shifts[first]))
        scales = scales[1:] * _inverse(before)
        totals = totals[1:] - np.where(ongoing, 0, totals[first])
        places = rows + 1 + np.where(ongoing, place, -first)
        found = {c: batch[c] for c in ("conv_id", "ref_1", "ref_2", "words")}
        found |= {"place": places, "total": totals, "scale": scales.view(np.int64), "shift": shifts.view(np.int64)}
        yield pa.RecordBatch.from_pydict(found | {"part": np.full(len(rows), part, np.int32), "at": at + rows})
        at, last, place, total, scale, shift = at + len(rows), conv[-1], int(places[-1]), int(totals[-1]), scales[-1], shifts[-1]


def _carry(ends: list[Row]) -> dict[int, tuple[int, int, int, int, int]]:
    """What earlier partitions hold of each partition's first conversation: its id, place, words and composition."""
    carried, last = {}, (None, 0, 0, 1, 0)
    for end in sorted(ends):
        _, first, conv, place, total, scale, shift = end
        if first == last[0]:
            carried[end["part"]] = last
            if conv == first:
                _, before, words, scale_0, shift_0 = last
                shift = (shift_0 + shift * pow(scale_0, -1, MODULUS)) % MODULUS
                place, total, scale = place + before, total + words, scale * scale_0 % MODULUS
        last = conv, place, total, scale % MODULUS, shift % MODULUS
    return carried


def ordered_turns(turns: DataFrame, seed: int) -> DataFrame:
    """The turns of each conversation in order, with the columns of ``TURNS``.

    Sorted ranges of rows are composed on their own. A conversation that began in
    an earlier range goes on from there; one row for each range tells how.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        role.alias("role"),
        F.left(text, F.lit(32)).alias("start"),
        F.xxhash64(F.lit(1), role, text).alias("ref_1"),
        F.xxhash64(F.lit(2), role, text).alias("ref_2"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    order = [F.col("conv_id"), F.asc_nulls_first("turn"), *map(F.col, ("role", "start", "ref_1", "ref_2"))]
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    number = lambda name: F.xxhash64(F.lit(name), F.lit(seed), "ref_1", "ref_2").alias(name)
    rows = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    rows = rows.select("conv_id", "ref_1", "ref_2", "words", number("factor"), number("term"))
    rows = stored(rows.mapInArrow(_compose, TURNS + ", part int, at long"), "composed_turns")
    last = F.max_by(F.struct("conv_id", "place", "total", "scale", "shift"), "at").alias("last")
    ends = rows.groupBy("part").agg(F.min_by("conv_id", "at").alias("first"), last).select("part", "first", "last.*")
    carried = _carry(ends.collect())

    def go_on(batches):
        for batch in batches:
            part, conv = batch["part"].to_numpy(), batch["conv_id"].to_numpy()
            place, total, scale, shift = (batch[c].to_numpy().copy() for c in ("place", "total", "scale", "shift"))
            for p in set(np.unique(part).tolist()) & carried.keys():
                first, before, words, scale_0, shift_0 = carried[p]
                mine = (part == p) & (conv == first)
                place[mine] += before
                total[mine] += words
                shift.view(np.uint64)[mine] *= np.uint64(pow(scale_0, -1, MODULUS))
                shift.view(np.uint64)[mine] += np.uint64(shift_0)
                scale.view(np.uint64)[mine] *= np.uint64(scale_0)
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], *map(pa.array, (place, total, scale, shift))], names=batch.schema.names[:8])

    return stored(rows.mapInArrow(go_on, TURNS), "ordered_turns")


def _joined(head: pa.Array, before: pa.Array, now: pa.Array) -> pa.Array:
    """The function of all turns of ``head`` and then those after ``before`` up to ``now``."""
    (scale_h, shift_h), (scale_0, shift_0), (scale, shift) = ([_unsigned(c) for c in x.flatten()] for x in (head, before, now))
    run = scale * _inverse(scale_0)
    found = run * scale_h, run * scale_h * shift_h + scale * (shift - shift_0)
    return pa.StructArray.from_arrays([pa.array(f.view(np.int64)) for f in found], names=["factor", "term"])


def rebuilt_prefixes(turns: DataFrame, splices: DataFrame) -> DataFrame:
    """One row for each beginning of each rebuilt conversation, the empty one included.

    ``turns`` comes from ``ordered_turns``, ``splices`` is as for ``prefix_trie``.
    ``before`` counts the words ahead of the last turn, ``length`` all turns of the
    rebuilt conversation; ``factor`` and ``term`` tell its beginnings apart.
    """
    state = F.struct("scale", "shift")
    nothing = F.struct(F.lit(1).cast("long").alias("scale"), F.lit(0).cast("long").alias("shift"))
    spliced = splices.select(F.col("conv_id").alias("conv"), "base_id", "head")
    heads = turns.join(spliced, (F.col("conv_id") == F.col("base_id")) & (F.col("place") <= F.col("head")))
    of_base = heads.groupBy("conv").agg(
        F.max("place").alias("taken"), F.max("total").alias("base_words"), F.max_by(state, "place").alias("base_state")
    )
    own = turns.join(spliced.drop("base_id"), F.col("conv_id") == F.col("conv"))
    skipped = F.when(F.col("place") == F.col("head"), F.struct("total", state.alias("state")))
    whole = own.groupBy("conv").agg(F.max("place").alias("turns"), F.max_by(skipped, F.when(skipped.isNotNull(), 1)).alias("skipped"))
    whole = stored(spliced.join(whole, "conv").join(of_base, "conv", "left").select(
        "conv",
        "head",
        F.coalesce("taken", F.lit(0)).alias("taken"),
        (F.coalesce("taken", F.lit(0)) + F.greatest(F.col("turns") - F.col("head"), F.lit(0))).alias("length"),
        (F.coalesce("base_words", F.lit(0)) - F.coalesce("skipped.total", F.lit(0))).alias("more_words"),
        F.coalesce("base_state", nothing).alias("base_state"),
        F.coalesce("skipped.state", nothing).alias("skipped_state"),
    ), "rebuilt_conversations")
    columns = ["conv", "length", "depth", "ref_1", "ref_2", "words", "before", "base_state", "skipped_state", "state"]
    before = F.col("total") - F.col("words")
    zero = F.lit(0).cast("long")
    roots = whole.withColumns({c: zero for c in ("depth", "ref_1", "ref_2", "words", "before")})
    roots = roots.withColumns({c: nothing for c in ("base_state", "skipped_state", "state")})
    heads = heads.drop("head").join(whole.select("conv", "length"), "conv").withColumns(
        {"depth": F.col("place"), "before": before, "base_state": nothing, "skipped_state": nothing, "state": state}
    )
    own = turns.join(whole, (F.col("conv_id") == F.col("conv")) & (F.col("place") > F.col("head"))).withColumns(
        {"depth": F.col("taken") + F.col("place") - F.col("head"), "before": before + F.col("more_words"), "state": state}
    )
    rows = roots.select(columns).union(heads.select(columns)).union(own.select(columns))
    joined = F.arrow_udf(_joined, "struct<factor: long, term: long>")
    return rows.select(*columns[:-3], joined("base_state", "skipped_state", "state").alias("f")).select(*columns[:-3], "f.*")


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each run of equal ``factor`` and ``term``."""
    node, digest = None, None
    for batch in batches:
        found = []
        for factor, term, conv in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (factor, term) == node:
                digest.update(b",%d" % conv)
                continue
            if node:
                found.append((*node, digest.hexdigest()))
            node, digest = (factor, term), hashlib.sha256(b"%d" % conv)
        if found:
            yield _ends(found)
    if node:
        yield _ends([(*node, digest.hexdigest())])


def _ends(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=["factor", "term", "ends_sha256"])


def prefix_trie(turns: DataFrame, splices: DataFrame) -> DataFrame:
    """One row for each node of the trie of all rebuilt conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``splices`` says for
    each ``conv_id`` that its first ``head`` turns are those of ``base_id``. A node is
    named by its smallest conversation and its depth. ``saved_tokens`` counts the
    words that its subtree would hold once more for each further conversation.
    """
    node = ["factor", "term"]
    for seed in count():
        rows = stored(rebuilt_prefixes(ordered_turns(turns, seed), splices), "rebuilt_prefixes")
        same = [f(c).alias(f"{f.__name__}_{c}") for c in ("depth", "ref_1", "ref_2") for f in (F.min, F.max)]
        nodes = rows.groupBy(node).agg(F.min("conv").alias("top"), F.max("length").alias("reach"), F.count("*").alias("n"), *same)
        nodes = stored(nodes, "trie_nodes")
        if nodes.where("min_depth < max_depth or min_ref_1 < max_ref_1 or min_ref_2 < max_ref_2").isEmpty():
            break
    # Where a conversation is not the smallest, how far that goes, and whether its end is a leaf of its own.
    shared = rows.join(nodes.where("n > 1").select(*node, "top", "reach"), node)
    other, end = F.col("conv") != F.col("top"), F.col("depth") == F.col("length")
    own = shared.groupBy(F.col("conv").alias("of")).agg(
        F.count_if(other).alias("follows"),
        F.max(F.when(other, F.col("before") + F.col("words"))).alias("followed_words"),
        F.max_by("top", F.when(other, F.col("depth"))).alias("above"),
        F.bool_or(end & (other | (F.col("reach") > F.col("depth")))).alias("inner_end"),
    )
    follows = F.coalesce("follows", F.lit(0))
    mine = F.col("depth") >= follows
    found = rows.join(own, F.col("conv") == F.col("of"), "left").groupBy(node).agg(
        F.min("conv").alias("conv_id"),
        F.max("depth").alias("depth"),
        F.max(F.when(mine & (F.col("depth") > 0), F.when(F.col("depth") == follows, F.col("above")).otherwise(F.col("conv")))).alias("parent_conv_id"),
        F.count("*").alias("n_convs"),
        F.count_if((F.col("depth") < F.col("length")) & (F.col("depth") + 1 >= follows)).alias("n_children"),
        F.count_if(~F.coalesce("inner_end", F.lit(False))).alias("n_leaves"),
        F.coalesce(F.sum(F.when(~mine, F.col("followed_words") - F.col("before"))), F.lit(0)).alias("saved_tokens"),
    )
    ends = rows.where(end).select(*node, "conv").repartition(*node).sortWithinPartitions(*node, "conv")
    ends = ends.mapInArrow(_hash_ids, "factor long, term long, ends_sha256 string")
    return found.join(ends, node, "left").drop(*node).withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)))
