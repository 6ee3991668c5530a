"""Removal of repeated passages by sorting suffixes, deep and shallow.

A passage is removed when all of its ``length`` bytes also start somewhere
else. Every such window is compared, but few of them are shipped:

1. Neighbouring windows whose smallest gram hash lies at the same place form a
   run. Equal windows have equal smallest grams, so a run whose gram occurs
   nowhere else holds no repeated window, and runs with equal bytes are
   repeated altogether. Both are settled on hashes.
2. What remains are runs that share a gram but not all of their bytes, as
   around the ends of copied passages. One copy of each is cut out of its
   document, and runs with the same gram are brought together.
3. There, the suffixes that start in a run are ordered: multikey quicksort by
   words up to a shallow depth, then blind tries for groups that are still
   together. A trie compares each suffix once with the group's leader and
   branches by where and how it differs; suffixes that reach the full length
   are repeated.

Runs that share a gram with more than ``max_runs`` others are cut into single
windows, which are dealt by their own hash, so that no gram fills one task.

Defined cases: a null text is empty; texts shorter than ``length`` stay whole;
a row that occurs twice repeats all of its windows; rows with a null id are
told apart by their text; an empty table gives an empty result; other columns
are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.tables import stored, text_values

#: Bytes of a gram; windows that share none aren't compared.
GRAM = 32
#: Windows that are worked on together. Positions in them take the low bits of a hash.
CHUNK = 1 << 20
PLACE = np.uint64((1 << 22) - 1)
#: Words of eight bytes that quicksort orders before tries take over.
SHALLOW = 2

RUN = "gram long, run long, first int, windows int, times int"


def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Random values of bytes, and powers of an odd number and of its inverse modulo 2^64."""
    random = np.random.default_rng(7)
    base = int(random.integers(1 << 62, dtype=np.uint64)) * 2 + 1
    powers = []
    for factor in (base, pow(base, -1, 1 << 64)):
        row = np.full(2 * CHUNK, factor, np.uint64)
        row[0] = 1
        powers.append(np.multiply.accumulate(row))
    return random.integers(1 << 64, size=256, dtype=np.uint64, endpoint=False), *powers, base


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def runs_of(data: np.ndarray, ends: np.ndarray, length: int, tables) -> pd.DataFrame:
    """Runs of windows in texts that lie end to end and stop at ``ends``.

    ``place`` is a run's first window in ``data``. Equal runs that follow each
    other, as in periodic text, are one row with their number in ``times``.
    """
    letters, powers, inverses, base = tables
    n = len(data) - length + 1
    if n <= 0:
        return pd.DataFrame({c: np.empty(0, np.int64) for c in ("gram", "run", "place", "windows", "times")})
    values = letters[data]
    grams, size = values, 1
    while size < GRAM:
        grams = grams[: len(grams) - size] * np.uint64(pow(base, size, 1 << 64)) + grams[size:]
        size *= 2
    grams = _mixed(grams)
    least = (grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64)
    width, size = length - GRAM + 1, 1
    while 2 * size <= width:
        least = np.minimum(least[: len(least) - size], least[size:])
        size *= 2
    least = np.minimum(least[:n], least[width - size : width - size + n])
    place = (least & PLACE).astype(np.int64)

    text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))[:n]
    inside = np.arange(n) + length <= ends[text]
    new = np.ones(n, bool)
    new[1:] = (place[1:] != place[:-1]) | (text[1:] != text[:-1])
    starts = np.flatnonzero(new & inside)
    stops = np.append(np.flatnonzero(new), n)
    stops = stops[np.searchsorted(stops, starts, "right")]
    last = ends[text[starts]] - length + 1
    count = np.minimum(stops, last) - starts

    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * powers[: len(values)], dtype=np.uint64)))
    run = _mixed((sums[starts + count + length - 1] - sums[starts]) * inverses[starts] + count.astype(np.uint64))
    gram = grams[place[starts]]
    again = np.zeros(len(starts), bool)
    again[1:] = (run[1:] == run[:-1]) & (gram[1:] == gram[:-1]) & (starts[1:] == starts[:-1] + count[:-1])
    again[1:] &= text[starts[1:]] == text[starts[:-1]]
    first = np.flatnonzero(~again)
    return pd.DataFrame({
        "gram": gram[first].view(np.int64), "run": run[first].view(np.int64), "place": starts[first],
        "windows": count[first], "times": np.diff(np.append(first, len(starts))),
    })


def window_runs(texts: DataFrame, length: int) -> DataFrame:
    """The runs of all ``text``, with the columns before it carried along."""
    keys = [c for c in texts.columns if c != "text"]

    def pieces(column) -> Iterator[tuple[int, int, bytes]]:
        for row, text in enumerate(text_values(column)):
            for at in range(0, len(text) - length + 1, CHUNK):
                yield row, at, text[at : at + CHUNK + length - 1]

    def find(batches):
        tables = _powers()
        for batch in batches:
            held, size = [], 0
            for piece in [*pieces(batch.column("text")), None]:
                if held and (piece is None or size + len(piece[2]) > CHUNK + length):
                    ends = np.cumsum([len(p[2]) for p in held])
                    runs = runs_of(np.frombuffer(b"".join(p[2] for p in held), np.uint8), ends, length, tables)
                    of = np.searchsorted(ends, runs["place"].to_numpy(), "right")
                    row, at = np.array([p[:2] for p in held]).T
                    first = runs["place"].to_numpy() - np.append(0, ends)[of] + at[of]
                    columns = [batch.column(k).take(pa.array(row[of])) for k in keys]
                    rest = [runs["gram"], runs["run"], first.astype(np.int32), runs["windows"].astype(np.int32), runs["times"].astype(np.int32)]
                    yield pa.RecordBatch.from_arrays(
                        columns + [pa.array(np.asarray(c)) for c in rest], names=[*keys, "gram", "run", "first", "windows", "times"]
                    )
                    held, size = [], 0
                if piece is not None:
                    held.append(piece)
                    size += len(piece[2])

    kept = ", ".join(f"{k} {t}" for k, t in texts.dtypes if k != "text")
    return texts.mapInArrow(find, f"{kept}, {RUN}")


def repeated_suffixes(data: bytes, starts: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """Which of the suffixes at ``starts`` share ``length`` bytes with another of their ``group``."""
    padded = np.frombuffer(data + bytes(8), np.uint8)
    words = np.ndarray(len(padded) - 7, ">u8", padded, strides=(1,))
    found = np.zeros(len(starts), bool)

    def together(order, *keys):
        """Number the groups of equal keys in this order, and leave out those of one."""
        new = np.ones(len(order), bool)
        new[1:] = np.logical_or.reduce([k[order][1:] != k[order][:-1] for k in keys])
        number = np.cumsum(new) - 1
        keep = np.bincount(number)[number] > 1
        return order[keep], number[keep]

    # Shallow: quicksort by one word after another within what the words before have left together.
    at = np.arange(len(starts))
    for depth in range(SHALLOW):
        if not len(at):
            return found
        word = words[starts[at] + 8 * depth].astype(np.uint64)
        order, group = together(np.lexsort((word, group)), group, word)
        at = at[order]
    # Deep: all groups grow one blind trie each, a level at a time, with their first suffix as leader.
    while len(at):
        leads = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        leader = np.repeat(leads, np.diff(np.append(leads, len(at))))
        mine, lead = starts[at], starts[at[leader]]
        common, branch = np.full(len(at), length), np.zeros(len(at), np.int64)
        same = np.setdiff1d(np.arange(len(at)), leads, assume_unique=True)
        for depth in range(8 * SHALLOW, length, 8):
            a, b = words[mine[same] + depth].astype(np.uint64), words[lead[same] + depth].astype(np.uint64)
            differ = a != b
            if differ.any():
                apart, bits = same[differ], (a ^ b)[differ]
                # Only the highest bit that differs matters; without its neighbour, doubles don't round it up.
                highest = np.frexp((bits & ~(bits >> np.uint64(1))).astype(np.float64))[1]
                byte = depth + (64 - highest) // 8
                common[apart] = np.minimum(byte, length)
                branch[apart] = padded[np.minimum(mine[apart] + common[apart], len(padded) - 1)]
                same = same[~differ]
        equal = common >= length
        equal[leads] = False
        found[at[equal]] = True
        found[at[leader[equal]]] = True
        rest = np.flatnonzero(common < length)
        if not len(rest):
            break
        g, c, b = group[rest], common[rest], branch[rest]
        order, group = together(np.lexsort((b, c, g)), g, c, b)
        at = at[rest[order]]
    return found


def _compare_runs(length: int):
    """A task's runs, compared gram by gram: first and last repeated window of each run."""

    def compare(batches):
        tables = [b for b in batches if b.num_rows]
        if not tables:
            return
        rows = pa.Table.from_batches(tables).sort_by("deal").combine_chunks()
        sizes = rows["windows"].to_numpy().astype(np.int64)
        deal = rows["deal"].to_numpy()
        borders = np.append(np.flatnonzero(np.r_[True, deal[1:] != deal[:-1]]), len(deal))
        windows = np.append(0, np.cumsum(sizes))[borders]
        low = 0
        while low < len(borders) - 1:
            high = max(low + 1, int(np.searchsorted(windows, windows[low] + 2 * CHUNK, "right")) - 1)
            a, b = int(borders[low]), int(borders[high])
            part, n = rows.slice(a, b - a), sizes[a:b]
            texts = part["bytes"].to_pylist()
            begin = np.cumsum([0, *map(len, texts)])[:-1]
            place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            of = np.repeat(np.arange(b - a), n)
            found = np.flatnonzero(repeated_suffixes(b"".join(texts), begin[of] + place, deal[a:b][of], length))
            low = high
            if len(found):
                run, first = np.unique(of[found], return_index=True)
                final = np.append(first[1:], len(found)) - 1
                offset = part["offset"].to_numpy()[run]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part["gram"].to_numpy()[run]), pa.array(part["run"].to_numpy()[run]),
                     pa.array((place[found[first]] + offset).astype(np.int32)), pa.array((place[found[final]] + offset).astype(np.int32))],
                    names=["gram", "run", "low", "high"],
                )

    return compare


def repeated_spans(docs: DataFrame, *, length: int = 200, max_runs: int = 100_000) -> DataFrame:
    """``id``, ``hash`` and ``spans`` (start and end of removed bytes) of texts with repeated passages.

    ``docs`` has the columns ``id``, ``hash`` and ``text``.
    """
    runs = window_runs(docs, length)
    # A gram that occurs once settles its run; so does one whose runs are all equal.
    grams = runs.groupBy(F.col("gram").alias("shared")).agg(
        F.sum("times").alias("uses"), (F.min("run") != F.max("run")).alias("mixed")
    ).where("uses > 1").drop("uses")
    runs = stored(runs.join(grams, F.col("gram") == F.col("shared")).drop("shared"), "shared_runs")

    classes = runs.groupBy("gram", "run").agg(
        F.sum("times").alias("copies"), F.first("mixed").alias("mixed"), F.min(F.struct("id", "hash", "first", "windows")).alias("at")
    )
    whole = classes.where("copies > 1").select("gram", "run", F.lit(0).alias("low"), (F.col("at.windows") - 1).alias("high"))
    wanted = classes.where("mixed").select("at.id", "at.hash", F.struct("gram", "run", "at.first", "at.windows").alias("cut"))
    wanted = wanted.groupBy(F.col("id").alias("in_id"), F.col("hash").alias("in_hash")).agg(F.collect_list("cut").alias("cuts"))
    same_text = F.col("id").eqNullSafe(F.col("in_id")) & (F.col("hash") == F.col("in_hash"))

    def cut(batches):
        for batch in batches:
            for text, cuts in zip(text_values(batch.column(0)), batch.column(1), strict=True):
                part = pa.RecordBatch.from_struct_array(cuts.values)
                first, n = part["first"].to_numpy().tolist(), part["windows"].to_numpy().tolist()
                cuts = [text[a : a + w + length - 1] for a, w in zip(first, n, strict=True)]
                yield pa.RecordBatch.from_arrays([part["gram"], part["run"], part["windows"], pa.array(cuts)], names=["gram", "run", "windows", "bytes"])

    texts = docs.join(wanted, same_text).select("text", "cuts").mapInArrow(cut, "gram long, run long, windows int, bytes binary")
    large = classes.where("mixed").groupBy(F.col("gram").alias("large")).count().where(F.col("count") > max_runs).drop("count")
    texts = texts.join(large, F.col("gram") == F.col("large"), "left")
    single = F.transform(
        F.sequence(F.lit(0), F.col("windows") - 1),
        lambda i: F.struct(i.alias("offset"), F.lit(1).alias("windows"), F.substring("bytes", i + 1, F.lit(length)).alias("bytes")),
    )
    together = F.array(F.struct(F.lit(0).alias("offset"), "windows", "bytes"))
    dealt = texts.select("gram", "run", "large", F.explode(F.when(F.col("large").isNull(), together).otherwise(single)).alias("part"))
    deal = F.when(F.col("large").isNull(), F.col("gram")).otherwise(F.xxhash64("part.bytes"))
    dealt = dealt.select(deal.alias("deal"), "gram", "run", "part.*")
    partly = dealt.repartition("deal").mapInArrow(_compare_runs(length), "gram long, run long, low int, high int")

    marks = whole.unionByName(partly).groupBy(F.col("gram").alias("in_gram"), F.col("run").alias("in_run"))
    marks = marks.agg(F.min("low").alias("low"), F.max("high").alias("high"))
    last = F.col("first") + F.col("high") + (F.col("times") - 1) * F.col("windows") + length
    return (
        runs.join(marks, (F.col("gram") == F.col("in_gram")) & (F.col("run") == F.col("in_run")))
        .groupBy("id", "hash")
        .agg(F.collect_list(F.struct((F.col("first") + F.col("low")).alias("start"), last.alias("end"))).alias("spans"))
    )


def remove_repeated(
    docs: DataFrame, *, length: int = 200, max_runs: int = 100_000, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document with what is left of its text.

    Returns ``doc_id``, ``n_bytes`` of the input, ``removed`` (start and end of
    each maximal removed run of bytes) and the remaining bytes as ``kept``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text).alias("hash"), text.alias("text"))
    spans = repeated_spans(texts, length=length, max_runs=max_runs).withColumnsRenamed({"id": "in_id", "hash": "in_hash"})

    def strip(batches):
        for batch in batches:
            removed, kept = [], []
            for text, spans in zip(text_values(batch.column(1)), batch.column(2).to_pylist(), strict=True):
                merged: list[list[int]] = []
                for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
                    if merged and start <= merged[-1][1]:
                        merged[-1][1] = max(end, merged[-1][1])
                    else:
                        merged.append([start, end])
                edges = [0, *(e for m in merged for e in m), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                removed.append([{"start": a, "end": b} for a, b in merged])
            spans_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
            sizes = pa.array([len(t) for t in text_values(batch.column(1))], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), sizes, pa.array(removed, spans_type), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "removed", "kept"],
            )

    joined = texts.join(spans, F.col("id").eqNullSafe(F.col("in_id")) & (F.col("hash") == F.col("in_hash")), "left")
    kind = docs.select(id_col).dtypes[0][1]
    return joined.select("id", "text", "spans").mapInArrow(
        strip, f"doc_id {kind}, n_bytes long, removed array<struct<start:int,end:int>>, kept binary"
    )
