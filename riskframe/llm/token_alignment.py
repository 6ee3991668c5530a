"""Which tokens of one tokenizer stand for which tokens of another.

Two tokenizers cut the same bytes differently. Where a token of both ends at
the same byte, the text before it is settled, so these places cut a document
into groups, and every token of a group is linked with every token of the other
side. How many documents link two ids tells how well they correspond.

Tasks work on Arrow columns: token lists are flattened with their parent
indices, sums that start anew in each text give byte offsets, and a hash join on
text and end finds the places where both tokenizers end. Both always end before a
single space between two words, so documents are cut there first, and each
distinct piece that a task meets is encoded and aligned once. Each task counts the
links of its own documents; Spark merges the counts. Documents then
look up pairs that at least one in ``HOT`` documents holds, a table that is
bounded by the pairs of an average document, without a shuffle; only rare
pairs are joined.

Defined cases: a null or empty text, or one that a tokenizer doesn't give back
byte for byte, has no tokens; long runs that the tokenizers never cut at the
same byte are one group, whose repeated ids are multiplied instead of paired;
repeated rows count as documents of their own; an empty table gives an empty
result; columns beyond the id and the text are not read.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.bpe import SPLIT, read_ranks
from riskframe.llm.tables import stored

#: Pairs in at least one of so many documents are looked up without a join.
HOT = 1 << 10
#: Characters of text that are aligned together; longer texts go alone.
CHUNK = 1 << 18
#: Pieces that a worker remembers.
REMEMBERED = 200_000
#: Rows that a join of tokens or a table of counts may reach in a task.
JOINED = 1 << 21
#: No token of either side reaches over a single space between two words.
BETWEEN_WORDS = re.compile(r"(?<=\S)(?= \S)")

DOCUMENTS = "doc_id {id}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, a array<int>, b array<int>, n array<long>"


class Vocabulary:
    """Bytes, byte length and decimal text of every id of a tokenizer."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = pa.array(tokens, pa.large_binary())
        self.sizes = pc.binary_length(self.tokens)
        self.names = pa.array(map(str, range(len(tokens))))


class TokenizerPair:
    """A byte-level BPE (A, from its merge ranks) and a SentencePiece model (B)."""

    def __init__(self, ranks: dict[bytes, int], pieces: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        self.first = Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.second = SentencePieceProcessor(model_proto=pieces)
        self.a = Vocabulary(sorted(ranks, key=ranks.get))
        piece, ids = self.second.id_to_piece, range(self.second.get_piece_size())
        self.b = Vocabulary(
            [bytes([int(piece(i)[3:-1], 16)]) if self.second.is_byte(i) else piece(i).replace("▁", " ").encode() for i in ids]
        )

    def encode(self, texts: list[str]) -> tuple[pa.ListArray, pa.ListArray]:
        """Ids under A and B of texts that start with a space, which B sets itself."""
        second = self.second.encode([t[1:] for t in texts], num_threads=1)
        return _lists(map(self.first.encode_ordinary, texts)), _lists(second)


def _lists(ids: Iterable[list[int]]) -> pa.ListArray:
    flat, ends = array("i"), array("i", [0])
    for of_word in ids:
        flat.extend(of_word)
        ends.append(len(flat))
    return pa.ListArray.from_arrays(pa.array(np.array(ends)), pa.array(np.array(flat, np.int32)))


def _spells(texts: list[str], ids: pa.ListArray, vocabulary: Vocabulary) -> np.ndarray:
    """Whether the ids of each text stand for exactly its bytes."""
    flat = pc.take(vocabulary.tokens, pc.list_flatten(ids))
    ends = np.concatenate(([0], pc.cumulative_sum(pc.binary_length(flat)).to_numpy()))[ids.offsets.to_numpy()].tolist()
    data = (flat.buffers()[2] or pa.py_buffer(b"")).to_pybytes()
    return np.array([data[a:b] == t.encode() for t, a, b in zip(texts, ends, ends[1:], strict=False)], bool)


def _tokens(ids: pa.ListArray, vocabulary: Vocabulary) -> pa.Table:
    """One row per token: its text, its end in the text's bytes, its place and its id."""
    flat, doc = pc.list_flatten(ids), pc.list_parent_indices(ids)
    total = pa.concat_arrays([pa.array([0]), pc.cumulative_sum(pc.take(vocabulary.sizes, flat)).cast(pa.int64())])
    start = pc.take(pc.take(total, ids.offsets[:-1]), doc)
    return pa.table({"doc": doc, "end": pc.subtract(total[1:], start), "place": np.arange(len(flat)), "id": flat})


def _linked(a: pa.Table, b: pa.Table) -> pa.Table:
    """``doc``, ``a``, ``b`` and ``n``: how often a document links two ids.

    Groups with one token on each side are links already. In others, ids are
    counted first, and the join takes as many rows of ``a`` at a time as keep it
    below ``JOINED`` rows.
    """
    sizes = [np.bincount(t["group"].to_numpy()) for t in (a, b)]
    single = (sizes[0] == 1) & (sizes[1] == 1)
    singles, several = zip(*[(t.filter(pa.array(m)), t.filter(pa.array(~m))) for t in (a, b) for m in [single[t["group"].to_numpy()]]], strict=True)
    count = lambda t: t.group_by(["group", "doc", "id"], use_threads=False).aggregate([([], "count_all")])
    a, b = count(several[0]).sort_by("group"), count(several[1]).drop_columns("doc").rename_columns(["group", "b", "n_b"])
    matches = np.bincount(b["group"].to_numpy(), minlength=len(single))[a["group"].to_numpy()]
    cuts = np.concatenate(([0], np.flatnonzero(np.diff(np.cumsum(matches) // JOINED)) + 1, [len(a)]))
    parts = [pa.table({"doc": singles[0]["doc"], "a": singles[0]["id"], "b": singles[1]["id"], "n": np.ones(int(single.sum()), np.int64)})]
    for low, high in zip(cuts, cuts[1:], strict=False):
        pairs = a.slice(low, high - low).join(b, "group", join_type="inner", use_threads=False)
        n = pc.multiply(pairs["count_all"], pairs["n_b"])
        parts.append(pa.table({"doc": pairs["doc"], "a": pairs["id"], "b": pairs["b"], "n": n}))
        if len(parts) > 2:
            parts = [_summed(parts)]
    return _summed(parts).sort_by("doc")


def _summed(parts: list[pa.Table]) -> pa.Table:
    found = pa.concat_tables(parts).group_by(["doc", "a", "b"], use_threads=False).aggregate([("n", "sum")])
    return found.rename_columns(["doc", "a", "b", "n"])


def _bounds(parents: np.ndarray, n: int) -> np.ndarray:
    """Where the rows of each of ``n`` parents start and end, if they are sorted by parent."""
    return np.concatenate(([0], np.cumsum(np.bincount(parents, minlength=n))))


def align(texts: list[str], pair: TokenizerPair) -> pa.Table:
    """For texts that start with a space: token counts, groups and links, and the groups as text.

    ``exact`` tells whether both tokenizers give the text back.
    """
    ids = pair.encode(texts)
    exact = _spells(texts, ids[0], pair.a) & _spells(texts, ids[1], pair.b)
    if not exact.all():
        ids = [pc.if_else(pa.array(exact), i, pa.scalar([], i.type)) for i in ids]
    a, b = _tokens(ids[0], pair.a), _tokens(ids[1], pair.b)
    ends = a.select(["doc", "end", "place"]).join(
        b.select(["doc", "end", "place"]), ["doc", "end"], join_type="inner", right_suffix="_b", use_threads=False
    ).sort_by("place")
    names, sides = [], []
    for tokens, place, vocabulary in ((a, "place", pair.a), (b, "place_b", pair.b)):
        starts = np.concatenate(([0], ends[place].to_numpy() + 1))
        group = np.repeat(np.arange(len(ends)), np.diff(starts))
        sides.append(tokens.select(["doc", "id"]).append_column("group", pa.array(group)))
        text = pc.take(vocabulary.names, tokens["id"].combine_chunks())
        names.append(pc.binary_join(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), text), ","))
    links = _linked(*sides)
    groups, at = _bounds(ends["doc"].to_numpy(), len(texts)), _bounds(links["doc"].to_numpy(), len(texts))
    listed = pa.ListArray.from_arrays(pa.array(groups, pa.int32()), pc.binary_join_element_wise(*names, "|"))
    return pa.table({
        "exact": pa.array(exact),
        "n_a": pc.list_value_length(ids[0]),
        "n_b": pc.list_value_length(ids[1]),
        "n_groups": np.diff(groups),
        "n_links": np.diff(np.concatenate(([0], np.cumsum(links["n"].to_numpy())))[at]),
        "groups": pc.binary_join(listed, ";"),
    } | {c: pa.ListArray.from_arrays(pa.array(at, pa.int32()), links[c].combine_chunks()) for c in ("a", "b", "n")})


class Aligner:
    """Aligns documents piece by piece and remembers the pieces that came first."""

    def __init__(self, pair: TokenizerPair):
        self.pair = pair
        self.known: dict[str, int] = {}
        self.pieces = align([], pair)

    def align(self, texts: list[str]) -> dict[str, pa.Array]:
        """Token counts, groups and links of each document, named as in ``DOCUMENTS``."""
        cut = [BETWEEN_WORDS.split(" " + t) if t else [] for t in texts]
        doc = np.repeat(np.arange(len(texts)), list(map(len, cut)))
        pieces = list(chain.from_iterable(cut))
        new = list(set(pieces) - self.known.keys())
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
        table = pa.concat_tables([self.pieces, align(new, self.pair)]).combine_chunks()
        at = np.array([self.known[p] for p in pieces], np.int64)
        for piece in new[max(0, REMEMBERED - len(self.pieces)) :]:
            del self.known[piece]
        self.pieces = table.slice(0, len(self.known))
        whole = np.ones(len(texts), bool)
        whole[doc[~table["exact"].to_numpy()[at]]] = False
        at, doc = at[whole[doc]], doc[whole[doc]]
        found = {c: pa.array(np.bincount(doc, table[c].to_numpy()[at], len(texts)).astype(np.int64)) for c in ("n_a", "n_b", "n_groups", "n_links")}
        text = pc.take(table["groups"], pa.array(at)).combine_chunks()
        listed = pc.binary_join(pa.ListArray.from_arrays(pa.array(_bounds(doc, len(texts)), pa.int32()), text), ";")
        found["groups_sha256"] = pa.array([hashlib.sha256(t.encode()).hexdigest() if t else "" for t in listed.to_pylist()], pa.string())
        # Each piece of a document gives its links as often as it comes.
        piece, times = np.unique(doc << 32 | at, return_counts=True)
        links = {c: pc.take(table[c], pa.array(piece & 0xFFFFFFFF)).combine_chunks() for c in ("a", "b", "n")}
        parent = pc.list_parent_indices(links["a"]).to_numpy()
        links = {c: pc.list_flatten(v) for c, v in links.items()} | {"doc": (piece >> 32)[parent]}
        links = _summed([pa.table(links | {"n": links["n"].to_numpy() * times[parent]})]).sort_by("doc")
        at = pa.array(_bounds(links["doc"].to_numpy(), len(texts)), pa.int32())
        return found | {c: pa.ListArray.from_arrays(at, links[c].combine_chunks()) for c in ("a", "b", "n")}


def _chunks(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """First row and texts of runs of up to ``CHUNK`` characters."""
    lengths = pc.fill_null(pc.utf8_length(column), 0).to_numpy(zero_copy_only=False)
    start = size = 0
    for at, length in enumerate(lengths.tolist()):
        if at > start and size + length > CHUNK:
            yield start, pc.fill_null(column[start:at], "").to_pylist()
            start, size = at, 0
        size += length
    if start < len(column):
        yield start, pc.fill_null(column[start:], "").to_pylist()


def align_documents(
    docs: DataFrame, rank_file: str, piece_file: str, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Token counts, groups and linked id pairs (``a``, ``b``, ``n`` times) of each document."""
    files = docs.sparkSession.sparkContext.broadcast((read_ranks(rank_file), Path(piece_file).read_bytes()))

    def run(batches):
        aligner = Aligner(TokenizerPair(*files.value))
        for batch in batches:
            for start, texts in _chunks(batch.column(1)):
                found = {"doc_id": batch.column(0)[start : start + len(texts)]} | aligner.align(texts)
                yield pa.RecordBatch.from_pydict(found)

    columns = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return columns.mapInArrow(run, DOCUMENTS.format(id=columns.schema["doc_id"].dataType.simpleString()))


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of the task each pair of ids stands."""
    counts = pa.table({"a": pa.array([], pa.int32()), "b": pa.array([], pa.int32()), "docs": pa.array([], pa.int64())})
    for batch in batches:
        a, b = pc.list_flatten(batch.column(0)), pc.list_flatten(batch.column(1))
        counts = pa.concat_tables([counts, pa.table({"a": a, "b": b, "docs": np.ones(len(a), np.int64)})])
        counts = counts.group_by(["a", "b"], use_threads=False).aggregate([("docs", "sum")]).rename_columns(["a", "b", "docs"])
        if len(counts) > JOINED:
            yield from counts.to_batches()
            counts = counts.slice(0, 0)
    yield from counts.to_batches()


def link_counts(aligned: DataFrame) -> DataFrame:
    """``a``, ``b``, ``docs`` that link them, and whether no other ``b`` has more for that ``a``."""
    counts = aligned.select("a", "b").mapInArrow(_count_pairs, "a int, b int, docs long").groupBy("a", "b").agg(F.sum("docs").alias("docs"))
    # An id of A has at most as many rows as B has ids.
    return counts.withColumn("best", F.col("docs") == F.max("docs").over(Window.partitionBy("a")))


def _look_up(batches: Iterator[pa.RecordBatch], hot: pa.Table) -> Iterator[pa.RecordBatch]:
    """Sums over the pairs that ``hot`` knows, by document, and the pairs it doesn't."""
    key = lambda t: t["a"].to_numpy().astype(np.int64) << 32 | t["b"].to_numpy()
    order = np.argsort(key(hot))
    keys, docs, best = key(hot)[order], hot["docs"].to_numpy()[order], hot["best"].to_numpy()[order]
    for batch in batches:
        pairs = pa.table({c: pc.list_flatten(batch[c]) for c in ("a", "b", "n")})
        doc, n, mine = pc.list_parent_indices(batch["a"]).to_numpy(), pairs["n"].to_numpy(), key(pairs)
        at = np.searchsorted(keys, mine)
        found = at < len(keys)
        found[found] = keys[at[found]] == mine[found]
        sums = []
        for value in (docs, best):
            of_pair = np.zeros(len(n), np.int64)
            of_pair[found] = n[found] * value[at[found]]
            total = np.concatenate(([0], np.cumsum(of_pair)))
            sums.append(np.diff(total[np.concatenate(([0], np.cumsum(np.bincount(doc, minlength=len(batch)))))]))
        rare = pairs.filter(pa.array(~found)).combine_chunks()
        cuts = pa.array(np.concatenate(([0], np.cumsum(np.bincount(doc[~found], minlength=len(batch))))), pa.int32())
        lists = [pa.ListArray.from_arrays(cuts, rare[c].combine_chunks()) for c in ("a", "b", "n")]
        yield pa.RecordBatch.from_arrays(
            [*(batch[c] for c in batch.schema.names[:-3]), pa.array(sums[0]), pa.array(sums[1]), *lists],
            names=[*batch.schema.names[:-3], "count_sum", "n_best", "a", "b", "n"],
        )


def score_alignments(aligned: DataFrame) -> DataFrame:
    """How well the links of each document agree with those of all documents.

    ``aligned`` comes from ``align_documents``. ``count_sum`` adds up, over the
    links of a document, how many documents hold the same pair; ``n_best`` counts
    the links whose pair is the most frequent one of its A id, ties included.
    """
    aligned = stored(aligned, "token_links")
    counts = stored(link_counts(aligned), "link_counts")
    n_docs = aligned.count()
    hot = counts.where(F.col("docs") * HOT >= n_docs).toArrow()
    shared = aligned.sparkSession.sparkContext.broadcast(hot)
    schema = DOCUMENTS.format(id=aligned.schema["doc_id"].dataType.simpleString())
    schema = schema.replace("a array<int>", "count_sum long, n_best long, a array<int>")
    found = aligned.mapInArrow(lambda batches: _look_up(batches, shared.value), schema)
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "rare_links")
    rare = found.select("row", F.explode(F.arrays_zip("a", "b", "n")).alias("link")).select("row", "link.*")
    rare = rare.join(counts.where(F.col("docs") * HOT < n_docs), ["a", "b"])
    rare = rare.groupBy(F.col("row").alias("of_row")).agg(
        F.sum(F.col("n") * F.col("docs")).alias("more_sum"), F.sum(F.col("n") * F.col("best").cast("long")).alias("more_best")
    )
    both = lambda one, other: (F.col(one) + F.coalesce(F.col(other), F.lit(0))).alias(one)
    return found.join(rare, F.col("row") == F.col("of_row"), "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", both("n_best", "more_best"), both("count_sum", "more_sum"), "groups_sha256"
    )
