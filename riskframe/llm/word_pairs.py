"""Words and pairs of neighbouring words in texts, as 64-bit hashes.

A word ends with the white space after it, or is a single character in scripts
that write without spaces. Every text lies between two empty lines, which are
words too, so each word of a text is followed by another as often as it comes.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.llm.byte_contexts import ContextTable, grams
from riskframe.llm.packed import GROUPS, added, pack, packed, unpack

DEPTH = 2
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.lru_cache(4)
def _powers_below(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(n - 1, base, np.uint64))))


def _powers(base: int, n: int) -> np.ndarray:
    return _powers_below(base, 1 << n.bit_length())[: n + 1]


EMPTY_LINE = _mixed(np.array([11], np.uint64))


def pair_hash(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One hash for two neighbouring words."""
    return (before << np.uint64(1) | before >> np.uint64(63)) ^ word


def pair_column(before: str, word: str) -> Column:
    """``pair_hash`` of two columns."""
    turned = F.shiftleft(before, 1).bitwiseOR(F.shiftrightunsigned(before, 63))
    return turned.bitwiseXOR(F.col(word))


def words(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield first row, number of rows, and row, hash, hash before and start of each word, with the byte codes."""
    for first, bounds, codes in grams(column, DEPTH):
        data = (codes & np.uint32(255)).astype(np.uint8)
        wide = (data >= 0xE3) & (data <= 0xED)
        starts = wide.copy()
        starts[0] = True
        starts[1:] |= data[:-1] <= 32
        starts[3:] |= wide[:-3]
        starts = np.flatnonzero(starts)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data) - 1))))
        ends = np.append(starts[1:], len(data))
        found = _mixed((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data))[starts])
        row = np.searchsorted(bounds[::2], starts, "right") - 1
        yield first, len(bounds) // 2, row, found, np.concatenate((EMPTY_LINE, found[:-1])), starts, codes


def _in_part(pair: np.ndarray, part: int, parts: int) -> np.ndarray:
    """Where the pairs of one of ``parts`` equal parts of all hashes are."""
    return np.flatnonzero((pair >> np.uint64(40)) % np.uint64(parts) == part)


COUNTED = "shard int, before array<long>, word array<long>, n array<int>"
FOLLOWERS = "shard int, word array<long>, " + ", ".join(f"{c} array<long>" for c in ("total", "after", "one", "two", "three", "four", "places"))


def count_pairs(batches: Iterator[pa.RecordBatch], part: int, parts: int, shards: int) -> Iterator[pa.RecordBatch]:
    """Word before, word and count of the pairs in the first column's texts, packed by pair, for one part of all pairs."""

    def counted():
        for batch in batches:
            for _, _, _, word, before, _, _ in words(batch.column(0)):
                pair = pair_hash(before, word)
                mine = _in_part(pair, part, parts)
                pair, at, n = np.unique(pair[mine], return_index=True, return_counts=True)
                yield pair, before[mine[at]].view(np.int64), word[mine[at]].view(np.int64), n.astype(np.int32)

    return pack(counted(), shards, COUNTED)


def _total_pairs(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    before, word, n = unpack(table)
    _, at, of = np.unique(pair_hash(before.view(np.uint64), word.view(np.uint64)), return_index=True, return_inverse=True)
    return before[at], word[at], np.bincount(of, n).astype(np.int64)


def total_pairs(table: pa.Table) -> pa.Table:
    """``before``, ``word`` and count ``n`` of all pairs of a shard that ``count_pairs`` has packed."""
    return pa.table([pa.array(c) for c in _total_pairs(table)], names=["before", "word", "n"])


def followers(table: pa.Table) -> pa.Table:
    """What the pairs of such a shard tell of each word, packed by word.

    That is its count, the number of its pairs with next words, of those that came one
    to four times, and of those with words before it.
    """
    before, word, n = _total_pairs(table)
    first, of = np.unique(before, return_inverse=True)
    seen = [np.bincount(of, w, len(first)) for w in (n, n > 0, n == 1, n == 2, n == 3, n == 4)]
    second, places = np.unique(word, return_counts=True)
    none = np.zeros(len(second), np.int64)
    columns = [np.concatenate((c.astype(np.int64), none)) for c in seen]
    every, places = np.concatenate((first, second)), np.concatenate((np.zeros(len(first), np.int64), places))
    every, columns = added(every, [*columns, places])
    return pa.Table.from_batches([packed(every, [every, *[c.astype(np.int64) for c in columns]], GROUPS, FOLLOWERS)])


class KnownGrams:
    """What workers know of a model: its frequent grams, and which others it may have.

    ``hot`` has sorted hashes, counts, costs and costs if seen once less. The
    bitmaps tell by the last bits of a hash whether the model may have it
    at all, and whether more than once.
    """

    def __init__(self, hot: tuple[np.ndarray, ...], once: np.ndarray, twice: np.ndarray):
        self.hot = hot
        self.once = once
        self.twice = twice

    def look_up(self, gram: np.ndarray, row: np.ndarray, trusted: np.ndarray, cost: np.ndarray | None = None):
        """What frequent grams change in the cost of each text, and text, gram, count and cost of those to look up elsewhere.

        ``cost`` is what each gram has cost so far. A trusted text has taught its own
        grams, so only those that occur elsewhere too count for it.
        """
        bit = gram.view(np.int64) & (8 * len(self.once) - 1)
        at, own = bit >> 3, trusted[row]
        held = self.once[at]
        held[own] = self.twice[at[own]]
        mine = np.flatnonzero(held >> (bit & 7).astype(np.uint8) & 1)
        gram, row = gram[mine], row[mine]
        salt = _mixed(np.arange(1, len(trusted) + 1, dtype=np.uint64))
        _, one, of, n = np.unique(gram ^ salt[row], return_index=True, return_inverse=True, return_counts=True)
        gram, doc = gram[one].view(np.int64), row[one]
        cost = np.zeros(len(n)) if cost is None else np.bincount(of, cost[mine], len(n))
        known, counts, costs, less = self.hot
        changed, cold = np.zeros(len(trusted)), np.ones(len(n), bool)
        if len(known):
            place = np.minimum(np.searchsorted(known, gram), len(known) - 1)
            cold = known[place] != gram
            new = n * np.where(trusted[doc], less[place], costs[place]) - cost
            changed = np.bincount(doc, np.where(cold | (trusted[doc] & (counts[place] <= n)), 0, new), len(trusted))
        return changed, doc[cold], gram[cold], n[cold], cost[cold]


#: Packed by gram: text, whether it is trusted, gram, its count in the text and its cost so far.
PAIR_ROWS = "shard int, key array<long>, trusted array<boolean>, gram array<long>, n array<int>, bits array<float>"
#: The same with what it costs to spell the text, and its bytes.
WORD_ROWS = PAIR_ROWS + ", spelled array<float>, size array<float>"


def _entries(key: np.ndarray, trusted: np.ndarray, gram: np.ndarray, n: np.ndarray, *measures: np.ndarray) -> tuple[np.ndarray, ...]:
    return gram, key, trusted, gram, n.astype(np.int32), *[m.astype(np.float32) for m in measures]


def document_words(
    batches: Iterator[pa.RecordBatch], known: KnownGrams, shards: int, spelling: ContextTable, new_word: float
) -> Iterator[pa.RecordBatch]:
    """What each text costs by its spelling and frequent words, and the other words that may correct this.

    Batches have a key, whether the text is trusted, and the text. An entry with
    ``n`` 0 stands for a text: ``bits`` is its cost so far. Other entries are words,
    ``n`` times in the text, and the cost of their spelling.
    """

    def found():
        for batch in batches:
            keys, trusted = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for first, rows, row, word, _, starts, codes in words(batch.column(2)):
                at = spelling.rows[codes >> 8].astype(np.int64) << 8 | (codes & 255)
                lengths = np.bincount(row, np.diff(np.append(starts, len(codes))), rows).astype(int) - DEPTH
                bits = spelling.bits[at, 0].astype(np.float64)
                # The line feeds that close a text are no part of its spelling.
                closing = np.cumsum(lengths + DEPTH) - DEPTH
                bits[(closing[:, None] + np.arange(DEPTH)).ravel()] = 0
                spelled = np.add.reduceat(bits, starts)
                key, mine = keys[first : first + rows], trusted[first : first + rows]
                changed, doc, gram, n, cost = known.look_up(word, row, mine, spelled)
                none = np.zeros(len(doc))
                yield _entries(key[doc], mine[doc], gram, n, cost, none, none)
                total = np.bincount(row, spelled + new_word, rows) + changed
                yield _entries(key, mine, key, np.zeros(rows), total, np.bincount(row, spelled, rows), lengths)

    return pack(found(), shards, WORD_ROWS)


def document_pairs(batches: Iterator[pa.RecordBatch], known: KnownGrams, shards: int, part: int, parts: int) -> Iterator[pa.RecordBatch]:
    """What frequent pairs change in the cost of each text, and the other pairs that may do so, for one part of all pairs.

    Batches and entries are like those of ``document_words``.
    """

    def found():
        for batch in batches:
            keys, trusted = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for first, rows, row, word, before, _, _ in words(batch.column(2)):
                pair = pair_hash(before, word)
                mine = _in_part(pair, part, parts)
                key, own = keys[first : first + rows], trusted[first : first + rows]
                changed, doc, gram, n, cost = known.look_up(pair[mine], row[mine], own)
                yield _entries(key[doc], own[doc], gram, n, cost)
                yield _entries(key, own, key, np.zeros(rows), changed)

    return pack(found(), shards, PAIR_ROWS)


def corrections(model: pa.Table, found: pa.Table, schema: str) -> pa.Table:
    """What the grams of a shard change in the cost of each text, once for each text and packed by text.

    ``model`` has ``gram``, ``seen``, ``cost`` and ``less`` after the shard; ``found`` is what
    ``document_words`` or ``document_pairs`` has packed.
    """
    if not len(found):
        return pa.table({})
    key, trusted, gram, n, bits, *more = unpack(found)
    use = n == 0
    if len(model):
        known, seen, costs, less = (c.to_numpy() for c in model.columns[1:])
        order = np.argsort(known)
        place = order[np.minimum(np.searchsorted(known, gram, sorter=order), len(known) - 1)]
        held = ~use & (known[place] == gram) & (~trusted | (seen[place] > n))
        bits = np.where(held, n * np.where(trusted, less[place], costs[place]) - bits, bits).astype(np.float32)
        use |= held
    key, measures = added(key[use], [c[use] for c in (bits, *more)])
    return pa.Table.from_batches([packed(key, [key, *[c.astype(np.float32) for c in measures]], GROUPS, schema)])
