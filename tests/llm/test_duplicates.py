"""Exact copies, near copies, repeated passages and components against brute force. All texts are made up."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from riskframe.llm import exact_dedup, simhash, suffix_dedup
from riskframe.llm.components import connected_components

WORDS = [f"w{i}" for i in range(400)]


def _text(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    base = _text(rng, 120)
    rows = [(i, _text(rng, rng.randint(1, 90))) for i in range(60)]
    rows += [(100 + i, base) for i in range(40)] + [(200 + i, base.upper()) for i in range(3)]
    rows += [(300 + i, f"{base} {WORDS[i]}") for i in range(30)]
    rows += [(400, None), (401, ""), (402, " \n"), (None, "null id"), (None, "null id"), (403, "É é"), (404, "é É")]
    rows += [(405, "ab" * 900), (406, "z"), (406, "z"), (407, rows[0][1] + " " + base)]
    return rows


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, digest string, count int")


def _normal(text):
    return (text or "").encode().lower()


def test_exact_copies_match_grouping(docs, rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[_normal(text)].append(i)
    found = exact_dedup.mark_duplicates(docs).collect()
    largest = {k: max((i for i in ids if i is not None), default=None) for k, ids in groups.items()}
    expected = [(i, largest[_normal(t)], len(groups[_normal(t)]), hashlib.sha256(_normal(t)).hexdigest()) for i, t in rows]
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == Counter(expected)
    assert sum(r.kept for r in found) == len(groups)
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_dropping_exact_copies_keeps_columns_and_a_small_filter_changes_nothing(docs, rows):
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({_normal(t) for _, t in rows})
    digests = docs.select(exact_dedup.text_digest("text").alias("digest"))
    tight = exact_dedup.repeated_cells(digests, max_filter_bits=1 << 16)
    repeated = digests.where(exact_dedup.maybe_repeated(digests, tight)).distinct().count()
    assert repeated >= sum(n > 1 for n in Counter(_normal(t) for _, t in rows).values())


def _fingerprint(text, shingle=3):
    words = _normal(text).split()
    if not words:
        return 0
    parts = [b" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _components(ids, linked):
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(low[a], low[b])
            changed |= low[a] != least or low[b] != least
            low[a] = low[b] = least
    return low


def test_near_copies_match_all_pairs(docs, rows):
    found = simhash.near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.fingerprint) for r in found) == Counter((i, f"{_fingerprint(t):016x}") for i, t in rows)
    prints = sorted({_fingerprint(t) for _, t in rows})
    linked = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 3]
    assert linked
    low = _components(prints, linked)
    least = defaultdict(list)
    for i, text in rows:
        least[low[_fingerprint(text)]] += [i] if i is not None else []
    assert all(r.component_id == min(least[low[int(r.fingerprint, 16)]], default=None) for r in found)


@pytest.mark.parametrize("max_shard", [50_000, 7])
def test_trees_link_what_lies_within_the_radius(spark, max_shard):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(20)]
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for c in centres for _ in range(40)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), max_shard=max_shard)
    roots = {r.node: r.root for r in connected_components(links).collect()}
    pairs = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3]
    assert {p: roots.get(p, p) for p in signed} == _components(signed, pairs)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 160)] + [(7, 7), (3, 2), (500, 500)]
    random.Random(1).shuffle(links)
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 160)}


def _without_repeats(texts, length):
    starts = Counter(t[a : a + length] for t in texts for a in range(len(t) - length + 1))
    for text in texts:
        gone = np.zeros(len(text), bool)
        for a in range(len(text) - length + 1):
            if starts[text[a : a + length]] > 1:
                gone[a : a + length] = True
        yield bytes(np.frombuffer(text, np.uint8)[~gone]), int((np.diff(gone.astype(int), prepend=0) == 1).sum())


@pytest.mark.parametrize("length, max_runs", [(200, 100_000), (200, 2), (64, 100_000)])
def test_repeated_passages_match_brute_force(docs, rows, length, max_runs):
    found = suffix_dedup.remove_repeated(docs, length=length, max_runs=max_runs).collect()
    expected = zip([i for i, _ in rows], _without_repeats([(t or "").encode() for _, t in rows], length), strict=True)
    assert Counter((r.doc_id, bytes(r.kept), len(r.removed)) for r in found) == Counter((i, *e) for i, e in expected)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert exact_dedup.mark_duplicates(none).isEmpty() and exact_dedup.drop_duplicates(none).isEmpty()
    assert simhash.near_duplicates(none).isEmpty()
    assert suffix_dedup.remove_repeated(none).isEmpty()


def test_near_copies_go_and_other_texts_stay(spark):
    """Ids repeat, are null, or belong to different texts; a column has the name of a helper."""
    text, other = "a b c d e f g", "quite another text stands here"
    rows = [(1, text, 0), (2, text, 1), (2, other, 2), (None, text, 3), (None, "and one without an id", 4), (7, None, 5), (7, None, 6), (8, "", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_key int")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    kept = kept.collect()
    assert {(r.doc_id, r.text) for r in kept} == {(1, text), (2, other), (None, "and one without an id"), (7, None)}
    assert len(kept) == 4
