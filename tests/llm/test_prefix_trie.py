"""The prefix trie against one that is built turn by turn."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from riskframe.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, top long, follows long"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def by_walking(turns, splices):
    """The expected nodes, from rebuilt lists of turns."""
    stored = {}
    for conv, turn, role, text in sorted(turns, key=lambda t: (t[0], t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")):
        stored.setdefault(conv, []).append((role or "", text or ""))
    rebuilt = {c: tuple(stored.get(base, [])[:head] + stored[c][head:]) for c, base, head in splices if c in stored}
    members = {}
    for conv, said in rebuilt.items():
        for depth in range(len(said) + 1):
            members.setdefault(said[:depth], []).append(conv)
    nodes = []
    for node, convs in members.items():
        below = {m: c for m, c in members.items() if m[: len(node)] == node}
        inner = {m[:-1] for m in members if m}
        words = lambda m: len(re.findall(r"[^\x20\x09-\x0D]+", m[-1][1])) if m else 0
        ends = ",".join(str(c) for c in sorted(convs) if rebuilt[c] == node)
        nodes.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
            sum(len(m) == len(node) + 1 for m in below), sum(m not in inner for m in below),
            sum((len(c) - 1) * words(m) for m, c in below.items()), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(nodes, key=str)


def check(spark, turns, splices):
    table = spark.createDataFrame([(*t, 0, 0) for t in turns], TURNS)
    found = prefix_trie(table, spark.createDataFrame(splices, "conv_id long, base_id long, head long"))
    assert sorted([tuple(r) for r in found.select(COLUMNS).collect()], key=str) == by_walking(turns, splices)


@pytest.mark.parametrize("seed", range(3))
def test_equals_a_trie_built_turn_by_turn(spark, seed):
    """Made-up chats of few phrases, so that many begin alike."""
    rng = random.Random(seed)
    said = ["hi", "hi there", "", None, "a  b\tc"]
    turns = [
        (c, rng.choice([i, i, i, None]), rng.choice(["user", "user", None]), rng.choice(said))
        for c in range(40) for i in range(rng.choice([1, 2, 3, 9]))
    ]
    check(spark, turns, [(c, c - c % 5 + 1000 * (c % 7 == 6), rng.randrange(5)) for c in range(40)])


def test_one_conversation_over_all_partitions_and_copies_of_one(spark):
    """Made-up turns: conversation 7 is most of the table, and 50 others are alike."""
    turns = [(7, i, "user", f"line {i % 3}") for i in range(900)]
    turns += [(c, i, "user", f"line {i}") for c in range(10, 60) for i in range(2)]
    check(spark, turns, [(7, 7, 2)] + [(c, 7 if c % 2 else c, c % 4) for c in range(10, 60)])


def test_no_turns(spark):
    empty = spark.createDataFrame([], TURNS)
    assert prefix_trie(empty, spark.createDataFrame([], "conv_id long, base_id long, head long")).collect() == []
