"""Token alignment against a plain walk over the token lists of two other library calls."""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from pathlib import Path

import pytest

from riskframe.llm import token_alignment
from riskframe.llm.bpe import read_ranks

SCHEMA = "doc_id long, text string, docs long, row long"
#: Made-up texts: white space in odd places, other scripts, special tokens as text, one character repeated.
TEXTS = [
    "The quick brown fox, the lazy dog.", "  two  spaces \n\t and more ", "", None, " ", "x",
    "größe naïve señor — «да» 東京 🙂🙂", "<|endoftext|> and </s> <unk>", "a" * 3000 + " " + "=" * 501, "▁ stands for a space",
    "The quick brown fox, the lazy dog.", "it's 12345 o'clock\r\n" * 40, "é ﬁ \x00   end",
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model", "byte_bpe_50k.tiktoken")]


def by_walking(texts, files):
    """The expected rows, from whole texts encoded by the libraries and pairs spelled out one by one."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    first, second = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    links, rows = [], []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [
            bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in zip(b, map(second.id_to_piece, b), strict=True)
        ]
        if text and not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            a, b, bytes_a, bytes_b = [], [], [], []
        ends = lambda parts: [sum(map(len, parts[: i + 1])) for i in range(len(parts))]
        ends_a, ends_b = ends(bytes_a), ends(bytes_b)
        groups, i, j = [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            k, m = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append((a[i:k], b[j:m]))
            i, j = k, m
        links.append(Counter((x, y) for g, h in groups for x in g for y in h))
        listed = ";".join(",".join(map(str, g)) + "|" + ",".join(map(str, h)) for g, h in groups)
        rows.append([len(a), len(b), len(groups), hashlib.sha256(listed.encode()).hexdigest() if a else ""])
    docs = Counter(pair for found in links for pair in found)
    highest = Counter()
    for (x, _), n in docs.items():
        highest[x] = max(highest[x], n)
    return [
        (n_a, n_b, n_groups, found.total(), sum(n for (x, y), n in found.items() if docs[x, y] == highest[x]),
         sum(n * docs[pair] for pair, n in found.items()), digest)
        for found, (n_a, n_b, n_groups, digest) in zip(links, rows, strict=True)
    ]


@pytest.mark.parametrize("hot", [1, 1 << 10])
def test_equals_a_walk_over_both_token_lists(spark, files, monkeypatch, hot):
    monkeypatch.setattr(token_alignment, "HOT", hot)
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in enumerate(TEXTS)], SCHEMA)
    found = token_alignment.score_alignments(token_alignment.align_documents(docs, files[2], files[1])).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == by_walking(TEXTS, files)


@pytest.mark.parametrize("limit", ["JOINED", "REMEMBERED"])
def test_limits_of_a_task_change_nothing(files, monkeypatch, limit):
    """Few rows to a join, or few remembered pieces."""
    pair = token_alignment.TokenizerPair(read_ranks(files[2]), Path(files[1]).read_bytes())
    texts = [t or "" for t in TEXTS]
    whole = token_alignment.Aligner(pair).align(texts)
    monkeypatch.setattr(token_alignment, limit, 3)
    aligner = token_alignment.Aligner(pair)
    for _ in range(2):
        parts = aligner.align(texts)
        assert parts["n_links"] == whole["n_links"] and parts["groups_sha256"] == whole["groups_sha256"]
        for at in range(len(texts)):
            pairs = lambda found: sorted(zip(*(found[c][at].as_py() for c in ("a", "b", "n")), strict=True))
            assert pairs(parts) == pairs(whole)


def test_no_documents(spark, files):
    empty = spark.createDataFrame([], SCHEMA)
    assert token_alignment.score_alignments(token_alignment.align_documents(empty, files[2], files[1])).collect() == []
