"""Tokens, top-k search and page archives against other implementations and round trips. All rows are made up."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import zipfile
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from riskframe.llm import bpe, jobs, topk, warc

PARTS = [" ", "  ", "\n", " \n", "\t", "a", "The", "ing", "'s", "'", "12", "é", " ", "!!", "\x1c", "日本", "\0", "$", " "]


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANKS))


@pytest.fixture(scope="module")
def other(ranks):
    return tiktoken.Encoding("other", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_another_encoder(ranks, other):
    rng, encoder = random.Random(1), bpe.Encoder(ranks)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 14))) for _ in range(4000)] + ["ab" * 3000, " " * 500]
    for text in texts:
        ids = encoder.encode(text.encode())
        assert ids.tolist() == other.encode_ordinary(text)
        assert encoder.decode(ids) == text.encode()


def test_a_large_batch_of_texts_comes_back_in_small_ones(ranks, other):
    texts = [f"The {i} ends." if i % 7 else None for i in range(3 * bpe.ROWS_HELD + 5)]
    found = list(bpe._encoded(bpe.Encoder(ranks), iter([pa.array(texts), pa.array([], pa.string())])))
    assert max(map(len, found)) <= bpe.ROWS_HELD
    assert [ids for some in found for ids in some.to_pylist()] == [other.encode_ordinary(t or "") for t in texts]


def test_appends_and_edits_equal_a_fresh_encoding(ranks):
    rng, encoder = random.Random(2), bpe.Encoder(ranks)
    table = bpe.Prefixes(encoder, b"internationalisation" * 40)
    for _ in range(40):
        start = rng.randrange(len(table.data))
        redone = table.replace(start, start + rng.randint(0, 9), rng.choice([b"", b"x", b"tion", b"zzzz"]))
        table.append(b"al")
        assert table.tokens() == bpe.Prefixes(encoder, table.data).tokens()
        assert redone <= 3 * encoder.longest


def test_documents_round_trip(spark, other):
    rows = [(1, "The end."), (1, "The end."), (None, None), (3, ""), (4, "x" * 20_000)]
    found = jobs.tokenize(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    for row, (i, text) in zip(found, rows, strict=True):
        ids = other.encode_ordinary(text or "")
        assert (row.doc_id, row.n_tokens) == (i, len(ids))
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_top_k_matches_a_full_sort(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK", 16)
    monkeypatch.setattr(topk, "QUERY_BLOCK", 8)
    monkeypatch.setattr(topk, "FAN_IN", 2)
    rng = np.random.default_rng(3)
    rows = [(i, rng.integers(-2, 3, 6).astype(float).tolist(), 0) for i in range(150)]
    odd = [(200, None, 0), (201, [1.0, None, 0.0, 0.0, 0.0, 0.0], 0), (202, [float("nan")] * 6, 0), (None, [1.0] * 6, 0), (210, [1.0, 2.0], 0), (220, [], 0)]
    found = topk.top_k(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score int"), F.col("vec_id") % 10 == 0, k=7)
    ids, vectors = np.arange(150), np.floor(np.array([v for _, v, _ in rows]) * 64)
    expected = []
    for i in range(0, 150, 10):
        scores = vectors @ vectors[i]
        order = [j for j in np.lexsort((ids, -scores)) if j != i][:7]
        expected += [(i, n + 1, int(j), int(scores[j])) for n, j in enumerate(order)]
    assert sorted(map(tuple, found.collect())) == expected


def test_products_stay_exact_when_large():
    large = np.array([[2.0**40, 1.0], [3.0, 2.0**52]])
    assert topk.products(large, large).tolist()[0] == [2**63 - 1, 3 * 2**40 + 2**52]


def test_pages_round_trip_through_packages(spark):
    long = "<p>é" * 400
    rows = [(1, "http://a/ b\n", long), (2, "http://b", long), (3, None, "short"), (4, "u", "short"), (5, "u", None), (None, "u", long), (2, "u", long)]
    found = warc.archive_pages(spark, spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    by_text = defaultdict(list)
    for i, _, html in rows:
        by_text[html].append(i)
    expected = []
    for i, _, html in rows:
        data = (html or "").encode()
        revisit = len(data) >= 1000 and i != 2
        expected.append((i, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", 2 if revisit else None))
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert warc.archive_pages(spark, spark.createDataFrame([], "page_id long, url string, html string")).isEmpty()


def test_directories_with_zip64_fields_are_read(tmp_path):
    records = [({"url": f"http://a.b/{i}", "timestamp": "2020"}, warc.record({"page_id": i, "url": "u", "payload": b"x" * i, "digest": "00" * 20, "revisit": False, "date": "d"})) for i in range(50)]
    path = str(tmp_path / "pages.wacz")
    assert warc.write_package(path, iter(records)) == 50
    members = {name: (start, size) for name, start, size in warc.zip_members(path)}
    with open(path, "rb") as file:
        data = file.read()
    start, size = members[warc.ARCHIVES + warc.RECORDS]
    assert data[start : start + size] == b"".join(r for _, r in records)
    found = [
        warc.parse_record(data[run["start"] + r["at"] : run["start"] + r["at"] + r["n"]])
        for run in warc.record_ranges(path) for r in run["records"]
    ]
    assert [len(r["payload"]) for r in found] == list(range(50))


def _foreign_record(kind, content, **fields):
    lines = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:{kind}>", "Content-Length": len(content)} | fields
    return ("WARC/1.0\r\n" + "".join(f"{k}:{v}\r\n" for k, v in lines.items()) + "\r\n").encode() + content + b"\r\n\r\n"


def test_packages_of_other_writers_are_read_whole(spark, tmp_path, monkeypatch):
    """Made up for the test: two archives, one of them not compressed, and two indexes that overlap."""
    http = {"content-type": "application/http;msgtype=response"}
    page = _foreign_record("response", b"HTTP/1.1 200\r\nServer: x\r\n\r\nbody\r\n\r\nmore", **http)
    copy = _foreign_record("revisit", b"HTTP/1.1 200\r\n\r\n", **http, **{"WARC-Payload-Digest": "sha256:00"})
    note = _foreign_record("resource", b"a\r\n\r\nb", **{"WARC-Payload-Digest": "sha1:" + "A" * 32})
    skipped = _foreign_record("request", b"GET /" + b"x" * 5000)
    first = [gzip.compress(r) for r in (page, skipped, copy)]
    line = '{} 2020 {{"url": "u", "filename": "{}", "offset": "{}", "length": "{}", "other": {{"x": 1}}}}\n'
    at = len(first[0]) + len(first[1])
    one = line.format("com,a)/", "one.warc.gz", 0, len(first[0])) + line.format("com,b)/", "one.warc.gz", at, len(first[2]))
    two = line.format("com,a)/", "one.warc.gz", 0, len(first[0])) + line.format("com,c)/", "two.warc", 0, len(note))
    path = str(tmp_path / "foreign.wacz")
    with zipfile.ZipFile(path, "w") as package:
        package.writestr("datapackage.json", "{}")
        package.writestr("indexes/a.cdxj", "!meta 0 -\n" + one)
        package.writestr("archive/two.warc", note)
        package.writestr("indexes/b.cdx.gz", gzip.compress(two.encode()))
        package.writestr("archive/one.warc.gz", b"".join(first))
    found = warc.read_packages(spark.createDataFrame([(path,)], "path string")).collect()
    assert sorted((r.record_type, r.payload and bytes(r.payload), r.payload_bytes, r.payload_digest) for r in found) == [
        ("resource", b"a\r\n\r\nb", 6, "00" * 20),
        ("response", b"body\r\n\r\nmore", 12, None),
        ("revisit", None, None, None),
    ]
    monkeypatch.setattr(warc, "RANGE", 100)
    assert sum(len(run["records"]) for run in warc.record_ranges(path)) == 3 == len(list(warc.record_ranges(path)))
