"""URL rules and the propagation of trust, against a dense matrix."""

from __future__ import annotations

import numpy as np
import pytest

from riskframe.llm import jobs
from riskframe.llm.url_filter import Rule, judge_urls, page_links, propagate

PAGES = "page_id long, url string, html string, host string, verdict string"
URLS = [
    ("http://www.Example.ORG/es/7?q=://x", "www.example.org", "/es/7", "example.org/es/", "block"),
    ("https://example.org/en/12#top", "example.org", "/en/12", "example.org/en/1", "block"),
    ("https://example.org/en/21", "example.org", "/en/21", "org/", "allow"),
    ("http://notexample.org/es/1", "notexample.org", "/es/1", "org/", "allow"),
    ("http://a.com/fr/a/../", "a.com", "/fr/a/../", "com/fr/", "allow"),
    ("http://a.com/de/", "a.com", "/de/", "com/de/", "block"),
    ("http://b.org?x=/es/", "b.org", "", None, "allow"),
    ("http://b.net/fr/1", "b.net", "/fr/1", None, "allow"),
    ("mailto:someone", "", "", None, "allow"),
    ("http://ÄÖ.Net\n/a\nb", "ÄÖ.net\n", "/a\nb", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_longest_rule_decides(spark):
    pages = spark.createDataFrame([(i, u[0], None, "", "") for i, u in enumerate(URLS)], PAGES)
    found = judge_urls(pages, jobs.URL_RULES, page_links(pages)).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in found] == [u[1:] for u in URLS]


def test_links_are_read_from_pages(spark):
    html = """<a href="//B.net/x">b</a><A class=x HREF='https://c.com?q'>c</A><a href="/own">o</a><a name="z">http://d.com/</a>"""
    pages = spark.createDataFrame([(1, "http://a.org/", html, "", ""), (2, "http://a.org/", None, "", "")], PAGES)
    assert {tuple(r) for r in page_links(pages).collect()} == {("a.org", "b.net"), ("a.org", "c.com")}


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_a_dense_matrix(spark, seed):
    rng = np.random.default_rng(seed)
    weights = rng.integers(0, 3, (9, 9)) * (1 - np.eye(9, dtype=int))
    weights[4] = 0
    edges = [("allow", str(i), str(j), int(weights[i, j])) for i in range(9) for j in range(9) if weights[i, j]]
    start = np.zeros(9)
    start[[1, 4, 7]] = 1, 0.5, 0.25
    step = 0.85 * weights / np.maximum(weights.sum(1, keepdims=True), 1)
    expected = np.linalg.solve(np.eye(9) - step.T, start)
    seeds = spark.createDataFrame([("allow", str(i), float(start[i])) for i in np.flatnonzero(start)], "kind string, host string, score double")
    found = propagate(spark.createDataFrame(edges, "kind string, source string, target string, weight int"), seeds, rest=1e-3)
    scores = {r.host: r.score for r in found.collect()}
    assert np.allclose([scores.get(str(i), 0) for i in range(9)], expected / expected.sum(), atol=2e-3)


def test_distrust_flows_against_links(spark):
    """``farm`` links to a blocked host, ``news`` is linked from an allowed one."""
    link = lambda host: f'<a href="http://{host}/">x</a>'
    pages = [
        (1, "http://good/", link("news"), "", ""), (2, "http://bad/", link("news"), "", ""), (3, "http://farm/1", link("bad"), "", ""),
        (4, "http://news/1", "", "", ""), (5, "http://lone/", "", "", ""), (5, "http://lone/", "", "", ""),
    ]
    pages = spark.createDataFrame(pages, PAGES)
    found = judge_urls(pages, [Rule("allow", "good", "/"), Rule("block", "bad", "/")], page_links(pages)).collect()
    assert {(r.host, r.verdict) for r in found} == {
        ("good", "allow"), ("bad", "block"), ("farm", "block"), ("news", "allow"), ("lone", "allow"),
    }
    assert len(found) == 6


def test_no_pages(spark):
    pages = spark.createDataFrame([], PAGES)
    assert judge_urls(pages, jobs.URL_RULES, page_links(pages)).collect() == []
