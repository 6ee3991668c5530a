"""URL filters: rules for what is known, and link propagation for the rest.

A rule allows or blocks a host with all its subdomains, below a path; the longest
rule that fits decides. Where none fits, the host's place among the links does.
Hosts with allowed pages are trusted, and trust flows along links (personalised
PageRank); hosts with blocked pages are distrusted, and distrust flows against
the links, to those who link there. Both are shares of all trust and of all
distrust, and a host is blocked where its distrust outweighs its trust.

Links within a host say nothing about it and are left out. Trust that reaches a
host without outgoing links ends there, which changes all scores by one factor
and so no share. All that runs over the pages is a scan and one count for each
pair of hosts; the steps run over host edges, and both kinds of trust take the
same step.

Defined cases: a null url, or one without ``://``, has an empty host and path,
fits no rule and is allowed; a null page has no links; hosts that no trust or
distrust reaches are allowed; of equally long rules the one with the longer host
decides; repeated pages count as pages of their own; an empty table gives an empty
result; columns beyond id, url and page are not read.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.tables import stored

#: What a host passes on along its links; the rest stays with the seeds.
DAMPING = 0.85
#: Keys that the pages of one host are spread over where they look up its scores.
SPREAD = 16
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The host of a link that leads to another site, or names this one.
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


class Rule(NamedTuple):
    """Allows or blocks ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """What stands after the first ``://``, up to the path, the query or the fragment, in lower case."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), CAPITALS, SMALL)


def url_path(url: Column) -> Column:
    """What stands between the host and the query or the fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_column(rules: list[Rule], part, host: str = "host", path: str = "path") -> Column:
    """``part`` of the longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host))):
        within = (F.col(host) == rule.host) | F.endswith(F.col(host), F.lit("." + rule.host))
        found = F.when(within & F.startswith(F.col(path), F.lit(rule.path)), F.lit(part(rule))).otherwise(found)
    return found


def page_links(pages: DataFrame, *, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``source`` and ``target`` host of every link in every page."""
    hosts = F.regexp_extract_all(F.coalesce(html_col, F.lit("")), F.lit(LINK), 1)
    found = pages.select(url_host(F.col(url_col)).alias("source"), F.explode(hosts).alias("target"))
    return found.select("source", F.translate("target", CAPITALS, SMALL).alias("target"))


def propagate(edges: DataFrame, seeds: DataFrame, *, damping: float = DAMPING, rest: float = 0.05) -> DataFrame:
    """``kind``, ``host`` and ``score``: personalised PageRank from the seeds of each kind.

    ``edges`` has ``kind``, ``source``, ``target`` and ``weight``, ``seeds`` has
    ``kind``, ``host`` and ``score``. What arrives by k links is worth damping^k;
    steps end when less than ``rest`` of all scores can still arrive. Scores of a kind
    add up to one.
    """
    from_host = ["kind", "host"]
    out = edges.groupBy("kind", F.col("source").alias("host")).agg(F.sum("weight").alias("out"))
    share = (damping * F.col("weight") / F.col("out")).alias("share")
    edges = stored(edges.withColumnRenamed("source", "host").join(out, from_host).select(*from_host, "target", share), "host_edges")
    scores = moved = stored(seeds.select(*from_host, "score"), "host_seeds")
    left = 1.0
    while left > rest and not moved.isEmpty():
        moved = moved.join(edges, from_host).groupBy("kind", F.col("target").alias("host"))
        moved = stored(moved.agg(F.sum(F.col("score") * F.col("share")).alias("score")), "moved_scores")
        scores, left = scores.union(moved), left * damping
    scores = stored(scores.groupBy(from_host).agg(F.sum("score").alias("score")), "host_scores")
    total = scores.groupBy("kind").agg(F.sum("score").alias("total"))
    return scores.join(total, "kind").select(*from_host, (F.col("score") / F.col("total")).alias("score"))


def distrusted_hosts(judged: DataFrame, links: DataFrame, *, outweighs: float = 1.0) -> DataFrame:
    """``host``, ``trust`` and ``distrust`` where distrust is more than ``outweighs`` times the trust.

    ``judged`` has ``host`` and a rule's ``verdict`` or null for each page. A host
    is a seed by the part of its pages that rules allow or block.
    """
    part = lambda verdict: F.avg((F.coalesce("verdict", F.lit("")) == verdict).cast("double")).alias(verdict)
    seeds = judged.where("host != ''").groupBy("host").agg(part("allow"), part("block"))
    seeds = seeds.unpivot("host", ["allow", "block"], "kind", "score").where("score > 0")
    edges = links.where("source != target and source != '' and target != ''").groupBy("source", "target").agg(F.count("*").alias("weight"))
    edges = stored(edges, "host_links")
    against = edges.select(F.lit("block").alias("kind"), F.col("target").alias("source"), F.col("source").alias("target"), "weight")
    scores = propagate(edges.select(F.lit("allow").alias("kind"), "source", "target", "weight").union(against), seeds)
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0))
    hosts = scores.groupBy("host").agg(of("allow").alias("trust"), of("block").alias("distrust"))
    return hosts.where(F.col("distrust") > outweighs * F.col("trust"))


def judge_urls(
    pages: DataFrame, rules: list[Rule], links: DataFrame, *, id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """``host``, ``path``, the ``rule`` that fits and the ``verdict``, allow or block, for each page.

    ``links`` has the ``source`` and ``target`` host of each link, as from
    ``page_links``.
    """
    judged = pages.select(F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    judged = judged.withColumns(
        {"rule": rule_column(rules, lambda r: r.host + r.path), "verdict": rule_column(rules, lambda r: r.verdict)}
    )
    judged = stored(judged, "judged_urls")
    # A host may hold a large part of all pages, so its pages are spread over SPREAD keys.
    bad = distrusted_hosts(judged, links).select(
        F.col("host").alias("bad"), F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("at")
    )
    spread = F.pmod(F.xxhash64("page_id", "path"), F.lit(SPREAD))
    unruled = judged.where("verdict is null").join(bad, (F.col("host") == F.col("bad")) & (spread == F.col("at")), "left")
    verdict = F.when(F.col("bad").isNull(), "allow").otherwise("block").alias("verdict")
    return judged.where("verdict is not null").union(unruled.select("page_id", "host", "path", "rule", verdict))
