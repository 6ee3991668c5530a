"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.tables import stored


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, as (hi, lo) with hi > lo; loops go."""
    return (
        links.select(F.greatest("hi", "lo").alias("hi"), F.least("hi", "lo").alias("lo"))
        .where("hi > lo")
        .distinct()
    )


def _hook_upper(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node around it."""
    ends = links.select(F.col("lo").alias("node"), F.col("lo").alias("low")).union(links.select("hi", "lo"))
    low = ends.groupBy("node").agg(F.min("low").alias("low"))
    return links.join(low, F.col("lo") == F.col("node")).select("hi", F.col("low").alias("lo"))


def _hook_lower(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    low = links.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("low"))
    moved = links.join(low, F.col("hi") == F.col("node")).select(F.col("lo").alias("hi"), F.col("low").alias("lo"))
    return _ordered(moved.union(low))


def _mark(links: DataFrame):
    return links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest node reachable) for every node of ``links``.

    ``links`` has two columns of long node ids; direction, repeats and loops
    don't matter, and a node that only links to itself is not returned. Each
    step is written to the shared folder, so a lost executor costs one step.
    """
    first, second = links.columns
    links = stored(_ordered(links.select(F.col(first).alias("hi"), F.col(second).alias("lo"))), "component_links")
    mark, before = _mark(links), None
    while mark != before:
        before = mark
        links = stored(_hook_lower(_hook_upper(links)), "component_links")
        mark = _mark(links)
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("root")).union(
        links.select("lo", "lo").distinct()
    )
