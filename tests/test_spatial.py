"""Points in areas against a test of every point with every ring."""

from __future__ import annotations

import json
import math
import random

from pyspark.sql import functions as F

from riskframe.operators import spatial

AREAS = "ZIP5 string, geometry_type string, coordinates string"


def star(rng, x, y, size):
    """A closed ring around (x, y) with a jagged outline."""
    turns = sorted(rng.uniform(0, 2 * math.pi) for _ in range(12))
    ring = [[x + size * rng.uniform(0.5, 1) * math.cos(t), y + size * rng.uniform(0.5, 1) * math.sin(t)] for t in turns]
    return [*ring, ring[0]]


def in_ring(x, y, ring):
    hits = 0
    for (x1, y1), (x2, y2) in zip(ring, ring[1:], strict=False):
        if (y1 > y) != (y2 > y) and x < x1 + (y - y1) / (y2 - y1) * (x2 - x1):
            hits += 1
    return hits % 2 == 1


def test_holes_overlaps_and_several_parts(spark):
    rng = random.Random(5)
    areas = []
    for i in range(12):
        x, y, size = rng.uniform(-72, -70), rng.uniform(41, 43), rng.choice([0.1, 0.4, 0.9])
        parts = [[star(rng, x, y, size), star(rng, x, y, size / 3)], [star(rng, x + 2 * size, y, size / 2)]]
        areas.append((f"0{2100 + i}", "MultiPolygon", parts) if i % 2 else (f"{2100 + i}.0", "Polygon", parts[0]))
    points = [(i, rng.uniform(-73.5, -68), rng.uniform(40, 44)) for i in range(3000)] + [(5000, None, 42.0), (5001, -71.0, None), (5002, -71.0, 42.0)]
    rows = [(z, kind, json.dumps(parts)) for z, kind, parts in areas]
    rows += [(None, "Polygon", json.dumps(areas[0][2])), ("02000", "Point", "[-71, 42]"), ("02001", "Polygon", None)]
    found = spatial.locate(
        spark.createDataFrame(points, "id int, longitude double, latitude double"), spatial.polygons(spark.createDataFrame(rows, AREAS))
    )
    found = {r.id: r.located_zip for r in found.collect()}

    def expected(x, y):
        if x is None or y is None:
            return None
        holding = []
        for z, kind, parts in areas:
            for outer, *holes in parts if kind == "MultiPolygon" else [parts]:
                if in_ring(x, y, outer) != any(in_ring(x, y, h) for h in holes):
                    holding.append(z.removesuffix(".0").zfill(5))
        return min(holding, default=None)

    assert found == {i: expected(x, y) for i, x, y in points}
    assert len(set(found.values())) > 8


def test_no_areas_leave_stated_zips(spark):
    cases = spark.createDataFrame([("a", "02118", 1.0, 2.0), ("b", None, 1.0, 2.0)], "case_no string, violation_zip string, longitude double, latitude double")
    found = spatial.fill_zips(cases, spark.createDataFrame([], AREAS)).orderBy("case_no").collect()
    assert [tuple(r) for r in found] == [("a", "02118", None, "02118", "stated"), ("b", None, None, None, "none")]


def test_square_with_a_hole_fills_missing_zips(spark):
    square = lambda a, b: [[a, a], [b, a], [b, b], [a, b], [a, a]]
    areas = spark.createDataFrame([("2134", "Polygon", json.dumps([square(0, 8), square(2, 4)]))], AREAS)
    rows = [("in", None, 1.0, 1.0), ("hole", None, 3.0, 3.0), ("wrong", "02999", 7.0, 7.0), ("out", None, 9.0, 1.0)]
    cases = spark.createDataFrame(rows, "case_no string, violation_zip string, longitude double, latitude double")
    found = {r.case_no: (r.located_zip, r.zip, r.zip_source) for r in spatial.fill_zips(cases, areas).collect()}
    assert found == {
        "in": ("02134", "02134", "located"), "hole": (None, None, "none"),
        "wrong": ("02134", "02999", "stated"), "out": (None, None, "none"),
    }
    assert spatial.polygons(areas).select(F.size("segments")).first()[0] >= 8
