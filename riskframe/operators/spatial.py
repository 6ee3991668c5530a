"""Points in areas, by a grid.

A grid of equal cells covers all areas. A cell that no outline of an area passes is
wholly inside or outside, so its points need no test. Where an outline may pass, the
cell keeps the segments that a ray from one of its points towards larger x can
meet; an odd number of crossings means inside. Points then join cells on the
cell's number and no point is compared with areas elsewhere.

Crossings are counted over all rings of a polygon, so holes are outside. The
polygons of one area are tested one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions import standardize as S
from riskframe.operators.geo import MULTI_POLYGON, POLYGON, ZIP_CANDIDATES
from riskframe.operators.joins import left_join_known
from riskframe.sources.tables import first_present

#: Cells along the longer side of the largest polygon.
CELLS_ACROSS = 16


def polygons(boundaries: DataFrame, *, type_col: str = "geometry_type", coords_col: str = "coordinates") -> DataFrame:
    """``zip`` and ``segments`` of each polygon; areas without ZIP and other geometry are left out.

    A ring that is not closed is closed by a last segment.
    """
    text = F.col(coords_col).cast("string")
    parts = F.when(F.col(type_col) == "Polygon", F.array(F.from_json(text, POLYGON))).when(
        F.col(type_col) == "MultiPolygon", F.from_json(text, MULTI_POLYGON)
    )
    rows = boundaries.select(S.std_zip(F.col(first_present(boundaries, ZIP_CANDIDATES))).alias("zip"), F.explode(parts).alias("rings"))

    def ring_segments(ring: Column) -> Column:
        following = F.concat(F.slice(ring, 2, F.size(ring)), F.slice(ring, 1, 1))
        return F.zip_with(ring, following, lambda a, b: F.struct(
            a[0].alias("x1"), a[1].alias("y1"), b[0].alias("x2"), b[1].alias("y2")
        ))

    return rows.where("zip != ''").select("zip", F.flatten(F.transform("rings", ring_segments)).alias("segments")).where(F.size("segments") > 0)


def inside(x: Column, y: Column, segments: Column) -> Column:
    """Whether a ray from (x, y) towards larger x crosses an odd number of segments."""
    def crosses(s: Column) -> Column:
        at = s.x1 + (y - s.y1) / F.nullif(s.y2 - s.y1, F.lit(0.0)) * (s.x2 - s.x1)
        return ((s.y1 > y) != (s.y2 > y)) & (x < at)

    return F.size(F.filter(segments, crosses)) % 2 == 1


def area_cells(areas: DataFrame, *, cells_across: int = CELLS_ACROSS) -> tuple[DataFrame, float]:
    """For each cell that areas reach into, ``cell`` and its ``areas``; and the cells' width.

    An area's ``segments`` are null where it fills the cell.
    """
    side = lambda pick, a, b: pick(F.flatten(F.transform("segments", lambda s: F.array(s[a], s[b]))))
    boxes = areas.select("*", side(F.array_min, "x1", "x2").alias("left"), side(F.array_max, "x1", "x2").alias("right"),
                         side(F.array_min, "y1", "y2").alias("low"), side(F.array_max, "y1", "y2").alias("high"))
    width = (boxes.agg(F.max(F.greatest(F.col("right") - F.col("left"), F.col("high") - F.col("low")))).first()[0] or 1.0) / cells_across
    number = lambda c: F.floor(F.col(c) / width)
    cells = boxes.select("*", F.explode(F.sequence(number("left"), number("right"))).alias("i")).select(
        "zip", "segments", "i", F.explode(F.sequence(number("low"), number("high"))).alias("j")
    )
    x, y, wide = F.col("i") * width, F.col("j") * width, F.lit(width)
    # A margin keeps rounding from losing a segment on the border of its cell.
    margin = width * 1e-6
    in_reach = lambda s: (F.greatest(s.y1, s.y2) >= y - margin) & (F.least(s.y1, s.y2) <= y + wide + margin) & (F.greatest(s.x1, s.x2) >= x - margin)
    cells = cells.withColumn("segments", F.filter("segments", in_reach))
    passed = F.exists("segments", lambda s: F.least(s.x1, s.x2) <= x + wide + margin)
    cells = cells.withColumns({"passed": passed, "filled": inside(x + wide / 2, y + wide / 2, F.col("segments"))}).where("passed or filled")
    area = F.struct("zip", F.when(F.col("passed"), F.col("segments")).alias("segments"))
    return cells.groupBy(F.struct("i", "j").alias("cell")).agg(F.collect_list(area).alias("areas")), width


def locate(points: DataFrame, areas: DataFrame, *, x_col: str = "longitude", y_col: str = "latitude") -> DataFrame:
    """``points`` with ``located_zip``, the smallest ZIP among the areas that hold the point.

    Null where no area does or a coordinate is missing. Rows keep their number.
    """
    cells, width = area_cells(areas)
    x, y = F.col(x_col), F.col(y_col)
    cell = F.when(x.isNotNull() & y.isNotNull(), F.struct(F.floor(x / width).alias("i"), F.floor(y / width).alias("j")))
    found = left_join_known(points.withColumn("cell", cell), cells, "cell")
    holding = F.filter("areas", lambda a: a.segments.isNull() | inside(x, y, a.segments))
    return found.withColumn("located_zip", F.array_min(F.transform(holding, lambda a: a.zip))).drop("cell", "areas")


def fill_zips(violations: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Stated and located ZIP of each violation, the ZIP to use, and where it comes from.

    ``violations`` has ``violation_zip`` (standardised or null) and coordinates.
    """
    found = locate(violations, polygons(boundaries))
    source = F.when(F.col("violation_zip").isNotNull(), "stated").when(F.col("located_zip").isNotNull(), "located").otherwise("none")
    return found.select(
        "case_no", F.col("violation_zip").alias("stated_zip"), "located_zip",
        F.coalesce("violation_zip", "located_zip").alias("zip"), source.alias("zip_source"),
    )
