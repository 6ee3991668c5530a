"""ZIP boundary rings and map values, with nested arrays and no spatial library.

Geometry arrives as GeoJSON coordinate text. Each type is parsed with
``from_json`` into nested ``array<double>`` levels; outer rings are selected
with ``transform`` and unnested with ``posexplode``; bounding boxes come
from ``array_min``/``array_max`` over the ring's x and y arrays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions import standardize as S
from riskframe.sources.tables import first_present

POLYGON = "array<array<array<double>>>"
MULTI_POLYGON = "array<array<array<array<double>>>>"
ZIP_CANDIDATES = ("ZIP5", "zip", "zip_code", "ZIP_CODE", "postal_code")


def boundary_rings(boundaries: DataFrame, *, type_col: str = "geometry_type", coords_col: str = "coordinates") -> DataFrame:
    """One row per outer ring of each Polygon or MultiPolygon row; holes dropped.

    ``ring_index`` counts rings from 0 within the row; ``label_x``/``label_y``
    are the bounding-box centre of the row's first ring.
    """
    zip_name = first_present(boundaries, ZIP_CANDIDATES)
    gtype = F.col(type_col)
    txt = F.col(coords_col).cast("string")
    poly_outer = F.transform(F.array(F.from_json(txt, POLYGON)), lambda p: p[0])
    multi_outer = F.transform(F.from_json(txt, MULTI_POLYGON), lambda p: p[0])
    rings = F.when(gtype == "Polygon", poly_outer).when(gtype == "MultiPolygon", multi_outer)
    z = S.std_zip(F.col(zip_name)) if zip_name else F.lit("")
    base = boundaries.filter(gtype.isin("Polygon", "MultiPolygon")).select(
        F.when(z != "", z).alias("zip"), F.filter(rings, lambda r: r.isNotNull()).alias("_rings")
    )
    first = F.col("_rings")[0]
    xs = F.transform(first, lambda p: p[0])
    ys = F.transform(first, lambda p: p[1])
    with_label = base.withColumns({
        "label_x": (F.array_min(xs) + F.array_max(xs)) / 2,
        "label_y": (F.array_min(ys) + F.array_max(ys)) / 2,
    })
    return with_label.select(
        "zip", F.posexplode("_rings").alias("ring_index", "ring"), "label_x", "label_y"
    ).select("zip", F.col("ring_index").cast("int"), "ring", "label_x", "label_y")


def zip_map_values(rings: DataFrame, values: DataFrame, *, zip_col: str = "zip", value_col: str = "total_violations") -> DataFrame:
    """Sum ``value_col`` per standardised ZIP, attach to rings, min-max scale.

    Unmatched rings get NULL. Bounds are over matched rings; equal bounds use
    a range of 1. No matched ring at all is an error.
    """
    per_zip = values.select(S.std_zip(F.col(zip_col)).alias("zip"), F.col(value_col).alias("_v")).filter(
        F.col("zip") != ""
    ).groupBy("zip").agg(F.sum("_v").cast("bigint").alias("value"))
    joined = rings.join(per_zip, "zip", "left")
    bounds = joined.agg(F.min("value").alias("lo"), F.max("value").alias("hi"), F.count("value").alias("n")).first()
    if not bounds["n"]:
        raise ValueError("no boundary ring matched a ZIP with values")
    lo, hi = bounds["lo"], bounds["hi"]
    rng = float(hi - lo) if hi != lo else 1.0
    return joined.select(
        "zip", "ring_index", "value", ((F.col("value") - F.lit(lo)) / F.lit(rng)).alias("scaled")
    )
