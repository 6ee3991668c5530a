"""Property features that are brought up to date from run to run.

A version of the published tables holds the features and the places of all cases
kept so far. A run reads both, keeps the cases that are new, and publishes the next version;
cases already published are neither cleaned nor written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import cleaners as C
from riskframe.operators import features as FE
from riskframe.plans import context as X
from riskframe.sources import versions


def _cases(spark: SparkSession, parts: list[str]) -> DataFrame:
    """The case tables in ``parts``, which runs have written with the same columns."""
    return spark.read.parquet(*parts)


def refresh_features(spark: SparkSession, root: str, violations: DataFrame) -> DataFrame:
    """Publish cases and features with the new cases of ``violations``; report the properties that gained some.

    A published case keeps its row. Of several new rows of a case, the first in row
    order counts. One row per property with a new case: ``change`` ('new' or
    'grown') and its case counts before and after.
    """
    current = versions.current_version(spark, root)
    parts = [r["folder"] for r in spark.read.parquet(f"{current}/case_parts").collect()] if current else []
    if parts:
        violations = violations.join(_cases(spark, parts).select("case_no"), "case_no", "left_anti")
    keyed = FE.with_severity(FE.assign_property_keys(FE.supplement_violations(C.clean_violations(violations))))
    with versions.new_version(spark, root) as version:
        X.case_columns(keyed).write.parquet(f"{version}/cases")
        parts.append(f"{version}/cases")
        cases = _cases(spark, parts)
        X.property_features(cases).table.write.parquet(f"{version}/features")
        spark.createDataFrame([(p,) for p in parts], "folder string").coalesce(1).write.parquet(f"{version}/case_parts")
    grown = spark.read.parquet(f"{version}/cases").select("property_key").distinct()
    now = spark.read.parquet(f"{version}/features").join(grown, "property_key", "left_semi")
    counts = ("total_violations", "open_violations")
    before = spark.read.parquet(f"{current}/features") if current else now.limit(0)
    before = before.select("property_key", *[F.col(c).alias(f"previous_{c.removeprefix('total_')}") for c in counts])
    found = now.join(before, "property_key", "left")
    previous = lambda c: F.coalesce(c, F.lit(0).cast("bigint")).alias(c)
    return found.select(
        "property_key",
        F.when(F.coalesce("previous_violations", F.lit(0)) == 0, "new").otherwise("grown").alias("change"),
        previous("previous_violations"), "total_violations", previous("previous_open_violations"), "open_violations",
    )
