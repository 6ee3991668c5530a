"""Every job family runs on the small table copy with nulls, repeats and repeated keys."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from riskframe.plans import jobs

JOBS = [
    "clean_violations", "clean_addresses", "clean_assessments", "clean_parcels", "clean_rental_history",
    "clean_service_requests", "clean_permits", "census_indicators", "clean_student_housing",
    "reconcile_permit_snapshot", "property_features", "property_risk_table", "match_rates", "student_zip_rates",
    "student_correlations", "district_trends", "rolling_trend", "boundary_rings", "zip_map_values",
    "key_diagnostics", "missingness_profile", "training_frame",
]


@pytest.fixture(scope="module")
def odd(data_root):
    path = f"{data_root}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd-row table copy next to the scale folders")
    return path


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_odd_tables(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    df.collect()


def test_clean_violations_one_row_per_case_on_odd_tables(spark, odd):
    df = jobs.clean_violations(spark, odd)
    raw = spark.read.parquet(f"{odd}/violations.parquet")
    assert df.count() == raw.select("case_no").distinct().count()
    assert df.groupBy("case_no").count().filter(F.col("count") > 1).count() == 0


def test_risk_table_keeps_one_row_per_property(spark, odd):
    feats = jobs.property_features(spark, odd)
    risk = jobs.property_risk_table(spark, odd)
    assert risk.count() == feats.count() == risk.select("property_key").distinct().count()
