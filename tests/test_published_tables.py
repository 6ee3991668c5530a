"""What the cleaning jobs publish: cleaning it again changes nothing, and keys stay unique."""

from __future__ import annotations

import pytest

from helpers import rows_of, table
from riskframe.operators import cleaners as C
from riskframe.operators import features as FE
from riskframe.plans import context, jobs, runs
from riskframe.sources.tables import with_row_order


@pytest.mark.parametrize("job, clean", [
    (jobs.clean_addresses, C.clean_addresses),
    (jobs.clean_assessments, C.clean_assessments),
    (jobs.clean_parcels, C.clean_parcels),
    (jobs.clean_rental_history, C.clean_rental_history),
    (jobs.clean_service_requests, C.clean_service_requests),
    (jobs.clean_permits, C.clean_permits),
    (jobs.census_indicators, C.census_indicators),
    (jobs.clean_student_housing, C.clean_student_housing),
    (jobs.clean_violations, C.clean_violations),
    (jobs.standardize_violation_addresses, C.standardize_violation_addresses),
], ids=lambda f: f.__name__)
def test_cleaning_a_published_table_changes_nothing(spark, sf001, job, clean):
    once = job(spark, sf001)
    assert rows_of(clean(with_row_order(once)).select(*once.columns)) == rows_of(once)


def test_prepared_address_master_has_one_row_per_key(spark, sf001, tmp_path):
    addresses = runs.prepare_tables(spark, sf001, str(tmp_path))["addresses"]
    assert addresses.count() == addresses.select("sam_address_zip_key").distinct().count() > 0
    assert "_ord" not in addresses.columns
    assert context.clean_layer(spark, sf001, "addresses").count() >= addresses.count()


def test_rows_without_address_and_case_get_keys_of_their_own(spark):
    # Made-up rows at the same position of two files.
    rows = table(spark, [{"case_no": None}], "case_no string, violation_st string, violation_zip string")
    other = rows.withColumn("_ord", rows["_ord"].withField("file", rows["case_no"].isNull().cast("string")))
    keys = [r["property_key"] for r in FE.assign_property_keys(rows.unionByName(other)).collect()]
    assert len(set(keys)) == 2 and all(k.startswith("row_0_") for k in keys)
