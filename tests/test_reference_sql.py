"""Each job with reference SQL equals that SQL run by DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from helpers import rows_of
from riskframe.plans import jobs, reference_sql

TABLES = (
    "violations", "addresses", "assessments", "parcels", "service_requests", "permits", "permit_inventory",
    "rental_history", "census_zip", "student_housing", "zip_boundaries",
)


@pytest.fixture(scope="module")
def duck(sf01):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf01}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(reference_sql.BY_JOB))
def test_job_matches_reference_sql(spark, sf01, duck, name):
    res = duck.execute(reference_sql.BY_JOB[name])
    cols = [d[0] for d in res.description]
    expected = [dict(zip(cols, r)) for r in res.fetchall()]
    got = getattr(jobs, name)(spark, sf01)
    assert sorted(got.columns) == sorted(cols)
    assert rows_of(got, cols) == rows_of(expected, cols)


@pytest.fixture(scope="module")
def duck_odd(data_root):
    """Views over the odd-row copy, whose violations and addresses are not stored in key order.

    Those views carry the file row number, and the statements below take
    "first row" by it instead of by ingested_at or SAM_ADDRESS_ID, which is
    what row order means for files not stored in those orders.
    """
    path = f"{data_root}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd-row table copy next to the scale folders")
    con = duckdb.connect()
    for t in TABLES:
        rn = "true" if t in ("violations", "addresses") else "false"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet', file_row_number={rn})")
    return con, path


@pytest.mark.parametrize("name", sorted(reference_sql.BY_JOB))
def test_job_matches_reference_sql_on_odd_rows(spark, duck_odd, name):
    if name in reference_sql.ASSUMES_EXACT_COPIES:
        pytest.skip("the odd copy repeats ids with differing rows, which this statement does not cover")
    con, path = duck_odd
    sql = reference_sql.BY_JOB[name]
    for landed_order in ("ORDER BY ingested_at", "ORDER BY SAM_ADDRESS_ID"):
        sql = sql.replace(landed_order, "ORDER BY file_row_number")
    sql = sql.replace("SAM_ADDRESS_ID AS landed_order", "file_row_number AS landed_order")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    expected = [dict(zip(cols, r)) for r in res.fetchall()]
    got = getattr(jobs, name)(spark, path)
    assert rows_of(got, cols) == rows_of(expected, cols)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql.IN_FILE_ORDER))
def test_job_matches_file_order_reference_sql(spark, data_root, folder, name):
    path = f"{data_root}/{folder}"
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} table folder")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet', file_row_number=true)")
    res = con.execute(reference_sql.IN_FILE_ORDER[name])
    cols = [d[0] for d in res.description]
    expected = [dict(zip(cols, r)) for r in res.fetchall()]
    got = getattr(jobs, name)(spark, path)
    assert sorted(got.columns) == sorted(cols)
    assert rows_of(got, cols) == rows_of(expected, cols)
