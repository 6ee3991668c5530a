"""Streaming case state across restarts, source readers, and plan shape checks.

The landed rows and files built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from riskframe.operators import features as FE
from riskframe.plans import context as X
from riskframe.sources import io

SCHEMA = ("case_no string, status string, violation_stno string, violation_street string, violation_suffix string, "
          "violation_zip string, violdttm timestamp_ntz, ingested_at timestamp_ntz")


def _rows(day0: int, rows):
    base = dt.datetime(2024, 1, 1)
    return [(c, s, n, st, sf, z, base + dt.timedelta(days=d), base + dt.timedelta(days=day0 + i))
            for i, (c, s, n, st, sf, z, d) in enumerate(rows)]


def test_json_record_and_feature_page_readers(spark):
    root = tempfile.mkdtemp(prefix="riskframe-io-")
    os.makedirs(f"{root}/records")
    with open(f"{root}/records/a.json", "w") as fh:
        json.dump([{"a": 1, "d": "2024-01-02T03:04:05"}, {"a": 2}], fh)
    df = io.read_json_records(spark, f"{root}/records", timestamp_columns=["d"])
    rows = sorted(df.collect(), key=lambda r: r["a"])
    assert rows[0]["d"] == dt.datetime(2024, 1, 2, 3, 4, 5) and rows[1]["d"] is None
    os.makedirs(f"{root}/pages")
    with open(f"{root}/pages/p.json", "w") as fh:
        fh.write(json.dumps({"features": [{"attributes": {"objectid": 1, "x": "a"}}, {"attributes": {"objectid": 2, "x": None}}]}) + "\n")
        fh.write(json.dumps({"features": [{"attributes": {"objectid": 3, "x": "c"}}]}) + "\n")
    assert sorted(r["objectid"] for r in io.read_feature_pages(spark, f"{root}/pages").collect()) == [1, 2, 3]
    os.makedirs(f"{root}/census")
    with open(f"{root}/census/c.json", "w") as fh:
        json.dump([["NAME", "B1"], ["ZCTA5 02118", "5"], ["ZCTA5 02119", None]], fh)
    got = {r["NAME"]: r["B1"] for r in io.read_header_arrays(spark, f"{root}/census").collect()}
    assert got == {"ZCTA5 02118": "5", "ZCTA5 02119": None}


def test_csv_reader_maps_missing_tokens(spark):
    root = tempfile.mkdtemp(prefix="riskframe-csv-")
    with open(f"{root}/v.csv", "w") as fh:
        fh.write('Case No,Violation Street\nA1,N/A\nA2,"Main, St"\n')
    rows = {r["case_no"]: r["violation_street"] for r in io.read_csv_table(spark, f"{root}/v.csv").collect()}
    assert rows == {"A1": None, "A2": "Main, St"}


def test_feature_plan_prunes_columns_and_stays_native(spark, sf001):
    keyed = X.keyed_violations(spark, sf001)
    plan = FE.property_features(keyed, reference_date=dt.datetime(2025, 1, 1))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "WindowGroupLimit" in plan
    assert "violation_city" not in plan.split("ReadSchema")[-1]


def test_header_arrays_keep_columns_that_only_some_files_have(spark, tmp_path):
    (tmp_path / "a.json").write_text('[["NAME","A"],["x","1"]]')
    (tmp_path / "b.json").write_text('[["NAME","B"],["y","2"]]')
    got = io.read_header_arrays(spark, str(tmp_path))
    assert sorted(map(tuple, got.select("NAME", "A", "B").collect())) == [("x", "1", None), ("y", None, "2")]
