"""Published tables across runs, and features that are brought up to date."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import table
from riskframe.plans.published_features import refresh_features
from riskframe.sources import versions

RAW = (
    "case_no string, status string, description string, violation_stno string, violation_street string, "
    "violation_suffix string, violation_zip string, violdttm timestamp_ntz, status_dttm timestamp_ntz"
)


def case(number, street, status="Open"):
    """A made-up violation; the number of its case also dates it."""
    return {
        "case_no": f"V{number}", "status": status, "description": "Unsafe stairs", "violation_stno": "4", "violation_street": street,
        "violation_suffix": "St", "violation_zip": "02120", "violdttm": dt.datetime(2024, 1, 1) + dt.timedelta(days=number),
    }


def test_a_broken_run_changes_nothing(spark, tmp_path):
    root = str(tmp_path)
    assert versions.read_published(spark, root) == {} and versions.current_version(spark, f"{root}/none") is None
    versions.publish_tables(spark, root, {"numbers": spark.range(3)})
    with pytest.raises(RuntimeError), versions.new_version(spark, root) as folder:
        spark.range(9).write.parquet(f"{folder}/numbers")
        raise RuntimeError("made up for the test")
    assert versions.read_published(spark, root)["numbers"].count() == 3
    versions.publish_tables(spark, root, {"numbers": spark.range(5)})
    assert versions.read_published(spark, root)["numbers"].count() == 5


def test_second_run_adds_only_new_cases(spark, tmp_path):
    first = [case(1, "Elm"), case(2, "Elm", "Closed"), case(3, "Oak")]
    second = [case(1, "Elm", "Closed"), case(4, "Elm"), case(4, "Pine"), case(5, "Ash", "Closed")]
    columns = ("property_key", "change", "previous_violations", "total_violations", "previous_open_violations", "open_violations")
    run = lambda rows: sorted(tuple(r[c] for c in columns) for r in refresh_features(spark, str(tmp_path), table(spark, rows, RAW)).collect())
    assert run(first) == [("4 elm st|02120", "new", 0, 2, 0, 1), ("4 oak st|02120", "new", 0, 1, 0, 1)]
    assert run(second) == [("4 ash st|02120", "new", 0, 1, 0, 0), ("4 elm st|02120", "grown", 2, 3, 1, 2)]
    assert run(second) == []
    features = versions.read_published(spark, str(tmp_path))["features"]
    assert {r.property_key: r.total_violations for r in features.collect()} == {
        "4 elm st|02120": 3, "4 oak st|02120": 1, "4 ash st|02120": 1,
    }
