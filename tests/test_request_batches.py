"""Request batches with different columns, stacked in order."""

from __future__ import annotations

from riskframe.sources.request_batches import COLUMNS, combine_request_batches


def test_recent_batches_are_stacked_by_name(spark, tmp_path):
    """Made-up requests: quoted line breaks, repeated and missing ids, and an old batch."""
    files = {
        "311 REQUESTS - 2023.csv": "case_enquiry_id,case_title\n9,old\n",
        "311 REQUESTS - 2024.csv": 'case_title,case_enquiry_id,latitude\n"Heat, none\nsince ""May""\r\n",1,42.5\n again ,1,\n,,1\nNA,2,\n',
        "New%20System.csv": "case_id,case_enquiry_id,service_name\nA,,late\nB,2,repeated\nA,3,first with a number\n,,no id\n,,\"\"\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    rows = combine_request_batches(spark, str(tmp_path))
    assert tuple(rows.columns) == COLUMNS
    found = {
        (r.case_enquiry_id, r.case_id, r.case_title, r.service_name, r.latitude, r.source_resource_name) for r in rows.collect()
    }
    old, new = "311 REQUESTS - 2024", "New System"
    assert found == {
        (1, None, 'Heat, none\nsince "May"\r\n', None, 42.5, old), (None, None, None, None, 1.0, old), (2, None, "NA", None, None, old),
        (3, "A", None, "first with a number", None, new), (None, None, None, "no id", None, new), (None, None, None, None, None, new),
    }
    assert rows.count() == 6
    assert combine_request_batches(spark, str(tmp_path), this_year=2019, years_back=0).count() == 4
    (tmp_path / "none").mkdir()
    assert combine_request_batches(spark, str(tmp_path / "none")) is None
