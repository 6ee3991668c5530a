"""Exports of report pages that lack a page or rows."""

from __future__ import annotations

import json

import pytest

from riskframe.sources.report_pages import export_completeness, require_complete


def page(export, number, rows, *, last=False, expected=None):
    """A made-up page of ``rows`` single-column rows."""
    dataset = {"PH": [{"DM0": [{"C": [i]} for i in range(rows)]}]} | ({"IC": True} if last else {"RT": [["x"]]})
    data = {"metrics": {"Events": [{"Metrics": {"RowCount": rows if expected is None else expected}}]}, "dsr": {"DS": [dataset]}}
    return export, number, json.dumps({"results": [{"result": {"data": data}}]})


def test_a_missing_or_broken_page_is_found(spark):
    whole = [page(1, 1, 3), page(1, 2, 2, last=True), page(1, 2, 2, last=True)]
    others = [
        page(2, 1, 3), page(2, 3, 1, last=True),  # the second page is missing
        page(3, 1, 3), page(3, 2, 3),  # the last page is missing
        page(4, 1, 2, last=True, expected=5), (5, 1, "{ broken off"), (6, 1, None),
    ]
    schema = "export_id long, page_number long, response string"
    found = {r.export_id: r.complete for r in export_completeness(spark.createDataFrame(whole + others, schema)).collect()}
    assert found == {1: True, 2: False, 3: False, 4: False, 5: False, 6: False}
    require_complete(spark.createDataFrame(whole, schema))
    with pytest.raises(ValueError, match="2"):
        require_complete(spark.createDataFrame(whole + others[:2], schema))
