"""Report-service page decoding and spreadsheet workbook reading.

Pages and workbooks are made up for the tests, with their rows as literals.
"""

from __future__ import annotations

import io
import json
import re
import zipfile

from riskframe.sources.report_pages import read_report_pages
from riskframe.sources.workbooks import read_workbooks, sheet_rows


def _page(select: list[dict], rows: list[dict], **dictionaries) -> str:
    data = {"descriptor": {"Select": select}, "dsr": {"DS": [{"PH": [{"DM0": rows}], "ValueDicts": dictionaries}]}}
    return json.dumps({"results": [{"result": {"data": data}}]}, ensure_ascii=False)


def test_report_pages_written_by_hand(spark, tmp_path):
    select = [
        {"Value": "A", "Name": "shed.site"}, {"Value": "B", "Name": "shed.built", "Format": "MM/dd/yyyy"},
        {"Value": "C", "Name": "shed.seen", "Format": "G"}, {"Value": "D", "Name": "shed.doors"},
    ]
    spec = [{"N": "A", "T": 1, "DN": "D0"}, {"N": "B", "T": 7}, {"N": "C", "T": 7}, {"N": "D", "T": 3}]
    rows = [
        {"S": spec, "C": [1, 86_400_000, 90_061_000, 4]},
        {"C": [0, 172_800_000], "R": 12},
        {"C": [9, 5], "R": 2, "Ø": 4},
        {"R": 15},
    ]
    path = tmp_path / "pages.jsonl"
    path.write_text(_page(select, rows, D0=["Pier 4", "Dock 9"]), encoding="utf-8")
    got = read_report_pages(spark, str(path))
    assert got.columns == ["site", "built", "seen", "doors"]
    assert sorted(map(tuple, got.collect())) == [
        ("9", "1970-01-03", None, "5"),
        ("9", "1970-01-03", None, "5"),
        ("Dock 9", "1970-01-02", "1970-01-02T01:01:01Z", "4"),
        ("Pier 4", "1970-01-03", "1970-01-02T01:01:01Z", "4"),
    ]


def test_wide_report_pages_keep_every_column(spark, tmp_path):
    import pytest

    def write(name, width):
        select = [{"Value": f"K{i}", "Name": f"wide.c{i}"} for i in range(width)]
        spec = [{"N": f"K{i}", "T": 1} for i in range(width)]
        # The second row repeats all but the last two columns, of which one is null.
        rows = [{"S": spec, "C": [f"v{i}" for i in range(width)]}, {"C": ["new"], "R": (1 << width - 2) - 1, "Ø": 1 << width - 2}]
        (tmp_path / name).write_text(_page(select, rows), encoding="utf-8")
        return str(tmp_path / name)

    got = [tuple(r) for r in read_report_pages(spark, write("wide.jsonl", 90)).collect()]
    first = tuple(f"v{i}" for i in range(90))
    assert sorted(got, key=str) == sorted([first, (*first[:88], None, "new")], key=str)
    with pytest.raises(ValueError, match="more than"):
        read_report_pages(spark, write("too_wide.jsonl", 130))


def test_report_pages_repeat_a_null_and_reset_per_page(spark, tmp_path):
    spec = [{"N": "G0", "T": 1}, {"N": "G1", "T": 1}]
    select = [{"Value": "G0", "Name": "e.a"}, {"Value": "G1", "Name": "e.b"}]

    def page(rows):
        return {"results": [{"result": {"data": {"descriptor": {"Select": select},
                                                  "dsr": {"DS": [{"PH": [{"DM0": rows}]}]}}}}]}

    first = page([{"S": spec, "C": ["x"], "Ø": 2}, {"C": ["y"], "R": 2}])
    second = page([{"S": spec, "C": ["z"], "R": 2}])
    path = tmp_path / "p.jsonl"
    path.write_text(json.dumps(first, ensure_ascii=False) + "\n" + json.dumps(second, ensure_ascii=False), encoding="utf-8")
    rows = sorted((r["a"], r["b"]) for r in read_report_pages(spark, str(path)).collect())
    # The repeated NULL stays NULL; the second page's repeat bit has nothing to repeat.
    assert rows == [("x", None), ("y", None), ("z", None)]


def test_report_pages_shuffle_no_dictionaries(spark, tmp_path, capsys):
    """A page's dictionaries are as long as its rows together, so they must not go along with each."""
    select = [{"Value": "G0", "Name": "e.a"}]
    path = tmp_path / "p.jsonl"
    path.write_text(_page(select, [{"S": [{"N": "G0", "T": 1, "DN": "D0"}], "C": [1]}, {"C": [0]}], D0=["x", "y"]), encoding="utf-8")
    got = read_report_pages(spark, str(path))
    assert sorted(r["a"] for r in got.collect()) == ["x", "y"]
    got.explain("formatted")
    shuffled = re.findall(r"Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert shuffled and not [columns for columns in shuffled if "dicts" in columns or "headers" in columns]


def test_report_pages_change_their_columns_between_rows(spark, tmp_path):
    select = [{"Value": "G0", "Name": "e.a"}, {"Value": "G1", "Name": "e.b"}]
    a, b = {"N": "G0", "T": 1}, {"N": "G1", "T": 1}
    path = tmp_path / "p.jsonl"
    path.write_text(_page(select, [{"S": [a, b], "C": ["1", "2"]}, {"C": ["3", "4"]}, {"S": [b, a], "C": ["5", "6"]}, {"C": ["7"], "R": 1}]), encoding="utf-8")
    assert sorted(map(tuple, read_report_pages(spark, str(path)).collect())) == [("1", "2"), ("3", "4"), ("6", "5"), ("7", "5")]


# ------------------------------------------------------------------ workbooks

_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def _workbook(data_rows_xml: str, shared: list[str]) -> bytes:
    """A workbook whose first listed sheet is stored as sheet2.xml, followed by a notes sheet."""
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    ws_type = f"{rels_ns}/worksheet"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook {_NS} xmlns:r="{rels_ns}"><sheets>'
                    '<sheet name="data" sheetId="1" r:id="rId9"/><sheet name="notes" sheetId="2" r:id="rId1"/>'
                    "</sheets></workbook>")
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                    f'<Relationship Id="rId1" Type="{ws_type}" Target="worksheets/sheet1.xml"/>'
                    f'<Relationship Id="rId9" Type="{ws_type}" Target="/xl/worksheets/sheet2.xml"/>'
                    "</Relationships>")
        zf.writestr("xl/worksheets/sheet1.xml",
                    f'<worksheet {_NS}><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>ignore me</t></is></c>'
                    "</row></sheetData></worksheet>")
        zf.writestr("xl/worksheets/sheet2.xml", f"<worksheet {_NS}><sheetData>{data_rows_xml}</sheetData></worksheet>")
        items = "".join(f"<si><t>{s}</t></si>" for s in shared)
        zf.writestr("xl/sharedStrings.xml", f"<sst {_NS}>{items}</sst>")
    return buf.getvalue()


def test_sheet_rows_reads_first_listed_sheet_with_gaps():
    rows_xml = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c></row>'
        '<row r="2"><c r="A2" t="s"><v>3</v></c><c r="C2"><v>12.5</v></c></row>'
        '<row r="3"><c r="B3" t="inlineStr"><is><t>inline</t></is></c><c r="C3" t="b"><v>1</v></c></row>'
    )
    content = _workbook(rows_xml, ["zip", "area", "students", "02118"])
    assert sheet_rows(content) == [["zip", "area", "students"], ["02118", None, "12.5"], [None, "inline", "TRUE"]]


def test_read_workbooks_stacks_files_by_header(spark, tmp_path):
    a = ('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>'
         '<row r="2"><c r="A2" t="s"><v>2</v></c><c r="B2"><v>10</v></c></row>'
         '<row r="3"></row>'
         '<row r="4"><c r="A4" t="s"><v>3</v></c><c r="B4"><v>20</v></c></row>')
    b = ('<row r="1"><c r="A1" t="s"><v>1</v></c><c r="B1" t="s"><v>0</v></c><c r="C1" t="s"><v>2</v></c></row>'
         '<row r="2"><c r="A2"><v>30</v></c><c r="B2" t="s"><v>3</v></c><c r="C2" t="s"><v>4</v></c></row>')
    (tmp_path / "a.xlsx").write_bytes(_workbook(a, ["zip", "students", "02118", "02119"]))
    (tmp_path / "b.xlsx").write_bytes(_workbook(b, ["zip", "students", "year", "02120", "2024"]))
    (tmp_path / "readme.txt").write_text("not a workbook")
    got = read_workbooks(spark, str(tmp_path))
    assert sorted(got.columns) == ["students", "year", "zip"]
    rows = sorted(tuple(r) for r in got.select("zip", "students", "year").collect())
    assert rows == [("02118", "10", None), ("02119", "20", None), ("02120", "30", "2024")]
