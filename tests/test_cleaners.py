"""Table cleaners and de-duplication on small hand-made tables, odd rows included.

Every row here (addresses, owners, requests, permits) is made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import table
from riskframe.operators import cleaners as C
from riskframe.operators import dedupe as D


def test_clean_violations_first_row_status_and_flag(spark):
    raw = table(spark, [
        {"Case No": "A1", "Status": " Open ", "ViolDttm": "2024-01-01"},
        {"Case No": "A1", "Status": "Closed", "ViolDttm": "2024-02-01"},
        {"Case No": "B2", "Status": "pending", "ViolDttm": "bad-date"},
        {"Case No": "X1", "Status": None, "ViolDttm": None},
        {"Case No": "E5", "Status": "", "ViolDttm": None},
    ], "`Case No` string, Status string, ViolDttm string")
    out = {r["case_no"]: r for r in C.clean_violations(raw).collect()}
    assert set(out) == {"A1", "B2", "X1", "E5"}
    assert out["A1"]["status"] == "open" and out["A1"]["is_open_violation"] == 1
    assert str(out["A1"]["violdttm"]) == "2024-01-01 00:00:00"
    assert out["B2"]["is_open_violation"] == 1 and out["B2"]["violdttm"] is None
    assert out["X1"]["status"] == "unknown" and out["X1"]["is_open_violation"] == 0
    assert out["E5"]["status"] == ""


def test_conform_rejects_colliding_headers(spark):
    import pytest

    df = spark.createDataFrame([(1, 2)], "`Case No` int, `case_no` int")
    with pytest.raises(ValueError):
        C.conform_columns(df)


ADDRESSES = (
    "SAM_ADDRESS_ID long, FULL_ADDRESS string, STREET_NUMBER string, STREET_BODY string, STREET_FULL_SUFFIX string, "
    "ZIP_CODE string, PARCEL string, LOC_ID string, MAILING_NEIGHBORHOOD string"
)


def test_units_of_a_building_become_one_address(spark):
    units = [{"SAM_ADDRESS_ID": 70 + i, "FULL_ADDRESS": f"310 Tannery Blvd #{i}", "ZIP_CODE": " 2109-0001", "LOC_ID": f"U{i}"} for i in range(5)]
    parts = {"SAM_ADDRESS_ID": 90, "STREET_NUMBER": "8", "STREET_BODY": "Kiln", "STREET_FULL_SUFFIX": "Court", "ZIP_CODE": "none"}
    found = C.clean_addresses(table(spark, [*units, parts, {"SAM_ADDRESS_ID": 91}], ADDRESSES)).collect()
    keys = [r["sam_address_zip_key"] for r in found]
    assert len(keys) == len(set(keys))
    # Without any address part there is nothing to link by.
    assert 91 not in {r["sam_address_id"] for r in found}
    kiln = next(r for r in found if r["sam_address_id"] == 90)
    assert kiln["sam_address_only_key"] == "8 kiln ct" and kiln["loc_id"] in (None, "")


def test_condo_units_keep_their_records_and_share_a_parcel(spark):
    rows = [
        {"PID": f"0900{u:03d}", "MAP_PAR_ID": "0900", "ST_NUM": "12-14", "ST_NAME": "Weir Terrace", "ZIP_CODE": 2101.0, "OWNER": owner}
        for u, owner in enumerate(["Weir Terrace Trust", "  ", None, "O'Dell, Pat"])
    ]
    found = C.clean_assessments(table(spark, rows, "PID string, MAP_PAR_ID string, ST_NUM string, ST_NAME string, ZIP_CODE double, OWNER string")).collect()
    assert len(found) == 4 and {r["map_par_id"] for r in found} == {"0900"}
    assert {r["address_zip_key"] for r in found} == {"12 14 weir ter|02101"}
    assert [r["owner_available_flag"] for r in sorted(found, key=lambda r: r["pid"])] == [1, 0, 0, 1]


def test_each_request_row_is_read_by_its_own_schema(spark):
    """Made-up requests: an intersection, a request landed twice, and one whose address is all in one text."""
    fields = "case_enquiry_id long, case_id string, open_dt string, open_date string, reason string, service_name string, " \
             "location_street_name string, location_zipcode string, full_address string, zip_code string"
    rows = [
        {"case_id": "N-7", "open_date": "2025-08-30 23:59:59.000+00", "service_name": "Bed bugs", "full_address": "55 Cooper Ave, Boston, MA, 02111", "zip_code": "2111"},
        {"case_id": "N-7", "open_date": "2025-08-30 23:59:59.000+00", "service_name": "Bed bugs", "full_address": "55 Cooper Ave, Boston, MA, 02111", "zip_code": "2111"},
        {"case_enquiry_id": 31, "open_dt": "2013-06-01 00:00:01", "reason": "Street Lights", "location_street_name": "INTERSECTION Kiln Ct & Weir Ter"},
    ]
    found = {r["case_id"] or r["case_enquiry_id"]: r for r in C.clean_service_requests(table(spark, rows, fields)).collect()}
    assert found.keys() == {"N-7", 31}
    assert found["N-7"]["address_zip_key"] == "55 cooper ave|02111"
    assert found["N-7"]["service_request_open_date"].date().isoformat() == "2025-08-30"
    assert (found[31]["service_request_open_date"].year, found[31]["housing_related_request_flag"]) == (2013, 0)


def test_permit_dates_come_as_text_or_digits(spark):
    """The same day twice, once as epoch milliseconds; then a date that is none."""
    texts = ["2019-12-31 00:00:00", "1577750400000", "soon", None]
    rows = [{"objectid": i, "address": "6 Ropewalk Rd", "zip": 2125.0, "issued_date": t} for i, t in enumerate(texts)]
    found = C.clean_permits(table(spark, rows, "objectid long, address string, zip double, issued_date string")).orderBy("objectid").collect()
    dates = [r["permit_issue_date"] and r["permit_issue_date"].date().isoformat() for r in found]
    assert dates == ["2019-12-31", "2019-12-31", None, None]
    assert {r["address_zip_key"] for r in found} == {"6 ropewalk rd|02125"}


def test_census_indicators_ratios_and_sentinels(spark):
    df = spark.createDataFrame(
        [("ZCTA5 02118", None, 100000, 100, 60, 120, 12, 500, -666666666, 10, 10, 10, 10, 5, 5, 5, 10),
         ("ZCTA5 02119", "02119", -666666666, 0, 0, 0, 0, 0, 900, None, None, None, None, None, None, None, None)],
        "NAME string, zip_code_tabulation_area string, B19013_001E long, B25003_001E long, B25003_003E long, "
        "B25002_001E long, B25002_003E long, B01003_001E long, B25064_001E long, B01001_007E long, B01001_008E long, "
        "B01001_009E long, B01001_010E long, B01001_031E long, B01001_032E long, B01001_033E long, B01001_034E long",
    )
    out = {r["acs_zip"]: r for r in C.census_indicators(df).collect()}
    a = out["02118"]
    assert (a["renter_share"], a["vacancy_rate"], a["young_adult_share"]) == (0.6, 0.1, 0.13)
    assert a["median_gross_rent"] is None
    b = out["02119"]
    assert b["median_household_income"] is None and b["renter_share"] is None and b["young_adult_share"] is None


def test_clean_rental_history_is_idempotent(spark):
    raw = table(spark, [
        {"full_address": "1 Main Street, Boston MA, 02118", "address": None, "zip_code": "2118", "owner": "Acme LLC",
         "parcel": "0100", "date": "2024-05-01", "type": "Complaint", "description": "x"},
    ], "full_address string, address string, zip_code string, owner string, parcel string, date string, type string, "
       "description string")
    once = C.clean_rental_history(raw)
    twice = C.clean_rental_history(once)
    cols = list(C.RENTAL_HISTORY_COLUMNS[1:])
    assert once.select(*cols).collect() == twice.select(*cols).collect()
    r = once.first()
    assert (r["address_zip_key"], r["owner_clean"], r["map_par_id"]) == ("1 main st|02118", "acme", "0100")


def test_dedupe_nullable_ids_keeps_all_null_rows(spark):
    df = table(spark, [{"a": None, "b": "x"}, {"a": None, "b": "y"}, {"a": 1, "b": "z"}, {"a": 1, "b": "w"}],
               "a long, b string")
    assert D.dedupe_nullable_ids(df, ["a"]).count() == 3
    assert D.dedupe_keep_first(df, ["a"]).count() == 2
    firsts = {r["a"]: r["b"] for r in D.dedupe_keep_first(df, ["a"]).collect()}
    assert firsts == {None: "x", 1: "z"}


def test_distinct_rows_and_empty_error(spark):
    import pytest

    df = table(spark, [{"a": 1, "b": None}, {"a": 1, "b": None}, {"a": 2, "b": "q"}], "a long, b string")
    assert D.distinct_rows(df).count() == 2
    with pytest.raises(ValueError):
        D.distinct_rows(df.filter(F.lit(False)))


def test_select_request_batches(spark):
    df = spark.createDataFrame([("311 SERVICE REQUESTS - 2024",), ("311 SERVICE REQUESTS - 2021",), ("NEW SYSTEM",), (None,)],
                               "source_resource_name string")
    kept = [r[0] for r in D.select_request_batches(df).collect()]
    assert sorted(kept) == ["311 SERVICE REQUESTS - 2024", "NEW SYSTEM"]


def test_dedupe_nullable_ids_second_pass_prefers_rows_with_earlier_ids(spark):
    # Made-up request rows: the second id pass ranks rows whose first id is present ahead of row order.
    df = table(spark, [
        {"a": None, "c": "A", "b": "no first id"},
        {"a": 5, "c": "A", "b": "has first id"},
        {"a": None, "c": None, "b": "no ids"},
        {"a": 5, "c": "B", "b": "repeat of first id"},
    ], "a long, c string, b string")
    kept = sorted(r["b"] for r in D.dedupe_nullable_ids(df, ["a", "c"]).collect())
    assert kept == ["has first id", "no ids"]
