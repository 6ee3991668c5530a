"""Links of properties to parcels, rental history and students, worked out by hand on made-up rows."""

from __future__ import annotations

import re

import pytest

from helpers import table
from riskframe.operators import cleaners
from riskframe.operators import linkage as L
from riskframe.plans import context


def test_parcels_come_by_the_tax_roll_before_the_address_master(spark):
    properties = spark.createDataFrame(
        [("both", "0071", "82"), ("address only", None, "82"), ("neither", "9", None), ("no ids", None, None)],
        "property_key string, assessment_map_par_id string, sam_map_par_id string",
    )
    names = ("map_par_id", "poly_type", "shape_area")
    rows = [("71", "FEE", 10.5), ("82", "TAX", 4.0), ("82", "ROW", 5.0), (None, "none", 1.0)]
    parcels = table(spark, [dict(zip(names, row)) for row in rows], "map_par_id string, poly_type string, shape_area double")
    found = {r.property_key: (r.parcel_poly_type, r.parcel_shape_area) for r in L.link_parcels(properties, parcels).collect()}
    assert found == {"both": ("FEE", 10.5), "address only": ("TAX", 4.0), "neither": (None, None), "no ids": (None, None)}


def test_rental_history_comes_by_the_first_key_that_holds_values(spark):
    properties = spark.createDataFrame(
        [("a", "5", "1 elm st|02111"), ("b", "6", "2 elm st|02111"), ("c", None, None)],
        "property_key string, assessment_pid string, address_zip_key string",
    )
    rental = [("", "1 elm st|02111", "Noise"), ("", "1 elm st|02111", "Heat"), (None, None, "Heat")]
    rental = spark.createDataFrame(rental, "pid string, address_zip_key string, violation_type string")
    joined, kind = L.link_rental_history(properties, rental)
    assert kind == "address_zip_approximate"
    assert {r.property_key: r.rentsmart_record_count for r in joined.collect()} == {"a": 2, "b": None, "c": None}
    joined, kind = L.link_rental_history(properties, rental.drop("pid", "address_zip_key"))
    assert kind == "skipped" and joined.where("rentsmart_record_count is null").count() == 3


def test_flags_tell_which_layers_found_a_property(spark):
    columns = "property_key string, sam_pid string, assessment_pid string, assessment_owner_clean string, rentsmart_record_count long, permit_count long"
    rows = [("all", "1", "1", "ann", 2, 1), ("blank owner, no permits", None, "1", "", None, 0), ("none", None, None, None, None, None)]
    found = L.coverage_flags(spark.createDataFrame(rows, columns)).select("property_key", *L.COVERAGE_FLAGS).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == {
        "all": (1, 1, 1, 0, 1, 0, 1, 0), "blank owner, no permits": (0, 1, 0, 0, 0, 0, 0, 0), "none": (0,) * 8,
    }


@pytest.mark.parametrize("zip_name", ["zip", "zip_code", "postal_code"])
def test_students_join_the_properties_at_their_address(spark, zip_name):
    rows = [("1 Elm Street", "2111", 3), ("1 ELM ST", "02111.0", 4), ("", "02111", 5), ("8 Oak St", "02111", 6)]
    students = cleaners.clean_student_housing(spark.createDataFrame(rows, f"address string, {zip_name} string, students int"))
    key = students.where("students = 3").first().address_zip_key
    properties = spark.createDataFrame([("a", key), ("b", None), ("c", "elsewhere")], "property_key string, address_zip_key string")
    found = L.link_students_by_address(properties, students).select("property_key", "students").collect()
    assert sorted(found, key=str) == sorted([("a", 3), ("a", 4), ("b", None), ("c", None)], key=str)


def _shuffled(frame, capsys) -> set[str]:
    """Names of the columns that the plan of ``frame`` sends between tasks."""
    capsys.readouterr()
    frame.explain("formatted")
    inputs = re.findall(r"\) (?:Broadcast)?Exchange\s*\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert inputs
    return {re.sub(r"#\d+L?$", "", c.strip()) for columns in inputs for c in columns.split(", ")}


def test_a_link_sends_keys_and_finds_but_no_other_columns(spark, capsys):
    properties = spark.createDataFrame([("a", "71", "a long note")], "property_key string, sam_map_par_id string, note string")
    parcels = table(spark, [{"map_par_id": "71", "poly_type": "FEE"}], "map_par_id string, poly_type string")
    sent = _shuffled(L.link_parcels(properties, parcels).select("property_key", "parcel_poly_type"), capsys)
    assert {c for c in sent if not c.startswith(("value", "extremum", "max", "min"))} <= {"property_key", "pair", "jk", "_v", "parcel_poly_type"}


def test_requests_for_links_drop_repeats_without_their_text(spark, tmp_path, capsys):
    rows = [(1, "Elm Street 1", "02111", "Rodent Activity"), (1, "Oak Street 2", "02111", "Noise"), (None, "Oak Street 2", "02111", "Noise")]
    requests = spark.createDataFrame(rows, "case_enquiry_id long, location_street_name string, location_zipcode string, case_title string")
    requests.coalesce(1).write.parquet(str(tmp_path / "service_requests.parquet"))
    found = context.clean_layer(spark, str(tmp_path), "service_requests")
    kept = found.select("case_enquiry_id", "address_zip_key", "housing_related_request_flag").collect()
    assert sorted(map(tuple, kept), key=str) == [(1, "elm st 1|02111", 1), (None, "oak st 2|02111", 0)]
    assert not {"case_title", "location_street_name", "location_zipcode"} & _shuffled(found, capsys)


def test_match_rates_need_only_keys_and_owner_of_the_tax_roll(spark):
    columns = "map_par_id string, owner_clean string, lu_desc string, total_value long"
    roll = table(spark, [{"map_par_id": "7", "owner_clean": "ann", "lu_desc": "R1", "total_value": 5}], columns)
    narrow = context.layer_keys(roll, "owner_clean")
    assert not {"lu_desc", "total_value"} & set(narrow.columns)
    properties = spark.createDataFrame([("a", "7"), ("b", "8")], "property_key string, sam_map_par_id string")
    rates = [L.match_rates(L.coverage_flags(L.link_assessments(properties, r))).collect() for r in (roll, narrow)]
    assert rates[0] == rates[1]
    assert {r.layer: r.match_pct for r in rates[0]}["owner_data_available_flag"] == 50.0


def test_coverage_flags_need_only_a_mark_of_what_a_layer_holds(spark):
    properties = spark.createDataFrame([("a", "1 elm st"), ("b", "2 elm st"), ("c", "3 elm st")], "property_key string, address_only_key string")
    streets = [("1 elm st", "7", None, 42.3), ("2 elm st", None, None, None)]
    names = ("sam_address_only_key", "map_par_id", "neighborhood", "latitude")
    layers = {
        "addresses": table(spark, [dict(zip(names, row)) for row in streets], "sam_address_only_key string, map_par_id string, neighborhood string, latitude double"),
        "assessments": table(spark, [{"map_par_id": "7", "owner_clean": "ann"}], "map_par_id string, owner_clean string"),
        "parcels": table(spark, [{"map_par_id": "7", "poly_type": None, "shape_area": 4.0}], "map_par_id string, poly_type string, shape_area double"),
    }
    narrow = context.flag_layers(layers)
    assert "latitude" not in narrow["addresses"].columns and "shape_area" not in narrow["parcels"].columns

    def flags(layers):
        found = L.link_assessments(L.link_addresses(properties, layers["addresses"]), layers["assessments"])
        return sorted(L.coverage_flags(L.link_parcels(found, layers["parcels"])).select("property_key", *L.COVERAGE_FLAGS[:4]).collect())

    assert flags(narrow) == flags(layers) == [("a", 1, 1, 1, 1), ("b", 0, 0, 0, 0), ("c", 0, 0, 0, 0)]
