"""Student records per district, on a few rows made up for the test."""

from __future__ import annotations

from riskframe.operators.analytics import student_rental_concentration


def test_students_are_counted_by_district_and_year(spark):
    addresses = spark.createDataFrame(
        [("7 elm st|02118", "south end"), ("9 elm st|02118", "south end"), ("4 oak ave|02130", "jamaica plain")],
        "sam_address_zip_key string, planning_district string",
    )
    students = spark.createDataFrame(
        [("AY 2019", "7 Elm Street", "2118"), ("2019-2020", "7 ELM ST", "02118"), (None, "7 Elm St", "02118"),
         ("2019", "1 Nowhere Rd", "02118"), ("2019", None, "02118")],
        "academic_year string, street_address string, postal_code string",
    )
    rows = {tuple(r) for r in student_rental_concentration(students, addresses).collect()}
    assert rows == {
        ("south end", 2019, 2, 1, 2, 50.0), ("south end", None, 1, 1, 2, 50.0), ("unmatched", 2019, 2, 0, None, None),
    }
