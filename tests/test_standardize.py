"""Column standardisers: text, addresses, ZIPs, ids, owners, dates, severity.

The sample values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from riskframe.functions import standardize as S


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("o")).first()["o"]


@pytest.mark.parametrize("raw, expected", [
    ("12 Main Street", "12 main st"), ("12 MAIN ST.", "12 main st"), ("5 Park Av", "5 park ave"),
    ("1 Harborview Place", "1 harborview pl"), ("9 Elm Terrace", "9 elm ter"), ("7 Streeter Rd", "7 streeter rd"),
    ("  Café  Road ", "caf rd"), (None, ""),
])
def test_std_address(spark, raw, expected):
    assert one(spark, S.std_address, raw) == expected


@pytest.mark.parametrize("raw, expected", [
    ("02118", "02118"), ("2118", "02118"), ("2118.0", "02118"), ("02118-1234", "02118"), (" 2118 ", "02118"),
    ("", ""), (None, ""), ("n/a", ""),
])
def test_std_zip(spark, raw, expected):
    assert one(spark, S.std_zip, raw) == expected


def test_std_zip_from_double(spark):
    assert one(spark, S.std_zip, 2128.0, "double") == "02128"


@pytest.mark.parametrize("raw, dtype, expected", [
    ("0100001234", "string", "0100001234"), ("F_01000123", "string", "f01000123"), ("123.0", "string", "123"),
    (303807000.0, "double", "303807000"), (None, "string", ""),
])
def test_std_id(spark, raw, dtype, expected):
    df = spark.createDataFrame([(raw,)], f"v {dtype}")
    assert df.select(S.std_id_of(df, "v").alias("o")).first()["o"] == expected


def test_id_join_key_drops_leading_zeros(spark):
    rows = spark.createDataFrame([("0303",), ("303",), ("",), ("f01",)], "v string").select(
        S.id_join_key(F.col("v")).alias("k")).collect()
    assert [r["k"] for r in rows] == ["303", "303", None, "f01"]


@pytest.mark.parametrize("raw, expected", [
    ("Acme Co LLC", "acme"), ("Trust", ""), ("Acme L.L.C.", "acme l l c"), ("ACME LLC", "acme"),
    ("Ironwood Partners LLC Trust", "ironwood partners"), ("Costco Holdings", "costco holdings"), (None, ""),
])
def test_std_owner(spark, raw, expected):
    assert one(spark, S.std_owner, raw) == expected


def test_assemble_address_skips_blanks_and_tokens(spark):
    df = spark.createDataFrame([("12.0", " Main ", "St"), (None, "N/A", None), ("", "", "")], "a string, b string, c string")
    out = [r["o"] for r in df.select(S.assemble_address(["a", "b", "c"]).alias("o")).collect()]
    assert out == ["12 Main St", None, None]


def test_address_zip_key_drops_bar(spark):
    df = spark.createDataFrame([("a", "02118"), ("a", ""), ("", "02118"), ("", "")], "a string, z string")
    out = [r["k"] for r in df.select(S.address_zip_key(F.col("a"), F.col("z")).alias("k")).collect()]
    assert out == ["a|02118", "a", "02118", ""]


@pytest.mark.parametrize("text, expected", [
    ("Hazard beside the stairwell", S.SEVERITY_HIGH), ("Rodent droppings in hall", S.SEVERITY_MEDIUM),
    ("No permit on display", S.SEVERITY_LOW), ("Something else", S.SEVERITY_UNCATEGORIZED),
    ("Fire code", S.SEVERITY_LOW), ("Unsafe plumbing", S.SEVERITY_MEDIUM), ("Interior design", S.SEVERITY_LOW),
    (None, S.SEVERITY_UNCATEGORIZED),
])
def test_classify_severity_low_beats_medium_beats_high(spark, text, expected):
    assert one(spark, S.classify_severity, text) == expected


@pytest.mark.parametrize("text, expected", [
    ("2025-02-18 12:32:09.000+00", dt.datetime(2025, 2, 18, 12, 32, 9)),
    ("2025-02-18 07:32:09-05:00", dt.datetime(2025, 2, 18, 12, 32, 9)),
    ("2024-01-10 08:00:00", dt.datetime(2024, 1, 10, 8, 0)),
    ("2024-01-10", dt.datetime(2024, 1, 10)),
    ("01/02/2024", dt.datetime(2024, 1, 2)),
    ("bad-date", None), (None, None),
])
def test_parse_timestamp(spark, text, expected):
    assert one(spark, lambda c: S.parse_timestamp(c, None), text) == expected


@pytest.mark.parametrize("text, expected", [
    ("1651363200000", dt.datetime(2022, 5, 1)),
    ("2021-05-01 09:15:16", dt.datetime(2021, 5, 1, 9, 15, 16)),
    ("2021-05-01", dt.datetime(2021, 5, 1)),
    ("99999999999999", None), ("not a date", None), (None, None),
])
def test_parse_epoch_or_text(spark, text, expected):
    assert one(spark, lambda c: S.parse_epoch_or_text(c, None), text) == expected


def test_floor_days_and_half_even(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 12), dt.datetime(2024, 1, 5, 11), 182.625, 2.675)],
        "a timestamp_ntz, b timestamp_ntz, x double, y double",
    )
    r = df.select(
        S.floor_days_between(F.col("a"), F.col("b")).alias("d"),
        S.floor_days_between(F.col("b"), F.col("a")).alias("neg"),
        S.round_half_even(F.col("x"), 2).alias("r"),
        S.round_half_even(F.col("y"), 2).alias("r2"),
    ).first()
    # Ties go to even after scaling by 100, as numpy and pandas round: 2.675 * 100 is 267.5.
    assert (r["d"], r["neg"], r["r"], r["r2"]) == (3, -4, 182.62, 2.68)


def test_std_year(spark):
    df = spark.createDataFrame([("2023",), ("FY 2022-23",), ("99",), (None,)], "v string")
    assert [r["y"] for r in df.select(S.std_year(F.col("v")).alias("y")).collect()] == [2023, 2022, None, None]
