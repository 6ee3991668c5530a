"""Labels of the secret scan's findings by their form."""

from __future__ import annotations

from pyspark.sql import functions as F

from riskframe.llm import secret_labels


def test_labels_know_several_forms_and_leave_the_rest_open(spark):
    # The credentials are made up for this test.
    web_token = ".".join(["eyJ" + "hbGciOi", "eyJ" + "zdWIiOi", "c2lnbmVk_x"])
    secrets = [
        ("id", "AKIA" + "ABCDEFGH12345678"), ("use", "ghp_" + "a1B2c3" * 6), ("see", web_token),
        ("api_key", "Zm9vYmFy+QUJDMTIz/xyz9"), ("token", "0a1b2c3d" * 5), ("password", "hunter2"),
    ]
    none = [("the", "Unwahrscheinlichkeit"), ("token", "features"), ("on", "2024-01-02.1234567"), ("in", "/usr/share/dictionary"), ("to", "erika.mustermann")]
    none += [("at", "mail8.example.com")]
    unknown = [("the", "0a1b2c3d" * 5), ("the", "Zm9vYmFy+QUJDMTIz/xyz9")]
    rows = [(*r, want) for want, group in ((1, secrets), (0, none), (None, unknown)) for r in group]
    found = spark.createDataFrame(rows, "before string, value string, want int")
    wrong = found.where(~secret_labels.label(F.col("value"), F.col("before")).eqNullSafe(F.col("want")))
    assert wrong.collect() == []
