"""Cascade lookups, rollups, property features and the training frame.

The small tables built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from helpers import table
from riskframe.functions import standardize as S
from riskframe.operators import features as FE
from riskframe.operators import linkage as L
from riskframe.operators import model as M
from riskframe.operators import quality as Q
from riskframe.plans import context as X


def _props(spark, rows):
    return spark.createDataFrame(rows, "property_key string, k1 string, k2 string")


def test_cascade_first_row_per_key_and_first_non_null_per_column(spark):
    props = _props(spark, [("p1", "a", "b"), ("p2", None, "b"), ("p3", "", ""), ("p4", "zz", None)])
    right = table(spark, [
        {"r1": "a", "r2": None, "owner": "first-a", "area": None},
        {"r1": "a", "r2": None, "owner": "second-a", "area": 5.0},
        {"r1": None, "r2": "b", "owner": "from-b", "area": 7.0},
        {"r1": "", "r2": "", "owner": "blank", "area": 1.0},
    ], "r1 string, r2 string, owner string, area double")
    pairs = (L.KeyPair("k1", "r1"), L.KeyPair("k2", "r2"))
    out = {r["property_key"]: r for r in L.cascade_lookup(props, right, pairs, ["owner", "area"], prefix="x_").collect()}
    assert len(out) == 4
    # Owner from key 1's first row; its NULL area falls through to key 2, not to key 1's second row.
    assert (out["p1"]["x_owner"], out["p1"]["x_area"]) == ("first-a", 7.0)
    assert (out["p2"]["x_owner"], out["p2"]["x_area"]) == ("from-b", 7.0)
    assert (out["p3"]["x_owner"], out["p3"]["x_area"]) == (None, None)
    assert out["p4"]["x_owner"] is None


def test_identifier_pairs_ignore_leading_zeros(spark):
    props = spark.createDataFrame([("p1", "0303")], "property_key string, sam_map_par_id string")
    right = table(spark, [{"map_par_id": "303", "lu_desc": "R1"}], "map_par_id string, lu_desc string")
    out = L.cascade_lookup(props, right, (L.KeyPair("sam_map_par_id", "map_par_id", True),), ["lu_desc"], prefix="a_")
    assert out.first()["a_lu_desc"] == "R1"


def test_cascade_preserves_rows_under_skew(spark):
    props = spark.createDataFrame([(f"p{i}", "hot") for i in range(200)] + [("q", None)], "property_key string, k1 string")
    right = table(spark, [{"r1": "hot", "v": i} for i in range(50)], "r1 string, v long")
    out = L.cascade_lookup(props, right, (L.KeyPair("k1", "r1"),), ["v"]).repartition(7)
    assert out.count() == 201
    assert out.filter(F.col("v") == 0).count() == 200


def test_recent_requests_include_the_first_day_of_the_year_back(spark):
    as_of = dt.datetime(2020, 6, 30, 12)
    days = [365, 366, 0, -2]
    rows = [("key", as_of - dt.timedelta(days=d), d % 2) for d in days] + [("undated", None, 1)]
    found = FE.service_request_rollup(spark.createDataFrame(
        rows, "address_zip_key string, service_request_open_date timestamp_ntz, housing_related_request_flag int"
    ), as_of=as_of)
    found = {r["address_zip_key"]: r for r in found.collect()}
    # 365 days back is recent, 366 is not; what lies ahead is recent too.
    assert (found["key"]["service_request_count"], found["key"]["service_requests_365d"]) == (4, 3)
    assert (found["key"]["min_days_since_service_request"], found["key"]["housing_related_service_request_count"]) == (0, 1)
    assert (found["undated"]["service_request_count"], found["undated"]["min_days_since_service_request"]) == (1, None)


def test_features_of_a_property_with_a_case_each_week(spark):
    start = dt.datetime(2021, 1, 4)
    types = ["Mold", "mold", "", None]
    rows = [("weekly", "address_only", ["Open", "Closed", "Hold"][i % 3], start + dt.timedelta(weeks=i), types[i % 4]) for i in range(105)]
    rows += [("once", "case_no", "Pending", start, "Mold")]
    found = FE.property_features(spark.createDataFrame(
        rows, "property_key string, property_key_source string, status string, violdttm timestamp_ntz, description string"
    ))
    found = {r["property_key"]: r for r in found.collect()}
    weekly, once = found["weekly"], found["once"]
    assert (weekly["total_violations"], weekly["open_violations"], weekly["closed_violations"]) == (105, 35, 35)
    # 104 weeks are 728 days; the last 365 of them hold 53 cases.
    assert (weekly["active_span_days"], weekly["recent_violation_count_365d"]) == (728, 53)
    assert weekly["violations_per_year"] == round(105 / (728 / 365.25), 2)
    assert (weekly["distinct_violation_types"], weekly["primary_violation_type"]) == (3, "Mold")
    assert (once["days_since_last_violation"], once["recent_violation_count_365d"], once["open_violations"]) == (728, 0, 1)


def test_dominant_values_ties_go_to_smallest(spark):
    df = spark.createDataFrame([("k", "b"), ("k", "a"), ("k", "a"), ("k", "b"), ("k", ""), ("e", None)], "k string, v string")
    out = {r["k"]: r["v"] for r in FE.dominant_values(df, "k", "v").collect()}
    assert out == {"k": "a", "e": None}


def _cases(spark, *properties):
    """Made-up cases: for each property, days before the last case of all and their descriptions."""
    last = dt.datetime(2018, 9, 1)
    rows = [(key, "open", last - dt.timedelta(days=d), text) for key, cases in properties for d, text in cases]
    return FE.with_severity(spark.createDataFrame(rows, "property_key string, status string, violdttm timestamp_ntz, description string"))


def test_the_window_begins_after_the_cutoff(spark):
    high, low = "Unsafe and dangerous structure", "No permit on display"
    frame = M.training_frame(_cases(
        spark, ("at the cutoff", [(365, high)]), ("a day later", [(900, low), (364, high)]), ("low only", [(400, high), (3, low)]), ("late", [(0, high)]),
    ))
    found = {r["property_key"]: (r["label"], r["total_violations"], r["future_violation_count"]) for r in frame.collect()}
    assert found == {"at the cutoff": (0, 1, 0), "a day later": (1, 1, 1), "low only": (0, 1, 1)}


def test_split_takes_a_part_of_each_label_whatever_the_partitions(spark):
    frame = spark.range(170).select(F.concat(F.lit("k"), "id").alias("property_key"), (F.col("id") < 20).cast("int").alias("label"))
    first, again = ({tuple(r) for r in M.stratified_split(f).collect()} for f in (frame, frame.repartition(7)))
    assert first == again and len(first) == 170
    held = [label for _, label, split in first if split == "test"]
    assert (len(held), sum(held)) == (51, 6)


def test_all_properties_are_scored_also_new_ones(spark):
    high, low = "Unsafe and dangerous structure", "No permit on display"
    known = [(f"k{i}", [(500 + i, high if i % 3 else low), (450, low)] + ([(30, high)] if i % 3 else [])) for i in range(12)]
    cases = _cases(spark, *known, ("new", [(0, high)]))
    found = {r["property_key"]: r for r in M.score_properties(cases, M.training_frame(cases)).collect()}
    assert len(found) == 13 and all(0 < r["score"] < 1 for r in found.values())
    assert (found["new"]["total_violations"], found["new"]["high_risk_violations"]) == (1, 1)
    assert found["k1"]["score"] > found["k3"]["score"]


def test_tables_may_be_dated_by_another_column(spark):
    rows = [("a", None, dt.datetime(2020, 1, 1)), ("b", None, None)]
    undated = spark.createDataFrame(rows, "case_no string, violdttm timestamp_ntz, status_dttm timestamp_ntz")
    assert [r["violdttm"] for r in Q.dated_by_event_time(undated).collect()] == [dt.datetime(2020, 1, 1), None]
    dated = undated.withColumn("violdttm", F.lit(dt.datetime(2019, 1, 1)))
    assert Q.dated_by_event_time(dated).first()["violdttm"] == dt.datetime(2019, 1, 1)


def test_scaler_uses_training_statistics(spark):
    df = spark.createDataFrame([(1.0, "train"), (2.0, "train"), (3.0, "train"), (None, "train"), (100.0, "test")],
                               "x double, split string")
    params = M.fit_scaler(df.filter(F.col("split") == "train"), ["x"])
    median, mean, sd = params["x"]
    assert median == 2.0 and mean == 2.0 and abs(sd - (0.5 ** 0.5)) < 1e-12


def test_exact_auc_with_ties(spark):
    df = spark.createDataFrame([(1, 0.9), (0, 0.9), (1, 0.8), (0, 0.1), (0, 0.5)], "label int, score double")
    # Positives above negatives: (0.9 vs 0.9 tie = .5, vs 0.1, vs 0.5) + (0.8 vs 0.1, 0.5) = 2.5 + 2 = 4.5 of 6.
    assert abs(M.exact_auc(df) - 4.5 / 6) < 1e-12


def test_model_metrics_from_confusion(spark):
    rows = [(1, 1, 0.9)] * 6 + [(1, 0, 0.1)] * 2 + [(0, 1, 0.8)] * 30 + [(0, 0, 0.2)] * 162
    df = spark.createDataFrame(rows, "label int, predicted_class int, score double")
    m = M.model_metrics(spark, df, frame_rows=500, frame_positives=20).first()
    assert (m["accuracy"], m["balanced_accuracy"], m["precision"], m["recall"], m["f1"], m["majority_accuracy"]) == (
        0.84, 0.7969, 0.1667, 0.75, 0.2727, 0.96)


def test_approximate_distinct_properties_stay_within_error_bounds(spark, sf01):
    from riskframe.plans import jobs

    approx = {r["zip"]: r["approx_properties"] for r in jobs.approx_distinct_properties_by_zip(spark, sf01).collect()}
    keyed = X.keyed_violations(spark, sf01)
    exact = {
        r["zip"]: r["n"]
        for r in keyed.groupBy(S.std_zip(F.col("violation_zip")).alias("zip"))
        .agg(F.count_distinct("property_key").alias("n")).collect()
    }
    assert set(approx) == set(exact)
    errors = [abs(approx[z] - exact[z]) / exact[z] for z in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
