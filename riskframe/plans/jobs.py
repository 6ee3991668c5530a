"""Runnable jobs: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` is a folder holding the landed tables as ``<name>.parquet``
(violations, addresses, assessments, parcels, service_requests, permits,
permit_inventory, rental_history, census_zip, student_housing,
zip_boundaries). Jobs that publish a table write it to a fresh folder under
the session's ``spark.checkpoint.dir`` and return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions import standardize as S
from riskframe.operators import analytics as A
from riskframe.operators import cleaners as C
from riskframe.operators import dedupe as D
from riskframe.operators import features as FE
from riskframe.operators import geo as G
from riskframe.operators import joins as J
from riskframe.operators import linkage as L
from riskframe.operators import model as M
from riskframe.operators import quality as Q
from riskframe.operators import spatial as SP
from riskframe.plans import context as X
from riskframe.sources.report_pages import export_completeness

# ------------------------------------------------------------------ cleaners


@X.job
def clean_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Address master with both address keys, one row per address-ZIP key; published."""
    df = C.clean_addresses(X.load(spark, base_dir, "addresses"))
    return X.publish(spark, df, "clean_addresses")


@X.job
def clean_assessments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tax roll with normalised ids, owner name and flag, address keys; published."""
    df = C.clean_assessments(X.load(spark, base_dir, "assessments"))
    return X.publish(spark, X.select_cols(df, C.ASSESSMENT_PUBLISHED_COLUMNS), "clean_assessments")


@X.job
def clean_parcels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parcels with normalised parcel and location ids; published."""
    return X.publish(spark, C.clean_parcels(X.load(spark, base_dir, "parcels")), "clean_parcels")


@X.job
def clean_rental_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rental registry with event columns, cleaned owner, ids and keys; published."""
    df = C.clean_rental_history(X.load(spark, base_dir, "rental_history"))
    return X.publish(spark, X.select_cols(df, C.RENTAL_HISTORY_COLUMNS), "clean_rental_history")


@X.job
def clean_service_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both request schemas unified row by row after id de-duplication; published."""
    df = C.clean_service_requests(X.load(spark, base_dir, "service_requests"))
    return X.publish(spark, X.select_cols(df, C.SERVICE_REQUEST_COLUMNS), "clean_service_requests")


@X.job
def clean_permits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Permits with ids, address key, issue date and keyword flags; published."""
    df = C.clean_permits(X.load(spark, base_dir, "permits"))
    return X.publish(spark, X.select_cols(df, C.PERMIT_COLUMNS), "clean_permits")


@X.job
def census_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """Census indicators per ZIP; published."""
    return X.publish(spark, C.census_indicators(X.load(spark, base_dir, "census_zip", ordered=False)), "census_indicators")


@X.job
def clean_student_housing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Student housing with standardised ZIP, year and grain; published."""
    df = C.clean_student_housing(X.load(spark, base_dir, "student_housing", ordered=False))
    cols = ["zip", "neighborhood", "undergraduates", "graduates", "all_students", "report_year", "grain"]
    return X.publish(spark, X.select_cols(df, cols), "clean_student_housing")


@X.job
def clean_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """First row per case with normalised status, parsed date and open flag; published."""
    df = C.clean_violations(X.load(spark, base_dir, "violations"), columns=C.VIOLATION_COLUMNS)
    cols = [*C.VIOLATION_COLUMNS, "is_open_violation"]
    return X.publish(spark, X.select_cols(df, cols), "clean_violations")


@X.job
def reconcile_permit_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed permits checked against the id inventory; publish only when complete."""
    summary, _ = Q.reconcile_snapshot(
        spark, X.load(spark, base_dir, "permits"), X.load(spark, base_dir, "permit_inventory", ordered=False),
        landed_id="objectid", expected_id="object_id", name="permits_snapshot",
    )
    return summary


@X.job
def select_request_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Request rows of the new system and of the last year's batches, with their batch name."""
    return D.select_request_batches(X.load(spark, base_dir, "service_requests", ordered=False))


@X.job
def distinct_rental_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rental registry without whole-row repeats from overlapping export pages."""
    return D.distinct_rows(X.load(spark, base_dir, "rental_history", ordered=False))


# ------------------------------------------------------------------ standardisation reports

@X.job
def standardize_violation_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every violation row with raw and standardised address, ZIP and key."""
    df = C.standardize_violation_addresses(X.load(spark, base_dir, "violations", ordered=False))
    return df.select("case_no", "raw_address", "address_std", "zip_std", "address_zip_key")


@X.job
def standardize_owner_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tax-roll owners with case, punctuation and trailing legal words removed."""
    df = X.load(spark, base_dir, "assessments", ordered=False)
    return df.select("PID", "OWNER", S.std_owner(F.col("OWNER")).alias("owner_clean"))


@X.job
def permit_issue_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Permit issue dates from text or epoch-millisecond digits."""
    df = X.load(spark, base_dir, "permits", ordered=False)
    return df.select(
        "objectid", "issued_date",
        S.parse_epoch_or_text(F.col("issued_date"), df.schema["issued_date"].dataType).alias("permit_issue_date"),
    )


@X.job
def resolve_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every violation row with its event time and calendar parts."""
    df = X.load(spark, base_dir, "violations", ordered=False)
    return Q.resolve_event_time(df).select("case_no", "event_time", "year", "month", "quarter")


@X.job
def classify_violation_severity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Severity proxy per clean case."""
    return FE.with_severity(X.clean_violations(spark, base_dir)).select("case_no", "severity")


@X.job
def supplement_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per clean case: standardised street address, ZIP and status date of its first raw row."""
    df = FE.supplement_violations(X.clean_violations(spark, base_dir))
    return df.select("case_no", "violation_st", "violation_zip", "status_dttm")


@X.job
def assign_property_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per clean case: property key and which rule produced it."""
    return X.keyed_violations(spark, base_dir).select("case_no", "property_key", "property_key_source")


# ------------------------------------------------------------------ features

@X.job
def property_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per property with counts, dominant values, span, rate and recency; published.

    Key diagnostics are published beside the table.
    """
    keyed = X.stored_keyed_violations(spark, base_dir)
    feats = X.property_features(keyed)
    out = X.io.output_root(spark, "property_features")
    X.publish(spark, A.key_diagnostics(keyed), "key_diagnostics", out_dir=out)
    return X.publish(spark, feats.table, "features", out_dir=out)


@X.job
def dominant_violation_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per property, its most frequent non-empty violation description."""
    keyed = X.keyed_violations(spark, base_dir)
    return FE.dominant_values(keyed, "property_key", "description", "primary_violation_type")


@X.job
def severity_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per property, violations per severity class, zero-filled."""
    return FE.severity_pivot(X.keyed_violations(spark, base_dir))


@X.job
def key_diagnostics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct keys, single-row key share and row shares per key source."""
    return A.key_diagnostics(X.keyed_violations(spark, base_dir))


@X.job
def top_property_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five property keys with most violation rows."""
    return A.top_property_keys(X.keyed_violations(spark, base_dir))


@X.job
def approx_distinct_properties_by_zip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct property keys per standardised ZIP."""
    return A.approx_distinct_by_zip(X.keyed_violations(spark, base_dir))


@X.job
def missingness_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percent NULL per raw violations column, ranked."""
    return A.missingness_profile(X.load(spark, base_dir, "violations", ordered=False))


# ------------------------------------------------------------------ context rollups

@X.job
def service_request_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per address-ZIP key, request counts and recency."""
    return FE.service_request_rollup(C.clean_service_requests(X.load(spark, base_dir, "service_requests")))


@X.job
def permit_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per address-ZIP key, permit counts, flags and recency."""
    return FE.permit_rollup(C.clean_permits(X.load(spark, base_dir, "permits")))


@X.job
def rental_history_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per address-ZIP key, rental records, history flag and complaint indicator."""
    return FE.rental_history_rollup(C.clean_rental_history(X.load(spark, base_dir, "rental_history")))


# ------------------------------------------------------------------ linkage

@X.job
def link_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Address-master ids, areas and coordinates per property."""
    feats = X.features_from(spark, base_dir)
    out = X.linked_addresses(spark, base_dir, feats.table)
    cols = ["property_key", "sam_map_par_id", "sam_loc_id", "sam_neighborhood", "sam_ward", "sam_latitude", "sam_longitude"]
    return X.select_cols(out, cols)


@X.job
def link_assessments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tax-roll ids, land use, owner and value per property."""
    feats = X.features_from(spark, base_dir)
    out = X.linked_assessments(spark, base_dir, feats.table)
    cols = ["property_key", "assessment_map_par_id", "assessment_pid", "assessment_lu_desc",
            "assessment_owner_clean", "assessment_total_value"]
    return X.select_cols(out, cols)


@X.job
def link_parcels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parcel polygon type, source, plan and area per property."""
    feats = X.features_from(spark, base_dir)
    out, _ = X.linked_layer(spark, base_dir, feats, "parcels", ("addresses", "assessments"))
    return X.select_cols(out, ["property_key", "parcel_poly_type", "parcel_source", "parcel_plan_id", "parcel_shape_area"])


@X.job
def link_rental_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rental counts and complaint indicator per property through one table-wide key."""
    feats = X.features_from(spark, base_dir)
    out, kind = X.linked_layer(spark, base_dir, feats, "rental_history", ("addresses", "assessments"))
    return X.select_cols(out, ["property_key", *L.RENTAL_COLUMNS]).withColumn("rentsmart_join_type", F.lit(kind))


@X.job
def link_service_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Request counts and recency per property, first matching key."""
    feats = X.features_from(spark, base_dir)
    out, _ = X.linked_layer(spark, base_dir, feats, "service_requests", ("addresses",))
    cols = ["property_key", "service_request_count", "housing_related_service_request_count", "service_requests_365d",
            "last_service_request_date", "min_days_since_service_request"]
    return X.select_cols(out, cols)


@X.job
def link_permits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Permit counts and recency per property, via parcel ids then address-ZIP key."""
    feats = X.features_from(spark, base_dir)
    out, _ = X.linked_layer(spark, base_dir, feats, "permits", ("addresses", "assessments"))
    cols = ["property_key", "permit_count", "major_permit_count", "occupancy_related_permit_count", "permits_730d",
            "last_permit_date", "min_days_since_permit"]
    return X.select_cols(out, cols)


@X.job
def link_census(spark: SparkSession, base_dir: str) -> DataFrame:
    """Census indicators of each property's ZIP."""
    feats = X.features_from(spark, base_dir)
    out = L.link_census(feats.table, X.clean_layer(spark, base_dir, "census_zip"))
    cols = ["property_key", "acs_zip", "acs_median_household_income", "acs_renter_share", "acs_vacancy_rate",
            "acs_young_adult_share"]
    return X.select_cols(out, cols)


@X.job
def link_students_by_address(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row-level student records joined to properties on the address-ZIP key.

    A summary-level student table has no address, so no record can link
    and every property keeps NULL student columns.
    """
    feats = X.features_from(spark, base_dir)
    props = L.with_address_keys(feats.table).select("property_key", "address_zip_key", "violation_zip")
    students = X.clean_layer(spark, base_dir, "student_housing")
    if "address_zip_key" not in students.columns:
        students = students.withColumn("address_zip_key", F.lit(None).cast("string"))
    return L.link_students_by_address(props, students)


@X.job
def property_risk_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Property features enriched with every context layer and coverage flags; published."""
    feats = X.features_from(spark, base_dir)
    table, _ = X.risk_table(spark, base_dir, feats)
    return X.publish(spark, table, "property_risk_table")


@X.job
def coverage_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per property, which context layers supplied any value."""
    feats = X.places_from(spark, base_dir)
    layers = {n: X.clean_layer(spark, base_dir, n) for n in
              ("addresses", "assessments", "parcels", "service_requests", "permits", "census_zip")}
    table, _ = X.risk_table(spark, base_dir, feats, X.flag_layers(layers))
    cols = ["property_key", "sam_match_flag", "assessment_match_flag", "owner_data_available_flag",
            "parcel_context_flag", "service_request_context_flag", "permit_context_flag", "acs_context_flag"]
    return table.select(*cols)


@X.job
def linkage_diagnostics(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each context layer, whether it was supplied, how it was joined and how many properties it matched."""
    layers = {name: X.clean_layer(spark, base_dir, name) for name in X.CONTEXT_LAYERS}
    table, joins = X.risk_table(spark, base_dir, X.places_from(spark, base_dir), X.flag_layers(layers))
    return L.linkage_diagnostics(table, joins, {name for _, name, _ in L.LAYERS if X.has_table(spark, base_dir, name)})


@X.job
def match_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percent of properties matched by each context layer."""
    flags = coverage_flags(spark, base_dir)
    return L.match_rates(flags, [c for c in flags.columns if c.endswith("_flag")])


@X.job
def student_zip_context(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ZIP violation totals joined to that ZIP's student rows; published."""
    feats = X.features_from(spark, base_dir)
    students = X.load(spark, base_dir, "student_housing", ordered=False)
    out = L.link_students_by_zip(feats.table, students)
    cols = ["zip", "total_violations", "open_violations", "property_count", "neighborhood", "undergraduates",
            "graduates", "all_students", "report_year"]
    return X.publish(spark, out.select(*cols), "student_zip_context")


# ------------------------------------------------------------------ summaries

@X.job
def status_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and percent of clean violations per status."""
    return A.status_distribution(X.clean_violations(spark, base_dir))


@X.job
def yearly_violation_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dated clean violations per calendar year."""
    return A.yearly_counts(X.clean_violations(spark, base_dir))


@X.job
def monthly_violation_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dated clean violations per month of the year."""
    return A.monthly_counts(X.clean_violations(spark, base_dir))


@X.job
def severity_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean violations per severity label in fixed order."""
    return A.severity_distribution(FE.with_severity(X.clean_violations(spark, base_dir)))


@X.job
def top_violation_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twenty most frequent violation descriptions."""
    return A.top_values(X.clean_violations(spark, base_dir), "description", k=20)


@X.job
def top_named_violation_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten most frequent violation descriptions, missing and blank ones left out (the type chart's view)."""
    return A.top_values(X.clean_violations(spark, base_dir), "description", k=10, null_label=None)


@X.job
def compliance_by_district(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cases, closures and median days to close per district and year."""
    return A.compliance_by_district(X.load(spark, base_dir, "violations"))


@X.job
def student_rental_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many addresses of each planning district house students, by academic year."""
    addresses = C.clean_addresses(X.load(spark, base_dir, "addresses"))
    return A.student_rental_concentration(X.load(spark, base_dir, "student_residences", ordered=False), addresses)


@X.job
def district_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly counts of the five busiest districts, zero-filled."""
    return A.district_trends(X.clean_violations(spark, base_dir))


@X.job
def rolling_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly (or yearly) counts with a trailing 12-period mean."""
    return A.rolling_trend(X.clean_violations(spark, base_dir))


def _risk_with_assessments(spark: SparkSession, base_dir: str) -> DataFrame:
    feats = X.features_from(spark, base_dir)
    return X.linked_assessments(spark, base_dir, feats.table)


@X.job
def class_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land-use classes with at least 25 properties, top 15 by violations per property."""
    return A.class_rates(_risk_with_assessments(spark, base_dir), class_cols=("assessment_lu_desc",))


@X.job
def top_repeat_properties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twenty properties with most violations, with address, owner and class."""
    return A.top_repeat_properties(_risk_with_assessments(spark, base_dir))


@X.job
def repeat_owner_portfolios(spark: SparkSession, base_dir: str) -> DataFrame:
    """Owners of several properties with violations, with totals."""
    return A.repeat_owner_portfolios(_risk_with_assessments(spark, base_dir))


@X.job
def owner_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of properties with a known owner."""
    return A.owner_coverage(_risk_with_assessments(spark, base_dir))


@X.job
def rental_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of properties in the rental registry and with a complaint indicator."""
    feats = X.features_from(spark, base_dir)
    props = L.with_address_keys(feats.table)
    rollup = FE.rental_history_rollup(X.clean_layer(spark, base_dir, "rental_history"))
    return A.rental_coverage(J.left_join_known(props, rollup, "address_zip_key"))


def _student_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    feats = X.features_from(spark, base_dir)
    return A.student_zip_rates(X.zip_totals(feats.table), X.load(spark, base_dir, "student_housing", ordered=False))


@X.job
def student_zip_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ZIP violations, properties, students and derived rates."""
    return _student_rates(spark, base_dir)


@X.job
def student_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlations of student numbers with violations over ZIPs with students."""
    return A.student_correlations(_student_rates(spark, base_dir))


@X.job
def linear_trend_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares line of violations per property on students per property."""
    return A.linear_trend_fit(_student_rates(spark, base_dir))


@X.job
def outlier_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Six ZIPs furthest from the mean in both per-property rates."""
    return A.outlier_scores(_student_rates(spark, base_dir))


@X.job
def top_zip_intensity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fifteen ZIPs with most violations per property among ZIPs with students."""
    return A.top_zip_intensity(_student_rates(spark, base_dir))


@X.job
def zip_context_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ZIP violation load beside census indicators and student numbers."""
    feats = X.features_from(spark, base_dir)
    census = X.clean_layer(spark, base_dir, "census_zip")
    return A.zip_context_summary(X.zip_totals(feats.table), census, X.load(spark, base_dir, "student_housing", ordered=False))


@X.job
def report_export_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each landed report export, whether all its pages and rows are there."""
    return export_completeness(X.load(spark, base_dir, "report_pages", ordered=False))


# ------------------------------------------------------------------ geometry

@X.job
def boundary_rings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outer rings of ZIP polygons with label points."""
    return G.boundary_rings(X.load(spark, base_dir, "zip_boundaries", ordered=False))


@X.job
def zip_map_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violations per ZIP attached to boundary rings, min-max scaled."""
    rings = boundary_rings(spark, base_dir)
    feats = X.features_from(spark, base_dir)
    return G.zip_map_values(rings, feats.table, zip_col="violation_zip")


@X.job
def locate_violation_zips(spark: SparkSession, base_dir: str) -> DataFrame:
    """ZIP area that each case lies in beside its stated ZIP, to fill missing ZIPs and expose wrong ones."""
    cases = FE.supplement_violations(X.clean_violations(spark, base_dir))
    return SP.fill_zips(cases, X.load(spark, base_dir, "zip_boundaries", ordered=False))


# ------------------------------------------------------------------ model

def _frame(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.training_frame(X.stored_keyed_violations(spark, base_dir))


def _stored_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training frame written once, so the split's count, histogram and cut read stored rows."""
    return X.publish(spark, _frame(spark, base_dir), "model_frame")


@X.job
def training_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per property with history: cutoff features and next-period high-risk label."""
    return _frame(spark, base_dir).select(*M.TRAINING_FRAME_COLUMNS)


@X.job
def stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reproducible 70/30 split preserving label proportions."""
    return M.stratified_split(_stored_frame(spark, base_dir)).select("property_key", "label", "split")


def _split_scaled(spark: SparkSession, base_dir: str, features=M.MODEL_FEATURES):
    split = X.publish(spark, M.stratified_split(_stored_frame(spark, base_dir)), "model_split")
    train = split.filter(F.col("split") == "train")
    params = M.fit_scaler(train, features)
    return M.apply_scaler(split, params), split


@X.job
def scale_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median-imputed, standardised model features (training statistics only)."""
    split = X.publish(spark, M.stratified_split(_stored_frame(spark, base_dir)), "model_split")
    train = split.filter(F.col("split") == "train")
    params = M.fit_scaler(train, M.SCALED_FEATURES)
    return M.scaled_long(M.apply_scaler(split, params), M.SCALED_FEATURES)


def _fitted(spark: SparkSession, base_dir: str):
    scaled, split = _split_scaled(spark, base_dir)
    model = M.fit_logistic(scaled.filter(F.col("split") == "train"), M.MODEL_FEATURES)
    test = M.score(model, scaled.filter(F.col("split") == "test"), M.MODEL_FEATURES)
    return model, split, test


@X.job
def risk_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out properties with predicted class and positive-class score."""
    _, _, test = _fitted(spark, base_dir)
    return test.select("property_key", "label", "predicted_class", "score")


@X.job
def model_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out accuracy, balanced accuracy, precision, recall, F1, ROC AUC, majority rate."""
    _, split, test = _fitted(spark, base_dir)
    counts = split.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("p")).first()
    return M.model_metrics(spark, test, frame_rows=counts["n"], frame_positives=int(counts["p"] or 0))


@X.job
def feature_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standardised coefficients, absolute sizes and odds ratios of the model."""
    model, _, _ = _fitted(spark, base_dir)
    return M.feature_effects(spark, model, M.MODEL_FEATURES)


@X.job
def inspection_priorities(spark: SparkSession, base_dir: str) -> DataFrame:
    """All properties ranked by their chance of a high-risk violation in the coming year; published."""
    cases = X.stored_keyed_violations(spark, base_dir)
    scored = M.score_properties(cases, X.publish(spark, M.training_frame(cases), "model_frame"))
    scored = X.publish(spark, scored, "property_scores")
    return X.publish(spark, J.with_rank(scored, "score", "risk_rank"), "inspection_priorities")


@X.job
def baseline_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """End-to-end baseline: frame, split, scale, fit, held-out metrics; published."""
    model, split, test = _fitted(spark, base_dir)
    counts = split.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("p")).first()
    out = X.io.output_root(spark, "baseline_model")
    X.publish(spark, M.feature_effects(spark, model, M.MODEL_FEATURES), "feature_effects", out_dir=out)
    metrics = M.model_metrics(
        spark, test, frame_rows=counts["n"], frame_positives=int(counts["p"] or 0),
        description="balanced L2 logistic regression, 365-day window, 30% stratified holdout, seed 42",
    )
    return X.publish(spark, metrics, "model_metrics", out_dir=out)
