"""Whole runs: prepare every layer, then features, risk table, summaries and model.

``prepare_data`` cleans the violations and every context layer that is
present and writes one table each. ``end_to_end_risk_run`` starts from those
written tables (so no later stage recomputes a cleaning shuffle), builds the
features, risk table, student context, summaries and model, writes each,
and returns one (section, metric, value) figures table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import analytics as A
from riskframe.operators import cleaners as C
from riskframe.operators import linkage as L
from riskframe.operators import model as M
from riskframe.plans import context as X
from riskframe.sources import io

LAYERS = ("addresses", "assessments", "parcels", "rental_history", "service_requests", "permits", "census_zip", "student_housing")


def prepare_tables(
    spark: SparkSession, base_dir: str, out_dir: str, *, keep_order: bool = False
) -> dict[str, DataFrame | None]:
    """Clean violations and each present layer; write each and return them reloaded.

    ``keep_order`` stores the landed row order too, for stages that take the
    first row per key from these tables.
    """
    tables: dict[str, DataFrame | None] = {}
    clean = C.clean_violations(X.load(spark, base_dir, "violations"))
    tables["violations"] = X.publish(spark, clean, "clean_violations", out_dir=out_dir, keep_order=keep_order)
    for name in LAYERS:
        layer = X.clean_layer(spark, base_dir, name, one_per_address=True)
        tables[name] = None if layer is None else X.publish(spark, layer, f"clean_{name}", out_dir=out_dir, keep_order=keep_order)
    return tables


def _row_counts(tables: dict[str, DataFrame | None], out_dir: str) -> DataFrame:
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows", F.lit(f"{out_dir}/clean_{name}").alias("path")
        )
        for name, df in tables.items() if df is not None
    ]
    return reduce(DataFrame.unionByName, parts)


@X.job
def prepare_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write one clean table per present source; return (table, rows, path)."""
    out_dir = io.output_root(spark, "prepare_data")
    return _row_counts(prepare_tables(spark, base_dir, out_dir), out_dir)


def _figures(section: str, df: DataFrame, metrics: list[str]) -> DataFrame:
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(section).alias("section"), F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
        for m in metrics
    ])).alias("f")).select("f.*")


@X.job
def end_to_end_risk_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run every stage, write each output, and return the figures table."""
    out = io.output_root(spark, "end_to_end")
    tables = prepare_tables(spark, base_dir, out, keep_order=True)
    keyed = X.keyed_violations(spark, base_dir, clean=tables["violations"])
    keyed = X.publish(spark, keyed, "keyed_violations", out_dir=out, keep_order=True)
    feats = X.property_features(keyed)
    feats = X.Features(X.publish(spark, feats.table, "property_features", out_dir=out), feats.reference_date)
    diag = X.publish(spark, A.key_diagnostics(keyed), "key_diagnostics", out_dir=out)
    layers = {n: tables.get(n) for n in LAYERS if n != "student_housing"}
    if layers["addresses"] is not None:
        every_address = X.clean_layer(spark, base_dir, "addresses")
        layers["addresses"] = X.publish(spark, every_address, "address_links", out_dir=out, keep_order=True)
    risk, _ = X.risk_table(spark, base_dir, feats, layers)
    risk = X.publish(spark, risk, "property_risk_table", out_dir=out)
    figures = [
        _figures("keys", diag, ["distinct_property_keys", "single_row_key_pct", "address_key_row_pct", "case_key_row_pct"]),
        _figures("risk_table", risk.agg(F.count(F.lit(1)).alias("properties")), ["properties"]),
    ]
    flags = [c for c in L.COVERAGE_FLAGS if c in risk.columns]
    rates = X.publish(spark, L.match_rates(risk, flags), "match_rates", out_dir=out)
    figures.append(rates.select(F.lit("match_rates").alias("section"), F.col("layer").alias("metric"), F.col("match_pct").alias("value")))
    if "assessment_owner_clean" in risk.columns:
        cov = X.publish(spark, A.owner_coverage(risk), "owner_coverage", out_dir=out)
        figures.append(_figures("owner_coverage", cov, ["owner_data_available_pct", "rows_with_owner_data", "total_rows"]))
    if tables.get("student_housing") is not None:
        students = X.load(spark, base_dir, "student_housing", ordered=False)
        X.publish(spark, L.link_students_by_zip(feats.table, students), "student_housing_context", out_dir=out)
        zip_rates = X.publish(spark, A.student_zip_rates(X.zip_totals(feats.table), students), "student_zip_rates", out_dir=out)
        corr = A.student_correlations(zip_rates)
        figures.append(_figures("students", corr, ["zip_count", "r_students_total", "r_students_rate", "r_x_y", "median_per_1000"]))
    clean = tables["violations"]
    X.publish(spark, A.status_distribution(clean), "status_distribution", out_dir=out)
    X.publish(spark, A.yearly_counts(clean), "yearly_counts", out_dir=out)
    X.publish(spark, A.monthly_counts(clean), "monthly_counts", out_dir=out)
    X.publish(spark, A.severity_distribution(keyed), "severity_distribution", out_dir=out)
    X.publish(spark, A.top_values(clean, "description"), "top_violation_types", out_dir=out)
    X.publish(spark, A.top_repeat_properties(risk), "top_repeat_properties", out_dir=out)
    if "assessment_lu_desc" in risk.columns:
        X.publish(spark, A.class_rates(risk, class_cols=("assessment_lu_desc",)), "class_rates", out_dir=out)
    frame = X.publish(spark, M.training_frame(keyed), "training_frame", out_dir=out)
    split = X.publish(spark, M.stratified_split(frame), "model_frame", out_dir=out)
    train = split.filter(F.col("split") == "train")
    scaled = M.apply_scaler(split, M.fit_scaler(train, M.MODEL_FEATURES))
    model = M.fit_logistic(scaled.filter(F.col("split") == "train"), M.MODEL_FEATURES)
    test = M.score(model, scaled.filter(F.col("split") == "test"), M.MODEL_FEATURES)
    counts = split.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("p")).first()
    metrics = X.publish(spark, M.model_metrics(spark, test, frame_rows=counts["n"], frame_positives=int(counts["p"] or 0)),
                        "model_metrics", out_dir=out)
    X.publish(spark, M.feature_effects(spark, model, M.MODEL_FEATURES), "feature_effects", out_dir=out)
    figures.append(_figures("model", metrics, [c for c in metrics.columns if c != "run"]))
    return X.publish(spark, reduce(DataFrame.unionByName, figures), "figures", out_dir=out)
