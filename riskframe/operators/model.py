"""Rare-event risk model: labelled frame, split, scaling, logistic fit, metrics.

The frame is one aggregate over the dated, keyed violations; the split ranks
properties by a seeded hash within label without a global sort; medians come
from per-feature value-frequency tables; the logistic model is fitted by
Newton steps, each one distributed aggregate of loss, gradient and Hessian;
ROC AUC is exact, computed from per-score counts with range-bucket offsets
instead of a single-partition running sum.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions import standardize as S
from riskframe.operators import features as FE

MODEL_FEATURES: tuple[str, ...] = (
    "total_violations", "open_violations", "distinct_violation_types", "active_span_days",
    "violations_per_year", "days_since_last_violation", "recent_violation_count_365d",
    "history_high_risk_violations", "history_medium_risk_violations", "history_low_risk_violations",
    "history_open_share", "history_high_risk_share",
)
SCALED_FEATURES: tuple[str, ...] = (
    "total_violations", "open_violations", "history_high_risk_violations", "history_medium_risk_violations",
    "history_low_risk_violations", "history_open_share", "history_high_risk_share",
)
LABEL = "label"


def history_features(history: DataFrame, *, date_col: str = "violdttm", with_model_features: bool = True) -> DataFrame:
    """Per property, what the model knows of its cases: features, severity counts and shares."""
    if with_model_features:
        base = FE.property_features(history, date_col=date_col)
    else:
        base = history.groupBy("property_key").agg(
            F.count(F.lit(1)).alias("total_violations"),
            F.count_if(F.col("is_open_violation") == 1).alias("open_violations"),
        )
    return base.join(FE.severity_pivot(history), "property_key", "left").withColumns({
        "history_open_share": S.safe_ratio(F.col("open_violations"), F.col("total_violations")),
        "history_high_risk_share": S.safe_ratio(F.col("history_high_risk_violations"), F.col("total_violations")),
    })


def training_frame(
    events: DataFrame,
    *,
    date_col: str = "violdttm",
    window_days: int = 365,
    with_model_features: bool = True,
) -> DataFrame:
    """Per property with history: features up to the cutoff and a future high-risk label.

    ``events`` are keyed violations with ``severity``. The cutoff is the
    latest date minus ``window_days``; history is on or before it, the
    future after it. Properties seen only in the future are excluded.
    Recency features are measured from the latest history date.
    """
    dated = events.filter(F.col(date_col).isNotNull())
    # The first date tells whether there is history, so one aggregate answers all questions.
    seen = dated.agg(F.min(date_col).alias("first"), F.max(date_col).alias("latest")).first()
    latest = seen["latest"]
    if latest is None:
        raise ValueError("no dated violations to build a training frame")
    cutoff = latest - dt.timedelta(days=window_days)
    if seen["first"] > cutoff:
        raise ValueError("no history rows before the cutoff")
    if window_days <= 0:
        raise ValueError("no future rows after the cutoff")
    cut = F.lit(cutoff).cast("timestamp_ntz")
    hist = dated.filter(F.col(date_col) <= cut)
    future = dated.filter(F.col(date_col) > cut).groupBy("property_key").agg(
        F.count(F.lit(1)).alias("future_violation_count"),
        F.count_if(F.col("severity") == S.SEVERITY_HIGH).alias("future_high_risk_violation_count"),
    )
    out = history_features(hist, date_col=date_col, with_model_features=with_model_features).join(future, "property_key", "left")
    out = out.withColumns({
        "future_violation_count": F.coalesce(F.col("future_violation_count"), F.lit(0)).cast("bigint"),
        "future_high_risk_violation_count": F.coalesce(F.col("future_high_risk_violation_count"), F.lit(0)).cast("bigint"),
        "cutoff_date": cut,
        "reference_date": F.lit(latest).cast("timestamp_ntz"),
        "prediction_window_days": F.lit(window_days),
    })
    return out.withColumn(LABEL, (F.col("future_high_risk_violation_count") > 0).cast("int"))


TRAINING_FRAME_COLUMNS: tuple[str, ...] = (
    "property_key", "total_violations", "open_violations", "history_high_risk_violations",
    "history_medium_risk_violations", "history_low_risk_violations", "history_open_share",
    "history_high_risk_share", "future_violation_count", "future_high_risk_violation_count", "label", "cutoff_date",
)


def _test_quotas(counts: dict[int, int], test_size: float) -> dict[int, int]:
    n = sum(counts.values())
    total = math.ceil(test_size * n - 1e-9)
    exact = {k: test_size * v for k, v in counts.items()}
    quota = {k: math.floor(e) for k, e in exact.items()}
    rest = total - sum(quota.values())
    for k in sorted(exact, key=lambda k: (-(exact[k] - quota[k]), k))[:max(rest, 0)]:
        quota[k] += 1
    return quota


def stratified_split(
    frame: DataFrame,
    *,
    test_size: float = 0.3,
    seed: int = 42,
    key: str = "property_key",
    label: str = LABEL,
    buckets_bits: int = 12,
) -> DataFrame:
    """Add ``split`` ('train'/'test') with exact per-label test counts.

    Test size is ceil(``test_size`` x rows), shared between labels by largest
    remainder. Within a label, properties are ordered by a seeded 64-bit
    hash of the key; the first ones by that order go to test. The cut is
    found without a global sort: the top ``buckets_bits`` of the hash give a
    small histogram (read back to the driver), whose running counts locate
    the bucket holding each label's cut, and rows are ranked within their
    (label, bucket).
    """
    counts = {r[label]: r["n"] for r in frame.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(counts) < 2 or any(v == 0 for v in counts.values()):
        raise ValueError("stratified split needs both label values")
    quota = _test_quotas(counts, test_size)
    h = F.xxhash64(F.lit(seed), F.col(key))
    shift = 64 - buckets_bits
    hashed = frame.withColumns({"_h": h, "_b": F.shiftright(h, shift)})
    hist = hashed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("n")).collect()
    cut: dict[int, tuple[int, int]] = {}
    for lab, q in quota.items():
        running = 0
        bound = (None, 0)
        for r in sorted((r for r in hist if r[label] == lab), key=lambda r: r["_b"]):
            if running + r["n"] >= q:
                bound = (r["_b"], q - running)
                break
            running += r["n"]
        cut[lab] = bound
    conds = []
    for lab, (b, within) in cut.items():
        if b is None:
            continue
        conds.append((F.col(label) == lab, b, within))
    rank = F.row_number().over(Window.partitionBy(label, "_b").orderBy("_h", key))
    is_test = F.lit(False)
    for lab_cond, b, within in conds:
        is_test = is_test | (lab_cond & ((F.col("_b") < b) | ((F.col("_b") == b) & (rank <= within))))
    return hashed.withColumn("split", F.when(is_test, "test").otherwise("train")).drop("_h", "_b")


def _medians(train: DataFrame, features: Sequence[str]) -> dict[str, float | None]:
    """Exact interpolated medians from per-feature value-frequency tables.

    The frequency table has one row per (feature, distinct value); running
    counts are taken within each feature over its distinct values.
    """
    long = train.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features
    ])).alias("r")).select("r.*").filter(F.col("value").isNotNull())
    freq = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("feature").orderBy("value")
    cum = freq.withColumns({
        "upto": F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)),
        "total": F.sum("n").over(Window.partitionBy("feature")),
    })
    lo_idx = F.floor((F.col("total") - 1) / 2)
    hi_idx = F.ceil((F.col("total") - 1) / 2)
    picks = cum.withColumns({
        "is_lo": (F.col("upto") - F.col("n") <= lo_idx) & (lo_idx < F.col("upto")),
        "is_hi": (F.col("upto") - F.col("n") <= hi_idx) & (hi_idx < F.col("upto")),
    }).groupBy("feature").agg(
        F.max(F.when(F.col("is_lo"), F.col("value"))).alias("lo"),
        F.max(F.when(F.col("is_hi"), F.col("value"))).alias("hi"),
    ).collect()
    out: dict[str, float | None] = {f: None for f in features}
    for r in picks:
        out[r["feature"]] = (r["lo"] + r["hi"]) / 2.0
    return out


def fit_scaler(train: DataFrame, features: Sequence[str]) -> dict[str, tuple[float, float, float]]:
    """Per feature (median, mean, population sd or 1) from training rows only."""
    med = _medians(train, features)
    imputed = train.select(*[
        F.coalesce(F.col(f).cast("double"), F.lit(med[f]).cast("double")).alias(f) for f in features
    ])
    stats = imputed.agg(
        *[F.avg(f).alias(f"m_{i}") for i, f in enumerate(features)],
        *[F.stddev_pop(f).alias(f"s_{i}") for i, f in enumerate(features)],
    ).first()
    params = {}
    for i, f in enumerate(features):
        sd = stats[f"s_{i}"]
        params[f] = (med[f], stats[f"m_{i}"] or 0.0, sd if sd else 1.0)
    return params


def apply_scaler(df: DataFrame, params: dict[str, tuple[float, float, float]], *, suffix: str = "") -> DataFrame:
    """Median-impute and standardise with fitted parameters."""
    cols = {}
    for f, (median, mean, sd) in params.items():
        filled = F.coalesce(F.col(f).cast("double"), F.lit(median).cast("double"))
        cols[f + suffix] = (filled - F.lit(mean)) / F.lit(sd)
    return df.withColumns(cols)


def scaled_long(df: DataFrame, features: Sequence[str], *, key: str = "property_key") -> DataFrame:
    """One row per (property, feature) with its scaled value."""
    return df.select(key, F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("scaled_value")) for f in features
    ])).alias("r")).select(key, "r.feature", "r.scaled_value")


def balanced_weights(df: DataFrame, *, label: str = LABEL) -> DataFrame:
    """Add ``weight`` = n / (2 x n_class) for each row's class."""
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    expr = None
    for lab, c in counts.items():
        w = n / (len(counts) * c)
        expr = F.when(F.col(label) == lab, F.lit(w)) if expr is None else expr.when(F.col(label) == lab, F.lit(w))
    return df.withColumn("weight", expr.otherwise(F.lit(1.0)))


@dataclass(frozen=True)
class LogisticFit:
    """A fitted logistic model: intercept and one coefficient per feature, in order."""

    features: tuple[str, ...]
    intercept: float
    coefficients: tuple[float, ...]
    iterations: int

    def linear_term(self) -> Column:
        """``intercept + sum(coefficient * feature)`` as a column expression."""
        eta = F.lit(self.intercept)
        for f, b in zip(self.features, self.coefficients):
            eta = eta + F.lit(b) * F.col(f).cast("double")
        return eta


def _newton_sums(beta, d: int):
    """Per-partition loss, gradient and Hessian upper triangle of the weighted log-loss.

    Runs inside ``mapInPandas``: each task sums its rows with NumPy and
    emits one row of partial sums, so a Newton step moves (d+1)(d+4)/2
    numbers per partition, whatever the number of training rows.
    """
    import numpy as np
    import pandas as pd

    upper = np.triu_indices(d + 1)

    def run(batches):
        loss, grad, hess = 0.0, np.zeros(d + 1), np.zeros((d + 1, d + 1))
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.column_stack([np.ones(len(pdf))] + [pdf[f"_x{j}"].to_numpy(dtype=float) for j in range(d)])
            y = pdf["_y"].to_numpy(dtype=float)
            w = pdf["_w"].to_numpy(dtype=float)
            eta = x @ beta
            p = 0.5 * (1.0 + np.tanh(0.5 * eta))
            loss += float(np.sum(w * (np.logaddexp(0.0, eta) - y * eta)))
            grad += x.T @ (w * (p - y))
            hess += x.T @ (x * (w * p * (1.0 - p))[:, None])
        yield pd.DataFrame([np.r_[loss, grad, hess[upper]]], columns=[f"s{k}" for k in range(1 + (d + 1) + len(upper[0]))])

    return run


def fit_logistic(
    train: DataFrame,
    features: Sequence[str],
    *,
    l2: float = 1.0,
    max_iter: int = 100,
    tol: float = 1e-10,
) -> LogisticFit:
    """L2 logistic regression with balanced class weights, fitted by Newton's method.

    Minimises ``sum(w * logloss) + l2 / 2 * ||beta||^2`` with the intercept
    unpenalised and ``w = n / (2 n_class)`` (C = 1 in the usual
    parameterisation). Each Newton step is one distributed pass over the
    cached training rows: every task returns its partial loss, gradient and
    (d+1) x (d+1) Hessian, Spark sums them, and only that small matrix
    reaches the driver, where the step is solved. The objective is strictly
    convex, so a step that does not lower the loss is halved. Iteration
    stops when no coefficient moves by ``tol``; a fit that does not get there
    in ``max_iter`` steps raises.
    """
    import numpy as np

    feats = list(features)
    d = len(feats)
    rows = balanced_weights(train).select(
        *[F.col(f).cast("double").alias(f"_x{j}") for j, f in enumerate(feats)],
        F.col(LABEL).cast("double").alias("_y"), F.col("weight").cast("double").alias("_w"),
    ).persist()
    upper = np.triu_indices(d + 1)
    n_sums = 1 + (d + 1) + len(upper[0])
    schema = ", ".join(f"s{k} double" for k in range(n_sums))
    penalty = np.r_[0.0, np.full(d, l2)]

    def stats(beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        parts = rows.mapInPandas(_newton_sums(beta, d), schema)
        # One row of partial sums per partition, merged in a tree on the executors.
        v = parts.rdd.map(lambda r: np.array(r, dtype=float)).treeAggregate(
            np.zeros(n_sums), lambda a, b: a + b, lambda a, b: a + b, depth=2
        )
        hess = np.zeros((d + 1, d + 1))
        hess[upper] = v[d + 2:]
        hess = hess + np.triu(hess, 1).T
        loss = float(v[0]) + 0.5 * float(np.sum(penalty * beta * beta))
        return loss, v[1:d + 2] + penalty * beta, hess + np.diag(penalty)

    try:
        beta = np.zeros(d + 1)
        loss, grad, hess = stats(beta)
        it = 0
        for it in range(1, max_iter + 1):
            step = np.linalg.solve(hess, grad)
            scale = 1.0
            while True:
                cand = beta - scale * step
                c_loss, c_grad, c_hess = stats(cand)
                if c_loss <= loss + 1e-10 * abs(loss):
                    break
                if scale < 1e-6:
                    raise RuntimeError("logistic fit failed: no step lowers the loss")
                scale /= 2.0
            beta, loss, grad, hess = cand, c_loss, c_grad, c_hess
            if float(np.max(np.abs(scale * step))) < tol:
                break
        else:
            raise RuntimeError(f"logistic fit has not converged after {max_iter} steps")
        return LogisticFit(tuple(feats), float(beta[0]), tuple(float(b) for b in beta[1:]), it)
    finally:
        rows.unpersist()


def score(model: LogisticFit, df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Predicted class (positive when the probability exceeds one half) and positive-class probability."""
    fit = model if tuple(features) == model.features else LogisticFit(
        tuple(features), model.intercept, model.coefficients, model.iterations
    )
    eta = fit.linear_term()
    return df.withColumns({
        "predicted_class": (eta > 0).cast("int"),
        "score": F.lit(1.0) / (F.lit(1.0) + F.exp(-eta)),
    })


def exact_auc(scored: DataFrame, *, label: str = LABEL, score_col: str = "score", buckets: int = 1024) -> float | None:
    """Exact ROC AUC with ties counted one half.

    Per distinct score, positives and negatives are counted; negatives below
    each score come from per-bucket offsets (``buckets`` range buckets over
    [0, 1], read back as one small table) plus a running sum inside the
    bucket.
    """
    per = scored.groupBy(F.col(score_col).alias("s")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"),
    ).withColumn("b", F.least(F.greatest(F.floor(F.col("s") * buckets), F.lit(0)), F.lit(buckets - 1)).cast("int"))
    offs = {r["b"]: r["n"] for r in per.groupBy("b").agg(F.sum("neg").alias("n")).collect()}
    running, offsets = 0, {}
    for b in sorted(offs):
        offsets[b] = running
        running += offs[b]
    if not offsets:
        return None
    off_map = F.create_map(*[x for b, o in offsets.items() for x in (F.lit(b), F.lit(o))])
    w = Window.partitionBy("b").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("neg").over(w), F.lit(0)) + off_map[F.col("b")]
    res = per.withColumn("c", F.col("pos") * (below + F.col("neg") * 0.5)).agg(
        F.sum("c").alias("c"), F.sum("pos").alias("p"), F.sum("neg").alias("n")
    ).first()
    if not res["p"] or not res["n"]:
        return None
    return float(res["c"]) / (float(res["p"]) * float(res["n"]))


def model_metrics(
    spark: SparkSession,
    test_scored: DataFrame,
    *,
    frame_rows: int,
    frame_positives: int,
    label: str = LABEL,
    description: str | None = None,
) -> DataFrame:
    """One row of held-out scores, all rounded to 4 decimals (half-even)."""
    cm = test_scored.agg(
        F.count_if((F.col(label) == 1) & (F.col("predicted_class") == 1)).alias("tp"),
        F.count_if((F.col(label) == 0) & (F.col("predicted_class") == 1)).alias("fp"),
        F.count_if((F.col(label) == 0) & (F.col("predicted_class") == 0)).alias("tn"),
        F.count_if((F.col(label) == 1) & (F.col("predicted_class") == 0)).alias("fn"),
    )
    auc = exact_auc(test_scored, label=label)

    def div(a: Column, b: Column) -> Column:
        return F.when(b != 0, a.cast("double") / b.cast("double")).otherwise(F.lit(0.0))

    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    n = tp + fp + tn + fn
    precision = div(tp, tp + fp)
    recall = div(tp, tp + fn)
    spec = div(tn, tn + fp)
    out = cm.select(
        F.lit(frame_rows).cast("bigint").alias("rows"),
        F.lit(frame_positives).cast("bigint").alias("positives"),
        F.lit(frame_positives / frame_rows if frame_rows else None).cast("double").alias("positive_rate"),
        div(tp + tn, n).alias("accuracy"),
        ((recall + spec) / 2).alias("balanced_accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        div(2 * precision * recall, precision + recall).alias("f1"),
        F.lit(auc).cast("double").alias("roc_auc"),
        div(F.greatest(tp + fn, tn + fp), n).alias("majority_accuracy"),
    )
    rounded = out.select(*[
        S.round_half_even(F.col(c), 4).alias(c) if c not in ("rows", "positives") else F.col(c) for c in out.columns
    ])
    if description:
        rounded = rounded.withColumn("run", F.lit(description))
    return rounded


def feature_effects(spark: SparkSession, model, features: Sequence[str], *, k: int = 3) -> DataFrame:
    """Per feature: coefficient, absolute size, odds ratio; flags the k largest and smallest."""
    coefs = [float(c) for c in model.coefficients]
    df = spark.createDataFrame(
        list(zip(features, coefs)), "feature string, coefficient double"
    )
    up = Window.orderBy(F.col("coefficient").desc(), F.col("feature"))
    down = Window.orderBy(F.col("coefficient").asc(), F.col("feature"))
    return df.select(
        "feature", "coefficient",
        F.abs("coefficient").alias("abs_coefficient"),
        F.exp("coefficient").alias("odds_ratio"),
        F.when(F.row_number().over(up) <= k, "largest").when(F.row_number().over(down) <= k, "smallest").alias("effect"),
    ).orderBy(F.col("abs_coefficient").desc(), F.col("feature"))


def score_properties(events: DataFrame, frame: DataFrame, *, date_col: str = "violdttm") -> DataFrame:
    """The chance of a high-risk violation in the coming window for all properties with a dated case.

    The model is fitted on all of ``frame``, a stored ``training_frame`` of the same
    ``events``. Properties are then scored by all their cases so far, scaled as the
    frame was.
    """
    if frame.select(LABEL).distinct().count() < 2:
        raise ValueError("training needs properties with and without a later high-risk violation")
    params = fit_scaler(frame, MODEL_FEATURES)
    model = fit_logistic(apply_scaler(frame, params), MODEL_FEATURES)
    today = history_features(events.filter(F.col(date_col).isNotNull()), date_col=date_col)
    counts = today.select(
        "property_key", F.col("total_violations").alias("_total"), F.col("history_high_risk_violations").alias("_high"), *[F.col(f) for f in MODEL_FEATURES]
    )
    return score(model, apply_scaler(counts, params), MODEL_FEATURES).select(
        "property_key", F.col("_total").alias("total_violations"), F.col("_high").alias("high_risk_violations"), "score"
    )
