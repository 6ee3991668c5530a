"""The logistic fit reaches the optimum of its stated objective.

The data are made up for the test: a seeded random design with a rare
positive class, so the balanced class weights matter.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from riskframe.operators import model as M


def _objective_gradient(x, y, w, intercept, coefs, l2=1.0):
    beta = np.r_[intercept, coefs]
    xx = np.column_stack([np.ones(len(x)), x])
    p = 1.0 / (1.0 + np.exp(-(xx @ beta)))
    return xx.T @ (w * (p - y)) + np.r_[0.0, l2 * np.asarray(coefs)]


def test_newton_fit_zeroes_the_penalised_gradient_and_scores_consistently(spark):
    rng = np.random.default_rng(3)
    n, d = 600, 4
    x = rng.normal(size=(n, d))
    y = (rng.random(n) < 1 / (1 + np.exp(-(-2.5 + x @ np.array([1.0, -0.5, 0.0, 2.0]))))).astype(int)
    pdf = pd.DataFrame(x, columns=[f"f{j}" for j in range(d)]).assign(label=y, property_key=[f"p{i}" for i in range(n)])
    df = spark.createDataFrame(pdf).repartition(5)
    feats = [f"f{j}" for j in range(d)]
    fit = M.fit_logistic(df, feats)

    counts = np.bincount(y, minlength=2)
    w = np.where(y == 1, n / (2 * counts[1]), n / (2 * counts[0]))
    grad = _objective_gradient(x, y, w, fit.intercept, fit.coefficients)
    assert np.max(np.abs(grad)) < 1e-6
    assert fit.iterations < 30

    scored = M.score(fit, df, feats).toPandas().sort_values("property_key")
    ref = pdf.sort_values("property_key")
    eta = fit.intercept + ref[feats].to_numpy() @ np.array(fit.coefficients)
    assert np.allclose(scored["score"].to_numpy(), 1 / (1 + np.exp(-eta)), atol=1e-12)
    assert (scored["predicted_class"].to_numpy() == (eta > 0).astype(int)).all()
