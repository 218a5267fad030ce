"""Saved-model validation, SHAP additivity, metrics edge cases and the logistic fit."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelchurn.operators.features import MODEL_FEATURES
from panelchurn.operators import model
from panelchurn.operators.model import LinearModel, binary_metrics, confusion_counts, explain, fit_logistic, score
from panelchurn.operators.preprocess import class_weights, fit_scaler, standardize
from panelchurn.plans import inputs
from panelchurn.sources import MODEL_SCHEMA


def _rows(**changes):
    rows = []
    for i, f in enumerate(MODEL_FEATURES):
        row = {"position": i + 1, "feature": f, "median": 1.0, "mean": 0.5 * i, "scale": 1.0 + i,
               "coefficient": 0.1 * (i - 6), "background_mean": 0.01 * i, "intercept": -0.4}
        row.update(changes.get(f, {}))
        rows.append(row)
    return rows


def _model(spark, rows):
    return LinearModel.from_params(spark.createDataFrame([tuple(r.values()) for r in rows], MODEL_SCHEMA))


def test_valid_model_loads(spark):
    model = _model(spark, _rows())
    assert model.features == MODEL_FEATURES and model.intercept == -0.4


@pytest.mark.parametrize(
    "rows",
    [
        _rows(cpi={"feature": "price"}),
        _rows(cpi={"position": 3}),
        _rows(cpi={"scale": 0.0}),
        _rows(cpi={"intercept": 1.0}),
        _rows()[:-1],
    ],
)
def test_invalid_models_fail(spark, rows):
    with pytest.raises(ValueError):
        _model(spark, rows)


def test_contributions_add_up_to_margin(spark):
    model = _model(spark, _rows())
    rng = np.random.default_rng(1)
    data = [(i, *[float(v) for v in rng.normal(3, 2, len(MODEL_FEATURES))]) for i in range(50)]
    df = spark.createDataFrame(data, ["id", *MODEL_FEATURES])
    joined = score(df, model, keep=["id"]).join(explain(df, model, keep=["id"]), "id")
    total = sum((F.col(f) for f in MODEL_FEATURES), F.col("shap_expected_value"))
    for r in joined.select("margin", total.alias("total")).collect():
        assert r["total"] == pytest.approx(r["margin"], abs=1e-9)


def test_metrics_without_positives_are_zero(spark):
    df = spark.createDataFrame([(0, 0), (0, 0), (0, 1)], "churn int, predicted_churn int")
    m = binary_metrics(df).first()
    assert (m["precision"], m["recall"], m["f1_score"]) == (0.0, 0.0, 0.0)
    cells = {(r["actual"], r["predicted"]): r["rows"] for r in confusion_counts(df).collect()}
    assert cells == {(0, 0): 2, (0, 1): 1, (1, 0): 0, (1, 1): 0}


def _newton(z, y, w):
    a = np.hstack([z, np.ones((len(y), 1))])
    beta = np.zeros(a.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-a @ beta))
        g = a.T @ (w * (p - y))
        g[:-1] += beta[:-1]
        h = (a * (w * p * (1 - p))[:, None]).T @ a
        h[np.arange(a.shape[1] - 1), np.arange(a.shape[1] - 1)] += 1
        step = np.linalg.solve(h, g)
        beta -= step
        if np.abs(step).max() < 1e-13:
            break
    return beta


def test_weighted_logistic_matches_newton_solve(spark):
    rng = np.random.default_rng(4)
    n, features = 600, ["f1", "f2", "f3"]
    x = rng.normal(0, 1, (n, 3)) * [1.0, 5.0, 0.3]
    y = (rng.random(n) < 1 / (1 + np.exp(-(x @ [1.0, -0.2, 2.0] - 2.0)))).astype(int)
    df = spark.createDataFrame([(*map(float, x[i]), int(y[i])) for i in range(n)], [*features, "churn"])
    stats = fit_scaler(df, features)
    z = standardize(df, features, stats.means, stats.scales)
    coefficients, intercept = fit_logistic(z, class_weights(df), features)
    zs = (x - x.mean(0)) / x.std(0)
    w = np.where(y == 1, n / (2 * y.sum()), n / (2 * (n - y.sum())))
    beta = _newton(zs, y.astype(float), w)
    assert np.allclose(coefficients, beta[:-1], atol=1e-4)
    assert intercept == pytest.approx(beta[-1], abs=1e-4)


def test_fit_needs_few_passes_over_correlated_features(spark):
    rng = np.random.default_rng(8)
    n, features = 2000, ["f1", "f2", "f3"]
    x = rng.normal(0, 1, (n, 1)) + rng.normal(0, 1, (n, 3)) * [0.01, 0.02, 0.5]
    y = (rng.random(n) < 1 / (1 + np.exp(1 - x @ [40.0, -39.0, 1.0]))).astype(int)
    df = inputs.stored(spark.createDataFrame([(*map(float, x[i]), int(y[i])) for i in range(n)], [*features, "churn"]))
    weights = class_weights(df)
    spark.sparkContext.setJobGroup("few passes", "fit")
    try:
        coefficients, intercept = fit_logistic(df, weights, features)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    beta = _newton(x, y.astype(float), np.where(y == 1, n / (2 * y.sum()), n / (2 * (n - y.sum()))))
    assert np.allclose([*coefficients, intercept], beta, atol=1e-8)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("few passes")) < 40


def test_large_fit_starts_from_a_part_of_the_rows(spark, monkeypatch):
    monkeypatch.setattr(model, "START_ROWS", 300)
    sums, passes = model._fit_sums, []
    monkeypatch.setattr(model, "_fit_sums", lambda rows, beta: passes.append(rows.count()) or sums(rows, beta))
    rng = np.random.default_rng(9)
    n, features = 6000, ["f1", "f2", "f3"]
    x = rng.normal(0, 1, (n, 3))
    y = (rng.random(n) < 1 / (1 + np.exp(4 - x @ [3.0, -2.0, 1.0]))).astype(int)
    df = inputs.stored(spark.createDataFrame([(*map(float, x[i]), int(y[i])) for i in range(n)], [*features, "churn"]))
    coefficients, intercept = fit_logistic(df, class_weights(df), features)
    beta = _newton(x, y.astype(float), np.where(y == 1, n / (2 * y.sum()), n / (2 * (n - y.sum()))))
    assert np.allclose([*coefficients, intercept], beta, atol=1e-8)
    assert passes.count(n) <= 5
    assert max(p for p in passes if p < n) < 1000
