"""The linear churn model: loading, scoring, explaining, evaluating and fitting.

A model is 13 rows of parameters, so it travels to the executors as literals
inside the scoring expression; scoring is then a projection with no join and
no Python in the row path. SHAP values of a linear model on standardized
features have a closed form, coefficient * (z - background mean), which is
also a projection.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelchurn.functions import safe_ratio
from panelchurn.operators.features import MODEL_FEATURES
from panelchurn.operators.preprocess import standardize
from panelchurn.sources import ensure_checkpoint_dir

ROWS_PER_FIT_PARTITION = 100_000
#: Rows of each class that a fit over a large table starts from.
START_ROWS = 50_000

PARAM_COLUMNS = (
    "position", "feature", "median", "mean", "scale", "coefficient", "background_mean", "intercept",
)


@dataclass(frozen=True)
class LinearModel:
    """Standardizer and logistic-regression parameters, one entry per feature."""

    features: tuple
    medians: tuple
    means: tuple
    scales: tuple
    coefficients: tuple
    background_means: tuple
    intercept: float

    @classmethod
    def from_params(cls, params: DataFrame, expected: Sequence[str] = MODEL_FEATURES) -> LinearModel:
        """Read and validate a parameter table (at most a few hundred rows)."""
        rows = params.select(*PARAM_COLUMNS).limit(10_000).collect()
        return cls.from_rows(rows, expected)

    @classmethod
    def from_rows(cls, rows, expected: Sequence[str] = MODEL_FEATURES) -> LinearModel:
        expected = tuple(expected)
        positions = sorted(r["position"] for r in rows if r["position"] is not None)
        if positions != list(range(1, len(expected) + 1)) or len(rows) != len(expected):
            raise ValueError(
                f"model must have positions 1..{len(expected)} once each, got {positions}"
            )
        ordered = sorted(rows, key=lambda r: r["position"])
        names = tuple(r["feature"] for r in ordered)
        if names != expected:
            raise ValueError(f"model features differ from the expected order: {names}")
        for r in ordered:
            for c in PARAM_COLUMNS[2:]:
                if r[c] is None:
                    raise ValueError(f"model parameter {c} is null for feature {r['feature']}")
            if not r["scale"] > 0:
                raise ValueError(f"scale must be positive for feature {r['feature']}")
        intercepts = {r["intercept"] for r in ordered}
        if len(intercepts) != 1:
            raise ValueError("intercept differs between model rows")
        return cls(
            features=names,
            medians=tuple(r["median"] for r in ordered),
            means=tuple(r["mean"] for r in ordered),
            scales=tuple(r["scale"] for r in ordered),
            coefficients=tuple(r["coefficient"] for r in ordered),
            background_means=tuple(r["background_mean"] for r in ordered),
            intercept=float(ordered[0]["intercept"]),
        )

    def to_rows(self) -> list[tuple]:
        return [
            (i + 1, f, md, m, s, c, b, self.intercept)
            for i, (f, md, m, s, c, b) in enumerate(
                zip(self.features, self.medians, self.means, self.scales, self.coefficients,
                    self.background_means, strict=True)
            )
        ]

    def to_frame(self, spark) -> DataFrame:
        from panelchurn.sources.tables import MODEL_SCHEMA

        return spark.createDataFrame(self.to_rows(), MODEL_SCHEMA)

    def standardized(self, df: DataFrame) -> DataFrame:
        """Each feature x becomes z = (x - mean) / scale."""
        return standardize(df, self.features, self.means, self.scales)

    def z(self, feature: str) -> Column:
        """Standardized value of an imputed feature column."""
        i = self.features.index(feature)
        return (F.col(feature).cast("double") - F.lit(float(self.means[i]))) / F.lit(float(self.scales[i]))

    def margin(self) -> Column:
        """Log-odds of churn for a row of imputed (unstandardized) features."""
        expr = F.lit(self.intercept)
        for f, c in zip(self.features, self.coefficients, strict=True):
            expr = expr + F.lit(float(c)) * self.z(f)
        return expr

    def base_value(self) -> float:
        """SHAP base value: the margin at the background means."""
        return self.intercept + sum(
            c * b for c, b in zip(self.coefficients, self.background_means, strict=True)
        )

    def contributions(self) -> dict[str, Column]:
        """Per-feature SHAP value of an imputed row: coefficient * (z - background mean)."""
        return {
            f: F.lit(float(c)) * (self.z(f) - F.lit(float(b)))
            for f, c, b in zip(self.features, self.coefficients, self.background_means, strict=True)
        }


def score(imputed: DataFrame, model: LinearModel, keep: Sequence = ()) -> DataFrame:
    """Margin and 0/1 prediction of imputed rows; ``keep`` columns pass through."""
    return imputed.select(*keep, model.margin().alias("margin")).withColumn(
        "predicted_churn", (F.col("margin") > 0).cast("int")
    )


def explain(imputed: DataFrame, model: LinearModel, keep: Sequence = ()) -> DataFrame:
    """Per-feature contributions and the base value for each imputed row."""
    contrib = model.contributions()
    return imputed.select(
        *keep,
        *[contrib[f].alias(f) for f in model.features],
        F.lit(model.base_value()).alias("shap_expected_value"),
    )


def confusion_counts(scored: DataFrame, label: str = "churn",
                     predicted: str = "predicted_churn") -> DataFrame:
    """All four (actual, predicted) cells, 0 when empty."""
    y, p = F.col(label), F.col(predicted)
    row = scored.agg(
        F.count_if((y == 0) & (p == 0)).alias("c00"),
        F.count_if((y == 0) & (p == 1)).alias("c01"),
        F.count_if((y == 1) & (p == 0)).alias("c10"),
        F.count_if((y == 1) & (p == 1)).alias("c11"),
    )
    return row.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(a).alias("actual"), F.lit(b).alias("predicted"),
                             F.col(f"c{a}{b}").alias("rows"))
                    for a in (0, 1)
                    for b in (0, 1)
                ]
            )
        )
    )


def binary_metrics(scored: DataFrame, group_cols: Sequence[str] = (), label: str = "churn",
                   predicted: str = "predicted_churn") -> DataFrame:
    """Precision, recall and F1 of class 1 (0.0 on a zero denominator), per group."""
    y, p = F.col(label), F.col(predicted)
    counts = (scored.groupBy(*group_cols) if group_cols else scored.groupBy()).agg(
        F.count("*").alias("rows"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
    )
    precision = safe_ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = safe_ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return (
        counts.withColumn("precision", precision)
        .withColumn("recall", recall)
        .withColumn(
            "f1_score",
            safe_ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")),
        )
    )


def _fit_sums(rows: DataFrame, beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Weighted log-loss at ``beta`` (intercept last), its gradient and its second derivatives, summed over ``rows``.

    ``rows`` has the features, the 0/1 label and the weight, in this order.
    """
    size = len(beta)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + size + size * size)
        for batch in batches:
            *features, y, weight = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
            x = np.stack([*features, np.ones(len(y))])
            margin = beta @ x
            small = np.exp(-np.abs(margin))
            p = np.where(margin >= 0, 1.0, small) / (1 + small)
            total[0] += weight @ (np.log1p(small) + np.maximum(0, np.where(y == 1, -margin, margin)))
            total[1 : 1 + size] += x @ (weight * (p - y))
            total[1 + size :] += ((x * (weight * p * (1 - p))) @ x.T).ravel()
        yield pa.RecordBatch.from_pydict({"place": np.arange(len(total)), "value": total})

    found = rows.mapInArrow(add, "place long, value double").groupBy("place").agg(F.sum("value")).collect()
    sums = np.array([value for _, value in sorted(found)])
    if not np.isfinite(sums).all():
        raise ValueError("cannot fit rows with missing or infinite features")
    return sums[0], sums[1 : 1 + size], sums[1 + size :].reshape(size, size)


def _minimize(rows: DataFrame, c: float, beta: np.ndarray, tol: float, max_iter: int) -> np.ndarray:
    """The coefficients (intercept last) with the least penalized loss over ``rows``, searched from ``beta`` on."""
    penalized = np.array([1.0] * (len(beta) - 1) + [0.0])

    def objective(beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        loss, gradient, curvature = _fit_sums(rows, beta)
        return (c * loss + 0.5 * (penalized * beta) @ beta, c * gradient + penalized * beta,
                c * curvature + np.diag(penalized))

    value, gradient, curvature = objective(beta)
    step = np.linalg.solve(curvature, gradient)
    for _ in range(max_iter):
        # The error left after a step is about its square.
        if np.abs(step).max() <= math.sqrt(tol):
            break
        new_value, gradient, curvature = objective(beta - step)
        if new_value > value * (1 + 1e-12):
            step = step / 2
            continue
        beta, value = beta - step, new_value
        step = np.linalg.solve(curvature, gradient)
    return beta - step


def fit_logistic(standardized: DataFrame, weights: DataFrame, features: Sequence[str] = MODEL_FEATURES,
                 label: str = "churn", c: float = 1.0, tol: float = 1e-10,
                 max_iter: int = 500, start: Sequence[float] | None = None) -> tuple[tuple, float]:
    """Class-weighted, L2-penalized logistic regression with an unpenalized intercept.

    Minimizes 0.5 * |w|^2 + c * sum(weight * logloss) over all rows by Newton's
    method. It converges fast from a good start: that is ``start`` (intercept
    last), such as the result for another ``c``, or else, for large tables, the
    result for a random part of each class. The start has no influence on the
    result, only on the number of passes over the rows. A step that makes the
    sum larger is halved. Each pass sums up on the executors; some 200 numbers
    return. ``weights`` is the result of ``class_weights``.
    """
    classes = weights.select(label, "weight", "rows").collect()
    weight = F.coalesce(*(F.when(F.col(label) == r[label], F.lit(r["weight"])) for r in classes))
    rows = standardized.select(*(F.col(f).cast("double") for f in features), F.col(label).cast("double"), weight.alias("_weight"))
    rows = rows.where(F.col("_weight").isNotNull())
    count = sum(r["rows"] for r in classes)
    if start is None:
        start = np.zeros(len(features) + 1)
        if count > 5 * len(classes) * START_ROWS:
            share = F.coalesce(*(F.when(F.col(label) == r[label], F.lit(min(1.0, START_ROWS / r["rows"]))) for r in classes))
            part = rows.where(F.rand(1) < share).withColumn("_weight", F.col("_weight") / share)
            ensure_checkpoint_dir(rows.sparkSession)
            start = _minimize(part.coalesce(len(classes)).checkpoint(), c, start, 1e-4, max_iter)
    # About 100k rows per partition keep the per-task work worth its scheduling at any size.
    rows = rows.coalesce(max(1, math.ceil(count / ROWS_PER_FIT_PARTITION)))
    beta = _minimize(rows, c, np.array(start), tol, max_iter)
    return tuple(float(x) for x in beta[:-1]), float(beta[-1])


COEFFICIENT_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("coefficient", T.DoubleType()),
        T.StructField("intercept", T.DoubleType()),
    ]
)
