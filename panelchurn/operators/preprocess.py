"""Imputation, standardization and class weights for the model features.

Medians and scaler statistics are aggregates of bounded size (a value per
feature and group); they are computed on the executors and folded back into
the rows as literal expressions, so applying them needs neither a join nor a
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelchurn.operators.features import MODEL_FEATURES
from panelchurn.operators.medians import approx_medians, exact_medians


def melt_features(df: DataFrame, group_cols: Sequence[str] = (),
                  features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Long form: one row per input row and feature (group..., position, feature, value)."""
    pairs = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f).alias("feature"),
                F.col(f).cast("double").alias("value"),
            )
            for i, f in enumerate(features)
        ]
    )
    return df.select(*group_cols, F.inline(pairs))


def feature_medians(df: DataFrame, group_cols: Sequence[str] = (),
                    features: Sequence[str] = MODEL_FEATURES, exact: bool = True) -> DataFrame:
    """Median of each feature within each group: group..., position, feature, non_null, median."""
    return (exact_medians if exact else approx_medians)(df, features, group_cols)


@dataclass(frozen=True)
class GroupMedians:
    """Medians per group value and feature, held on the Spark driver (bounded size)."""

    group_col: str | None
    values: dict  # {group value or None: {feature: median}}

    @classmethod
    def collect(cls, medians: DataFrame, group_col: str | None = None) -> GroupMedians:
        table: dict = {}
        for r in medians.collect():
            g = r[group_col] if group_col else None
            table.setdefault(g, {})[r["feature"]] = r["median"]
        return cls(group_col, table)

    def require_complete(self, features: Sequence[str] = MODEL_FEATURES) -> None:
        """Fail, naming the feature, if a feature has no value in some group."""
        for g, per_feature in self.values.items():
            for f in features:
                if per_feature.get(f) is None:
                    where = f" in {self.group_col} {g!r}" if self.group_col else ""
                    raise ValueError(f"feature {f!r} is null in every row{where}; cannot impute")

    def fill(self, feature: str) -> Column:
        """The median for ``feature`` of the row's group, as a literal expression."""
        if self.group_col is None:
            return F.lit(self.values[None][feature]).cast("double")
        expr = F.lit(None).cast("double")
        for g, per_feature in self.values.items():
            expr = F.when(F.col(self.group_col) == F.lit(g), F.lit(per_feature[feature])).otherwise(expr)
        return expr


def impute(df: DataFrame, medians: GroupMedians, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Fill each null feature value with its group's median; other values are unchanged."""
    medians.require_complete(features)
    return df.withColumns(
        {f: F.coalesce(F.col(f).cast("double"), medians.fill(f)) for f in features}
    )


def impute_by_group(df: DataFrame, group_col: str | None,
                    features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Impute each group (or the whole frame) with its own exact medians."""
    groups = [group_col] if group_col else []
    meds = GroupMedians.collect(feature_medians(df, groups, features), group_col)
    return impute(df, meds, features)


@dataclass(frozen=True)
class ScalerStats:
    """Per-feature mean and population standard deviation (1 for a constant)."""

    features: tuple
    means: tuple
    scales: tuple

    def rows(self) -> list[tuple]:
        return [
            (i + 1, f, m, s)
            for i, (f, m, s) in enumerate(zip(self.features, self.means, self.scales, strict=True))
        ]


def fit_scaler(df: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> ScalerStats:
    """Mean and population deviation of each feature, in one aggregate pass."""
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}")]
    row = df.agg(*aggs).first()
    means = tuple(row[f"m_{f}"] for f in features)
    scales = tuple(
        1.0 if row[f"s_{f}"] is None or row[f"s_{f}"] == 0 else row[f"s_{f}"] for f in features
    )
    return ScalerStats(tuple(features), means, scales)


def standardize(df: DataFrame, features: Sequence[str], means: Sequence[float],
                scales: Sequence[float]) -> DataFrame:
    """Replace each feature x with (x - mean) / scale."""
    return df.withColumns(
        {
            f: (F.col(f).cast("double") - F.lit(float(m))) / F.lit(float(s))
            for f, m, s in zip(features, means, scales, strict=True)
        }
    )


def class_weights(df: DataFrame, label: str = "churn") -> DataFrame:
    """Balanced row weight per class: n / (2 * n_class)."""
    counts = df.groupBy(label).agg(F.count("*").alias("rows"))
    # The counts hold one row per class, so a window over all of them is tiny.
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select(
        F.col(label).cast("int").alias(label),
        "rows",
        (total / (2.0 * F.col("rows"))).alias("weight"),
    )
