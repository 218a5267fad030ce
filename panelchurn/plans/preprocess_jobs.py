"""Jobs for medians, imputation, scaling and class weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelchurn.operators import churn
from panelchurn.operators.features import MODEL_FEATURES
from panelchurn.operators.preprocess import (
    GroupMedians,
    class_weights,
    feature_medians,
    fit_scaler,
    impute,
)
from panelchurn.plans import inputs
from panelchurn.plans.sql_blocks import DESIGN_LONG_CTE, SPLIT_ROWS_CTE

# Reference SQL (DuckDB dialect) for the jobs of this module.
FEATURE_MEDIANS_SQL = (
    "WITH" + DESIGN_LONG_CTE
    + """
SELECT split, position, feature, count(value) AS non_null, median(value) AS median
FROM design_long GROUP BY split, position, feature"""
)

IMPUTE_WITH_MEDIANS_SQL = (
    "WITH" + DESIGN_LONG_CTE
    + "\nSELECT customer_id, date, split, "
    + ", ".join(f"max(value) FILTER (WHERE feature = '{f}') AS {f}" for f in MODEL_FEATURES)
    + ", max(churn) AS churn FROM imputed_long GROUP BY customer_id, date, split"
)

SCALER_STATISTICS_SQL = (
    "WITH" + DESIGN_LONG_CTE
    + """
SELECT position, feature, avg(value) AS mean,
       CASE WHEN stddev_pop(value) = 0 THEN 1.0 ELSE stddev_pop(value) END AS scale
FROM imputed_long WHERE split = 'train' GROUP BY position, feature"""
)

STANDARDIZE_FEATURES_SQL = (
    "WITH" + DESIGN_LONG_CTE
    + """,
z_long AS (
  SELECT l.customer_id, l.date, l.churn, l.feature, (l.value - p.mean) / p.scale AS value
  FROM imputed_long l JOIN model_params p ON l.feature = p.feature WHERE l.split = 'test')
SELECT customer_id, date, """
    + ", ".join(f"max(value) FILTER (WHERE feature = '{f}') AS {f}" for f in MODEL_FEATURES)
    + ", max(churn) AS churn FROM z_long GROUP BY customer_id, date"
)

BALANCED_CLASS_WEIGHTS_SQL = (
    "WITH" + SPLIT_ROWS_CTE
    + """
SELECT churn, count(*) AS rows, sum(count(*)) OVER () / (2.0 * count(*)) AS weight
FROM split_rows WHERE split = 'train' GROUP BY churn"""
)


def design_stored(spark: SparkSession, folder: str) -> DataFrame:
    """The design matrix, stored for jobs that read it several times."""
    return inputs.stored(inputs.design(spark, folder))


def impute_splits(design: DataFrame) -> tuple[DataFrame, GroupMedians]:
    """Design rows with nulls filled by their own split's exact medians, and these medians."""
    meds = GroupMedians.collect(feature_medians(design, ["split"]), "split")
    return impute(design, meds), meds


def split_imputed(spark: SparkSession, folder: str) -> DataFrame:
    """The imputed design rows of a folder."""
    return impute_splits(design_stored(spark, folder))[0]


def feature_medians_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median of each feature in each split."""
    return feature_medians(design_stored(spark, folder), ["split"])


def approx_feature_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate per-split feature medians from mergeable sketches, for very large panels."""
    return feature_medians(inputs.design(spark, folder), ["split"], exact=False)


def impute_with_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Design rows with missing features filled from their split's medians."""
    return split_imputed(spark, folder)


def scaler_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and population deviation of each feature over imputed training rows."""
    train = split_imputed(spark, folder).where(F.col("split") == churn.TRAIN)
    stats = fit_scaler(train)
    return spark.createDataFrame(
        stats.rows(), "position int, feature string, mean double, scale double"
    )


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Imputed test rows standardized with the saved model's statistics."""
    model = inputs.saved_model(spark, folder)
    test = split_imputed(spark, folder).where(F.col("split") == churn.TEST)
    return model.standardized(test).select("customer_id", "date", *MODEL_FEATURES, "churn")


def balanced_class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Row weight per class that balances the training split."""
    train = inputs.split_rows(spark, folder).where(F.col("split") == churn.TRAIN)
    return class_weights(train)
