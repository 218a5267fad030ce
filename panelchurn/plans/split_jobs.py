"""Jobs for the first-churn cut, the time split and the design matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelchurn.operators import churn
from panelchurn.operators.features import MODEL_FEATURES
from panelchurn.operators.preprocess import melt_features
from panelchurn.plans import inputs
from panelchurn.plans.cleaning import CLEAN_PANEL_CTE
from panelchurn.plans.feature_jobs import FEATURE_TABLE_CTE
from panelchurn.plans.sql_blocks import SPLIT_ROWS_CTE, long_features

# Reference SQL (DuckDB dialect) for the jobs of this module.
FIRST_CHURN_DATE_SQL = (
    "WITH" + CLEAN_PANEL_CTE
    + """
SELECT customer_id, min(date) FILTER (WHERE churn = 1) AS first_churn_date,
       count(*) FILTER (WHERE churn = 1) AS churn_rows
FROM clean_panel GROUP BY customer_id HAVING count(*) FILTER (WHERE churn = 1) > 0"""
)

KEEP_FIRST_CHURN_SQL = "WITH" + SPLIT_ROWS_CTE + "\nSELECT customer_id, date, month, churn FROM kept"

KEEP_FIRST_POSITIVE_SQL = (
    "WITH" + FEATURE_TABLE_CTE
    + """,
first_churn AS (
  SELECT customer_id, min(date) FILTER (WHERE churn = 1) AS first_churn_date
  FROM feature_table GROUP BY customer_id)
SELECT f.customer_id, f.date, f.month, f.churn
FROM feature_table f JOIN first_churn c ON f.customer_id = c.customer_id
WHERE f.churn = 0 OR f.date = c.first_churn_date"""
)

CHURN_MONTH_PER_CUSTOMER_SQL = (
    "WITH" + SPLIT_ROWS_CTE
    + "\nSELECT customer_id, max(month) AS churn_month FROM kept GROUP BY customer_id"
)

TEMPORAL_SPLIT_SQL = "WITH" + SPLIT_ROWS_CTE + "\nSELECT customer_id, date, month, churn, split FROM split_rows"

SPLIT_PROFILE_SQL = (
    "WITH" + SPLIT_ROWS_CTE
    + """
SELECT split, min(month) AS min_month, max(month) AS max_month, count(*) AS rows,
       count(*) FILTER (WHERE churn = 1) AS positives
FROM split_rows GROUP BY split"""
)

DESIGN_MATRIX_SQL = (
    "WITH" + SPLIT_ROWS_CTE
    + "\nSELECT customer_id, date, split, "
    + ", ".join(f"CAST({f} AS DOUBLE) AS {f}" for f in MODEL_FEATURES)
    + ", churn FROM split_rows"
)

SPLIT_FEATURE_MEANS_SQL = (
    "WITH" + SPLIT_ROWS_CTE
    + ",\nlong AS ("
    + long_features("split_rows", "split")
    + ")"
    + """
SELECT position, feature,
       avg(value) FILTER (WHERE split = 'train') AS train_mean,
       avg(value) FILTER (WHERE split = 'test') AS test_mean,
       avg(value) FILTER (WHERE split = 'test') - avg(value) FILTER (WHERE split = 'train') AS difference
FROM long GROUP BY position, feature"""
)


def first_churn_date(spark: SparkSession, folder: str) -> DataFrame:
    """Each churning customer's first churn date and number of churn rows."""
    panel = inputs.clean_panel(spark, folder)
    is_churn = F.col("churn") == 1
    return (
        panel.groupBy("customer_id")
        .agg(
            F.min(F.when(is_churn, F.col("date"))).alias("first_churn_date"),
            F.count_if(is_churn).alias("churn_rows"),
        )
        .where(F.col("churn_rows") > 0)
    )


def keep_first_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Histories cut at the first churn: earlier label-0 rows and the churn row."""
    kept = churn.keep_first_churn(inputs.feature_table(spark, folder), churn.MODE_TRUNCATE)
    return kept.select("customer_id", "date", "month", "churn")


def keep_first_positive(spark: SparkSession, folder: str) -> DataFrame:
    """Every label-0 row plus each customer's first churn row."""
    kept = churn.keep_first_churn(inputs.feature_table(spark, folder), churn.MODE_FIRST_POSITIVE)
    return kept.select("customer_id", "date", "month", "churn")


def churn_month_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """The last month each customer keeps after the first-churn cut."""
    kept = churn.keep_first_churn(inputs.feature_table(spark, folder))
    return kept.groupBy("customer_id").agg(F.max("month").alias("churn_month"))


def temporal_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each kept row tagged 'train' or 'test'; fails if training lacks a class."""
    rows = inputs.stored(
        inputs.split_rows(spark, folder).select("customer_id", "date", "month", "churn", "split")
    )
    churn.require_two_classes(rows)
    return rows


def split_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Size, month range and positives of each split."""
    rows = inputs.split_rows(spark, folder)
    return rows.groupBy("split").agg(
        F.min("month").alias("min_month"),
        F.max("month").alias("max_month"),
        F.count("*").alias("rows"),
        F.count_if(F.col("churn") == 1).alias("positives"),
    )


def design_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The 13 features as doubles and the label, for every row of both splits."""
    return inputs.design(spark, folder)


def split_feature_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of each feature in training and test rows, and their difference."""
    long = melt_features(inputs.design(spark, folder), ["split"])
    v = F.col("value")
    means = long.groupBy("position", "feature").agg(
        F.avg(F.when(F.col("split") == churn.TRAIN, v)).alias("train_mean"),
        F.avg(F.when(F.col("split") == churn.TEST, v)).alias("test_mean"),
    )
    return means.withColumn("difference", F.col("test_mean") - F.col("train_mean"))
