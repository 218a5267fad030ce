"""Jobs that build the model features and profile them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelchurn.operators import features, panel, point_in_time
from panelchurn.operators.features import LAG, MEAN, MODEL_FEATURES, SLOPE, WINDOW_BASES
from panelchurn.operators.preprocess import melt_features
from panelchurn.operators.price_index import join_price_index
from panelchurn.plans import inputs
from panelchurn.plans.cleaning import CLEAN_PANEL_CTE
from panelchurn.sources import stable_folder, write_table, write_version

# Reference SQL (DuckDB dialect) for the feature table; FEATURE_TABLE_CTE is
# reused by the reference SQL of later stages.
FEATURE_TABLE_CTE = (
    CLEAN_PANEL_CTE
    + """,
index_levels AS (
  SELECT DISTINCT year, CAST(substr(period, 2) AS INTEGER) AS month, value
  FROM price_index WHERE regexp_full_match(period, 'M(0[1-9]|1[0-2])')),
direct AS (
  SELECT p.*, CAST(month(p.date) AS INTEGER) AS month,
         CAST((year(p.date) - year(p.issuing_date)) * 12 + month(p.date) - month(p.issuing_date) AS INTEGER)
           AS months_since_issuing,
         CASE p.plan_type WHEN 'Basic' THEN 1.0 WHEN 'Standard' THEN 2.0 WHEN 'Premium' THEN 3.0 END
           AS plan_type_encoded,
         i.value AS cpi
  FROM clean_panel p
  LEFT JOIN index_levels i ON i.year = year(p.date) AND i.month = month(p.date)),
feature_table AS (
  SELECT customer_id, date, issuing_date, plan_type, transaction_amount, churn, month,
         months_since_issuing, plan_type_encoded, cpi,
         lag(transaction_amount) OVER w AS transaction_amount_lag_1m,
         avg(transaction_amount) OVER w3 AS transaction_amount_mean_prev_3m,
         CASE WHEN count(transaction_amount) OVER w3 = 3
              THEN (lag(transaction_amount, 1) OVER w - lag(transaction_amount, 3) OVER w) / 2 END
           AS transaction_amount_slope_3m,
         lag(plan_type_encoded) OVER w AS plan_type_encoded_lag_1m,
         avg(plan_type_encoded) OVER w3 AS plan_type_encoded_mean_prev_3m,
         CASE WHEN count(plan_type_encoded) OVER w3 = 3
              THEN (lag(plan_type_encoded, 1) OVER w - lag(plan_type_encoded, 3) OVER w) / 2 END
           AS plan_type_encoded_slope_3m,
         lag(cpi) OVER w AS cpi_lag_1m,
         avg(cpi) OVER w3 AS cpi_mean_prev_3m,
         CASE WHEN count(cpi) OVER w3 = 3 THEN (lag(cpi, 1) OVER w - lag(cpi, 3) OVER w) / 2 END
           AS cpi_slope_3m
  FROM direct
  WINDOW w AS (PARTITION BY customer_id ORDER BY date),
         w3 AS (PARTITION BY customer_id ORDER BY date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING))"""
)

BUILD_FEATURE_TABLE_SQL = "WITH" + FEATURE_TABLE_CTE + "\nSELECT * FROM feature_table"

JOIN_PRICE_INDEX_SQL = "WITH" + FEATURE_TABLE_CTE + "\nSELECT customer_id, date, cpi FROM feature_table"

LAG_FEATURES_SQL = (
    "WITH" + FEATURE_TABLE_CTE
    + "\nSELECT customer_id, date, transaction_amount_lag_1m, plan_type_encoded_lag_1m, cpi_lag_1m"
    + " FROM feature_table"
)

TRAILING_MEAN_FEATURES_SQL = (
    "WITH" + FEATURE_TABLE_CTE
    + "\nSELECT customer_id, date, transaction_amount_mean_prev_3m, plan_type_encoded_mean_prev_3m,"
    + " cpi_mean_prev_3m FROM feature_table"
)

TRAILING_SLOPE_FEATURES_SQL = (
    "WITH" + FEATURE_TABLE_CTE
    + "\nSELECT customer_id, date, transaction_amount_slope_3m, plan_type_encoded_slope_3m,"
    + " cpi_slope_3m FROM feature_table"
)

PLAN_TRANSITIONS_SQL = (
    "WITH" + FEATURE_TABLE_CTE
    + """
SELECT CAST(plan_type_encoded_lag_1m AS INTEGER) AS from_code, CAST(plan_type_encoded AS INTEGER) AS to_code,
       count(*) AS transitions, count(*) FILTER (WHERE churn = 1) AS churn_rows
FROM feature_table
WHERE plan_type_encoded IS NOT NULL AND plan_type_encoded_lag_1m IS NOT NULL
GROUP BY 1, 2"""
)

FEATURE_NULL_PROFILE_SQL = (
    "WITH" + FEATURE_TABLE_CTE
    + ",\nlong AS (\n  SELECT position, feature, value FROM feature_table, LATERAL (VALUES "
    + ", ".join(f"({i + 1}, '{f}', CAST({f} AS DOUBLE))" for i, f in enumerate(MODEL_FEATURES))
    + ") AS t(position, feature, value))"
    + """
SELECT position, feature, count(*) FILTER (WHERE value IS NULL) AS nulls, count(value) AS non_nulls
FROM long GROUP BY position, feature"""
)


# For every month, the feature table over the lines known at its deadline.
POINT_IN_TIME_FEATURES_SQL = (
    "WITH" + FEATURE_TABLE_CTE
    + """,
months AS (SELECT DISTINCT date_trunc('month', date) AS scored FROM clean_panel),
known AS (
  SELECT m.scored, l.customer_id, l.date_value AS date, l.issuing_value AS issuing_date,
         CASE WHEN isnan(l.transaction_amount) THEN NULL ELSE l.transaction_amount END AS transaction_amount,
         CASE l.plan_type WHEN 'Basic' THEN 1.0 WHEN 'Standard' THEN 2.0 WHEN 'Premium' THEN 3.0 END AS plan_type_encoded,
         i.value AS cpi
  FROM checked_lines l JOIN months m ON l.loaded_at < m.scored + INTERVAL 2 MONTH
  LEFT JOIN index_levels i ON i.year = year(l.date_value) AND i.month = month(l.date_value)
  WHERE l.reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY m.scored, l.customer_id, l.date_value
                             ORDER BY l.loaded_at DESC, l.record_id DESC) = 1),
seen AS (
  SELECT scored, customer_id, date, CAST(month(date) AS INTEGER) AS month,
         CAST((year(date) - year(issuing_date)) * 12 + month(date) - month(issuing_date) AS INTEGER)
           AS months_since_issuing, plan_type_encoded, cpi, """
    + ", ".join(
        f"lag({b}) OVER w AS {b}{LAG}, avg({b}) OVER w3 AS {b}{MEAN}, CASE WHEN count({b}) OVER w3 = 3"
        f" THEN (lag({b}, 1) OVER w - lag({b}, 3) OVER w) / 2 END AS {b}{SLOPE}" for b in WINDOW_BASES
    )
    + """
  FROM known
  WINDOW w AS (PARTITION BY scored, customer_id ORDER BY date),
         w3 AS (PARTITION BY scored, customer_id ORDER BY date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING))
SELECT s.* EXCLUDE (scored), p.churn FROM seen s
JOIN clean_panel p ON p.customer_id = s.customer_id AND p.date = s.date
WHERE s.scored = date_trunc('month', s.date)"""
)


def point_in_time_features(spark: SparkSession, folder: str) -> DataFrame:
    """Features of each customer-month from what was known when it was scored, with today's label."""
    return point_in_time.point_in_time_features(inputs.raw_panel(spark, folder), inputs.clean_index(spark, folder))


def build_feature_table(spark: SparkSession, folder: str, output_path: str | None = None,
                        quarantine_path: str | None = None) -> DataFrame:
    """Raw panel and price index to the 13-feature table, written as a table.

    Lines the panel checks reject are written to a quarantine table first;
    the feature table replaces any earlier table at its location. Without
    locations, the tables of one input folder always have the same place, and
    each run leaves a new version there; see ``newest_version``.
    """
    place = stable_folder(spark, "build_feature_table", folder)
    checked = panel.check_rows(inputs.raw_panel(spark, folder))
    rejected = panel.rejected_rows(checked).drop("date_value", "issuing_value")
    if quarantine_path:
        write_table(rejected, quarantine_path)
    else:
        write_version(rejected, os.path.join(place, "quarantine"))
    table = features.build_features(panel.latest_per_key(checked),
                                    inputs.clean_index(spark, folder))
    if output_path:
        return write_table(table, output_path)
    return spark.read.parquet(write_version(table, os.path.join(place, "features")))


def join_price_index_job(spark: SparkSession, folder: str) -> DataFrame:
    """The price index level of each customer-month."""
    joined = join_price_index(inputs.clean_panel(spark, folder), inputs.clean_index(spark, folder))
    return joined.select("customer_id", "date", "cpi")


def _window_feature_job(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    table = inputs.feature_table(spark, folder)
    return table.select("customer_id", "date", *[f"{b}{suffix}" for b in WINDOW_BASES])


def lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Previous month's amount, plan code and index level per customer-month."""
    return _window_feature_job(spark, folder, LAG)


def trailing_mean_features(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of up to three previous values of each base, per customer-month."""
    return _window_feature_job(spark, folder, MEAN)


def trailing_slope_features(spark: SparkSession, folder: str) -> DataFrame:
    """Three-row trend of each base before each customer-month."""
    return _window_feature_job(spark, folder, SLOPE)


def feature_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and present counts of each model feature before imputation."""
    long = melt_features(inputs.feature_table(spark, folder))
    return long.groupBy("position", "feature").agg(
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.count("value").alias("non_nulls"),
    )


def plan_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of month-to-month plan moves, and how many end in a churn row."""
    table = inputs.feature_table(spark, folder)
    lagged = table.where(
        F.col("plan_type_encoded").isNotNull() & F.col("plan_type_encoded_lag_1m").isNotNull()
    )
    return lagged.groupBy(
        F.col("plan_type_encoded_lag_1m").cast("int").alias("from_code"),
        F.col("plan_type_encoded").cast("int").alias("to_code"),
    ).agg(F.count("*").alias("transitions"), F.count_if(F.col("churn") == 1).alias("churn_rows"))
