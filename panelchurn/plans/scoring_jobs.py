"""Jobs that score, evaluate and explain with a saved model."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelchurn.operators import churn
from panelchurn.operators.features import MODEL_FEATURES
from panelchurn.operators.model import LinearModel, binary_metrics, confusion_counts, explain, score
from panelchurn.operators.preprocess import GroupMedians, feature_medians, impute, melt_features
from panelchurn.operators.forecast import latest_rows
from panelchurn.operators.ranking import with_rank
from panelchurn.plans import inputs
from panelchurn.plans.preprocess_jobs import design_stored
from panelchurn.plans.sql_blocks import DESIGN_LONG_CTE, long_features, scored_long
from panelchurn.plans.feature_jobs import FEATURE_TABLE_CTE
from panelchurn.sources import (
    MODEL_TABLE,
    new_run_folder,
    read_model_params,
    table_path,
    write_json_document,
    write_table,
)

# Reference SQL (DuckDB dialect) for the jobs of this module.
LOAD_SAVED_MODEL_SQL = "SELECT * FROM model_params"

_CURRENT_SCORES_CTE = (
    FEATURE_TABLE_CTE
    + ",\ntable_long AS ("
    + long_features("feature_table", "customer_id, date")
    + "),\ntable_medians AS (SELECT feature, median(value) AS median FROM table_long GROUP BY feature),"
    + "\ncurrent_long AS (SELECT t.customer_id, t.date, t.feature, coalesce(t.value, m.median) AS value"
    + " FROM table_long t JOIN table_medians m ON t.feature = m.feature),"
    + "\ncurrent_scores AS (" + scored_long("current_long", "l.customer_id, l.date") + ")"
)

SCORE_CURRENT_MONTHS_SQL = (
    "WITH" + _CURRENT_SCORES_CTE
    + "\nSELECT customer_id, date, margin, CAST(margin > 0 AS INTEGER) AS predicted_churn FROM current_scores"
)

SCORE_WITH_TRAINING_MEDIANS_SQL = (
    "WITH" + FEATURE_TABLE_CTE
    + ",\ntable_long AS ("
    + long_features("feature_table", "customer_id, date")
    + "),\nfilled AS (SELECT t.customer_id, t.date, t.feature, coalesce(t.value, p.median) AS value"
    + " FROM table_long t JOIN model_params p ON t.feature = p.feature),"
    + "\nscores AS (" + scored_long("filled", "l.customer_id, l.date") + ")"
    + "\nSELECT customer_id, date, margin, CAST(margin > 0 AS INTEGER) AS predicted_churn FROM scores"
)

_TEST_SCORES_CTE = (
    DESIGN_LONG_CTE
    + ",\ntest_long AS (SELECT * FROM imputed_long WHERE split = 'test'),"
    + "\ntest_margins AS (" + scored_long("test_long", "l.customer_id, l.date") + "),"
    + "\ntest_scores AS (SELECT s.customer_id, s.date, CAST(s.month AS INTEGER) AS month, s.churn,"
    + " m.margin, CAST(m.margin > 0 AS INTEGER) AS predicted_churn"
    + " FROM split_rows s JOIN test_margins m ON s.customer_id = m.customer_id AND s.date = m.date)"
)

EVALUATE_SAVED_MODEL_SQL = (
    "WITH" + _TEST_SCORES_CTE
    + """,
c AS (SELECT count(*) FILTER (WHERE churn = 1 AND predicted_churn = 1) AS tp,
             count(*) FILTER (WHERE churn = 0 AND predicted_churn = 1) AS fp,
             count(*) FILTER (WHERE churn = 1 AND predicted_churn = 0) AS fn FROM test_scores),
pr AS (SELECT coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision,
              coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall FROM c)
SELECT precision, recall,
       coalesce(2 * precision * recall / nullif(precision + recall, 0), 0.0) AS f1_score FROM pr"""
)

CONFUSION_COUNTS_SQL = (
    "WITH" + _TEST_SCORES_CTE
    + """
SELECT a.actual, p.predicted,
       (SELECT count(*) FROM test_scores WHERE churn = a.actual AND predicted_churn = p.predicted) AS rows
FROM (VALUES (0), (1)) a(actual), (VALUES (0), (1)) p(predicted)"""
)

METRICS_BY_MONTH_SQL = (
    "WITH" + _TEST_SCORES_CTE
    + """,
c AS (SELECT month, count(*) AS rows,
             count(*) FILTER (WHERE churn = 1 AND predicted_churn = 1) AS tp,
             count(*) FILTER (WHERE churn = 0 AND predicted_churn = 1) AS fp,
             count(*) FILTER (WHERE churn = 1 AND predicted_churn = 0) AS fn
      FROM test_scores GROUP BY month),
pr AS (SELECT *, coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision,
              coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall FROM c)
SELECT month, rows, tp, fp, fn, precision, recall,
       coalesce(2 * precision * recall / nullif(precision + recall, 0), 0.0) AS f1_score FROM pr"""
)

_CONTRIBUTIONS_CTE = (
    DESIGN_LONG_CTE
    + """,
contrib_long AS (
  SELECT l.customer_id, l.date, l.position, l.feature,
         p.coefficient * ((l.value - p.mean) / p.scale - p.background_mean) AS value
  FROM imputed_long l JOIN model_params p ON l.feature = p.feature WHERE l.split = 'test'),
base AS (SELECT max(intercept) + sum(coefficient * background_mean) AS shap_expected_value FROM model_params)"""
)

EXPLAIN_TEST_PREDICTIONS_SQL = (
    "WITH" + _CONTRIBUTIONS_CTE
    + "\nSELECT customer_id, date, "
    + ", ".join(f"max(value) FILTER (WHERE feature = '{f}') AS {f}" for f in MODEL_FEATURES)
    + ", (SELECT shap_expected_value FROM base) AS shap_expected_value"
    + " FROM contrib_long GROUP BY customer_id, date"
)

GLOBAL_FEATURE_IMPORTANCE_SQL = (
    "WITH" + _CONTRIBUTIONS_CTE
    + """,
agg AS (SELECT position, feature, avg(abs(value)) AS mean_abs, avg(value) AS mean_value
        FROM contrib_long GROUP BY position, feature)
SELECT CAST(row_number() OVER (ORDER BY mean_abs DESC, position) AS INTEGER) AS rank,
       position, feature, mean_abs, mean_value
FROM agg"""
)

TOP_RISK_CUSTOMERS_SQL = (
    "WITH" + _CURRENT_SCORES_CTE
    + """,
latest AS (
  SELECT customer_id, date, margin, CAST(margin > 0 AS INTEGER) AS predicted_churn FROM current_scores
  WHERE date = (SELECT max(date) FROM current_scores))
SELECT CAST(row_number() OVER (ORDER BY margin DESC, customer_id) AS INTEGER) AS rank,
       customer_id, date, margin, predicted_churn
FROM latest ORDER BY margin DESC, customer_id LIMIT 100"""
)

CAMPAIGN_GAINS_SQL = (
    "WITH" + _TEST_SCORES_CTE
    + """,
ranked AS (
  SELECT churn, CAST(ceil(10.0 * row_number() OVER (ORDER BY margin DESC, customer_id, date) / count(*) OVER ()) AS INTEGER) AS tenth
  FROM test_scores),
per_tenth AS (SELECT tenth, count(*) AS rows, count(*) FILTER (WHERE churn = 1) AS churners FROM ranked GROUP BY tenth)
SELECT *, churners / rows AS churn_share,
       sum(churners) OVER (ORDER BY tenth) / nullif(sum(churners) OVER (), 0) AS reached_share,
       (churners / rows) / nullif(sum(churners) OVER () / sum(rows) OVER (), 0) AS lift
FROM per_tenth"""
)

TOP_RISK_LIMIT = 100


def load_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """The saved model's rows, after checking features, order, scales and intercept."""
    params = read_model_params(spark, table_path(folder, MODEL_TABLE))
    LinearModel.from_params(params)
    return params.orderBy("position")


def current_scores(spark: SparkSession, folder: str, table: DataFrame | None = None) -> DataFrame:
    """Margin and prediction of every row of the feature table, imputed with the table's medians.

    ``table`` is the stored feature table if the caller has it already.
    """
    model = inputs.saved_model(spark, folder)
    table = table or inputs.stored(inputs.feature_table(spark, folder))
    meds = GroupMedians.collect(feature_medians(table))
    return score(impute(table, meds), model, keep=["customer_id", "date"])


def score_current_months(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """Score every customer-month with the saved model and write the predictions."""
    path = output_path or os.path.join(new_run_folder(spark, "score_current_months"), "predictions")
    return write_table(current_scores(spark, folder), path)


def score_with_training_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Score every customer-month, filling gaps with the model's stored medians.

    A row's score then depends on its own features only, not on its batch.
    """
    model = inputs.saved_model(spark, folder)
    meds = GroupMedians(None, {None: dict(zip(model.features, model.medians, strict=True))})
    table = inputs.feature_table(spark, folder)
    return score(impute(table, meds), model, keep=["customer_id", "date"])


def heldout_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Test split rows imputed with the test split's own medians and scored."""
    model = inputs.saved_model(spark, folder)
    test = design_stored(spark, folder).where(F.col("split") == churn.TEST)
    meds = GroupMedians.collect(feature_medians(test))
    imputed = impute(test, meds)
    return score(imputed, model, keep=["customer_id", "date", F.col("month").cast("int").alias("month"),
                                       "churn"])


def evaluate_saved_model(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """Precision, recall and F1 of the churn class on the test split, written as JSON."""
    metrics = binary_metrics(heldout_scores(spark, folder)).select("precision", "recall", "f1_score")
    path = output_path or os.path.join(new_run_folder(spark, "evaluate_saved_model"), "metrics")
    write_json_document(metrics, path)
    return spark.read.schema("precision double, recall double, f1_score double").json(path)


def confusion_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """The saved model's confusion matrix on the test split."""
    return confusion_counts(heldout_scores(spark, folder))


def metrics_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, precision, recall and F1 per month of the test split."""
    return binary_metrics(heldout_scores(spark, folder), ["month"]).select(
        "month", "rows", "tp", "fp", "fn", "precision", "recall", "f1_score"
    )


def campaign_gains(spark: SparkSession, folder: str, parts: int = 10) -> DataFrame:
    """Which share of the churners a campaign reaches if it contacts the riskiest tenth, two tenths and so on."""
    ranked = with_rank(heldout_scores(spark, folder), [F.desc("margin"), F.asc("customer_id"), F.asc("date")])
    n = ranked.count()
    # Whole numbers only: the rank times ten, divided by n and rounded up.
    tenth = F.expr(f"int((rank * {parts} + {n - 1}) div {max(n, 1)})")
    counts = ranked.groupBy(tenth.alias("tenth")).agg(F.count("*").alias("rows"), F.count_if(F.col("churn") == 1).alias("churners"))
    # At most ten rows from here on.
    total, so_far = Window.partitionBy(), Window.orderBy("tenth")
    churners = F.sum("churners").over(total)
    share = F.col("churners") / F.col("rows")
    return counts.select(
        "tenth", "rows", "churners", share.alias("churn_share"),
        F.try_divide(F.sum("churners").over(so_far), churners).alias("reached_share"),
        F.try_divide(share, churners / F.sum("rows").over(total)).alias("lift"))


def heldout_explanations(spark: SparkSession, folder: str) -> DataFrame:
    model = inputs.saved_model(spark, folder)
    test = design_stored(spark, folder).where(F.col("split") == churn.TEST)
    meds = GroupMedians.collect(feature_medians(test))
    return explain(impute(test, meds), model, keep=["customer_id", "date"])


def explain_test_predictions(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """Per-feature contributions and base value of each test prediction, written as a table."""
    path = output_path or os.path.join(new_run_folder(spark, "explain_test_predictions"), "attributions")
    return write_table(heldout_explanations(spark, folder), path)


def global_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Features ranked by mean absolute contribution over the test split."""
    long = melt_features(heldout_explanations(spark, folder))
    agg = long.groupBy("position", "feature").agg(
        F.avg(F.abs("value")).alias("mean_abs"), F.avg("value").alias("mean_value")
    )
    # One row per feature, so ranking them in a single partition is tiny.
    order = Window.orderBy(F.desc("mean_abs"), F.asc("position"))
    return agg.select(F.row_number().over(order).alias("rank"), "position", "feature", "mean_abs",
                      "mean_value")


def top_risk_customers(spark: SparkSession, folder: str, limit: int = TOP_RISK_LIMIT) -> DataFrame:
    """The customers with the largest margin at the latest date (a top-k report)."""
    latest = latest_rows(current_scores(spark, folder))
    top = latest.orderBy(F.desc("margin"), F.asc("customer_id")).limit(limit)
    order = Window.orderBy(F.desc("margin"), F.asc("customer_id"))
    return top.select(F.row_number().over(order).alias("rank"), "customer_id", "date", "margin",
                      "predicted_churn")

