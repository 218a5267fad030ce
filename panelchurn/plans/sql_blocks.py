"""Reusable pieces of the reference SQL (DuckDB dialect) that the tests run.

The reference SQL states what a job returns in plain set-oriented terms; the
tests run it over the same input tables and compare it with the Spark job.
"""

from __future__ import annotations

from panelchurn.operators.features import MODEL_FEATURES
from panelchurn.plans.feature_jobs import FEATURE_TABLE_CTE


def long_features(source: str, keys: str) -> str:
    """SELECT body turning ``source`` rows into (keys, position, feature, value) rows, nulls kept."""
    values = ", ".join(
        f"({i + 1}, '{f}', CAST({f} AS DOUBLE))" for i, f in enumerate(MODEL_FEATURES)
    )
    return (
        f"SELECT {keys}, position, feature, value FROM {source}, "
        f"LATERAL (VALUES {values}) AS t(position, feature, value)"
    )


SPLIT_ROWS_CTE = (
    FEATURE_TABLE_CTE
    + """,
first_churn AS (
  SELECT customer_id, min(date) FILTER (WHERE churn = 1) AS first_churn_date
  FROM feature_table GROUP BY customer_id),
kept AS (
  SELECT f.* FROM feature_table f JOIN first_churn c ON f.customer_id = c.customer_id
  WHERE f.churn IS NOT NULL
    AND ((f.churn = 0 AND (c.first_churn_date IS NULL OR f.date < c.first_churn_date))
         OR f.date = c.first_churn_date)),
split_rows AS (
  SELECT *, CASE WHEN (churn = 1 AND churn_month < 9) OR (churn = 0 AND month < 9)
                 THEN 'train' ELSE 'test' END AS split
  FROM (SELECT *, max(month) OVER (PARTITION BY customer_id) AS churn_month FROM kept))"""
)

DESIGN_LONG_CTE = (
    SPLIT_ROWS_CTE
    + ",\ndesign_long AS ("
    + long_features("split_rows", "customer_id, date, split, churn")
    + "),\nsplit_medians AS (SELECT split, feature, median(value) AS median FROM design_long"
    + " GROUP BY split, feature),\nimputed_long AS (SELECT d.customer_id, d.date, d.split, d.churn,"
    + " d.position, d.feature, coalesce(d.value, m.median) AS value FROM design_long d"
    + " JOIN split_medians m ON d.split = m.split AND d.feature = m.feature)"
)


def scored_long(source: str, keys: str) -> str:
    """SELECT body scoring imputed long rows with model_params: keys, margin."""
    return (
        f"SELECT {keys}, max(p.intercept) + sum(p.coefficient * ((l.value - p.mean) / p.scale)) AS margin "
        f"FROM {source} l JOIN model_params p ON l.feature = p.feature GROUP BY {keys}"
    )
