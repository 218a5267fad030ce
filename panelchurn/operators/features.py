"""The 13 model features, built per customer from the clean panel.

Window frames count rows, not calendar months: a gap in a customer's history
is bridged, and a customer's first rows simply have fewer predecessors. Every
window is partitioned by customer, so one shuffle and one sort by
(customer_id, date) serve all nine window columns; per-customer windows
planned on top of them (first churn, last kept month) reuse that
partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelchurn.functions import encode_plan, tenure_months
from panelchurn.operators.price_index import join_price_index

# Columns that get lag, trailing-mean and trailing-slope features.
WINDOW_BASES = ("transaction_amount", "plan_type_encoded", "cpi")
LAG = "_lag_1m"
MEAN = "_mean_prev_3m"
SLOPE = "_slope_3m"
TRAILING_ROWS = 3

DIRECT_FEATURES = ("month", "months_since_issuing", "plan_type_encoded", "cpi")
WINDOW_FEATURES = tuple(f"{b}{s}" for b in WINDOW_BASES for s in (LAG, MEAN, SLOPE))
# The model's features, in model order; the order is part of a saved model.
MODEL_FEATURES = DIRECT_FEATURES + WINDOW_FEATURES

FEATURE_TABLE_COLUMNS = (
    "customer_id",
    "date",
    "issuing_date",
    "plan_type",
    "transaction_amount",
    "churn",
) + MODEL_FEATURES


def customer_order(key: str = "customer_id", order: str = "date") -> Window:
    """Rows of one customer, oldest first."""
    return Window.partitionBy(key).orderBy(order)


def add_direct_features(panel: DataFrame, index: DataFrame, series_id: str | None = None) -> DataFrame:
    """Month, tenure in months, plan code and the price index level."""
    with_codes = panel.withColumns(
        {
            "month": F.month("date"),
            "months_since_issuing": tenure_months("date", "issuing_date"),
            "plan_type_encoded": encode_plan("plan_type"),
        }
    )
    return join_price_index(with_codes, index, series_id)


def trailing_features(base: str, key: str = "customer_id", order: str = "date") -> dict[str, Column]:
    """Lag, mean and slope of ``base`` over the customer's preceding rows.

    * lag: the previous row's value.
    * mean: mean of the non-null values among the up to three previous rows.
    * slope: least-squares slope of the three previous values against 0, 1, 2,
      which is (newest - oldest) / 2; null unless all three exist and are non-null.
    """
    w = customer_order(key, order)
    frame = w.rowsBetween(-TRAILING_ROWS, -1)
    newest = F.lag(base, 1).over(w)
    oldest = F.lag(base, TRAILING_ROWS).over(w)
    return {
        f"{base}{LAG}": newest.cast("double"),
        f"{base}{MEAN}": F.avg(base).over(frame),
        f"{base}{SLOPE}": F.when(
            F.count(base).over(frame) == TRAILING_ROWS, (newest - oldest) / 2.0
        ).cast("double"),
    }


def trailing_of(base: str, previous: list[Column]) -> dict[str, Column]:
    """Lag, mean and slope of ``base`` from its values in the three previous rows, newest first."""
    count, total = F.lit(0), F.lit(0.0)
    for value in reversed(previous):
        count = count + value.isNotNull().cast("int")
        total = total + F.coalesce(value, F.lit(0.0))
    return {
        f"{base}{LAG}": previous[0],
        f"{base}{MEAN}": F.when(count > 0, total / count),
        f"{base}{SLOPE}": F.when(count == TRAILING_ROWS, (previous[0] - previous[-1]) / 2.0),
    }


def add_window_features(df: DataFrame, bases=WINDOW_BASES, key: str = "customer_id",
                        order: str = "date") -> DataFrame:
    """Add the lag, mean and slope columns for each base column."""
    cols: dict[str, Column] = {}
    for base in bases:
        cols.update(trailing_features(base, key, order))
    return df.withColumns(cols)


def build_features(panel: DataFrame, index: DataFrame, series_id: str | None = None) -> DataFrame:
    """Clean panel and cleaned price index to the feature table.

    One row per panel row, with the panel columns and the 13 model features.
    """
    direct = add_direct_features(panel, index, series_id)
    return add_window_features(direct).select(*FEATURE_TABLE_COLUMNS)
