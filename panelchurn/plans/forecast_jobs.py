"""Jobs that roll the latest month forward and score the future months."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, StringType, StructField, StructType

from panelchurn.functions import customer_key_text
from panelchurn.operators import churn
from panelchurn.operators.features import FEATURE_TABLE_COLUMNS, MODEL_FEATURES, WINDOW_FEATURES, build_features
from panelchurn.operators.forecast import (
    HORIZONS,
    add_snapshot_lags,
    advance_snapshot,
    future_rows,
    latest_rows,
    panel_with_future,
    use_index_levels,
)
from panelchurn.operators.model import LinearModel, binary_metrics, score
from panelchurn.operators.panel import clean_panel
from panelchurn.operators.preprocess import GroupMedians, feature_medians, impute
from panelchurn.operators.price_index import clean_price_index
from panelchurn.plans import inputs
from panelchurn.plans.feature_jobs import FEATURE_TABLE_CTE
from panelchurn.plans.scoring_jobs import SCORE_CURRENT_MONTHS_SQL, current_scores
from panelchurn.plans.sql_blocks import SPLIT_ROWS_CTE, long_features, scored_long
from panelchurn.sources import (
    new_run_folder,
    read_csv_by_name,
    read_panel_csv,
    read_price_index_csv,
    write_csv,
    write_table,
)

SNAPSHOT_COLUMNS = (
    "customer_id", "date", "months_since_issuing", "transaction_amount", "plan_type_encoded", "cpi", "churn",
)
ADVANCED_COLUMNS = (
    "customer_id", "horizon", "date", "month", "months_since_issuing", "transaction_amount",
    "plan_type_encoded", "cpi", "churn",
)
PANEL_WITH_FUTURE_COLUMNS = (
    "customer_id", "date", "horizon", "months_since_issuing", "transaction_amount", "plan_type_encoded",
    "cpi",
) + WINDOW_FEATURES
FORECAST_COLUMNS = ("customer_id", "horizon", "date", "margin", "predicted_churn")

# Reference SQL (DuckDB dialect). It recomputes the windows over history plus
# future rows, an independent route to what the jobs derive from the snapshot.
_WINDOWS = """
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
           AS cpi_slope_3m"""

_ADVANCED_CTE = """
advanced AS (
  SELECT customer_id, h AS horizon,
         CAST(CASE h WHEN 1 THEN date + INTERVAL 1 MONTH
                     ELSE (date + INTERVAL 1 MONTH) + INTERVAL 1 MONTH END AS DATE) AS date,
         months_since_issuing + h AS months_since_issuing, transaction_amount, plan_type_encoded, cpi, churn
  FROM snapshot, (VALUES (1), (2)) t(h)),"""

_FUTURE_CTE = (
    FEATURE_TABLE_CTE
    + """,
snapshot AS (SELECT * FROM feature_table WHERE date = (SELECT max(date) FROM feature_table)),"""
    + _ADVANCED_CTE
    + """
both_rows AS (
  SELECT customer_id, date, 0 AS horizon, months_since_issuing, transaction_amount, plan_type_encoded,
         cpi, churn FROM feature_table
  UNION ALL
  SELECT customer_id, date, horizon, months_since_issuing, transaction_amount, plan_type_encoded,
         cpi, churn FROM advanced),
with_future AS (
  SELECT customer_id, date, horizon, months_since_issuing, transaction_amount, plan_type_encoded, cpi,"""
    + _WINDOWS
    + """
  FROM both_rows
  WINDOW w AS (PARTITION BY customer_id ORDER BY date),
         w3 AS (PARTITION BY customer_id ORDER BY date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING))"""
)

LATEST_SNAPSHOT_SQL = (
    "WITH" + FEATURE_TABLE_CTE
    + "\nSELECT " + ", ".join(SNAPSHOT_COLUMNS)
    + " FROM feature_table WHERE date = (SELECT max(date) FROM feature_table)"
)

ADVANCE_SNAPSHOT_MONTH_SQL = (
    "WITH" + _FUTURE_CTE
    + "\nSELECT customer_id, horizon, date, CAST(month(date) AS INTEGER) AS month, months_since_issuing,"
    + " transaction_amount, plan_type_encoded, cpi, churn FROM advanced"
)

PANEL_WITH_FUTURE_ROWS_SQL = "WITH" + _FUTURE_CTE + "\nSELECT * FROM with_future"


def _forecast_sql(stale: bool, extra: str = "") -> str:
    if stale:
        prev = ", ".join(f"lag({f}) OVER w AS {f}" for f in WINDOW_FEATURES)
        rows = (
            f"stale AS (SELECT customer_id, date, horizon, months_since_issuing, plan_type_encoded, cpi, {prev}"
            " FROM with_future WINDOW w AS (PARTITION BY customer_id ORDER BY date)),"
            "\nfuture AS (SELECT *, CAST(month(date) AS INTEGER) AS month FROM stale WHERE horizon > 0)"
        )
    else:
        rows = "future AS (SELECT *, CAST(month(date) AS INTEGER) AS month FROM with_future WHERE horizon > 0)"
    return (
        "WITH" + _FUTURE_CTE + ",\n" + rows
        + ",\nfuture_long AS (" + long_features("future", "customer_id, horizon, date") + "),"
        + "\nhorizon_medians AS (SELECT horizon, feature, median(value) AS median FROM future_long"
        + " GROUP BY horizon, feature),"
        + "\nfilled AS (SELECT l.customer_id, l.horizon, l.date, l.feature, coalesce(l.value, m.median) AS value"
        + " FROM future_long l JOIN horizon_medians m ON l.horizon = m.horizon AND l.feature = m.feature),"
        + "\nscores AS (" + scored_long("filled", "l.customer_id, l.horizon, l.date") + ")"
        + f"\nSELECT CAST(customer_id AS VARCHAR) AS customer_id, horizon, date, {extra}margin,"
        + " CAST(margin > 0 AS INTEGER) AS predicted_churn FROM scores"
    )


FORECAST_FUTURE_MONTHS_SQL = _forecast_sql(stale=False)
FORECAST_STALE_FEATURES_SQL = _forecast_sql(stale=True)

# As the forecast, but the future rows take the index level of their own month where there is one.
FORECAST_WITH_INDEX_LEVELS_SQL = _forecast_sql(
    False, "(SELECT cpi FROM future f WHERE f.customer_id = scores.customer_id AND f.horizon = scores.horizon) AS cpi, "
).replace(_ADVANCED_CTE, _ADVANCED_CTE.replace("advanced AS", "copied AS") + """
leveled AS (
  SELECT c.*, i.value AS level FROM copied c
  LEFT JOIN index_levels i ON i.year = year(c.date) AND i.month = month(c.date)),
advanced AS (
  SELECT a.customer_id, a.horizon, a.date, a.months_since_issuing, a.transaction_amount, a.plan_type_encoded,
         coalesce(a.level, CASE a.horizon WHEN 2 THEN b.level END, a.cpi) AS cpi, a.churn
  FROM leveled a JOIN leveled b ON a.customer_id = b.customer_id AND b.horizon = 1),""")

# Future rows expected to churn at the first horizon, with the three traits that add most to the margin.
RETENTION_LIST_SQL = (
    _forecast_sql(False).rpartition("\nSELECT CAST(customer_id AS VARCHAR)")[0]
    + """,
reasons AS (
  SELECT l.customer_id, l.date, s.margin, l.feature, o.value AS feature_value,
         p.coefficient * ((l.value - p.mean) / p.scale - p.background_mean) AS contribution, p.position
  FROM filled l JOIN model_params p ON l.feature = p.feature
  JOIN scores s ON s.customer_id = l.customer_id AND s.horizon = l.horizon
  JOIN future_long o ON o.customer_id = l.customer_id AND o.horizon = l.horizon AND o.feature = l.feature
  JOIN snapshot n ON n.customer_id = l.customer_id
  WHERE l.horizon = 1 AND s.margin > 0 AND n.churn IS DISTINCT FROM 1
    AND l.feature <> 'month' AND NOT starts_with(l.feature, 'cpi'))
SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS reason, date, margin, feature, feature_value, contribution
FROM reasons
WINDOW w AS (PARTITION BY customer_id ORDER BY contribution DESC, position)
QUALIFY row_number() OVER w <= 3"""
)

# Every date in turn is the last one known; windows look back only, so the whole table's features serve all of them.
FORECAST_BACKTEST_SQL = (
    "WITH" + SPLIT_ROWS_CTE
    + """,
origins AS (SELECT DISTINCT date AS origin_date FROM feature_table),
steps AS (SELECT o.origin_date, f.customer_id, h AS horizon,
         CAST(CASE h WHEN 0 THEN f.date WHEN 1 THEN f.date + INTERVAL 1 MONTH
                     ELSE (f.date + INTERVAL 1 MONTH) + INTERVAL 1 MONTH END AS DATE) AS date,
         f.months_since_issuing + h AS months_since_issuing, f.transaction_amount, f.plan_type_encoded, f.cpi
  FROM origins o JOIN feature_table f ON f.date <= o.origin_date, (VALUES (0), (1), (2)) t(h)
  WHERE h = 0 OR f.date = o.origin_date),
with_future AS (
  SELECT origin_date, customer_id, date, horizon, months_since_issuing, plan_type_encoded, cpi,"""
    + _WINDOWS
    + """
  FROM steps
  WINDOW w AS (PARTITION BY origin_date, customer_id ORDER BY date),
         w3 AS (PARTITION BY origin_date, customer_id ORDER BY date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)),
future AS (SELECT *, month(date) AS month FROM with_future WHERE horizon > 0),
future_long AS (""" + long_features("future", "origin_date, customer_id, horizon, date") + """),
medians AS (SELECT origin_date, horizon, feature, median(value) AS median FROM future_long GROUP BY ALL),
usable AS (SELECT origin_date, horizon FROM medians GROUP BY ALL HAVING count(median) = count(*)),
filled AS (
  SELECT l.origin_date, l.customer_id, l.horizon, l.date, l.feature, coalesce(l.value, m.median) AS value
  FROM future_long l JOIN medians m ON l.origin_date = m.origin_date AND l.horizon = m.horizon AND l.feature = m.feature
  JOIN usable u ON u.origin_date = l.origin_date AND u.horizon = l.horizon),
scores AS (""" + scored_long("filled", "l.origin_date, l.customer_id, l.horizon, l.date") + """),
c AS (
  SELECT s.origin_date, s.horizon, s.date, count(*) AS customers,
         count(*) FILTER (WHERE k.churn = 1 AND s.margin > 0) AS tp,
         count(*) FILTER (WHERE k.churn = 0 AND s.margin > 0) AS fp,
         count(*) FILTER (WHERE k.churn = 1 AND s.margin <= 0) AS fn
  FROM scores s JOIN kept k ON k.customer_id = s.customer_id AND k.date = s.date GROUP BY ALL),
pr AS (SELECT *, coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision,
              coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall FROM c)
SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0.0) AS f1_score FROM pr"""
)

RUN_INFERENCE_SQL = (
    "SELECT CAST(customer_id AS VARCHAR) AS customer_id, date, 0 AS horizon, margin, predicted_churn FROM ("
    + SCORE_CURRENT_MONTHS_SQL
    + ")\nUNION ALL\nSELECT customer_id, date, horizon, margin, predicted_churn FROM ("
    + FORECAST_FUTURE_MONTHS_SQL
    + ")"
)

FORECAST_RISK_BY_HORIZON_SQL = (
    "WITH f AS (" + FORECAST_FUTURE_MONTHS_SQL + ")"
    + """
SELECT horizon, min(date) AS date, count(*) AS customers,
       count(*) FILTER (WHERE predicted_churn = 1) AS predicted_churners,
       count(*) FILTER (WHERE predicted_churn = 1) / count(*) AS share
FROM f GROUP BY horizon"""
)


def lagged_features(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table with the lags that future rows need, stored; one shuffle by customer serves both."""
    return inputs.stored(add_snapshot_lags(inputs.feature_table(spark, folder)))


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows at the latest date of the whole panel."""
    return latest_rows(inputs.stored(inputs.feature_table(spark, folder))).select(*SNAPSHOT_COLUMNS)


def advance_snapshot_month(spark: SparkSession, folder: str, horizons: int = HORIZONS) -> DataFrame:
    """Snapshot rows moved one and two single calendar months forward."""
    snapshot = latest_rows(inputs.stored(inputs.feature_table(spark, folder)))
    return advance_snapshot(snapshot, horizons).select(*ADVANCED_COLUMNS)


def panel_with_future_rows(spark: SparkSession, folder: str, horizons: int = HORIZONS) -> DataFrame:
    """History and future rows together, window features consistent across both."""
    table = lagged_features(spark, folder)
    return panel_with_future(table, horizons).select(*PANEL_WITH_FUTURE_COLUMNS)


def forecast_scores(spark: SparkSession, folder: str, horizons: int = HORIZONS,
                    stale: bool = False, table: DataFrame | None = None) -> DataFrame:
    """Scored future rows; each horizon is imputed with its own exact medians.

    ``table`` is the result of ``lagged_features`` if the caller has it already.
    """
    model = inputs.saved_model(spark, folder)
    table = table or lagged_features(spark, folder)
    future = inputs.stored(
        future_rows(latest_rows(table), horizons, stale).select(
            "customer_id", "horizon", "date", *MODEL_FEATURES
        )
    )
    meds = GroupMedians.collect(feature_medians(future, ["horizon"]), "horizon")
    scored = score(impute(future, meds), model, keep=["customer_id", "horizon", "date"])
    return scored.select(
        customer_key_text("customer_id").alias("customer_id"), "horizon", "date", "margin", "predicted_churn"
    )


def forecast_future_months(spark: SparkSession, folder: str, output_path: str | None = None,
                           horizons: int = HORIZONS) -> DataFrame:
    """Score the next months of every customer present at the latest date; written as a table."""
    path = output_path or os.path.join(new_run_folder(spark, "forecast_future_months"), "future")
    return write_table(forecast_scores(spark, folder, horizons), path)


def forecast_stale_features(spark: SparkSession, folder: str, horizons: int = HORIZONS) -> DataFrame:
    """Forecast where each future month carries the previous month's window features."""
    return forecast_scores(spark, folder, horizons, stale=True)


def predict_beside(rows: DataFrame, model: LinearModel, group: str | None = None) -> DataFrame:
    """``rows`` with margin and prediction added; their features stay as they are, gaps included.

    Gaps count as the median of the rows, or of their own ``group``.
    """
    groups = [group] if group else []
    meds = GroupMedians.collect(feature_medians(rows, groups), group)
    whole = rows.select(F.struct("*").alias("row"), *groups, *MODEL_FEATURES)
    return score(impute(whole, meds), model, keep=["row"]).select("row.*", "margin", "predicted_churn")


def forecast_with_index_levels(spark: SparkSession, folder: str, output_path: str | None = None,
                               horizons: int = HORIZONS) -> DataFrame:
    """The forecast with each future month's published index level, where there is one; written as a table."""
    future = future_rows(latest_rows(lagged_features(spark, folder)), horizons)
    future = inputs.stored(use_index_levels(future, inputs.clean_index(spark, folder), horizons))
    scored = predict_beside(future, inputs.saved_model(spark, folder), "horizon").select(
        customer_key_text("customer_id").alias("customer_id"), "horizon", "date", "cpi", "margin", "predicted_churn")
    path = output_path or os.path.join(new_run_folder(spark, "forecast_with_index_levels"), "future")
    return write_table(scored, path)


def retention_list(spark: SparkSession, folder: str, reasons: int = 3) -> DataFrame:
    """Customers expected to churn next month, each with the own traits that raise the risk most.

    Month and index level are nearly the same for everyone and no reasons.
    Customers who have churned already are left out.
    """
    model = inputs.saved_model(spark, folder)
    future = inputs.stored(future_rows(latest_rows(lagged_features(spark, folder)), 1))
    meds = GroupMedians.collect(feature_medians(future))
    own = F.struct(*(F.col(f).cast("double").alias(f) for f in MODEL_FEATURES)).alias("own")
    filled = impute(future.select("customer_id", "date", "churn", own, *MODEL_FEATURES), meds)
    # Sorting puts the largest contribution first, and the smaller position on a tie.
    traits = F.sort_array(F.array(*(
        F.struct((-contribution).alias("order"), F.lit(i).alias("position"), F.lit(f).alias("feature"),
                 F.col(f"own.{f}").alias("feature_value"), contribution.alias("contribution"))
        for i, (f, contribution) in enumerate(model.contributions().items()) if f != "month" and not f.startswith("cpi"))))
    scored = score(filled, model, keep=["customer_id", "date", "churn", traits.alias("traits")])
    listed = scored.where((F.col("predicted_churn") == 1) & ~F.col("churn").eqNullSafe(1))
    return listed.select("customer_id", "date", "margin", F.posexplode(F.slice("traits", 1, reasons)).alias("place", "trait")).select(
        "customer_id", (F.col("place") + 1).alias("reason"), "date", "margin", "trait.feature", "trait.feature_value", "trait.contribution")


def forecast_backtest(spark: SparkSession, folder: str, horizons: int = HORIZONS) -> DataFrame:
    """How the forecast from every past date compares with what happened.

    Features look back only, so each row of the table serves as the snapshot of
    its own date, and one plan makes the forecasts of all dates.
    """
    table = lagged_features(spark, folder)
    future = future_rows(table.withColumn("origin_date", F.col("date")), horizons)
    future = inputs.stored(future.select("origin_date", "customer_id", "horizon", "date", *MODEL_FEATURES))
    pair = ["origin_date", "horizon"]
    medians = feature_medians(future, pair).groupBy(*pair).pivot("feature", list(MODEL_FEATURES)).agg(F.first("median"))
    # Two rows per date; a pair of date and horizon that has no value of some feature can't be scored.
    usable = medians.dropna().select(*pair, *(F.col(f).alias(f"_{f}") for f in MODEL_FEATURES))
    filled = future.join(F.broadcast(usable), pair).withColumns({f: F.coalesce(F.col(f).cast("double"), F.col(f"_{f}")) for f in MODEL_FEATURES})
    scored = score(filled, inputs.saved_model(spark, folder), keep=["customer_id", *pair, "date"])
    outcomes = churn.keep_first_churn(table).select("customer_id", "date", "churn")
    return binary_metrics(scored.join(outcomes, ["customer_id", "date"]), [*pair, "date"]).select(
        *pair, "date", F.col("rows").alias("customers"), "tp", "fp", "fn", "precision", "recall", "f1_score")


_CSV_TYPES = {
    "customer_id": StringType(), "date": DateType(), "issuing_date": DateType(), "plan_type": StringType(),
    **dict.fromkeys(("horizon", "churn", "month", "months_since_issuing", "predicted_churn"), IntegerType()),
}
#: The columns of a prediction in a CSV file; those without a type above are doubles.
CSV_OUTPUT = StructType([
    StructField(c, _CSV_TYPES.get(c, DoubleType()))
    for c in ("customer_id", "date", "horizon", *FEATURE_TABLE_COLUMNS[2:], "margin", "predicted_churn")
])


def csv_inference(spark: SparkSession, panel_csv: str, index_csv: str, model: LinearModel, output_folder: str,
                  horizons: int = HORIZONS) -> DataFrame:
    """From CSV feeds to CSV files: features, and current and future predictions next to their features.

    Writes ``features``, ``current`` and ``future`` under ``output_folder`` and
    returns the predictions as read back from there. A column missing from a
    feed is an error that names it.
    """
    raw, index = read_panel_csv(spark, panel_csv), read_price_index_csv(spark, index_csv)
    table = inputs.stored_table(add_snapshot_lags(build_features(clean_panel(raw), clean_price_index(index))))
    write_csv(table.select(*FEATURE_TABLE_COLUMNS), os.path.join(output_folder, "features"))
    future = inputs.stored_table(future_rows(latest_rows(table), horizons))
    for name, rows in (("current", table.withColumn("horizon", F.lit(0))), ("future", future)):
        predicted = predict_beside(rows, model, "horizon").withColumn("customer_id", customer_key_text("customer_id"))
        write_csv(predicted.select(*CSV_OUTPUT.names), os.path.join(output_folder, name))
    current, ahead = (read_csv_by_name(spark, os.path.join(output_folder, name), CSV_OUTPUT) for name in ("current", "future"))
    return current.unionByName(ahead)


def forecast_risk_by_horizon(spark: SparkSession, folder: str, horizons: int = HORIZONS) -> DataFrame:
    """Customers and expected churners per future month."""
    scored = forecast_scores(spark, folder, horizons)
    return scored.groupBy("horizon").agg(
        F.min("date").alias("date"),
        F.count("*").alias("customers"),
        F.count_if(F.col("predicted_churn") == 1).alias("predicted_churners"),
    ).withColumn("share", F.col("predicted_churners") / F.col("customers"))


def run_inference(spark: SparkSession, folder: str, output_folder: str | None = None,
                  horizons: int = HORIZONS) -> DataFrame:
    """Validate the saved model, score current months and forecast ahead; write both outputs."""
    inputs.saved_model(spark, folder)
    out = output_folder or new_run_folder(spark, "run_inference")
    table = lagged_features(spark, folder)
    current = write_table(current_scores(spark, folder, table), os.path.join(out, "current"))
    future = write_table(forecast_scores(spark, folder, horizons, table=table), os.path.join(out, "future"))
    current_rows = current.select(
        customer_key_text("customer_id").alias("customer_id"), "date", F.lit(0).alias("horizon"), "margin",
        "predicted_churn",
    )
    return current_rows.unionByName(future.select("customer_id", "date", "horizon", "margin",
                                                  "predicted_churn"))
