"""Descriptive reports over the clean panel: churn rates, cohorts, spend and gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelchurn.functions import month_start, safe_ratio
from panelchurn.operators.medians import exact_medians
from panelchurn.plans import inputs
from panelchurn.functions import encode_plan
from panelchurn.operators import churn
from panelchurn.operators import panel as panel_ops
from panelchurn.plans.cleaning import CHECKED_LINES_CTE, CLEAN_PANEL_CTE
from panelchurn.plans.sql_blocks import SPLIT_ROWS_CTE

# Reference SQL (DuckDB dialect) for the reports.
MONTHLY_CHURN_RATE_SQL = (
    "WITH" + CLEAN_PANEL_CTE
    + """,
firsts AS (SELECT customer_id, date_trunc('month', min(date) FILTER (WHERE churn = 1)) AS m
           FROM clean_panel GROUP BY customer_id),
active AS (SELECT date_trunc('month', date) AS m, count(DISTINCT customer_id) AS customers
           FROM clean_panel GROUP BY 1)
SELECT CAST(a.m AS DATE) AS month_start, a.customers,
       (SELECT count(*) FROM firsts f WHERE f.m = a.m) AS first_churns,
       (SELECT count(*) FROM firsts f WHERE f.m = a.m) / a.customers AS churn_rate
FROM active a"""
)

CUSTOMER_SUMMARY_SQL = (
    "WITH" + CLEAN_PANEL_CTE
    + """
SELECT customer_id, min(date) AS first_date, max(date) AS last_date, count(*) AS months,
       bool_or(coalesce(churn = 1, false)) AS churned,
       min(date) FILTER (WHERE churn = 1) AS first_churn_date,
       avg(transaction_amount) AS mean_amount,
       arg_max_null(plan_type, date) AS last_plan_type
FROM clean_panel GROUP BY customer_id"""
)

HISTORY_GAPS_SQL = (
    "WITH" + CLEAN_PANEL_CTE
    + """,
months AS (SELECT DISTINCT customer_id, year(date) * 12 + month(date) AS k FROM clean_panel),
steps AS (SELECT customer_id, k, k - lag(k) OVER (PARTITION BY customer_id ORDER BY k) - 1 AS gap FROM months),
per AS (SELECT customer_id, max(k) - min(k) + 1 - count(*) AS missing_months,
               coalesce(max(gap), 0) AS longest_gap FROM steps GROUP BY customer_id)
SELECT customer_id, CAST(missing_months AS INTEGER) AS missing_months,
       CAST(longest_gap AS INTEGER) AS longest_gap
FROM per WHERE missing_months > 0"""
)

COHORT_CHURN_BY_ISSUE_YEAR_SQL = (
    "WITH" + CLEAN_PANEL_CTE
    + """,
per AS (SELECT customer_id, year(arg_max_null(issuing_date, date)) AS issue_year,
               bool_or(coalesce(churn = 1, false)) AS churned
        FROM clean_panel GROUP BY customer_id)
SELECT CAST(issue_year AS INTEGER) AS issue_year, count(*) AS customers,
       count(*) FILTER (WHERE churned) AS churned,
       count(*) FILTER (WHERE churned) / count(*) AS churn_share
FROM per GROUP BY issue_year"""
)

CHURN_RATE_BY_PLAN_SQL = (
    "WITH" + CLEAN_PANEL_CTE
    + """,
coded AS (
  SELECT *, CASE plan_type WHEN 'Basic' THEN 1 WHEN 'Standard' THEN 2 WHEN 'Premium' THEN 3 END AS plan_code,
         min(date) FILTER (WHERE churn = 1) OVER (PARTITION BY customer_id) AS first_churn_date
  FROM clean_panel)
SELECT CAST(date_trunc('month', date) AS DATE) AS month_start, plan_code,
       count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) FILTER (WHERE date = first_churn_date) AS first_churns,
       count(DISTINCT customer_id) FILTER (WHERE date = first_churn_date) / count(DISTINCT customer_id)
         AS churn_rate
FROM coded GROUP BY 1, 2"""
)

REJECTION_SUMMARY_SQL = (
    "WITH" + CHECKED_LINES_CTE
    + """
SELECT reason, count(*) AS lines, count(DISTINCT record_id) AS distinct_lines,
       count(*) / (SELECT count(*) FROM checked_lines) AS share
FROM checked_lines WHERE reason IS NOT NULL GROUP BY reason"""
)

SURVIVAL_BY_TENURE_SQL = (
    "WITH" + SPLIT_ROWS_CTE
    + """,
c AS (SELECT months_since_issuing, count(*) AS at_risk, count(*) FILTER (WHERE churn = 1) AS churned
      FROM kept WHERE months_since_issuing IS NOT NULL GROUP BY 1)
SELECT *, churned / at_risk AS hazard,
       product(1 - churned / at_risk) OVER (ORDER BY months_since_issuing) AS survival FROM c"""
)

MONTHLY_AMOUNT_PROFILE_SQL = (
    "WITH" + CLEAN_PANEL_CTE
    + """
SELECT CAST(date_trunc('month', date) AS DATE) AS month_start, count(*) AS rows,
       count(*) FILTER (WHERE transaction_amount IS NULL) AS null_amounts,
       count(*) FILTER (WHERE transaction_amount < 0) AS negative_amounts,
       median(transaction_amount) AS median_amount, avg(transaction_amount) AS mean_amount
FROM clean_panel GROUP BY 1"""
)


def monthly_churn_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: active customers, first-time churners and their share."""
    panel = inputs.stored(inputs.clean_panel(spark, folder).select("customer_id", "date", "churn"))
    active = panel.groupBy(month_start("date").alias("month_start")).agg(
        F.count_distinct("customer_id").alias("customers")
    )
    firsts = (
        panel.groupBy("customer_id")
        .agg(F.min(F.when(F.col("churn") == 1, F.col("date"))).alias("first_churn_date"))
        .where(F.col("first_churn_date").isNotNull())
        .groupBy(month_start("first_churn_date").alias("month_start"))
        .agg(F.count("*").alias("first_churns"))
    )
    joined = active.join(firsts, "month_start", "left")
    return joined.select(
        "month_start",
        "customers",
        F.coalesce("first_churns", F.lit(0)).cast("bigint").alias("first_churns"),
        safe_ratio(F.coalesce("first_churns", F.lit(0)), "customers").alias("churn_rate"),
    )


def customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One profile row per customer: span, months, churn, mean spend, last plan."""
    panel = inputs.clean_panel(spark, folder)
    is_churn = F.col("churn") == 1
    return panel.groupBy("customer_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("*").alias("months"),
        F.coalesce(F.bool_or(is_churn), F.lit(False)).alias("churned"),
        F.min(F.when(is_churn, F.col("date"))).alias("first_churn_date"),
        F.avg("transaction_amount").alias("mean_amount"),
        F.max_by("plan_type", "date").alias("last_plan_type"),
    )


def history_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose history skips calendar months, with the longest skipped run."""
    panel = inputs.clean_panel(spark, folder)
    months = panel.select(
        "customer_id", (F.year("date") * 12 + F.month("date")).alias("k")
    ).distinct()
    w = Window.partitionBy("customer_id").orderBy("k")
    steps = months.withColumn("gap", F.col("k") - F.lag("k").over(w) - 1)
    per = steps.groupBy("customer_id").agg(
        (F.max("k") - F.min("k") + 1 - F.count("*")).cast("int").alias("missing_months"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("int").alias("longest_gap"),
    )
    return per.where(F.col("missing_months") > 0)


def cohort_churn_by_issue_year(spark: SparkSession, folder: str) -> DataFrame:
    """Share of customers who ever churn, by the year their account was opened."""
    panel = inputs.clean_panel(spark, folder)
    per_customer = panel.groupBy("customer_id").agg(
        F.year(F.max_by("issuing_date", "date")).alias("issue_year"),
        F.coalesce(F.bool_or(F.col("churn") == 1), F.lit(False)).alias("churned"),
    )
    return per_customer.groupBy("issue_year").agg(
        F.count("*").alias("customers"),
        F.count_if("churned").alias("churned"),
    ).withColumn("churn_share", F.col("churned") / F.col("customers"))


def monthly_amount_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per statement month: rows, missing and negative amounts, median and mean spend."""
    panel = inputs.stored(
        inputs.clean_panel(spark, folder).select(month_start("date").alias("month_start"), "transaction_amount")
    )
    counts = panel.groupBy("month_start").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("transaction_amount").isNull()).alias("null_amounts"),
        F.count_if(F.col("transaction_amount") < 0).alias("negative_amounts"),
        F.avg("transaction_amount").alias("mean_amount"),
    )
    medians = exact_medians(panel, ["transaction_amount"], ["month_start"]).select(
        "month_start", F.col("median").alias("median_amount")
    )
    return counts.join(F.broadcast(medians), "month_start").select(
        "month_start", "rows", "null_amounts", "negative_amounts", "median_amount", "mean_amount"
    )


def survival_by_tenure(spark: SparkSession, folder: str) -> DataFrame:
    """Share of customers still active after each number of months since their account was opened.

    A product-limit estimate: a customer counts only at the tenures where it has
    a row up to its first churn, so late entries and early ends don't bias it.
    """
    return survival(churn.keep_first_churn(inputs.feature_table(spark, folder)))


def survival(kept: DataFrame) -> DataFrame:
    """The estimate over rows cut at each customer's first churn."""
    counts = kept.where(F.col("months_since_issuing").isNotNull()).groupBy("months_since_issuing").agg(
        F.count("*").alias("at_risk"), F.count_if(F.col("churn") == 1).alias("churned"))
    # One row per tenure, so the running product over all of them is small.
    hazard = F.col("churned") / F.col("at_risk")
    return counts.withColumn("hazard", hazard).withColumn(
        "survival", F.product(1 - F.col("hazard")).over(Window.orderBy("months_since_issuing")))


def churn_rate_by_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Per month and plan code: active customers, first-time churners and their share.

    A churner counts under the plan of its first churn row; a plan text that
    is not a known tier counts under a null code.
    """
    coded = inputs.clean_panel(spark, folder).select(
        "customer_id", "date", "churn", month_start("date").alias("month_start"), encode_plan("plan_type").cast("int").alias("plan_code"))
    # One sort by customer serves both marks, so no task has to remember the customers that it has counted.
    rows = Window.partitionBy("customer_id").orderBy("month_start", "plan_code", "date")
    whole = rows.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    group = F.struct("month_start", "plan_code")
    marked = coded.select(
        "month_start", "plan_code",
        (~F.lag(group).over(rows).eqNullSafe(group)).alias("new"),
        (F.col("date") == F.min(F.when(F.col("churn") == 1, F.col("date"))).over(whole)).alias("first_churn"),
    )
    counts = marked.groupBy("month_start", "plan_code").agg(
        F.count_if("new").alias("customers"), F.count_if("first_churn").alias("first_churns"))
    return counts.withColumn("churn_rate", F.col("first_churns") / F.col("customers"))


def rejection_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected feed lines per reason: lines, distinct lines and share of all lines."""
    checked = panel_ops.check_rows(inputs.raw_panel(spark, folder))
    per_reason = checked.groupBy("reason").agg(
        F.count("*").alias("lines"), F.count_distinct("record_id").alias("distinct_lines")
    )
    # One row per reason plus the valid lines: a handful of rows.
    total = F.sum("lines").over(Window.partitionBy())
    return per_reason.withColumn("share", F.col("lines") / total).where(F.col("reason").isNotNull())
