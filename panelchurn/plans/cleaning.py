"""Jobs that validate, parse and clean the raw feeds.

Each job takes the Spark session and a folder holding the input tables and
returns a DataFrame. Jobs that must persist a table also write it, under a
fresh folder of the session's shared checkpoint location unless a location
is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelchurn.functions import customer_key_text as key_text
from panelchurn.functions import encode_plan, parse_ymd, tenure_months
from panelchurn.operators import panel, price_index
from panelchurn.plans import inputs
from panelchurn.sources import new_run_folder, write_sorted, write_table

# Reference SQL (DuckDB dialect) over the raw tables, used by the tests to
# check the Spark jobs. CHECKED_LINES_CTE and CLEAN_PANEL_CTE are shared
# building blocks; each *_SQL constant is a complete query.
CHECKED_LINES_CTE = """
checked_lines AS (
  SELECT *,
    CASE WHEN customer_id IS NULL THEN 'null_customer'
         WHEN date_value IS NULL THEN 'bad_date'
         WHEN issuing_date IS NOT NULL AND issuing_value IS NULL THEN 'bad_issuing_date'
    END AS reason
  FROM (
    SELECT *,
      CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
           THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date_value,
      CASE WHEN regexp_full_match(issuing_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
           THEN CAST(try_strptime(issuing_date, '%Y-%m-%d') AS DATE) END AS issuing_value
    FROM customer_months))"""

CLEAN_PANEL_CTE = (
    CHECKED_LINES_CTE
    + """,
clean_panel AS (
  SELECT customer_id, date_value AS date, issuing_value AS issuing_date, plan_type,
         CASE WHEN isnan(transaction_amount) THEN NULL ELSE transaction_amount END AS transaction_amount,
         churn, record_id, loaded_at
  FROM checked_lines
  WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id, date_value
                             ORDER BY loaded_at DESC, record_id DESC) = 1)"""
)

PANEL_ROW_CHECKS_SQL = (
    "WITH" + CHECKED_LINES_CTE + "\nSELECT record_id, customer_id, date_value, reason FROM checked_lines"
)

CLEAN_PANEL_SQL = "WITH" + CLEAN_PANEL_CTE + "\nSELECT * FROM clean_panel"

PARSE_PANEL_DATES_SQL = (
    "WITH" + CHECKED_LINES_CTE
    + "\nSELECT DISTINCT record_id, date_value, issuing_value FROM checked_lines"
)

CLEAN_PRICE_INDEX_SQL = """
SELECT DISTINCT series_id, year, CAST(substr(period, 2) AS INTEGER) AS month, value
FROM price_index
WHERE regexp_full_match(period, 'M(0[1-9]|1[0-2])')"""

PARSE_INDEX_PERIOD_SQL = """
SELECT series_id, year, period, TRY_CAST(regexp_extract(period, '^M([0-9]+)$', 1) AS INTEGER) AS month_number
FROM price_index"""

DUPLICATE_KEY_REPORT_SQL = (
    "WITH" + CHECKED_LINES_CTE
    + """
SELECT customer_id, date_value AS date,
       count(DISTINCT record_id) AS lines,
       count(DISTINCT CASE WHEN NOT isnan(transaction_amount) THEN transaction_amount END) AS distinct_amounts,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM checked_lines WHERE reason IS NULL
GROUP BY customer_id, date_value
HAVING count(DISTINCT record_id) >= 2"""
)

LATE_LOAD_REPORT_SQL = (
    "WITH" + CHECKED_LINES_CTE
    + """,
lines AS (
  SELECT DISTINCT record_id, date_trunc('month', date_value) AS month_start, loaded_at
  FROM checked_lines WHERE reason IS NULL)
SELECT CAST(month_start AS DATE) AS month_start, count(*) AS lines,
       count(*) FILTER (WHERE loaded_at >= month_start + INTERVAL 2 MONTH) AS late_lines,
       CAST(max(date_diff('day', CAST(month_start + INTERVAL 1 MONTH AS DATE), CAST(loaded_at AS DATE))) AS INTEGER)
         AS max_delay_days
FROM lines GROUP BY month_start"""
)

ENCODE_PLAN_TYPE_SQL = """
SELECT plan_type,
       CASE plan_type WHEN 'Basic' THEN 1.0 WHEN 'Standard' THEN 2.0 WHEN 'Premium' THEN 3.0 END
         AS plan_type_encoded,
       count(*) AS lines
FROM customer_months GROUP BY plan_type"""

CUSTOMER_KEY_TEXT_SQL = (
    "WITH" + CLEAN_PANEL_CTE
    + "\nSELECT DISTINCT customer_id, CAST(customer_id AS VARCHAR) AS customer_key FROM clean_panel"
)

MONTH_OF_YEAR_SQL = (
    "WITH" + CLEAN_PANEL_CTE + "\nSELECT customer_id, date, CAST(month(date) AS INTEGER) AS month FROM clean_panel"
)

TENURE_MONTHS_SQL = (
    "WITH" + CLEAN_PANEL_CTE
    + """
SELECT customer_id, date,
       CAST((year(date) - year(issuing_date)) * 12 + month(date) - month(issuing_date) AS INTEGER)
         AS months_since_issuing
FROM clean_panel"""
)


def panel_row_checks(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """Validate every raw panel line and give it a rejection reason.

    One row per line (copies kept). Rejected lines, with all their columns and
    the reason, are written to a quarantine table so they can be inspected
    and redelivered.
    """
    checked = panel.check_rows(inputs.raw_panel(spark, folder))
    path = quarantine_path or os.path.join(new_run_folder(spark, "panel_row_checks"), "quarantine")
    write_table(panel.rejected_rows(checked).drop("date_value", "issuing_value"), path)
    return checked.select("record_id", "customer_id", "date_value", "reason")


def parse_panel_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Statement and issuing dates of every distinct raw line, parsed."""
    raw = inputs.raw_panel(spark, folder).dropDuplicates(["record_id"])
    return raw.select(
        "record_id", parse_ymd("date").alias("date_value"), parse_ymd("issuing_date").alias("issuing_value")
    )


def clean_panel(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """One current, typed row per customer and month, written as the panel table."""
    path = output_path or os.path.join(new_run_folder(spark, "clean_panel"), "panel")
    return write_table(inputs.clean_panel(spark, folder), path)


def sorted_panel_export(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """The clean panel written in ascending customer, then date order.

    The sort is a range-partitioned global sort, so each output file holds a
    contiguous key range and the files in name order give the full order.
    """
    path = output_path or os.path.join(new_run_folder(spark, "sorted_panel_export"), "panel")
    return write_sorted(inputs.clean_panel(spark, folder), path, ["customer_id", "date"])


def clean_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """One value per series, year and month; conflicting duplicates fail the job."""
    return inputs.clean_index(spark, folder)


def parse_index_period(spark: SparkSession, folder: str) -> DataFrame:
    """Every price index line with the month number of its period code."""
    return price_index.parse_periods(inputs.raw_index(spark, folder))


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Customer-months delivered as several distinct lines, for auditing corrections."""
    return panel.duplicate_keys(inputs.raw_panel(spark, folder))


def late_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per statement month: lines, late lines and the longest delay in days."""
    return panel.late_loads(inputs.raw_panel(spark, folder))


def encode_plan_type(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct plan text of the feed, its ordinal code and its line count."""
    return (
        inputs.raw_panel(spark, folder)
        .groupBy("plan_type")
        .agg(F.count("*").alias("lines"))
        .select("plan_type", encode_plan("plan_type").alias("plan_type_encoded"), "lines")
    )


def customer_key_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer id with its decimal text form."""
    ids = inputs.clean_panel(spark, folder).select("customer_id").distinct()
    return ids.select("customer_id", key_text("customer_id").alias("customer_key"))


def month_of_year(spark: SparkSession, folder: str) -> DataFrame:
    """Month of year of each customer-month."""
    return inputs.clean_panel(spark, folder).select(
        "customer_id", "date", F.month("date").alias("month")
    )


def tenure_months_job(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar months since the account was opened, per customer-month."""
    return inputs.clean_panel(spark, folder).select(
        "customer_id", "date", tenure_months("date", "issuing_date").alias("months_since_issuing")
    )
