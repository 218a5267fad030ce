"""Validating and cleaning the raw monthly panel feed.

The feed repeats lines, delivers corrections as later lines for the same
customer and month, holds a master account with many lines per month, and
carries dates in stray layouts. These operators turn it into one current,
typed row per customer and month.

Scale notes: the reduction to one row per (customer, month) is a grouped
``max`` over a struct, which Spark aggregates partially on the map side, so a
hot key (one account holding a third of all lines) is collapsed inside each
input partition before anything is shuffled. No window ever holds all lines
of one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelchurn.functions import month_start, nan_to_null, parse_ymd

REASON_NULL_CUSTOMER = "null_customer"
REASON_BAD_DATE = "bad_date"
REASON_BAD_ISSUING_DATE = "bad_issuing_date"

CLEAN_COLUMNS = [
    "customer_id",
    "date",
    "issuing_date",
    "plan_type",
    "transaction_amount",
    "churn",
    "record_id",
    "loaded_at",
]


def rejection_reason(customer_id: Column, date_value: Column, issuing_text: Column,
                     issuing_value: Column) -> Column:
    """The first check a line fails, or null when it passes them all."""
    return (
        F.when(customer_id.isNull(), F.lit(REASON_NULL_CUSTOMER))
        .when(date_value.isNull(), F.lit(REASON_BAD_DATE))
        .when(issuing_text.isNotNull() & issuing_value.isNull(), F.lit(REASON_BAD_ISSUING_DATE))
    )


def check_rows(raw: DataFrame) -> DataFrame:
    """Add ``date_value``, ``issuing_value`` and ``reason`` to every raw line.

    A line is rejected for a null customer, a missing or malformed statement
    date, or an issuing date that is present but malformed. Other columns are
    never grounds for rejection. Copies of a line give copies of the result.
    """
    date_value = parse_ymd("date")
    issuing_value = parse_ymd("issuing_date")
    return raw.withColumns(
        {
            "date_value": date_value,
            "issuing_value": issuing_value,
            "reason": rejection_reason(F.col("customer_id"), date_value, F.col("issuing_date"),
                                       issuing_value),
        }
    )


def valid_rows(checked: DataFrame) -> DataFrame:
    """Lines of :func:`check_rows` that passed every check."""
    return checked.where(F.col("reason").isNull())


def rejected_rows(checked: DataFrame) -> DataFrame:
    """Lines of :func:`check_rows` that failed a check, with their reason."""
    return checked.where(F.col("reason").isNotNull())


def latest_per_key(checked: DataFrame) -> DataFrame:
    """One row per (customer_id, date): the valid line loaded last, ties by record_id.

    The newest line is a correction of earlier ones, and exact copies of a
    line are equal in every column, so they cannot change the winner.
    Rejected lines take part as nulls inside the aggregate rather than
    through a filter ahead of it, so each date is parsed once per line; keys
    that hold only rejected lines are dropped after the aggregate.
    """
    line = F.struct(
        F.col("loaded_at"),
        F.col("record_id"),
        F.col("issuing_value").alias("issuing_date"),
        F.col("plan_type"),
        nan_to_null("transaction_amount").alias("transaction_amount"),
        F.col("churn"),
    )
    latest = F.max(F.when(F.col("reason").isNull(), line)).alias("line")
    return (
        checked.groupBy("customer_id", F.col("date_value").alias("date"))
        .agg(latest)
        .where(F.col("line").isNotNull())
        .select(
            "customer_id",
            "date",
            "line.issuing_date",
            "line.plan_type",
            "line.transaction_amount",
            "line.churn",
            "line.record_id",
            "line.loaded_at",
        )
    )


def clean_panel(raw: DataFrame) -> DataFrame:
    """Raw feed to one current, typed row per customer and month."""
    return latest_per_key(check_rows(raw))


def duplicate_keys(raw: DataFrame) -> DataFrame:
    """Customer-months delivered as two or more distinct valid lines.

    Exact copies share a record id, so distinct lines are distinct record ids.
    ``distinct_amounts`` ignores null and NaN amounts.
    """
    key = ["customer_id", "date"]
    lines = valid_rows(check_rows(raw)).select(
        "customer_id", F.col("date_value").alias("date"), "record_id", nan_to_null("transaction_amount").alias("amount"), "loaded_at")
    # Most keys have a single line. Two numbers per key find the others, so distinct values are kept for these only.
    several = lines.groupBy(*key).agg(F.min("record_id").alias("first"), F.max("record_id").alias("last")).where("first < last")
    return lines.join(several, key, "left_semi").groupBy(*key).agg(
        F.count_distinct("record_id").alias("lines"),
        F.count_distinct("amount").alias("distinct_amounts"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )


def late_loads(raw: DataFrame) -> DataFrame:
    """Per statement month: distinct lines, lines loaded late, and the longest delay.

    A line for month M is due by the end of the month after M; it is late when
    loaded on or after the first day of the month after that. The delay counts
    whole days from the first day after month M.
    """
    checked = check_rows(raw)
    due = F.add_months(month_start("date_value"), 1)
    per_line = checked.groupBy(month_start("date_value").alias("month_start"), "record_id").agg(
        F.max(F.col("reason").isNull().cast("int")).alias("valid"),
        F.max(
            (F.col("loaded_at") >= F.add_months(due, 1).cast("timestamp_ntz")).cast("int")
        ).alias("late"),
        F.max(F.date_diff(F.to_date("loaded_at"), due)).alias("delay_days"),
    )
    return per_line.where(F.col("valid") == 1).groupBy("month_start").agg(
        F.count("*").alias("lines"),
        F.sum("late").cast("bigint").alias("late_lines"),
        F.max("delay_days").cast("int").alias("max_delay_days"),
    )
