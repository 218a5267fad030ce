"""Features as they were known when each month was scored.

A month's lines are due by the end of the following month; what arrives later
was not there when the month was scored. Training on today's panel would let
such late lines and corrections leak in. Here every feature of a month comes
from the lines loaded before that month's deadline, for earlier months too.

Each customer and date has a few versions: the line that won before each
deadline. Lines are reduced to these before the shuffle, so an account with many
lines per month costs no more than others. A customer's versions then form one
array, whose size depends on the calendar alone, and each month looks up the
versions valid at its own deadline there: one pass serves all months. Where the
lines before a month came in time, these are its neighbours in the array; only
other months search it.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelchurn.functions import nan_to_null
from panelchurn.operators import panel
from panelchurn.operators.features import MODEL_FEATURES, TRAILING_ROWS, WINDOW_BASES, add_direct_features, trailing_of


def month_number(date: str) -> Column:
    """Months since year 0."""
    return F.year(date) * 12 + F.month(date)


def known_versions(raw: DataFrame) -> DataFrame:
    """The lines that won before each deadline: ``date``, typed columns and ``since``, the first month that knows the line.

    A line counts for a month if it is loaded before the second month after it begins.
    No month before a line's own asks for it, so lines in time share one version, whose ``since`` is their own month.
    """
    since = F.greatest(month_number("loaded_at") - 1, month_number("date"))
    line = F.struct("loaded_at", "record_id", F.col("issuing_value").alias("issuing_date"), "plan_type",
                    nan_to_null("transaction_amount").alias("transaction_amount"), "churn")
    checked = panel.valid_rows(panel.check_rows(raw)).withColumn("date", F.col("date_value"))
    return checked.groupBy("customer_id", "date", since.alias("since")).agg(
        F.max(line).alias("line")).select("customer_id", "date", "since", "line.*")


def point_in_time_features(raw: DataFrame, index: DataFrame) -> DataFrame:
    """Key, the 13 features by each month's own deadline, and the label as known today.

    A date whose first valid line came after its deadline has no row.
    """
    direct = [f for f in MODEL_FEATURES if f in ("month", "months_since_issuing")]
    versions = add_direct_features(known_versions(raw), index)
    history = versions.groupBy("customer_id").agg(F.array_sort(F.collect_list(F.struct(
        "date", "since", month_number("date").alias("own"), *direct, *WINDOW_BASES, "churn"))).alias("all"))

    def known(versions: Column, month: Column) -> Column:
        """The last version of each date that ``month`` knows."""
        early = F.filter(versions, lambda v: v["since"] <= month)
        return F.filter(early, lambda v, i: F.coalesce(F.get(early, i + 1)["date"] != v["date"], F.lit(True)))

    def in_time(version: Column) -> Column:
        return version["since"] == version["own"]

    def row(own: Column, i: Column) -> Column:
        """The features of a date, given its version in time, which is its first; the label is today's."""
        previous = [F.get("all", i - back) for back in range(1, TRAILING_ROWS + 1)]
        all_in_time = reduce(and_, (p.isNull() | in_time(p) for p in previous))
        before = known(F.filter("all", lambda v: v["date"] < own["date"]), own["own"])
        corrected = F.get("all", i + 1)["date"] == own["date"]
        return F.struct(
            own.alias("own"),
            F.when(all_in_time, F.array(*previous)).otherwise(F.slice(F.reverse(before), 1, TRAILING_ROWS)).alias("before"),
            F.when(corrected, F.element_at(F.filter("all", lambda v: v["date"] == own["date"]), -1)["churn"]).otherwise(own["churn"]).alias("churn"))

    rows = history.select("customer_id", F.inline(F.transform("all", lambda v, i: F.when(in_time(v), row(v, i))))).where(F.col("own").isNotNull())
    trailing = {}
    for base in WINDOW_BASES:
        trailing |= trailing_of(base, [F.get("before", F.lit(i))[base].cast("double") for i in range(TRAILING_ROWS)])
    features = {f: trailing.get(f, F.col(f"own.{f}")) for f in MODEL_FEATURES}
    return rows.select("customer_id", "own.date", *(c.alias(f) for f, c in features.items()), "churn")
