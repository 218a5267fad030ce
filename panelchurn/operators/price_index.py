"""The monthly price index: cleaning the feed and attaching it to the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelchurn.functions import period_month
from panelchurn.operators.joins import join_lookup

MONTH_PERIOD = r"^M(0[1-9]|1[0-2])$"


def parse_periods(raw: DataFrame) -> DataFrame:
    """Every feed line with the number read from its period code."""
    return raw.select("series_id", "year", "period", period_month("period").alias("month_number"))


def clean_price_index(raw: DataFrame) -> DataFrame:
    """One value per (series_id, year, month); annual 'M13' lines are dropped.

    Identical repeated lines count once. Two different values for one key
    make the job fail when the rows are computed.
    """
    monthly = (
        raw.where(F.col("period").rlike(MONTH_PERIOD))
        .select("series_id", "year", period_month("period").alias("month"), "value")
        .distinct()
    )
    return (
        monthly.groupBy("series_id", "year", "month")
        .agg(F.count("*").alias("lines"), F.max("value").alias("value"))
        .select(
            "series_id",
            "year",
            "month",
            F.when(
                F.col("lines") > 1,
                F.raise_error(
                    F.concat(
                        F.lit("price index has conflicting values for "),
                        F.col("series_id"), F.lit(" "), F.col("year").cast("string"),
                        F.lit("-"), F.col("month").cast("string"),
                    )
                ),
            ).otherwise(F.col("value")).cast("double").alias("value"),
        )
    )


def monthly_levels(index: DataFrame, series_id: str | None = None) -> DataFrame:
    """(year, month, cpi) of one series of a cleaned index.

    Without ``series_id`` the index must hold a single series, so that the
    join on year and month can never multiply panel rows.
    """
    if series_id is not None:
        index = index.where(F.col("series_id") == F.lit(series_id))
    return index.groupBy("year", "month").agg(
        F.when(
            F.count("*") > 1,
            F.raise_error(F.lit("price index holds several series; choose one with series_id")),
        ).otherwise(F.max("value")).cast("double").alias("cpi")
    )


def join_price_index(panel: DataFrame, index: DataFrame, series_id: str | None = None) -> DataFrame:
    """Add ``cpi``: the index level for the year and month of each panel date.

    A left join on (year, month), so panel rows are never added or dropped;
    a missing month gives null. The index is a few rows per year and is
    broadcast after its size is checked.
    """
    levels = monthly_levels(index, series_id).withColumnsRenamed(
        {"year": "_cpi_year", "month": "_cpi_month"}
    )
    keyed = panel.withColumns({"_cpi_year": F.year("date"), "_cpi_month": F.month("date")})
    return join_lookup(keyed, levels, ["_cpi_year", "_cpi_month"], "left").drop(
        "_cpi_year", "_cpi_month"
    )
