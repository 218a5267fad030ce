"""Rolling each customer's latest month forward and building future features.

A future row copies the snapshot's amount, plan code, index level and label,
so its trailing windows only ever see the snapshot row, copies of it, and the
snapshot's own predecessors. Those predecessors are exactly the snapshot's
lags, which the feature windows already compute. Future features therefore
come from a projection of the snapshot rows, with no second pass and no
second shuffle over the customers' histories; the result equals recomputing
the windows over history plus future rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelchurn.functions import add_months_stepwise
from panelchurn.operators.joins import join_lookup
from panelchurn.operators.price_index import monthly_levels
from panelchurn.operators.features import (
    TRAILING_ROWS,
    WINDOW_BASES,
    WINDOW_FEATURES,
    customer_order,
    trailing_of,
)

HORIZONS = 2
COPIED = ("transaction_amount", "plan_type_encoded", "cpi", "churn")


def _older(base: str, k: int) -> str:
    return f"_{base}_back{k}"


def add_snapshot_lags(features: DataFrame, key: str = "customer_id", order: str = "date") -> DataFrame:
    """Add the values 1 and 2 rows back of each window base (same window as the features)."""
    w = customer_order(key, order)
    return features.withColumns(
        {_older(b, k): F.lag(b, k).over(w).cast("double") for b in WINDOW_BASES for k in (1, 2)}
    )


def latest_rows(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Rows dated at the latest date of the whole table.

    The latest date is a one-row aggregate, broadcast to a semi join; rows of
    customers absent on that date drop out.
    """
    latest = df.agg(F.max(date_col).alias(date_col))
    return df.join(F.broadcast(latest), date_col, "left_semi")


def _horizon_rows(snapshot: DataFrame, horizons: int) -> DataFrame:
    if horizons < 1:
        raise ValueError("horizons must be at least 1")
    h = F.col("horizon")
    stepped = F.lit(None).cast("date")
    for k in range(horizons, 0, -1):
        stepped = F.when(h == k, add_months_stepwise("_snapshot_date", k)).otherwise(stepped)
    return (
        snapshot.withColumn("_snapshot_date", F.col("date"))
        .withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizons))))
        .withColumn("date", stepped)
        .withColumn("month", F.month("date"))
        .withColumn("months_since_issuing", (F.col("months_since_issuing") + h).cast("int"))
    )


def advance_snapshot(snapshot: DataFrame, horizons: int = HORIZONS) -> DataFrame:
    """Each snapshot row moved 1..``horizons`` single calendar months forward.

    Dates step a month at a time with the day clamped to the month's end;
    tenure grows by the horizon; amount, plan code, index level and label are
    copied unchanged.
    """
    return _horizon_rows(snapshot, horizons).drop("_snapshot_date")


def _trailing_value(base: str, j: int, steps: Column) -> Column:
    """Value of the j-th preceding row of a row ``steps`` months past the snapshot."""
    expr = F.col(base).cast("double")
    for k in range(j - 1, 0, -1):
        expr = F.when(steps == j - k, F.col(_older(base, k))).otherwise(expr)
    return F.when(steps >= j, F.col(base).cast("double")).otherwise(expr)


def _projected_features(steps: Column) -> dict[str, Column]:
    """The nine window features of a future row ``steps`` (>= 1) months ahead."""
    out = {}
    for b in WINDOW_BASES:
        out |= trailing_of(b, [_trailing_value(b, j, steps) for j in range(1, TRAILING_ROWS + 1)])
    return out


def future_rows(snapshot_with_lags: DataFrame, horizons: int = HORIZONS, stale: bool = False) -> DataFrame:
    """Future rows with their window features.

    With ``stale`` the horizon-h row carries the features of the horizon h-1
    row instead (the snapshot's own features at h = 1), as a forecast that
    copies the previous month's features forward would.
    """
    rows = _horizon_rows(snapshot_with_lags, horizons)
    h = F.col("horizon")
    fresh = _projected_features(h)
    if not stale:
        return rows.withColumns(fresh)
    previous = _projected_features(h - 1)
    return rows.withColumns(
        {f: F.when(h == 1, F.col(f).cast("double")).otherwise(previous[f]) for f in WINDOW_FEATURES}
    )


def use_index_levels(future: DataFrame, index: DataFrame, horizons: int = HORIZONS) -> DataFrame:
    """``future_rows`` with the index level published for each row's own month, and the features that follow from it.

    A month without a level keeps that of the month before.
    """
    levels = monthly_levels(index)
    # The index level of each month in order: two before the snapshot, the snapshot, and each horizon.
    series = [F.col(_older("cpi", 2)), F.col(_older("cpi", 1)), F.col("cpi").cast("double")]
    for k in range(1, horizons + 1):
        month = add_months_stepwise("_snapshot_date", k)
        named = levels.toDF("_cpi_year", "_cpi_month", f"_level{k}")
        keyed = future.withColumns({"_cpi_year": F.year(month), "_cpi_month": F.month(month)})
        future = join_lookup(keyed, named, ["_cpi_year", "_cpi_month"], "left").drop("_cpi_year", "_cpi_month")
        series.append(F.coalesce(F.col(f"_level{k}"), series[-1]))
    changed: dict[str, Column] = {}
    for k in range(1, horizons + 1):
        own = {"cpi": series[k + 2], **trailing_of("cpi", series[k - 1 : k + 2][::-1])}
        changed = {name: F.when(F.col("horizon") == k, value).otherwise(changed.get(name)) for name, value in own.items()}
    return future.withColumns(changed)


def panel_with_future(features_with_lags: DataFrame, horizons: int = HORIZONS) -> DataFrame:
    """History (horizon 0) and the future rows of the latest snapshot in one table."""
    future = future_rows(latest_rows(features_with_lags), horizons)
    history = features_with_lags.withColumn("horizon", F.lit(0))
    cols = [c for c in future.columns if c in history.columns]
    return history.select(*cols).unionByName(future.select(*cols))


__all__ = [
    "COPIED",
    "HORIZONS",
    "add_snapshot_lags",
    "advance_snapshot",
    "future_rows",
    "latest_rows",
    "panel_with_future",
    "use_index_levels",
]
