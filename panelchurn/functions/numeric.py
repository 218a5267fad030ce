"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """Treat NaN as missing, so averages and medians skip it."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, 0.0 when the denominator is zero or null."""
    return F.coalesce(F.try_divide(_col(num).cast("double"), _col(den).cast("double")), F.lit(0.0))
