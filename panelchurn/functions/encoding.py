"""Categorical and key encodings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordinal codes of the plan tiers. Matching is exact: other case, extra white
# space or unknown plans encode as missing.
PLAN_CODES = {"Basic": 1.0, "Standard": 2.0, "Premium": 3.0}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_plan(c: str | Column, codes: dict[str, float] | None = None) -> Column:
    """Ordinal plan code as a double; null for any text not in ``codes``."""
    codes = PLAN_CODES if codes is None else codes
    text = _col(c)
    expr = F.lit(None).cast("double")
    for name, code in reversed(list(codes.items())):
        expr = F.when(text == F.lit(name), F.lit(float(code))).otherwise(expr)
    return expr


def period_month(c: str | Column) -> Column:
    """Number after the leading 'M' of a period code: 'M07' gives 7, 'M13' 13."""
    return F.regexp_extract(_col(c), r"^M([0-9]+)$", 1).try_cast("int")


def customer_key_text(c: str | Column) -> Column:
    """Customer id written in plain decimal digits."""
    return _col(c).cast("bigint").cast("string")
