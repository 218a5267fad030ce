"""Column expressions shared by the operators.

Every function here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it stays inside whole-stage code generation.
"""

from panelchurn.functions.dates import (
    add_months_stepwise,
    month_start,
    parse_ymd,
    tenure_months,
)
from panelchurn.functions.encoding import (
    PLAN_CODES,
    customer_key_text,
    encode_plan,
    period_month,
)
from panelchurn.functions.numeric import nan_to_null, safe_ratio

__all__ = [
    "PLAN_CODES",
    "add_months_stepwise",
    "customer_key_text",
    "encode_plan",
    "month_start",
    "nan_to_null",
    "parse_ymd",
    "period_month",
    "safe_ratio",
    "tenure_months",
]
