"""Date expressions for the monthly panel."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A panel date is a four-digit year, a one- or two-digit month and a one- or
# two-digit day joined by '-', with nothing around it.
YMD_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_ymd(c: str | Column) -> Column:
    """Parse ``YYYY-M-D`` text (padded or not) into a date.

    Text in any other layout, with surrounding white space, or naming a day
    that does not exist (``2023-02-30``, ``2023-13-01``) gives null rather
    than an error, so one bad line cannot fail a whole job.
    """
    text = _col(c)
    # A cast reads these texts several times as fast as a date format does.
    return F.when(text.rlike(YMD_PATTERN), text.try_cast("date"))


def month_start(c: str | Column) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(c), "month")


def tenure_months(date: str | Column, issued: str | Column) -> Column:
    """Calendar months from the issuing month to the statement month.

    Days are ignored: 15 December to 1 January is one month. The value can be
    zero or negative, and is null when either date is null.
    """
    d, i = _col(date), _col(issued)
    return ((F.year(d) - F.year(i)) * 12 + F.month(d) - F.month(i)).cast("int")


def add_months_stepwise(date: str | Column, steps: int) -> Column:
    """Move a date forward one calendar month at a time, ``steps`` times.

    Each step clamps the day to the end of the month, so 31 January becomes
    28 February and then 28 March, unlike a single ``add_months(d, 2)``.
    """
    d = _col(date)
    for _ in range(steps):
        d = F.add_months(d, 1)
    return d
