"""Calendar periods (year, month) of the stored monthly tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def previous_period(year: Column | str, month: Column | str) -> tuple[Column, Column]:
    """Year and month of the calendar month before; January wraps to December."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    first = F.add_months(F.make_date(y, m, F.lit(1)), -1)
    return F.year(first).cast("int"), F.month(first).cast("int")


def period_index(year: Column | str, month: Column | str) -> Column:
    """Months since year 0, so consecutive months differ by exactly 1."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return (y * F.lit(12) + m - F.lit(1)).cast("int")
