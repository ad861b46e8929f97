"""Rounding rules of stored measures and trend figures.

Three rules coexist: aggregates round half to even on their double value,
variations round half away from zero in exact decimal arithmetic, and the
trend mean rounds an exact mean of hundredths half to even.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_measure(c: Column | str) -> Column:
    """Two decimals, half to even, on the double value (``rint(x * 100) / 100``)."""
    return F.rint(_col(c) * F.lit(100.0)) / F.lit(100.0)


def _cents(c: Column) -> Column:
    # DECIMAL(10,2) to its exact integer number of hundredths.
    return (c.cast("decimal(10,2)") * F.lit(100)).cast("long")


def percent_change_hundredths(current: Column | str, previous: Column | str) -> Column:
    """(current - previous) / previous * 100 in hundredths of a percent, as LONG.

    Computed on the exact cents of the two decimals and rounded half away from
    zero, so no intermediate rounding can move a half. NULL when previous is 0
    or either side is NULL.
    """
    cur, prev = _cents(_col(current)), _cents(_col(previous))
    num = (cur - prev) * F.lit(10000)
    # |num / prev| rounded half up is floor((2|num| + |prev|) / (2|prev|)).
    magnitude = _floor_div(F.abs(num) * F.lit(2) + F.abs(prev), F.abs(prev) * F.lit(2))
    sign = F.signum(num) * F.signum(prev)
    return F.when(prev != F.lit(0), (sign.cast("long") * magnitude))


def _floor_div(a: Column, b: Column) -> Column:
    # Exact floor of a / b for LONG a and positive LONG b: subtracting the
    # remainder first makes the decimal division exact.
    r = F.pmod(a, b)
    return ((a - r).cast("decimal(20,0)") / b.cast("decimal(20,0)")).cast("long")


def percent_change(current: Column | str, previous: Column | str) -> Column:
    """Percent change of two DECIMAL(10,2) values as DECIMAL(10,2), half away from zero."""
    return hundredths_to_decimal(percent_change_hundredths(current, previous))


def hundredths_to_decimal(h: Column | str) -> Column:
    """An integer count of hundredths as DECIMAL(10,2); overflow fails the job."""
    return (_col(h).cast("decimal(20,0)") / F.lit(100)).cast("decimal(10,2)")


def mean_of_hundredths(total: Column | str, count: Column | str) -> Column:
    """Exact mean of integer hundredths, rounded half to even, as DECIMAL(10,2).

    ``total`` and ``count`` are the SUM and COUNT of the hundredths; the mean is
    NULL when count is 0 or NULL. Integer arithmetic keeps it independent of
    row order.
    """
    s, n = _col(total).cast("long"), _col(count).cast("long")
    r = F.pmod(s, n)
    q = _floor_div(s, n)
    twice_r = r * F.lit(2)
    rounded = (
        F.when(twice_r > n, q + F.lit(1))
        .when((twice_r == n) & (F.pmod(q, F.lit(2)) == F.lit(1)), q + F.lit(1))
        .otherwise(q)
    )
    return F.when(n > F.lit(0), hundredths_to_decimal(rounded))
