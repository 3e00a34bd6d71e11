"""Exact integer rounding, so results do not depend on floating point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def div_half_up(num: Column, den: Column) -> Column:
    """num / den rounded half up (towards +infinity on ties), as a long; NULL when den is 0."""
    num = num.cast("long")
    den = den.cast("long")
    two_den = den * F.lit(2)
    n = num * F.lit(2) + den
    exact = (n - F.pmod(n, two_den)).cast("decimal(38,0)") / two_den.cast("decimal(38,0)")
    return F.when(den > 0, exact.cast("long"))


def mean_half_up(total: Column, count: Column) -> Column:
    """Mean of integers rounded half up to a whole number; NULL when count is 0."""
    return div_half_up(total, count)


def percent_2dp(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded half up to two decimals on the exact quotient; 0 when whole is 0."""
    hundredths = div_half_up(part.cast("long") * F.lit(10000), whole)
    return F.coalesce((hundredths.cast("double") / F.lit(100.0)), F.lit(0.0))
