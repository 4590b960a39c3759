"""Exact decimal arithmetic for report figures.

Report values are rounded half-up to 2 decimals. Doing that on doubles drifts
(1.005 is stored as 1.00499...) and sums of doubles depend on task order, so
figures are carried as whole hundredths in BIGINT and turned into a double only
at the end; every engine then agrees to the last digit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up_div(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded half away from zero to a whole number.

    Integer-only: sign(a) * ((2|a| + b) div 2b) for b > 0. NULL when either side is
    NULL or the denominator is 0 or negative.
    """
    a = numerator.cast("long")
    b = denominator.cast("long")
    q = F.call_function("div", F.abs(a) * 2 + b, b * 2)
    return F.when(b > 0, F.when(a < 0, -q).otherwise(q))


def hundredths_to_double(hundredths: Column) -> Column:
    """A count of hundredths as the nearest double, e.g. 3333 -> 33.33."""
    return hundredths.cast("double") / F.lit(100.0)


def percent_label(hundredths: Column) -> Column:
    """Shortest decimal text of a percentage plus '%': 5000 -> '50.0%', 3333 -> '33.33%'."""
    return F.concat(hundredths_to_double(hundredths).cast("string"), F.lit("%"))
