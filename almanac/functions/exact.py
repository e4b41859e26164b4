"""Exact means of DECIMAL(10,2) measures.

Averages of two-decimal measures are computed from the exact decimal sum and
the count, never from doubles, so results do not depend on row order or
partitioning:

* ``exact_ratio`` returns the double nearest to ``num / den``. The numerator is
  taken in hundredths as an integer, so one IEEE division (correctly rounded)
  gives the nearest double of the exact quotient, as long as the hundredths
  and ``100 * den`` stay below 2**53 (sums below about 9e13).
* ``exact_ratio_rounded`` rounds the exact quotient to two places with halves
  away from zero (20.025 -> 20.03, -0.005 -> -0.01); the decimal quotient is
  exact to 13 places before rounding, and decimals carry no negative zero.

Both return NULL when the numerator is NULL or the count is 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_ratio(num: Column | str, den: Column | str) -> Column:
    """Nearest double to num/den, for num with at most two decimals."""
    hundredths = (_col(num) * 100).cast("bigint").cast("double")
    return F.try_divide(hundredths, (_col(den) * 100).cast("double"))


def exact_ratio_rounded(num: Column | str, den: Column | str) -> Column:
    """num/den rounded to two decimals, halves away from zero, as a double."""
    quotient = F.try_divide(_col(num).cast("decimal(24,2)"), _col(den).cast("decimal(10,0)"))
    return F.round(quotient, 2).cast("double")
