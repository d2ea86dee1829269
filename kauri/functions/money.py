"""Exact money arithmetic and display.

Values are ``DECIMAL(18,2)``. Sums stay decimal, so totals and ties are exact.
Means and percentages are rounded half-up (away from zero) from the exact
quotient, computed on whole cents with integer arithmetic, so no intermediate
rounding can move a result across a half-cent boundary however many rows a
group holds.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kauri.schemas import MONEY_SUM

_INT = "decimal(38,0)"


def money_sum(value: Column) -> Column:
    """Sum of the non-null values as ``DECIMAL(38,2)``; null when there are none."""
    return F.sum(value).cast(MONEY_SUM)


def cents(value: Column) -> Column:
    """A money amount as a whole number of cents."""
    return (value * 100).cast(_INT)


def divide_half_up(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded half away from zero to a whole number.

    Both arguments are whole numbers. The result is exact: it takes the floor
    of ``(2|n| + |d|) / (2|d|)`` by subtracting the remainder, then restores the
    sign. Null when either side is null or the denominator is zero.
    """
    n = F.abs(numerator.cast(_INT))
    d = F.abs(denominator.cast(_INT))
    top = n * 2 + d
    bottom = d * 2
    magnitude = ((top - top % bottom) / bottom).cast(_INT)
    negative = (numerator < 0) != (denominator < 0)
    signed = F.when(negative, -magnitude).otherwise(magnitude)
    return F.when(denominator != 0, signed)


def mean_half_up(total_cents: Column, n: Column) -> Column:
    """Mean in dollars, rounded half-up to cents, from a sum of cents and a count.

    Returns ``DECIMAL(38,2)``; null when the count is zero.
    """
    return (divide_half_up(total_cents, n) / 100).cast(MONEY_SUM)


def percent_half_up(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` rounded half-up to 2 decimals, as ``DECIMAL(38,2)``.

    Both arguments are money amounts with two decimals. Null when ``whole`` is
    zero or null.
    """
    hundredths = divide_half_up(cents(part) * 10000, cents(whole))
    return (hundredths / 100).cast(MONEY_SUM)


def whole_dollars_text(amount: Column) -> Column:
    """Amount rounded half-even to whole dollars, with comma thousands separators.

    2.5 gives ``'2'``, 3.5 gives ``'4'``, -2.5 gives ``'-2'`` and -1234567.5
    gives ``'-1,234,568'``. A result of zero never carries a sign.
    """
    rounded = F.bround(amount.cast(MONEY_SUM), 0).cast(_INT)
    return F.format_number(rounded, 0)


def trend_label(difference: Column) -> Column:
    """``'Increase'`` when the difference is above zero, else ``'Decrease'``.

    A difference of exactly zero reads ``'Decrease'``; null reads null.
    """
    return F.when(difference > 0, "Increase").when(difference.isNotNull(), "Decrease")
