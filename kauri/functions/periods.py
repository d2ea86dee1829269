"""Period expressions: the raw ``yyyyMM`` integer and calendar quarters."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def period_to_date(period: Column) -> Column:
    """Day 30 of the ``yyyyMM`` period, or null when the period cannot be read.

    The day is always 30, so March becomes 2020-03-30 rather than the month end.
    Only six-digit periods with a month that has a 30th day (every month but
    February) give a date; any other value, or null, gives null instead of an
    error.
    """
    year = F.floor(period / 100).cast("int")
    month = (period % 100).cast("int")
    readable = period.between(100000, 999999) & month.between(1, 12) & (month != 2)
    return F.when(readable, F.make_date(year, month, F.lit(30)))


def quarter_index(year: Column, quarter: Column) -> Column:
    """Consecutive number of a calendar quarter: ``year * 4 + quarter``."""
    return year * 4 + quarter


def quarter_end_utc(year: Column, quarter: Column) -> Column:
    """Midnight UTC at which the next calendar quarter starts."""
    # year * 4 + quarter counts quarters from zero, so it already names the next one.
    next_index = quarter_index(year, quarter)
    next_year = F.floor(next_index / 4).cast("int")
    next_month = ((next_index % 4) * 3 + 1).cast("int")
    return F.make_timestamp(
        next_year, next_month, F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")
    )
