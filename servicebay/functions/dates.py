"""Closed-form date arithmetic. Out-of-range results return null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    date_from_unix_date,
    dayofmonth,
    floor,
    least,
    lit,
    pmod,
    trunc,
    unix_date,
    when,
)

# Minimum and maximum date as (year, month, day). Dates are stored as 32-bit day counts.
DATE_RANGE = ((-5_877_641, 6, 23), (5_881_580, 7, 11))

# The first Monday after the Unix epoch, in epoch days.
FIRST_MONDAY = 4


def truncate_to_month(date: Column | str) -> Column:
    """Return the first day of the date's month."""
    return trunc(date, "month")


def truncate_to_week(date: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return trunc(date, "week")


def months_later(date: Column, months: Column) -> Column:
    """Add calendar months to a date, clamping to the last day of a shorter month."""
    target_key = _date_sort_key(
        F.year(date), F.month(date) + months.cast("bigint"), dayofmonth(date)
    )
    in_range = target_key.between(*(_date_sort_key(*bound) for bound in DATE_RANGE))
    return add_months(date, when(in_range, months))


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count the calendar months from `start` to `end`, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def business_days_between(start: Column, end: Column) -> Column:
    """Count business days (Monday to Friday) from `start` (exclusive) to `end` (inclusive)."""
    return (_business_day_number(end) - _business_day_number(start)).try_cast("int")


def business_days_later(date: Column, days: Column) -> Column:
    """Add business days (Monday to Friday) to a date. Adding 0 returns the date unchanged."""
    ordinal = _business_day_number(date) + days
    epoch_day = floor(ordinal / 5) * 7 + pmod(ordinal, 5) + FIRST_MONDAY
    return when(days == 0, date).otherwise(
        date_from_unix_date(epoch_day.try_cast("int"))
    )


def _business_day_number(date: Column) -> Column:
    """Return the date's business-day ordinal. Weekends map to the preceding Friday."""
    day = unix_date(date).cast("bigint") - FIRST_MONDAY
    return floor(day / 7) * 5 + least(pmod(day, 7), lit(4))


def _date_sort_key(
    year: Column | int, month: Column | int, day: Column | int
) -> Column | int:
    """Return a numeric sort key for a date. Months above 12 carry into later years."""
    return (year * 12 + month) * 32 + day
