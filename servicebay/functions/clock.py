"""Column expressions for times of day, which the tables store as HH:mm:ss strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, floor, lit, lpad, pmod, when

from servicebay.functions.patterns import matches

CLOCK_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
SECONDS_PER_DAY = 86_400


def seconds_of_day(time: Column) -> Column:
    """Return seconds since midnight, or null if `time` is not a valid HH:mm:ss string."""
    hours, minutes, seconds = (
        time.substr(start, 2).try_cast("int") for start in (1, 4, 7)
    )
    return when(matches(time, CLOCK_TIME), hours * 3600 + minutes * 60 + seconds)


def hours_to_seconds(hours: Column) -> Column:
    """Convert hours to seconds, rounded to the nearest second."""
    return F.round(hours * 3600).try_cast("bigint")


def format_clock_time(seconds: Column) -> Column:
    """Format seconds since midnight as HH:mm:ss."""
    hours = floor(seconds / 3600)
    minutes = floor(seconds / 60) % 60
    colon = lit(":")
    return concat(
        pad_two_digits(hours),
        colon,
        pad_two_digits(minutes),
        colon,
        pad_two_digits(seconds % 60),
    )


def add_hours(time: Column, hours: Column) -> Column:
    """Add `hours` to a time of day, wrapping at midnight in either direction."""
    return format_clock_time(
        pmod(seconds_of_day(time) + hours_to_seconds(hours), SECONDS_PER_DAY)
    )


def pad_two_digits(number: Column) -> Column:
    return lpad(number.cast("string"), 2, "0")
