"""Parse user-entered dates, times and numbers. Invalid input returns null.

Parsing ignores case and leading or trailing spaces. Results are independent of the session's
time zone, ANSI mode and parser policy.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    find_in_set,
    lit,
    lower,
    regexp_extract,
    substring_index,
    trim,
    when,
)

from servicebay.functions.clock import CLOCK_TIME, pad_two_digits
from servicebay.functions.patterns import matches

MONTH_NAMES = "january,february,march,april,may,june,july,august,september,october,november,december"
SHORT_MONTH_NAMES = ",".join(name[:3] for name in MONTH_NAMES.split(","))

YEAR = r"(?!0000)\d{4}"
ISO_DATE = YEAR + r"-\d\d-\d\d"
DAY_MONTH_YEAR = r"\d\d?-(?:[a-z]{3}|sept)-" + YEAR
MONTH_DAY_YEAR = r"[a-z]+ \d\d?, " + YEAR
TWELVE_HOUR_TIME = r"(?:0?[1-9]|1[0-2]):[0-5]\d [ap]m"
INTEGER = r"[+-]?\d+"


def parse_date(text: Column) -> Column:
    """Reads '2018-09-07', '7-Sep-2018', '7-Sept-2018' and 'September 7, 2018'."""
    text = lower(trim(text))

    def to_iso_date(month_name: Column, month_names: str) -> Column:
        # An unknown name maps to month 0, which the cast below rejects as an invalid date.
        month = find_in_set(month_name, lit(month_names))
        return concat_ws(
            "-", text.substr(-4, 4), month, regexp_extract(text, r"\d+", 0)
        )

    return (
        when(matches(text, ISO_DATE), text)
        .when(
            matches(text, DAY_MONTH_YEAR),
            to_iso_date(substring_index(text, "-", -2).substr(1, 3), SHORT_MONTH_NAMES),
        )
        .when(
            matches(text, MONTH_DAY_YEAR),
            to_iso_date(substring_index(text, " ", 1), MONTH_NAMES),
        )
        .try_cast("date")
    )


def parse_time(text: Column) -> Column:
    """Parse times such as '9:05 PM' and '21:05:00' into HH:mm:ss. 12 AM is midnight."""
    text = lower(trim(text))
    pm_offset = when(text.endswith("pm"), 12).otherwise(0)
    hour = substring_index(text, ":", 1).try_cast("int") % 12 + pm_offset
    return when(matches(text, CLOCK_TIME), text).when(
        matches(text, TWELVE_HOUR_TIME),
        concat_ws(":", pad_two_digits(hour), text.substr(-5, 2), lit("00")),
    )


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer from ASCII digits with an optional sign."""
    text = trim(text)
    return when(matches(text, INTEGER), text.try_cast("int"))
