"""Tests for column functions against hand-picked cases and Python reference implementations."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import array, col, unix_date

from servicebay.functions import clock, dates, parsing, patterns
from servicebay.session import settings
from tests.support import assert_same_rows


def evaluate(spark, column_fn, schema: str, rows: list[tuple]) -> list:
    df = spark.createDataFrame(rows, schema)
    return df.select(column_fn(*map(col, df.columns))).toArrow()[0].to_pylist()


PARSEABLE_VALUES = {
    parsing.parse_date: {
        "2018-09-07": date(2018, 9, 7),
        "  7-sep-2018 ": date(2018, 9, 7),
        "07-SEPT-2018": date(2018, 9, 7),
        "September 7, 2018": date(2018, 9, 7),
        "may 31, 0001": date(1, 5, 31),
        "29-Feb-2016": date(2016, 2, 29),
        "10-Oct-1582": date(1582, 10, 10),
        "30-Dec-2011": date(2011, 12, 30),
        "9999-12-31": date(9999, 12, 31),
    },
    parsing.parse_time: {
        "9:05 PM": "21:05:00",
        " 09:05 am ": "09:05:00",
        "12:00 AM": "00:00:00",
        "12:59 pm": "12:59:00",
        "23:59:59": "23:59:59",
    },
    parsing.parse_int: {
        " +7 ": 7,
        "-2147483648": -(2**31),
        "2147483647": 2**31 - 1,
        "0" * 40 + "12": 12,
    },
}

UNPARSEABLE_VALUES = {
    parsing.parse_date: [
        *(
            "29-Feb-2018",
            "0000-01-01",
            "2018-9-7",
            "2018-13-01",
            "0-Sep-2018",
            "7-Sep-18",
        ),
        *(
            "7-September-2018",
            "Sep 7, 2018",
            "Sept 7, 2018",
            "7-June-2018",
            "May  7, 2018",
        ),
        *(
            "2018-09-07\n",
            "\t2018-09-07",
            "2018-09-07T00:00",
            "7-ſep-2018",
            "7-xyz-2018",
        ),
    ],
    parsing.parse_time: [
        "0:30 AM",
        "13:00 PM",
        "9:60 AM",
        "9:05PM",
        "9:05",
        "24:00:00",
        "9:05:00",
    ],
    parsing.parse_int: [
        "2147483648",
        "1.0",
        "1e3",
        "1,200",
        "+",
        "- 1",
        "١٢",
        "5\n",
        "9" * 40,
    ],
}

NON_DEFAULT_SETTINGS = {
    "spark.sql.ansi.enabled": False,
    "spark.sql.session.timeZone": "Pacific/Apia",
    "spark.sql.legacy.timeParserPolicy": "LEGACY",
}


@pytest.mark.parametrize("session", [{}, NON_DEFAULT_SETTINGS])
@pytest.mark.parametrize("parser", PARSEABLE_VALUES)
def test_parses_valid_text_and_returns_null_for_invalid_text(spark, parser, session):
    cases = PARSEABLE_VALUES[parser] | dict.fromkeys(
        [None, "", " ", *UNPARSEABLE_VALUES[parser]]
    )
    with settings(spark, session):
        values = evaluate(spark, parser, "text string", [(text,) for text in cases])
    assert dict(zip(cases, values)) == cases


def test_add_hours_wraps_at_midnight_in_either_direction(spark):
    cases = {
        ("23:30:00", 1.25): "00:45:00",
        ("00:15:00", -0.5): "23:45:00",
        ("08:00:00", 72.0): "08:00:00",
        ("08:00:00", 1 / 7): "08:08:34",
        ("08:00:00", None): None,
        ("08:00:00", float("inf")): None,
        ("8:00:00", 1.0): None,
        (None, 1.0): None,
    }
    end_times = evaluate(
        spark, clock.add_hours, "time string, hours double", list(cases)
    )
    assert end_times == list(cases.values())


def test_months_later_preserves_day_of_month_when_valid(spark):
    cases = {
        (date(2016, 1, 31), 1): date(2016, 2, 29),
        (date(2016, 2, 29), 1): date(2016, 3, 29),
        (date(2016, 2, 29), 2**31 - 1): None,
    }
    end_dates = evaluate(spark, dates.months_later, "day date, months int", list(cases))
    assert end_dates == list(cases.values())


def test_months_later_supports_full_date_range_and_returns_null_on_overflow(spark):
    months_to_max = (5_881_580 - 2016) * 12
    months_to_min = (-5_877_641 - 2016) * 12
    cases = [
        (date(2016, 7, 11), months_to_max, 2**31 - 1),
        (date(2016, 7, 12), months_to_max, None),
        (date(2016, 6, 23), months_to_min, -(2**31)),
        (date(2016, 6, 22), months_to_min, None),
        (date(2016, 1, 1), 2**31 - 1, None),
    ]
    df = spark.createDataFrame(cases, "day date, months int, expected int")
    epoch_days = unix_date(dates.months_later(col("day"), col("months")))
    assert_same_rows(df.select("day", "months", epoch_days), cases)


def test_business_day_functions_match_python_reference(spark):
    calendar = [date(1969, 12, 20) + timedelta(days) for days in range(50)]

    def get_weekdays_after(start: date) -> list[date]:
        return [day for day in calendar if day > start and day.weekday() < 5]

    cases = [(start, days) for start in calendar[:21] for days in range(12)]
    end_dates = evaluate(
        spark, dates.business_days_later, "start date, days int", cases
    )
    assert end_dates == [
        [start, *get_weekdays_after(start)][days] for start, days in cases
    ]

    date_ranges = [(start, start + timedelta(days)) for start, days in cases]
    day_counts = evaluate(
        spark, dates.business_days_between, "start date, end date", date_ranges
    )
    assert day_counts == [
        sum(day <= end for day in get_weekdays_after(start))
        for start, end in date_ranges
    ]


def test_pattern_is_found_at_end_of_long_string(spark):
    def apply_matchers(text):
        matchers = (patterns.contains, patterns.matches)
        return array(*(matcher(text, patterns.EMAIL) for matcher in matchers))

    cases = {
        "x" * 1_000_000: [False, False],
        "x" * 1_000_000 + " a@b": [True, False],
        "a@b.c": [True, True],
        "a@b.c\n": [True, False],
        "a@\n": [True, True],
    }
    assert evaluate(
        spark, apply_matchers, "text string", [(text,) for text in cases]
    ) == list(cases.values())
