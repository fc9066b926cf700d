"""Multi-column predicates and null-handling helpers."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, isnotnull, isnull, lit


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def all_null(columns: Iterable[str]) -> Column:
    return all_of(isnull(column) for column in columns)


def any_null(columns: Iterable[str]) -> Column:
    return any_of(isnull(column) for column in columns)


def all_not_null(columns: Iterable[str]) -> Column:
    """Check that no column is null. Unlike `DataFrame.dropna`, this supports Parquet pushdown."""
    return all_of(isnotnull(column) for column in columns)


def is_true(condition: Column | str) -> Column:
    """Evaluate the condition, treating null as false."""
    return coalesce(condition, lit(False))


def zero_if_null(number: Column | str) -> Column:
    return coalesce(number, lit(0))
