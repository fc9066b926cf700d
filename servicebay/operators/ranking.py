"""Minimum and maximum filters that keep ties, and exact quantiles."""

from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct

from servicebay.operators.joins import broadcast_if_small, look_up_salted


def highest(df: DataFrame, measure: str, by: Sequence[str] = ()) -> DataFrame:
    """Return all rows with the maximum `measure` per group. Null keys form their own groups."""
    return _filter_to_extreme(df, measure, by, F.max)


def lowest(df: DataFrame, measure: str, by: Sequence[str] = ()) -> DataFrame:
    """Return all rows with the minimum `measure` per group. Null keys form their own groups."""
    return _filter_to_extreme(df, measure, by, F.min)


def _filter_to_extreme(
    df: DataFrame, measure: str, by: Sequence[str], agg_func: Callable[[str], Column]
) -> DataFrame:
    """Aggregate and join back, since a window would send a group, or all its ties, to one task."""
    df = df.where(isnotnull(measure))
    if not by:
        return df.where(col(measure) == df.agg(agg_func(measure)).scalar())
    join_key = struct(*by, measure).alias("_place")
    extrema = broadcast_if_small(
        df.groupBy(*by).agg(agg_func(measure).alias(measure)).select(join_key)
    )
    return look_up_salted(
        df.select("*", join_key), extrema, "_place", "left_semi"
    ).drop("_place")


def exact_quantile(
    df: DataFrame, value_col: str, quantile: Fraction, by: Sequence[str], alias: str
) -> DataFrame:
    """Return the smallest value per group whose cumulative distribution is at least `quantile`.

    Nulls are ignored. Intended for low-cardinality values such as days: only a histogram is sorted.
    """
    histogram = df.where(isnotnull(value_col)).groupBy(*by, value_col).count()
    window = Window.partitionBy(*by).orderBy(value_col)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = F.sum("count").over(window)
    total = F.sum("count").over(full_window)
    return (
        histogram.withColumn(
            "_reached", cumulative * quantile.denominator >= total * quantile.numerator
        )
        .where("_reached")
        .groupBy(*by)
        .agg(F.min(value_col).alias(alias))
    )


def latest_as_of(df: DataFrame, key: str, date_col: str, cutoff: object) -> DataFrame:
    """Return all rows for each non-null key's latest date on or before `cutoff`."""
    df = df.where(isnotnull(key) & (col(date_col) <= lit(cutoff)))
    latest_dates = df.groupBy(key).agg(F.max(date_col).alias(date_col))
    return look_up_salted(df, latest_dates, [key, date_col], "left_semi")
