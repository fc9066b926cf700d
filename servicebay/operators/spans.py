"""Periods `(after, until]`, merged per key so that a point can be tested without a range join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct, unix_date, when

from servicebay.functions.logic import is_true, all_not_null
from servicebay.operators.search import last_where


def merge_spans(
    periods: DataFrame, keys: Sequence[str], cluster_by: Sequence[str] = ()
) -> DataFrame:
    """Merge each key's overlapping or touching periods into disjoint ones.

    `periods` has the keys and the dates `after` (exclusive) and `until` (inclusive); so has the
    result. Periods that are empty or have a null are left out. However many rows a key has, it is
    reduced to one per calendar day before anything is sorted. `cluster_by`, some of the keys, lets
    a following aggregation reuse the partitioning.
    """
    # Periods that touch one day merge by their extremes alone, and so before the shuffle. Most
    # reach the end of the 32 days in which they start.
    start = unix_date("after")
    touched = when(unix_date("until") >= start.bitwiseOR(31), start.bitwiseOR(31))
    longest = (
        periods.where(all_not_null(keys) & (col("until") > col("after")))
        .groupBy(*keys, touched.otherwise(start))
        .agg(F.min("after").alias("after"), F.max("until").alias("until"))
    )
    if cluster_by:
        longest = longest.repartition(*cluster_by)
    in_order = Window.partitionBy(*keys).orderBy("after")
    reach = F.max("until").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        longest.withColumn("opens", when(~is_true(col("after") <= reach), col("after")))
        .select(*keys, F.max("opens").over(in_order).alias("after"), "until")
        .groupBy(*keys, "after")
        .agg(F.max("until").alias("until"))
    )


def collect_spans(*labels: str) -> Column:
    """Aggregates merged periods, at most one per two calendar days and key, into a sorted array."""
    return sort_array(collect_list(struct(*labels, "after", "until")))


def is_within(span: Column, day: Column) -> Column:
    return (span["after"] < day) & (day <= span["until"])


def covers(spans: Column, day: Column) -> Column:
    """Whether the day lies in one of some disjoint, sorted spans; false if either is null."""
    return is_true(day <= last_where(spans, lambda span: span["after"] < day)["until"])
