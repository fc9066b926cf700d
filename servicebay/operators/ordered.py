"""Running aggregates over groups that may be too large for one task.

A window function processes each group in a single task. This module instead range-partitions rows
by the grouping and ordering columns, splitting a skewed group into consecutive slices. Each slice
is aggregated independently and combined with the aggregate of the group's preceding slices.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, spark_partition_id, struct

from servicebay.functions.logic import zero_if_null
from servicebay.operators.joins import broadcast_if_small, is_small
from servicebay.sources.scratch import materialize


class RunningAggregate(NamedTuple):
    """An associative aggregate of a column, with a function to merge two partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column | str) -> RunningAggregate:
    """Define a running sum that is 0 when there are no values."""
    return RunningAggregate(
        value, F.sum, lambda left, right: zero_if_null(left) + zero_if_null(right)
    )


def running_max(value: Column | str) -> RunningAggregate:
    """Define a running maximum. For structs that start with the sort key, this is the latest."""
    return RunningAggregate(value, F.max, greatest)


def with_preceding_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add aggregates over the preceding rows in each group, excluding the current row."""

    def preceding_window(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Window:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return window.rowsBetween(Window.unboundedPreceding, -1)

    if is_small(df):
        window = preceding_window(by, order_by)
        return df.withColumns(
            {
                name: agg.combine(agg.aggregate(agg.value).over(window), lit(None))
                for name, agg in aggregates.items()
            }
        )

    # Materialize because range boundaries are sampled and could differ between evaluations.
    sliced = materialize(
        df.repartitionByRange(*by, *order_by).withColumn("_slice", spark_partition_id())
    )
    slice_key = struct(*by, "_slice").alias("_piece")
    slice_window = preceding_window(by, ["_slice"])
    row_window = preceding_window(["_piece"], order_by)
    prefix_aggregates = (
        sliced.groupBy(*by, "_slice")
        .agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        .select(
            slice_key,
            count("*").over(slice_window).alias("_earlier_slices"),
            *(
                agg.aggregate(name).over(slice_window).alias(f"_carried_{name}")
                for name, agg in aggregates.items()
            ),
        )
        # Only groups that cross a range boundary need a prefix, leaving at most one row per slice.
        .where(col("_earlier_slices") > 0)
    )
    results = [
        agg.combine(agg.aggregate(agg.value).over(row_window), col(f"_carried_{name}"))
        for name, agg in aggregates.items()
    ]
    return (
        sliced.select("*", slice_key)
        .join(broadcast_if_small(prefix_aggregates), "_piece", "left")
        .select(
            *df.columns,
            *(result.alias(name) for name, result in zip(aggregates, results)),
        )
    )
