"""Z-order rows to enable data skipping for filters on either of two columns.

Each value is mapped to its quantile rank within its column, and the bits of the two ranks are
interleaved. Rows that are close in Z-order are close in both columns, so every page and file
covers a narrow range of each. Using ranks makes this work for strings and skewed values too.
"""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    from_json,
    get,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

# Keys are queried by point lookup and dates by range, so the key gets twice as many bits.
DATE_BITS = 6
KEY_BITS = 2 * DATE_BITS

# Approximate sample size, regardless of table size.
SAMPLED_ROWS = 8 << KEY_BITS


def cluster_rows(
    rows: DataFrame, key_col: str, date_col: str | None = None
) -> DataFrame:
    """Cluster by key and date with `z_order_rows`, or sort by a unique key if no date is given."""
    return (
        rows.orderBy(key_col)
        if date_col is None
        else z_order_rows(rows, key_col, date_col)
    )


def z_order_rows(rows: DataFrame, key_col: str, date_col: str) -> DataFrame:
    """Range-partition and sort the rows by Z-value, with nulls first.

    Rows with the same Z-value are sorted by key, so at any table size a key has at most one
    contiguous run per date range. Hot keys are split by date, then by input partition.
    """
    bounds = _quantiles(rows, {key_col: KEY_BITS, date_col: DATE_BITS})

    def interleave_bits(position: int) -> Column:
        return (
            shiftright("_key_rank", 2 * position) % 4 * 2
            + shiftright("_date_rank", position) % 2
        )

    z_value = sum(
        interleave_bits(position) * 8**position for position in range(DATE_BITS)
    )
    return (
        rows.transform(with_rank, key_col, bounds[key_col], "_key_rank")
        .transform(with_rank, date_col, bounds[date_col], "_date_rank")
        .select(
            *rows.columns, z_value.alias("_cell"), spark_partition_id().alias("_origin")
        )
        .repartitionByRange("_cell", key_col, date_col, "_origin")
        .sortWithinPartitions("_cell", key_col, date_col)
        .drop("_cell", "_origin")
    )


def with_rank(rows: DataFrame, name: str, bounds: list, rank: str) -> DataFrame:
    """Add column `rank` with the number of `bounds` that are less than the value of column `name`.

    `bounds` holds 2 ** n - 1 JSON values in ascending order. Each binary search step is a
    projection, which Spark compiles; a higher-order function would be interpreted for every row.
    """
    array_type = ArrayType(rows.schema[name].dataType)
    step = len(bounds) + 1
    rows = rows.withColumn(rank, lit(0))
    while step > 1:
        midpoints = from_json(
            lit(json.dumps(bounds[step // 2 - 1 :: step])), array_type
        )
        is_above = when(get(midpoints, col(rank)) < col(name), 1).otherwise(0)
        rows = rows.withColumn(rank, col(rank) * 2 + is_above)
        step = step // 2
    return rows


def _quantiles(rows: DataFrame, bits: Mapping[str, int]) -> dict[str, list]:
    """Return each column's sampled boundaries for 2 ** bits equal-frequency bins, as JSON values."""

    def compute_bounds(name: str) -> Column:
        def get_quantile(index: Column) -> Column:
            return get(name, (index / 2 ** bits[name] * size(name)).cast("int"))

        return to_json(
            transform(sequence(lit(1), lit(2 ** bits[name] - 1)), get_quantile)
        )

    sample = rows.select(*bits).sample(
        min(SAMPLED_ROWS / max(rows.count(), 1), 1.0), seed=0
    )
    sorted_sample = sample.agg(
        *(sort_array(collect_list(name)).alias(name) for name in bits)
    )
    return dict(
        zip(
            bits,
            map(json.loads, sorted_sample.select(*map(compute_bounds, bits)).first()),
        )
    )
