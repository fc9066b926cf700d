"""Binary search on sorted arrays, and key lookups on large tables using predicate pushdown."""

from collections.abc import Callable, Iterable, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_size,
    call_function,
    col,
    floor,
    get,
    greatest,
    lit,
    log2,
    sequence,
    when,
)

from servicebay.operators.joins import broadcast_if_small, look_up_salted, union_all

# Maximum number of values in a pushed-down filter. Longer lists cost more to plan than they save.
MAX_PUSHED_VALUES = 1_000

# Parquet prunes pages by each value for IN lists up to this length, and by min/max for longer ones.
_SHORT_LIST = 10


def count_leading(array: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count the leading elements that satisfy `predicate`, using binary search.

    All matching elements must come first. A null predicate result is treated as false, and a null
    array as empty.
    """
    highest_bit = greatest(floor(log2(array_size(array) + 0.5)), lit(0)).cast("int")

    def advance(count: Column, bit: Column) -> Column:
        candidate = count + call_function("shiftleft", lit(1), bit)
        return when(predicate(get(array, candidate - 1)), candidate).otherwise(count)

    return aggregate(sequence(highest_bit, lit(0), lit(-1)), lit(0), advance)


def last_where(array: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the last element counted by `count_leading`, or null if there is none."""
    return get(array, count_leading(array, predicate) - 1)


def is_one_of(column: str, values: Sequence[object]) -> Column:
    """Build an `isin` filter that also lets the scan skip pages between sparse values."""

    def build_chunked_filter(chunk: Sequence[object]) -> Column:
        if len(chunk) <= _SHORT_LIST:
            return col(column).isin(*chunk)
        return build_chunked_filter(chunk[: len(chunk) // 2]) | build_chunked_filter(
            chunk[len(chunk) // 2 :]
        )

    in_values = col(column).isin(*values)
    should_chunk = _SHORT_LIST < len(values) <= MAX_PUSHED_VALUES
    return in_values & build_chunked_filter(values) if should_chunk else in_values


def collect_pushdown_values(values: DataFrame, num_scans: int = 1) -> list | None:
    """Collect a single column's distinct non-null values; return None if too many to push down."""
    limit = num_scans * MAX_PUSHED_VALUES
    collected = values.dropna().distinct().limit(limit + 1).collect()
    return [value for (value,) in collected] if len(collected) <= limit else None


def filter_by_numbers(
    rows: DataFrame, column: str, numbers: Iterable[int]
) -> DataFrame:
    """Filter a table sorted by `column` to the given integer values.

    All values are pushed down: each batch of `MAX_PUSHED_VALUES` gets its own scan, which reads
    only that batch's key range. Filters are built as SQL strings because Column expressions
    require several JVM calls per value.
    """

    def build_filter_sql(chunk: Sequence[int]) -> str:
        if len(chunk) <= _SHORT_LIST:
            return f"`{column}` IN ({', '.join(f'{number:d}' for number in chunk)})"
        return f"({build_filter_sql(chunk[: len(chunk) // 2])} OR {build_filter_sql(chunk[len(chunk) // 2 :])})"

    scans = [
        rows.where(build_filter_sql(batch))
        for batch in batched(sorted(set(numbers)), MAX_PUSHED_VALUES)
    ]
    return union_all(scans) if scans else rows.limit(0)


def filter_by_values(rows: DataFrame, values: DataFrame) -> DataFrame:
    """Return the rows that match the single, same-named column of `values`.

    Small value sets are pushed down to the scan, which uses statistics and Bloom filters to skip
    row groups and pages. Larger sets use a semi join.
    """
    (column,) = values.columns
    if (pushdown_values := collect_pushdown_values(values)) is not None:
        return rows.where(is_one_of(column, pushdown_values))
    return look_up_salted(
        rows, broadcast_if_small(values.distinct()), column, "left_semi"
    )
