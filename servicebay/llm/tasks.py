"""Apply numpy functions to DataFrame rows in chunks to bound per-task memory."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from servicebay.llm.packed import change_mask, prefix_sums
from servicebay.operators.joins import shuffle_partitions

# Intermediate arrays take tens of times as much memory as the text in a chunk.
CHUNK_BYTES = 1 << 20

Columns = Sequence[pa.Array | np.ndarray | list]


def to_valid_utf8(text: Column | str) -> Column:
    """Convert text to valid UTF-8 bytes. Nulls become empty and malformed bytes become U+FFFD."""
    return make_valid_utf8(coalesce(text, lit(""))).cast("binary")


def map_rows(
    df: DataFrame,
    func: Callable[..., Columns],
    input_cols: Sequence[Column | str],
    output_ddl: str,
    keep: Sequence[str],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Map each row to its `keep` columns followed by the columns declared in `output_ddl`.

    `func` takes one Arrow array per input column and returns one array per output column. An output
    column replaces a `keep` column of the same name. Rows are never split across chunks, even if
    they exceed `chunk_bytes`.
    """

    def apply_with_row_indices(*arrays: pa.Array) -> Columns:
        return np.arange(len(arrays[0])), *func(*arrays)

    return expand_rows(
        df, apply_with_row_indices, input_cols, output_ddl, keep, chunk_bytes
    )


def expand_rows(
    df: DataFrame,
    func: Callable[..., Columns],
    input_cols: Sequence[Column | str],
    output_ddl: str,
    keep: Sequence[str],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Like `map_rows`, but emit any number of output rows per input row.

    The first array that `func` returns holds the input row index of each output row.
    """
    output_schema = StructType.fromDDL(output_ddl)
    keep = [name for name in keep if name.lower() not in output_schema.names]
    selected_df = df.select(*keep, *input_cols)
    schema = StructType(
        [*selected_df.schema.fields[: len(keep)], *output_schema.fields]
    )
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_sizes = sum(map(_sizes, batch.columns[len(keep) :]))
            for chunk in _split_batch(
                batch, prefix_sums(row_sizes)[:-1] // chunk_bytes
            ):
                row_indices, *results = func(*chunk.columns[len(keep) :])
                passthrough = [
                    column.take(row_indices) for column in chunk.columns[: len(keep)]
                ]
                yield _to_record_batch([*passthrough, *results], arrow_schema)

    positional_df = selected_df.toDF(
        *(f"_{i}" for i in range(len(selected_df.columns)))
    )
    return positional_df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    group_col: str,
    output_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
    *,
    in_turn: bool = False,
) -> DataFrame:
    """Repartition by the integer column `group_col` and apply `func` to chunks of whole groups.

    Unlike `applyInArrow`, this handles thousands of small groups in one call. The caller must split
    groups that are too large for a task. For large groups numbered from 0, set `in_turn` to assign
    them to partitions round-robin and avoid the skew that hash partitioning would cause.
    """
    schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            row_offsets = prefix_sums(sum(map(_sizes, batch.columns)))[:-1]
            group_offsets = np.maximum.accumulate(
                row_offsets * change_mask(batch[group_col].to_numpy())
            )
            chunks = _split_batch(batch, group_offsets // chunk_bytes)
            yield from (
                _to_record_batch(func(chunk), arrow_schema) for chunk in chunks[:-1]
            )
            pending = chunks[-1:]
        yield from (_to_record_batch(func(chunk), arrow_schema) for chunk in pending)

    # Set the partition count explicitly, since the cost per byte is far higher than AQE assumes.
    n_partitions = shuffle_partitions(df)
    partition_id = pmod(group_col, n_partitions).cast("int")
    partitioned_df = (
        df.repartitionById(n_partitions, partition_id)
        if in_turn
        else df.repartition(n_partitions, group_col)
    )
    return partitioned_df.sortWithinPartitions(group_col).mapInArrow(
        process_partition, schema
    )


def _sizes(column: pa.Array) -> np.ndarray:
    """Estimate the size of each value in bytes."""
    if pa.types.is_list(column.type):
        return 8 + 4 * column.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    if column.type in (pa.binary(), pa.large_binary(), pa.string(), pa.large_string()):
        return 8 + pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
    return np.full(len(column), 8)


def _split_batch(batch: pa.RecordBatch, chunk_ids: np.ndarray) -> list[pa.RecordBatch]:
    bounds = [*np.flatnonzero(change_mask(chunk_ids)).tolist(), len(batch)]
    return [batch.slice(start, end - start) for start, end in pairwise(bounds)]


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        column.cast(dtype) if isinstance(column, pa.Array) else pa.array(column, dtype)
        for column, dtype in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
