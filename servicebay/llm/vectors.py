"""Exhaustive vector search over size-bounded query blocks and vector shards."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from servicebay.operators.joins import look_up_salted, shuffle_partitions
from servicebay.sources.scratch import materialize


def search_in_blocks(
    queries: DataFrame,
    vectors: DataFrame,
    join_keys: Sequence[str],
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    output_schema: str,
    vectors_per_shard: int,
    queries_per_block: int,
) -> DataFrame:
    """Search each query against all vectors that match it on `join_keys`.

    Both sides are hash-partitioned by `vec_id`, so neither hot keys nor duplicate vectors overload
    a task. `search_fn` is called for each matching pair of query block and vector shard; either
    may be empty. Both inputs are read twice, so they should be cheap to read.
    """

    def count_splits(df: DataFrame, split_size: int, output_col: str) -> DataFrame:
        return df.groupBy(*join_keys).agg(
            ceil(count("*") / split_size).alias(output_col)
        )

    counts = count_splits(vectors, vectors_per_shard, "n_shards"), count_splits(
        queries, queries_per_block, "n_blocks"
    )
    split_counts = materialize(DataFrame.join(*counts, list(join_keys)))

    def hash_to_split(count_col: str) -> Column:
        return pmod(xxhash64("vec_id"), col(count_col))

    def explode_splits(count_col: str) -> Column:
        return explode(sequence(lit(0).cast("long"), col(count_col) - 1))

    def group_by_split(df: DataFrame, shard: Column, block: Column) -> GroupedData:
        group_cols = [*join_keys, "shard", "block"]
        assigned = look_up_salted(df, split_counts, join_keys)
        assigned = assigned.select(
            *df.columns, shard.alias("shard"), block.alias("block")
        )
        # Re-alias the columns to avoid ambiguity, since both sides may come from the same table.
        assigned = assigned.toDF(*assigned.columns)
        return assigned.repartition(shuffle_partitions(df), *group_cols).groupBy(
            *group_cols
        )

    blocks = group_by_split(
        queries, explode_splits("n_shards"), hash_to_split("n_blocks")
    )
    shards = group_by_split(
        vectors, hash_to_split("n_shards"), explode_splits("n_blocks")
    )
    return blocks.cogroup(shards).applyInArrow(
        lambda block, shard: search_fn(block, shard), output_schema
    )


def top_k_per_query(
    candidates: DataFrame, query_cols: Sequence[str], k: int
) -> DataFrame:
    """Rank each query's results across shards by `score`, then `vec_id`, and keep the top `k`."""
    rank_window = Window.partitionBy(*query_cols).orderBy(desc("score"), "vec_id")
    return candidates.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= k
    )


def is_bounded(vector: Column, bound: float) -> Column:
    """Check that a vector is non-null and all components are numbers of magnitude below `bound`."""
    # NaN sorts above infinity. With null elements and no match, `array_contains` returns null.
    in_range = (array_min(vector) > -bound) & (array_max(vector) < bound)
    return (in_range | (size(vector) == 0)) & ~array_contains(vector, bound)


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    values = np.asarray(pc.list_flatten(lists))
    return values.reshape(len(lists), len(values) // max(len(lists), 1))
