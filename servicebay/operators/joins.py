"""Join helpers with size-aware broadcasting and salting for skewed keys."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    explode,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from servicebay.functions.logic import all_not_null
from servicebay.sources.scratch import materialize

# Maximum number of keys to salt. Any other key accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000

_UNKNOWN_BYTES = 2**63 - 1


def input_bytes(rows: DataFrame) -> int:
    """Return the total input file size without running a job. Unknown sizes count as very large."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(rows: DataFrame, bytes_per_task: int) -> int:
    """Estimate the task count at `bytes_per_task` of input each, for jobs that expand their input."""
    total_bytes = input_bytes(rows)
    default = shuffle_partitions(rows)
    if total_bytes >= _UNKNOWN_BYTES:
        return default
    return max(
        total_bytes // bytes_per_task,
        min(default, rows.sparkSession.sparkContext.defaultParallelism),
    )


def is_small(rows: DataFrame, growth_factor: int = 1) -> bool:
    """Return whether the input size times `growth_factor` is within the broadcast threshold.

    `growth_factor` accounts for plans that expand their input.
    """
    return input_bytes(rows) * growth_factor <= _broadcast_threshold(rows)


def broadcast_if_small(side: DataFrame, growth_factor: int = 1) -> DataFrame:
    """Prepare a join side that is expected to be small, regardless of its input size.

    Broadcast it if its input is small. Otherwise materialize it so Spark can choose the join
    strategy from its actual size. This avoids shuffling a large table to join a few rows, and
    falls back to a shuffle join if `side` turns out to be large.
    """
    if is_small(side, growth_factor):
        return broadcast(side)
    return materialize(side) if _broadcast_threshold(side) > 0 else side


def shared(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame that a plan reads multiple times, unless its input is small."""
    return rows if is_small(rows) else materialize(rows)


def look_up(
    rows: DataFrame, side: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed `rows` to a `side` with few rows per join key.

    Adaptive query execution (AQE) splits a skewed partition only if both inputs come directly from
    a shuffle and nothing downstream reuses the join's partitioning. Neither holds when aggregating
    by a key and joining back, so the keys are re-derived before and after the join.
    """
    on = [on] if isinstance(on, str) else list(on)
    return _reset_partitioning(rows.join(_reset_partitioning(side, on), on, how), on)


def look_up_salted(
    rows: DataFrame,
    side: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    keys: DataFrame | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join a fact table like `look_up`, salting hot keys to spread them across all partitions.

    AQE detects skew by compressed size, so it can miss large numbers of identical rows. Hot key
    detection scans the key columns of `keys` (default: `rows`) once, and is skipped if that input
    is small or `side` will be broadcast. Rows with the same hot key and input partition share a
    salt unless they differ in `spread_by`, which should list only columns that are already read.
    """
    on = [on] if isinstance(on, str) else list(on)
    keys = rows if keys is None else keys
    if is_small(keys) or _will_be_broadcast(side):
        return rows.join(side, on, how)
    num_salts = shuffle_partitions(rows)
    hot_key_hashes = hot_hashes(keys, on, num_salts)
    if not hot_key_hashes:
        # With very many partitions, a key too rare for the top-k sketch can still cause skew.
        return (
            look_up(rows, side, on, how)
            if num_salts > MAX_HOT_KEYS
            else rows.join(side, on, how)
        )
    return _salted_join(rows, side, on, how, hot_key_hashes, spread_by)


def look_up_skewed(
    rows: DataFrame, side: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join on an inherently skewed key, using the same salted plan for tables of any size.

    The salt is derived from all columns. If there are no hot keys, a placeholder hash is used,
    because Spark would constant-fold an empty IN list and optimize the salt away.
    """
    hot_key_hashes = hot_hashes(rows, [on], shuffle_partitions(rows))
    return _salted_join(rows, side, [on], how, hot_key_hashes or [0], rows.columns)


def _salted_join(
    rows: DataFrame,
    side: DataFrame,
    on: list[str],
    how: str,
    hot_key_hashes: list[int],
    spread_by: Sequence[str],
) -> DataFrame:
    num_salts = shuffle_partitions(rows)
    is_hot = xxhash64(*on).isin(hot_key_hashes)
    # The partition ID separates even duplicate rows and, like the hash, is stable across retries.
    row_hash = F.hash(*spread_by).cast("bigint") if spread_by else lit(0)
    salt = when(
        is_hot, pmod(spark_partition_id() + row_hash, num_salts).cast("int")
    ).otherwise(0)
    all_salts = sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
    rows = rows.withColumn("_salt", salt)
    side = side.withColumn("_salt", explode(all_salts))
    return look_up(rows, side, [*on, "_salt"], how).drop("_salt")


def distinct_for_join(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate rows so that a join on `key` can reuse the shuffle, unless the key is skewed."""
    partitions = shuffle_partitions(rows)
    if (
        is_small(rows)
        or partitions > MAX_HOT_KEYS
        or hot_hashes(rows, [key], partitions)
    ):
        return rows.distinct()
    return rows.repartition(key).distinct()


def with_membership(
    rows: DataFrame,
    lookup_df: DataFrame,
    flag_col: str,
    *,
    usually: bool = True,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean `flag_col` indicating whether each row's key exists in `lookup_df`.

    The columns of `lookup_df` form the join key. Keys containing nulls never match, and rows are
    never duplicated. If both sides are large, only the keys are compared, and those whose result
    differs from the expected value, `usually`, are joined back to the rows.
    `keys` is an optional DataFrame with the same keys as `rows` that is cheaper to compute.
    """
    on, keys = lookup_df.columns, rows if keys is None else keys
    probe_keys = keys.select(on).where(all_not_null(on)).distinct()

    def distinct_with_flag(df: DataFrame) -> DataFrame:
        return df.distinct().withColumn(flag_col, lit(True))

    is_member = isnotnull(flag_col)
    if is_small(lookup_df):
        joined = rows.join(broadcast(distinct_with_flag(lookup_df)), on, "left")
    elif is_small(probe_keys):
        # The range filter lets the scan skip most files of a history table with ascending keys.
        bounds = (keys.agg(agg_func(on[0])).scalar() for agg_func in (F.min, F.max))
        in_range = col(on[0]).between(*bounds)
        matched = lookup_df.where(in_range).join(broadcast(probe_keys), on, "left_semi")
        joined = rows.join(
            broadcast(materialize(distinct_with_flag(matched))), on, "left"
        )
    else:
        # Use an outer join: Spark would push a semi or anti join below the keys' `distinct`.
        compared = probe_keys.join(distinct_with_flag(lookup_df), on, "left")
        exceptions = compared.where(is_member != usually).withColumn(
            flag_col, lit(True)
        )
        joined = look_up_salted(
            rows, broadcast_if_small(exceptions), on, "left", keys=keys
        )
        if usually:
            is_member = isnull(flag_col) & all_not_null(on)
    return joined.select(*rows.columns, is_member.alias(flag_col))


def with_memberships(rows: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Add a `with_membership` flag for each lookup, assuming that most keys will match.

    For large inputs, a single scan and shuffle find the keys missing from any large lookup.
    """
    large_lookups = {
        flag: lookup_df
        for flag, lookup_df in lookups.items()
        if not is_small(lookup_df)
    }
    large_lookups = (
        large_lookups if len(large_lookups) > 1 and not is_small(rows) else {}
    )

    def encode_key(flag: str) -> Column:
        """Encode the join key with length prefixes to avoid collisions. Nulls propagate."""
        values = [col(name).cast("string") for name in large_lookups[flag].columns]
        parts = [part for value in values for part in (length(value), lit(":"), value)]
        return concat(lit(f"{list(large_lookups).index(flag)}:"), *parts).alias("_key")

    flagged = rows
    if large_lookups:
        probe_keys = rows.select(
            explode(array(*map(encode_key, large_lookups))).alias("_key")
        )
        lookup_keys = [
            large_lookups[flag].select(encode_key(flag), lit(True).alias("_held"))
            for flag in large_lookups
        ]
        is_missing = F.max("_held").isNull().alias("_lacks")
        keys = union_all([probe_keys, *lookup_keys]).groupBy("_key").agg(is_missing)
        missing = broadcast_if_small(keys.where("_lacks"))
        needs_shuffle = not _will_be_broadcast(missing)
        for index, flag in enumerate(large_lookups):
            missing_in_lookup = missing.where(col("_key").startswith(f"{index}:"))
            # Many missing keys in one lookup must not force a shuffle join for the other lookups.
            join_side = (
                broadcast_if_small(missing_in_lookup) if needs_shuffle else missing
            )
            joined = look_up_salted(
                flagged.select("*", encode_key(flag)),
                join_side,
                "_key",
                "left",
                keys=rows.select(encode_key(flag)),
            )
            is_member = isnotnull("_key") & isnull("_lacks")
            flagged = joined.select(*flagged.columns, is_member.alias(flag))
    for flag, lookup_df in lookups.items():
        if flag not in large_lookups:
            flagged = with_membership(flagged, lookup_df, flag, keys=rows)
    return flagged


def not_in(rows: DataFrame, values: DataFrame) -> DataFrame:
    """Filter `rows` with SQL NOT IN semantics against the single, same-named column of `values`.

    As in SQL, a null on either side is unknown. Spark's own NOT IN broadcasts the values regardless
    of size, so this uses a regular anti join guarded by two EXISTS subqueries.
    """
    (column,) = values.columns
    is_comparable = isnotnull(column) & ~values.where(isnull(column)).exists()
    candidates = rows.where(is_comparable | ~values.exists())
    return look_up_salted(candidates, values.distinct(), column, "left_anti", keys=rows)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _reset_partitioning(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Wrap `keys` in no-op expressions to hide the existing partitioning from the planner."""
    return rows.withColumns({key: when(isnotnull(key), col(key)) for key in keys})


def hot_hashes(rows: DataFrame, on: Sequence[str], partitions: int) -> list[int]:
    """Return hashes of keys with more rows than an average partition, using a top-k sketch."""
    top_k = expr(
        f"approx_top_k(key, {min(partitions, MAX_HOT_KEYS)}, {4 * MAX_HOT_KEYS})"
    )
    counts, total = (
        rows.select(xxhash64(*on).alias("key")).agg(top_k, F.count("*")).first()
    )
    return [key for key, count in counts if count * partitions > total]


def _will_be_broadcast(side: DataFrame) -> bool:
    """Return whether `side` has a broadcast hint or an estimated size within the threshold.

    Spark estimates the size of a join as the product of its input sizes.
    """
    execution = side._jdf.queryExecution()
    root = execution.analyzed()
    if (
        root.nodeName() == "ResolvedHint"
        and "strategy=broadcast" in root.hints().toString()
    ):
        return True
    estimated_bytes = execution.optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= _broadcast_threshold(side)


def _broadcast_threshold(rows: DataFrame) -> int:
    return rows.sparkSession._jconf.autoBroadcastJoinThreshold()
