"""Update, deduplicate and incrementally aggregate rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    date_from_unix_date,
    isnull,
    lit,
    max_by,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import DateType

from servicebay.operators.joins import (
    broadcast_if_small,
    is_small,
    look_up_salted,
    shared,
    union_all,
)
from servicebay.sources.scratch import materialize


def assign(df: DataFrame, updates: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Update matching rows with the non-key columns of `updates`, which has one row per key.

    Nulls overwrite existing values. Unmatched keys and columns missing from `df` are ignored.
    """
    update_cols = [
        name for name in updates.columns if name in df.columns and name not in key_cols
    ]
    updates = broadcast_if_small(
        updates.select(*key_cols, struct(*update_cols).alias("_change"))
    )
    update = col("_change")
    is_unmatched = isnull("_change")
    values = {
        name: when(is_unmatched, col(name)).otherwise(update[name])
        for name in update_cols
    }
    return (
        look_up_salted(df, updates, key_cols, "left")
        .withColumns(values)
        .select(df.columns)
    )


def latest_per_key(df: DataFrame, key_cols: Sequence[str], order_col: str) -> DataFrame:
    """Return the row with the highest `order_col` per key, using map-side partial aggregation."""
    latest = max_by(
        struct(*(name for name in df.columns if name not in key_cols)), order_col
    )
    return df.groupBy(*key_cols).agg(latest.alias("_last")).select(*key_cols, "_last.*")


def one_per_key(df: DataFrame, key_cols: Sequence[str], output_col: str) -> DataFrame:
    """Return each key's minimum row as struct `output_col`; `<output_col>_differs` flags conflicts."""
    row = struct(*df.columns)
    return df.groupBy(*key_cols).agg(
        F.min(row).alias(output_col),
        (F.min(row) != F.max(row)).alias(f"{output_col}_differs"),
    )


def increment_totals(
    totals: DataFrame, deltas: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return updated totals for only the keys in `deltas`, summing the non-key columns.

    Both inputs have one row per non-null key. Totals outside the date range of `deltas` aren't
    shuffled. If the remaining totals are small, deltas for new keys also skip the shuffle.
    """
    key_cols, deltas = list(key_cols), shared(deltas)
    if is_small(deltas):
        return _sum_updated_keys(
            totals.join(broadcast(deltas), key_cols, "left_semi"), deltas, key_cols
        )
    totals = materialize(_filter_to_date_range(deltas.select(key_cols), totals))
    if not is_small(totals):
        return _sum_updated_keys(totals, deltas, key_cols)
    updates, inserts = (
        deltas.join(broadcast(totals), key_cols, how) for how in ("semi", "anti")
    )
    return _sum_updated_keys(totals, updates, key_cols).unionByName(
        inserts.select(totals.columns)
    )


def _filter_to_date_range(keys_df: DataFrame, df: DataFrame) -> DataFrame:
    """Filter to the date range of `keys_df`, using literals to allow pushdown past upsert merges."""
    for name in (
        field.name for field in keys_df.schema if field.dataType == DateType()
    ):
        bounds = keys_df.agg(F.min(unix_date(name)), F.max(unix_date(name))).first()
        min_date, max_date = (
            date_from_unix_date(lit(day).cast("int")) for day in bounds
        )
        df = df.where(col(name).between(min_date, max_date))
    return df


def _sum_updated_keys(
    totals: DataFrame, deltas: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in totals.columns if name not in key_cols]
    return (
        union_all([totals, deltas.withColumn("_added", lit(True))])
        .groupBy(*key_cols)
        .agg(*sums, bool_or("_added").alias("_added"))
        .where("_added")
        .drop("_added")
    )
