"""Look up a batch of keys in a large stored table, at a cost nearly independent of table size.

A Bloom filter on the key column is built for each large folder on first lookup. Folders are
immutable, so filters never go stale. Each filter is a Parquet table sorted by block index. All of a
key's bits are in one block, so a probe reads one small page. Candidate keys are then looked up
exactly, and only in the folders whose filter matched. New keys, the common case, need no data scan.
If a batch would seek to a large fraction of a filter's pages, the whole filter is scanned instead.
"""

import math
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    get,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from servicebay.functions.logic import all_of
from servicebay.operators.joins import is_small, union_all
from servicebay.operators.search import (
    filter_by_numbers,
    collect_pushdown_values,
    filter_by_values,
)
from servicebay.parallel import run_in_parallel
from servicebay.sources.store import Store

FILTERS = "_filters"

# Each key sets one bit in every word of its block. These settings use 4 bytes per key and give a
# false positive rate of about 1 in 50,000.
BLOCK_WORDS = 8
KEYS_PER_BLOCK = 16

# The page seeks of one scan cost about as much as reading BLOCKS_PER_SCAN blocks sequentially.
# Scans per batch are capped at that break-even point, and at MAX_SCANS to keep planning fast.
BLOCKS_PER_SCAN = 2_000_000
MAX_SCANS = 64

# Keep pages small, and limit the row group size so that each page index stays small too.
_FILE_OPTIONS = {"parquet.page.row.count.limit": 100, "parquet.block.size": 4 << 20}


@dataclass(frozen=True)
class KeyFilter:
    """A split-block Bloom filter. Empty blocks are not stored."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(cls, keys: DataFrame) -> "KeyFilter":
        """Build a filter from one key column. Bits are merged map-side before the shuffle."""
        (key,) = keys.columns
        n_blocks = max(math.ceil(keys.count() / KEYS_PER_BLOCK), 1)
        words = array(*map(bit_or, _bit_masks(key))).alias("words")
        return cls(keys.groupBy(_block_index(key, n_blocks)).agg(words), n_blocks)

    def passing(self, keys: DataFrame) -> DataFrame:
        """Return the keys the filter might contain. `keys` must be small enough to broadcast."""
        (key,) = keys.columns
        probe_df = keys.select(key, _block_index(key, self.n_blocks))
        max_scans = min(math.ceil(self.n_blocks / BLOCKS_PER_SCAN), MAX_SCANS)
        block_indices = collect_pushdown_values(probe_df.select("block"), max_scans)
        blocks_df = (
            self.blocks
            if block_indices is None
            else filter_by_numbers(self.blocks, "block", block_indices)
        )
        # Joining on the raw column would make Spark copy every scan's predicates to the probe side.
        blocks_df = blocks_df.withColumn("block", F.abs("block"))
        bit_checks = (
            mask.bitwiseAND(get("words", i)) != 0
            for i, mask in enumerate(_bit_masks(key))
        )
        return (
            blocks_df.join(broadcast(probe_df), "block")
            .where(all_of(bit_checks))
            .select(key)
        )


def read_pruned_by_keys(store: Store, table: str, keys: DataFrame) -> DataFrame:
    """Read a superset of the rows matching `keys`, a DataFrame with one of the table's columns.

    Return the full table if it is small or has upserts, or if there are too many keys.
    """
    df = store.read(table)
    if is_small(df) or not is_small(keys) or store.has_upserts(table):
        return df
    (column,) = keys.columns
    keys = keys.select(col(column).cast(df.schema[column].dataType))

    def read_pruned_folder(folder: str) -> DataFrame:
        folder_df = store.read_folder(table, folder)
        if is_small(folder_df):
            return folder_df
        return filter_by_values(
            folder_df, get_or_build_filter(store, folder, column).passing(keys)
        )

    return union_all(
        run_in_parallel(store.spark, read_pruned_folder, store.folders(table))
    )


def get_or_build_filter(store: Store, folder: str, column: str) -> KeyFilter:
    """Load a folder's Bloom filter, building it first if needed.

    A new filter is written to a staging path, then renamed to its block count once complete.
    """
    filter_path = f"{FILTERS}/{folder}/{column}"
    spark = store.spark
    if not store.folder.names(filter_path):
        key_filter = KeyFilter.of(
            spark.read.parquet(store.folder / folder).select(column)
        )
        staging_path = f"{FILTERS}/{folder}/{uuid.uuid4().hex}.draft"
        key_filter.blocks.orderBy("block").write.options(**_FILE_OPTIONS).parquet(
            store.folder / staging_path
        )
        store.folder.rename(staging_path, f"{filter_path}/{key_filter.n_blocks}")
    (n_blocks,) = store.folder.names(filter_path)
    schema = "block long, words array<long>"
    return KeyFilter(
        spark.read.schema(schema).parquet(store.folder / f"{filter_path}/{n_blocks}"),
        int(n_blocks),
    )


def _block_index(key: str, n_blocks: int) -> Column:
    return pmod(xxhash64(key), n_blocks).alias("block")


def _bit_masks(key: str) -> list[Column]:
    """Return a single-bit mask per word, each positioned by six bits of the key's second hash."""
    second_hash = xxhash64(xxhash64(key))
    one = lit(1).cast("long")
    positions = (
        pmod(shiftright(second_hash, 6 * i), 64).cast("int") for i in range(BLOCK_WORDS)
    )
    return [call_function("shiftleft", one, position) for position in positions]
