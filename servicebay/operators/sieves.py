"""Pre-filter join inputs with a Bloom filter when there are too many keys to broadcast."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from servicebay.functions.logic import is_true
from servicebay.sources.scratch import materialize

KEYS_PER_WORD = 6
BITS_PER_KEY = 3

# Caps the bit array at 8 MB. More keys only add false positives, which the exact join removes.
MAX_WORDS = 1 << 20


class BloomFilter:
    """A Bloom filter over `keys`, stored as a table of 64-bit words and applied by broadcast join.

    Filtered rows must have key columns with the same names and types. There are no false negatives.
    """

    def __init__(self, keys: DataFrame):
        key_hash = xxhash64(*keys.columns)
        self._place = pmod(key_hash, min(keys.count() // KEYS_PER_WORD + 1, MAX_WORDS))
        self._mask = lit(0)
        for i in range(1, BITS_PER_KEY + 1):
            self._mask = self._mask.bitwiseOR(
                _bit_mask(shiftright(key_hash, 64 - 6 * i))
            )
        keys_by_word = keys.groupBy(self._place.alias("_place"))
        self._words = materialize(keys_by_word.agg(bit_or(self._mask).alias("_word")))

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return the rows that may match a key, including false positives."""
        return self._select(df, True)

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows that the filter rules out, the complement of `candidates`."""
        return self._select(df, False)

    def _select(self, df: DataFrame, keep_matches: bool) -> DataFrame:
        joined = df.join(broadcast(self._words), self._place == col("_place"), "left")
        might_contain = is_true(col("_word").bitwiseAND(self._mask) == self._mask)
        return joined.where(might_contain == keep_matches).select(df.columns)


def _bit_mask(bit_index: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(bit_index, 64).cast("int")
    )
