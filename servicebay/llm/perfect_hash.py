"""A minimal perfect hash that maps n known keys to slots 0 to n - 1, using about 3.3 bits per key.

Based on Limasset et al., "Fast and scalable minimal perfect hashing for massive key sets" (2017).
Each level hashes keys into a bit array. A key with no collision sets its bit, and colliding keys
move to the next, smaller level. A key's slot is its rank: the number of set bits before its own.
"""

from dataclasses import dataclass

import numpy as np

from servicebay.llm.packed import prefix_sums, mix64

NO_SLOT = -1

# Each level has two bits per key, so about 60% of its keys have no collision.
_KEYS_PER_WORD = 32


@dataclass(frozen=True)
class PerfectHash:
    """Per-level bit arrays concatenated as 64-bit `words`, with their word counts in `row_words`."""

    words: np.ndarray
    row_words: list[int]

    @classmethod
    def of(cls, high: np.ndarray, low: np.ndarray) -> "PerfectHash":
        """Build the hash from distinct 128-bit keys, given as their unsigned 64-bit halves."""
        levels = []
        while len(high):
            n_words = -(-len(high) // _KEYS_PER_WORD)
            positions = _bit_positions(high, low, len(levels), n_words)
            is_set = np.bincount(positions, minlength=64 * n_words) == 1
            if not is_set.any() and len(np.unique([high, low], axis=1).T) < len(high):
                raise ValueError("the keys of a perfect hash must differ")
            levels.append(np.packbits(is_set, bitorder="little").view("<u8"))
            high = high[~is_set[positions]]
            low = low[~is_set[positions]]
        return cls(
            np.concatenate([np.zeros(0, "<u8"), *levels]),
            [len(level) for level in levels],
        )

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key gets `NO_SLOT` or an arbitrary key's slot."""
        word_ranks = prefix_sums(np.bitwise_count(self.words))
        slots = np.full(len(high), NO_SLOT)
        pending = np.arange(len(high))
        level_offset = 0
        for level, n_words in enumerate(self.row_words):
            positions = _bit_positions(high[pending], low[pending], level, n_words)
            indices = level_offset + (positions >> 6)
            masks = np.uint64(1) << (positions & 63).view(np.uint64)
            is_set = self.words[indices] & masks != 0
            indices, masks = indices[is_set], masks[is_set]
            slots[pending[is_set]] = word_ranks[indices] + np.bitwise_count(
                self.words[indices] & (masks - 1)
            )
            pending = pending[~is_set]
            level_offset = level_offset + n_words
        return slots


def _bit_positions(
    high: np.ndarray, low: np.ndarray, level: int, n_words: int
) -> np.ndarray:
    hashes = mix64(mix64(high + np.uint64(level)) + low)
    return (hashes % np.uint64(64 * n_words)).view(np.int64)
