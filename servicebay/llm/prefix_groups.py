"""Vertical partitioning: split a suffix tree by prefix into groups that fit a memory budget.

Based on Mansour et al., "ERA: Efficient Serial and Parallel Suffix Tree Construction for Very Long
Strings" (2011). Prefixes whose suffix count exceeds the budget are extended one word at a time
until all fit. Frequent prefixes are then bin-packed into groups, largest first. Rare prefixes are
too numerous to list, so they are hash-partitioned into additional groups. Prefixes are represented
only by 64-bit hashes; a collision can skew group sizes but does not affect counts.
"""

import heapq
import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np

from servicebay.llm.packed import mix64


def _empty_array() -> np.ndarray:
    return np.zeros(0, np.int64)


@dataclass(frozen=True)
class PrefixGroups:
    """A partitioning plan: sorted `extended` prefixes, and sorted `listed` ones mapped to `groups`.

    Unlisted prefixes are hash-partitioned into the first `n_hashed` groups.
    """

    extended: np.ndarray = field(default_factory=_empty_array)
    listed: np.ndarray = field(default_factory=_empty_array)
    groups: np.ndarray = field(default_factory=_empty_array)
    n_hashed: int = 1

    def extending(self, prefixes: Iterable[int]) -> "PrefixGroups":
        return PrefixGroups(np.union1d(self.extended, np.fromiter(prefixes, np.int64)))

    def packing(
        self, sizes: Mapping[int, int], n_unlisted: int, budget: int
    ) -> "PrefixGroups":
        """Bin-pack prefixes by suffix count, reserving hash groups for `n_unlisted` suffixes."""
        n_hashed = max(math.ceil(n_unlisted / budget), 1)
        loads = []
        groups = {}
        for prefix in sorted(sizes, key=lambda prefix: (-sizes[prefix], prefix)):
            fits = loads and loads[0][0] + sizes[prefix] <= budget
            load, groups[prefix] = (
                heapq.heappop(loads) if fits else (0, n_hashed + len(loads))
            )
            heapq.heappush(loads, (load + sizes[prefix], groups[prefix]))
        listed, group_ids = np.array(sorted(groups.items()), np.int64).reshape(-1, 2).T
        return PrefixGroups(self.extended, listed, group_ids, n_hashed)

    def is_extended(self, prefixes: np.ndarray) -> np.ndarray:
        return _isin_sorted(prefixes, self.extended)

    def group_of(self, prefixes_by_length: Iterator[np.ndarray]) -> np.ndarray:
        """Return each suffix's group, determined by its shortest non-extended prefix."""
        keys = next(prefixes_by_length)
        for longer_prefixes in prefixes_by_length:
            keys = np.where(self.is_extended(keys), longer_prefixes, keys)
        groups = keys % self.n_hashed
        is_listed = _isin_sorted(keys, self.listed)
        groups[is_listed] = self.groups[self.listed.searchsorted(keys[is_listed])]
        return groups


def prefix_hashes(
    root_hashes: np.ndarray, word_hashes: Iterable[np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield hashes of successively longer prefixes by folding word hashes into the root hashes."""
    hashes = root_hashes
    for next_word_hashes in word_hashes:
        hashes = mix64(hashes) + next_word_hashes
        yield hashes.view(np.int64)


def _isin_sorted(values: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    if not len(sorted_keys):
        return np.zeros(len(values), bool)
    return sorted_keys.take(sorted_keys.searchsorted(values), mode="clip") == values
