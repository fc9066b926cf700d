"""Vectorized byte-pair encoding (BPE), applied in merge rounds over one flat array of symbols.

A word needs about one round per symbol, so long words are encoded in chunks. The result is exact
because a token sequence is a correct encoding if each adjacent pair correctly encodes its own text:
the first merge across any token boundary would also occur in that pair alone. Each split point is
therefore checked by re-encoding its two tokens. On failure, a growing window is re-encoded.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from servicebay.llm.packed import Packed, change_mask, ranges, prefix_sums

# A multiple of common token lengths in single-character runs, so their splits need no repair.
PART_SYMBOLS = 48

_LOW_MASK = (1 << 32) - 1
_NO_RULE = 1 << 62
_DELETED = -1


@dataclass(frozen=True)
class MergeRules:
    """BPE merge table: sorted `pairs` (left << 32 | right) and `rules` (rank << 32 | result)."""

    pairs: np.ndarray
    rules: np.ndarray

    @classmethod
    def of(cls, merges: Mapping[tuple[int, int], tuple[int, int]]) -> "MergeRules":
        """Build the table from a mapping of symbol pairs to (rank, merged token)."""
        rows = sorted(
            (a << 32 | b, rank << 32 | token)
            for (a, b), (rank, token) in merges.items()
        )
        pairs, rules = np.array([*rows, (_NO_RULE, _NO_RULE)], np.int64).T.copy()
        return cls(pairs, rules)

    def apply(self, words: Packed, chunk_size: int = PART_SYMBOLS) -> Packed:
        """Repeatedly merge the leftmost lowest-rank pair in each word until no rule applies."""
        chunks = ranges(np.zeros_like(words.starts), -(-words.lengths // chunk_size))
        starts = np.repeat(words.starts, chunks.lengths) + chunk_size * chunks.values
        lengths = np.diff(starts, append=len(words.values))
        merged = self._merge_in_rounds(Packed.of_lengths(words.values, lengths))
        splits, radius = starts[chunks.values > 0], 2
        while len(splits):
            splits = self._mend(words, merged, splits, radius)
            radius = 4 * radius
        return Packed(merged.astype(np.int32), words.offsets).where(merged != _DELETED)

    def _mend(
        self, words: Packed, merged: np.ndarray, splits: np.ndarray, radius: int
    ) -> np.ndarray:
        """Re-encode `radius` tokens on both sides of each invalid split; return the new splits."""

        def reencode(starts: np.ndarray, ends: np.ndarray) -> tuple[Packed, np.ndarray]:
            positions = ranges(starts, ends - starts)
            spans = Packed(words.values[positions.values], positions.offsets)
            return positions, self._merge_in_rounds(spans)

        boundaries = np.append(np.flatnonzero(merged != _DELETED), len(merged))
        idx = boundaries.searchsorted(splits)
        positions, pairs = reencode(boundaries[idx - 1], boundaries[idx + 1])
        idx = idx[pairs[positions.starts + splits - boundaries[idx - 1]] == _DELETED]

        word_ids = words.owners(boundaries[idx])
        starts = np.maximum(
            boundaries.take(idx - radius, mode="clip"), words.offsets[word_ids]
        )
        ends = np.minimum(
            boundaries.take(idx + radius, mode="clip"), words.offsets[word_ids + 1]
        )
        overlaps = np.flatnonzero(starts[1:] < ends[:-1])
        starts, ends = np.delete(starts, overlaps + 1), np.delete(ends, overlaps)
        positions, reencoded = reencode(starts, ends)
        merged[positions.values] = reencoded
        splits = np.union1d(starts, ends)
        return splits[words.offsets[words.owners(splits)] != splits]

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        idx = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[idx] == pairs, self.rules[idx], _NO_RULE)

    def _merge_in_rounds(self, words: Packed) -> np.ndarray:
        """Apply all merges, storing each token at its first symbol and marking the rest `_DELETED`.

        `rules[i]` applies to the symbol at `positions[i]` and the next symbol in the same word.
        """
        symbols = words.values.astype(np.int64)
        lengths = words.lengths[words.lengths > 1]
        positions = np.flatnonzero(np.repeat(words.lengths > 1, words.lengths))
        rules = self._look_up(symbols[positions], np.roll(symbols[positions], -1))
        rules[np.cumsum(lengths) - 1] = _NO_RULE
        while len(positions):
            offsets = prefix_sums(lengths)
            best_rules = np.minimum.reduceat(rules, offsets[:-1])
            limits = np.repeat(
                np.where(best_rules < _NO_RULE, best_rules | _LOW_MASK, -1), lengths
            )
            idx = np.flatnonzero(rules <= limits)
            word_ids = offsets.searchsorted(idx, "right") - 1
            idx, word_ids = self._simultaneous(
                idx, word_ids, rules, symbols, positions, offsets
            )
            symbols[positions[idx]] = rules[idx] & _LOW_MASK
            symbols[positions[idx + 1]] = _DELETED

            prev = idx[idx > offsets[word_ids]] - 1
            inner = idx[idx + 2 < offsets[word_ids + 1]]
            rules[idx] = _NO_RULE
            rules[prev] = self._look_up(
                symbols[positions[prev]], symbols[positions[prev + 1]]
            )
            rules[inner] = self._look_up(
                symbols[positions[inner]], symbols[positions[inner + 2]]
            )

            is_active = limits >= 0
            is_active[idx + 1] = False
            lengths = (lengths - np.bincount(word_ids, minlength=len(lengths)))[
                best_rules < _NO_RULE
            ]
            positions = positions[is_active]
            rules = rules[is_active]
        return symbols

    def _simultaneous(
        self,
        idx: np.ndarray,
        word_ids: np.ndarray,
        rules: np.ndarray,
        symbols: np.ndarray,
        positions: np.ndarray,
        offsets: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Select the lowest-rank pairs in `idx` that sequential BPE would merge consecutively.

        In a run of overlapping pairs, every other pair is selected. Each word stops at the first
        merge that creates a pair of equal or lower rank, since that new pair takes priority.
        """
        ordinals = np.arange(len(idx))
        is_disjoint = (
            ordinals - np.maximum.accumulate(ordinals * change_mask(idx - ordinals))
        ) % 2 == 0
        idx = idx[is_disjoint]
        word_ids = word_ids[is_disjoint]

        non_last = np.flatnonzero(word_ids[1:] == word_ids[:-1])
        curr, prev = idx[non_last], idx[non_last - 1]
        merged = rules[curr] & _LOW_MASK
        limits = rules[curr] | _LOW_MASK
        left = np.where(
            prev == curr - 2, rules[prev] & _LOW_MASK, symbols[positions[curr - 1]]
        )
        stops = np.zeros(len(idx), bool)
        stops[non_last] = (self._look_up(left, merged) <= limits) & (
            curr > offsets[word_ids[non_last]]
        )
        stops[non_last] |= self._look_up(merged, symbols[positions[curr + 2]]) <= limits
        earlier_stops = prefix_sums(stops)[:-1]
        can_merge = earlier_stops == np.maximum.accumulate(
            earlier_stops * change_mask(word_ids)
        )
        return idx[can_merge], word_ids[can_merge]
