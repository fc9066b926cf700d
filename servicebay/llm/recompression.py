"""Recompression: parse a sequence so that equal substrings get the same interior symbols.

Based on Jeż, "Recompression: a simple and powerful technique for word equations" (2016). Each
round compresses maximal runs of a symbol, partitions the alphabet into left and right symbols, and
compresses each adjacent left-right pair. A symbol's id (its "name") is a hash of its content, and
one bit of that hash determines its side. All tasks therefore assign the same ids without a shuffle
or a dictionary.
"""

from dataclasses import dataclass

import numpy as np

from servicebay.llm.minimizers import pack_hash_positions
from servicebay.llm.packed import change_mask, mix64

_UNKNOWN = 1 << 30


@dataclass(frozen=True)
class Level:
    """The symbol sequence at one level of recompression.

    A symbol's *context* is the token range [`first`, `end`) that determines it: the same tokens
    produce the same symbol wherever they occur. Its entry in `signatures` is a hash of both the
    symbol and its context.
    """

    names: np.ndarray
    signatures: np.ndarray
    first: np.ndarray
    end: np.ndarray

    @classmethod
    def of_tokens(cls, tokens: np.ndarray) -> "Level":
        positions = np.arange(len(tokens) + 1, dtype=np.int32)
        return cls(tokens, tokens, positions[:-1], positions[1:])

    def with_runs_named(self) -> "Level":
        """Compress runs. The context includes both neighbors, since they make a run maximal."""
        bounds, symbols = _runs(self.names)
        return self._above(symbols, bounds[:-1] - 1, bounds[1:])

    def with_pairs_named(self) -> "Level":
        """Compress pairs. A pair depends on neither neighbor; an unpaired symbol depends on one."""
        bounds, symbols = _compress_pairs(self.names)
        context_starts = bounds[:-1] - ~_is_left(self.names[bounds[:-1]])
        return self._above(symbols, context_starts, context_starts + 1)

    def interior(
        self, starts: np.ndarray, window: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of symbols whose context lies within each token window."""
        return self.first.searchsorted(starts), self.end.searchsorted(
            starts + window, "right"
        )

    def _above(
        self, symbols: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> "Level":
        """Build the next level, whose symbols depend on this level's `left` through `right`."""
        context_hashes = _name(
            *(self.signatures.take(side, mode="clip") for side in (left, right))
        )
        first = self.first.take(left, mode="clip")
        end = self.end.take(right, mode="clip")
        first[left < 0], end[right == len(self.names)] = -1, _UNKNOWN
        return Level(symbols, symbols ^ context_hashes, first, end)


def recompress(tokens: np.ndarray, rounds: int) -> list[Level]:
    """Return the base level and one level per round for a non-empty array of 64-bit token hashes."""
    levels = [Level.of_tokens(tokens)]
    for _ in range(rounds):
        levels.append(levels[-1].with_runs_named().with_pairs_named())
    return levels


def select_anchor_symbols(
    levels: list[Level], window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Anchor each window on the minimum interior symbol of the highest level that has one.

    The anchor depends only on the window's tokens. Returns the window positions where the anchor
    changes and the signature of each new anchor.
    """
    pending = np.arange(max(len(levels[0].names) - window + 1, 0), dtype=np.int32)
    anchor_indices = np.empty(len(pending), np.int64)
    signatures = np.concatenate([level.signatures for level in levels])
    offset = len(signatures)
    for level in reversed(levels):
        offset -= len(level.names)
        if len(pending):
            first, end = level.interior(pending, window)
            has_interior = first < end
            keys = pack_hash_positions(np.append(level.signatures, np.uint64(0)))
            min_keys = np.minimum.reduceat(
                keys, np.column_stack([first, end])[has_interior].ravel()
            )[::2]
            anchor_indices[pending[has_interior]] = offset + (
                min_keys.view(np.int64) & 0xFFFFFFFF
            )
            pending = pending[~has_interior]
    change_points = np.flatnonzero(change_mask(anchor_indices))
    return change_points, signatures[anchor_indices[change_points]]


def window_signatures(
    tokens: np.ndarray, starts: np.ndarray, window: int
) -> np.ndarray:
    """Fingerprint each given token window with a pair of 64-bit hashes.

    At each level, boundary symbols that could merge with symbols outside the window are trimmed and
    folded into a running hash for their side. The remainder parses identically wherever the window
    occurs and moves up to the next level, until nothing is left. Each window is thus represented by
    a logarithmic number of symbols from successive levels, the same for every occurrence.
    """
    signatures = np.zeros((2, len(starts)), np.uint64)
    symbols = tokens
    rows, first, end = np.arange(len(starts)), starts, starts + window

    def update_signatures(left: np.ndarray, right: np.ndarray) -> None:
        for side, trimmed in zip(signatures, (left, right)):
            side[rows] = _name(side[rows], trimmed)

    while len(rows):
        bounds, run_symbols = _runs(symbols)
        parents = np.repeat(np.arange(len(run_symbols)), np.diff(bounds))
        head, tail = parents[first], parents[end - 1]
        head_length = (np.minimum(bounds[head + 1], end) - first).view(np.uint64)
        tail_length = ((end - bounds[tail]) * (head < tail)).view(np.uint64)
        update_signatures(
            _name(symbols[first], head_length), _name(symbols[end - 1], tail_length)
        )
        rows, first, end = (
            column[head + 1 < tail] for column in (rows, head + 1, tail)
        )

        trim_head = ~_is_left(run_symbols[first])
        trim_tail = _is_left(run_symbols[end - 1])
        update_signatures(
            run_symbols[first] * trim_head, run_symbols[end - 1] * trim_tail
        )
        first, end = first + trim_head, end - trim_tail
        rows, first, end = [column[first < end] for column in (rows, first, end)]
        bounds, symbols = _compress_pairs(run_symbols)
        parents = np.repeat(np.arange(len(symbols)), np.diff(bounds))
        first, end = parents[first], parents[end - 1] + 1
    return signatures.T


def _runs(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the boundaries and hashes of the maximal runs of equal symbols."""
    bounds = np.append(np.flatnonzero(change_mask(symbols)), len(symbols))
    return bounds, _name(symbols[bounds[:-1]], np.diff(bounds).view(np.uint64))


def _compress_pairs(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the boundaries and hashes of the left-right pairs and the unpaired symbols."""
    is_left = _is_left(symbols)
    bounds = np.flatnonzero(np.r_[True, ~is_left[:-1] | is_left[1:], True])
    return bounds, _name(symbols[bounds[:-1]], symbols[bounds[1:] - 1])


def _is_left(symbols: np.ndarray) -> np.ndarray:
    return (symbols & 1).astype(bool)


def _name(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix64(left * np.uint64(0x9E3779B97F4A7C15) + right)
