"""A depth-limited, word-level suffix tree stored as one array of nodes per level."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Subtree:
    """A tree whose nodes at depth `d` have parents `parents[d - 1]` and edge labels `words[d - 1]`.

    Depth 0 holds the root ids. All leaves are at the last level, since shorter suffixes are padded
    with an end marker. Within a level, nodes are sorted by path.
    """

    parents: list[np.ndarray]
    words: list[np.ndarray]
    leaf_counts: np.ndarray

    @classmethod
    def of(
        cls,
        roots: np.ndarray,
        suffixes: Sequence[np.ndarray],
        counts: np.ndarray | None = None,
    ) -> "Subtree":
        """Build a tree from `suffixes` (one array of word ids per depth), weighted by `counts`."""
        nodes = roots.astype(np.int64)
        parents = []
        words = []
        for next_words in suffixes:
            edges, nodes = np.unique(nodes << 32 | next_words, return_inverse=True)
            parents.append(edges >> 32)
            words.append(edges & 0xFFFFFFFF)
        return cls(parents, words, np.bincount(nodes, counts).astype(np.int64))

    @property
    def depth(self) -> int:
        return len(self.words)

    def totals(self) -> list[np.ndarray]:
        """Return each node's path frequency (the sum of its leaf counts), per depth from 0."""
        totals = [self.leaf_counts]
        for parents in reversed(self.parents):
            totals.append(np.bincount(parents, totals[-1]).astype(np.int64))
        return totals[::-1]

    def paths(self, depth: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the roots of the `nodes` at `depth`, and their paths as rows of word ids."""
        paths = np.empty((len(nodes), depth), np.int64)
        for level in reversed(range(depth)):
            paths[:, level], nodes = (
                self.words[level][nodes],
                self.parents[level][nodes],
            )
        return nodes, paths
