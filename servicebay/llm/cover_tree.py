"""A cover tree for inner-product range search over integer vectors.

Each vector is augmented with one coordinate so that its norm equals the maximum norm (Bachrach et
al., 2014), and queries are padded with zero. This preserves inner products but makes them depend
only on angles. Following Beygelzimer et al., "Cover Trees for Nearest Neighbor" (2006), the tree
covers the resulting sphere with radii that shrink at each level. A node's radius gives lower and
upper bounds on the inner products in its subtree, so a search can prune subtrees on either side
of the query range.
"""

import heapq
import math
from dataclasses import dataclass, field
from itertools import count
from typing import NamedTuple

import numpy as np

from servicebay.llm.packed import change_mask, ranges

# The covering radius of level i is BASE ** i. A base of 2 yields few levels in high dimensions.
BASE = 1.3

# Nodes with at most NODE_LEAVES vectors are not split. Clusters with fewer than FEWEST_IN_NODE
# vectors don't justify the overhead of a node and become leaves of their parent.
NODE_LEAVES, FEWEST_IN_NODE = 64, 8

# Pairs whose absolute inner product exceeds this limit are never returned.
MAX_SCORE = 1 << 62

# Margin applied to every bound. Cosine rounding error is far smaller, even at angles near zero.
_TOLERANCE = 1e-6

_LEAVES_AT_ONCE, _PAIRS_AT_ONCE = 256, 1_024


class RangeQueries(NamedTuple):
    """A batch of queries for scores in [`lowest`, `highest`], each excluding its own tag."""

    vectors: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray
    tags: np.ndarray


@dataclass
class Node:
    """A cover tree node. All vectors in its subtree are within `radius` of `center`."""

    center: int
    radius: float
    leaves: np.ndarray
    children: list["Node"] = field(default_factory=list)


class CoverTree:
    """An index over a non-empty set of tagged int64 vectors. Ties go to the lowest row index."""

    def __init__(self, vectors: np.ndarray, tags: np.ndarray):
        self.vectors, self.tags = vectors, tags
        squared_norms = np.square(vectors, dtype=np.float64).sum(axis=1)
        self.length = math.sqrt(squared_norms.max()) or 1.0
        padding = np.sqrt(np.maximum(1 - squared_norms / self.length**2, 0))
        self.points = np.column_stack([vectors / self.length, padding])
        self.root = self._node(0, np.arange(len(vectors)))
        stack = [self.root]
        while stack:
            stack += self._divide(stack.pop())

    def search(self, query_batch: RangeQueries, k: int) -> "Search":
        """Find the top `k` scores in each query's range in a single batched traversal.

        Nodes are visited best-first, by their highest upper bound for any query. Ranges may narrow
        while a node is queued, so queries it can no longer improve are pruned when it is popped.
        """
        search = Search(self, query_batch, k)
        counter = count()
        queries = np.flatnonzero(query_batch.lowest <= query_batch.highest)
        frontier = [(-1.0, next(counter), self.root, queries, np.ones(len(queries)))]
        while frontier:
            _, _, node, queries, bounds = heapq.heappop(frontier)
            queries = queries[bounds >= search.floors[queries]]
            if not len(queries):
                continue
            for start in range(0, len(node.leaves), _LEAVES_AT_ONCE):
                search.verify(queries, node.leaves[start : start + _LEAVES_AT_ONCE])
            lower, upper = self.cosine_bounds(search.directions[queries], node.children)
            overlaps = (upper >= search.floors[queries]) & (
                lower <= search.ceilings[queries]
            )
            for child, is_active, bounds in zip(node.children, overlaps, upper):
                if is_active.any():
                    entry = child, queries[is_active], bounds[is_active]
                    heapq.heappush(
                        frontier, (-bounds[is_active].max(), next(counter), *entry)
                    )
        return search

    def cosine_bounds(
        self, directions: np.ndarray, nodes: list[Node]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper cosine bounds for each node's subtree and unit query vector."""
        centers = self.points[[node.center for node in nodes], :-1]
        angular_radii = (
            2 * np.arcsin(np.minimum([node.radius / 2 for node in nodes], 1))[:, None]
        )
        angles = np.arccos(np.clip(centers @ directions.T, -1, 1))
        return np.cos(np.minimum(angles + angular_radii, np.pi)), np.cos(
            np.maximum(angles - angular_radii, 0)
        )

    def _node(self, center: int, rows: np.ndarray) -> Node:
        radius = np.linalg.norm(self.points[rows] - self.points[center], axis=1).max()
        return Node(center, radius, rows)

    def _divide(self, node: Node) -> list[Node]:
        """Split a node at the first level whose covering radius is smaller than its own.

        The node's center remains a center (nesting). The vector furthest from all centers is added
        as a new center (separation) until every vector is within that radius of one (covering).
        """
        if len(node.leaves) <= NODE_LEAVES or node.radius < _TOLERANCE:
            return []
        radius = BASE ** math.floor(math.log(node.radius, BASE) - 0.01)
        rows = node.leaves
        points = self.points[node.leaves]
        centers = [node.center]
        cosines = points @ self.points[node.center]
        nearest = np.zeros(len(rows), np.int64)
        while cosines[furthest := cosines.argmin()] < 1 - radius**2 / 2:
            new_cosines = points @ points[furthest]
            nearest[new_cosines > cosines] = len(centers)
            np.maximum(cosines, new_cosines, out=cosines)
            centers.append(rows[furthest])
        is_node = np.bincount(nearest) >= FEWEST_IN_NODE
        node.leaves = rows[~is_node[nearest]]
        for cluster_id in np.flatnonzero(is_node):
            node.children.append(
                self._node(centers[cluster_id], rows[nearest == cluster_id])
            )
        return node.children


class Search:
    """Search state: the current top `rows` and `scores`, indexed by query and rank.

    A row of -1 marks an empty slot. `floors` and `ceilings` bound the cosines of vectors that could
    still improve the results. `n_compared` counts the query-leaf pairs that were not pruned.
    """

    def __init__(self, tree: CoverTree, query_batch: RangeQueries, k: int):
        self._tree, self._windows = tree, query_batch
        norms = np.maximum(
            np.linalg.norm(query_batch.vectors.astype(np.float64), axis=1), 1
        )
        self.directions = query_batch.vectors / norms[:, None]
        self._scales = norms * tree.length
        self.floors = query_batch.lowest / self._scales - _TOLERANCE
        self.ceilings = query_batch.highest / self._scales + _TOLERANCE
        self.rows, self.scores = np.full((2, len(norms), k), -1)
        self.n_compared = 0
        self._least = query_batch.lowest.copy()
        self._runs = np.cumsum(
            (query_batch.vectors != np.roll(query_batch.vectors, 1, 0)).any(axis=1)
        )

    def verify(self, queries: np.ndarray, leaves: np.ndarray) -> None:
        """Prefilter query-leaf pairs by cosine, then verify them with exact integer products.

        Consecutive queries with the same vector, such as an anchor's, share both computations.
        """
        tree, query_batch = self._tree, self._windows
        run_starts = np.flatnonzero(change_mask(self._runs[queries]))
        first_queries = queries[run_starts]
        run_lengths = np.diff(run_starts, append=len(queries))
        cosines = self.directions[first_queries] @ tree.points[leaves, :-1].T
        self.n_compared += len(queries) * len(leaves)
        is_candidate = (
            cosines >= np.minimum.reduceat(self.floors[queries], run_starts)[:, None]
        )
        is_candidate &= (
            cosines <= np.maximum.reduceat(self.ceilings[queries], run_starts)[:, None]
        )
        runs, leaf_idx = np.divmod(np.flatnonzero(is_candidate), len(leaves))
        fits_int64 = (
            np.abs(cosines[runs, leaf_idx]) * self._scales[first_queries[runs]]
            < 1.5 * MAX_SCORE
        )
        runs = runs[fits_int64]
        rows = leaves[leaf_idx[fits_int64]]
        scores = self._products(first_queries[runs], rows)

        queries = queries[ranges(run_starts[runs], run_lengths[runs]).values]
        rows = np.repeat(rows, run_lengths[runs])
        scores = np.repeat(scores, run_lengths[runs])
        is_match = (self._least[queries] <= scores) & (
            scores <= query_batch.highest[queries]
        )
        is_match &= tree.tags[rows] != query_batch.tags[queries]
        self._admit(queries[is_match], rows[is_match], scores[is_match])

    def _products(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        scores = np.empty(len(rows), np.int64)
        for start in range(0, len(rows), _PAIRS_AT_ONCE):
            batch = slice(start, start + _PAIRS_AT_ONCE)
            operands = (
                self._windows.vectors[queries[batch]],
                self._tree.vectors[rows[batch]],
            )
            scores[batch] = np.einsum("pd,pd->p", *operands)
        return scores

    def _admit(self, queries: np.ndarray, rows: np.ndarray, scores: np.ndarray) -> None:
        affected = np.flatnonzero(np.bincount(queries))
        existing_queries, ranks = np.nonzero(self.rows[affected] >= 0)
        existing_queries = affected[existing_queries]
        queries = np.append(queries, existing_queries)
        rows = np.append(rows, self.rows[existing_queries, ranks])
        scores = np.append(scores, self.scores[existing_queries, ranks])
        order = np.lexsort([rows, -scores, queries])
        ranks = np.arange(len(order)) - queries[order].searchsorted(queries[order])
        order = order[ranks < self.rows.shape[1]]
        ranks = ranks[ranks < self.rows.shape[1]]
        self.rows[queries[order], ranks] = rows[order]
        self.scores[queries[order], ranks] = scores[order]
        filled_queries = affected[self.rows[affected, -1] >= 0]
        self._least[filled_queries] = self.scores[filled_queries, -1]
        self.floors[filled_queries] = (
            self._least[filled_queries] / self._scales[filled_queries] - _TOLERANCE
        )
