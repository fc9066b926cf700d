"""Approximate nearest neighbor search by inner product, using a permutation index.

Based on Amato and Savino, "Approximate similarity search in metric spaces using inverted files"
(2008). A vector is represented by its nearest pivots in order, and is added to each pivot's posting
list with that position. Similar vectors rank the pivots similarly, so a query reads the posting
lists of its own nearest pivots, ranks the candidates by Spearman's footrule, and computes exact
inner products only for the top candidates.

The index is partitioned by vector (see `vectors`): each shard has its own inverted index and
processes queries one block at a time. This prevents task skew from hot pivots or heavily duplicated
vectors.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_min, col, isnotnull, size, xxhash64

from servicebay.llm.packed import Packed, change_mask
from servicebay.llm.tasks import Columns, map_rows
from servicebay.llm.vectors import (
    as_matrix,
    top_k_per_query,
    is_bounded,
    search_in_blocks,
)
from servicebay.sources.scratch import materialize

_VECTOR_BATCH_SIZE = 128


@dataclass(frozen=True)
class Search:
    """Search settings that control the result count and the trade-off between recall and cost.

    The `n_pivots` pivots are selected from a sample twice as large. Each vector is indexed under its
    `n_posted` nearest pivots, and a query reads the posting lists of its `n_read` nearest. A shard
    first reranks `rerank_factor * k` vectors. It then reranks every vector, with no limit on the
    count, whose footrule-based score is at least `reach` times the median of the top `k`; the cutoff
    is lower for vectors with larger norms. The defaults give a recall above 0.95 even on
    unclustered vectors.
    """

    k: int = 20
    n_pivots: int = 4_096
    n_posted: int = 64
    n_read: int = 128
    rerank_factor: int = 10
    reach: float = 0.4
    shard_vectors: int = 16_384
    block_queries: int = 16_384

    def __post_init__(self):
        if not 0 < self.n_posted <= self.n_read <= self.n_pivots <= 1 << 15:
            raise ValueError("n_posted, n_read and n_pivots must ascend, up to 32,768")


def nearest_neighbors(
    queries: DataFrame, vectors: DataFrame, search: Search = Search()
) -> DataFrame:
    """Return each query's approximate top `k` vectors of the same dimension, by inner product.

    Both inputs have `vec_id` and `embedding`; other columns are ignored. Returns `query_id`, a
    1-based `rank`, `vec_id` and `score`, the double-precision inner product. Ties go to the smaller
    id, and a query never matches its own id. If there are fewer than `k` candidates, all are returned.

    A row is skipped if its id is null, or if its vector is null, empty, zero or contains a null or
    non-finite component. Rows with the same id and dimension count as one item with their best score.
    """
    vectors = _select_valid_vectors(vectors)
    queries = _select_valid_vectors(queries)
    pivots = Pivots.sampled(vectors, search.n_pivots)
    vectors = materialize(pivots.with_permutations(vectors, search.n_posted))
    queries = materialize(pivots.with_permutations(queries, search.n_read))
    search_fn = partial(_search_shard, search)
    output_schema = "query_id long, vec_id long, score double"
    candidates = search_in_blocks(
        queries,
        vectors,
        ["length"],
        search_fn,
        output_schema,
        search.shard_vectors,
        search.block_queries,
    )
    ranked = top_k_per_query(candidates, ["query_id"], search.k)
    return ranked.select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True)
class Pivots:
    """`count` unit pivots per embedding dimension, padded with random ones if the sample is too small."""

    by_length: Mapping[int, np.ndarray]
    count: int

    @classmethod
    def sampled(cls, vectors: DataFrame, count: int) -> "Pivots":
        row_hash = xxhash64("vec_id", "embedding")
        stride = max(vectors.count() // (4 * count), 1)
        sample = (
            vectors.where(row_hash % stride == 0)
            .orderBy(row_hash)
            .limit(2 * count)
            .toArrow()
        )
        dims = sample["length"].to_numpy()
        embeddings = sample["embedding"]
        pivots_by_dim = {
            dim: _sample_farthest_first(as_matrix(embeddings.filter(dims == dim)))
            for dim in set(dims.tolist())
        }
        return cls(pivots_by_dim, count)

    def with_permutations(self, rows: DataFrame, n_nearest: int) -> DataFrame:
        def compute_permutations(vectors: pa.Array) -> Columns:
            dims = pc.list_value_length(vectors).to_numpy()
            nearest = np.empty((len(vectors), n_nearest), np.int16)
            for dim in np.unique(dims):
                matrix = as_matrix(vectors.filter(dims == dim))
                nearest[dims == dim] = self.permutations(matrix, n_nearest)
            return [
                Packed.of_lengths(
                    nearest.ravel(), [n_nearest] * len(nearest)
                ).to_lists()
            ]

        return map_rows(
            rows,
            compute_permutations,
            ["embedding"],
            "permutation array<short>",
            rows.columns,
        )

    def permutations(self, vectors: np.ndarray, n_nearest: int) -> np.ndarray:
        """Return the indices of each vector's nearest pivots, by descending cosine similarity."""
        pivots = self.by_length.get(
            vectors.shape[1], np.zeros((0, vectors.shape[1]), np.float32)
        )
        random_pivots = np.random.default_rng(0).normal(
            size=(self.count - len(pivots), vectors.shape[1])
        )
        pivots = np.vstack([pivots, _directions(random_pivots)])
        batches = []
        for start in range(0, len(vectors), _VECTOR_BATCH_SIZE):
            scaled_cosines = (
                _directions(vectors[start : start + _VECTOR_BATCH_SIZE]) * -60_000
            ) @ pivots.T
            # Pack the pivot index into the low bits of the sort key to avoid an argpartition.
            keys = scaled_cosines.astype(np.int32) << 15 | np.arange(
                self.count, dtype=np.int32
            )
            keys.partition(n_nearest - 1)
            batches.append(np.sort(keys[:, :n_nearest]) & 0x7FFF)
        return np.vstack(batches)


class PostingLists:
    """One integer list per pivot, stored in the smallest dtype that fits for CPU cache efficiency."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray):
        self._kind = np.min_scalar_type(values.max())
        posting_lists = np.split(values.astype(self._kind), np.cumsum(sizes[:-1]))
        self._files = [postings.tobytes() for postings in posting_lists]

    def read(self, pivots: list[int]) -> np.ndarray:
        """Return the concatenated posting lists of the given pivots."""
        return np.frombuffer(b"".join(map(self._files.__getitem__, pivots)), self._kind)


class InvertedIndex:
    """Maps each pivot to the vectors whose permutations include it, and to its position in each.

    A query lists n pivots, and a pivot missing from a permutation is assigned position n. The
    footrule distance is then a constant minus twice the *agreement*: the sum over shared pivots of
    n - max(query position, vector position).
    """

    def __init__(self, permutations: np.ndarray, n_pivots: int):
        self._n_vectors, self._n_posted = permutations.shape
        vectors, positions = np.divmod(
            np.argsort(permutations, None, "stable"), self._n_posted
        )
        self._sizes = np.bincount(permutations.ravel(), minlength=n_pivots)
        self._vectors, self._positions = PostingLists(
            vectors, self._sizes
        ), PostingLists(positions, self._sizes)

    def agreements(self, permutation: np.ndarray) -> np.ndarray:
        pivots, n = permutation.tolist(), len(permutation)
        query_positions = np.repeat(
            np.arange(n, dtype=np.min_scalar_type(n)), self._sizes[permutation]
        )
        weights = n - np.maximum(self._positions.read(pivots), query_positions)
        scores = np.zeros(self._n_vectors, np.float32)
        np.add.at(
            scores,
            self._vectors.read(pivots).astype(np.intp),
            weights.astype(np.float32),
        )
        return scores

    def chance_agreement(self, n_read: int) -> float:
        max_positions = np.maximum.outer(np.arange(n_read), np.arange(self._n_posted))
        return int((n_read - max_positions).sum()) / len(self._sizes)


class Shard:
    """A partition of the vectors, sorted by id, with its own inverted index."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        permutations: np.ndarray,
        search: Search,
    ):
        self._ids = ids
        self._vectors = vectors
        self._search = search
        self._files = InvertedIndex(permutations, search.n_pivots)
        self._chance = self._files.chance_agreement(search.n_read)
        self._norms = np.linalg.norm(vectors, axis=1)
        self._directions = _directions(vectors)
        # Duplicate vectors count only once toward the initial rerank depth.
        unique_rows = np.unique(permutations, axis=0, return_index=True)[1]
        self._copies = np.delete(np.arange(len(ids)), unique_rows)
        self._n_different = len(unique_rows)
        self._n_surplus = len(ids) - change_mask(ids).sum()

    def nearest(
        self, query_id: int, query_vectors: np.ndarray, permutations: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` ids and their scores for one query, which may have multiple vectors."""
        self_matches = slice(
            self._ids.searchsorted(query_id), self._ids.searchsorted(query_id, "right")
        )
        depth = self._search.rerank_factor * self._search.k
        if self._n_different - (self_matches.stop - self_matches.start) <= depth:
            rows = np.flatnonzero(self._ids != query_id)
        else:
            # Agreement grows roughly exponentially with the cosine. Inner products also scale with the norm.
            agreements = reduce(np.maximum, map(self._files.agreements, permutations))
            similarities = np.log(agreements * (0.5 / self._chance) + 0.5)
            approx_scores = similarities * self._norms
            approx_scores[self_matches] = -np.inf
            is_shortlisted = approx_scores >= self._at_depth(approx_scores, depth)
            top_k, _ = self._rerank(np.flatnonzero(is_shortlisted), query_vectors)
            margin = (1 - self._search.reach) * abs(
                np.sort(similarities[top_k])[len(top_k) // 2]
            )
            is_candidate = (
                approx_scores + margin * self._norms
                >= np.sort(approx_scores[top_k])[len(top_k) // 2]
            )
            is_candidate &= ~is_shortlisted
            is_candidate[top_k] = True
            rows = np.flatnonzero(is_candidate)
        top_k, scores = self._rerank(rows, query_vectors)
        return self._ids[top_k], scores

    def _at_depth(self, approx_scores: np.ndarray, depth: int) -> float:
        ranked = approx_scores.copy()
        ranked[self._copies] = -np.inf
        ranked.partition(-depth)
        return ranked[-depth]

    def _rerank(
        self, rows: np.ndarray, query_vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        if len(rows) > (n_required := self._search.k + self._n_surplus):
            rows = self._contenders(rows, query_vectors, n_required)
        # Unlike a BLAS product, einsum gives identical vectors identical scores regardless of position.
        scores = np.einsum(
            "vd,qd->qv", self._vectors.take(rows, axis=0), query_vectors
        ).max(axis=0)
        order = np.argsort(-scores, kind="stable")
        if self._n_surplus:
            order = order[
                np.sort(np.unique(self._ids[rows[order]], return_index=True)[1])
            ]
        top_k = order[: self._search.k]
        return rows[top_k], scores[top_k]

    def _contenders(
        self, rows: np.ndarray, query_vectors: np.ndarray, count: int
    ) -> np.ndarray:
        """Return the rows that could be in the top `count`, given float32 scores and their error bound."""
        unit_vectors = self._directions.take(rows, axis=0)
        is_candidate = np.zeros(len(rows), bool)
        norms = self._norms[rows]
        max_error = norms * ((query_vectors.shape[1] + 2) * np.finfo(np.float32).eps)
        for vector in query_vectors:
            unit_query = (vector / math.sqrt(vector @ vector)).astype(np.float32)
            approx_scores = (unit_vectors @ unit_query) * norms
            is_candidate |= ~(
                approx_scores + max_error
                < np.partition(approx_scores - max_error, -count)[-count]
            )
        return rows[is_candidate]


def _select_valid_vectors(rows: DataFrame) -> DataFrame:
    vector = col("embedding")
    is_nonzero = (array_min(vector) != 0) | (array_max(vector) != 0)
    valid_rows = rows.where(
        isnotnull("vec_id") & is_bounded(vector, math.inf) & is_nonzero
    )
    return valid_rows.select(
        col("vec_id").cast("long"), vector, size(vector).alias("length")
    )


def _directions(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors.astype(np.float64), axis=1, keepdims=True)
    return (vectors / norms).astype(np.float32)


def _sample_farthest_first(sample: np.ndarray) -> np.ndarray:
    """Select up to half of the sample as unit pivots by farthest-first traversal.

    This avoids near-duplicate pivots, which would displace other pivots from the permutations.
    """
    unit_vectors = _directions(sample)
    selected = []
    max_cosines = np.full(len(sample), -np.inf, np.float32)
    while 2 * len(selected) < len(sample) and max_cosines.min() < 0.999:
        selected.append(max_cosines.argmin())
        max_cosines = np.maximum(
            max_cosines, np.einsum("vd,d->v", unit_vectors, unit_vectors[selected[-1]])
        )
    return unit_vectors[selected]


def _search_shard(search: Search, block: pa.Table, rows: pa.Table) -> pa.Table:
    """Return the top `k` matches in one shard for each query in a block."""
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(block) and len(rows):
        shard, (ids, vectors, permutations) = Shard(
            *_to_arrays(rows), search
        ), _to_arrays(block)
        for query_rows in np.split(
            np.arange(len(ids)), np.flatnonzero(change_mask(ids))[1:]
        ):
            neighbor_ids, scores = shard.nearest(
                ids[query_rows[0]], vectors[query_rows], permutations[query_rows]
            )
            results.append(
                (np.full(len(neighbor_ids), ids[query_rows[0]]), neighbor_ids, scores)
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _to_arrays(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ids, vectors and permutations of the deduplicated rows, sorted by id."""
    ids = rows["vec_id"].to_numpy()
    vectors = as_matrix(rows["embedding"]).astype(np.float64)
    _, unique_rows = np.unique(
        np.column_stack([ids, vectors.view(np.int64)]), axis=0, return_index=True
    )
    return (
        ids[unique_rows],
        vectors[unique_rows],
        as_matrix(rows["permutation"])[unique_rows],
    )
