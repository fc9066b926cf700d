import math

import numpy as np
import pytest

from servicebay.llm import queries
from servicebay.llm.permutation_index import InvertedIndex, Search, nearest_neighbors
from tests.llm.brute_force import exact_neighbors
from tests.llm.texts import sample, with_conflicting_columns
from tests.support import assert_same_rows, collect_records


def embeddings(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    )


def compute_recall(neighbors_df, vectors, query_ids, k=20):
    """Return recall@k, asserting that each query has `k` results ranked by exact inner product."""
    rows = sorted(collect_records(neighbors_df), key=lambda row: row["rank"])
    hits = 0
    assert len(rows) == k * len(query_ids)
    for query_id in query_ids:
        query_rows = [row for row in rows if row["query_id"] == query_id]
        exact = exact_neighbors(vectors, query_id, len(vectors))
        ids = {row["vec_id"] for row in query_rows}
        expected = [neighbor for neighbor in exact if neighbor[0] in ids]
        assert [row["vec_id"] for row in query_rows] == [
            vec_id for vec_id, _ in expected
        ]
        assert [row["score"] for row in query_rows] == pytest.approx(
            [s for _, s in expected], rel=1e-12
        )
        hits += len(ids & dict(exact[:k]).keys())
    return hits / len(rows)


@pytest.mark.parametrize(
    ("count", "n_pivots", "n"), [(50, 12, 5), (70_000, 6, 2), (300, 400, 256)]
)
def test_agreement_ranking_matches_spearman_footrule(count, n_pivots, n):
    rng = np.random.default_rng(0)
    pivot_lists = np.array([rng.permutation(n_pivots)[:n] for _ in range(count)])
    positions = np.full((count, n_pivots), n)
    np.put_along_axis(positions, pivot_lists, np.arange(n), axis=1)
    footrule_distances = np.abs(positions - positions[0]).sum(axis=1)
    agreements = InvertedIndex(pivot_lists, n_pivots).agreements(pivot_lists[0])
    assert (n * (n + 1) - 2 * agreements == footrule_distances).all()


@pytest.mark.parametrize("size", ["medium", "large"])
def test_recall_on_sample_data(spark, request, size):
    data_dir = request.getfixturevalue(size)
    vectors = dict(sample(data_dir, "embeddings", "vec_id", "embedding"))
    query_ids = [vec_id for vec_id in vectors if vec_id % 20 == 0]
    assert (
        compute_recall(queries.embedding_neighbors(spark, data_dir), vectors, query_ids)
        >= 0.95
    )


def test_recall_across_shards_with_varying_norms_and_many_duplicates(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(6_000, 32)) * rng.lognormal(0, 0.5, (6_000, 1))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.astype(np.float32).tolist()))
    df = embeddings(spark, vectors.items())
    config = Search(shard_vectors=2_500, block_queries=25)
    neighbors_df = nearest_neighbors(df.where("vec_id % 100 = 0"), df, config)
    assert compute_recall(neighbors_df, vectors, range(0, 6_000, 100)) >= 0.95


def test_ranking_is_exact_beyond_float32_precision(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=64) * (1 + 2e-7 * rng.normal(size=(150, 64)))
    vectors = dict(enumerate(matrix.astype(np.float32).tolist()))
    df = embeddings(spark, vectors.items())
    assert (
        compute_recall(nearest_neighbors(df.where("vec_id < 5"), df), vectors, range(5))
        == 1
    )


def test_handles_edge_cases_and_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [9.0],
    ]
    rows = [*enumerate(invalid_vectors, 10), (17, [1.0, -math.inf]), (None, [5.0, 5.0])]
    rows += [(0, [1.0, 0.0])] * 2 + [(3, [2.0, 1.0]), (2, [2.0, 7.0]), (2, [1.0, 1.0])]
    df = embeddings(spark, [*rows, (4, [-1.0, 0.0])])
    neighbors_df = nearest_neighbors(df.where("vec_id = 0 OR vec_id >= 10"), df)
    assert_same_rows(neighbors_df, [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 4, -1.0)])


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_neighbors_without_candidates(spark, rows):
    df = embeddings(spark, rows)
    assert nearest_neighbors(df, df).count() == 0


def test_only_compares_vectors_of_same_dimension(spark):
    rows = [(0, [1.0, 0.0]), (1, [3.0, 1.0]), (20, [2.0]), (21, [-1.0])]
    rows += [(vec_id, [1.0, 1.0, float(vec_id)]) for vec_id in (40, 41, 42)]
    df = embeddings(spark, rows)
    assert_same_rows(
        nearest_neighbors(df.where("vec_id % 20 = 0"), df),
        [(0, 1, 1, 3.0), (20, 1, 21, -2.0), (40, 1, 42, 1682.0), (40, 2, 41, 1642.0)],
    )
