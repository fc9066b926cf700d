import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from servicebay.llm.cover_tree import BASE, MAX_SCORE, CoverTree, RangeQueries
from servicebay.llm.hard_negatives import TripletConfig, mine_hard_negatives
from tests.llm.texts import sample, with_conflicting_columns
from tests.support import assert_same_rows


def embeddings(spark, rows):
    schema = "vec_id long, embedding array<float>, label int"
    return with_conflicting_columns(spark.createDataFrame(rows, schema))


def brute_force_hard_negatives(rows, anchor_stride):
    vectors = {
        vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector, _ in rows
    }
    labels = {vec_id: label for vec_id, _, label in rows}
    for anchor in (vec_id for vec_id in vectors if vec_id % anchor_stride == 0):
        scores = {
            vec_id: math.sumprod(vectors[anchor], vectors[vec_id]) for vec_id in vectors
        }
        ranked = sorted(
            scores.keys() - {anchor}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        for positive in [
            vec_id for vec_id in ranked if labels[vec_id] == labels[anchor]
        ][:5]:
            low, high = 50 * scores[positive], 95 * scores[positive]
            candidates = [
                vec_id for vec_id in ranked if low <= 100 * scores[vec_id] <= high
            ]
            negatives = [
                vec_id for vec_id in candidates if labels[vec_id] != labels[anchor]
            ][:3]
            for rank, negative in enumerate(negatives, 1):
                yield anchor, positive, rank, negative, scores[positive], scores[
                    negative
                ]


def make_clustered_vectors(n_vectors, n_dims, noise):
    rng = np.random.default_rng(0)
    centers = rng.normal(size=(40, n_dims)) * rng.uniform(20, 200, (40, 1))
    assigned_centers = rng.choice(centers, n_vectors)
    return (assigned_centers + rng.normal(0, noise, (n_vectors, n_dims))).astype(int)


def rows_below(node):
    return np.concatenate([node.leaves, *map(rows_below, node.children)])


def test_cover_tree_satisfies_covering_separation_and_cosine_bounds():
    vectors = make_clustered_vectors(3_000, 6, 15)
    tree = CoverTree(vectors, np.zeros(3_000))
    assert sorted(rows_below(tree.root)) == list(range(3_000))
    assert np.linalg.norm(tree.points, axis=1) == pytest.approx(1)
    directions = vectors[:20] / np.linalg.norm(vectors[:20], axis=1, keepdims=True)
    nodes = [tree.root]
    for node in nodes:
        nodes += node.children
        cosines = tree.points[rows_below(node), :-1] @ directions.T
        lower, upper = tree.cosine_bounds(directions, [node])
        assert (lower - 1e-7 <= cosines).all() and (cosines <= upper + 1e-7).all()
        for child in node.children:
            sibling_centers = [
                sibling.center for sibling in node.children if sibling is not child
            ]
            dists = np.linalg.norm(
                tree.points[sibling_centers] - tree.points[child.center], axis=1
            )
            assert (
                child.radius < node.radius and (dists > node.radius / BASE**1.02).all()
            )
    assert len(nodes) > 40


@pytest.mark.parametrize(
    ("width", "noise", "share"), [(1, 1, 0.1), (32, 5, 0.2), (32, 500, 1)]
)
def test_range_search_is_exact_and_prunes_clusters(width, noise, share):
    vectors = make_clustered_vectors(4_000, width, noise)
    tags = np.arange(4_000) % 3
    scores = vectors[:50] @ vectors.T
    lower, upper = np.quantile(scores, [0.6, 0.9], axis=1).astype(int)
    result = CoverTree(vectors, tags).search(
        RangeQueries(vectors[:50], lower, upper, tags[:50]), 4
    )
    for i, query_scores in enumerate(scores):
        in_range = (lower[i] <= query_scores) & (query_scores <= upper[i])
        candidates = np.flatnonzero(in_range & (tags != tags[i]))
        assert (
            result.rows[i].tolist()
            == sorted(candidates, key=lambda row: -query_scores[row])[:4]
        )
    assert result.n_compared <= share * scores.size


def test_range_queries_sharing_a_vector_use_separate_bounds_and_tags():
    vectors = make_clustered_vectors(3_000, 16, 40)
    tags = np.arange(3_000) % 3
    query_vectors = np.repeat(vectors[:12], np.arange(12) % 5 + 1, axis=0)
    scores = query_vectors @ vectors.T
    rng = np.random.default_rng(0)
    lower, upper = np.array([rng.choice(query_scores, 2) for query_scores in scores]).T
    queries = RangeQueries(query_vectors, lower, upper, tags[: len(query_vectors)])
    result = CoverTree(vectors, tags).search(queries, 4)
    for i, query_scores in enumerate(scores):
        is_candidate = (
            (lower[i] <= query_scores) & (query_scores <= upper[i]) & (tags != tags[i])
        )
        ranked = sorted(
            np.flatnonzero(is_candidate), key=lambda row: -query_scores[row]
        )
        assert result.rows[i].tolist() == [*ranked, -1, -1, -1, -1][:4]


def test_scores_are_exact_beyond_double_precision_and_skipped_on_long_overflow():
    vectors = np.array([[2**30, 1], [2**30, 2], [2**34, 5]])
    query = RangeQueries(
        np.array([[2**30, 1]]), *np.array([[-MAX_SCORE], [MAX_SCORE]]), np.ones(1)
    )
    result = CoverTree(vectors, np.zeros(3)).search(query, 3)
    assert result.rows.tolist() == [[1, 0, -1]] and result.scores[0, 0] == 2**60 + 2


def test_handles_edge_cases_ties_and_score_range_boundaries(spark):
    rows = [(0, [1.0, 0.0], 1)] * 2
    rows += [(1, [100.0, 0.0], 1), (2, [-0.5, 0.0], 1), (3, [0.0, 0.0], 1)]
    rows += [
        (i, [x, 1.0], 2)
        for i, x in enumerate([96.0, 95.9, 50.0, 50.0, 50.0, 49.0, 0.5], 4)
    ]
    rows += [
        (5, [60.0, 0.0], 3),
        (20, [1.0], 1),
        (21, [4.0], 1),
        (22, [2.0], 2),
        (23, [], 2),
    ]
    invalid_vectors = [
        None,
        [70.0, None],
        [70.0, math.nan],
        [70.0, -math.inf],
        [70.0, 1e30],
    ]
    rows += [(i, vector, 2) for i, vector in enumerate(invalid_vectors, 30)]
    rows += [(39, [70.0, 0.0], None), (None, [70.0, 0.0], 2)]
    is_anchor = col("vec_id").isin(0, 20, 23)
    assert_same_rows(
        mine_hard_negatives(embeddings(spark, rows), is_anchor, TripletConfig(scale=1)),
        [
            (0, 1, 1, 5, 100, 95),
            (0, 1, 2, 6, 100, 50),
            (0, 1, 3, 7, 100, 50),
            (0, 3, 1, 10, 0, 0),
            (20, 21, 1, 22, 4, 2),
        ],
    )


def test_sharded_mining_handles_label_skew_and_duplicate_vectors(spark_at_scale):
    vectors = make_clustered_vectors(1_500, 8, 30) / 256
    vectors[::3] = vectors[1]
    rows = [(i, vector, max(i % 7, 3)) for i, vector in enumerate(vectors.tolist())]
    df = embeddings(spark_at_scale, rows)
    config = TripletConfig(shard_vectors=400, block_anchors=25)
    result = mine_hard_negatives(df, col("vec_id") % 25 == 0, config)
    assert_same_rows(result, brute_force_hard_negatives(rows, 25))


def test_matches_brute_force_on_sample_data(spark, large):
    rows = sample(large, "embeddings", "vec_id", "embedding", "label")
    result = mine_hard_negatives(embeddings(spark, rows), col("vec_id") % 50 == 0)
    assert_same_rows(result, brute_force_hard_negatives(rows, 50))


def test_empty_input_returns_no_rows(spark):
    assert mine_hard_negatives(embeddings(spark, []), lit(True)).count() == 0
