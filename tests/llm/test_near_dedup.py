import random
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from servicebay.llm import near_dedup, queries
from servicebay.llm.near_dedup import drop_near_duplicates, group_near_duplicates
from servicebay.llm.near_links import SimilarityConfig
from servicebay.llm.packed import Packed, mix64
from servicebay.llm.parity_screen import parity_bitmaps, candidate_pair_mask
from servicebay.llm.set_sketch import JointLikelihood, merge, sketch
from tests.llm.brute_force import find_connected_components, get_shingles
from tests.llm.texts import documents, make_edge_case_rows, generate_text, sample
from tests.support import assert_same_rows


def brute_force_near_dedup(rows, threshold_percent):
    roots = find_connected_components(
        [row for row in rows if row[0] is not None], threshold_percent
    )
    return [
        (
            doc_id,
            len(get_shingles(text)),
            roots.get(doc_id),
            roots.get(doc_id) == doc_id,
        )
        for doc_id, text in rows
    ]


def build_range_sketch(start, end):
    hashes = mix64(np.arange(start + 1, end + 1, dtype=np.uint64))
    return sketch(Packed.of_lengths(hashes, [end - start]), 2_048)


def apply_random_edits(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = rng.choice(["one", "other"])
    return " ".join(words)


def test_merged_sketches_equal_sketch_of_union():
    assert (
        merge(build_range_sketch(0, 700), build_range_sketch(400, 1_000))
        == build_range_sketch(0, 1_000)
    ).all()
    assert (
        merge(build_range_sketch(0, 0), build_range_sketch(0, 5))
        == build_range_sketch(0, 5)
    ).all()


@pytest.mark.parametrize(
    ("start", "end", "similarity"),
    [
        (0, 900, 1),
        (100, 1_000, 0.8),
        (0, 300, 1 / 3),
        (600, 3_000, 0.1),
        (900, 1_000, 0),
    ],
)
def test_joint_estimate_approximates_jaccard_similarity(start, end, similarity):
    sizes = np.array([[900], [end - start]])
    likelihood = JointLikelihood(
        build_range_sketch(0, 900), build_range_sketch(start, end), sizes
    )
    assert likelihood.estimate() == pytest.approx([similarity], abs=0.03)


def test_handles_edge_cases_short_texts_and_threshold_boundary(spark):
    words = generate_text(1, 104).split()
    long_text = generate_text(19, 60_000)
    texts = [
        " ".join(words),
        " ".join(words[:89]),
        " ".join(words[16:]),
        apply_random_edits(long_text, 0, 50),
    ]
    texts += ["ONE", "one two", "One\tTWO", "two one", "ÉA", "éa", "Éa"]
    rows = [
        *make_edge_case_rows(),
        *enumerate(texts, 100),
        (None, "one"),
        (200, generate_text(22, 60)),
    ]
    expected = brute_force_near_dedup(rows, 85)
    assert {(101, 85, 100, False), (102, 84, 102, True)} <= set(expected)
    assert_same_rows(
        group_near_duplicates(documents(spark, rows), SimilarityConfig(0.85)), expected
    )


def test_bucket_tiling_preserves_connected_components(spark_at_scale):
    chain_words = generate_text(2, 400).split()
    boilerplate = generate_text(3, 60)
    texts = [
        apply_random_edits(generate_text(1, 120), seed, 1 + seed % 4)
        for seed in range(70)
    ]
    texts += [" ".join(chain_words[start : start + 104]) for start in range(0, 290, 10)]
    texts += [
        f"{boilerplate} {generate_text(100 + seed, 30)}" for seed in range(30)
    ] + [boilerplate] * 30
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    config = SimilarityConfig(0.8, band_registers=1, miss_rate=1e-4)
    groups_df = group_near_duplicates(
        documents(spark_at_scale, rows), config, tile_documents=3
    )
    assert_same_rows(groups_df, brute_force_near_dedup(rows, 80))


def test_bitmap_filter_keeps_all_similar_pairs_and_prunes_most_others():
    bounds = (
        np.random.default_rng(0).integers([0, 1], [30, 300], (300, 2)).cumsum(axis=1)
    )
    sets = [mix64(np.arange(*interval, dtype=np.uint64) + 1) for interval in bounds]
    packed = Packed.of_lengths(np.concatenate(sets), list(map(len, sets)))
    is_candidate = candidate_pair_mask(
        list(parity_bitmaps(packed)), packed.lengths, 0.8
    )
    intersection = np.array(
        [[max(min(b, d) - max(a, c), 0) for a, b in bounds] for c, d in bounds]
    )
    union = packed.lengths[:, None] + packed.lengths - intersection
    assert is_candidate[5 * intersection >= 4 * union].all()
    assert is_candidate[10 * intersection < 7 * union].mean() < 0.01


def test_templated_documents_reach_text_comparison_only_when_similar(spark):
    rng = random.Random(0)
    template = generate_text(1, 400).split()

    def fill_template(answers):
        return " ".join(
            word if i % 10 != 5 else answers[i // 10] for i, word in enumerate(template)
        )

    answers = [rng.choices(["yes", "no"], k=40) for _ in range(300)]
    answers += [[*["maybe"] * 6, *original[6:]] for original in answers[:20]]
    docs = documents(spark, enumerate(map(fill_template, answers)))
    assignment_counts = []
    original_links = near_dedup._links

    def links_spy(tiled_df, config):
        assignment_counts.append(tiled_df.agg(F.sum(size("tiles"))).first()[0] or 0)
        return original_links(tiled_df, config)

    with mock.patch.object(near_dedup, "_links", links_spy):
        groups_df = group_near_duplicates(
            docs, SimilarityConfig(0.85), tile_documents=2
        )
    assert_same_rows(
        groups_df.select("doc_id", "component_id"), [(n, n % 300) for n in range(320)]
    )
    assert 0 < assignment_counts[1] < 100


def test_tie_break_for_same_id_and_text_ignores_input_order(spark):
    rows = [(1, generate_text(1, 20), source) for source in ("web", "books", "code")]
    for ordered_rows in (rows, rows[::-1]):
        deduped_df = drop_near_duplicates(documents(spark, ordered_rows, partitions=1))
        assert_same_rows(deduped_df.select("source"), [("books",)])


def test_keeps_one_row_per_group(spark):
    text = generate_text(1, 100)
    docs = documents(
        spark, [(3, text), (2, text + " more"), (2, text + " more"), (4, ""), (5, "")]
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(deduped_df.select("doc_id"), [(2,), (4,), (5,)])


def test_handles_empty_table(spark):
    assert group_near_duplicates(documents(spark, [])).count() == 0


def test_near_duplicates_query_matches_brute_force(spark, medium):
    expected = brute_force_near_dedup(sample(medium, "documents", "doc_id", "text"), 85)
    assert_same_rows(queries.near_duplicates(spark, medium), expected)
