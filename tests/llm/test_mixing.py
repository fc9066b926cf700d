import math
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql.functions import col, get, lit, xxhash64

from servicebay.llm import queries
from servicebay.llm.mixing import MixConfig, mix_documents, plan_mix
from tests.llm.brute_force import split_words
from tests.llm.texts import documents, make_edge_case_rows, generate_text, sample
from tests.support import (
    assert_same_rows,
    to_multiset,
    get_executed_plan,
    collect_records,
)


def compute_target_sizes(sizes):
    """Return weighted targets, redistributing the excess until no source exceeds 3x its size."""
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    capped = {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        shares = {
            name: remaining * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: 3 * sizes[name] for name in shares if shares[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_meets_targets(plan, rows):
    sizes = Counter()
    max_doc_sizes = Counter()
    sampled_sizes = Counter()
    for (_, text, source), repeats in Counter(rows).items():
        sizes[source] += repeats * len(split_words(text))
        max_doc_sizes[source] = max(
            max_doc_sizes[source], repeats * len(split_words(text))
        )
    targets = compute_target_sizes(sizes)
    assert_same_rows(
        [
            (row["doc_id"], row["size"], row["source_size"], row["target"])
            for row in plan
        ],
        [
            (doc_id, len(split_words(text)), sizes[name], targets[name])
            for doc_id, text, name in rows
        ],
    )
    for row in plan:
        epochs = row["target"] // row["source_size"] if row["size"] else 0
        assert epochs <= row["copies"] <= min(epochs + 1, 3)
        sampled_sizes[row["source"]] += row["size"] * row["copies"]
    assert all(
        abs(sampled_sizes[name] - targets[name]) <= max_doc_sizes[name] / 2
        for name in sizes
    )


def test_source_mix_query_meets_targets_without_python_udfs(spark, medium):
    report_df = queries.source_mix(spark, medium)
    assert "Python" not in get_executed_plan(
        report_df
    ) and "Arrow" not in get_executed_plan(report_df)
    plan = collect_records(report_df)
    assert_meets_targets(plan, sample(medium, "documents", "doc_id", "text", "source"))
    assert all(row["taken"] == row["size"] * row["copies"] for row in plan)


def test_small_and_large_table_paths_agree_on_edge_cases(spark, spark_at_scale):
    sources = ["B", "a", None, "", "～", "😀", "hot", "hot", "hot"]
    rows = [(*row, "odd") for row in make_edge_case_rows(long_words=20_000)] + [
        (50, " ", "wordless")
    ]
    rows += [
        (100 + n, generate_text(n, 20 + n % 50), sources[n % len(sources)])
        for n in range(450)
    ]
    plan = collect_records(plan_mix(documents(spark, rows), queries.TRAINING_MIX))
    assert_meets_targets(plan, rows)

    docs = documents(spark_at_scale, rows, partitions=5)
    mixed_df = mix_documents(docs, queries.TRAINING_MIX)
    assert mixed_df.columns == docs.columns
    expected = [(row["doc_id"],) for row in plan for _ in range(row["copies"])]
    assert_same_rows(mixed_df.select("doc_id"), expected)


def test_partial_epoch_sampling_is_weighted_by_quality(spark):
    docs = documents(
        spark, [(doc_id, "one word each", "web") for doc_id in range(3_000)]
    )
    docs = docs.withColumn(
        "grade", get(lit([9.0, 1.0]), (col("doc_id") % 3).cast("int"))
    )
    grade_counts = to_multiset(
        mix_documents(docs, MixConfig(budget=0.1, quality="grade")).select("grade")
    )
    assert (
        grade_counts.total() == 300
        and grade_counts[(None,)] == 0
        and 15 < grade_counts[(1.0,)] < 60
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_handles_table_without_words(spark, rows):
    assert_same_rows(
        plan_mix(documents(spark, rows), MixConfig()),
        [(1, None, 0, 0, 0.0, 0)] * len(rows),
    )


def test_sampling_matches_sort_and_cumulative_sum_reference(spark):
    rows = [
        (n, f"{generate_text(n, 5 + n % 40)} {'spam ' * (n % 7)}", "abc"[n % 3])
        for n in range(150)
    ]
    docs = documents(spark, rows)
    config = queries.TRAINING_MIX
    hashes = dict(
        docs.select("doc_id", xxhash64(lit(config.seed), "doc_id", "text")).collect()
    )

    def sampling_key(row):
        words = split_words(row[1])
        uniform = ((hashes[row[0]] % 2**64 >> 12) + 0.5) / 2**52
        return -math.log(uniform) / math.log(len(set(words)) + 2, len(words) + 2)

    sizes = Counter()
    cumulative_sizes = Counter()
    expected = []
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    for doc_id, text, source in sorted(rows, key=sampling_key):
        epochs, remainder = divmod(compute_target_sizes(sizes)[source], sizes[source])
        size = len(split_words(text))
        expected.append(
            (doc_id, epochs + (cumulative_sizes[source] + size / 2 < remainder))
        )
        cumulative_sizes[source] += size
    assert_same_rows(plan_mix(docs, config).select("doc_id", "copies"), expected)
