from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id, when, xxhash64

from servicebay.llm import queries, sql
from servicebay.llm.line_dedup import LineDedupConfig, index_lines, remove_shared_lines
from servicebay.llm.line_index import MAX_COUNT, LineIndex
from servicebay.llm.perfect_hash import PerfectHash
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    generate_text,
    run_corpus_sql,
)
from tests.support import assert_same_rows


def brute_force_line_dedup(rows, config):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_key = defaultdict(list)
    for doc_id, text in rows:
        for key in set(map(normalize, (text or "").split("\n"))):
            if doc_id is not None and len(key) >= config.min_length:
                doc_ids_by_key[key].append(doc_id)
    first_ids = {
        key: min(ids)
        for key, ids in doc_ids_by_key.items()
        if len(ids) >= config.min_documents
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if doc_id in (None, first_ids.get(normalize(line), doc_id))
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)


@pytest.mark.parametrize("count", [0, 1, 2, 33, 50_000])
def test_perfect_hash_is_collision_free_minimal_and_compact(count):
    high = np.arange(count, dtype=np.uint64) // 2
    low = np.arange(count, dtype=np.uint64) % 2
    perfect_hash = PerfectHash.of(high, low)
    assert sorted(perfect_hash.slots(high, low)) == list(range(count))
    assert perfect_hash.slots(high, low + 2).max(initial=-1) < count
    assert 8 * perfect_hash.words.nbytes <= 3.5 * count + 256


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="must differ"):
        PerfectHash.of(*np.ones((2, 2), np.uint64))


def test_normalizes_lines_keeps_lowest_doc_id_and_skips_short_lines(spark):
    first = "All rights kept\nall rights kept\nnine ünïts\nnine ünït\nÉtude in blue"
    second = (
        "\tALL RIGHTS KEPT \r\nnine ünïts\nnine ünït\nétude in blue\nall rights kept\n"
    )
    docs = documents(spark, [(7, second), (-1, first), (8, "nine ünïts"), (9, None)])
    assert_same_rows(
        remove_shared_lines(docs),
        [
            (-1, 5, 0, first),
            (7, 6, 3, "nine ünït\nétude in blue\n"),
            (8, 1, 1, ""),
            (9, 1, 0, ""),
        ],
    )


@pytest.mark.parametrize(
    "sharing",
    [LineDedupConfig(shard_lines=100), LineDedupConfig(0, 3, shard_lines=100)],
)
def test_matches_brute_force_on_edge_cases_and_shared_footer(spark_at_scale, sharing):
    texts = [
        f"{generate_text(n // 2, 5)}\n\n{generate_text(n // 3, 4)}\nthe same footer"
        for n in range(400)
    ]
    long_text = "\n".join(generate_text(n % 700, 5) for n in range(5_000))
    rows = [
        *make_edge_case_rows(),
        *enumerate([*texts, long_text, generate_text(19, 60_000)], 100),
        (None, texts[0]),
    ]
    rows += [
        (100, texts[0]),
        (101, texts[0]),
        (101, texts[0]),
        (1_000, generate_text(20, 60)),
    ]
    deduped_df = remove_shared_lines(documents(spark_at_scale, rows), sharing)
    assert_same_rows(deduped_df, brute_force_line_dedup(rows, sharing))


def test_saved_index_deduplicates_new_documents_without_false_positives(
    spark, tmp_path
):
    lines = [generate_text(seed, 4) for seed in range(1_000)]
    corpus_df = documents(
        spark, [(doc_id, "\n".join(lines[:500])) for doc_id in (1, 2)]
    )
    built_index = index_lines(corpus_df, LineDedupConfig(shard_lines=100))
    built_index.shards.write.parquet(str(tmp_path / "index"))
    loaded_index = LineIndex(
        spark.read.parquet(str(tmp_path / "index")), built_index.n_shards
    )
    deduped_df = remove_shared_lines(
        documents(spark, [(0, "\n".join(lines))]), index=loaded_index
    )
    assert_same_rows(deduped_df, [(0, 1_000, 500, "\n".join(lines[500:]))])


def test_hot_key_probes_spread_across_partitions_and_count_saturates(spark):
    line_hash = when(col("id") % 2 == 0, 0).otherwise(xxhash64("id"))
    line_hashes_df = (
        spark.range(140_000)
        .select("id", line_hash, line_hash)
        .toDF("key_id", "high", "low")
    )
    matches_df = LineIndex.of(line_hashes_df, 10_000).probe(
        line_hashes_df, 2, task_probes=2_000
    )
    partition_counts = (
        matches_df.groupBy(spark_partition_id(), "n_documents", "first_id")
        .count()
        .collect()
    )
    assert {tuple(row[1:3]) for row in partition_counts} == {(MAX_COUNT, 0)}
    assert (
        sum(row[3] for row in partition_counts) == 70_000
        and max(row[3] for row in partition_counts) < 25_000
    )


def test_handles_empty_table_and_empty_index(spark):
    assert remove_shared_lines(documents(spark, [])).count() == 0
    docs = documents(spark, [(1, "a line of its own")])
    index = index_lines(documents(spark, []))
    assert_same_rows(
        remove_shared_lines(docs, index=index), [(1, 1, 0, "a line of its own")]
    )


def test_shared_lines_query_matches_reference_sql(spark, medium):
    expected = run_corpus_sql(medium, sql.SHARED_LINES)
    assert sum(expected["n_dropped"].to_pylist()) > 0
    assert_same_rows(queries.shared_lines(spark, medium), expected)
