import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from servicebay.llm import collocations, queries, sql
from servicebay.llm.collocations import CollocationConfig, mine_collocations
from servicebay.llm.phrase_counts import Suffixes, count_phrases, plan_groups
from tests.llm.texts import documents, make_edge_case_rows, run_corpus_sql
from tests.support import assert_same_rows


def make_multilingual_documents(spark, rows):
    return documents(spark, rows).withColumn("lang", col("source"))


def count_ngrams(rows, max_words):
    counts = Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts[lang, words[start:end]] += 1
    return counts


def brute_force_collocations(rows, config):
    freq = count_ngrams(rows, config.max_words)
    by_lang = {}
    candidates = {
        key: n for key, n in freq.items() if len(key[1]) > 1 and n >= config.min_count
    }
    for (lang, words), n in candidates.items():
        phrase = " ".join(words)
        if not any(
            other_lang == lang
            and len(longer) > len(words)
            and f" {phrase} " in f" {' '.join(longer)} "
            for (other_lang, longer), count in candidates.items()
            if 100 * count >= config.fragment_percent * n
        ):
            splits = [
                (k, freq[lang, words[:k]], freq[lang, words[k:]])
                for k in range(1, len(words))
            ]
            score, _, left, right = min(
                (10**6 * n * n // (x * y), k, x, y) for k, x, y in splits
            )
            by_lang.setdefault(lang, []).append(
                (-score, -n, phrase.encode(), left, right)
            )
    return [
        (lang, rank, phrase.decode(), -n, left, right, freq[lang, ()], -score)
        for lang, scored in by_lang.items()
        for rank, (score, n, phrase, left, right) in enumerate(
            sorted(scored)[: config.top], 1
        )
    ]


def skewed_rows():
    """Build edge-case rows plus skewed texts with a shared phrase and a hot word (1/3 of words)."""
    rng = random.Random(0)
    words = (
        ["the"] * 8 + "A a É é 😀 � b c d e f g h".split() + [",", "x.y", "\t", "\n"]
    )
    texts = [" ".join(rng.choices(words, k=150)) + " New York City" for _ in range(60)]
    languages = ["en", "en", None, "und", "", "de"]
    base_rows = [(i, text, languages[i % 6]) for i, text in enumerate(texts)]
    edge_case_rows = [(*row, "en") for row in make_edge_case_rows(20_000)]
    return [*base_rows, *edge_case_rows, (1, "ha " * 40, "xx"), (2, ".", "yy")]


def test_counts_overlaps_drops_fragments_and_uses_lowest_scoring_split(spark):
    docs = make_multilingual_documents(
        spark, [(1, "a b c. A b c! a b; a b\nb c d, a b, x x x", None)]
    )
    assert_same_rows(
        mine_collocations(docs, CollocationConfig(min_count=2)),
        [
            ("und", 1, "a b", 5, 5, 6, 18, 833_333),
            ("und", 2, "x x", 2, 3, 3, 18, 444_444),
            ("und", 3, "a b c", 2, 5, 3, 18, 266_666),
        ],
    )


@pytest.mark.parametrize(
    "mining",
    [CollocationConfig(top=40), CollocationConfig(4, 5, 30, 500, group_suffixes=150)],
)
def test_edge_cases_match_brute_force_across_group_budgets(spark_at_scale, mining):
    result = mine_collocations(
        make_multilingual_documents(spark_at_scale, skewed_rows()), mining
    )
    assert_same_rows(result, brute_force_collocations(skewed_rows(), mining))


@pytest.mark.parametrize("max_words", [1, 3])
def test_counts_are_exact_when_prefixes_span_groups(spark, max_words):
    counts = count_ngrams(skewed_rows(), max_words).items()
    assert_same_rows(
        count_phrases(
            make_multilingual_documents(spark, skewed_rows()),
            max_words,
            7,
            group_suffixes=100,
        ),
        [
            (lang, " ".join(key), len(key), n)
            for (lang, key), n in counts
            if n >= 7 or not key
        ],
    )


def test_group_sizes_stay_near_budget_under_skew(spark):
    rng = random.Random(0)
    words = ["the"] * 500 + [f"w{i}" for i in range(1_000)]
    texts = [" ".join(rng.choices(words, k=1_000)).encode() for _ in range(60)]
    batch = pa.record_batch({"data": texts, "lang": [b"en"] * 60})
    groups = plan_groups(spark.createDataFrame(pa.table(batch)), 3, budget=8_000)
    suffixes = Suffixes.of_texts(*batch.columns, 3)
    group_ids = groups.group_of(
        suffixes.prefixes(suffixes.roots, np.column_stack(suffixes.words))
    )
    assert len(groups.extended) == 1 and np.bincount(group_ids).max() < 1.2 * 8_000


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    n, left, right = 10**15, 10**15, 10**15 + 1
    rows = [
        ("en", "", 0, 3 * n),
        ("en", "x", 1, left),
        ("en", "y", 1, right),
        ("en", "x y", 2, n),
    ]
    counts = spark.createDataFrame(
        rows, "lang string, phrase string, n_words int, count long"
    )
    monkeypatch.setattr(collocations, "count_phrases", lambda *_: counts)
    assert mine_collocations(counts).first().score == 999_999


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "too few", "en")]])
def test_corpus_without_candidates_returns_no_rows(spark, rows):
    assert mine_collocations(make_multilingual_documents(spark, rows)).count() == 0


def test_report_matches_reference_sql_on_sample_data(spark, medium):
    expected = run_corpus_sql(medium, sql.COLLOCATIONS)
    assert expected.num_rows > 0
    assert_same_rows(queries.collocations(spark, medium), expected)
