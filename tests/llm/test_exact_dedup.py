import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from servicebay.llm import queries
from servicebay.llm.byte_dedup import remove_repeated_bytes
from servicebay.llm.packed import mix64
from servicebay.llm.recompression import (
    select_anchor_symbols,
    recompress,
    window_signatures,
)
from servicebay.llm.suffix_array import permuted_lcp_array, suffix_array
from servicebay.llm.word_dedup import remove_repeated_words
from tests.llm.brute_force import without_repeats, split_words
from tests.llm.texts import documents, make_edge_case_rows, generate_text, sample
from tests.support import assert_same_rows, collect_records


def bytes_by_brute_force(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    results = zip(rows, texts, without_repeats(texts, window))
    return [
        (row[0], len(text), n, spans, bytes(deduped))
        for row, text, (n, spans, deduped) in results
    ]


def words_by_brute_force(rows, window):
    texts = [tuple(split_words(text)) for _, text in rows]
    results = zip(rows, texts, without_repeats(texts, window))
    return [
        (row[0], len(text), n, spans, " ".join(deduped))
        for row, text, (n, spans, deduped) in results
    ]


def make_rows_with_duplicates():
    """Build edge-case rows plus texts with injected duplicates.

    Covers one passage with varying context and whitespace, periodic texts, and duplicates whose
    length is close to the window size.
    """
    passage = generate_text(1, 70).split()
    rng = random.Random(0)
    spans = [(rng.randrange(20), rng.randrange(50, 71)) for _ in range(40)]
    texts = [
        f"{generate_text(100 + n, n)} {' '.join(passage[start:end])} {generate_text(200 + n, 40 - n)}"
        for n, (start, end) in enumerate(spans)
    ]
    texts += [
        "\n\t".join(passage),
        "a" * 1500,
        "ab " * 700,
        "x " * 35,
        "y " * 36,
        generate_text(2, 50) * 2,
    ]
    letters = "".join(rng.choices("cdefgh", k=399))
    for delim in "<>":
        texts += [f"{delim}{letters[:199]}{delim}", f"{delim}{letters[199:]}{delim}"]
        texts += [
            f"{delim} {generate_text(3, 34)} {delim}",
            f"{delim} {generate_text(4, 35)} {delim}",
        ]
    # The two halves would match the full text if matches could cross document boundaries.
    full_text = generate_text(5, 40)
    texts += [full_text, full_text[:150], full_text[150:]]
    return [*make_edge_case_rows(), *enumerate(texts, 100)]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(b"\x00ab\xff"), max_size=40), st.integers(1, 4))
def test_suffix_and_lcp_arrays_match_brute_force(symbols, n_repeats):
    text = bytes(symbols) * n_repeats
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data)
    assert order.tolist() == sorted(range(len(text)), key=lambda start: text[start:])
    adjacent_pairs = zip([len(text), *order], order)
    expected = [
        len(os.path.commonprefix([text[a:], text[b:]])) for a, b in adjacent_pairs
    ]
    assert permuted_lcp_array(data, order)[order].tolist() == expected


@pytest.mark.parametrize("alphabet", [1, 2, 4])
def test_induced_sort_of_large_buckets_matches_brute_force(alphabet):
    text = bytes(random.Random(0).choices(range(alphabet), k=1_000)) * 3
    order = suffix_array(np.frombuffer(text, np.uint8))
    assert order.tolist() == sorted(range(len(text)), key=lambda start: text[start:])


@settings(deadline=None, max_examples=300)
@given(st.data(), st.sampled_from([1, 3, 100]), st.integers(1, 40))
def test_anchor_symbol_is_independent_of_window_context(data, max_token, window):
    tokens = st.integers(0, max_token)
    content = data.draw(st.lists(tokens, min_size=window, max_size=window))
    prefix = data.draw(st.lists(tokens))
    suffix = data.draw(st.lists(tokens))

    def get_anchor_symbol(start, sequence):
        levels = recompress(mix64(np.array(sequence, np.uint64) + 1), rounds=3)
        change_offsets, signatures = select_anchor_symbols(levels, window)
        return signatures[change_offsets <= start][-1]

    assert get_anchor_symbol(
        len(prefix), prefix + content + suffix
    ) == get_anchor_symbol(0, content)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=12), min_size=1, max_size=3),
    st.data(),
)
def test_signatures_are_equal_iff_windows_are_equal(phrases, data):
    tokens = sum(data.draw(st.lists(st.sampled_from(phrases), max_size=30)), [0])
    window = data.draw(st.integers(1, len(tokens)))
    starts = np.arange(len(tokens) - window + 1)
    signatures = window_signatures(
        mix64(np.array(tokens, np.uint64) + 1), starts, window
    )
    pairs = {(tuple(tokens[i : i + window]), signatures[i].tobytes()) for i in starts}
    assert len(pairs) == len(dict(pairs)) == len({signature for _, signature in pairs})


def test_merges_overlapping_and_adjacent_duplicate_spans(spark):
    docs = documents(spark, [(1, "abcXdefY"), (2, "-abcdef-"), (3, "zzzz"), (4, "qqq")])
    assert_same_rows(
        remove_repeated_bytes(docs, window=3),
        [
            (1, 8, 6, [(0, 3), (4, 7)], b"XY"),
            (2, 8, 6, [(1, 7)], b"--"),
            (3, 4, 4, [(0, 4)], b""),
            (4, 3, 0, [], b"qqq"),
        ],
    )


@pytest.mark.parametrize(
    ("remove", "brute_force", "window"),
    [
        (remove_repeated_bytes, bytes_by_brute_force, 200),
        (remove_repeated_words, words_by_brute_force, 35),
        (remove_repeated_words, words_by_brute_force, 48),
        (remove_repeated_words, words_by_brute_force, 2),
    ],
)
def test_dedup_matches_brute_force_with_sharded_anchors(
    spark_at_scale, remove, brute_force, window
):
    rows = make_rows_with_duplicates()
    result = remove(documents(spark_at_scale, rows), window, stretches_per_shard=5)
    assert_same_rows(result, brute_force(rows, window))


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_handles_empty_input_and_null_text(spark, remove):
    assert remove(documents(spark, [])).count() == 0
    assert [
        row["n_removed"]
        for row in collect_records(remove(documents(spark, [(1, None)])))
    ] == [0]


def test_byte_report_matches_brute_force_on_sample_data(spark, small):
    expected = bytes_by_brute_force(sample(small, "documents", "doc_id", "text"), 200)
    assert sum(row[2] for row in expected) > 0
    assert_same_rows(
        queries.repeated_bytes(spark, small),
        [
            (*row, len(spans), hashlib.sha256(deduped).hexdigest())
            for *row, spans, deduped in expected
        ],
    )


def test_word_report_matches_brute_force_on_sample_data(spark, medium):
    expected = words_by_brute_force(sample(medium, "documents", "doc_id", "text"), 35)
    assert_same_rows(
        queries.repeated_words(spark, medium),
        [
            (*row, hashlib.sha256(deduped.encode()).hexdigest())
            for *row, _, deduped in expected
        ],
    )
