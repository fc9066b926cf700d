import base64
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, substring

from servicebay.llm.fingerprints import (
    BASES,
    PRIMES,
    PrefixHashes,
    extend_matches,
    compare_fingerprints,
    compare_texts,
    fingerprint_texts,
    likeness,
)
from tests.llm.texts import documents, make_edge_case_rows
from tests.support import assert_same_rows

TEXTS = st.builds(
    str.__mul__, st.text("\x00a\U0010ffff", max_size=8), st.sampled_from([1, 700])
)


def compute_hashes(text):
    hashes = []
    for base, prime in zip(BASES.ravel().tolist(), PRIMES.ravel().tolist()):
        hashes.append(0)
        for character in reversed(text):
            hashes[-1] = (hashes[-1] * base + ord(character) + 1) % prime
    return hashes


def sample_lengths_up_to(max_length):
    """Return the sorted lengths up to `max_length` that have at most three significant bits."""
    lengths = {mantissa << shift for mantissa in range(8) for shift in range(32)}
    return sorted(length for length in lengths if length <= max_length)


def fingerprint_of(text):
    affixes = [
        affix
        for n in sample_lengths_up_to(len(text))[1:]
        for affix in (text[:n], text[-n:])
    ]
    affix_hashes = base64.b64encode(
        b"".join(
            compute_hashes(affix)[0].to_bytes(4, "little")[:3] for affix in affixes
        )
    )
    return f"{len(text):x}-{''.join(f'{h:08x}' for h in compute_hashes(text))}-{affix_hashes.decode()}"


def common_affix_lengths(left, right):
    return len(commonprefix([left, right])), len(
        commonprefix([left[::-1], right[::-1]])
    )


def affix_similarity(left, right):
    overlap = sum(
        sample_lengths_up_to(length)[-1] for length in common_affix_lengths(left, right)
    )
    return (
        1.0
        if left == right
        else min(overlap, len(left), len(right)) / max(len(left), len(right))
    )


@settings(deadline=None)
@given(st.lists(st.tuples(TEXTS, TEXTS, TEXTS), min_size=1, max_size=4))
def test_span_hash_equals_hash_of_substring(parts):
    hashes = PrefixHashes(pa.array(["".join(segments) for segments in parts]))
    starts, lengths = np.array(
        [(len(prefix), len(span)) for prefix, span, _ in parts]
    ).T
    assert hashes.span(starts, lengths).T.tolist() == [
        compute_hashes(span) for _, span, _ in parts
    ]


@settings(deadline=None)
@given(st.lists(st.tuples(TEXTS, TEXTS, TEXTS, TEXTS), min_size=1, max_size=4))
def test_fingerprint_similarity_matches_direct_comparison(parts):
    pairs = [
        (prefix + a + suffix, prefix + b + suffix) for prefix, a, b, suffix in parts
    ]
    left, right = (PrefixHashes(pa.array(texts)) for texts in zip(*pairs))
    similarities = likeness(left.fingerprints(), right.fingerprints())
    assert similarities.tolist() == [affix_similarity(*pair) for pair in pairs]

    prefix_lengths = left.extension(0 * left.lengths, right, 0 * right.lengths)
    suffix_lengths = left.extension(left.lengths, right, right.lengths, backward=True)
    assert list(zip(prefix_lengths, suffix_lengths)) == [
        common_affix_lengths(*pair) for pair in pairs
    ]


def test_computes_similarity_from_stored_fingerprints_without_text(spark):
    docs = documents(spark, make_edge_case_rows())
    stored = compare_texts(docs, {"other": concat(F.left("text", lit(300)), lit("!"))})
    stored = spark.createDataFrame(
        [*stored.collect(), (0, 0, None, None, 1.0)], stored.schema
    )
    result = compare_fingerprints(stored, keep=["near_other"]).collect()
    assert (
        all(expected == actual for expected, actual in result) and len(set(result)) > 5
    )


def test_edge_cases_match_reference_implementation(spark):
    texts = [(doc_id, text or "") for doc_id, text in make_edge_case_rows()]
    result = compare_texts(
        documents(spark, make_edge_case_rows()), {"cut": substring("text", 3, 10**6)}
    )
    assert_same_rows(
        result,
        [
            (
                doc_id,
                len(text),
                *map(fingerprint_of, (text, text[2:])),
                affix_similarity(text, text[2:]),
            )
            for doc_id, text in texts
        ],
    )


def test_extends_matches_in_both_directions(spark):
    rows = [
        (1, "xabcé😀y", "zzabcé😀", 3, 4),
        (2, "same", "same", None, -5),
        (3, None, "a", 9, 9),
    ]
    schema = (
        "doc_id long, text string, other_text string, position int, other_position int"
    )
    result = extend_matches(spark.createDataFrame(rows, schema))
    assert_same_rows(result, [(1, 2, 3), (2, 0, 4), (3, 0, 0)])


def test_empty_input_returns_no_rows(spark):
    assert fingerprint_texts(documents(spark, [])).count() == 0
