"""Secret scanning tests. All credentials in this file are fake."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from servicebay.llm import queries
from servicebay.llm.packed import Packed
from servicebay.llm.secret_scan import (
    SecretScanner,
    find_secrets,
    max_window_entropies,
    redact_secrets,
)
from tests.llm.texts import documents, make_edge_case_rows, generate_text, sample
from tests.support import assert_same_rows, collect_records

FRAGMENTS = [
    *" :=\"'é😀-\n",
    "Token",
    "api_KEY",
    "ſecret",
    "passwd",
    "AKIA",
    "Q7Z2X9",
    "0a1b" * 4,
]


def find_secrets_by_pattern(text, whole_matches=False):
    assignment_pattern = r"(password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)"
    rules = [
        (
            "assign",
            re.finditer(assignment_pattern, text, re.ASCII | re.IGNORECASE),
            2,
            8,
        ),
        ("access", re.finditer("AKIA[A-Z0-9]+", text), 0, 16),
        ("hex", re.finditer("[0-9a-f]+", text), 0, 32),
    ]
    findings = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, matches, group, min_length in rules
        for match in matches
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda secret: secret[1])


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), min_size=5).map("".join), min_size=1)
)
def test_pattern_findings_are_unaffected_by_entropy_findings(texts):
    findings = SecretScanner().scan(pa.array(texts))
    pattern_findings = [
        [secret for secret in secrets if "entropy" not in secret.kind]
        for secrets in findings
    ]
    assert pattern_findings == [find_secrets_by_pattern(text) for text in texts]


@settings(deadline=None)
@given(st.lists(st.text("abcdefg", min_size=6), min_size=1), st.integers(1, 6))
def test_sliding_window_entropy_matches_brute_force(texts, window):
    def entropy(substring):
        return -sum(
            count / window * math.log2(count / window)
            for count in Counter(substring).values()
        )

    expected = [
        max(
            entropy(text[start : start + window])
            for start in range(len(text) - window + 1)
        )
        for text in texts
    ]
    assert max_window_entropies(Packed.of_bytes(texts), window) == pytest.approx(
        expected, abs=1e-5
    )


@pytest.mark.parametrize(
    ("kind", "alphabet"),
    [
        ("entropy_hex", "0123456789ABCDEF"),
        ("entropy_alnum", string.ascii_lowercase + string.digits),
        ("entropy_mixed", string.ascii_letters + string.digits + "+/"),
    ],
)
def test_detects_random_keys_by_entropy(kind, alphabet):
    rng = random.Random(0)
    texts = [f"clé 😀 {''.join(rng.choices(alphabet, k=28))}." for _ in range(500)]
    assert SecretScanner().scan(pa.array(texts)).count([(kind, 6, 34)]) >= 485


def test_allowlist_suppresses_false_positives():
    benign_texts = [
        "123e4567-e89b-42d3-a456-9fc614174000",
        "src/main/java/org/widgets/QuickBrownFox",
        "getQuickBrownFoxJumpsOverLazyDog",
        "kQ9zX2mW7vB4nEXAMPLEr8tY5",
        "90817263544536271809",
    ]
    assert all(SecretScanner(allowed=()).scan(pa.array(benign_texts)))
    assert not any(SecretScanner().scan(pa.array(benign_texts)))


def test_scans_and_redacts_edge_cases(spark):
    long_text = generate_text(0, 60_000)
    key = "0f9e8d7c6b5a4321" * 2
    clean_rows = make_edge_case_rows(long_words=10)
    docs = documents(
        spark, [*clean_rows, (99, f'{long_text} TOKEN = "{key}" password=short')]
    )
    expected = [
        (kind, len(long_text) + 10, len(long_text) + 42)
        for kind in ("assign", "hex", "entropy_hex")
    ]
    assert_same_rows(
        find_secrets(docs),
        [*((doc_id, []) for doc_id, _ in clean_rows), (99, expected)],
    )
    assert_same_rows(
        redact_secrets(docs),
        [
            *((*row, 0) for row in clean_rows),
            (99, f'{long_text} TOKEN = "[REDACTED]" password=short', 3),
        ],
    )


def test_handles_empty_table(spark):
    docs = documents(spark, [])
    assert find_secrets(docs).count() == redact_secrets(docs).count() == 0


def test_secret_findings_query_does_not_flag_prose(spark, large):
    def build_expected_summary(text):
        secrets = find_secrets_by_pattern(text, whole_matches=True)
        kinds = [kind for kind, _, _ in secrets]
        spans = ",".join(":".join(map(str, secret)) for secret in secrets)
        digest = hashlib.sha256(spans.encode()).hexdigest()
        return *map(kinds.count, ("assign", "access", "hex")), digest

    texts = dict(sample(large, "documents", "doc_id", "text"))
    findings = queries.secret_findings(spark, large).toArrow()
    assert_same_rows(
        findings.drop("spans"),
        [(doc_id, *build_expected_summary(texts[doc_id])) for doc_id in texts],
    )

    extra_kind_counts = Counter()
    for row in collect_records(findings):
        spans = [span.split(":") for span in row["spans"].split(",") if span]
        spans = [(kind, int(start), int(end)) for kind, start, end in spans]
        pattern_spans = find_secrets_by_pattern(
            texts[row["doc_id"]], whole_matches=True
        )
        assert [span for span in spans if span in pattern_spans] == pattern_spans
        value_spans = find_secrets_by_pattern(texts[row["doc_id"]])
        all_value_spans = [
            *value_spans,
            *(span for span in spans if span not in pattern_spans),
        ]
        assert {span[1] for span in all_value_spans} == {
            span[1] for span in value_spans
        }
        extra_kind_counts.update(span[0] for span in spans if span not in pattern_spans)
    assert extra_kind_counts.keys() == {"entropy_hex"}


@pytest.mark.parametrize("prefix", ["key ", "key_", "live-", "v1/keys/"])
def test_classifies_hex_keys_regardless_of_prefix(prefix):
    # These are fake keys made of random hex digits.
    rng = random.Random(0)
    texts = pa.array([f"é {prefix}{rng.randbytes(14).hex()}." for _ in range(500)])
    expected = ("entropy_hex", len(prefix) + 2, len(prefix) + 30)
    assert sum(expected in findings for findings in SecretScanner().scan(texts)) >= 490


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    # These credentials are fake.
    rows = [
        (1, f'😀 Token = "{"0" * 32}" passwd:1234567 apikey:AKIA{"A" * 12}'),
        (2, None),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    spans = "assign:2:43,hex:11:43,assign:60:83,access:67:83"
    assert_same_rows(
        queries.secret_findings(spark, tmp_path),
        [
            (1, 2, 1, 1, hashlib.sha256(spans.encode()).hexdigest(), spans),
            (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
        ],
    )
