import base64
import hashlib
import json
import random
import struct
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from servicebay.llm import queries
from servicebay.llm.corpus import tokenizer_file
from servicebay.llm.merge_rounds import MergeRules
from servicebay.llm.packed import Packed
from servicebay.llm.piece_model import PieceModel
from servicebay.llm.sentence_pieces import decode, encode, round_trip
from servicebay.llm.token_counts import TokenCounter, count_tokens
from tests.llm.texts import documents, make_edge_case_rows, sample
from tests.support import assert_same_rows

EDGE_CASE_FRAGMENTS = [
    *" \n\r\t▁a'S1.\x00\x1c\x85\xa0　é😀中�",
    "  ",
    "the",
    "'s",
    "ll",
    "'re",
]
SPECIAL_TOKENS = ["<s>", "<0x20>", "<|endoftext|>"]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS + SPECIAL_TOKENS) | st.characters(codec="utf-8")
).map("".join)
IDS = st.sampled_from([0, 1, 2, 35, 172, 198, 28705]) | st.integers(0, 31_999)
LONG_WORDS = [" " * 3_000, "a" * 100_000, "ha" * 255, "ha" * 257, "=-" * 5_000]


@pytest.fixture(scope="module")
def model():
    return PieceModel.read(tokenizer_file(queries.PIECE_MODEL))


@pytest.fixture(scope="module")
def counter():
    return TokenCounter.read(tokenizer_file(queries.COUNTING_TOKENIZER))


@pytest.fixture(scope="module")
def pieces():
    path = str(tokenizer_file(queries.PIECE_MODEL))
    return sentencepiece.SentencePieceProcessor(
        model_file=path, add_bos=True, add_eos=True
    )


@pytest.fixture(scope="module")
def n_tokens():
    tokenizer = Tokenizer.from_file(str(tokenizer_file(queries.COUNTING_TOKENIZER)))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1))
def test_token_ids_and_counts_match_reference_libraries(
    model, pieces, counter, n_tokens, texts
):
    batch = pa.array(texts, pa.binary())
    assert [ids.tolist() for ids in model.encode(batch)] == [
        pieces.encode(text) for text in texts
    ]
    assert counter.count(batch).tolist() == [n_tokens(text) for text in texts]


@settings(deadline=None, max_examples=300)
@given(st.lists(IDS, min_size=1))
def test_decode_matches_sentencepiece(model, pieces, ids):
    assert model.decode(Packed.of_lists(pa.array([ids]))) == [pieces.decode(ids)]


@settings(deadline=None, max_examples=300)
@given(st.randoms(use_true_random=True), st.integers(1, 9))
def test_chunked_bpe_merges_match_sequential_merges(rng, chunk_size):
    """Cover tied ranks and merges that create a pair with higher priority than their own."""
    merges = {}
    for merged_id in range(2, 16):
        pair = rng.randrange(merged_id), rng.randrange(merged_id)
        merges.setdefault(pair, (rng.randrange(4), merged_id))
    words = [rng.choices([0, 1], k=n) * rng.randint(1, 8) for n in (0, 1, 2, 3, 20)]
    packed = Packed.of_lengths(np.array(sum(words, [])), list(map(len, words)))
    merged = MergeRules.of(merges).apply(packed, chunk_size)
    for word in words:
        while candidates := [
            (merges[p][0], i, p) for i, p in enumerate(pairwise(word)) if p in merges
        ]:
            _, i, pair = min(candidates)
            word[i : i + 2] = [merges[pair][1]]
    assert [ids.tolist() for ids in merged] == words


def test_long_unsegmented_texts_match_reference_libraries(
    model, pieces, counter, n_tokens
):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("的一是不了人我在有他这中大来上国个到说们龘", k=20_000)),
        base64.b64encode(rng.randbytes(30_000)).decode(),
        "".join(rng.choices(["the", "inter", "nation", "al", "s", "_"], k=10_000)),
        *("x" + unit * 7_001 + "y" for unit in ("a", "abc", " ", "-", "\n", "00")),
    ]
    batch = pa.array(texts, pa.binary())
    assert [ids.tolist() for ids in model.encode(batch)] == [
        pieces.encode(text) for text in texts
    ]
    assert counter.count(batch).tolist() == [n_tokens(text) for text in texts]


def test_encodes_and_decodes_edge_cases(spark, model, pieces):
    rows = [*make_edge_case_rows(), *enumerate(LONG_WORDS, 100)]
    expected = [(doc_id, pieces.encode(text or "")) for doc_id, text in rows]
    encoded_df = encode(documents(spark, rows), model, keep=["doc_id", "ids"])
    assert_same_rows(encoded_df, expected)
    assert_same_rows(
        decode(encoded_df, model),
        [(doc_id, pieces.decode(ids)) for doc_id, ids in expected],
    )


def test_decode_skips_null_ids_and_rejects_out_of_range_ids(spark, model):
    df = spark.createDataFrame(
        [(1, None), (2, [None, 272])], "doc_id long, ids array<int>"
    )
    assert_same_rows(decode(df, model), [(1, ""), (2, "the")])
    with pytest.raises(ValueError, match="from 0 to 31999"):
        model.decode(Packed.of_lists(pa.array([[32_000]])))


def test_counts_tokens_in_edge_cases_with_both_tokenizer_formats(
    spark, counter, n_tokens, pieces
):
    rows = [*make_edge_case_rows(), *enumerate(LONG_WORDS + SPECIAL_TOKENS, 100)]
    docs = documents(spark, rows)
    assert_same_rows(
        count_tokens(docs, counter),
        [(doc_id, len((text or "").encode()), n_tokens(text)) for doc_id, text in rows],
    )
    assert_same_rows(
        count_tokens(docs, TokenCounter.read(tokenizer_file(queries.PIECE_MODEL))).drop(
            "n_bytes"
        ),
        [(doc_id, len(pieces.encode(text or "")) - 2) for doc_id, text in rows],
    )


def test_whole_token_fast_path_excludes_tokens_unreachable_by_merges(tmp_path):
    spec = json.loads(tokenizer_file(queries.COUNTING_TOKENIZER).read_text())
    tokens = [*list(spec["model"]["vocab"])[:256], "bc", "ab", "abc"]
    spec["model"]["vocab"] = {token: token_id for token_id, token in enumerate(tokens)}
    spec["model"]["merges"], spec["added_tokens"] = [
        ["b", "c"],
        ["a", "b"],
        ["ab", "c"],
    ], []
    (tmp_path / "tiny.json").write_text(json.dumps(spec))
    counter = TokenCounter.read(tmp_path / "tiny.json")
    assert b"abc" not in counter.whole_tokens.to_pylist()
    assert counter.count(pa.array([b"abc", b"ab"])).tolist() == [2, 1]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="plain BPE"):
        TokenCounter.read(tokenizer_file("word_bpe_49k.json"))


def test_handles_empty_table(spark, model, counter):
    docs = documents(spark, [])
    assert round_trip(docs, model).count() == count_tokens(docs, counter).count() == 0


def test_tokenizer_queries_match_reference_libraries(spark, medium, pieces, n_tokens):
    def build_expected_summary(ids):
        packed = struct.pack(f"<{len(ids)}I", *ids)
        decoded = pieces.decode(ids).encode()
        return (
            len(ids),
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256(decoded).hexdigest(),
        )

    rows = sample(medium, "documents", "doc_id", "text")
    assert_same_rows(
        queries.piece_round_trips(spark, medium),
        [
            (doc_id, *build_expected_summary(pieces.encode(text)))
            for doc_id, text in rows
        ],
    )
    assert_same_rows(
        queries.token_counts(spark, medium),
        [
            (doc_id, len(text.encode()), n := n_tokens(text), n > 512)
            for doc_id, text in rows
        ],
    )
