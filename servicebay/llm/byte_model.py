"""A byte-level BPE tokenizer, loaded from JSON into arrays for vectorized batch encoding."""

import json
import re
import sys
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from servicebay.llm.merge_rounds import MergeRules
from servicebay.llm.packed import (
    Packed,
    change_mask,
    is_continuation,
    look_up_characters,
    span_mask,
)

# Suffixes that form a single pre-token with a preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_OTHER, _LETTER, _NUMBER, _WHITE = range(4)


@dataclass(frozen=True)
class ByteModel:
    """A BPE model with its byte `vocabulary`, merge rules and `special` token ids."""

    vocabulary: Packed
    byte_ids: np.ndarray
    rules: MergeRules
    special: dict[bytes, int]
    character_classes: np.ndarray

    @classmethod
    def read(cls, path: str | Path) -> "ByteModel":
        """Load a plain byte-level BPE from a `tokenizers` JSON file, rejecting other models."""
        spec = json.loads(Path(path).read_bytes())
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        added_tokens = spec["added_tokens"]
        bpe_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        token_flags = ("single_word", "lstrip", "rstrip")
        requirements = {
            "be a plain BPE": model["type"] == "BPE"
            and not any(map(model.get, bpe_options)),
            "split by byte": pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", 1),
            "keep texts as they are": not (
                spec["normalizer"] or pre_tokenizer.get("add_prefix_space")
            ),
            "take added tokens as is": not any(
                token[key] for token in added_tokens for key in token_flags
            ),
        }
        if unmet := [name for name, is_met in requirements.items() if not is_met]:
            raise ValueError(f"the tokenizer {path} must {' and '.join(unmet)}")

        vocab, alphabet = model["vocab"], _byte_alphabet()
        char_to_byte = {ord(character): byte for byte, character in enumerate(alphabet)}
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = {
            (vocab[a], vocab[b]): (rank, vocab[a + b])
            for rank, (a, b) in enumerate(pairs)
        }
        return cls(
            Packed.of_bytes(
                [token.translate(char_to_byte).encode("latin-1") for token in vocab]
            ),
            np.array([vocab[character] for character in alphabet], np.int32),
            MergeRules.of(merges),
            {token["content"].encode(): token["id"] for token in added_tokens},
            _character_classes(),
        )

    def split(self, texts: pa.Array) -> tuple[Packed, Packed]:
        """Return the distinct pre-tokens and each text as a sequence of indices into them.

        Each special token is one pre-token. The segments between them are split independently.
        """
        texts = Packed.of_bytes(texts)
        starts, ends = self._special_spans(texts)
        segments = Packed(texts.values, np.unique(np.r_[texts.offsets, starts, ends]))
        is_start = _pre_token_starts(segments, self.character_classes)
        return texts.cut(is_start & ~span_mask(starts + 1, ends, len(is_start)))

    def encode_words(self, words: Packed) -> Packed:
        """Encode each pre-token as token ids."""
        symbols = self.byte_ids[words.values]
        keep_mask = np.ones(len(words.values), bool)
        for content, token_id in self.special.items():
            for start in words.starts[words.lengths == len(content)]:
                if words.values[start : start + len(content)].tobytes() == content:
                    symbols[start], keep_mask[start + 1 : start + len(content)] = (
                        token_id,
                        False,
                    )
        return self.rules.apply(Packed(symbols, words.offsets).where(keep_mask))

    def strings(self) -> Packed:
        return self.vocabulary

    def _special_spans(self, texts: Packed) -> np.ndarray:
        longest_first = sorted(self.special, key=len, reverse=True)
        pattern = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        data = texts.values.tobytes()
        offsets = texts.offsets.tolist()
        spans = [
            match.span()
            for bounds in pairwise(offsets)
            for match in pattern.finditer(data, *bounds)
        ]
        return np.array(spans, np.int64).reshape(-1, 2).T


def _pre_token_starts(texts: Packed, character_classes: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that start a pre-token.

    A pre-token is a contraction, a run of whitespace, or a run of letters, numbers or other
    symbols (one class per run) with an optional leading space. When whitespace precedes other
    text, its last character is split from the run.
    """
    data, size = texts.values, len(texts.values)
    classes = look_up_characters(character_classes, data)
    is_boundary = np.zeros(size + 1, bool)
    is_boundary[texts.offsets] = True
    is_start = np.append(change_mask(classes), True) | is_boundary

    last_whitespace = np.flatnonzero(
        (classes == _WHITE) & is_start[1:] & ~is_boundary[1:]
    )
    is_start[last_whitespace[data[last_whitespace] == 0x20] + 1] = False
    while (is_mid_character := is_continuation(data[last_whitespace])).any():
        last_whitespace -= is_mid_character
    is_start[last_whitespace] = True

    apostrophes = np.flatnonzero((data == 0x27) & is_start[:-1])
    for suffix in CONTRACTIONS:
        positions = apostrophes
        for offset, byte in enumerate(suffix, 1):
            positions = positions[~is_boundary[positions + offset]]
            positions = positions[data[positions + offset] == byte]
        is_start[positions + 1], is_start[positions + 1 + len(suffix)] = False, True
    return is_start[:-1]


def _byte_alphabet() -> list[str]:
    """Return the byte-to-character table. Visible bytes are unchanged; others start at U+0100."""
    remapped = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return [
        chr(0x100 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]


def _character_classes() -> np.ndarray:
    """Classify each code point using the `tokenizers` library's own Unicode tables."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[0xD800:0xE000] = 0
    classes = np.full(len(code_points), _OTHER, np.uint8)
    for pattern, char_class in (
        (r"\p{L}+", _LETTER),
        (r"\p{N}+", _NUMBER),
        (r"\s+", _WHITE),
    ):
        find_matches = Split(Regex(pattern), "removed", invert=True).pre_tokenize_str
        for block, block_classes in zip(
            code_points.reshape(-1, 4096), classes.reshape(-1, 4096)
        ):
            for _, (start, end) in find_matches(block.tobytes().decode("utf-32-le")):
                block_classes[start:end] = char_class
    return classes[: np.flatnonzero(classes)[-1] + 2]
