"""Tokenize text into words by splitting on ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from servicebay.llm.packed import Packed, prefix_sums, find_true_runs

WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. The words of text `i` start at index `offsets[i]`."""

    spellings: Packed
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Packed) -> "Words":
        data = texts.values
        return cls.where(texts, (data != 0x20) & ((data < 0x09) | (data > 0x0D)))

    @classmethod
    def where(cls, texts: Packed, word_mask: np.ndarray) -> "Words":
        """Tokenize with a custom byte mask, treating each maximal run of true values as a word."""
        starts, ends = find_true_runs(Packed(word_mask, texts.offsets))
        word_bytes = Packed(texts.values[word_mask], prefix_sums(ends - starts))
        return cls(word_bytes, starts, ends, np.searchsorted(starts, texts.offsets))

    def hashes(self) -> Packed:
        """Return the 64-bit word hashes of each text. Hashes are deterministic across tasks."""
        unique_words, word_ids = self.spellings.distinct()
        return Packed(hash_strings(unique_words.to_binary())[word_ids], self.offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))
