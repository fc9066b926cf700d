"""Byte-level exact substring deduplication using sharded suffix arrays.

Windows are sharded by minimizer so identical windows land in the same shard (see `repeats`).
Each shard's suffix array is built by induced sorting. Adjacent suffixes start with duplicate
windows if their longest common prefix (LCP) is at least the window length.
"""

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from servicebay.llm.minimizers import gram_hashes, pack_hash_positions, sliding_minimum
from servicebay.llm.packed import Packed, change_mask, overlapping_words
from servicebay.llm.repeats import (
    DIGEST_BYTES,
    SEGMENTS_PER_SHARD,
    Units,
    compute_removals,
    with_repeats,
)
from servicebay.llm.suffix_array import permuted_lcp_array, suffix_array
from servicebay.llm.tasks import Columns, map_rows

# Windows per block when computing minimizers, sized so the hashes fit in the CPU cache.
_BLOCK_SIZE = 1 << 15


def remove_repeated_bytes(
    docs: DataFrame, window: int = 200, stretches_per_shard: int = SEGMENTS_PER_SHARD
) -> DataFrame:
    """Remove every byte covered by a `window`-byte substring that occurs more than once.

    Matching runs on the full UTF-8 text. Occurrences may be in the same document and may overlap,
    but never cross document boundaries. Duplicates are detected on the original input, and all
    occurrences are removed. Returns per row: `doc_id`, `n_bytes`, `n_removed`, the maximal removed
    `spans` (end-exclusive) and the `kept` bytes, which may contain partial UTF-8 characters.

    Null text is treated as empty, and text shorter than the window is unchanged. Each row is a
    separate document even if its id is null or reused, so duplicate rows count as duplicate text.
    Other columns are ignored.
    """

    def remove_spans(data: pa.Array, toggles: pa.Array) -> Columns:
        texts = Packed.of_bytes(data)
        keep_mask, n_removed, spans = compute_removals(toggles, window, texts.offsets)
        kept_bytes = Packed.of_lengths(
            texts.values[keep_mask], texts.lengths - n_removed
        )
        return texts.lengths, n_removed, spans, kept_bytes.to_binary()

    schema = "n_bytes long, n_removed long, spans array<struct<start long, end long>>, kept binary"
    annotated = with_repeats(docs, SuffixArrayMethod(window), stretches_per_shard)
    return map_rows(annotated, remove_spans, ["data", "toggles"], schema, ["doc_id"])


@dataclass(frozen=True)
class SuffixArrayMethod:
    """Implementation of `repeats.DedupMethod` for byte windows."""

    window: int

    def anchor(self, texts: Packed) -> tuple[Units, np.ndarray, np.ndarray]:
        """Anchor each window at its lowest-hash n-gram. N-grams span at most half a window."""
        gram_size = 1 << max(self.window.bit_length() - 2, 0)
        width = min(gram_size, 8)
        results = [np.zeros((3, 0), np.int64)]
        for start in range(0, len(texts.values) - self.window + 1, _BLOCK_SIZE):
            block = texts.values[start : start + _BLOCK_SIZE + self.window - 1]
            words = overlapping_words(block)[:-width] & np.uint64(256**width - 1)
            hashes = gram_hashes(words, gram_size, width)
            minimizers = sliding_minimum(
                pack_hash_positions(hashes), self.window - gram_size + 1
            )
            changes = np.flatnonzero(change_mask(minimizers))
            positions = minimizers[changes].view(np.int64) & 0xFFFFFFFF
            results.append(
                [start + changes, start + positions, hashes[positions].view(np.int64)]
            )
        changes, positions, anchors = np.hstack(results)
        return (
            Units(texts.offsets),
            changes[change_mask(positions)],
            anchors[change_mask(positions)],
        )

    def classify(self, texts: Packed) -> tuple[Units, np.ndarray]:
        order = suffix_array(texts.values)
        is_new_class = permuted_lcp_array(texts.values, order) < self.window
        classes = np.empty(len(order), np.int64)
        classes[order] = np.cumsum(is_new_class[order])
        return Units(texts.offsets), classes

    def symbols(self, texts: Packed) -> np.ndarray:
        return texts.values

    def digests(self, symbols: np.ndarray, starts: np.ndarray) -> bytes:
        windows = (symbols[start : start + self.window] for start in starts)
        return b"".join(
            hashlib.sha256(window).digest()[:DIGEST_BYTES] for window in windows
        )
