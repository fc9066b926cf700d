"""Remove duplicate word sequences from a corpus using recompression.

Identical windows contain identical high-level symbols (see `recompression`). Each Spark round
compresses runs and pairs one level further, counts the resulting symbols across the corpus, and
keeps only the passages around duplicated ones (see `repeats`). The final round fully recompresses
each remaining window, and two windows are equal if their symbols match.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from servicebay.llm.packed import Packed, ranges, prefix_sums
from servicebay.llm.recompression import (
    select_anchor_symbols,
    recompress,
    window_signatures,
)
from servicebay.llm.repeats import (
    DIGEST_BYTES,
    SEGMENTS_PER_SHARD,
    Units,
    compute_removals,
    with_repeats,
)
from servicebay.llm.tasks import Columns, map_rows
from servicebay.llm.words import Words

# Symbols below this level cover so few words that nearly all of them are duplicated.
_FIRST_COUNTED_LEVEL = 2


def remove_repeated_words(
    docs: DataFrame, window: int = 35, stretches_per_shard: int = SEGMENTS_PER_SHARD
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that occurs more than once.

    Words are compared exactly, ignoring the whitespace between them. Occurrences may be in the same
    text and may overlap, but never span texts. Duplicates are detected on the original input, and
    all occurrences are removed. Returns per row: `doc_id`, `n_words`, `n_removed`, the maximal
    removed `spans` (word indices, end-exclusive) and the `kept` words, joined by single spaces.

    A null text has no words, and texts shorter than the window are kept. Each row is a document,
    even if its id is null or reused, so duplicate rows count as duplicate text. Other columns are
    ignored.
    """

    def deduplicate_batch(data: pa.Array, toggles: pa.Array) -> Columns:
        words = Words.of(Packed.of_bytes(data))
        is_kept, n_removed, spans = compute_removals(toggles, window, words.offsets)
        n_words = np.diff(words.offsets)
        kept_words = words.spellings.to_binary().filter(is_kept)
        word_lists = pa.LargeListArray.from_arrays(
            prefix_sums(n_words - n_removed), kept_words
        )
        return (
            n_words,
            n_removed,
            spans,
            pc.binary_join(word_lists, pa.scalar(b" ", kept_words.type)),
        )

    output_schema = "n_words long, n_removed long, spans array<struct<start long, end long>>, kept string"
    final_method = Recompression.for_window(window)
    prefilters = [
        replace(final_method, levels=levels)
        for levels in range(_FIRST_COUNTED_LEVEL, final_method.levels)
    ]
    marked_docs = with_repeats(docs, final_method, stretches_per_shard, prefilters)
    return map_rows(
        marked_docs, deduplicate_batch, ["data", "toggles"], output_schema, ["doc_id"]
    )


@dataclass(frozen=True)
class Recompression:
    """A `repeats.DedupMethod` for word windows, with anchors from `levels` recompression levels."""

    window: int
    levels: int

    @classmethod
    def for_window(cls, window: int) -> "Recompression":
        """Maximize `levels` while the context, ~1 + 10 * ((4 / 3) ** levels - 1), fits half a window."""
        return cls(window, max(int(math.log(0.9 + window / 20, 4 / 3)), 0))

    def anchor(self, texts: Packed) -> tuple[Units, np.ndarray, np.ndarray]:
        words = Words.of(texts)
        tokens = words.hashes().values
        levels = recompress(tokens, self.levels if len(tokens) else 0)
        return _to_units(words), *select_anchor_symbols(levels, self.window)

    def classify(self, texts: Packed) -> tuple[Units, np.ndarray]:
        words = Words.of(texts)
        tokens = words.hashes()
        starts = ranges(
            tokens.starts, np.maximum(tokens.lengths - self.window + 1, 0)
        ).values
        digest_buffer = pa.py_buffer(self.digests(tokens.values, starts))
        signatures = pa.Array.from_buffers(
            pa.binary(DIGEST_BYTES), len(starts), [None, digest_buffer]
        )
        class_ids = np.zeros(len(tokens.values), np.int32)
        class_ids[starts] = signatures.dictionary_encode().indices
        return _to_units(words), class_ids

    def symbols(self, texts: Packed) -> np.ndarray:
        return Words.of(texts).hashes().values

    def digests(self, symbols: np.ndarray, starts: np.ndarray) -> bytes:
        return window_signatures(symbols, starts, self.window).tobytes()


def _to_units(words: Words) -> Units:
    return Units(words.offsets, words.starts, words.ends)
