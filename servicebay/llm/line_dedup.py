"""Deduplicate lines across documents to remove boilerplate such as menus, footers and licenses.

Texts are read twice: once to hash their lines and once to remove duplicates. In between, each line
is looked up by hash in a `LineIndex`. The lines themselves are never shuffled, sorted or joined.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, isnotnull

from servicebay.llm.corpus import ROW_KEY, join_texts, to_keyed_texts
from servicebay.llm.line_index import SHARD_LINES, LineIndex
from servicebay.llm.packed import Packed, change_mask
from servicebay.llm.tasks import Columns, expand_rows, map_rows
from servicebay.sources.scratch import materialize, materialize_and_clean_up

WHITE_SPACE = " \t\n\x0b\x0c\r"


@dataclass(frozen=True)
class LineDedupConfig:
    """Line deduplication settings.

    A line is a duplicate if its key has at least `min_length` code points and appears in at least
    `min_documents` documents. The key is the line with ASCII whitespace trimmed and ASCII letters
    lowercased. Keys are compared by their 128-bit hashes.
    """

    min_length: int = 10
    min_documents: int = 2
    shard_lines: int = SHARD_LINES


def index_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> LineIndex:
    """Build a line index of a corpus that `remove_shared_lines` can apply to new documents."""
    return _build_index(materialize(_hash_lines(to_keyed_texts(docs), config)), config)


def remove_shared_lines(
    docs: DataFrame,
    config: LineDedupConfig = LineDedupConfig(),
    index: LineIndex | None = None,
) -> DataFrame:
    """Drop duplicate lines, keeping each only in the smallest `doc_id` that contains it.

    Returns per row: `doc_id`, the original `n_lines`, `n_dropped`, and the remaining text as
    `kept`. Texts are split on line feeds without truncation, and retained lines are unchanged. If
    `index` is given, the indexed corpus determines the duplicates and which document keeps each.

    A null or empty text counts as one empty line. Each row counts as a document, and all rows with
    the smallest id keep the line. Rows with a null id are excluded from deduplication and keep all
    their lines. Other columns are ignored.
    """
    texts = to_keyed_texts(docs)

    def find_lines_to_drop() -> DataFrame:
        lines = materialize(_hash_lines(texts, config))
        duplicates = (index or _build_index(lines, config)).probe(
            lines.drop("is_first"), config.min_documents, 2 * config.shard_lines
        )
        dropped = duplicates.where(col("key_id") != col("first_id"))
        return dropped.groupBy(*ROW_KEY).agg(collect_set("line").alias("dropped"))

    joined = join_texts(
        texts, materialize_and_clean_up(docs.sparkSession, find_lines_to_drop), "left"
    )
    output_schema = "n_lines long, n_dropped long, kept string"
    return map_rows(
        joined, _remove_lines, ["data", "dropped"], output_schema, ["doc_id"]
    )


def _build_index(lines: DataFrame, config: LineDedupConfig) -> LineIndex:
    return LineIndex.of(lines.where("is_first"), config.shard_lines)


def _hash_lines(texts: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Number and hash lines meeting `min_length`; `is_first` marks a key's first line per text."""
    output_schema = "line int, high long, low long, is_first boolean"
    compute = partial(_hash_keys, config.min_length)
    return expand_rows(
        texts.where(isnotnull("doc_id")), compute, ["data"], output_schema, ROW_KEY
    )


def _hash_keys(min_length: int, data: pa.Array) -> Columns:
    lines, offsets = _split_lines(data)
    keys = pc.ascii_lower(pc.ascii_trim(lines, WHITE_SPACE))
    eligible_idx = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
    key_bytes = (
        keys.take(eligible_idx).cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    )
    digests = b"".join(map(xxhash.xxh3_128_digest, key_bytes))
    high, low = np.frombuffer(digests, "<i8").reshape(-1, 2).T
    row_idx = offsets.searchsorted(eligible_idx, "right") - 1
    order = np.lexsort([low, high, row_idx])
    is_first = np.empty(len(row_idx), bool)
    is_first[order] = change_mask(row_idx[order], high[order], low[order])
    return row_idx, eligible_idx - offsets[row_idx], high, low, is_first


def _remove_lines(data: pa.Array, dropped: pa.Array) -> Columns:
    (lines, offsets), dropped = _split_lines(data), Packed.of_lists(dropped)
    keep_mask = np.ones(len(lines), bool)
    keep_mask[np.repeat(offsets[:-1], dropped.lengths) + dropped.values] = False
    retained = pa.LargeListArray.from_arrays(
        offsets - dropped.offsets, lines.filter(keep_mask)
    )
    return (
        np.diff(offsets),
        dropped.lengths,
        pc.binary_join(retained, pa.scalar("\n", lines.type)),
    )


def _split_lines(data: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened lines of all texts and the offset of each text's first line."""
    lines = pc.split_pattern(data.cast(pa.large_string()), "\n")
    return lines.flatten(), lines.offsets.to_numpy().astype(np.int64)
