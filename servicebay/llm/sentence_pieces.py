"""SentencePiece encoding and decoding of a corpus, without a shuffle.

Each task splits a chunk of texts into words, encodes each distinct word once in vectorized merge
rounds (see `merge_rounds`), and reassembles the ids per text. The ids match those of the
sentencepiece library.

Each function returns one row per input row, including duplicates, with the `keep` columns and its
outputs. Other columns are dropped, and an output column replaces a `keep` column of the same name.
"""

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact

from servicebay.llm.packed import Packed
from servicebay.llm.piece_model import PieceModel
from servicebay.llm.tasks import Columns, map_rows, to_valid_utf8


def encode(
    docs: DataFrame, model: PieceModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode `text` as token `ids` without truncation. Null or empty text gets only BOS and EOS."""

    def compute(texts: pa.Array) -> Columns:
        return [model.encode(texts).to_lists()]

    return map_rows(docs, compute, [to_valid_utf8("text")], "ids array<int>", keep)


def decode(
    df: DataFrame, model: PieceModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode token `ids` to `text`. Nulls are skipped; an out-of-vocabulary id raises an error."""

    def compute(ids: pa.Array) -> Columns:
        return [model.decode(Packed.of_lists(ids))]

    return map_rows(df, compute, [array_compact("ids")], "text string", keep)


def round_trip(
    docs: DataFrame, model: PieceModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode and decode in one pass, returning `ids`, their checksum `ids_sha256`, and `decoded`.

    The checksum is computed over the ids as little-endian unsigned 32-bit integers.
    """

    def compute(texts: pa.Array) -> Columns:
        ids = model.encode(texts)
        checksums = [
            hashlib.sha256(token_ids.astype("<u4")).hexdigest() for token_ids in ids
        ]
        return ids.to_lists(), checksums, model.decode(ids)

    output_ddl = "ids array<int>, ids_sha256 string, decoded string"
    return map_rows(docs, compute, [to_valid_utf8("text")], output_ddl, keep)
