"""Exact token counting that skips BPE merges where possible.

Most pre-tokens match a vocabulary entry. That doesn't guarantee a single token, since the merge
order may produce a different segmentation. Each vocabulary entry is therefore encoded once before
the job. Entries that encode to a single token always count as one, and only the remaining
pre-tokens go through the merges.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from servicebay.llm.byte_model import ByteModel
from servicebay.llm.packed import Packed
from servicebay.llm.piece_model import PieceModel
from servicebay.llm.tasks import Columns, map_rows, to_valid_utf8


@dataclass(frozen=True)
class TokenCounter:
    """A tokenizer with a precomputed lookup of the strings that encode to a single token."""

    model: ByteModel | PieceModel
    whole_tokens: pa.Array

    @classmethod
    def read(cls, path: str | Path) -> "TokenCounter":
        """Load from a Hugging Face tokenizers `.json` file or a SentencePiece `.model` file."""
        model = (ByteModel if Path(path).suffix == ".json" else PieceModel).read(path)
        vocab = model.strings()
        return cls(
            model, vocab.to_binary().filter(model.encode_words(vocab).lengths == 1)
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        pre_tokens, indices = self.model.split(texts)
        pre_tokens = pre_tokens.to_binary()
        misses = pc.indices_nonzero(
            pc.invert(pc.is_in(pre_tokens, self.whole_tokens))
        ).to_numpy()
        counts = np.ones(len(pre_tokens), np.int64)
        counts[misses] = self.model.encode_words(
            Packed.of_bytes(pre_tokens.take(misses))
        ).lengths
        return Packed(counts[indices.values], indices.offsets).sums()


def count_tokens(
    docs: DataFrame, counter: TokenCounter, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns, `n_bytes` and `n_tokens` for each row, including duplicates.

    Counts cover the full `text` without BOS or EOS tokens, and both are 0 for null or empty text.
    Special tokens within a text follow the tokenizer library's default handling. Other columns are
    dropped, and an output column replaces a `keep` column of the same name. No shuffle is needed.
    """

    def compute(texts: pa.Array) -> Columns:
        return pc.binary_length(texts), counter.count(texts)

    return map_rows(
        docs, compute, [to_valid_utf8("text")], "n_bytes long, n_tokens long", keep
    )
