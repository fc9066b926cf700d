"""A SentencePiece BPE model loaded into arrays for vectorized batch encoding and decoding."""

import io
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from servicebay.llm.merge_rounds import MergeRules
from servicebay.llm.packed import (
    Packed,
    change_mask,
    is_continuation,
    look_up_characters,
)

# SentencePiece's whitespace marker. The arrays in this module store a literal space instead.
SPACE_MARK = "▁"

# Piece type and model type enum values from the SentencePiece file format.
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_BPE = 2


@dataclass(frozen=True)
class PieceModel:
    """Piece `kinds` and `surfaces` (decoded bytes) indexed by id, plus the initial ids for BPE."""

    kinds: np.ndarray
    surfaces: Packed
    character_ids: np.ndarray
    byte_ids: np.ndarray
    rules: MergeRules
    adds_space: bool
    begin_id: int
    end_id: int

    @classmethod
    def read(cls, path: str | Path) -> "PieceModel":
        """Load a BPE model with byte fallback and no normalization. Reject any other model."""
        fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
        entries = [
            dict(_iter_protobuf_fields(value))
            for field_id, value in fields
            if field_id == 1
        ]
        trainer, normalizer = (
            dict(_iter_protobuf_fields(dict(fields).get(field_id, b"")))
            for field_id in (2, 3)
        )
        pieces = [entry[1].decode().replace(SPACE_MARK, " ") for entry in entries]
        scores = [struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries]
        kinds = [entry.get(3, _NORMAL) for entry in entries]
        ids = {
            piece: piece_id
            for piece_id, piece in enumerate(pieces)
            if kinds[piece_id] == _NORMAL
        }
        requirements = {
            "be of type BPE": trainer.get(3) == _BPE,
            "fall back to bytes": trainer.get(35),
            "keep texts as they are": not normalizer.get(2)
            and not normalizer.get(4, True),
            "mark spaces before words": normalizer.get(5, True) and not trainer.get(24),
            "have no user-defined pieces": set(kinds)
            <= {_NORMAL, _UNKNOWN, _CONTROL, _BYTE},
            "have no piece of two words": not any(
                " " in piece.lstrip(" ") for piece in ids
            ),
            "know each character of its pieces": set("".join(ids)) <= ids.keys(),
        }
        if unmet := [name for name, is_met in requirements.items() if not is_met]:
            raise ValueError(f"the model {path} must {' and '.join(unmet)}")

        unk_surface = trainer.get(44, " ⁇ ".encode())
        codepoint_to_id = {
            ord(piece): piece_id for piece, piece_id in ids.items() if len(piece) == 1
        }
        character_ids = np.full(max(codepoint_to_id) + 2, -1, np.int32)
        character_ids[list(codepoint_to_id)] = list(codepoint_to_id.values())
        return cls(
            np.array(kinds, np.int8),
            Packed.of_bytes(
                [_decode_piece(*pair, unk_surface) for pair in zip(pieces, kinds)]
            ),
            character_ids,
            np.array(
                [pieces.index(f"<0x{byte:02X}>") for byte in range(256)], np.int32
            ),
            _build_merge_rules(ids, scores),
            adds_space=bool(normalizer.get(3, True)),
            begin_id=pieces.index(trainer.get(46, b"<s>").decode()),
            end_id=pieces.index(trainer.get(47, b"</s>").decode()),
        )

    def split(self, texts: pa.Array) -> tuple[Packed, Packed]:
        """Return the distinct words, including leading spaces, and each text as word indices."""
        texts = Packed.of_bytes(pc.replace_substring(texts, SPACE_MARK, " "))
        needs_space = (texts.lengths > 0) & self.adds_space
        data = np.insert(texts.values, texts.starts[needs_space], 0x20)
        is_space = data == 0x20
        return Packed.of_lengths(data, texts.lengths + needs_space).cut(
            is_space & change_mask(is_space)
        )

    def encode_words(self, words: Packed) -> Packed:
        """Encode each word as ids. Out-of-vocabulary characters fall back to one id per byte."""
        ids = look_up_characters(self.character_ids, words.values)
        symbols = Packed(
            np.where(ids < 0, self.byte_ids[words.values], ids), words.offsets
        )
        return self.rules.apply(
            symbols.where((ids < 0) | ~is_continuation(words.values))
        )

    def strings(self) -> Packed:
        """Return the normal pieces, excluding control, unknown and byte pieces."""
        return Packed.of_bytes(self.surfaces.to_binary().filter(self.kinds == _NORMAL))

    def encode(self, texts: pa.Array) -> Packed:
        """Encode each text as ids, adding the BOS and EOS ids."""
        words, word_indices = self.split(texts)
        ids = self.encode_words(words).spell(word_indices)
        bounds = np.column_stack([ids.starts, ids.offsets[1:]]).ravel()
        special_ids = np.tile([self.begin_id, self.end_id], len(ids))
        return Packed.of_lengths(
            np.insert(ids.values, bounds, special_ids), ids.lengths + 2
        )

    def decode(self, ids: Packed) -> list[str]:
        """Decode each id sequence to text, replacing each invalid UTF-8 byte with U+FFFD."""
        if ids.values.min(initial=0) < 0 or ids.values.max(initial=0) >= len(
            self.kinds
        ):
            raise ValueError(f"piece ids must be from 0 to {len(self.kinds) - 1}")
        kinds = self.kinds[ids.values]
        content_ids = ids.where(kinds != _CONTROL)
        has_bytes = Packed(kinds == _BYTE, ids.offsets).sums() > 0
        texts = []
        for row, data in enumerate(self.surfaces.spell(content_ids)):
            text = (
                self._decode_by_runs(ids[row])
                if has_bytes[row]
                else data.tobytes().decode()
            )
            has_added_space = (
                text and self.adds_space and self.kinds[content_ids[row][0]] == _NORMAL
            )
            texts.append(text.removeprefix(" ") if has_added_space else text)
        return texts

    def _decode_by_runs(self, ids: np.ndarray) -> str:
        """Decode ids that may produce malformed UTF-8. Characters never span a control id."""
        bounds = np.r_[0, np.flatnonzero(self.kinds[ids] == _CONTROL), len(ids)]
        runs = self.surfaces.spell(Packed(ids, bounds))
        escaped = "".join(
            run.tobytes().decode(errors="surrogateescape") for run in runs
        )
        return re.sub("[\udc80-\udcff]", "�", escaped)


def _decode_piece(piece: str, kind: int, unk_surface: bytes) -> bytes:
    if kind == _BYTE:
        return bytes.fromhex(piece[3:5])
    return {_CONTROL: b"", _UNKNOWN: unk_surface}.get(kind, piece.encode())


def _build_merge_rules(ids: dict[str, int], scores: list[float]) -> MergeRules:
    """Build a rule for each pair of pieces forming a third. Higher scores go first and may tie."""
    ranks = {
        score: rank for rank, score in enumerate(sorted(set(scores), reverse=True))
    }
    return MergeRules.of(
        {
            (ids[piece[:split]], ids[piece[split:]]): (
                ranks[scores[piece_id]],
                piece_id,
            )
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a Protocol Buffers message."""
    stream = io.BytesIO(message)

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 0x80 else byte & 0x7F | read_varint() << 7

    while stream.tell() < len(message):
        field_id, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_id, read_varint()
        else:
            yield field_id, stream.read(
                read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            )
