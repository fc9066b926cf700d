"""Ragged arrays backed by one flat array, for vectorized NumPy processing of text batches."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Packed:
    """A ragged array in which sequence `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(
        cls, values: np.ndarray, lengths: np.ndarray | Sequence[int]
    ) -> "Packed":
        return cls(values, prefix_sums(lengths))

    @classmethod
    def of_bytes(cls, texts: pa.Array | Sequence[str | bytes | None]) -> "Packed":
        """Pack texts as bytes, encoding strings as UTF-8. Nulls become empty sequences."""
        texts = (
            texts if isinstance(texts, pa.Array) else pa.array(texts, pa.large_binary())
        )
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Packed":
        """Pack an Arrow array of numeric lists. Null lists become empty sequences."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls.of_lengths(lists.flatten().to_numpy(), lengths)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the sequence that contains each position in `values`."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def sums(self) -> np.ndarray:
        return np.diff(prefix_sums(self.values)[self.offsets])

    def where(self, mask: np.ndarray) -> "Packed":
        """Filter every sequence by a boolean mask over `values`."""
        positions = np.flatnonzero(mask)
        return Packed(self.values[positions], np.searchsorted(positions, self.offsets))

    def spell(self, indices: "Packed") -> "Packed":
        """Dictionary-decode `indices`, replacing each index with the sequence it refers to."""
        gathered = Packed.of_bytes(self.to_binary().take(indices.values))
        dtype = self.values.dtype
        return Packed(
            gathered.values.view(dtype),
            gathered.offsets[indices.offsets] // dtype.itemsize,
        )

    def distinct(self) -> tuple["Packed", np.ndarray]:
        """Return the distinct byte strings and each input string's index into them."""
        encoded = self.to_binary().dictionary_encode()
        return Packed.of_bytes(encoded.dictionary), encoded.indices.to_numpy()

    def cut(self, is_start: np.ndarray) -> tuple["Packed", "Packed"]:
        """Split byte strings into parts. Return the distinct parts and each string's part indices."""
        is_boundary = np.append(is_start, True)
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        parts, indices = Packed(self.values, boundaries).distinct()
        return parts, Packed(indices, np.searchsorted(boundaries, self.offsets))

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array with the raw bytes of each sequence."""
        offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def prefix_sums(counts: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the cumulative sums of `counts`, with a leading zero."""
    totals = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, dtype=np.int64, out=totals[1:])
    return totals


def ranges(starts: np.ndarray, lengths: np.ndarray) -> Packed:
    """Return the integers in `[start, start + length)` for each start and length."""
    offsets = prefix_sums(lengths)
    return Packed(
        np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1]), offsets
    )


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first position and every position where any column differs from its previous value."""
    is_change = np.zeros(len(columns[0]), bool)
    is_change[:1] = True
    for column in columns:
        is_change[1:] |= column[1:] != column[:-1]
    return is_change


def find_true_runs(flags: Packed) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of maximal runs of true flags. Runs never cross sequence boundaries."""
    is_boundary = np.ones(len(flags.values) + 1, bool)
    is_boundary[1:-1] = flags.values[1:] != flags.values[:-1]
    is_boundary[flags.offsets] = True
    starts = np.flatnonzero(flags.values & is_boundary[:-1])
    return starts, np.flatnonzero(flags.values & is_boundary[1:]) + 1


def span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` that is true inside the given sorted, disjoint spans."""
    lengths = np.diff(np.column_stack([starts, ends]).ravel(), prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def look_up_characters(table: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Map each byte of valid UTF-8 to its code point's entry, or the last entry if out of range."""
    entries = table.take(data, mode="clip")
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    entries[non_ascii] = table.take(code_points, mode="clip")[
        np.cumsum(data[non_ascii] >= 0xC0) - 1
    ]
    return entries


def is_continuation(data: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


def overlapping_words(data: np.ndarray) -> np.ndarray:
    """Read a zero-padded little-endian uint64 at each byte offset from 0 to `len(data)` inclusive."""
    padded = np.append(data, np.zeros(8, np.uint8))
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
