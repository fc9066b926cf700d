"""Document fingerprints based on polynomial prefix hashes.

The hash of a text is the sum of (code point + 1) * base ** position, modulo each of three primes.
Precomputing that sum for every prefix allows hashing any span in constant time and finding the
longest common extension of two positions by binary search. The hashes aren't cryptographic: the
chance of a random collision is about 1 in 2 ** 96, but anyone who knows the bases can craft one.

A fingerprint consists of the text length, the full-text hash, and 24-bit prefix and suffix hashes
at each length in `PREFIX_LENGTHS`. Its size is logarithmic in the text length, and the same binary
search can compare two fingerprints without the original texts.

The DataFrame functions do not shuffle. They return one row per input row, including duplicates,
with the `keep` columns and the result columns. Texts are never truncated, and null is treated as
empty. Other columns are ignored, and a result column overwrites a `keep` column of the same name.
"""

import base64
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, zeroifnull

from servicebay.llm.packed import Packed, ranges, prefix_sums
from servicebay.llm.tasks import Columns, map_rows, to_valid_utf8

# The three largest primes below 2 ** 32, and an arbitrary base for each.
PRIMES = np.array([[4_294_967_291], [4_294_967_279], [4_294_967_231]], np.uint64)
BASES = np.array([[2_718_281_829], [3_141_592_653], [1_618_033_989]], np.uint64)

# 0, 1, ..., 8, 10, 12, 14, 16, 20, ...: four levels per doubling.
PREFIX_LENGTHS = np.unique(np.arange(8) << np.arange(32)[:, None])

# Number of terms that can be summed in 64 bits before a modular reduction is needed.
_BLOCK_SIZE = 2048


class PrefixHashes:
    """Prefix hashes for a batch of texts. Methods take one position or length per text."""

    def __init__(self, texts: pa.Array):
        self.lengths = pc.utf8_length(texts.cast(pa.large_string())).to_numpy()
        self._starts = prefix_sums(self.lengths)[:-1]
        code_points = (
            Packed.of_bytes(texts).values.tobytes().decode().encode("utf-32-le")
        )
        # A leading zero makes entry i the sum of the terms before position i.
        terms = np.zeros(
            (self.lengths.sum() // _BLOCK_SIZE + 1, _BLOCK_SIZE), np.uint32
        )
        terms.ravel()[1 : 1 + self.lengths.sum()] = (
            np.frombuffer(code_points, "<u4") + 1
        )

        self._in_block = terms * _powers(1, _BLOCK_SIZE)[:, None, :]
        np.cumsum(self._in_block, axis=2, out=self._in_block)
        self._block_powers = _powers(_BLOCK_SIZE, len(terms))
        block_sums = self._in_block[:, :, -1] % PRIMES * self._block_powers % PRIMES
        self._before_block = (np.cumsum(block_sums, axis=1) - block_sums) % PRIMES
        self._inverses = _powers(-_BLOCK_SIZE, len(terms) + 1), _powers(-1, _BLOCK_SIZE)

    def span(self, start: np.ndarray | int, length: np.ndarray) -> np.ndarray:
        """Return the three position-independent hashes of a span in each text."""
        return self._hash(self._starts + start, length)

    def _hash(self, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        total = (self._prefix(start + length) + PRIMES - self._prefix(start)) % PRIMES
        for inverses, exponent in zip(
            self._inverses, np.divmod(start + 1, _BLOCK_SIZE)
        ):
            total = total * inverses[:, exponent] % PRIMES
        return total

    def fingerprints(self) -> list[str]:
        levels = ranges(
            np.ones(len(self.lengths), np.int64), _max_prefix_level(self.lengths)
        )
        text_idx = np.repeat(np.arange(len(levels)), levels.lengths)
        lengths = PREFIX_LENGTHS[levels.values]
        offsets = 0, self.lengths[text_idx] - lengths
        hashes = [
            self._hash(self._starts[text_idx] + offset, lengths)[0]
            for offset in offsets
        ]
        truncated = (
            np.column_stack(hashes)
            .astype("<u4")
            .view(np.uint8)
            .reshape(-1, 4)[:, :3]
            .ravel()
        )
        encoded = [
            base64.b64encode(chunk).decode()
            for chunk in Packed(truncated, 6 * levels.offsets)
        ]
        parts = zip(
            self.lengths.tolist(), *self.span(0, self.lengths).tolist(), encoded
        )
        return ["{:x}-{:08x}{:08x}{:08x}-{}".format(*fields) for fields in parts]

    def extension(
        self,
        pos: np.ndarray,
        other: "PrefixHashes",
        other_pos: np.ndarray,
        *,
        backward: bool = False,
    ) -> np.ndarray:
        """Count matching code points from each pair of positions, or before them if `backward`."""
        limits = (
            (pos, other_pos)
            if backward
            else (self.lengths - pos, other.lengths - other_pos)
        )

        def spans_match(length: np.ndarray) -> np.ndarray:
            shift = length * backward
            return (
                self.span(pos - shift, length) == other.span(other_pos - shift, length)
            ).all(0)

        return _binary_search_last(spans_match, np.minimum(*limits))

    def _prefix(self, position: np.ndarray) -> np.ndarray:
        block, offset = np.divmod(position, _BLOCK_SIZE)
        partial_sum = (
            self._in_block[:, block, offset] % PRIMES * self._block_powers[:, block]
        )
        return (partial_sum + self._before_block[:, block]) % PRIMES


def likeness(fingerprints: Sequence[str], others: Sequence[str]) -> np.ndarray:
    """Estimate, per pair, the fraction of the longer text covered by the common prefix and suffix.

    Both lengths are rounded down to an entry of `PREFIX_LENGTHS`, so the estimate is at least 80%
    of the true similarity. It is 1 only for identical texts.
    """
    (lengths, hashes), (other_lengths, other) = _parse_fingerprints(
        fingerprints
    ), _parse_fingerprints(others)
    shorter, longer = np.sort([lengths, other_lengths], axis=0)

    def match_length(side: int) -> np.ndarray:
        def hashes_match(level: np.ndarray) -> np.ndarray:
            return (
                hashes.values[hashes.starts + level, side]
                == other.values[other.starts + level, side]
            )

        return PREFIX_LENGTHS[
            _binary_search_last(hashes_match, _max_prefix_level(shorter))
        ]

    similarity = np.minimum(match_length(0) + match_length(1), shorter) / np.maximum(
        longer, 1
    )
    return np.where(
        [left == right for left, right in zip(fingerprints, others)], 1.0, similarity
    )


def fingerprint_texts(docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Compute `n_chars` and `fingerprint` for each `text`. Equal texts have equal fingerprints."""
    return compare_texts(docs, {}, keep)


def compare_texts(
    df: DataFrame, others: Mapping[str, Column | str], keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Fingerprint `text` and compare it with the `others` columns, such as its earlier versions.

    Returns `n_chars`, `fingerprint` and, for each name, `<name>_fingerprint` and `near_<name>`: the
    similarity of the two fingerprints (see `likeness`).
    """

    def compute(texts: pa.Array, *other_texts: pa.Array) -> Columns:
        hashes = PrefixHashes(texts)
        results = [hashes.lengths, hashes.fingerprints()]
        for other in other_texts:
            fingerprints = PrefixHashes(other).fingerprints()
            results += [fingerprints, likeness(results[1], fingerprints)]
        return results

    output_fields = ["n_chars long, fingerprint string"]
    output_fields += [
        f"{name}_fingerprint string, near_{name} double" for name in others
    ]
    inputs = [to_valid_utf8(text) for text in ("text", *others.values())]
    return map_rows(df, compute, inputs, ", ".join(output_fields), keep)


def compare_fingerprints(df: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Compute the `likeness` of `fingerprint` and `other_fingerprint`; null means empty text."""
    (empty,) = PrefixHashes(pa.array([""])).fingerprints()

    def compute(left: pa.Array, right: pa.Array) -> Columns:
        return [likeness(left.to_pylist(), right.to_pylist())]

    inputs = [
        coalesce(name, lit(empty)) for name in ("fingerprint", "other_fingerprint")
    ]
    return map_rows(df, compute, inputs, "likeness double", keep)


def extend_matches(df: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Extend a match between `text` at `position` and `other_text` at `other_position`.

    Returns the number of matching code points before the positions (`n_before`) and starting at
    them (`n_after`). Two spans starting there are equal if their length is at most `n_after`.
    Positions are zero-based; nulls default to 0 and out-of-range values are clamped to the text.
    """

    def compute(
        texts: pa.Array, others: pa.Array, pos: pa.Array, other_pos: pa.Array
    ) -> Columns:
        left = PrefixHashes(texts)
        right = PrefixHashes(others)
        pos = np.clip(pos, 0, left.lengths)
        other_pos = np.clip(other_pos, 0, right.lengths)
        return left.extension(pos, right, other_pos, backward=True), left.extension(
            pos, right, other_pos
        )

    positions = [
        zeroifnull(name).cast("long") for name in ("position", "other_position")
    ]
    inputs = [to_valid_utf8("text"), to_valid_utf8("other_text"), *positions]
    return map_rows(df, compute, inputs, "n_before long, n_after long", keep)


def _binary_search_last(
    predicate: Callable[[np.ndarray], np.ndarray], high: np.ndarray
) -> np.ndarray:
    """Run a vectorized binary search for the last value in [0, `high`] satisfying `predicate`."""
    low = np.zeros_like(high)
    while (low < high).any():
        mid = (low + high + 1) // 2
        low, high = np.where(predicate(mid), (mid, high), (low, mid - 1))
    return low


def _max_prefix_level(lengths: np.ndarray) -> np.ndarray:
    return PREFIX_LENGTHS.searchsorted(lengths, "right") - 1


def _parse_fingerprints(fingerprints: Sequence[str]) -> tuple[np.ndarray, Packed]:
    """Return each text's length and its base64 (prefix, suffix) hashes per level, from level 0."""
    parts = [fingerprint.split("-") for fingerprint in fingerprints]
    lengths = np.array([int(length, 16) for length, _, _ in parts], np.int64)
    encoded = "".join(8 * "A" + hashes for _, _, hashes in parts).encode()
    level_hashes = np.frombuffer(encoded, np.uint32).reshape(-1, 2)
    return lengths, Packed.of_lengths(level_hashes, _max_prefix_level(lengths) + 1)


def _powers(step: int, count: int) -> np.ndarray:
    """Return each base raised to 0, `step`, 2 * `step` and so on, modulo its prime."""
    factors = [
        [pow(int(base), step, int(prime))]
        for base, prime in zip(BASES.flat, PRIMES.flat)
    ]
    powers = np.ones_like(BASES)
    factors = np.array(factors, np.uint64)
    while powers.shape[1] < count:
        powers = np.hstack([powers, powers * factors % PRIMES])
        factors = factors**2 % PRIMES
    return powers[:, :count]
