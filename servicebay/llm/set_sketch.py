"""SetSketch: a compact sketch that is mergeable like HyperLogLog and comparable like MinHash.

Based on Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog" (2021). Each element is
hashed to an exponentially distributed value per register. A register stores the minimum, quantized
to powers of `BASE`: floor(1 - log(minimum) / log(BASE)), clipped to 16 bits.
"""

import math

import numpy as np

from servicebay.llm.packed import Packed, mix64

# With these parameters, 16-bit registers cover cardinalities from 1 to 10 ** 18.
BASE = 1.001
RATE = 20.0

_SEARCH_STEPS = 10


def sketch(sets: Packed, n_registers: int) -> np.ndarray:
    """Return one row of registers per set of 64-bit hashes. An empty set gets all zeros."""
    non_empty = np.flatnonzero(sets.lengths)
    multipliers = mix64(np.arange(1, n_registers + 1, dtype=np.uint64)) | 1
    minima = np.empty((n_registers, len(non_empty)), np.uint64)
    hashes = np.empty_like(sets.values)
    for register, multiplier in zip(minima, multipliers):
        np.multiply(sets.values, multiplier, out=hashes)
        np.minimum.reduceat(hashes, sets.starts[non_empty], out=register)
    # The inverse CDF is monotonic, so the uniform minimum maps to the exponential minimum.
    exponential = -np.log1p(-((minima.T >> 12) + 0.5) / 2**52) / RATE
    registers = np.zeros((len(sets), n_registers), "<u2")
    registers[non_empty] = np.clip(
        np.floor(1 - np.log(exponential) / math.log(BASE)), 0, 0xFFFF
    )
    return registers


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(left, right)


class JointLikelihood:
    """Likelihood of the Jaccard similarity for pairs of sketches with known cardinalities."""

    def __init__(self, left: np.ndarray, right: np.ndarray, sizes: np.ndarray):
        """`left` and `right` have one row per pair; `sizes` has one row per side."""
        self._n_higher = np.array(
            [(left > right).sum(axis=1), (left < right).sum(axis=1)]
        )
        self._n_equal = left.shape[1] - self._n_higher.sum(axis=0)
        self._shares = sizes / sizes.sum(axis=0)
        self.highest_possible = sizes.min(axis=0) / sizes.max(axis=0)

    def log_at(self, similarity: np.ndarray) -> np.ndarray:
        exclusive_fractions = np.maximum(
            self._shares - self._shares[::-1] * similarity, 1e-12
        )
        p_higher = -np.log1p(-exclusive_fractions * (1 - 1 / BASE)) / math.log(BASE)
        p_equal = np.maximum(1 - p_higher.sum(axis=0), 1e-12)
        return (self._n_higher * np.log(p_higher)).sum(axis=0) + self._n_equal * np.log(
            p_equal
        )

    def estimate(self) -> np.ndarray:
        """Return the maximum likelihood estimates of the similarities, to within 0.001.

        The log-likelihood is concave, so the search bisects on the sign of its slope.
        """
        similarity = step = self.highest_possible / 2
        for _ in range(_SEARCH_STEPS):
            step = step / 2
            similarity = similarity + np.where(
                self.log_at(similarity + 1e-6) > self.log_at(similarity), step, -step
            )
        return similarity
