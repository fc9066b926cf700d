"""N-gram hashes and their sliding-window minima (minimizers), both computed by window doubling."""

import numpy as np

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def gram_hashes(hashes: np.ndarray, ngram_size: int, width: int = 1) -> np.ndarray:
    """Compute a fast hash of every n-gram from 64-bit values that each cover `width` elements."""
    hashes = hashes * _HASH_MULTIPLIER
    while width < ngram_size:
        step = min(width, ngram_size - width)
        hashes = (
            (hashes ^ (hashes >> 29))[:-step] * np.uint64(3) + hashes[step:]
        ) * _HASH_MULTIPLIER
        width += step
    return hashes


def sliding_minimum(keys: np.ndarray, window_size: int) -> np.ndarray:
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        keys = np.minimum(keys[:-step], keys[step:])
        width = width + step
    return keys


def pack_hash_positions(hashes: np.ndarray) -> np.ndarray:
    """Replace each hash's low 32 bits with its position, so a minimum also gives the argmin."""
    return hashes & np.uint64(0xFFFFFFFF << 32) | np.arange(
        len(hashes), dtype=np.uint64
    )
