"""Prune set pairs below the similarity threshold using a few bits per element, with no false negatives.

Based on Sandes et al., "Bitmap filter: speeding up exact set similarity joins with bitwise
operations" (2020). Each element flips one bit of its set's bitmap. Shared elements cancel, so the
Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference,
and is nearly exact for similar sets. This distinguishes documents generated from the same template,
which a similarity sketch cannot do.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from servicebay.llm.corpus import ROW_KEY
from servicebay.llm.packed import Packed, change_mask, prefix_sums, mix64
from servicebay.llm.tasks import Columns

# Sets with at most this many candidates get one bucket per pair. A tile's other sets share one bucket.
MAX_SPARSE_CANDIDATES = 8

_ROW_BATCH_SIZE = 64


def parity_bitmaps(sets: Packed) -> Packed:
    """Build bitmaps for sets of 64-bit hashes, with 2-4 bits per element and a power-of-two word count."""
    widths = 1 << np.ceil(np.log2(np.maximum(sets.lengths / 32, 1))).astype(np.int64)
    offsets = prefix_sums(widths)
    rows = np.repeat(np.arange(len(sets)), sets.lengths)
    word_indices = offsets[rows] + (sets.values >> 6).view(np.int64) % widths[rows]
    words = np.zeros(offsets[-1], "<u8")
    np.bitwise_xor.at(words, word_indices, np.uint64(1) << (sets.values & 63))
    return Packed(words, offsets)


def screen_tiles(threshold: float, seats: pa.RecordBatch) -> Columns:
    """Assign buckets that cover every possible match between components (`party`) in a `tile`.

    The total is at most `MAX_SPARSE_CANDIDATES` buckets per input row. A pair's bucket has the same
    id in every tile.
    """
    tiles, components, sizes = (
        seats[name].to_numpy() for name in ("tile", "party", "n_shingles")
    )
    key_ids, key_hashes = (seats[name].to_numpy().view(np.uint64) for name in ROW_KEY)
    row_hashes = mix64(mix64(key_ids) + key_hashes)
    bitmap_bytes = Packed.of_bytes(seats["bitmap"])
    bitmaps = list(Packed(bitmap_bytes.values.view("<u8"), bitmap_bytes.offsets // 8))
    rows, buckets = [], []
    for start, end in pairwise([*np.flatnonzero(change_mask(tiles)), len(tiles)]):
        is_candidate = candidate_pair_mask(
            bitmaps[start:end], sizes[start:end], threshold
        )
        is_candidate &= components[start:end, None] != components[start:end]
        is_dense = is_candidate.sum(axis=1) > MAX_SPARSE_CANDIDATES
        is_candidate[is_dense] = False
        left, right = (start + indices for indices in np.nonzero(is_candidate))
        dense_rows = start + np.flatnonzero(is_dense)
        pair_buckets = row_hashes[left] + row_hashes[right]
        rows += [left, right, dense_rows]
        buckets += [
            pair_buckets,
            pair_buckets,
            np.full(len(dense_rows), row_hashes[dense_rows].sum()),
        ]
    members = seats.select([*ROW_KEY, "party", "n_shingles"]).take(np.concatenate(rows))
    return *members.columns, np.concatenate(buckets).view(np.int64)


def candidate_pair_mask(
    bitmaps: list[np.ndarray], sizes: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a symmetric mask of all pairs that meet the threshold, possibly with false positives."""
    is_candidate = np.zeros((len(sizes), len(sizes)), bool)
    distance_budgets = sizes * (1 - threshold) / (1 + threshold) + 1e-3
    for rows, candidates, distances in _iter_hamming_distances(
        bitmaps, sizes, threshold
    ):
        max_distances = distance_budgets[rows, None] + distance_budgets[candidates]
        is_candidate[np.ix_(rows, candidates)] = distances <= max_distances
    return is_candidate | is_candidate.T


def _iter_hamming_distances(
    bitmaps: list[np.ndarray], sizes: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of Hamming distances from each set to the larger sets that pass the length filter."""
    order = np.argsort(sizes)
    widths = np.array([len(bitmaps[row]) for row in order])
    for start, end in pairwise([*np.flatnonzero(change_mask(widths)), len(order)]):
        candidates_end = sizes[order].searchsorted(
            sizes[order[end - 1]] / threshold + 1
        )
        candidates = order[start:candidates_end]
        # XOR-folding a wider bitmap gives the bitmap that its set would have at this width.
        chunks = (bitmaps[row].reshape(-1, widths[start]) for row in candidates)
        words = np.array(list(map(np.bitwise_xor.reduce, chunks))).T.copy()
        for offset in range(0, end - start, _ROW_BATCH_SIZE):
            batch = slice(offset, min(offset + _ROW_BATCH_SIZE, end - start))
            distances = np.zeros(
                (batch.stop - offset, len(candidates) - offset), np.int32
            )
            for word in words:
                distances += np.bitwise_count(word[batch, None] ^ word[offset:])
            yield candidates[batch], candidates[offset:], distances
