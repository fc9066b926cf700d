"""Executor-side near-duplicate detection: build shingle sets, sketch them and link similar ones."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from servicebay.llm.corpus import ROW_KEY
from servicebay.llm.packed import Packed, change_mask, ranges, prefix_sums, mix64
from servicebay.llm.set_sketch import JointLikelihood, sketch
from servicebay.llm.tasks import Columns
from servicebay.llm.words import Words

_PAIR_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose word shingles have a Jaccard similarity >= `threshold`.

    A pair exactly at the threshold shares no band with probability `miss_rate`, and is rejected by
    the sketch filter with a lower probability. Both drop sharply for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_registers: int = 5
    miss_rate: float = 1e-7

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and self.shingle_words > 0
            and 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "threshold and miss_rate must be shares, and a shingle needs a word"
            )

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @property
    def n_bands(self) -> int:
        band_miss_rate = max(1 - self.threshold**self.band_registers, self.miss_rate)
        return math.ceil(math.log(self.miss_rate, band_miss_rate))

    def sketch(self, sets: Packed) -> np.ndarray:
        return sketch(sets, self.n_bands * self.band_registers)

    def shingle_sets(self, data: pa.Array) -> Packed:
        """Return the sorted, distinct 64-bit shingle hashes of each text.

        Only ASCII letters are lowercased. A text with fewer than `shingle_words` words yields one
        shingle, and a text with no words yields none.
        """
        texts = Packed.of_bytes(data)
        lowercased = np.frombuffer(texts.values.tobytes().lower(), np.uint8)
        words = Words.of(Packed(lowercased, texts.offsets)).hashes()
        pad_lengths = np.maximum(self.shingle_words - words.lengths, 0) * (
            words.lengths > 0
        )
        padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_lengths), 0)
        words = Packed.of_lengths(padded, words.lengths + pad_lengths)

        hashes = padded
        for offset in range(1, self.shingle_words):
            hashes = mix64(hashes[:-1]) + padded[offset:]
        starts = ranges(
            words.starts, np.maximum(words.lengths - self.shingle_words + 1, 0)
        )
        shingles = Packed(mix64(hashes[starts.values]), starts.offsets)
        for text_shingles in shingles:
            text_shingles.sort()
        is_first_occurrence = change_mask(shingles.values)
        is_first_occurrence[shingles.starts[shingles.lengths > 0]] = True
        return shingles.where(is_first_occurrence)


def link_tiles(nearness: SimilarityConfig, seats: pa.RecordBatch) -> Columns:
    """Return links connecting the verified near duplicates in each `tile`, fewer than its row count.

    Only rows from different components (`party`) are compared. Pairs that pass the sketch filter
    are verified on the full sets, highest estimated similarity first, unless already connected.
    """
    doc_ids = seats["doc_id"].to_numpy()
    texts, text_indices = Packed.of_bytes(seats["data"]).distinct()
    sets = nearness.shingle_sets(texts.to_binary())
    registers = nearness.sketch(sets)
    shingles = list(sets)
    threshold = nearness.exact_threshold
    parents, links = {}, []

    def find_root(node: int) -> int:
        while node in parents:
            parents[node] = node = parents.get(parents[node], parents[node])
        return node

    for row_pairs in _iter_candidate_pairs(
        seats["tile"].to_numpy(), seats["party"].to_numpy()
    ):
        text_pairs = text_indices[row_pairs]
        likely = _filter_by_likelihood(
            nearness, JointLikelihood(*registers[text_pairs], sets.lengths[text_pairs])
        )
        for (a, b), (left, right) in zip(
            doc_ids[row_pairs].T[likely].tolist(), text_pairs.T[likely].tolist()
        ):
            if find_root(a) != find_root(b) and _meets_jaccard_threshold(
                shingles[left], shingles[right], threshold
            ):
                parents[find_root(a)] = find_root(b)
                links.append((a, b))
    # Emit each component as a star around its smallest id, so connected components needs fewer passes.
    min_id_by_root = {}
    nodes = sorted({node for link in links for node in link})
    star_links = [
        (node, min_id_by_root.setdefault(find_root(node), node)) for node in nodes
    ]
    return (
        np.array([link for link in star_links if link[0] != link[1]], np.int64)
        .reshape(-1, 2)
        .T
    )


def list_holders(
    nearness: SimilarityConfig, data: pa.Array, parties: pa.Array, *keys: pa.Array
) -> Columns:
    """Build an inverted index with one row per distinct shingle in a batch of texts.

    A shingle exclusive to one component lists that component and the documents that contain it.
    A shared shingle gets a null component and an empty list.
    """
    sets = nearness.shingle_sets(data)
    order = np.argsort(sets.values)
    shingles = sets.values[order]
    rows = sets.owners(order)
    group_starts = np.flatnonzero(change_mask(shingles))
    parties = parties.to_numpy()[rows]
    is_shared = np.minimum.reduceat(parties, group_starts) < np.maximum.reduceat(
        parties, group_starts
    )
    postings = Packed(rows, np.append(group_starts, len(rows)))
    postings = postings.where(np.repeat(~is_shared, postings.lengths))
    docs = pa.StructArray.from_arrays([*keys, sets.lengths], [*ROW_KEY, "n_shingles"])
    posting_lists = pa.ListArray.from_arrays(
        postings.offsets.astype(np.int32), docs.take(postings.values)
    )
    component_ids = pa.array(parties[group_starts], mask=is_shared)
    return (
        rows[group_starts],
        shingles[group_starts].view(np.int64),
        component_ids,
        posting_lists,
    )


def _iter_candidate_pairs(
    tiles: np.ndarray, parties: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield bounded batches of row pairs that are in the same tile but different components."""
    rows = np.arange(len(tiles))
    n_following = np.searchsorted(tiles, tiles, "right") - rows - 1
    batch_ids = prefix_sums(n_following)[:-1] // _PAIR_BATCH_SIZE
    for batch in np.split(rows, np.flatnonzero(change_mask(batch_ids))[1:]):
        pairs = np.array(
            [
                np.repeat(batch, n_following[batch]),
                ranges(batch + 1, n_following[batch]).values,
            ]
        )
        yield pairs[:, parties[pairs[0]] != parties[pairs[1]]]


def _filter_by_likelihood(
    nearness: SimilarityConfig, likelihood: JointLikelihood
) -> np.ndarray:
    """Return indices of pairs that a likelihood-ratio test does not reject as below the threshold.

    Results are sorted by descending estimated similarity.
    """
    estimates = likelihood.estimate()
    constrained_log_likelihood = likelihood.log_at(
        np.maximum(estimates, nearness.threshold)
    )
    is_plausible = constrained_log_likelihood - likelihood.log_at(
        estimates
    ) >= math.log(nearness.miss_rate)
    pair_indices = np.flatnonzero(
        is_plausible & (likelihood.highest_possible > nearness.threshold - 1e-9)
    )
    return pair_indices[np.argsort(-estimates[pair_indices])]


def _meets_jaccard_threshold(
    left: np.ndarray, right: np.ndarray, threshold: Fraction
) -> bool:
    merged = np.concatenate([left, right])
    merged.sort(kind="stable")
    n_shared = np.count_nonzero(merged[1:] == merged[:-1])
    return (
        n_shared * threshold.denominator
        >= (len(merged) - n_shared) * threshold.numerator
    )
