"""Brute-force reference implementations of the operators."""

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import combinations, groupby

import numpy as np


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def without_repeats(
    texts: Sequence[Sequence], window: int
) -> list[tuple[int, list, list]]:
    """Remove all occurrences of repeated n-grams from byte or word sequences.

    Return (removed token count, removed spans, remaining tokens) for each text.
    """

    def get_ngrams(text: Sequence) -> list:
        return [text[start : start + window] for start in range(len(text) - window + 1)]

    counts = Counter(ngram for text in texts for ngram in get_ngrams(text))
    results = []
    for text in texts:
        is_removed = np.zeros(len(text), bool)
        for start, ngram in enumerate(get_ngrams(text)):
            if counts[ngram] > 1:
                is_removed[start : start + window] = True
        mask = is_removed.tolist()
        runs = [
            list(run)
            for removed, run in groupby(range(len(text)), mask.__getitem__)
            if removed
        ]
        remaining = [token for token, removed in zip(text, mask) if not removed]
        results.append((sum(mask), [(run[0], run[-1] + 1) for run in runs], remaining))
    return results


def get_shingles(text: str | None, size: int = 5) -> set[tuple[str, ...]]:
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, 1))
        if words
    }


def find_connected_components(
    rows: Sequence[tuple[int, str | None]], threshold_percent: int
) -> dict[int, int]:
    """Map each document ID to the smallest ID in its connected component.

    Documents are linked if they share a shingle and their Jaccard similarity meets the threshold.
    """
    shingle_sets = [get_shingles(text) for _, text in rows]
    inverted_index = defaultdict(list)
    for i, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(i)
    overlaps = Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    )
    roots = {doc_id: doc_id for doc_id, _ in rows}
    for (a, b), count in overlaps.items():
        if 100 * count >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - count
        ):
            low, high = sorted([roots[rows[a][0]], roots[rows[b][0]]])
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return roots


def exact_neighbors(
    vectors: dict[int, list], query_id: int, k: int
) -> list[tuple[int, float]]:
    ids = [vec_id for vec_id in vectors if vec_id != query_id]
    dot_products = (
        np.array([vectors[vec_id] for vec_id in ids]) * vectors[query_id]
    ).sum(axis=1)
    return sorted(
        zip(ids, dot_products.tolist()), key=lambda pair: (-pair[1], pair[0])
    )[:k]
