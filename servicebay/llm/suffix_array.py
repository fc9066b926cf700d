"""Suffix arrays by induced sorting (SA-IS) and permuted longest-common-prefix (PLCP) arrays.

Based on Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting"
(2009), and Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009). A suffix
is S-type if it sorts before the next suffix, and L-type otherwise. A leftmost S-type (LMS) suffix
is an S-type suffix that follows an L-type one.
"""

import numpy as np

from servicebay.llm.packed import change_mask, overlapping_words, ranges, prefix_sums

_EMPTY = -1

# Average bucket size from which batches are large enough for numpy vectorization to pay off.
_LARGE_BUCKET = 32
_LONGEST_WAVE = 1 << 16


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. Symbols are small integers >= 0."""
    text = np.append(symbols.astype(np.int32) + 1, np.int32(0))
    return _sort_suffixes(text)[1:]


def permuted_lcp_array(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length in bytes with its predecessor in `order`, in text order.

    If both suffixes are preceded by the same byte, the value is one less than at the previous
    position. Only the remaining (irreducible) positions are compared, eight bytes at a time.
    """
    size = len(data)
    predecessors = np.full(size, size, np.int32)
    predecessors[order[1:]] = order[:-1]
    preceding_bytes = np.r_[np.int16(-1), data[:-1], np.int16(-2)]
    pending = np.flatnonzero(preceding_bytes[:size] != preceding_bytes[predecessors])

    words = overlapping_words(data)
    match_ends = np.zeros(size, np.int64)
    left, right = pending, predecessors[pending]
    while len(pending):
        diff_bits = words[left] ^ words[right]
        equal_bytes = np.bitwise_count((diff_bits - 1) & ~diff_bits) >> 3
        step = np.minimum(equal_bytes, size - np.maximum(left, right))
        match_ends[pending] = left + step
        matching = np.flatnonzero(step == 8)
        pending = pending[matching]
        left = left[matching] + 8
        right = right[matching] + 8
    return np.maximum.accumulate(match_ends) - np.arange(size)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text that ends in a unique 0 sentinel."""
    counts = np.bincount(text)
    if counts.max() == 1:
        return np.argsort(text).astype(np.int32)
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    is_ascending = text[run_ends] < text[run_ends + 1]
    is_s_type = np.append(np.repeat(is_ascending, np.diff(run_ends, prepend=-1)), True)
    lms = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]).astype(np.int32) + 1

    # Inducing from unsorted LMS suffixes sorts the LMS substrings. Their ranks form a reduced text
    # of at most half the length, whose suffix array gives the order of the LMS suffixes.
    bucketed_lms = lms[_stable_argsort(text[lms])]
    ranks = _rank_lms_substrings(
        text, lms, _induced_sort(text, counts, is_s_type, bucketed_lms)
    )
    return _induced_sort(text, counts, is_s_type, lms[_sort_suffixes(ranks)])


def _induced_sort(
    text: np.ndarray, counts: np.ndarray, is_s_type: np.ndarray, lms: np.ndarray
) -> np.ndarray:
    """Induce the order of L-type suffixes from `lms`, then of S-type suffixes from the L-type."""
    size, bounds = len(text), prefix_sums(counts)
    l_counts = np.bincount(text[~is_s_type], minlength=len(counts))
    lms_counts = np.bincount(text[lms], minlength=len(counts))

    # Scan left to right over buckets holding only the L-type suffixes followed by the LMS suffixes.
    heads = prefix_sums(l_counts + lms_counts)
    forward = np.full(heads[-1], _EMPTY, np.int32)
    forward[ranges(heads[:-1] + l_counts, lms_counts).values] = lms
    _scan(forward, heads.copy(), np.roll(np.where(is_s_type, _EMPTY, text), 1))

    # Scan right to left, implemented as a left-to-right scan of the reversed array.
    backward = np.full(size, _EMPTY, np.int32)
    l_suffixes = forward[ranges(heads[:-1], l_counts).values]
    backward[::-1][ranges(bounds[:-1], l_counts).values] = l_suffixes
    backward[-1] = size - 1
    _scan(
        backward,
        size - bounds[1:],
        np.roll(np.where(is_s_type & (text > 0), text, _EMPTY), 1),
    )
    return backward[::-1]


def _scan(slots: np.ndarray, heads: np.ndarray, prev_bucket: np.ndarray) -> None:
    """For each suffix i in `slots`, write suffix i - 1 to the next free slot of its bucket."""
    if len(slots) >= _LARGE_BUCKET * len(heads):
        return _scan_in_waves(slots, heads, prev_bucket)
    slots, heads, prev_bucket = map(memoryview, (slots, heads, prev_bucket))
    for suffix in slots:
        if (bucket := prev_bucket[suffix]) != _EMPTY:
            position = heads[bucket]
            slots[position], heads[bucket] = suffix - 1, position + 1


def _scan_in_waves(
    slots: np.ndarray, heads: np.ndarray, prev_bucket: np.ndarray
) -> None:
    """Vectorize `_scan` by batching the suffixes before the first empty slot, which are final."""
    cursor, batch_size = 0, 1
    while cursor < len(slots):
        batch = slots[cursor : cursor + batch_size]
        if batch[first_empty := batch.argmin()] == _EMPTY:
            batch = batch[:first_empty]
        cursor = cursor + len(batch)
        batch_size = min(2 * len(batch) + 512, _LONGEST_WAVE)
        buckets = prev_bucket.take(batch)
        (active,) = (buckets != _EMPTY).nonzero()
        active = active[_stable_argsort(buckets[active])]
        buckets = buckets[active]
        idx = np.arange(len(active))
        positions = (
            heads.take(buckets)
            + idx
            - np.maximum.accumulate(idx * change_mask(buckets))
        )
        slots[positions] = batch[active] - 1
        np.add.at(heads, buckets, 1)


def _rank_lms_substrings(
    text: np.ndarray, lms: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the rank of each substring between consecutive LMS positions, in text order."""
    lms_index = np.full(len(text), _EMPTY, np.int32)
    lms_index[lms] = np.arange(len(lms))
    lms_order = lms_index.take(order)
    lms_order = lms_order[lms_order != _EMPTY]
    starts = lms[lms_order]
    lengths = np.diff(lms, append=lms[-1])[lms_order] + 1

    is_new, offset = change_mask(lengths), 0
    tied = np.flatnonzero(~is_new)
    while len(tied):
        differs = text.take(starts[tied] + offset) != text.take(
            starts[tied - 1] + offset
        )
        is_new[tied[differs]] = True
        offset += 1
        tied = tied[~differs & (lengths[tied] > offset)]
    ranks = np.empty(len(lms), np.int32)
    ranks[lms_order] = np.cumsum(is_new) - 1
    return ranks


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of 32-bit keys. Sorting packed (key, index) pairs is much faster."""
    packed_keys = keys.astype(np.int64) << 32 | np.arange(len(keys))
    packed_keys.sort()
    return packed_keys & 0xFFFFFFFF
