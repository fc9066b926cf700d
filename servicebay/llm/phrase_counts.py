"""Count the frequent phrases in a corpus using independently built suffix subtrees.

1. Count word prefixes and group them to fit a memory budget (see `prefix_groups`).
2. Each task truncates the suffixes of its texts to the maximum phrase length, pre-aggregates
   duplicates, and sends each group its suffixes as one packed row.
3. Each group builds its subtree from the actual words. A phrase's count is the sum of the leaf
   counts under its node. Only the few extended prefixes span groups and need their counts summed.

This handles skew: a word that makes up a third of the corpus is extended, which partitions it by
the words that follow. An equally frequent phrase collapses to one leaf per chunk of texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, isnull, lit, octet_length

from servicebay.llm.packed import Packed, change_mask
from servicebay.llm.prefix_groups import PrefixGroups, prefix_hashes
from servicebay.llm.suffix_subtree import Subtree
from servicebay.llm.tasks import Columns, expand_rows, map_groups, to_valid_utf8
from servicebay.llm.words import Words, hash_strings

UNKNOWN_LANGUAGE = "und"

# Phrases never cross a byte in PHRASE_ENDS. SPACES only separate words.
PHRASE_ENDS = b".,;:!?\n\x0b\x0c\r"
SPACES = b" \t"

# Normalizes each delimiter to the first byte of its set.
_DELIMITER_TABLE = bytes.maketrans(
    PHRASE_ENDS + SPACES, PHRASE_ENDS[:1] * len(PHRASE_ENDS) + SPACES[:1] * len(SPACES)
)

# Memory budget per subtree, in suffixes. Each suffix takes about 200 bytes during construction.
GROUP_SUFFIXES = 1 << 19

# Maximum number of listed prefixes per length. Bounds the size of the plan sent to the tasks.
MAX_LISTED_PREFIXES = 1 << 20

_CHUNK_BYTES = 2 << 20
_INPUT_COLUMNS = ["data", "lang"]


def count_phrases(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    group_suffixes: int = GROUP_SUFFIXES,
) -> DataFrame:
    """Count phrases of up to `max_words` words that occur at least `min_count` times in a language.

    Returns `lang`, `phrase`, `n_words` and the exact `count`, including overlapping occurrences.
    The empty phrase is always included and holds the language's total word count. ASCII letters
    are lowercased, and the words of a phrase are joined by a single space.

    Reads only `text` and `lang`. Texts are not truncated and rows are not deduplicated. A null text
    has no words, and a null language becomes 'und'. Languages with no words produce no rows.
    """
    if min(max_words, min_count, group_suffixes) < 1:
        raise ValueError("max_words, min_count and group_suffixes must be at least 1")
    language = coalesce("lang", lit(UNKNOWN_LANGUAGE))
    texts = docs.select(
        to_valid_utf8("text").alias("data"), to_valid_utf8(language).alias("lang")
    )
    groups = plan_groups(texts, max_words, group_suffixes)
    schema = "group long, lang binary, suffixes binary, counts binary"
    partition_fn = partial(_partition_suffixes, groups, max_words)
    packed_suffixes = expand_rows(
        texts, partition_fn, _INPUT_COLUMNS, schema, [], _CHUNK_BYTES
    )
    collect_fn = partial(_collect_subtree_nodes, groups, max_words, min_count)
    schema = "lang string, phrase string, n_words int, count long"
    nodes = map_groups(packed_suffixes, collect_fn, "group", schema, in_turn=True)
    counts = nodes.groupBy("lang", "phrase", "n_words").agg(
        F.sum("count").alias("count")
    )
    return counts.where((col("count") >= min_count) | (col("n_words") == 0))


def plan_groups(texts: DataFrame, max_words: int, budget: int) -> PrefixGroups:
    """Plan how to partition the suffixes of `texts` (binary `data` and `lang` columns) by prefix.

    Runs one pass per prefix length and stops once no prefix exceeds the budget. A prefix of
    `max_words` words is a single leaf, so it always fits.
    """
    (corpus_bytes,) = texts.agg(F.sum(octet_length("data"))).first()
    groups, sizes, n_suffixes = PrefixGroups(), {}, 0
    for length in range(1, max(max_words, 2)):
        # Chunks omit prefixes below this frequency, which undercounts by at most 1/16 of a group.
        count_fn = partial(
            _count_prefixes, groups, length, budget / 16 / (corpus_bytes or 1)
        )
        counts = expand_rows(
            texts, count_fn, _INPUT_COLUMNS, "prefix long, size long", [], _CHUNK_BYTES
        )
        totals = counts.groupBy("prefix").agg(F.sum("size").alias("size"))
        frequent = totals.where(isnull("prefix") | (col("size") * 16 >= budget))
        top_sizes = dict(
            frequent.orderBy(desc("size")).limit(MAX_LISTED_PREFIXES).collect()
        )
        n_suffixes = top_sizes.pop(None, 0)
        oversized = [
            prefix
            for prefix in top_sizes
            if top_sizes[prefix] > budget and length < max_words
        ]
        sizes |= {prefix: top_sizes[prefix] for prefix in top_sizes.keys() - oversized}
        groups = groups.extending(oversized)
        if not oversized:
            break
    return groups.packing(sizes, n_suffixes - sum(sizes.values()), budget)


@dataclass(frozen=True)
class Suffixes:
    """Dictionary-encoded suffixes: `roots` index `languages`, and `words` holds word ids by depth.

    Every `vocabulary` entry ends with a space. A single space is the end marker.
    """

    languages: pa.Array
    vocabulary: Packed
    roots: np.ndarray
    words: list[np.ndarray]

    @classmethod
    def of_texts(cls, data: pa.Array, lang: pa.Array, depth: int) -> "Suffixes":
        texts = Packed.of_bytes(data)
        languages = lang.dictionary_encode()
        lowercased = texts.values.tobytes().lower()
        normalized = np.frombuffer(lowercased.translate(_DELIMITER_TABLE), np.uint8)
        is_end = normalized == PHRASE_ENDS[0]
        tokens = Words.where(
            Packed(normalized, texts.offsets), ~is_end & (normalized != SPACES[0])
        )
        unique_words, word_ids = tokens.spellings.distinct()
        word_ends = np.append(unique_words.offsets[1:], len(unique_words.values))
        vocab_bytes = np.insert(unique_words.values, word_ends, 0x20)
        vocabulary = Packed.of_lengths(
            vocab_bytes, np.append(unique_words.lengths + 1, 1)
        )

        is_start = np.zeros(len(word_ids) + 1, bool)
        is_start[tokens.offsets] = is_start[
            tokens.starts.searchsorted(np.flatnonzero(is_end))
        ] = True
        words = [word_ids]
        while len(words) < depth:
            words.append(
                np.where(is_start[1:], len(unique_words), np.roll(words[-1], -1))
            )
        roots = np.repeat(languages.indices.to_numpy(), np.diff(tokens.offsets))
        return cls(languages.dictionary, vocabulary, roots, words)

    @classmethod
    def of_parcels(cls, parcels: pa.RecordBatch, depth: int) -> "Suffixes":
        suffix_bytes = Packed.of_bytes(parcels["suffixes"])
        languages = parcels["lang"].dictionary_encode()
        vocabulary, word_ids = suffix_bytes.cut(np.roll(suffix_bytes.values == 0x20, 1))
        roots = np.repeat(languages.indices.to_numpy(), word_ids.lengths // depth)
        words = list(word_ids.values.reshape(-1, depth).T)
        return cls(languages.dictionary, vocabulary, roots, words)

    def prefixes(self, roots: np.ndarray, paths: np.ndarray) -> Iterator[np.ndarray]:
        """Hash the prefixes of `paths`, one array per length. Hashes are stable across tasks."""
        used_ids = np.flatnonzero(
            np.bincount(paths.ravel(), minlength=len(self.vocabulary))
        )
        hashes = np.zeros(len(self.vocabulary), np.uint64)
        hashes[used_ids] = hash_strings(self.vocabulary.to_binary().take(used_ids))
        return prefix_hashes(hash_strings(self.languages)[roots], hashes[paths.T])

    def spell(self, paths: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Concatenate the space-terminated words of the paths between consecutive `bounds`."""
        return self.vocabulary.spell(
            Packed(paths.ravel(), bounds * paths.shape[1])
        ).to_binary()


def _count_prefixes(
    groups: PrefixGroups,
    length: int,
    least_per_byte: float,
    data: pa.Array,
    lang: pa.Array,
) -> Columns:
    """Count frequent prefixes whose parent, if any, is extended. Null keys the suffix total."""
    suffixes = Suffixes.of_texts(data, lang, length)
    *ancestors, prefixes = suffixes.prefixes(
        suffixes.roots, np.column_stack(suffixes.words)
    )
    if ancestors:
        prefixes = prefixes[groups.is_extended(ancestors[-1])]
    prefixes, sizes = np.unique_counts(prefixes)
    is_frequent = sizes >= least_per_byte * len(Packed.of_bytes(data).values)
    sizes = np.append(sizes[is_frequent], len(suffixes.roots))
    return np.zeros_like(sizes), [*prefixes[is_frequent].tolist(), None], sizes


def _partition_suffixes(
    groups: PrefixGroups, depth: int, data: pa.Array, lang: pa.Array
) -> Columns:
    """Pack the distinct suffixes and their counts into one row per group and language."""
    suffixes = Suffixes.of_texts(data, lang, depth)
    tree = Subtree.of(suffixes.roots, suffixes.words)
    roots, paths = tree.paths(depth, np.arange(len(tree.leaf_counts)))
    group_ids = groups.group_of(suffixes.prefixes(roots, paths))
    order = np.argsort(
        group_ids.astype(np.min_scalar_type(group_ids.max(initial=0))), kind="stable"
    )
    group_ids, roots = group_ids[order], roots[order]
    starts = np.flatnonzero(change_mask(group_ids, roots))
    bounds = np.append(starts, len(order))
    return (
        np.zeros_like(starts),
        group_ids[starts],
        suffixes.languages.take(roots[starts]),
        suffixes.spell(paths[order], bounds),
        Packed(tree.leaf_counts[order].astype("<u4"), bounds).to_binary(),
    )


def _collect_subtree_nodes(
    groups: PrefixGroups, depth: int, min_count: int, parcels: pa.RecordBatch
) -> Columns:
    """Build a subtree from packed suffixes and return nodes that are frequent or span groups."""
    suffixes = Suffixes.of_parcels(parcels, depth)
    counts = Packed.of_bytes(parcels["counts"]).values.view("<u4")
    tree = Subtree.of(suffixes.roots, suffixes.words, counts)
    levels = []
    for n_words, totals in enumerate(tree.totals()):
        should_emit = (totals >= min_count) | (n_words == 0)
        if 0 < n_words < depth:
            *_, prefixes = suffixes.prefixes(
                *tree.paths(n_words, np.arange(len(totals)))
            )
            should_emit |= groups.is_extended(prefixes)
        if n_words:
            should_emit &= suffixes.vocabulary.lengths[tree.words[n_words - 1]] > 1
        nodes = np.flatnonzero(should_emit)
        roots, paths = tree.paths(n_words, nodes)
        phrases = pc.binary_slice(
            suffixes.spell(paths, np.arange(len(nodes) + 1)), 0, -1
        )
        lengths = pa.array(np.full(len(nodes), n_words))
        levels.append(
            (suffixes.languages.take(roots), phrases, lengths, pa.array(totals[nodes]))
        )
    return [pa.concat_arrays(column) for column in zip(*levels)]
