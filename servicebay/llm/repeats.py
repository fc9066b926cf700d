"""Find all duplicate windows in a corpus without shuffling one row per window.

A dedup method assigns each window an *anchor* based only on its content, so equal windows have
equal anchors. Adjacent windows usually share an anchor and form a *segment* of text.

1. Count anchors across the corpus. Windows whose anchor occurs once are unique. A method may run
   several such rounds, each on only the passages left by the previous round.
2. Extract the remaining segments, the *candidates*, and shard them by anchor. Within each shard,
   the method compares windows exactly and marks the unique ones as false positives.
3. Skewed anchors are salted across several shards, so a window that is unique in one shard may have
   a duplicate in another. These shards emit each distinct window once, in runs keyed by a much
   longer anchor. Only runs that also share the longer anchor are compared per window, by digest.

The duplicates are the candidates minus the false positives. Since only unique windows are reported,
no step has to list or join back the occurrences of a frequent passage.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    get,
    inline,
    isnotnull,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from servicebay.llm.corpus import ROW_KEY, join_texts, to_keyed_texts
from servicebay.llm.minimizers import gram_hashes, sliding_minimum
from servicebay.llm.packed import Packed, change_mask, ranges, span_mask
from servicebay.llm.tasks import Columns, expand_rows, map_groups
from servicebay.operators.joins import look_up_skewed, union_all
from servicebay.sources.scratch import (
    RollingCheckpoint,
    materialize,
    materialize_and_clean_up,
)

# Anchors with more segments than this are salted across several shards.
SEGMENTS_PER_SHARD = 2_000

# Periodic text keeps one anchor indefinitely, so split its segments at roughly this many windows.
_WINDOWS_PER_SEGMENT = 512

DIGEST_BYTES = 16

_LOCATION_COLUMNS = [*ROW_KEY, "first", "end"]


@dataclass(frozen=True)
class Units:
    """The units that windows are measured in. The units of text `i` start at index `offsets[i]`.

    `starts` and `ends` are their byte offsets in the batch. If omitted, each unit is one byte.
    """

    offsets: np.ndarray
    starts: np.ndarray | None = None
    ends: np.ndarray | None = None

    def in_bytes(
        self, first: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return (
            (first, end)
            if self.starts is None
            else (self.starts[first], self.ends[end - 1])
        )


class DedupMethod(Protocol):
    """A strategy for anchoring and comparing windows. It may treat a batch as one long text."""

    window: int

    def anchor(self, texts: Packed) -> tuple[Units, np.ndarray, np.ndarray]:
        """Return the windows where the anchor changes, ascending from 0, and each new anchor."""

    def classify(self, texts: Packed) -> tuple[Units, np.ndarray]:
        """Return a small class id per unit. Ids match iff the windows starting there are equal."""

    def symbols(self, texts: Packed) -> np.ndarray:
        """Return an unsigned integer for each unit that is stable across tasks."""

    def digests(self, symbols: np.ndarray, starts: np.ndarray) -> bytes:
        """Return a content digest of `DIGEST_BYTES` bytes for each given window of `symbols`."""


def with_repeats(
    docs: DataFrame,
    method: DedupMethod,
    segments_per_shard: int = SEGMENTS_PER_SHARD,
    prefilters: Sequence[DedupMethod] = (),
) -> DataFrame:
    """Return each row's `doc_id`, its text as `data`, and the `toggles` for `compute_removals`."""
    if method.window < 1:
        raise ValueError("a window must not be empty")
    spark = docs.sparkSession
    texts = to_keyed_texts(docs)

    def find_toggles() -> DataFrame:
        passages, checkpoint = texts.withColumn("base", lit(0)), RollingCheckpoint(
            spark
        )
        for prefilter in prefilters:
            passages = checkpoint.advance(
                partial(_extract_candidate_passages, passages, prefilter)
            )
        candidates = materialize_and_clean_up(
            spark,
            lambda: _find_candidate_segments(passages, method, segments_per_shard),
        )
        candidate_runs = candidates.select(*ROW_KEY, inline("stretches")).select(
            _LOCATION_COLUMNS
        )
        runs = candidate_runs.unionByName(
            _find_false_positives(passages, candidates, method)
        )
        runs = (_to_document_runs(runs, passages) if prefilters else runs).groupBy(
            *ROW_KEY
        )
        return runs.agg(flatten(collect_list(array("first", "end"))).alias("toggles"))

    toggles = materialize_and_clean_up(spark, find_toggles)
    return join_texts(texts, toggles, "left").select("doc_id", "data", "toggles")


def compute_removals(
    toggles: pa.Array, window: int, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return a keep mask over the batch's units, and each text's removed unit count and spans."""
    starts, ends = _covered_spans(toggles, window)
    text_offsets = np.repeat(offsets[:-1], starts.lengths)
    is_removed = span_mask(
        starts.values + text_offsets, ends.values + text_offsets, offsets[-1]
    )
    spans = pa.StructArray.from_arrays([starts.values, ends.values], ["start", "end"])
    spans = pa.ListArray.from_arrays(starts.offsets.astype(np.int32), spans)
    return ~is_removed, ends.sums() - starts.sums(), spans


def _covered_spans(toggles: pa.Array, window: int) -> tuple[Packed, Packed]:
    """Return the starts and ends of each text's maximal unit spans covered by duplicate windows.

    `toggles` holds the boundaries of the candidate and false-positive runs, in any order. False
    positives lie within candidates, so every boundary switches between unique and duplicate.
    """
    toggles = Packed.of_lists(toggles)
    row_keys = np.arange(len(toggles) + 1) << 32
    positions, counts = np.unique_counts(
        np.repeat(row_keys[:-1], toggles.lengths) | toggles.values
    )
    starts, ends = np.sort(positions[counts % 2 == 1]).reshape(-1, 2).T
    ends = ends + window - 1
    overlaps = np.flatnonzero(starts[1:] <= ends[:-1])
    starts = np.delete(starts, overlaps + 1)
    ends = np.delete(ends, overlaps)
    offsets = np.searchsorted(starts, row_keys)
    return Packed(starts & 0xFFFFFFFF, offsets), Packed(ends & 0xFFFFFFFF, offsets)


def _find_candidate_segments(
    texts: DataFrame, method: DedupMethod, segments_per_shard: int = SEGMENTS_PER_SHARD
) -> DataFrame:
    """Collect each text's segments with a repeated anchor as `stretches`. Omit texts with none."""
    schema = "anchor long, places int, first int, end int, start int, length int"
    segments = expand_rows(
        texts, partial(_split_segments, method), ["data"], schema, ROW_KEY
    )
    segments = materialize(segments)
    n_shards = ceil(count("*") / segments_per_shard).cast("int").alias("shards")
    anchor_counts = segments.groupBy("anchor").agg(
        F.sum("places").alias("places"), n_shards
    )
    repeated_anchors = anchor_counts.where(col("places") > 1).drop("places")
    segment = struct("first", "end", "start", "length", "anchor", "shards")
    return (
        look_up_skewed(segments.drop("places"), repeated_anchors, "anchor")
        .groupBy(*ROW_KEY)
        .agg(collect_set(segment).alias("stretches"))
    )


def _extract_candidate_passages(texts: DataFrame, method: DedupMethod) -> DataFrame:
    """Extract each maximal run of candidate segments as a separate text.

    A passage's `base` is the index of its first window in the document, and is XORed into its key.
    """
    candidates = materialize_and_clean_up(
        texts.sparkSession,
        lambda: _find_run_boundaries(_find_candidate_segments(texts, method)),
    )

    def extract_passages(data: Column) -> Column:
        def extract_passage(head: Column, stop: Column) -> Column:
            passage = substring(data, head.start + 1, stop - head.start)
            return struct(
                (col("base") + head["first"]).alias("at"), passage.alias("data")
            )

        return zip_with("heads", "stops", extract_passage)

    passage_columns = inline(transform(array("data"), extract_passages)[0])
    passages = join_texts(texts, candidates).select(
        "key_id", _document_hash(), passage_columns
    )
    return passages.withColumnRenamed("at", "base").withColumn(
        "key_hash", _document_hash()
    )


def _find_run_boundaries(candidates: DataFrame) -> DataFrame:
    """Return the first segment and the end byte offset of each run of adjacent segments."""

    def is_run_start(segment: Column, index: Column) -> Column:
        return ~get("stretches", index - 1)["end"].eqNullSafe(segment["first"])

    def is_run_end(segment: Column, index: Column) -> Column:
        return ~get("stretches", index + 1)["first"].eqNullSafe(segment["end"])

    stops = transform(
        F.filter("stretches", is_run_end), lambda tail: tail.start + tail.length
    )
    return candidates.withColumn("stretches", sort_array("stretches")).select(
        *ROW_KEY,
        F.filter("stretches", is_run_start).alias("heads"),
        stops.alias("stops"),
    )


def _to_document_runs(runs: DataFrame, passages: DataFrame) -> DataFrame:
    """Convert passage-relative window runs to runs in their source documents."""
    runs_with_base = join_texts(runs, passages.select(*ROW_KEY, "base").distinct())
    bounds = ((col("base") + col(name)).alias(name) for name in ("first", "end"))
    return runs_with_base.select("key_id", _document_hash(), *bounds)


def _document_hash() -> Column:
    """XOR `key_hash` with `base` to convert a passage key to a document key, or vice versa."""
    return col("key_hash").bitwiseXOR(col("base")).alias("key_hash")


def _split_segments(method: DedupMethod, data: pa.Array) -> Columns:
    texts = Packed.of_bytes(data)
    units, change_points, anchors = method.anchor(texts)
    window_ends = np.maximum(units.offsets[1:] - method.window + 1, units.offsets[:-1])
    bounds = np.sort(np.r_[change_points, units.offsets, window_ends])
    bounds = bounds[change_mask(bounds)]
    rows = np.searchsorted(units.offsets, bounds[:-1], "right") - 1
    valid_indices = np.flatnonzero(bounds[:-1] < window_ends[rows])
    rows = rows[valid_indices]
    first = bounds[valid_indices]
    end = bounds[valid_indices + 1]
    anchors = anchors[np.searchsorted(change_points, first, "right") - 1].view(np.int64)

    buckets = (first - units.offsets[rows]) // _WINDOWS_PER_SEGMENT
    run_starts = np.flatnonzero(change_mask(rows, anchors, buckets))
    occurrences = np.diff(run_starts, append=len(rows))
    rows = rows[run_starts]
    first = first[run_starts]
    end = end[run_starts + occurrences - 1]
    start, stop = units.in_bytes(first, end + method.window - 1)
    windows = first - units.offsets[rows], end - units.offsets[rows]
    return (
        rows,
        anchors[run_starts],
        occurrences,
        *windows,
        start - texts.starts[rows],
        stop - start,
    )


def _find_false_positives(
    texts: DataFrame, candidates: DataFrame, method: DedupMethod
) -> DataFrame:
    """Return window runs [`first`, `end`). Unique candidates appear in an odd number of runs."""

    def extract_segment(data: Column, segment: Column) -> Column:
        salt = pmod(F.hash(*ROW_KEY, segment["first"]), segment.shards)
        return struct(
            xxhash64(segment.anchor, salt).alias("shard"),
            (segment.shards > 1).alias("is_split"),
            segment["first"].alias("first"),
            substring(data, segment.start + 1, segment.length).alias("data"),
        )

    def extract_segments(data: Column) -> Column:
        return transform("stretches", lambda segment: extract_segment(data, segment))

    # Bind `data` to a lambda variable first: each direct column read would copy the whole text.
    segment_columns = inline(transform(array("data"), extract_segments)[0])
    segments = join_texts(texts, candidates).select(*ROW_KEY, segment_columns)
    schema = "key_id long, key_hash long, first int, end int, is_alone boolean"
    schema += ", anchor long, digests binary"
    runs = materialize(
        map_groups(segments, partial(_verify_candidates, method), "shard", schema)
    )

    salted_runs = runs.where(isnotnull("anchor"))
    repeated_anchors = salted_runs.groupBy("anchor").count().where("count > 1")
    ambiguous_runs = materialize(
        look_up_skewed(salted_runs, repeated_anchors.select("anchor"), "anchor")
    )
    # Emit each ambiguous run twice so it cancels out, then add back its unique windows.
    run_dfs = (runs, ambiguous_runs, _explode_windows(ambiguous_runs))
    return union_all(df.where("is_alone").select(_LOCATION_COLUMNS) for df in run_dfs)


def _explode_windows(runs: DataFrame) -> DataFrame:
    """Explode runs into single-window runs, deduplicated by digest."""
    windows = runs.withColumn(
        "step", explode(sequence(lit(0), expr("end - first - 1")))
    )
    first = col("first") + col("step")
    digest = substring("digests", col("step") * DIGEST_BYTES + 1, DIGEST_BYTES)
    return windows.groupBy(digest).agg(
        *(F.min(name).alias(name) for name in ROW_KEY),
        F.min(first).alias("first"),
        F.min(first + 1).alias("end"),
        ((count("*") == 1) & bool_and("is_alone")).alias("is_alone"),
    )


def _verify_candidates(method: DedupMethod, shards: pa.RecordBatch) -> Columns:
    """Emit runs of unique windows, plus one copy of each duplicate window for salted anchors."""
    segments, segment_ids = Packed.of_bytes(shards["data"]).distinct()
    _, rows, segment_counts = np.unique(
        segment_ids, return_index=True, return_counts=True
    )
    units, classes = method.classify(segments)
    windows = ranges(units.offsets[:-1], np.diff(units.offsets) - method.window + 1)
    segment_idx, classes = (
        np.repeat(np.arange(len(windows)), windows.lengths),
        classes[windows.values],
    )
    is_unique = np.bincount(classes, segment_counts[segment_idx])[classes] == 1
    is_salted = shards["is_split"].to_numpy(zero_copy_only=False)[rows][segment_idx]

    should_emit = is_unique.copy()
    should_emit[
        np.flatnonzero(is_salted)[np.unique(classes[is_salted], return_index=True)[1]]
    ] = True
    positions, segment_idx, is_unique, is_salted = (
        column[should_emit]
        for column in (windows.values, segment_idx, is_unique, is_salted)
    )
    anchors = np.zeros(len(positions), np.int64)
    digests = b""
    if is_salted.any():
        symbols = method.symbols(segments)
        anchors[is_salted], digests = _hash_windows(
            method, symbols, positions[is_salted]
        )

    run_starts = np.flatnonzero(
        change_mask(
            positions - np.arange(len(positions)), segment_idx, is_unique, anchors
        )
    )
    lengths, segment_idx, is_salted = (
        np.diff(run_starts, append=len(positions)),
        segment_idx[run_starts],
        is_salted[run_starts],
    )
    first = (
        shards["first"].to_numpy()[rows[segment_idx]]
        + positions[run_starts]
        - units.offsets[segment_idx]
    )
    run_digests = Packed.of_lengths(
        np.frombuffer(digests, "u1"), lengths * is_salted * DIGEST_BYTES
    )
    return (
        *(shards[name].take(rows[segment_idx]) for name in ROW_KEY),
        first,
        first + lengths,
        is_unique[run_starts],
        pa.array(anchors[run_starts], mask=~is_salted),
        run_digests.to_binary(),
    )


def _hash_windows(
    method: DedupMethod, symbols: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, bytes]:
    """Return each given window's minimizer, over n-grams of nearly its length, and its digest."""
    slack = method.window // 12
    ngram_hashes = gram_hashes(symbols.astype(np.uint64), method.window - slack)
    return sliding_minimum(ngram_hashes, slack + 1)[starts].view(
        np.int64
    ), method.digests(symbols, starts)
