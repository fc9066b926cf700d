"""Mine training triplets: an anchor, a positive with the same label, and a hard negative.

A hard negative scores close to the positive, but not so close that it may be mislabeled. Finding
one is a range query on scores, which cover trees answer exactly (see `cover_tree`). Vectors are
quantized first, so scores are integers and don't depend on summation order.

Mining runs two sharded searches (see `vectors`): one for positives within each label and one for
negatives across labels. Each shard returns only its top k candidates per score range.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    collect_list,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    size,
    struct,
)

from servicebay.llm.cover_tree import MAX_SCORE, CoverTree, RangeQueries
from servicebay.llm.vectors import (
    as_matrix,
    top_k_per_query,
    is_bounded,
    search_in_blocks,
)
from servicebay.sources.scratch import materialize

_RESULT_COLUMNS = ["anchor_id", "positive_id", "positive_score", "vec_id", "score"]


@dataclass(frozen=True)
class TripletConfig:
    """Triplet mining settings: `n_positives` per anchor and `n_negatives` per positive.

    A negative must score between `lowest_percent` and `highest_percent` of its positive's score.
    Each vector component x is quantized to floor(`scale` * x).
    """

    n_positives: int = 5
    n_negatives: int = 3
    lowest_percent: int = 50
    highest_percent: int = 95
    scale: int = 256
    shard_vectors: int = 8_192
    block_anchors: int = 4_096


def mine_hard_negatives(
    df: DataFrame, is_anchor: Column, config: TripletConfig = TripletConfig()
) -> DataFrame:
    """Mine triplets for the anchors in `df` (`vec_id`, `embedding` and an integer `label`).

    Candidates are ranked by inner product with the anchor, descending, with ties broken by smallest
    id. Positives are the top rows with the anchor's label, excluding the anchor itself. Negatives
    are the top rows with other labels within a positive's score range. Returns `anchor_id`,
    `positive_id`, a one-based `rank`, `negative_id`, `positive_score` and `negative_score`.
    Positives with no negatives, such as those scoring below 0, are omitted.

    Rows are dropped if the id, label or vector is null, or if any component is null, non-finite or
    exceeds 62 bits after scaling. Pairs whose score exceeds 62 bits are also dropped. Only vectors
    of the same dimension are compared. Rows are deduplicated by id, keeping the smallest (label,
    vector). Other columns are ignored.
    """
    vectors = materialize(_select_valid_vectors(df, is_anchor, config.scale))
    anchors = vectors.where("is_anchor")

    def search(
        queries: DataFrame, group_cols: Sequence[str], unlike: str, k: int
    ) -> DataFrame:
        search_fn = partial(_search_shard, unlike, k, config.scale)
        output_schema = ", ".join(f"{name} long" for name in _RESULT_COLUMNS)
        sizes = config.shard_vectors, config.block_anchors
        candidates = search_in_blocks(
            queries, vectors, group_cols, search_fn, output_schema, *sizes
        )
        return top_k_per_query(candidates, ["anchor_id", "positive_id"], k)

    full_range = _score_range(lit(0), lit(0), lit(-MAX_SCORE), lit(MAX_SCORE))
    positive_queries = anchors.withColumn("windows", array(full_range))
    positives = search(
        positive_queries, ["length", "label"], "vec_id", config.n_positives
    )

    one_percent = col("score").cast("decimal(19, 0)") / 100
    min_score = greatest(ceil(one_percent * config.lowest_percent), lit(-MAX_SCORE))
    max_score = least(floor(one_percent * config.highest_percent), lit(MAX_SCORE))
    score_range = _score_range(col("vec_id"), col("score"), min_score, max_score)
    ranges = (
        positives.groupBy("anchor_id")
        .agg(collect_list(score_range))
        .toDF("vec_id", "windows")
    )
    negative_queries = materialize(anchors.join(ranges.hint("merge"), "vec_id"))
    return search(negative_queries, ["length"], "label", config.n_negatives).select(
        "anchor_id",
        "positive_id",
        "rank",
        col("vec_id").alias("negative_id"),
        "positive_score",
        col("score").alias("negative_score"),
    )


def _select_valid_vectors(df: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    has_id_and_label = isnotnull("vec_id") & isnotnull("label")
    row = struct(col("label").cast("long").alias("label"), "embedding")
    return (
        df.where(has_id_and_label & is_bounded(col("embedding"), MAX_SCORE / scale))
        .select(
            col("vec_id").cast("long"), row.alias("row"), is_anchor.alias("is_anchor")
        )
        .groupBy("vec_id")
        .agg(F.min("row").alias("row"), bool_or("is_anchor").alias("is_anchor"))
        .select("vec_id", "row.*", size("row.embedding").alias("length"), "is_anchor")
    )


def _score_range(
    positive_id: Column, score: Column, min_score: Column, max_score: Column
) -> Column:
    names = ("positive_id", "positive_score", "lowest", "highest")
    values = (positive_id, score, min_score, max_score)
    return struct(
        *(value.cast("long").alias(name) for name, value in zip(names, values))
    )


def _search_shard(
    unlike: str, k: int, scale: int, anchors: pa.Table, shard: pa.Table
) -> pa.Table:
    """Return the top `k` rows per score range whose `unlike` column differs from the anchor's."""
    if not len(anchors) or not len(shard):
        return pa.table([np.zeros(0, np.int64)] * len(_RESULT_COLUMNS), _RESULT_COLUMNS)

    def quantize(table: pa.Table) -> np.ndarray:
        return np.floor(
            as_matrix(table["embedding"]).astype(np.float64) * scale
        ).astype(np.int64)

    def get_range_field(name: str) -> np.ndarray:
        return pc.struct_field(pc.list_flatten(anchors["windows"]), name).to_numpy()

    shard = shard.sort_by("vec_id")
    anchor_idx = np.repeat(
        np.arange(len(anchors)), pc.list_value_length(anchors["windows"])
    )
    bounds = get_range_field("lowest"), get_range_field("highest")
    queries = RangeQueries(
        quantize(anchors)[anchor_idx], *bounds, anchors[unlike].to_numpy()[anchor_idx]
    )
    matches = CoverTree(quantize(shard), shard[unlike].to_numpy()).search(queries, k)
    query_idx, ranks = np.nonzero(matches.rows >= 0)
    columns = [
        anchors["vec_id"].to_numpy()[anchor_idx[query_idx]],
        get_range_field("positive_id")[query_idx],
        get_range_field("positive_score")[query_idx],
        shard["vec_id"].to_numpy()[matches.rows[query_idx, ranks]],
        matches.scores[query_idx, ranks],
    ]
    return pa.table(columns, _RESULT_COLUMNS)
