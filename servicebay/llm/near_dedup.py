"""Group near-duplicate documents using SetSketch LSH, likelihood estimation and exact verification.

1. Deduplicate documents with identical shingle sets, keeping the smallest id.
2. Bucket the sets that match on all registers of a band. Split each bucket into *tiles* of bounded
   size and link near duplicates within each tile (see `near_links`). This resolves small buckets.
   Each band splits a large cluster differently, so it also connects those in linear time.
3. If a split bucket still has multiple components, compare across its tiles so no link is lost.
   Skip pairs within its largest component, and documents that share too few shingles with other
   components to match any of their members. Compare the rest as compact bitmaps (see
   `parity_screen`), then compare full texts only for the candidates that pass that filter.

Pairs are only enumerated inside a task; shuffles move a bounded number of rows per document and tile.
"""

import hashlib
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)

from servicebay.llm.corpus import ROW_KEY, join_texts, to_keyed_texts, with_row_key
from servicebay.llm.near_links import SimilarityConfig, link_tiles, list_holders
from servicebay.llm.parity_screen import parity_bitmaps, screen_tiles
from servicebay.llm.tasks import (
    Columns,
    expand_rows,
    map_groups,
    map_rows,
    to_valid_utf8,
)
from servicebay.operators.graph import connected_components
from servicebay.operators.joins import look_up, look_up_skewed
from servicebay.sources.scratch import materialize, materialize_and_clean_up

TILE_DOCUMENTS = 128

# Number of bitmaps that use the same tile capacity as one text.
_BITMAPS_PER_SEAT = 16

# Number of shingles per additional unit of tile capacity used by a long document.
_SHINGLES_PER_SEAT = 4_096


def sketch_documents(
    docs: DataFrame,
    nearness: SimilarityConfig = SimilarityConfig(),
    keep: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """Compute each row's `n_shingles`, `shingle_set` digest and 16-bit `registers` (as bytes)."""

    def compute_sketches(texts: pa.Array) -> Columns:
        shingle_sets = nearness.shingle_sets(texts)
        digests = [hashlib.sha256(shingles).digest()[:16] for shingles in shingle_sets]
        return (
            shingle_sets.lengths,
            digests,
            [row.tobytes() for row in nearness.sketch(shingle_sets)],
        )

    output_schema = "n_shingles long, shingle_set binary, registers binary"
    return map_rows(
        docs, compute_sketches, [to_valid_utf8("text")], output_schema, keep
    )


def group_near_duplicates(
    docs: DataFrame,
    nearness: SimilarityConfig = SimilarityConfig(),
    tile_documents: int = TILE_DOCUMENTS,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    `component_id` is the smallest id in the document's connected component of near duplicates, and
    only the document with that id is kept. Texts are not truncated, and every link is verified on
    the full shingle sets.

    A null text or one without words has no shingles and no links. Rows that share an id count as
    one document with the links of all their texts, and each gets an output row. Rows with a null
    id are never matched: they are kept, with a null component. Other columns are ignored.
    """

    def assign_components() -> DataFrame:
        sketches = materialize(
            sketch_documents(with_row_key(docs), nearness, ("doc_id", *ROW_KEY))
        )
        unique_sets, duplicate_links = _deduplicate_shingle_sets(sketches)
        members = materialize(
            _get_bucket_members(unique_sets, nearness, tile_documents)
        )
        tile = xxhash64("bucket", _block_id(col("n_blocks"))).alias("tile")
        assignments = members.select(*ROW_KEY, tile, col("key_id").alias("party"))
        # This is the only shuffle of all texts. Later steps read candidate texts from this result.
        candidates = materialize(
            _join_tile_assignments(to_keyed_texts(docs), assignments)
        )
        roots = connected_components(
            duplicate_links.union(_links(candidates, nearness))
        )

        unresolved = _filter_unresolved_buckets(members.where("n_blocks > 1"), roots)
        if not unresolved.isEmpty():
            components = unresolved.select(*ROW_KEY, "party").distinct()
            texts = materialize(
                look_up(candidates.select(*ROW_KEY, "data"), components, ROW_KEY)
            )
            remaining = _filter_by_shared_shingles(unresolved, texts, nearness)
            remaining = _refine_buckets(
                remaining, texts, nearness, _BITMAPS_PER_SEAT * tile_documents
            )
            assignments = _assign_cross_component_tiles(remaining, tile_documents)
            roots = connected_components(
                _links(_join_tile_assignments(texts, assignments), nearness).union(
                    roots
                )
            )

        nodes = sketches.select(
            "doc_id", "n_shingles", col("doc_id").cast("long").alias("node")
        )
        component_id = coalesce("root", "node").alias("component_id")
        return look_up(nodes, roots, "node", "left").select(
            "doc_id", "n_shingles", component_id, isnull("root").alias("kept")
        )

    return materialize_and_clean_up(docs.sparkSession, assign_components)


def drop_near_duplicates(
    docs: DataFrame, nearness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of `docs` that `group_near_duplicates` keeps, with all their columns.

    Among rows with the same id and text, keep the one whose other columns sort first as JSON.
    """
    groups = group_near_duplicates(docs, nearness)
    dropped_ids = groups.where(~col("kept")).select("doc_id")
    rows = docs.select("doc_id", struct("*").alias("row"))
    rows = join_texts(rows, dropped_ids, "left_anti", on=["doc_id"])
    # Deduplicating rows shuffles the texts, so only do it if a kept id occurs more than once.
    if not groups.where("kept").groupBy("doc_id").count().where("count > 1").isEmpty():
        first_row = min_by("row", to_json(col("row").dropFields("text"))).alias("row")
        rows = rows.groupBy("doc_id", xxhash64("row.text")).agg(first_row)
    return rows.select("row.*")


def _deduplicate_shingle_sets(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the document with the smallest id per shingle set, and links to it from its duplicates."""
    valid_sketches = sketches.where(isnotnull("doc_id") & (col("n_shingles") > 0))
    first_doc = F.min(struct(*ROW_KEY, "n_shingles", "registers")).alias("first")
    unique_sets = valid_sketches.groupBy("shingle_set").agg(
        first_doc, count("*").alias("copies")
    )
    unique_sets = materialize(unique_sets.select("shingle_set", "copies", "first.*"))
    canonical_ids = unique_sets.where("copies > 1").select(
        "shingle_set", col("key_id").alias("b")
    )
    doc_ids = valid_sketches.select("shingle_set", col("key_id").alias("a"))
    return unique_sets, look_up_skewed(doc_ids, canonical_ids, "shingle_set").select(
        "a", "b"
    )


def _get_bucket_members(
    unique_sets: DataFrame, nearness: SimilarityConfig, tile_documents: int
) -> DataFrame:
    """Return the members of each non-singleton `bucket`, with their weight (`room`) and its `n_blocks`."""
    band_bytes = 2 * nearness.band_registers
    band_hashes = [
        xxhash64(lit(band), substring("registers", band * band_bytes + 1, band_bytes))
        for band in range(nearness.n_bands)
    ]
    members = unique_sets.select(
        *ROW_KEY, _document_weight(), explode(array(band_hashes)).alias("bucket")
    )
    # Near duplicates collide in many bands, so deduplicate small buckets with identical members.
    buckets = members.groupBy("bucket").agg(
        count("*").alias("size"),
        F.min("key_id").alias("first"),
        bit_xor(xxhash64(*ROW_KEY)).alias("roster"),
        _n_blocks(F.sum("room"), tile_documents).alias("n_blocks"),
    )
    distinct_buckets = (
        buckets.where("size > 1")
        .groupBy(
            "first", "roster", "n_blocks", when(col("n_blocks") > 1, col("bucket"))
        )
        .agg(F.min("bucket").alias("bucket"))
    )
    return look_up_skewed(
        members, distinct_buckets.select("bucket", "n_blocks"), "bucket"
    )


def _join_tile_assignments(texts: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the texts that have tile assignments, each with its component (`party`) and `tiles`."""
    tiles = assignments.groupBy(*ROW_KEY, "party").agg(
        collect_set("tile").alias("tiles")
    )
    return join_texts(texts.select(*ROW_KEY, "data"), tiles)


def _links(seated: DataFrame, nearness: SimilarityConfig) -> DataFrame:
    """Replicate each text to its assigned tiles and link near duplicates within each tile."""
    tile = explode("tiles").alias("tile")
    tile_rows = seated.select(col("key_id").alias("doc_id"), "data", "party", tile)
    return map_groups(
        tile_rows, partial(link_tiles, nearness), "tile", "a long, b long"
    )


def _filter_unresolved_buckets(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components, with the component id as `party`."""
    members = look_up(members, roots.toDF("key_id", "root"), "key_id", "left")
    members = members.withColumn("party", coalesce("root", "key_id")).drop(
        "root", "n_blocks"
    )
    members = materialize(members)
    is_mixed = (F.min("party") < F.max("party")).alias("is_mixed")
    mixed_buckets = (
        members.groupBy("bucket").agg(is_mixed).where("is_mixed").select("bucket")
    )
    return materialize(look_up_skewed(members, mixed_buckets, "bucket"))


def _filter_by_shared_shingles(
    members: DataFrame, texts: DataFrame, nearness: SimilarityConfig
) -> DataFrame:
    """Keep members whose fraction of shingles shared with other components meets the threshold.

    This empties buckets of unrelated documents that only share boilerplate.
    """
    holders_field = "holders array<struct<key_id long, key_hash long, n_shingles long>>"
    input_cols = ["data", "party", *ROW_KEY]
    output_schema = f"shingle long, party long, {holders_field}"
    shingles = expand_rows(
        texts, partial(list_holders, nearness), input_cols, output_schema, keep=[]
    )
    shingles = materialize(shingles)
    is_exclusive = (F.min("party") == F.max("party")) & (count("party") == count("*"))
    exclusive_shingles = (
        shingles.groupBy("shingle")
        .agg(is_exclusive.alias("is_private"))
        .where("is_private")
    )

    threshold = nearness.exact_threshold
    n_shingles = col("n_shingles")
    below_threshold = (
        look_up_skewed(
            shingles.where(isnotnull("party")), exclusive_shingles, "shingle"
        )
        .select(inline("holders"))
        .groupBy(*ROW_KEY, n_shingles)
        .count()
        .where(
            (n_shingles - col("count")) * threshold.denominator
            < n_shingles * threshold.numerator
        )
    )
    return materialize(look_up(members, below_threshold, ROW_KEY, "left_anti"))


def _refine_buckets(
    members: DataFrame, texts: DataFrame, nearness: SimilarityConfig, tile_bitmaps: int
) -> DataFrame:
    """Use the bitmap filter to build much smaller buckets that still cover every possible match."""

    def compute_bitmaps(data: pa.Array) -> Columns:
        shingle_sets = nearness.shingle_sets(data)
        return shingle_sets.lengths, parity_bitmaps(shingle_sets).to_binary()

    tiled_texts = _join_tile_assignments(
        texts, _assign_cross_component_tiles(members, tile_bitmaps)
    )
    keep_cols = [*ROW_KEY, "party", "tiles"]
    bitmaps = map_rows(
        tiled_texts,
        compute_bitmaps,
        ["data"],
        "n_shingles long, bitmap binary",
        keep_cols,
    )
    tile_rows = bitmaps.withColumn("tile", explode("tiles")).drop("tiles")
    output_schema = (
        "key_id long, key_hash long, party long, n_shingles long, bucket long"
    )
    candidates = map_groups(
        tile_rows, partial(screen_tiles, nearness.threshold), "tile", output_schema
    )
    return materialize(
        candidates.distinct().select(*ROW_KEY, "party", "bucket", _document_weight())
    )


def _assign_cross_component_tiles(members: DataFrame, tile_documents: int) -> DataFrame:
    """Assign tiles that cover every pair in a bucket, except pairs within its largest component.

    The smaller components fill blocks numbered from 0, and the largest component fills the
    subsequent blocks. A tile is a pair of blocks.
    """
    component_weights = members.groupBy("bucket", "party").agg(
        F.sum("room").alias("room")
    )
    buckets = component_weights.groupBy("bucket").agg(
        F.max(struct("room", "party")).party.alias("largest"),
        _n_blocks(F.max("room"), tile_documents).alias("n_major"),
        _n_blocks(F.sum("room") - F.max("room"), tile_documents).alias("n_minor"),
    )
    n_major = col("n_major")
    n_minor = col("n_minor")
    is_major = expr("party = largest")
    own_block = when(is_major, n_minor + _block_id(n_major)).otherwise(
        _block_id(n_minor)
    )
    paired_blocks = sequence(
        lit(0), when(is_major, n_minor).otherwise(n_minor + n_major) - 1
    )
    assignments = look_up_skewed(members, buckets.where(n_minor > 0), "bucket")
    assignments = assignments.select(
        "*", own_block.alias("own"), explode(paired_blocks).alias("other")
    )
    tile = xxhash64("bucket", least("own", "other"), greatest("own", "other"))
    return assignments.select(*ROW_KEY, tile.alias("tile"), "party")


def _document_weight() -> Column:
    return (1 + col("n_shingles") / _SHINGLES_PER_SEAT).cast("int").alias("room")


def _n_blocks(total_weight: Column, tile_documents: int) -> Column:
    return ceil(total_weight / tile_documents).cast("int")


def _block_id(n_blocks: Column) -> Column:
    return pmod(F.hash("bucket", *ROW_KEY), n_blocks)
