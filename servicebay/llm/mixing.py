"""Mix the sources of a corpus to target weights using only DataFrame functions.

Each source gets a word budget, filled with as many full epochs as fit. The remainder comes from a
weighted sample without replacement (Efraimidis and Spirakis, "Weighted random sampling with a
reservoir", 2006): each document's sampling key is an exponential variate divided by its quality,
and documents are selected in key order until the budget is met.

Nothing is collected to the driver, regardless of the number of sources, and running totals for
large sources are computed over range partitions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    coalesce,
    col,
    expr,
    floor,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log,
    nanvl,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from servicebay.llm.words import WORD
from servicebay.operators.joins import broadcast_if_small, look_up_salted
from servicebay.operators.ordered import total, with_preceding_aggregates
from servicebay.sources.scratch import materialize

_MIN_QUALITY = 1e-9


@dataclass(frozen=True)
class MixConfig:
    """Mixing settings. `weights` are assigned round-robin to sources by code point, nulls last.

    `budget` is the total output size as a multiple of the corpus word count. Each source is capped
    at `max_epochs` epochs, and any shortfall is redistributed to the others by weight. `quality` is
    the sampling weight for the partial epoch and defaults to `lexical_diversity`; null, NaN and
    negative values are treated as 0.
    """

    weights: Sequence[float] = (1,)
    budget: float = 1.0
    max_epochs: int = 3
    quality: Column | str | None = None
    seed: int = 0

    def __post_init__(self):
        if min(self.weights) <= 0 or self.budget < 0 or self.max_epochs < 1:
            raise ValueError(
                "weights and max_epochs must be positive, and the budget not negative"
            )


def lexical_diversity(words: Column) -> Column:
    """Compute Herdan's log type-token ratio: near 1 for prose of any length, low for junk text."""
    return log(F.size(array_distinct(words)) + 2) / log(F.size(words) + 2)


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many copies of each row of `docs` (`doc_id`, `text`, `source`) the mix includes.

    Returns per row `doc_id`, `source`, its `size` in words, the `source_size` and `target` of its
    source, and `copies`. Each source's selected word count is within half a document of its target.

    Null sources and ids are treated as ordinary values. A null or empty text has size 0 and no
    copies. Sampling keys depend only on the seed, id and text, so reruns are deterministic and
    duplicate rows tie: each counts, and all or none are selected. Other columns are ignored.
    """
    keyed_df = materialize(_assign_sampling_keys(docs, config, struct("doc_id")))
    return _with_copies(keyed_df, keyed_df, config).select(
        "row.doc_id",
        expr("source.name AS source"),
        "size",
        "source_size",
        "target",
        "copies",
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Repeat each row of `docs` as many times as `plan_mix` specifies, preserving all columns.

    Only per-source cutoffs are joined to the texts, which avoids shuffling them if sources are few.
    """
    keyed_df = _assign_sampling_keys(docs, config, struct("*"))
    plan_df = _with_copies(keyed_df, materialize(keyed_df.drop("row")), config)
    return plan_df.select(inline(array_repeat("row", col("copies"))))


def _assign_sampling_keys(docs: DataFrame, config: MixConfig, row: Column) -> DataFrame:
    """Compute each document's `size` and `key`, wrapping `source` in a struct for null-safe joins."""
    words = regexp_extract_all(coalesce("text", lit("")), lit(WORD), 0)
    random_bits = shiftrightunsigned(xxhash64(lit(config.seed), "doc_id", "text"), 12)
    tokenized_df = docs.select(
        row.alias("row"),
        struct(col("source").alias("name")).alias("source"),
        words.alias("words"),
        (-log((random_bits + 0.5) / 2**52)).alias("exponential"),
        *(
            []
            if config.quality is None
            else [nanvl(config.quality, lit(0.0)).alias("quality")]
        ),
    )
    quality = (
        lexical_diversity(col("words")) if config.quality is None else col("quality")
    )
    key = col("exponential") / greatest(quality, lit(_MIN_QUALITY))
    size = F.size("words").cast("long")
    return tokenized_df.select("row", "source", size.alias("size"), key.alias("key"))


def _with_copies(df: DataFrame, keyed_df: DataFrame, config: MixConfig) -> DataFrame:
    """Add budgets and `copies` to `df`. `keyed_df` is a narrow, materialized projection of it."""
    keyed_df = keyed_df.select("source", "size", "key")
    budgets = materialize(_compute_budgets(keyed_df, config))
    cutoffs = broadcast_if_small(
        budgets.join(_compute_cutoffs(keyed_df, budgets), "source", "left")
    )
    is_sampled = coalesce(col("key") <= col("cutoff"), lit(False))
    copies = when(col("size") > 0, col("epochs") + is_sampled.cast("int")).otherwise(0)
    return look_up_salted(df, cutoffs, "source", keys=keyed_df).withColumn(
        "copies", copies
    )


def _compute_budgets(keyed_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's `target` word count, split into full `epochs` and a `remainder`."""
    sizes = materialize(
        keyed_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    sizes = sizes.withColumn("is_unnamed", isnull("source.name"))
    ranked = with_preceding_aggregates(
        sizes, [], ["is_unnamed", "source"], rank=total(lit(1))
    )
    weights = lit([float(weight) for weight in config.weights])
    weight = get(weights, (col("rank") % len(config.weights)).cast("int")).alias(
        "weight"
    )
    capacity = (col("source_size") * config.max_epochs).alias("supply")
    sources = materialize(ranked.select("source", "source_size", weight, capacity))

    target = least(col("weight") * _words_per_weight(sources, config), "supply").alias(
        "target"
    )
    epochs = zeroifnull(floor(try_divide("target", "source_size"))).cast("int")
    return sources.select("source", "source_size", target).withColumns(
        {"epochs": epochs, "remainder": col("target") - epochs * col("source_size")}
    )


def _words_per_weight(sources: DataFrame, config: MixConfig) -> Column:
    """Compute the words per unit weight that fill the budget, capping each source at its `supply`.

    This is water-filling: sources are exhausted in order of `supply` / `weight`. Assuming the first
    k are exhausted gives a candidate rate for each k. No candidate exceeds the true rate and one
    equals it, so the maximum is the solution.
    """
    ordered = with_preceding_aggregates(
        sources.withColumn("depth", col("supply") / col("weight")),
        [],
        ["depth", "source"],
        dry_supply=total("supply"),
        dry_weight=total("weight"),
    )
    budget = sources.agg(F.sum("source_size") * float(config.budget)).scalar()
    total_weight = sources.agg(F.sum("weight")).scalar()
    rate = try_divide(budget - col("dry_supply"), total_weight - col("dry_weight"))
    return ordered.select(rate.alias("level")).agg(F.max("level")).scalar()


def _compute_cutoffs(keyed_df: DataFrame, budgets: DataFrame) -> DataFrame:
    """Find each source's largest key for which more than half the words fit in the remainder."""
    key_sizes = keyed_df.groupBy("source", "key").agg(F.sum("size").alias("size"))
    running_totals = with_preceding_aggregates(
        key_sizes, ["source"], ["key"], before=total("size")
    )
    return (
        look_up_salted(
            running_totals,
            budgets.select("source", "remainder"),
            "source",
            keys=keyed_df,
        )
        .where(col("before") + col("size") / 2 < col("remainder"))
        .groupBy("source")
        .agg(F.max("key").alias("cutoff"))
    )
