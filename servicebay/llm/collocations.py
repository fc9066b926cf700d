"""Mine collocations: phrases whose parts rarely occur separately.

Counts come from suffix subtrees (see `phrase_counts`). All later steps operate only on the
frequent phrases and never rescan the documents.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    desc,
    explode,
    isnull,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
)

from servicebay.llm.phrase_counts import GROUP_SUFFIXES, count_phrases
from servicebay.operators.joins import (
    look_up,
    look_up_skewed,
    shuffle_partitions,
    union_all,
)
from servicebay.sources.scratch import materialize, materialize_and_clean_up

SCORE_SCALE = 1_000_000

_SLICES_PER_MATCH = 4


@dataclass(frozen=True)
class CollocationConfig:
    """Settings for collocation mining.

    Candidates are phrases of 2 to `max_words` words that occur at least `min_count` times.
    A candidate is dropped as a fragment if a longer candidate containing it has at least
    `fragment_percent` percent of its count. Up to `top` of the rest are returned per language.
    """

    max_words: int = 3
    min_count: int = 10
    fragment_percent: int = 50
    top: int = 2_000
    group_suffixes: int = GROUP_SUFFIXES


def mine_collocations(
    docs: DataFrame, config: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Return the top phrases per language: `lang`, `rank`, `phrase`, `a`, `l`, `r`, `n`, `score`.

    `a` is the phrase count and `n` is the language's total word count. Each two-way split of a
    phrase has left and right counts `l` and `r` and scores floor(1,000,000 * a * a / (l * r)),
    computed exactly. The lowest-scoring split is used, with ties going to the earliest. Phrases
    are ranked by score descending, then `a` descending, then phrase byte order.

    See `count_phrases` for the definition of a phrase and the handling of edge cases. The result
    is empty if the corpus has no candidates.
    """
    counts = materialize_and_clean_up(
        docs.sparkSession,
        lambda: count_phrases(
            docs, config.max_words, config.min_count, config.group_suffixes
        ),
    )
    scored = _find_weakest_splits(
        _drop_fragments(counts, config.fragment_percent), counts
    )
    word_totals = counts.where("n_words = 0").select("lang", col("count").alias("n"))
    ranked = look_up(_top_k_per_language(scored, config.top), word_totals, "lang")
    return ranked.select(
        "lang", col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def _drop_fragments(counts: DataFrame, percent: int) -> DataFrame:
    """Drop candidates contained in a longer phrase with at least `percent`% of their count.

    Only one-word extensions need checking, since longer ones can't be more frequent.
    """
    candidates = counts.where("n_words > 1").select(
        "lang", "phrase", "n_words", col("count").alias("a")
    )
    subphrase_length = col("n_words") - 1
    subphrases = counts.where("n_words > 2").select(
        "lang",
        explode(array(_words(subphrase_length), _words(-subphrase_length))).alias(
            "phrase"
        ),
        subphrase_length.alias("n_words"),
        col("count").alias("longer"),
    )
    return (
        union_all([candidates, subphrases])
        .groupBy("lang", "phrase", "n_words")
        .agg(F.max("a").alias("a"), F.max("longer").alias("longer"))
        .where(isnull("longer") | (col("longer") * 100 < col("a") * percent))
        .drop("longer")
    )


def _find_weakest_splits(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Find the lowest-scoring split of each candidate.

    Both parts of every split are looked up in one skew-aware join, as frequent words are hot keys.
    """
    split_pos = col("cut")
    n_words = col("n_words")
    splits = materialize(candidates).withColumn(
        "cut", explode(sequence(lit(1), n_words - 1))
    )
    part_columns = posexplode(
        array(_words(split_pos), _words(split_pos - n_words))
    ).alias("side", "words")
    parts = splits.select("lang", "phrase", "a", "cut", part_columns)
    lookup = counts.select(_language_phrase_key("phrase"), "count").hint("merge")
    joined = look_up_skewed(
        parts.select("*", _language_phrase_key("words")).drop("words"), lookup, "part"
    )
    split_counts = joined.groupBy("lang", "phrase", "a", "cut").agg(
        F.max(when(col("side") == 0, col("count"))).alias("l"),
        F.max(when(col("side") == 1, col("count"))).alias("r"),
    )
    a, left, right = (col(name).cast("decimal(16, 0)") for name in ("a", "l", "r"))
    score = call_function("div", a * a * SCORE_SCALE, left * right).alias("score")
    weakest_split = F.min(struct(score, "cut", "l", "r")).alias("weakest")
    group_keys = ["lang", "phrase", "a"]
    return (
        split_counts.groupBy(group_keys)
        .agg(weakest_split)
        .select(*group_keys, "weakest.*")
    )


def _top_k_per_language(scored: DataFrame, k: int) -> DataFrame:
    """Take the top `k` per hash bucket, merging buckets in rounds until each language has one."""
    n_rounds = math.ceil(math.log(shuffle_partitions(scored), _SLICES_PER_MATCH))
    for rounds_left in range(n_rounds, -1, -1):
        bucket = pmod(F.hash("phrase"), _SLICES_PER_MATCH**rounds_left)
        window = Window.partitionBy("lang", bucket)
        rank = row_number().over(window.orderBy(desc("score"), desc("a"), "phrase"))
        scored = scored.withColumn("rank", rank).where(col("rank") <= k)
    return scored


def _words(count: Column) -> Column:
    """Return the first `count` words of `phrase`, or the last `-count` if `count` is negative."""
    return call_function("substring_index", col("phrase"), lit(" "), count)


def _language_phrase_key(phrase_column: str) -> Column:
    """Build a language-phrase join key, delimited by a newline since phrases can't contain one."""
    return concat("lang", lit("\n"), phrase_column).alias("part")
