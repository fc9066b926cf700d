"""Train a counterfactually regularized toxicity classifier and score a corpus with it.

Spark selects the features and builds the examples. Only their sparse feature rows, capped by
`TrainingConfig`, are collected to fit the weights (see `toxicity_model`). Scoring needs no shuffle.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, log, xxhash64, zeroifnull

from servicebay.llm.packed import Packed
from servicebay.llm.tasks import Columns, expand_rows, map_rows, to_valid_utf8
from servicebay.llm.toxicity_model import (
    SparseMatrix,
    Features,
    Objective,
    ToxicityModel,
    TrainingConfig,
    fit_weights,
    generate_counterfactual_pairs,
)
from servicebay.sources.scratch import materialize, scratch_scope


def is_held_out(id_col: str, n_folds: int = 5) -> Column:
    """Deterministically assign one in `n_folds` ids to the test set. False for null ids."""
    return (crc32(col(id_col).cast("string")) % n_folds).eqNullSafe(0)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the `text` of the `docs` that have a `toxic` label of 0 or 1, joined on `doc_id`.

    If there are more than `config.max_examples` ids, those with the lowest hashes are sampled. Null
    ids and labels are dropped, rows are deduplicated, and an id with conflicting labels is treated
    as toxic. Without toxic examples, the model never predicts toxic.
    """
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(
        (F.max("toxic") > 0).alias("is_toxic")
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id")).limit(config.max_examples)
    with scratch_scope(docs.sparkSession):
        texts = docs.select("doc_id", to_valid_utf8("text").alias("data"))
        examples = materialize(
            texts.join(broadcast(sampled_labels), "doc_id").distinct()
        )
        vocabulary, lifts = _select_features(examples, config)
        table = _sample_examples(_with_features(examples, ["data"], vocabulary), config)
        pairs = _sample_examples(
            _build_counterfactual_inputs(examples, vocabulary, config), config
        )
    inputs = _to_feature_matrix(table, "data")
    pair_inputs = (
        _to_feature_matrix(pairs, "original"),
        _to_feature_matrix(pairs, "swapped"),
    )
    objective = Objective(
        inputs, table["is_toxic"].to_numpy(), pair_inputs, lifts, config
    )
    return ToxicityModel(vocabulary, fit_weights(objective))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns, `score` and `predicted` for each row, including duplicates.

    The score ranges from 0 to 1 and depends only on the full `text`; `predicted` is 1 if it is at
    least 0.5. Null or empty text scores the same as text with no toxic features. Other columns are
    dropped, and an output column replaces a `keep` column of the same name.
    """

    def compute(texts: pa.Array) -> Columns:
        scores = model.score(texts)
        return scores, (scores >= 0.5).astype(np.int32)

    return map_rows(
        docs, compute, [to_valid_utf8("text")], "score double, predicted int", keep
    )


def _select_features(
    examples: DataFrame, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features most associated with toxic texts, ranked by G-test, and their lifts."""

    def count_features(texts: pa.Array, is_toxic: pa.Array) -> Columns:
        features = Features.of(texts)
        indices = features.count(features.offsets).columns
        n_features = len(features.vocabulary)
        toxic_mask = np.repeat(is_toxic.to_numpy(zero_copy_only=False), indices.lengths)
        counts = [
            np.bincount(indices.values[mask], None, n_features)
            for mask in (toxic_mask, ~toxic_mask)
        ]
        return np.zeros(n_features, int), features.vocabulary, *counts

    toxic, clean = col("toxic"), col("clean")
    output_ddl = "feature long, toxic long, clean long"
    counts = expand_rows(
        examples, count_features, ["data", "is_toxic"], output_ddl, keep=[]
    ).groupBy("feature")
    counts = materialize(
        counts.agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
    )
    total_toxic, total_clean = counts.agg(F.sum(toxic), F.sum(clean)).first()
    toxic_rate = ((total_toxic or 0) + 1) / (
        (total_toxic or 0) + (total_clean or 0) + 2
    )

    def g_test_term(observed: Column, expected_rate: float) -> Column:
        return zeroifnull(observed * log(observed / ((toxic + clean) * expected_rate)))

    g_statistic = 2 * (
        g_test_term(toxic, toxic_rate) + g_test_term(clean, 1 - toxic_rate)
    )
    lift = (toxic / toxic_rate + 1) / (clean / (1 - toxic_rate) + 1)
    top_features = (
        counts.where(
            (g_statistic >= config.min_evidence) & (lift > max(config.min_lift, 1))
        )
        .orderBy(g_statistic.desc(), "feature")
        .limit(config.max_features)
        .select("feature", lift.alias("lift"))
        .toArrow()
    )
    return top_features["feature"].to_numpy(), top_features["lift"].to_numpy()


def _build_counterfactual_inputs(
    examples: DataFrame, vocabulary: np.ndarray, config: TrainingConfig
) -> DataFrame:
    """Featurize counterfactual pairs, keeping only those whose feature vectors differ."""

    def compute(texts: pa.Array) -> Columns:
        pairs = list(generate_counterfactual_pairs(texts, config.identity_terms))
        return (
            np.zeros(len(pairs), int),
            [pair[0] for pair in pairs],
            [pair[1] for pair in pairs],
        )

    pairs = expand_rows(
        examples, compute, ["data"], "original string, swapped string", keep=[]
    )
    features_differ = (
        "original_columns != swapped_columns OR original_values != swapped_values"
    )
    # Materialize first: two Python steps in one stage permanently double each executor's workers.
    return _with_features(materialize(pairs), pairs.columns, vocabulary).where(
        features_differ
    )


def _with_features(
    df: DataFrame, text_cols: Sequence[str], vocabulary: np.ndarray
) -> DataFrame:
    """Replace `text_cols` with sparse features and add `draw`, a deterministic sampling key."""

    def compute(*columns: pa.Array) -> Columns:
        features = [Features.of(column, vocabulary) for column in columns]
        matrices = [
            col_features.inputs(col_features.offsets) for col_features in features
        ]
        parts = [
            (mat.columns, Packed(mat.values, mat.columns.offsets)) for mat in matrices
        ]
        return [part.to_lists() for pair in parts for part in pair]

    df = df.withColumn("draw", xxhash64(*df.columns))
    output_ddl = ", ".join(
        f"{name}_columns array<int>, {name}_values array<double>" for name in text_cols
    )
    return map_rows(
        df, compute, text_cols, output_ddl, keep=df.drop(*text_cols).columns
    )


def _sample_examples(df: DataFrame, config: TrainingConfig) -> pa.Table:
    return df.orderBy("draw").limit(config.max_examples).toArrow()


def _to_feature_matrix(table: pa.Table, text_col: str) -> SparseMatrix:
    columns, values = (
        table[f"{text_col}_{part}"].combine_chunks() for part in ("columns", "values")
    )
    return SparseMatrix(Packed.of_lists(columns), Packed.of_lists(values).values)
