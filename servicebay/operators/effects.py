"""Additive models for categorical features whose cardinality is too high for a coefficient vector.

A model is a base score plus one effect per factor, such as the supplier or the owner. Each factor
is fitted with one aggregation and applied with one join, so its effects stay distributed.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from servicebay.functions.logic import zero_if_null
from servicebay.operators.joins import look_up_salted
from servicebay.sources.scratch import materialize

# Maps a row's target and current score to its residual (negative gradient) and weight (Hessian).
Loss = Callable[[Column, Column], tuple[Column, Column]]


def logistic(score: Column) -> Column:
    return 1 / (1 + exp(-score))


def logistic_loss(target: Column, score: Column) -> tuple[Column, Column]:
    """Return the log loss residual and weight for a 0/1 target and a score in log odds."""
    probability = logistic(score)
    return target - probability, probability * (1 - probability)


def huber_loss(target: Column, score: Column) -> tuple[Column, Column]:
    """Return the residual, clipped to [-1, 1] to limit the impact of outliers, and a weight of 1."""
    return greatest(least(target - score, lit(1.0)), lit(-1.0)), lit(1.0)


def with_model_score(
    df: DataFrame,
    target: str,
    base_score: float,
    priors: Mapping[str, float],
    loss_fn: Loss,
) -> DataFrame:
    """Fit the model on rows with a non-null target and add its `score` to every row.

    Each factor in `priors` takes one Newton step on the residuals of the preceding factors. Its
    prior is the total weight at which an effect is shrunk by half, which keeps rare and unseen
    categories near the base score. Effects are leave-one-out: they exclude the row's own target.
    """
    scored = df.withColumn("score", lit(base_score))
    loss_terms = loss_fn(col(target), col("score"))
    residual, weight = (
        when(isnull(target), 0.0).otherwise(term) for term in loss_terms
    )
    for factor, prior in priors.items():
        factor_stats = materialize(
            scored.where(isnotnull(target))
            .groupBy(factor)
            .agg(F.sum(residual).alias("_error"), F.sum(weight).alias("_weight"))
        )
        effect = (col("_error") - residual) / (col("_weight") - weight + prior)
        scored = (
            look_up_salted(scored, factor_stats, factor, "left", keys=df)
            .withColumn("score", col("score") + zero_if_null(effect))
            .drop("_error", "_weight")
        )
    return scored
