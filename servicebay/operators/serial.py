"""Validate dependent requests in parallel, with the same results as serial execution.

State is modeled as counts of facts, such as "a vehicle has this plate" or "a row refers to this
center". A request passes if its conditions hold after applying all earlier successful requests.

This is solved by fixed-point iteration. Each iteration assumes a set of outcomes, rebuilds every
fact's history from them and evaluates the requests against that history. An outcome depends only
on earlier ones, so the fixed point equals the serial result. The iteration count depends on the
longest chain of cascading outcome changes, not on the number of requests. After the first, each
iteration evaluates only requests that the last flipped outcomes can affect and writes only changes.
"""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count_if,
    create_map,
    explode,
    flatten,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
)

from servicebay.functions.logic import zero_if_null
from servicebay.operators.joins import (
    broadcast_if_small,
    is_small,
    look_up,
    look_up_salted,
    shared,
    union_all,
)
from servicebay.operators.ordered import running_max, total, with_preceding_aggregates
from servicebay.operators.sieves import BloomFilter
from servicebay.sources.scratch import AppendOnlyTable, materialize, scratch_scope

CONDITION_KEY = ["request_id", "rank"]


def find_first_failures(
    conditions: DataFrame, effects: DataFrame, state: DataFrame
) -> DataFrame:
    """Return each failed request's `request_id` and the `rule` of its first failed condition.

    conditions: request_id, rank, rule, wanted, fact, weight. Rows with the same request and rank
        form one condition, which holds if `(weighted sum of fact counts > 0) == wanted`.
        A null fact has a count of 0.
    effects: request_id, slot, facts. A successful request overwrites the facts in the slot.
    state: slot, facts. The initial state; the slot is null for facts that cannot be overwritten.
    """
    conditions = materialize(conditions)
    effects = materialize(_with_initial_state(materialize(effects), state))
    terms = materialize(_build_terms(conditions, effects, state))

    # Most conditions use facts that no earlier request modifies, so they are evaluated only once.
    static_failures = _find_failed_conditions(
        terms.where(~col("in_doubt")), col("count")
    )
    static_failures = materialize(
        static_failures.groupBy("request_id").agg(F.min("fault").alias("fault"))
    )
    terms = shared(terms.where("in_doubt"))
    effects = materialize(
        _filter_relevant_effects(
            terms, effects.join(static_failures, "request_id", "left_anti")
        )
    )

    spark = terms.sparkSession
    failures = static_failures
    flipped = None
    revisions = AppendOnlyTable(spark)
    for iteration in itertools.count():
        with scratch_scope(spark):
            affected = (
                _find_affected_terms(terms, effects, flipped)
                if iteration
                else (terms, effects)
            )
            revised = _reevaluate_requests(
                *affected, static_failures, failures
            ).withColumn("turn", lit(iteration))
            history = revisions.add(revised)
        failures = (
            union_all([static_failures.withColumn("turn", lit(-1)), history])
            .groupBy("request_id")
            .agg(max_by("fault", "turn").alias("fault"))
            .where(isnotnull("fault"))
        )
        is_flipped = (col("turn") == iteration) & (isnull("fault") | isnull("assumed"))
        flipped = history.where(is_flipped).select("request_id")
        if flipped.isEmpty():
            return failures.select("request_id", "fault.rule")


def _reevaluate_requests(
    terms: DataFrame,
    effects: DataFrame,
    static_failures: DataFrame,
    failures: DataFrame,
) -> DataFrame:
    """Re-evaluate requests assuming only `failures` fail, and return those whose `fault` changed."""
    applied_effects = effects.join(failures, "request_id", "left_anti")
    new_failures = _find_failed_conditions(
        _with_count_deltas(terms, applied_effects), col("count") + col("change")
    )
    evaluated = terms.select("request_id", lit(True).alias("is_judged"))
    return (
        union_all(
            [
                evaluated,
                static_failures,
                new_failures,
                failures.withColumnRenamed("fault", "assumed"),
            ]
        )
        .groupBy("request_id")
        .agg(*(F.min(name).alias(name) for name in ("is_judged", "fault", "assumed")))
        .where(col("is_judged") & ~col("fault").eqNullSafe(col("assumed")))
        .drop("is_judged")
    )


def _find_affected_terms(
    terms: DataFrame, effects: DataFrame, flipped: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the terms of requests a flipped outcome may affect, and the effects on their facts.

    These are later requests that read a fact ever stored in a slot that a flipped request writes.
    """
    writes = effects.join(flipped, "request_id").select("slot", "request_id")
    slots = writes.groupBy("slot").agg(F.min("request_id").alias("overturned"))
    facts = (
        look_up_salted(effects, broadcast_if_small(slots), "slot")
        .select(explode("facts").alias("fact"), "overturned")
        .groupBy("fact")
        .agg(F.min("overturned").alias("overturned"))
    )
    dependent_terms = look_up_salted(terms, broadcast_if_small(facts), "fact")
    later_terms = dependent_terms.where(col("request_id") > col("overturned"))
    terms = materialize(terms.join(later_terms, "request_id", "left_semi"))
    return terms, _filter_relevant_effects(terms, effects)


def _with_initial_state(effects: DataFrame, state: DataFrame) -> DataFrame:
    """Add an initial-state row, with a null `request_id`, for each written slot.

    `since` is the first request that could change the count of a row's facts.
    """
    first_writes = effects.groupBy("slot").agg(F.min("request_id").alias("since"))
    if not is_small(effects):
        state = BloomFilter(effects.select("slot")).candidates(
            state.where(isnotnull("slot"))
        )
    initial_state = (
        look_up(state, broadcast_if_small(first_writes), "slot")
        .groupBy("slot", "since")
        .agg(flatten(collect_list("facts")).alias("facts"))
    )
    return union_all([effects.withColumn("since", col("request_id")), initial_state])


def _with_counts(conditions: DataFrame, state: DataFrame) -> DataFrame:
    facts = state.select(explode("facts").alias("fact"))
    if is_small(conditions):
        facts = facts.join(
            broadcast(conditions.select("fact").distinct()), "fact", "left_semi"
        )
    else:
        facts = BloomFilter(conditions.select("fact")).candidates(facts)
    joined = look_up_salted(conditions, facts.groupBy("fact").count(), "fact", "left")
    return joined.withColumn("count", zero_if_null("count"))


def _build_terms(
    conditions: DataFrame, effects: DataFrame, state: DataFrame
) -> DataFrame:
    """Return the condition rows with each fact's initial `count` and an `in_doubt` flag.

    `in_doubt` is true if an earlier request could change the count of any fact in the condition.
    """
    terms = _with_counts(conditions, state)
    first_writes = (
        effects.select(explode("facts").alias("fact"), "since")
        .groupBy("fact")
        .agg(F.min("since").alias("since"))
    )
    return (
        look_up_salted(terms, first_writes, "fact", "left", keys=conditions)
        .groupBy(*CONDITION_KEY, "rule", "wanted")
        .agg(
            (count_if(col("since") < col("request_id")) > 0).alias("in_doubt"),
            collect_list(struct("fact", "weight", "count")).alias("terms"),
        )
        .select(*CONDITION_KEY, "rule", "wanted", "in_doubt", inline("terms"))
    )


def _filter_relevant_effects(terms: DataFrame, effects: DataFrame) -> DataFrame:
    """Return the effects on slots that ever contain a fact referenced by `terms`."""
    slot_facts = effects.select("slot", explode("facts").alias("fact"))
    referenced_facts = broadcast_if_small(terms.select("fact").distinct())
    slots = (
        look_up_salted(slot_facts, referenced_facts, "fact").select("slot").distinct()
    )
    return look_up_salted(effects, slots, "slot")


def _with_count_deltas(terms: DataFrame, effects: DataFrame) -> DataFrame:
    """Add `change`, the net change that earlier requests make to the count of each term's fact."""
    last_write = running_max(struct("request_id", "facts"))
    facts_by_delta = create_map(lit(1), col("facts"), lit(-1), col("replaced.facts"))
    deltas = (
        with_preceding_aggregates(
            effects, ["slot"], ["request_id"], replaced=last_write
        )
        .where(isnotnull("request_id"))
        .select("request_id", explode(facts_by_delta).alias("step", "facts"))
        .select("request_id", "step", explode("facts").alias("fact"))
        .where(isnotnull("fact"))
    )
    # Terms have a null `step` and nulls sort first, so a request doesn't see its own effects.
    history = with_preceding_aggregates(
        union_all([terms, deltas]),
        ["fact"],
        ["request_id", "step"],
        change=total("step"),
    )
    return history.where(isnull("step"))


def _find_failed_conditions(terms: DataFrame, fact_count: Column) -> DataFrame:
    return (
        terms.groupBy(*CONDITION_KEY, "rule", "wanted")
        .agg(F.sum(col("weight") * fact_count).alias("held"))
        .where((col("held") > 0) != col("wanted"))
        .select("request_id", struct("rank", "rule").alias("fault"))
    )
