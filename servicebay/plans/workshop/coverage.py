"""Determine warranty coverage by part and date.

A warranty's start date is exclusive and its expiration date inclusive, so a visit is never covered
by the warranty it issues. Warranties are first merged into disjoint intervals, so each service line
is checked against a few intervals instead of being joined to every warranty for its part.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, collect_set

from servicebay.functions.logic import is_true
from servicebay.operators.joins import broadcast_if_small, look_up
from servicebay.operators.spans import collect_spans, covers, is_within, merge_spans
from servicebay.plans.workshop.lines import (
    recipes,
    get_vehicle_models,
    with_recipe,
    with_vehicle,
)
from servicebay.sources.schema import PLATE
from servicebay.sources.tables import Source, Tables, open_tables


def with_part_warranty_intervals(db: Tables, df: DataFrame) -> DataFrame:
    """Add `part_spans`, the intervals in which the row's part is under warranty on any vehicle."""
    intervals = merge_spans(_get_warranty_periods(db), ["part_id"])
    part_intervals = intervals.groupBy("part_id").agg(
        collect_spans().alias("part_spans")
    )
    return look_up(df, broadcast_if_small(part_intervals), "part_id", "left")


def with_covered_parts(db: Tables, visits: DataFrame, how: str = "inner") -> DataFrame:
    """Add the vehicle's model and the `covered_parts` under its own warranty on the service date.

    Intervals are attached to vehicles first, so visits need only one join. However many warranties
    a vehicle has, its intervals are bounded by the date range and the parts its model's tasks use.
    """
    vehicle_intervals = (
        merge_spans(_get_warranty_periods(db), [PLATE, "part_id"], cluster_by=[PLATE])
        .groupBy(PLATE)
        .agg(collect_spans("part_id").alias("spans"))
    )
    tasks = db["basic_services"]
    model_parts = tasks.groupBy("maker", "model").agg(
        collect_set("part_id").alias("fits")
    )
    applicable_intervals = F.filter(
        "spans", lambda x: array_contains("fits", x["part_id"])
    )
    vehicles = (
        get_vehicle_models(db)
        .join(vehicle_intervals, PLATE, "left")
        .transform(look_up, broadcast_if_small(model_parts), ["maker", "model"], "left")
        .select(PLATE, "maker", "model", applicable_intervals.alias("spans"))
    )
    active_intervals = F.filter("spans", lambda x: is_within(x, col("service_date")))
    return (
        with_vehicle(db, visits, vehicles, how)
        .withColumn("covered_parts", active_intervals["part_id"])
        .drop("spans")
    )


def is_under_own_warranty(part_id: Column) -> Column:
    """Return whether `part_id` is in the visit's `covered_parts`."""
    return is_true(array_contains("covered_parts", part_id))


def warranty_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Flag whether each service line's part is under warranty on any vehicle and on its own."""
    db = open_tables(spark, source)
    lines = with_recipe(with_covered_parts(db, db["service_history"]), recipes(db))
    return with_part_warranty_intervals(db, lines).select(
        col("id").alias("service_id"),
        PLATE,
        "service_date",
        "task",
        "part_id",
        covers(col("part_spans"), col("service_date")).alias("covered_any_vehicle"),
        is_under_own_warranty(col("part_id")).alias("covered_own_vehicle"),
    )


def _get_warranty_periods(db: Tables) -> DataFrame:
    """Return warranty periods for parts used by a task; other parts never appear in service lines."""
    return (
        db["warranty_history"]
        .join(db["basic_services"], "part_id", "left_semi")
        .withColumnsRenamed({"service_date": "after", "expiration_date": "until"})
    )
