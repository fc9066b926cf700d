"""Expand visits into service lines, one per task required by the visit's service type."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, inline, struct

from servicebay.operators.joins import (
    broadcast_if_small,
    is_small,
    look_up,
    look_up_salted,
)
from servicebay.sources.schema import PLATE
from servicebay.sources.scratch import materialize
from servicebay.sources.tables import Source, Tables, open_tables

REPAIR = "Repair"
MAINTENANCE = "Maintenance"

RECIPE_KEY = ["maker", "model", "service_type"]

# Recipes expand every repair for every model, so they are larger than their source catalog files.
RECIPE_FANOUT = 32

_VEHICLE = "_vehicle"


def build_repair_recipes(db: Tables) -> DataFrame:
    """Return one row per model and repair plan entry, with the task's hours, rate and part."""
    entries = db["service_types"].select(
        col("derived_type").alias("service_type"), explode("repair_tasks").alias("task")
    )
    return entries.join(_get_tasks(db), "task")


def maintenance_plans(db: Tables) -> DataFrame:
    """Return one row per maintenance plan, with its `service_type` and `base_type`."""
    return db["service_types"].select(
        col("derived_type").alias("service_type"),
        "base_type",
        inline("maintenance_plans"),
    )


def recipes(db: Tables) -> DataFrame:
    """Return the task lines for each maker, model and service type, preserving duplicate tasks."""
    entries = maintenance_plans(db).select(*RECIPE_KEY, explode("tasks").alias("task"))
    return build_repair_recipes(db).unionByName(
        entries.join(_get_tasks(db), ["task", "maker", "model"])
    )


def with_parts(db: Tables, df: DataFrame) -> DataFrame:
    """Inner join the part catalog on `part_id`, adding name, maker, price and warranty term."""
    column_mapping = {"id": "part_id", "name": "part_name", "maker": "part_maker"}
    return look_up(df, db["part_catalog"].withColumnsRenamed(column_mapping), "part_id")


def aggregate_recipe_totals(recipe_lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate to one row per recipe with its `line_count` and `hours`.

    Jobs that only need totals join visits to this result to avoid expanding them into lines.
    """
    return recipe_lines.groupBy(RECIPE_KEY).agg(
        count("*").alias("line_count"),
        F.sum("required_hours").alias("hours"),
        *extra_aggs,
    )


def get_vehicle_models(db: Tables) -> DataFrame:
    return db["vehicles"].select(PLATE, "maker", "model")


def with_vehicle(
    db: Tables, visits: DataFrame, vehicles: DataFrame, how: str
) -> DataFrame:
    """Join visits from `db` to `vehicles`, which must have one row per license plate.

    This is the only large join in most jobs. In a named database, both tables are bucketed by
    plate, so no shuffle is needed. The bucketed join requires all visits in `db`, so jobs that
    need a subset should filter with `Tables.narrowed` first.
    """
    if _VEHICLE in visits.columns:
        vehicle_cols = [
            f"{_VEHICLE}.{name}" for name in vehicles.columns if name != PLATE
        ]
        return visits.select("*", *vehicle_cols).drop(_VEHICLE)
    if (
        bucketed_history := db.bucketed("service_history")
    ) and visits is bucketed_history.rows:
        return bucketed_history.look_up(vehicles, how)
    return look_up_salted(visits, vehicles, PLATE, how, keys=db["service_history"])


def joined_once(
    db: Tables, of_visits: Sequence[str], of_vehicles: Sequence[str]
) -> Tables:
    """Return tables with the inner `with_vehicle` join materialized for the selected columns.

    Jobs that start with this join then share a single shuffle. If the service history is bucketed
    or small, there is no shuffle worth sharing and `db` is returned unchanged.
    """
    visits = db["service_history"]
    vehicles = db["vehicles"]
    if db.bucketed("service_history") or is_small(visits):
        return db
    vehicle_structs = vehicles.select(PLATE, struct(*of_vehicles).alias(_VEHICLE))
    joined = with_vehicle(
        db, visits.select(PLATE, *of_visits), vehicle_structs, "inner"
    )
    return db.replacing(service_history=materialize(joined.drop(PLATE)))


def with_recipe(
    visits: DataFrame, recipe_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join visits that already have vehicle columns to recipes on maker, model and service type."""
    return look_up_salted(
        visits, broadcast_if_small(recipe_df, RECIPE_FANOUT), RECIPE_KEY, how
    )


def apply_recipes(
    db: Tables, visits: DataFrame, recipe_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join visits from `db` to their vehicles, then to recipes on maker, model and service type."""
    return with_recipe(
        with_vehicle(db, visits, get_vehicle_models(db), how), recipe_df, how
    )


def expand_visits_to_lines(db: Tables, visits: DataFrame) -> DataFrame:
    """Expand visits from `db` into lines, dropping those with no known vehicle, type or task."""
    return apply_recipes(db, visits, recipes(db))


def compute_visit_hours(db: Tables, visits: DataFrame) -> DataFrame:
    """Add `line_count` and `hours` to visits from `db`, dropping those with no service lines."""
    return apply_recipes(db, visits, aggregate_recipe_totals(recipes(db)))


def get_service_types_by_base_type(db: Tables, base_type: str) -> DataFrame:
    """Return the service types that belong to `base_type`, as a single `service_type` column."""
    service_types = db["service_types"].where(col("base_type") == base_type)
    return service_types.select(col("derived_type").alias("service_type"))


def restrict_visits_to_base_type(db: Tables, base_type: str) -> Tables:
    """Return the tables with `service_history` filtered to visits of `base_type`."""
    service_types = get_service_types_by_base_type(db, base_type)
    return db.narrowed(
        "service_history",
        lambda visits: visits.join(service_types, "service_type", "left_semi"),
    )


def get_visits_by_base_type(db: Tables, base_type: str) -> DataFrame:
    """Return the visits whose service type belongs to `base_type`."""
    return restrict_visits_to_base_type(db, base_type)["service_history"]


def service_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per task of each visit, with its hours, labor class, part and quantity."""
    db = open_tables(spark, source)
    return expand_visits_to_lines(db, db["service_history"]).select(
        col("id").alias("service_id"),
        PLATE,
        "service_date",
        "service_type",
        "task",
        "labor_charge_type",
        "required_hours",
        "part_id",
        "quantity",
    )


def _get_tasks(db: Tables) -> DataFrame:
    return db["basic_services"].withColumnRenamed("name", "task")
