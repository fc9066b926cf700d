"""Vehicle reports: most repaired models, average service mileage and warranty repairs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    array_contains,
    arrays_overlap,
    avg,
    col,
    collect_set,
    count,
    count_if,
    isnotnull,
    lit,
)

from servicebay.functions.dates import truncate_to_month
from servicebay.functions.logic import is_true
from servicebay.operators.joins import look_up_salted, shared
from servicebay.operators.ranking import highest
from servicebay.plans.workshop.coverage import with_covered_parts
from servicebay.plans.workshop.lines import (
    RECIPE_KEY,
    REPAIR,
    apply_recipes,
    restrict_visits_to_base_type,
    recipes,
    build_repair_recipes,
    get_vehicle_models,
    get_visits_by_base_type,
    with_recipe,
    with_vehicle,
)
from servicebay.sources.schema import CENTER, PLATE
from servicebay.sources.tables import Source, Tables, open_tables

WARRANTY_REPORT_END = date(2016, 11, 6)


def most_repaired_models(
    spark: SparkSession, source: Source, *, base_type: str = REPAIR
) -> DataFrame:
    """Return the maker and model with the most visits of `base_type`, including ties."""
    db = restrict_visits_to_base_type(open_tables(spark, source), base_type)
    visit_counts = (
        with_vehicle(db, db["service_history"], get_vehicle_models(db), "inner")
        .groupBy("maker", "model")
        .agg(count("model").alias("highest_car_count"))
    )
    return highest(shared(visit_counts), "highest_car_count")


def avg_mileage_by_service(spark: SparkSession, source: Source) -> DataFrame:
    """Return the average vehicle mileage per service type across all centers."""
    return _compute_avg_mileage(open_tables(spark, source))


def avg_mileage_by_center(spark: SparkSession, source: Source) -> DataFrame:
    """Return the average vehicle mileage per center and service type."""
    return _compute_avg_mileage(open_tables(spark, source), CENTER)


def warrantied_repairs(
    spark: SparkSession,
    source: Source,
    *,
    end_date: date = WARRANTY_REPORT_END,
    months: int = 1,
    base_type: str = REPAIR,
) -> DataFrame:
    """Return repairs that issued a part warranty active within `months` months before `end_date`."""
    db = open_tables(spark, source)
    join_keys = [PLATE, "service_date"]
    is_before_end = col("service_date") < lit(end_date)
    is_unexpired = col("expiration_date") >= add_months(lit(end_date), -months)
    warranties = db["warranty_history"].where(is_before_end & is_unexpired)
    # Few warranties qualify, so filter visits by plate and date before expanding them into lines.
    issued = (
        warranties.join(db["basic_services"], "part_id", "left_semi")
        .groupBy(join_keys)
        .agg(collect_set("part_id").alias("warrantied_parts"))
    )
    repairs = look_up_salted(
        get_visits_by_base_type(db, base_type).where(is_before_end), issued, join_keys
    )
    return (
        apply_recipes(db, repairs, build_repair_recipes(db))
        .where(array_contains("warrantied_parts", col("part_id")))
        .select(*join_keys, "part_id")
        .distinct()
    )


def warrantied_repairs_monthly(spark: SparkSession, source: Source) -> DataFrame:
    """Count repair visits per center and month, and those using a part under the vehicle's warranty."""
    dated_db = open_tables(spark, source).where(
        "service_history", isnotnull("service_date")
    )
    db = restrict_visits_to_base_type(dated_db, REPAIR)
    repairs = db.without_repeats("service_history")
    recipe_parts = (
        recipes(db).groupBy(RECIPE_KEY).agg(collect_set("part_id").alias("parts"))
    )
    return (
        with_recipe(with_covered_parts(db, repairs, "left"), recipe_parts, "left")
        .groupBy(CENTER, truncate_to_month("service_date").alias("month"))
        .agg(
            count("*").alias("repair_visits"),
            count_if(arrays_overlap("parts", "covered_parts")).alias(
                "warrantied_visits"
            ),
        )
    )


def _compute_avg_mileage(db: Tables, *group_cols: str) -> DataFrame:
    """Average vehicle mileage, weighted by each vehicle's visits of its latest service type.

    Only the last mileage reading is stored for each vehicle.
    """
    readings = db["vehicles"].select(
        PLATE, "latest_service_type", "last_recorded_mileage"
    )
    # A plain equality would become a second join key and force a shuffle even on bucketed tables.
    is_latest_type = is_true(col("service_type") == col("latest_service_type"))
    return (
        with_vehicle(db, db["service_history"], readings, "inner")
        .where(is_latest_type)
        .groupBy(*group_cols, "latest_service_type")
        .agg(avg("last_recorded_mileage").alias("average_recorded_mileage"))
    )
