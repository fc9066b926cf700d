"""Workload reports for service centers and mechanics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from servicebay.functions.dates import truncate_to_week
from servicebay.operators.joins import look_up, shared
from servicebay.operators.ranking import highest
from servicebay.plans.workshop.lines import compute_visit_hours
from servicebay.sources.schema import CENTER, PLATE
from servicebay.sources.tables import Source, Tables, open_tables

TOTAL_HOURS = "total_service_hours"


def top_mechanics(spark: SparkSession, source: Source) -> DataFrame:
    """Return mechanics whose total task hours equal the maximum at any center, not just their own."""
    totals = _sum_mechanic_hours(open_tables(spark, source))
    max_hours = totals.groupBy(CENTER).agg(F.max(TOTAL_HOURS).alias(TOTAL_HOURS))
    top_totals = look_up(
        totals, max_hours.drop(CENTER).distinct(), TOTAL_HOURS, "left_semi"
    )
    return top_totals.select(totals.columns)


def top_mechanics_own_center(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mechanics with the most task hours within each center, including ties."""
    return highest(
        _sum_mechanic_hours(open_tables(spark, source)), TOTAL_HOURS, by=[CENTER]
    )


def avg_daily_visits(spark: SparkSession, source: Source) -> DataFrame:
    """Return the average number of vehicles serviced per active day at each center."""
    return (
        open_tables(spark, source)["service_history"]
        .groupBy(CENTER, "service_date")
        .agg(count(PLATE).alias("vehicles"))
        .groupBy(CENTER)
        .agg(avg("vehicles").alias("average_daily_car_count"))
    )


def avg_weekly_hours(spark: SparkSession, source: Source) -> DataFrame:
    """Return the average task hours per active week (Monday to Sunday) by mechanic name."""
    db = open_tables(spark, source)
    return (
        compute_visit_hours(db, db["service_history"])
        .groupBy("mechanic_name", truncate_to_week("service_date"))
        .agg(F.sum("hours").alias("hours"))
        .groupBy("mechanic_name")
        .agg(avg("hours").alias("average_weekly_service_hours"))
    )


def _sum_mechanic_hours(db: Tables) -> DataFrame:
    """Sum task hours per center and mechanic.

    Totals are rounded to nine decimals so ties don't depend on floating-point summation order.
    """
    return shared(
        compute_visit_hours(db, db["service_history"])
        .groupBy(CENTER, col("mechanic_name").alias("name"))
        .agg(F.round(F.sum("hours"), 9).alias(TOTAL_HOURS))
    )
