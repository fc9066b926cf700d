"""Queries on vehicles and their warranties."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
)

from servicebay.functions.dates import months_later
from servicebay.operators.joins import look_up_salted, with_membership
from servicebay.operators.ranking import highest, lowest
from servicebay.operators.spans import collect_spans, covers, merge_spans
from servicebay.plans.quality.rulebook import EARLIEST_YEAR
from servicebay.plans.reports.owners import NEVER_SERVICED
from servicebay.plans.reports.vehicles import WARRANTY_REPORT_END
from servicebay.plans.workshop.lines import REPAIR, get_visits_by_base_type, with_parts
from servicebay.sources.schema import PLATE, WARRANTY_HISTORY
from servicebay.sources.tables import Source, open_tables

VEHICLE_COLUMNS = [PLATE, "maker", "model"]


def unserviced_vehicles(spark: SparkSession, source: Source) -> DataFrame:
    """Return vehicles marked as never serviced."""
    vehicles = open_tables(spark, source)["vehicles"]
    unserviced = vehicles.where(col("latest_service_type") == NEVER_SERVICED)
    return unserviced.select(*VEHICLE_COLUMNS, "purchase_date")


def repaired_vehicles(spark: SparkSession, source: Source) -> DataFrame:
    """Return vehicles with at least one repair, one row per vehicle."""
    db = open_tables(spark, source)
    repaired_plates = get_visits_by_base_type(db, REPAIR).select(PLATE).distinct()
    return (
        db["vehicles"].join(repaired_plates, PLATE, "left_semi").select(VEHICLE_COLUMNS)
    )


def repair_records(spark: SparkSession, source: Source) -> DataFrame:
    """Return parallel arrays of repair type, visit count and latest date (if known) per plate.

    The arrays have one element per repair type, so their size is bounded by the catalog.
    """
    field_aliases = {
        "service_type": "repairs",
        "visits": "visit_counts",
        "last_date": "last_dates",
    }
    return (
        get_visits_by_base_type(open_tables(spark, source), REPAIR)
        .groupBy(PLATE, "service_type")
        .agg(count("*").alias("visits"), F.max("service_date").alias("last_date"))
        .groupBy(PLATE)
        .agg(sort_array(collect_list(struct(*field_aliases))).alias("entries"))
        .select(
            PLATE,
            *(
                col("entries")[field].alias(name)
                for field, name in field_aliases.items()
            )
        )
    )


def high_mileage_vehicles(spark: SparkSession, source: Source) -> DataFrame:
    """Return vehicles with above-average mileage."""
    vehicles = open_tables(spark, source)["vehicles"]
    mileage = col("last_recorded_mileage")
    return vehicles.where(mileage > vehicles.agg(avg(mileage)).scalar()).select(
        *VEHICLE_COLUMNS, mileage
    )


def veteran_vehicles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the oldest vehicles per maker, breaking ties by highest mileage.

    Years before 1886, when the first automobile was built, are treated as typos and excluded.
    """
    vehicles = open_tables(spark, source)["vehicles"]
    valid_vehicles = vehicles.where(col("manufacture_year") >= EARLIEST_YEAR)
    oldest = lowest(valid_vehicles, "manufacture_year", by=["maker"])
    top_ranked = highest(oldest, "last_recorded_mileage", by=["maker"])
    return top_ranked.select(
        *VEHICLE_COLUMNS, "manufacture_year", "last_recorded_mileage"
    )


def vehicle_owners(spark: SparkSession, source: Source) -> DataFrame:
    """Return every vehicle with its owner's name and phone, or nulls if the owner is unknown."""
    db = open_tables(spark, source)
    owners = db["customers"].select(
        col("id").alias("customer_id"), "name", "phone_number"
    )
    vehicles_with_owner = look_up_salted(db["vehicles"], owners, "customer_id", "left")
    return vehicles_with_owner.select(PLATE, *owners.columns)


def vehicle_warranty_status(spark: SparkSession, source: Source) -> DataFrame:
    """Flag whether each vehicle has ever had a warranty registered."""
    db = open_tables(spark, source)
    warranty_plates = db["warranty_history"].select(PLATE)
    return with_membership(
        db["vehicles"].select(VEHICLE_COLUMNS), warranty_plates, "has_warranty"
    )


def visits_under_warranty(spark: SparkSession, source: Source) -> DataFrame:
    """Return visits made while the vehicle had an active warranty on any part."""
    db = open_tables(spark, source)
    periods = db["warranty_history"].withColumnsRenamed(
        {"service_date": "after", "expiration_date": "until"}
    )
    merged_periods = (
        merge_spans(periods, [PLATE]).groupBy(PLATE).agg(collect_spans().alias("spans"))
    )
    return (
        look_up_salted(db["service_history"], merged_periods, PLATE)
        .where(covers(col("spans"), col("service_date")))
        .select("id", PLATE, "service_date")
    )


def running_warranties(
    spark: SparkSession,
    source: Source,
    *,
    end_date: date = WARRANTY_REPORT_END,
    months: int = 1
) -> DataFrame:
    """Return warranties active in the `months` months before `end_date`, with the owner's ID.

    Warranties with no matching vehicle are excluded.
    """
    db = open_tables(spark, source)
    end = lit(end_date)
    is_active = (col("service_date") < end) & (
        col("expiration_date") >= add_months(end, -months)
    )
    owners = db["vehicles"].select(PLATE, "customer_id")
    active_warranties = look_up_salted(
        db["warranty_history"].where(is_active), owners, PLATE
    )
    return active_warranties.select(*WARRANTY_HISTORY.columns, "customer_id")


def warranty_terms(spark: SparkSession, source: Source) -> DataFrame:
    """Return warranties on catalog parts with the expiry date derived from the part's term."""
    db = open_tables(spark, source)
    expiry = months_later(col("service_date"), col("warranty"))
    return with_parts(db, db["warranty_history"]).select(
        *WARRANTY_HISTORY.columns, expiry.alias("expiry_by_term")
    )


def warranty_reminders(spark: SparkSession, source: Source) -> DataFrame:
    """Return warranties with an owner reminder date one calendar month before expiry."""
    return (
        open_tables(spark, source)["warranty_history"]
        .withColumn("remind_on", add_months("expiration_date", -1))
        .where(col("remind_on") > col("service_date"))
    )
