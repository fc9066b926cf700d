"""Queries on visits and bookings."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    datediff,
    isnotnull,
    lit,
)

from servicebay.functions.clock import add_hours
from servicebay.functions.dates import truncate_to_week
from servicebay.functions.parsing import parse_date
from servicebay.operators.joins import shared
from servicebay.operators.ranking import highest, latest_as_of
from servicebay.plans.billing.invoices import INVOICE_CUTOFF
from servicebay.plans.workshop.lines import compute_visit_hours, with_vehicle
from servicebay.sources.requests import parse_requests
from servicebay.sources.schema import CENTER, PLATE
from servicebay.sources.tables import Source, open_tables


def visit_log(spark: SparkSession, source: Source) -> DataFrame:
    """Return all raw visit records with the declared schema applied."""
    return open_tables(spark, source)["service_history"]


def visits_with_vehicle(spark: SparkSession, source: Source) -> DataFrame:
    """Join visits to vehicle details, dropping visits with no matching vehicle."""
    db = open_tables(spark, source)
    vehicles = db["vehicles"].select(PLATE, "maker", "model", "manufacture_year")
    visits = with_vehicle(db, db["service_history"], vehicles, "inner")
    return visits.select("id", "service_date", *vehicles.columns)


def visit_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Build each visit's invoice label from its base type and service type, leaving nulls blank."""
    db = open_tables(spark, source)
    return (
        db["service_history"]
        .join(db["service_types"], col("service_type") == col("derived_type"), "left")
        .select(
            "id", concat_ws("", "base_type", lit(" "), "service_type").alias("label")
        )
    )


def last_visits_as_of(
    spark: SparkSession, source: Source, *, as_of: date = INVOICE_CUTOFF
) -> DataFrame:
    """Return each vehicle's visits from its latest service date on or before `as_of`."""
    visits = open_tables(spark, source)["service_history"]
    latest_visits = latest_as_of(visits, PLATE, "service_date", as_of)
    return latest_visits.select(PLATE, "service_date", "id", "service_type")


def visits_by_type(spark: SparkSession, source: Source) -> DataFrame:
    """Count visits, non-null license plates and non-null mechanic names per service type."""
    return (
        open_tables(spark, source)["service_history"]
        .groupBy("service_type")
        .agg(
            count("*").alias("visits"),
            count(PLATE).alias("with_vehicle"),
            count("mechanic_name").alias("with_mechanic"),
        )
    )


def weekly_visits(spark: SparkSession, source: Source) -> DataFrame:
    """Count visits per center and week, with weeks starting on Monday."""
    return (
        open_tables(spark, source)["service_history"]
        .groupBy(CENTER, truncate_to_week("service_date").alias("week_start"))
        .agg(count("*").alias("visits"))
    )


def month_on_month_visits(
    spark: SparkSession, source: Source, *, end_date: date = INVOICE_CUTOFF
) -> DataFrame:
    """Count visits per center for the month ending on `end_date`, the prior month and all time."""

    def count_visits_in_month(months_ago: int) -> Column:
        start, end = (
            add_months(lit(end_date), -months)
            for months in (months_ago + 1, months_ago)
        )
        return count_if((col("service_date") > start) & (col("service_date") <= end))

    return (
        open_tables(spark, source)["service_history"]
        .groupBy(CENTER)
        .agg(
            count_visits_in_month(0).alias("last_month"),
            count_visits_in_month(1).alias("month_before"),
            count("*").alias("all_time"),
        )
    )


def customer_lifetimes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first and last visit date for each customer."""
    return (
        open_tables(spark, source)["service_history"]
        .groupBy("customer_id")
        .agg(
            F.min("service_date").alias("first_visit"),
            F.max("service_date").alias("last_visit"),
        )
    )


def busiest_days(spark: SparkSession, source: Source) -> DataFrame:
    """Return the dates with the most visits across all centers, including ties."""
    dated_visits = open_tables(spark, source)["service_history"].where(
        isnotnull("service_date")
    )
    daily_counts = dated_visits.groupBy("service_date").agg(count("*").alias("visits"))
    return highest(shared(daily_counts), "visits")


def best_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the customers with the most visits at each center, including ties."""
    billed_visits = open_tables(spark, source)["service_history"].where(
        isnotnull("customer_id")
    )
    visit_counts = billed_visits.groupBy(CENTER, "customer_id").agg(
        count("*").alias("visits")
    )
    return highest(shared(visit_counts), "visits", by=[CENTER])


def center_shares(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each center's visit count, share of total visits and ratio to the center average.

    Only service centers with at least one visit are included.
    """
    db = open_tables(spark, source)
    visit_counts = db["service_history"].groupBy(CENTER).agg(count("*").alias("visits"))
    center_counts = shared(
        visit_counts.join(db.site_ids("center", alias=CENTER), CENTER)
    )
    return center_counts.withColumns(
        {
            "share": col("visits") / center_counts.agg(F.sum("visits")).scalar(),
            "versus_average": col("visits") / center_counts.agg(avg("visits")).scalar(),
        }
    )


def booking_lead_times(spark: SparkSession, source: Source) -> DataFrame:
    """Count bookings by lead time in days (negative if backdated, null if the date is unknown)."""
    requests = open_tables(spark, source)["write_requests"]
    lead_days = datediff(
        parse_date(col("visit.service_date")), col("sent_at").cast("date")
    )
    return (
        requests.where(col("kind") == "book_visit")
        .groupBy(lead_days.alias("days_ahead"))
        .agg(count_distinct("request_id").alias("bookings"))
    )


def requested_start_times(spark: SparkSession, source: Source) -> DataFrame:
    """Count bookings by requested start time, normalized across input formats."""
    bookings = parse_requests(
        open_tables(spark, source)["write_requests"], "book_visit"
    )
    return bookings.groupBy("starting_time").agg(count("*").alias("bookings"))


def pickup_times(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the vehicle pickup time for each booking with known tasks."""
    db = open_tables(spark, source)
    pickup_time = add_hours(col("starting_time"), col("hours"))
    bookings = shared(parse_requests(db["write_requests"], "book_visit"))
    return compute_visit_hours(db.replacing(service_history=bookings), bookings).select(
        "request_id", "starting_time", "hours", pickup_time.alias("pickup_time")
    )
