"""Queries on customers and employees."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    lit,
    nullif,
    regexp_extract_all,
    regexp_like,
    when,
)

from servicebay.functions import patterns
from servicebay.functions.logic import all_null
from servicebay.plans.workshop.lines import compute_visit_hours
from servicebay.sources.schema import CENTER, PLATE
from servicebay.sources.tables import Source, open_tables


def contact_directory(spark: SparkSession, source: Source) -> DataFrame:
    """Union employee and customer contact details. Anyone in both tables appears twice."""
    db = open_tables(spark, source)
    contact_cols = ["name", "email_address", "phone_number", CENTER]
    employees = db["employees"].select(lit("employee").alias("relation"), *contact_cols)
    return employees.unionByName(
        db["customers"].select(lit("customer").alias("relation"), *contact_cols)
    )


def customer_channels(spark: SparkSession, source: Source) -> DataFrame:
    """Flag whether each customer's email and phone look valid, and the email contains their name.

    Any name token of three or more consecutive ASCII letters can match. A flag is null when it
    cannot be determined.
    """
    name_alternation = array_join(
        regexp_extract_all("name", lit("[A-Za-z]{3,}"), 0), "|"
    )
    name_pattern = concat(lit("(?i)"), nullif(name_alternation, lit("")))
    return open_tables(spark, source)["customers"].select(
        "id",
        patterns.contains(col("email_address"), patterns.EMAIL).alias("by_email"),
        patterns.contains(col("phone_number"), patterns.PHONE).alias("by_phone"),
        regexp_like("email_address", name_pattern).alias("email_is_personal"),
    )


def unreachable_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Return customers whose email address and phone number are both null."""
    customers = open_tables(spark, source)["customers"]
    unreachable = customers.where(all_null(["email_address", "phone_number"]))
    return unreachable.select("id", "name", "address")


def idle_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Return customers who have never been billed for a visit."""
    db = open_tables(spark, source)
    billed_ids = db["service_history"].select(col("customer_id").alias("id")).distinct()
    return (
        db["customers"].join(billed_ids, "id", "left_anti").select("id", "name", CENTER)
    )


def pay_bands(
    spark: SparkSession, source: Source, *, senior_rate: int = 40
) -> DataFrame:
    """Assign each employee the first matching pay band: unknown, salaried, senior or junior."""
    pay = col("compensation")
    frequency = col("payroll_frequency")
    band = (
        when(pay.isNull() | (pay < 0), "unknown")
        .when(frequency == "monthly", "salaried")
        .when(
            frequency == "hourly",
            when(pay >= senior_rate, "senior").otherwise("junior"),
        )
        .otherwise("unknown")
    )
    return open_tables(spark, source)["employees"].select(
        "id", "role", band.alias("pay_band")
    )


def timesheets(spark: SparkSession, source: Source) -> DataFrame:
    """Sum task time per mechanic and day, split into whole hours and remaining minutes.

    Visits are deduplicated, as they are for payroll.
    """
    db = open_tables(spark, source)
    whole_hours = F.sum("hours").cast("bigint")
    return (
        compute_visit_hours(db, db.without_repeats("service_history", PLATE))
        .groupBy(CENTER, "mechanic_name", "service_date")
        .agg(
            whole_hours.alias("hours"),
            ((F.sum("hours") - whole_hours) * 60).alias("minutes"),
        )
    )
