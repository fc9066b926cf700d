"""Identify vehicles and customer accounts that need follow-up."""

import string

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    datediff,
    explode,
    isnotnull,
    lag,
    length,
    regexp_replace,
    translate,
    trim,
    when,
)

from servicebay.functions.logic import all_not_null, zero_if_null
from servicebay.functions.patterns import contains
from servicebay.operators.graph import connected_components
from servicebay.operators.joins import broadcast_if_small, look_up, look_up_salted
from servicebay.plans.workshop.lines import (
    MAINTENANCE,
    RECIPE_KEY,
    REPAIR,
    maintenance_plans,
    get_visits_by_base_type,
)
from servicebay.sources.schema import PLATE
from servicebay.sources.tables import Source, open_tables


def maintenance_due(spark: SparkSession, source: Source) -> DataFrame:
    """Find vehicles that reached a maintenance package's mileage threshold but never received it."""
    db = open_tables(spark, source)
    join_keys = [PLATE, "service_type"]
    mileage = col("last_recorded_mileage")
    threshold = col("mileage_threshold")
    thresholds = (
        maintenance_plans(db)
        .where((col("base_type") == MAINTENANCE) & (threshold >= 0))
        .groupBy(RECIPE_KEY)
        .agg(F.min(threshold).alias("mileage_threshold"))
    )
    return (
        look_up(db["vehicles"], broadcast_if_small(thresholds), ["maker", "model"])
        .where(mileage >= threshold)
        .join(
            get_visits_by_base_type(db, MAINTENANCE).select(join_keys).distinct(),
            join_keys,
            "left_anti",
        )
        .select(
            *join_keys,
            "customer_id",
            threshold,
            (mileage - threshold).alias("miles_over")
        )
    )


def repeat_repairs(
    spark: SparkSession, source: Source, *, months: int = 1
) -> DataFrame:
    """Find the dates when a vehicle returned for the same repair within `months` calendar months."""
    repair_keys = [PLATE, "service_type"]
    previous_date = lag("service_date").over(
        Window.partitionBy(repair_keys).orderBy("service_date")
    )
    return (
        get_visits_by_base_type(open_tables(spark, source), REPAIR)
        .where(all_not_null([PLATE, "service_date"]))
        .select(*repair_keys, "service_date")
        .distinct()
        .withColumn("previous_date", previous_date)
        .where(col("previous_date") >= add_months("service_date", -months))
        .withColumn("days_between", datediff("service_date", "previous_date"))
    )


def duplicate_customer_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group the accounts that share an email or phone number, directly or transitively.

    Emails are trimmed and ASCII-lowercased; phone numbers are stripped to digits and must have ten.
    Each account is linked only to the lowest account ID per contact, avoiding all-pairs edges.
    """
    customers = open_tables(spark, source)["customers"]
    email = translate(
        trim("email_address"), string.ascii_uppercase, string.ascii_lowercase
    )
    phone = regexp_replace("phone_number", r"\D", "")
    valid_contacts = array(
        when(contains(email, ".@."), email), when(length(phone) == 10, phone)
    )
    contacts = customers.select(
        col("id").alias("a"), explode(valid_contacts).alias("contact")
    )
    contacts = contacts.where(isnotnull("contact"))
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(F.min("a").alias("b"), count("*").alias("holders"))
        .where(col("holders") > 1)
    )
    edges = look_up_salted(contacts, broadcast_if_small(shared_contacts), "contact")
    components = connected_components(edges)
    roots = components.select(col("root").alias("group_id"))
    duplicate_counts = roots.groupBy("group_id").count()
    members = customers.join(components, col("id") == col("node"), "left").select(
        col("id").alias("customer_id"), coalesce("root", "id").alias("group_id")
    )
    return look_up_salted(
        members, duplicate_counts, "group_id", "left", keys=roots
    ).select("customer_id", "group_id", (zero_if_null("count") + 1).alias("group_size"))
