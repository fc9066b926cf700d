"""Queries on inventory and part orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    format_string,
    isnotnull,
    isnull,
    lit,
    when,
)

from servicebay.functions.dates import truncate_to_month
from servicebay.operators.joins import look_up_salted, not_in
from servicebay.plans.reports.parts import get_center_stock
from servicebay.sources.schema import CENTER
from servicebay.sources.tables import Source, open_tables


def low_stock(spark: SparkSession, source: Source) -> DataFrame:
    """Return inventory rows that are out of stock, or at or below their minimum threshold."""
    quantity = col("current_quantity")
    threshold = col("minimum_inventory_threshold")
    understocked = open_tables(spark, source)["stock_levels"].where(
        (quantity < 1) | (quantity <= threshold)
    )
    return understocked.select("site_id", "part_id", quantity, threshold)


def deliverable_stock(spark: SparkSession, source: Source) -> DataFrame:
    """Return the parts each site delivers, with the delivery window in business days."""
    deliverable = open_tables(spark, source)["stock_levels"].where(
        isnotnull("delivery_window")
    )
    return deliverable.select("site_id", "part_id", "delivery_window")


def stock_values(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the total and above-threshold stock value per center and part, at list price."""
    quantity = col("current_quantity").cast("bigint")
    price = col("price")
    surplus = quantity - col("minimum_inventory_threshold")
    return get_center_stock(open_tables(spark, source)).select(
        CENTER,
        "part_id",
        (quantity * price).alias("value"),
        (when(surplus < 0, 0).otherwise(surplus) * price).alias("surplus_value"),
    )


def order_book(spark: SparkSession, source: Source) -> DataFrame:
    """Return every order with its promised and actual lead time in days."""
    return open_tables(spark, source)["part_orders"].select(
        col("id").alias("order_id"),
        "part_name",
        col("quantity").alias("units"),
        datediff("expected_delivery_date", "order_placement_date").alias(
            "promised_days"
        ),
        datediff("actual_delivery_date", "order_placement_date").alias("actual_days"),
    )


def order_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate deduplicated orders into one row: count, total units and latest order date."""
    return (
        open_tables(spark, source)
        .without_repeats("part_orders")
        .agg(
            count("*").alias("orders"),
            F.sum("quantity").alias("units"),
            F.max("order_placement_date").alias("last_placed"),
        )
    )


def units_ordered(spark: SparkSession, source: Source) -> DataFrame:
    """Sum the units ordered per part after deduplicating orders."""
    orders = open_tables(spark, source).without_repeats("part_orders")
    return orders.groupBy("maker", "part_name").agg(F.sum("quantity").alias("units"))


def avg_order_size(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the average order quantity per destination site, ignoring null quantities."""
    orders = open_tables(spark, source)["part_orders"]
    return orders.groupBy("destination_id").agg(avg("quantity").alias("average_units"))


def avg_monthly_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the average monthly order count per source site, excluding months with no orders."""
    return (
        open_tables(spark, source)["part_orders"]
        .groupBy("source_id", truncate_to_month("order_placement_date"))
        .count()
        .groupBy("source_id")
        .agg(avg("count").alias("average_orders"))
    )


def monthly_late_share(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the fraction of delivered orders that arrived late, by order placement month."""
    is_late = col("actual_delivery_date") > col("expected_delivery_date")
    return (
        open_tables(spark, source)["part_orders"]
        .groupBy(truncate_to_month("order_placement_date").alias("month"))
        .agg(avg(is_late.cast("int")).alias("late_share"))
    )


def order_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order with the ID and price of every catalog part matching on maker and name."""
    db = open_tables(spark, source)
    catalog = db["part_catalog"].withColumnsRenamed(
        {"id": "part_id", "name": "part_name"}
    )
    priced_orders = db["part_orders"].join(catalog, ["maker", "part_name"])
    return priced_orders.select("id", "part_id", "quantity", "price")


def center_transfers(spark: SparkSession, source: Source) -> DataFrame:
    """Return center-to-center orders with the sender and receiver names."""
    db = open_tables(spark, source)
    centers = db["sites"].where(col("kind") == "center").select("id", "name")
    orders_with_sender = look_up_salted(
        db["part_orders"], centers.toDF("source_id", "sender"), "source_id"
    )
    receivers = centers.toDF("destination_id", "receiver")
    transfers = look_up_salted(
        orders_with_sender, receivers, "destination_id", keys=db["part_orders"]
    )
    return transfers.select("id", "sender", "receiver", "part_name", "quantity")


def trading_partners(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct source and destination pairs across all orders."""
    orders = open_tables(spark, source)["part_orders"]
    return orders.select("source_id", "destination_id").distinct()


def active_sources(spark: SparkSession, source: Source) -> DataFrame:
    """Return sites that are the source of at least one order."""
    db = open_tables(spark, source)
    source_ids = db["part_orders"].select(col("source_id").alias("id")).distinct()
    return db["sites"].join(source_ids, "id", "left_semi").select("id", "kind", "name")


def dead_stock(spark: SparkSession, source: Source) -> DataFrame:
    """Return stock rows for parts that no task uses. A null `part_id` does not count as unused."""
    db = open_tables(spark, source)
    used_part_ids = db["basic_services"].select("part_id").where(isnotnull("part_id"))
    return not_in(db["stock_levels"], used_part_ids).select(
        "site_id", "part_id", "current_quantity"
    )


def order_reminders(spark: SparkSession, source: Source) -> DataFrame:
    """Build a reminder message for the source site of each undelivered order."""
    message_cols = ["id", "quantity", "part_name", "expected_delivery_date"]
    values = [coalesce(col(name).cast("string"), lit("?")) for name in message_cols]
    reminder = format_string("Order %s for %s x %s is due on %s.", *values)
    pending_orders = open_tables(spark, source)["part_orders"].where(
        isnull("actual_delivery_date")
    )
    return pending_orders.select("source_id", reminder.alias("reminder"))
