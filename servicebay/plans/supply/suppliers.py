"""Supplier performance metrics and the fastest supply route to each center."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    when,
)

from servicebay.operators.graph import shortest_paths
from servicebay.operators.joins import look_up, shared
from servicebay.operators.ranking import exact_quantile
from servicebay.sources.schema import CENTER
from servicebay.sources.tables import Source, Tables, open_tables


def supplier_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Compute order volume, open orders, on-time rate and lead time for each supplier.

    Timing metrics include only orders that have all three dates and a non-negative lead time.
    """
    db = open_tables(spark, source)
    lead_days = when(isnotnull("expected_delivery_date"), col("lead_days"))
    is_on_time = col("actual_delivery_date") <= col("expected_delivery_date")
    orders = shared(
        _get_orders_with_lead_days(db).select(
            "source_id",
            isnull("actual_delivery_date").alias("is_open"),
            when(lead_days.isNotNull(), is_on_time.cast("int")).alias("on_time"),
            lead_days.alias("lead_days"),
        )
    )
    metrics = orders.groupBy("source_id").agg(
        count("*").alias("order_count"),
        count_if("is_open").alias("open_orders"),
        count("lead_days").alias("measured_orders"),
        avg("on_time").alias("on_time_share"),
        avg("lead_days").alias("mean_lead_days"),
    )
    p90_days = exact_quantile(
        orders, "lead_days", Fraction(9, 10), ["source_id"], "p90_lead_days"
    )
    return (
        db["sites"]
        .select(col("id").alias("source_id"), "kind")
        .join(metrics, "source_id")
        .join(p90_days, "source_id", "left")
    )


def supply_routes(spark: SparkSession, source: Source) -> DataFrame:
    """Find the fastest route from any distributor to each center, possibly via other centers.

    Each edge is weighted by the median lead time of its past deliveries. Ties are broken by fewest
    hops, then by lowest distributor ID. Route columns are null for unreachable centers.
    """
    db = open_tables(spark, source)
    deliveries = (
        _get_orders_with_lead_days(db)
        .where(col("source_id") != col("destination_id"))
        .withColumnsRenamed({"source_id": "node", "destination_id": "next_node"})
    )
    edges = exact_quantile(
        deliveries, "lead_days", Fraction(1, 2), ["node", "next_node"], "length"
    )
    edges = look_up(edges, db.site_ids("center", alias="next_node"), "next_node")
    routes = shortest_paths(db.site_ids("distributor", alias="node"), edges)
    return (
        db.site_ids("center", alias="node")
        .join(routes, "node", "left")
        .select(
            col("node").alias(CENTER),
            col("origin").alias("distributor_id"),
            col("distance").alias("total_days"),
            "hops",
        )
    )


def _get_orders_with_lead_days(db: Tables) -> DataFrame:
    """Deduplicate orders and add `lead_days`: days from placement to delivery, null if negative."""
    days = datediff("actual_delivery_date", "order_placement_date")
    return db.without_repeats("part_orders").withColumn(
        "lead_days", when(days >= 0, days)
    )
