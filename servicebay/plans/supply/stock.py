"""Reorder recommendations and stock movements for service centers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    greatest,
    isnull,
    lit,
    struct,
    when,
)

from servicebay.functions.dates import truncate_to_month
from servicebay.functions.logic import all_not_null, zero_if_null
from servicebay.operators.joins import (
    broadcast_if_small,
    look_up,
    estimate_task_count,
    union_all,
)
from servicebay.plans.reports.parts import (
    get_center_stock,
    get_distributor_delivery_windows,
)
from servicebay.plans.workshop.lines import (
    RECIPE_KEY,
    recipes,
    get_vehicle_models,
    with_parts,
    with_recipe,
    with_vehicle,
)
from servicebay.sources.schema import CENTER, DELAYED, PENDING, PLATE
from servicebay.sources.tables import Source, open_tables

# Orders reference parts by maker and name rather than by ID.
STOCK_ITEM_KEY = [CENTER, "maker", "part_name"]

# Input size that yields about a million ledger rows, which one task aggregates and sorts in memory.
LEDGER_TASK_BYTES = 6 << 20


def reorder_list(spark: SparkSession, source: Source) -> DataFrame:
    """Recommend an order from the fastest distributor for each item below its reorder threshold.

    Open orders count as stock. Duplicate stock records resolve to the most conservative values.
    """
    db = open_tables(spark, source)
    low_stock = (
        get_center_stock(db)
        .groupBy(*STOCK_ITEM_KEY, "part_id")
        .agg(
            F.min("current_quantity").alias("current_quantity"),
            F.max("minimum_inventory_threshold").cast("bigint").alias("threshold"),
            F.max("minimum_order_quantity").alias("minimum_order"),
        )
        .where(col("current_quantity") < col("threshold"))
    )
    is_open = col("order_status").isin(PENDING, DELAYED) & isnull(
        "actual_delivery_date"
    )
    on_order = (
        db.without_repeats("part_orders")
        .where(is_open & (col("quantity") > 0))
        .withColumnRenamed("destination_id", CENTER)
        .groupBy(STOCK_ITEM_KEY)
        .agg(F.sum("quantity").alias("on_order"))
    )
    best_offer = F.min(struct("delivery_window", "distributor_id"))
    best_offers = (
        get_distributor_delivery_windows(db)
        .groupBy("part_id")
        .agg(best_offer.alias("offer"))
    )
    shortfalls = (
        look_up(low_stock, on_order, STOCK_ITEM_KEY, "left")
        .withColumn("on_order", zero_if_null("on_order"))
        .withColumn(
            "shortfall", col("threshold") - col("current_quantity") - col("on_order")
        )
        .where(col("shortfall") > 0)
    )
    return look_up(
        shortfalls, broadcast_if_small(best_offers), "part_id", "left"
    ).select(
        CENTER,
        "part_id",
        "current_quantity",
        "on_order",
        "shortfall",
        greatest("shortfall", "minimum_order").alias("order_quantity"),
        "offer.distributor_id",
    )


def stock_movements(spark: SparkSession, source: Source) -> DataFrame:
    """Build a monthly ledger of units received, shipped and used per center, with a running net.

    Orders and visits are pre-aggregated by month, so rows per center are bounded by the catalog
    size and the number of months. They are expanded into lines only after repartitioning by
    center, so the expanded rows are never shuffled.
    """
    db = open_tables(spark, source)
    quantity = col("quantity")
    amount = col("amount")
    movement_sites = create_map(
        lit("received"), "destination_id", lit("shipped"), "source_id"
    )
    transfers = (
        db.without_repeats("part_orders")
        .where(quantity > 0)
        .select(
            explode(movement_sites).alias("movement", CENTER),
            "maker",
            col("part_name").alias("ordered_part"),
            truncate_to_month("actual_delivery_date").alias("month"),
            quantity,
        )
        .groupBy(CENTER, "month", "movement", "maker", "ordered_part")
        .agg(F.sum(quantity).alias("amount"))
    )
    visit_counts = (
        with_vehicle(
            db,
            db.without_repeats("service_history", PLATE),
            get_vehicle_models(db),
            "inner",
        )
        .groupBy(CENTER, truncate_to_month("service_date").alias("month"), *RECIPE_KEY)
        .agg(count("*").alias("amount"), lit("used").alias("movement"))
    )
    counts = union_all([transfers, visit_counts]).where(all_not_null([CENTER, "month"]))
    counts = counts.repartition(estimate_task_count(counts, LEDGER_TASK_BYTES), CENTER)
    recipe_parts = with_parts(db, recipes(db)).where(quantity > 0)
    is_usage = col("movement") == "used"
    movements = with_recipe(counts, recipe_parts, "left").select(
        "movement",
        CENTER,
        when(is_usage, col("part_maker")).otherwise(col("maker")).alias("maker"),
        when(is_usage, col("part_name"))
        .otherwise(col("ordered_part"))
        .alias("part_name"),
        "month",
        when(is_usage, amount * quantity).otherwise(amount).alias("quantity"),
    )
    quantity_aggs = [
        zero_if_null(F.sum(when(col("movement") == movement, quantity))).alias(movement)
        for movement in ("received", "shipped", "used")
    ]
    net = col("received") - col("shipped") - col("used")
    return (
        movements.where(all_not_null(STOCK_ITEM_KEY))
        .groupBy(*STOCK_ITEM_KEY, "month")
        .agg(*quantity_aggs)
        .join(db.site_ids("center", alias=CENTER), CENTER)
        .withColumn(
            "running_net",
            F.sum(net).over(Window.partitionBy(STOCK_ITEM_KEY).orderBy("month")),
        )
    )
