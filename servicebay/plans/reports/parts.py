"""Reports on part usage, inventory levels and suppliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct

from servicebay.operators.joins import look_up, look_up_salted, shared
from servicebay.operators.ranking import highest
from servicebay.plans.workshop.lines import apply_recipes, recipes, with_parts
from servicebay.sources.schema import CENTER
from servicebay.sources.tables import Source, Tables, open_tables


def get_center_stock(db: Tables) -> DataFrame:
    """Return center stock rows for catalog parts, with `maker` and `part_name` from the catalog."""
    stock = db["stock_levels"].drop("maker").withColumnRenamed("site_id", CENTER)
    stock = look_up_salted(
        stock, db.site_ids("center", alias=CENTER), CENTER, "left_semi"
    )
    return with_parts(db, stock).withColumnRenamed("part_maker", "maker")


def get_distributor_delivery_windows(db: Tables) -> DataFrame:
    """Return the minimum `delivery_window` per part and distributor."""
    distributors = db["sites"].where(col("kind") == "distributor")
    names = distributors.select("id", "name").toDF("site_id", "distributor_name")
    return (
        look_up_salted(
            db["stock_levels"].where(col("delivery_window") >= 0), names, "site_id"
        )
        .groupBy("part_id", col("site_id").alias("distributor_id"), "distributor_name")
        .agg(F.min("delivery_window").alias("delivery_window"))
    )


def most_used_parts(
    spark: SparkSession, source: Source, *, center_id: str | None = None
) -> DataFrame:
    """Return the parts that appear on the most service lines per center, including ties.

    Pass `center_id` to filter to a single center.
    """
    center_filter = isnotnull(CENTER) if center_id is None else col(CENTER) == center_id
    db = open_tables(spark, source).where("service_history", center_filter)
    usage = (
        apply_recipes(db, db["service_history"], with_parts(db, recipes(db)))
        .groupBy(CENTER, "part_name", col("part_maker").alias("maker"))
        .agg(count("part_name").alias("highest_car_count"))
    )
    return highest(shared(usage), "highest_car_count", by=[CENTER])


def best_stock_source(
    spark: SparkSession, source: Source, *, part_name: str | None = None
) -> DataFrame:
    """Return the center stock with the shortest delivery window for each part name.

    Ties are broken by highest quantity. Pass `part_name` to filter to a single part name.
    """
    stock = get_center_stock(open_tables(spark, source))
    part_filter = (
        isnotnull("part_name") if part_name is None else col("part_name") == part_name
    )
    negated_delivery_days = -col("delivery_window").cast("bigint")
    candidates = stock.where(part_filter & isnotnull("delivery_window")).withColumn(
        "merit", struct(negated_delivery_days.alias("speed"), "current_quantity")
    )
    return (
        highest(candidates, "merit", by=["part_name"])
        .where(isnotnull("current_quantity"))
        .select(CENTER, "part_name", "maker", "delivery_window", "current_quantity")
    )


def fastest_distributors(spark: SparkSession, source: Source) -> DataFrame:
    """Return each part's fastest distributors, along with its total distributor count."""
    db = open_tables(spark, source)
    delivery_windows = shared(get_distributor_delivery_windows(db))
    min_windows = delivery_windows.groupBy("part_id").agg(
        F.min("delivery_window").alias("delivery_window"),
        count("*").alias("distributor_count"),
    )
    return with_parts(
        db, look_up(delivery_windows, min_windows, ["part_id", "delivery_window"])
    ).select(
        "part_id",
        "distributor_id",
        "part_name",
        col("part_maker").alias("maker"),
        "distributor_name",
        "delivery_window",
        "distributor_count",
    )


def inventory_levels(
    spark: SparkSession, source: Source, *, center_id: str | None = None
) -> DataFrame:
    """Return current stock and reorder settings per center, optionally filtered by `center_id`."""
    db = open_tables(spark, source)
    if center_id is not None:
        db = db.replacing(
            stock_levels=db["stock_levels"].where(col("site_id") == center_id)
        )
    return get_center_stock(db).select(
        CENTER,
        "maker",
        col("part_name").alias("name"),
        "current_quantity",
        "minimum_inventory_threshold",
        "minimum_order_quantity",
    )
