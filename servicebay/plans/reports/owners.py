"""Reports that identify vehicle owners for service outreach."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, count

from servicebay.operators.joins import look_up_salted, not_in
from servicebay.sources.schema import PLATE
from servicebay.sources.tables import Source, Tables, open_tables

# Sentinel `latest_service_type` for a vehicle that has never been serviced. Null means unknown.
NEVER_SERVICED = ""


def customers_missing_service(
    spark: SparkSession, source: Source, *, service_type: str = "A"
) -> DataFrame:
    """Return the owner of each vehicle that has never had `service_type`, one row per vehicle.

    Follows SQL `NOT IN` semantics: a visit of that type with a null plate could belong to any
    vehicle, so it makes the result empty.
    """
    db = open_tables(spark, source)
    serviced_plates = (
        db["service_history"].where(col("service_type") == service_type).select(PLATE)
    )
    return _with_owner_name(db, not_in(db["vehicles"], serviced_plates)).select(
        "customer_id", "name"
    )


def customers_unserviced(spark: SparkSession, source: Source) -> DataFrame:
    """Return the owner of each vehicle marked as never serviced, one row per vehicle."""
    db = open_tables(spark, source)
    unserviced = db["vehicles"].where(col("latest_service_type") == NEVER_SERVICED)
    return _with_owner_name(db, unserviced).select("customer_id", "name")


def customers_never_serviced(spark: SparkSession, source: Source) -> DataFrame:
    """Return owners whose vehicles are all marked as never serviced."""
    db = open_tables(spark, source)
    is_unserviced = col("latest_service_type").eqNullSafe(NEVER_SERVICED)
    owners = (
        db["vehicles"]
        .groupBy("customer_id")
        .agg(
            count("*").alias("vehicle_count"),
            bool_and(is_unserviced).alias("never_serviced"),
        )
        .where("never_serviced")
    )
    return _with_owner_name(db, owners).select("customer_id", "name", "vehicle_count")


def _with_owner_name(db: Tables, df: DataFrame) -> DataFrame:
    customer_names = db["customers"].select(col("id").alias("customer_id"), "name")
    return look_up_salted(df, customer_names, "customer_id", keys=db["vehicles"])
