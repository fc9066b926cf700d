"""Checks for keys embedded in catalog rows, which table primary keys cannot enforce."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, isnotnull, lit

from servicebay.functions.logic import zero_if_null
from servicebay.operators.joins import union_all
from servicebay.sources.tables import Source, open_tables

CATALOG_KEY = ["item", "name", "maker", "model"]


def check_catalog_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Check for one rate per labor type, one plan per model and type, and unique tasks per plan.

    Returns every key, valid or not. `version_count` is the number of distinct rates or thresholds,
    including null. `repeated_tasks` is the number of task names duplicated across the key's entries.
    """
    db = open_tables(spark, source)
    service_types = db["service_types"].withColumnRenamed("derived_type", "name")
    dfs_by_item = {
        "labor_charge": db["basic_services"]
        .where(isnotnull("labor_charge_type"))
        .select(
            col("labor_charge_type").alias("name"), col("labor_rate").alias("version")
        ),
        "maintenance_plan": service_types.select(
            "name", explode("maintenance_plans").alias("plan")
        )
        .where(isnotnull("plan"))
        .select("name", "plan.*")
        .withColumnRenamed("mileage_threshold", "version"),
        "repair_plan": service_types.select(
            "name", col("repair_tasks").alias("tasks")
        ).where(isnotnull("tasks")),
    }
    entries = union_all(
        df.withColumn("item", lit(item)) for item, df in dfs_by_item.items()
    )
    versions = entries.groupBy(*CATALOG_KEY, "version").agg(count("*").alias("entries"))
    tasks = entries.select(*CATALOG_KEY, explode("tasks").alias("task"))
    task_counts = tasks.groupBy(*CATALOG_KEY, "task").agg(
        count("task").alias("listings")
    )
    has_valid_count = (col("entry_count") == 1) | (col("item") == "labor_charge")
    is_valid = (
        has_valid_count & (col("version_count") == 1) & (col("repeated_tasks") == 0)
    )
    return (
        union_all([versions, task_counts])
        .groupBy(CATALOG_KEY)
        .agg(
            zero_if_null(F.sum("entries")).alias("entry_count"),
            count("entries").alias("version_count"),
            count_if(col("listings") > 1).alias("repeated_tasks"),
        )
        .withColumn("is_sound", is_valid)
    )
