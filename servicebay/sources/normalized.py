"""Convert between the declared tables and the 28 flat tables of the normalized relational schema.

`denormalize` lets any job run on a relational database export. `normalize` does the reverse, for
example to run existing SQL on Spark. The round trip is lossless for valid tables, except for the
order of array elements.
"""

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    isnotnull,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import StructField, StructType

from servicebay.sources import schema
from servicebay.sources.schema import CENTER, PLATE
from servicebay.sources.store import Store
from servicebay.sources.tables import Tables, empty_table

# Name prefix for flat tables in a store.
NORMALIZED = "normalized"

# The flat tables and their primary keys, with parent tables first.
PRIMARY_KEYS = {
    "inventories": ("id",),
    "distributors": ("id",),
    "service_centers": ("id",),
    "roles": ("type",),
    "payroll_frequencies": ("type",),
    "employees": ("id",),
    "employee_passwords": ("employee_id",),
    "customers": ("id",),
    "customer_passwords": ("customer_id",),
    "makers": ("name",),
    "models": ("name", "maker"),
    "service_types": ("derived_type",),
    "cars": (PLATE,),
    "parts": ("id",),
    "base_basic_services": ("name",),
    "labor_charges": ("type",),
    "basic_services": ("name", "maker", "model"),
    "base_maintenance_services": ("maker", "model", "type"),
    "maintenance_services": ("maker", "model", "type", "basic_service"),
    "base_repair_services": ("diagnostic",),
    "repair_services": ("diagnostic", "basic_service"),
    "distributor_inventory": ("maker", "part_id", "distributor_id"),
    "service_center_inventory": ("maker", "part_id", CENTER),
    "service_history": ("id",),
    "warranty_history": (PLATE, "part_id", "service_date"),
    "order_status": ("name",),
    "orders": ("id",),
    "notifications": ("id",),
}

# Misspelled column names accepted on input, mapped to their canonical names.
COLUMN_ALIASES = {
    "millage_threshold": "mileage_threshold",
    "expeted_delivery_date": "expected_delivery_date",
}

PLAN_KEY = ["maker", "model", "type"]


def normalize(db: Tables) -> dict[str, DataFrame]:
    """Return the flat tables by name. No validation is applied, so invalid rows pass through."""

    def build_enum_table(column: str, values: Sequence[str]) -> DataFrame:
        return db.spark.range(1).select(explode(lit(list(values))).alias(column))

    flat_tables = {
        "roles": build_enum_table("type", schema.ROLES),
        "payroll_frequencies": build_enum_table("type", schema.PAYROLL_FREQUENCIES),
        "order_status": build_enum_table("name", schema.ORDER_STATUSES),
        "cars": db["vehicles"],
        "parts": db["part_catalog"],
        "orders": db["part_orders"].withColumnRenamed("part_name", "part"),
        "notifications": db["notice_history"].unionByName(db["notifications"]),
        **{name: db[name] for name in ("service_history", "warranty_history")},
        **_split_sites(db),
        **_split_tasks(db["basic_services"]),
        **_split_plans(db["service_types"]),
    }
    for entity in ("employee", "customer"):
        people_df = db[f"{entity}s"]
        credentials_df = people_df.select(col("id").alias(f"{entity}_id"), "password")
        flat_tables[f"{entity}s"] = people_df.drop("password")
        flat_tables[f"{entity}_passwords"] = credentials_df.where(isnotnull("password"))
    return {name: flat_tables[name] for name in PRIMARY_KEYS}


def read_flat_tables(
    spark: SparkSession, location: str | os.PathLike
) -> dict[str, DataFrame]:
    """Read the flat tables from a store, or from a folder of `<table>.parquet` files.

    Files are read with the declared schemas, accepting either spelling of an aliased column.
    """
    store = Store(spark, location)
    empty_tables = {
        name: empty_table(spark, table) for name, table in schema.TABLES.items()
    }

    def read_table(name: str, table_schema: StructType) -> DataFrame:
        if f"{NORMALIZED}/{name}" in store:
            return store.read(f"{NORMALIZED}/{name}")
        aliases = {
            column: alias
            for alias, column in COLUMN_ALIASES.items()
            if column in table_schema.names
        }
        alias_fields = [
            StructField(alias, table_schema[column].dataType)
            for column, alias in aliases.items()
        ]
        reader = spark.read.schema(StructType([*table_schema, *alias_fields]))
        coalesced_columns = {
            column: coalesce(column, alias) for column, alias in aliases.items()
        }
        return (
            reader.parquet(store.folder / f"{name}.parquet")
            .withColumns(coalesced_columns)
            .drop(*COLUMN_ALIASES)
        )

    empty_flat_tables = normalize(Tables.of(spark, **empty_tables))
    return {name: read_table(name, df.schema) for name, df in empty_flat_tables.items()}


def denormalize(flat_tables: Mapping[str, DataFrame]) -> Tables:
    """Build the declared tables from flat tables read from files, a catalog or JDBC.

    No validation is applied and joins do not fan out. A labor type with several rates gets the
    minimum rate. Plans with the same maker, model and type are merged using the minimum threshold.
    """
    flat_tables = {
        name: df.withColumnsRenamed(COLUMN_ALIASES) for name, df in flat_tables.items()
    }
    rates_df = flat_tables["labor_charges"].groupBy("type").min("rate")
    rates_df = rates_df.toDF("labor_charge_type", "labor_rate")
    tables = {
        "vehicles": flat_tables["cars"],
        "part_catalog": flat_tables["parts"],
        "part_orders": flat_tables["orders"].withColumnRenamed("part", "part_name"),
        "notice_history": flat_tables["notifications"],
        **{name: flat_tables[name] for name in ("service_history", "warranty_history")},
        **_merge_sites(flat_tables),
        "basic_services": flat_tables["basic_services"].join(
            rates_df, "labor_charge_type", "left"
        ),
        "service_types": _nest_plans(flat_tables),
    }
    for entity in ("employee", "customer"):
        credentials_df = flat_tables[f"{entity}_passwords"].withColumnRenamed(
            f"{entity}_id", "id"
        )
        tables[f"{entity}s"] = flat_tables[f"{entity}s"].join(
            credentials_df, "id", "left"
        )
    conformed_tables = {
        name: df.to(schema.TABLES[name].schema) for name, df in tables.items()
    }
    return Tables.of(rates_df.sparkSession, **conformed_tables)


def _split_sites(db: Tables) -> dict[str, DataFrame]:
    sites_df = db["sites"]
    stock_df = db["stock_levels"]
    distributors_df = db.site_ids("distributor", alias="site_id")
    value_columns = [
        name for name in stock_df.columns if name not in schema.STOCK_LEVELS.key
    ]
    return {
        "inventories": sites_df.select("id"),
        "distributors": sites_df.where(col("kind") == "distributor").select(
            "id", "name"
        ),
        "service_centers": sites_df.where(col("kind") == "center").drop("kind"),
        "distributor_inventory": stock_df.join(
            distributors_df, "site_id", "left_semi"
        ).select(
            "maker",
            "part_id",
            col("site_id").alias("distributor_id"),
            "delivery_window",
        ),
        "service_center_inventory": stock_df.join(
            distributors_df, "site_id", "left_anti"
        ).select("maker", "part_id", col("site_id").alias(CENTER), *value_columns),
    }


def _merge_sites(flat_tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    centers_df = flat_tables["service_centers"].withColumn("kind", lit("center"))
    distributors_df = flat_tables["distributors"].withColumn("kind", lit("distributor"))
    details_df = centers_df.unionByName(distributors_df, allowMissingColumns=True)
    center_stock_df = flat_tables["service_center_inventory"].withColumnRenamed(
        CENTER, "site_id"
    )
    distributor_stock_df = flat_tables["distributor_inventory"].withColumnRenamed(
        "distributor_id", "site_id"
    )
    return {
        "sites": flat_tables["inventories"].join(details_df, "id", "left"),
        "stock_levels": center_stock_df.unionByName(
            distributor_stock_df, allowMissingColumns=True
        ),
    }


def _split_tasks(tasks_df: DataFrame) -> dict[str, DataFrame]:
    rates_df = tasks_df.select("labor_charge_type", "labor_rate").toDF("type", "rate")
    return {
        "makers": tasks_df.select(col("maker").alias("name")).distinct(),
        "models": tasks_df.select(col("model").alias("name"), "maker").distinct(),
        "base_basic_services": tasks_df.select("name").distinct(),
        "labor_charges": rates_df.where(isnotnull("type")).distinct(),
        "basic_services": tasks_df.drop("labor_rate"),
    }


def _split_plans(service_types_df: DataFrame) -> dict[str, DataFrame]:
    repairs_df = service_types_df.where(isnotnull("repair_tasks"))
    repairs_df = repairs_df.withColumnRenamed("derived_type", "diagnostic")
    plans_df = (
        service_types_df.select(
            "derived_type", explode("maintenance_plans").alias("plan")
        )
        .where(isnotnull("plan"))
        .select(col("derived_type").alias("type"), "plan.*")
    )
    return {
        "service_types": service_types_df.select("derived_type", "base_type"),
        "base_maintenance_services": plans_df.select(*PLAN_KEY, "mileage_threshold"),
        "maintenance_services": plans_df.select(
            *PLAN_KEY, explode("tasks").alias("basic_service")
        ),
        "base_repair_services": repairs_df.select(
            "diagnostic", "cause", "diagnostic_fee"
        ),
        "repair_services": repairs_df.select(
            "diagnostic", explode("repair_tasks").alias("basic_service")
        ),
    }


def _nest_plans(flat_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Nest plans under their service types. The task and model catalog bounds the array sizes."""
    # Wrapping tasks in a struct keeps nulls in collect_list. Unlike a join, grouping keeps plans
    # with null keys.
    tasks = sort_array(collect_list("entry"))["basic_service"]

    def union_plans_and_tasks(plan_table: str, task_table: str) -> DataFrame:
        tasks_df = flat_tables[task_table].withColumn("entry", struct("basic_service"))
        plans_df = flat_tables[plan_table].withColumn("is_plan", lit(True))
        return plans_df.unionByName(tasks_df, allowMissingColumns=True)

    def build_min_aggs(*names: str) -> list[Column]:
        return [F.min(name).alias(name) for name in ("is_plan", *names)]

    repairs_df = (
        union_plans_and_tasks("base_repair_services", "repair_services")
        .groupBy(col("diagnostic").alias("derived_type"))
        .agg(tasks.alias("repair_tasks"), *build_min_aggs("cause", "diagnostic_fee"))
        .where("is_plan")
    )
    plan = struct("maker", "model", "mileage_threshold", "tasks")
    maintenance_df = (
        union_plans_and_tasks("base_maintenance_services", "maintenance_services")
        .groupBy(PLAN_KEY)
        .agg(tasks.alias("tasks"), *build_min_aggs("mileage_threshold"))
        .where("is_plan")
        .groupBy(col("type").alias("derived_type"))
        .agg(sort_array(collect_list(plan)).alias("maintenance_plans"))
    )
    service_types_df = flat_tables["service_types"]
    return service_types_df.join(repairs_df, "derived_type", "left").join(
        maintenance_df, "derived_type", "left"
    )
