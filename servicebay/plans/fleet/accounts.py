"""Merge duplicate customer accounts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, min_by, when

from servicebay.functions.logic import zero_if_null
from servicebay.operators.changes import assign
from servicebay.operators.joins import look_up_salted, union_all
from servicebay.plans.fleet.follow_ups import duplicate_customer_groups
from servicebay.plans.writes.journal import make_key_filter, build_patch, rewrite
from servicebay.sources.requests import PROFILE_COLUMNS
from servicebay.sources.schema import CENTER
from servicebay.sources.scratch import materialize
from servicebay.sources.store import Location
from servicebay.sources.tables import Source, open_for_writing

ACCOUNT_DETAIL_COLUMNS = (*PROFILE_COLUMNS, CENTER)

# Maps each table that references customers to the output column for its per-customer row count.
COUNT_COLUMN_BY_TABLE = {"vehicles": "vehicle_count", "service_history": "visit_count"}


def merge_duplicate_customers(
    spark: SparkSession, source: Source, store: Location = None
) -> DataFrame:
    """Merge each of the `duplicate_customer_groups` into its first account; return all customers.

    The surviving account keeps its password and fills each null detail from the first member with
    a value. Vehicles and visits are reassigned in the same commit to preserve referential integrity.
    """
    db, store = open_for_writing(spark, source, store)
    members = materialize(
        duplicate_customer_groups(spark, db).where(col("group_size") > 1)
    )
    id_mapping = members.where(col("customer_id") != col("group_id")).drop("group_size")

    def first_non_null(name: str) -> Column:
        return min_by(name, when(isnotnull(name), col("customer_id"))).alias(name)

    def remap_customer_ids(df: DataFrame) -> DataFrame:
        df = look_up_salted(df, id_mapping, "customer_id", "left")
        return df.withColumn("customer_id", coalesce("group_id", "customer_id"))

    accounts = db["customers"].withColumnRenamed("id", "customer_id")
    groups = accounts.join(members, "customer_id").groupBy(col("group_id").alias("id"))
    surviving_accounts = db["customers"].join(
        id_mapping, col("id") == col("customer_id"), "left_anti"
    )
    store.commit(
        rewrite(
            "customers",
            assign(
                surviving_accounts,
                groups.agg(*map(first_non_null, ACCOUNT_DETAIL_COLUMNS)),
                ["id"],
            ),
        ),
        *(
            build_patch(
                db,
                store,
                table,
                make_key_filter(id_mapping.drop("group_id")),
                remap_customer_ids,
            )
            for table in COUNT_COLUMN_BY_TABLE
        ),
    )

    ids_by_metric = {
        metric: store.read(table).select("customer_id")
        for table, metric in COUNT_COLUMN_BY_TABLE.items()
    }
    ids_by_metric["merged"] = id_mapping.select("group_id")
    counts = (
        union_all(
            ids.toDF("id").withColumn(metric, lit(1))
            for metric, ids in ids_by_metric.items()
        )
        .groupBy("id")
        .agg(*(count(metric).alias(metric) for metric in ids_by_metric))
    )
    customers_with_counts = store.read("customers").join(counts, "id", "left")
    return customers_with_counts.select(
        "id",
        *ACCOUNT_DETAIL_COLUMNS,
        (zero_if_null("merged") + 1).alias("account_count"),
        *(
            zero_if_null(metric).alias(metric)
            for metric in COUNT_COLUMN_BY_TABLE.values()
        ),
    )
