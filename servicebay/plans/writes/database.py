"""Keep the validated tables and the standard reports in a database that plain SQL can query."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from servicebay.operators.joins import union_all
from servicebay.plans.reports.publish import REPORTS, publish_reports
from servicebay.plans.writes.journal import QUARANTINE
from servicebay.plans.writes.loading import (
    BUSINESS_TABLE_NAMES,
    DUPLICATE_OUTCOME,
    bulk_load,
)
from servicebay.sources.catalog import table_name
from servicebay.sources.database import Database
from servicebay.sources.store import Location, open_store
from servicebay.sources.tables import Source, open_tables


def build_named_database(
    spark: SparkSession,
    source: Source,
    store: Location = None,
    *,
    database: str | None = None,
    buckets: int | None = None,
    all_or_nothing: bool = False,
) -> DataFrame:
    """Reset, load and report by table name; describe every table and report as SQL sees it.

    The files go to the store, and the names to `database`; a dry run makes one up. Vehicles, visits
    and warranties are stored in so many `buckets` of plates. The reports read the loaded tables by
    name. `bulk_load` explains the quarantines and `all_or_nothing`.
    """
    if database is None and store is not None:
        raise ValueError("name the database that the store's tables are to appear in")
    db = open_tables(spark, source)
    name = database or f"dry_run_{uuid.uuid4().hex}"
    named = Database(spark, open_store(spark, store).folder.path, name, buckets)
    bulk_load(spark, db, named, afresh=True, all_or_nothing=all_or_nothing)
    publish_reports(spark, named, named)

    def describe(table: str, kind: str, rejected: int | None = None) -> DataFrame:
        rows = spark.table(table_name(name, table))
        return rows.agg(
            lit(table).alias("object_name"),
            lit(kind).alias("object_kind"),
            count("*").alias("row_count"),
            lit(len(rows.columns)).alias("column_count"),
            lit(rejected).cast("bigint").alias("rejected_rows"),
        )

    def rejected(table: str) -> int:
        turned_away = named.metrics(f"{QUARANTINE}/{table}")
        return sum(turned_away.values()) - turned_away[DUPLICATE_OUTCOME]

    tables = [
        describe(table, "table", rejected(table)) for table in BUSINESS_TABLE_NAMES
    ]
    return union_all(
        [*tables, *(describe(report.__name__, "report") for report in REPORTS)]
    )
