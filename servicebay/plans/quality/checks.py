"""Data quality checks that each profile one constraint type across all tables."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from servicebay.functions import patterns
from servicebay.functions.logic import all_null, any_null, all_not_null
from servicebay.operators.joins import broadcast_if_small, look_up_salted, union_all
from servicebay.parallel import run_in_parallel
from servicebay.plans.quality.references import FOREIGN_KEYS, ForeignKey, ReferencedKey
from servicebay.plans.quality.rulebook import EARLIEST_YEAR, LATEST_YEAR
from servicebay.sources import schema
from servicebay.sources.schema import CENTER, MANAGER, PLATE, RECEPTIONIST, Table
from servicebay.sources.tables import Source, Tables, open_tables

# These tables are ingested as events, so they can contain duplicate keys.
EVENT_TABLES = (
    schema.SERVICE_HISTORY,
    schema.PART_ORDERS,
    schema.WARRANTY_HISTORY,
    schema.STOCK_LEVELS,
)
MAX_KEY_COLUMNS = 3


def check_primary_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find primary keys with nulls or duplicates; a `version_count` of 1 means identical rows.

    Keys are counted first, so full rows are compared only for invalid keys.
    """
    db = open_tables(spark, source)

    def find_invalid_keys(table: Table) -> DataFrame:
        key_columns = [F.col(column) for column in table.key]
        key_columns += [lit(None)] * (MAX_KEY_COLUMNS - len(key_columns))
        df = db[table.name]
        has_full_key = all_not_null(table.key)
        duplicates = (
            df.where(has_full_key).groupBy(*table.key).count().where(F.col("count") > 1)
        )
        return (
            look_up_salted(df, broadcast_if_small(duplicates), table.key, "left")
            .where(~has_full_key | isnotnull("count"))
            .groupBy(table.columns)
            .agg(count("*").alias("copies"))
            .groupBy(*table.key)
            .agg(F.sum("copies").alias("row_count"), count("*").alias("version_count"))
            .select(
                lit(table.name).alias("table_name"),
                *(
                    col.cast("string").alias(f"key_{n}")
                    for n, col in enumerate(key_columns, 1)
                ),
                when(has_full_key, "duplicate_key").otherwise("null_key").alias("rule"),
                "row_count",
                "version_count",
            )
        )

    return union_all(run_in_parallel(spark, find_invalid_keys, EVENT_TABLES))


def check_unique_emails(spark: SparkSession, source: Source) -> DataFrame:
    """Find customers with a duplicate email address, with each group's size and lowest id."""
    duplicates = _find_rows_with_duplicate_values(
        open_tables(spark, source)["customers"], ["email_address"]
    )
    return duplicates.withColumnRenamed("id", "customer_id")


def check_single_role(spark: SparkSession, source: Source) -> DataFrame:
    """Find managers and receptionists who share a role at a center, with each group's lowest id."""
    employees = open_tables(spark, source)["employees"]
    duplicates = _find_rows_with_duplicate_values(
        employees.where(F.col("role").isin(MANAGER, RECEPTIONIST)), [CENTER, "role"]
    )
    return duplicates.withColumnRenamed("id", "employee_id")


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find foreign key values with no parent row, with the number of orphaned rows for each.

    References from all tables are aggregated first, then checked against all parent keys in a
    single anti join.
    """
    db = open_tables(spark, source)

    def build_join_key(parent: ReferencedKey, columns: tuple[str, ...]) -> list[Column]:
        """Build the join key. Models are also keyed by maker; other parents use a single column."""
        maker = F.col(columns[0]) if len(columns) > 1 else lit(None).cast("string")
        name = lit(parent.name)
        value = F.col(columns[-1])
        return [
            name.alias("parent"),
            value.alias("missing_value"),
            maker.alias("maker"),
        ]

    def build_reference(key: ForeignKey) -> Column:
        column_name = lit(key.columns[-1]).alias("column_name")
        join_key = struct(*build_join_key(key.parent, key.columns)).alias("value")
        return when(all_not_null(key.columns), struct(column_name, join_key))

    references_by_table = {
        table.name: [
            build_reference(key) for key in FOREIGN_KEYS if key.table == table.name
        ]
        for table in schema.BUSINESS_TABLES
    }
    references = union_all(
        db[table].select(
            lit(table).alias("table_name"), inline(array(*table_references))
        )
        for table, table_references in references_by_table.items()
        if table_references
    )
    parent_keys = union_all(
        db[parent.table]
        .where(parent.applies)
        .select(struct(*build_join_key(parent, parent.columns)).alias("value"))
        for parent in dict.fromkeys(key.parent for key in FOREIGN_KEYS)
    )
    return (
        references.where(isnotnull("value"))
        .groupBy("table_name", "column_name", "value")
        .agg(count("*").alias("orphan_rows"))
        .join(parent_keys, "value", "left_anti")
        .select(
            "table_name",
            "column_name",
            "value.missing_value",
            "value.maker",
            "orphan_rows",
        )
    )


def check_presence(spark: SparkSession, source: Source) -> DataFrame:
    """Count rows per table where all required columns are null, and where any is null."""
    db = open_tables(spark, source)
    return union_all(
        db[table.name].agg(
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            count_if(all_null(table.required)).alias("all_null_rows"),
            count_if(any_null(table.required)).alias("any_null_rows"),
        )
        for table in schema.BUSINESS_TABLES
        if table.required
    )


def check_formats(
    spark: SparkSession, source: Source, *, staff_domain: str = patterns.STAFF_DOMAIN
) -> DataFrame:
    """Count values per column that fail a partial (loose) or full (strict) regex match."""
    formats = {
        "sites": {"id": patterns.SITE_ID, "telephone_number": patterns.CENTER_PHONE},
        "employees": {
            "id": patterns.EMPLOYEE_ID,
            "email_address": patterns.staff_email_pattern(staff_domain),
            "phone_number": patterns.PHONE,
        },
        "customers": {
            "id": patterns.CUSTOMER_ID,
            "email_address": patterns.EMAIL,
            "phone_number": patterns.PHONE,
        },
        "vehicles": {PLATE: patterns.LICENSE_PLATE},
        "part_catalog": {"id": patterns.PART_ID},
        "service_history": {"id": patterns.VISIT_ID},
        "part_orders": {"id": patterns.ORDER_ID},
    }

    def build_metrics(column: Column, pattern: str) -> list[Column]:
        return [
            count_if(~patterns.contains(column, pattern)).alias("loose_failures"),
            count_if(~patterns.matches(column, pattern)).alias("strict_failures"),
        ]

    return _profile_columns(open_tables(spark, source), formats, build_metrics)


def check_ranges(
    spark: SparkSession, source: Source, *, latest_year: int = LATEST_YEAR
) -> DataFrame:
    """Count values below and above each numeric column's allowed range, with its min and max."""
    non_negative, positive = (0, None), (1, None)
    ranges = {
        "employees": {"compensation": non_negative},
        "vehicles": {
            "manufacture_year": (EARLIEST_YEAR, latest_year),
            "last_recorded_mileage": non_negative,
        },
        "part_catalog": {"price": non_negative, "warranty": non_negative},
        "basic_services": {
            "labor_rate": non_negative,
            "required_hours": non_negative,
            "quantity": non_negative,
        },
        "stock_levels": {
            "delivery_window": non_negative,
            "current_quantity": non_negative,
            "minimum_inventory_threshold": non_negative,
            "minimum_order_quantity": positive,
        },
        "part_orders": {"quantity": positive},
    }

    def build_metrics(column: Column, bounds: tuple[int, int | None]) -> list[Column]:
        low, high = bounds
        return [
            count_if(column < low).alias("too_low"),
            count_if(column > lit(high)).alias("too_high"),
            F.min(column).cast("double").alias("min_value"),
            F.max(column).cast("double").alias("max_value"),
        ]

    return _profile_columns(open_tables(spark, source), ranges, build_metrics)


def _find_rows_with_duplicate_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Return rows whose values in `columns` are all non-null and shared with another row."""
    df = df.where(all_not_null(columns))
    duplicate_values = (
        df.groupBy(columns)
        .agg(count("*").alias("holder_count"), F.min("id").alias("first_holder_id"))
        .where(F.col("holder_count") > 1)
    )
    duplicate_rows = look_up_salted(df, broadcast_if_small(duplicate_values), columns)
    return duplicate_rows.select("id", *columns, "holder_count", "first_holder_id")


def _profile_columns(
    db: Tables,
    rules: Mapping[str, Mapping[str, object]],
    metrics_fn: Callable[..., list[Column]],
) -> DataFrame:
    """Return one row of `metrics_fn(column, rule)` per column, using one aggregation per table."""

    def profile_table(table: str) -> DataFrame:
        column_profiles = [
            struct(
                lit(table).alias("table_name"),
                lit(column).alias("column_name"),
                count(column).alias("checked_values"),
                *metrics_fn(F.col(column), rule),
            )
            for column, rule in rules[table].items()
        ]
        return (
            db[table]
            .agg(array(*column_profiles).alias("columns"))
            .select(inline("columns"))
        )

    return union_all(map(profile_table, rules))
