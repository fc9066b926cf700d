"""Exchange data with other systems: user-entered values, text files and relational tables."""

import os
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    explode,
    flatten,
    get,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from servicebay.functions.logic import all_null, all_not_null, zero_if_null
from servicebay.functions.parsing import parse_date, parse_int, parse_time
from servicebay.operators.joins import (
    shuffle_partitions,
    estimate_task_count,
    union_all,
)
from servicebay.parallel import run_in_parallel
from servicebay.plans.writes.journal import QUARANTINE, rewrite
from servicebay.session import settings
from servicebay.sources.normalized import (
    PRIMARY_KEYS,
    NORMALIZED,
    denormalize,
    normalize,
    read_flat_tables,
)
from servicebay.sources.requests import PARSERS, Parser
from servicebay.sources.schema import (
    BUSINESS_TABLES,
    CUSTOMERS,
    NOTICE_HISTORY,
    PART_ORDERS,
    VEHICLES,
    Table,
)
from servicebay.sources.scratch import materialize, scratch_path
from servicebay.sources.store import Location, Replace, Store, open_store
from servicebay.sources.tables import Source, Tables, open_tables
from servicebay.sources.text_files import FILE_FORMATS, export_table, import_table

EXCHANGED_TABLES = (CUSTOMERS, VEHICLES, PART_ORDERS)
IMPORTED_TABLES = (*BUSINESS_TABLES, NOTICE_HISTORY)

# Distinct values take about ten times their compressed size in a task's hash table.
PROFILE_TASK_BYTES = 8 << 20


def typed_ingest(spark: SparkSession, source: Source) -> DataFrame:
    """Parse every user-entered date, time and number in the requests, flagging parse failures."""
    raw_fields = array(
        *(struct(lit(path).alias("field"), col(path).alias("text")) for path in PARSERS)
    )

    def apply_parser(parser: Parser) -> Column:
        paths = [path for path in PARSERS if PARSERS[path] is parser]
        return when(col("field").isin(paths), parser(col("text")))

    parsed_columns = {
        "date_value": apply_parser(parse_date),
        "time_value": apply_parser(parse_time),
        "int_value": apply_parser(parse_int),
    }
    return (
        open_tables(spark, source)["write_requests"]
        .select("request_id", inline(raw_fields))
        .where(isnotnull("text"))
        .distinct()
        .withColumns(parsed_columns)
        .select(
            "request_id",
            "field",
            (~all_null(parsed_columns)).alias("readable"),
            *parsed_columns,
        )
    )


def load_text_files(
    spark: SparkSession,
    source: Source,
    store: Location = None,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Export customers, vehicles and orders as CSV and JSON, reload them and profile each column.

    Files are written to `<folder>/<table>.<format>`, which must not exist yet. Consumers use the
    profile for reconciliation. Records that can't be parsed go to the store's quarantine.
    """
    db, store = open_tables(spark, source), open_store(spark, store)
    folder = folder or scratch_path(spark)

    def export_and_reload(table_and_format: tuple[Table, str]) -> DataFrame:
        table, file_format = table_and_format
        name = f"{table.name}.{file_format}"
        export_table(db[table.name], f"{folder}/{name}", file_format)
        parsed, malformed = import_table(spark, f"{folder}/{name}", file_format, table)
        store.commit(Replace(f"{QUARANTINE}/{name}", malformed))
        labels = {"table_name": lit(table.name), "file_format": lit(file_format)}
        return _unpivot_to_cells(parsed).withColumns(labels)

    cells = union_all(
        run_in_parallel(
            spark, export_and_reload, product(EXCHANGED_TABLES, FILE_FORMATS)
        )
    )
    group_keys = ["table_name", "file_format", "column_name"]
    row_count, value = col("rows"), col("value")
    length = when(col("is_text"), F.length(value))
    return (
        cells.groupBy(*group_keys, "is_text", "value")
        .agg(F.sum("rows").alias("rows"))
        .groupBy(group_keys)
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(when(value.isNull(), row_count)).alias("null_count"),
            zero_if_null(F.sum(when(length == 0, row_count))).alias("empty_count"),
            count(value).alias("distinct_count"),
            zero_if_null(F.sum(length * row_count)).alias("total_length"),
        )
    )


def export_normalized(
    spark: SparkSession, source: Source, store: Location = None
) -> DataFrame:
    """Publish the tables in third normal form, as `normalized/<table>`, for a relational database.

    Two of the tables contain passwords. Returns the row count of each of the 28 tables, and how
    many of its rows would violate the primary key constraint.
    """
    store = open_store(spark, store)
    publish_flat_tables(open_tables(spark, source), store)
    keys = union_all(
        store.read(f"{NORMALIZED}/{name}").select(
            lit(name).alias("table_name"),
            when(all_not_null(key), array(*(col(c).cast("string") for c in key))).alias(
                "key"
            ),
        )
        for name, key in PRIMARY_KEYS.items()
    )
    table_names = spark.range(1).select(
        explode(lit(list(PRIMARY_KEYS))).alias("table_name")
    )
    row_count = zero_if_null(F.sum("count"))
    return (
        union_all([keys.groupBy("table_name", "key").count(), table_names])
        .groupBy("table_name")
        .agg(
            row_count.alias("row_count"),
            (row_count - count("key")).alias("refused_rows"),
        )
    )


def publish_flat_tables(db: Tables, store: Store) -> None:
    flat_tables = normalize(db)
    store.commit(
        *(
            Replace(f"{NORMALIZED}/{name}", flat_tables[name], PRIMARY_KEYS[name])
            for name in flat_tables
        )
    )


def import_flat_tables(
    spark: SparkSession, source: str | os.PathLike, store: Location = None
) -> DataFrame:
    """Import and denormalize the 28 flat tables of a relational database, without validation.

    The source is a folder of flat tables, or a store written by `export_normalized`. A rerun
    overwrites the tables. Returns a profile for reconciliation: row, null and distinct counts per
    stored column. For plan and task arrays, the number of task entries replaces the distinct count.
    """
    db, store = denormalize(read_flat_tables(spark, source)), open_store(spark, store)
    store.commit(*(rewrite(table.name, db[table.name]) for table in IMPORTED_TABLES))
    task_lists = {
        "repair_tasks": col("repair_tasks"),
        "maintenance_plans": flatten(array_compact("maintenance_plans.tasks")),
    }
    stored_tables = {table.name: store.read(table.name) for table in IMPORTED_TABLES}
    columns = [
        (table, name)
        for table in stored_tables
        for name in stored_tables[table].columns
    ]

    def scan_column(index: int) -> DataFrame:
        """Scan one column separately, so that each Spark task holds only that column's values."""
        table, name = columns[index]
        value = array_size(task_lists[name]) if name in task_lists else col(name)
        cells = stored_tables[table].select(lit(index), value.cast("string"), lit(1))
        return cells.toDF("column", "value", "rows")

    # Zero-count placeholder rows keep the columns of empty tables in the profile.
    placeholders = spark.range(len(columns), numPartitions=1).select(
        col("id").cast("int").alias("column"), lit(0).alias("rows")
    )
    table_name, column_name = (
        get(lit(list(names)), "column") for names in zip(*columns)
    )
    row_count, value = col("rows"), col("value")
    entry_count = when(
        column_name.isin(*task_lists), value.try_cast("bigint") * row_count
    )
    profile = (
        union_all([*map(scan_column, range(len(columns))), placeholders])
        .groupBy("column", "value")
        .agg(F.sum(row_count).alias("rows"))
        .groupBy(table_name.alias("table_name"), column_name.alias("column_name"))
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(when(value.isNull(), row_count)).alias("null_count"),
            coalesce(F.sum(entry_count), count(value)).alias("value_count"),
        )
    )
    num_partitions = max(
        estimate_task_count(df, PROFILE_TASK_BYTES // 4)
        for df in stored_tables.values()
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": max(
            num_partitions, shuffle_partitions(profile)
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": PROFILE_TASK_BYTES,
    }
    with settings(spark, shuffle_conf):
        return materialize(profile)


def _unpivot_to_cells(df: DataFrame) -> DataFrame:
    """Unpivot to one row per cell, plus a zero-count null per column so empty tables appear too."""
    cells = [
        struct(
            lit(name).alias("column_name"),
            lit(data_type == "string").alias("is_text"),
            col(name).cast("string").alias("value"),
        )
        for name, data_type in df.dtypes
    ]
    placeholder = df.sparkSession.range(1).select(lit(0).alias("rows"))
    weighted = union_all([df.withColumn("rows", lit(1)), placeholder])
    return weighted.select("rows", inline(array(*cells)))
