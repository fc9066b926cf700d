"""Initialize a store and load raw tables into it."""

from collections.abc import Iterable
from contextlib import nullcontext
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_list,
    element_at,
    inline,
    isnotnull,
    lit,
    posexplode,
    struct,
    when,
)

from servicebay.functions.dates import truncate_to_month
from servicebay.functions.logic import is_true, all_not_null
from servicebay.functions.patterns import STAFF_DOMAIN
from servicebay.operators.joins import union_all
from servicebay.operators.rules import (
    raise_on_fatal,
    raising_violations,
    split_valid_and_suspect,
)
from servicebay.parallel import run_in_parallel
from servicebay.plans.billing.bills import BILLS, bill_all_visits
from servicebay.plans.quality.rulebook import (
    LATEST_YEAR,
    ValidationRules,
    get_violation_names,
)
from servicebay.plans.quality.validation import REPAIR_PLAN_POSITION, find_invalid_plans
from servicebay.plans.writes.inserts import (
    process_insert_requests,
    nullify_invalid_passwords,
)
from servicebay.plans.writes.journal import (
    ACCEPTED,
    QUARANTINE,
    filter_valid_rows,
    rewrite,
)
from servicebay.sources.schema import (
    BUSINESS_TABLES,
    CENTER,
    NOTIFICATIONS,
    PLATE,
    TABLES,
)
from servicebay.sources.store import Location, Replace, Store, open_store
from servicebay.sources.tables import Source, Tables, empty_table, open_tables

BUSINESS_TABLE_NAMES = [table.name for table in BUSINESS_TABLES]
LOAD_REPORT = "load_report"
MONTHLY_REVENUE = "monthly_revenue"
DUPLICATE_OUTCOME = "repeat"

# Tables and table prefixes that record operations on the business tables.
BOOKKEEPING_TABLES = (
    ACCEPTED,
    QUARANTINE,
    "credit_notes",
    "deliveries",
    "period",
    "renames",
)

# Cluster these tables on load by the columns that invoice queries filter on: a customer's visits
# up to a date, their vehicles, and the warranties for those vehicles or that date.
CLUSTER_COLUMNS = {
    "service_history": ("customer_id", "service_date"),
    "vehicles": (PLATE,),
    "warranty_history": (PLATE, "service_date"),
}

# A table's rules depend only on earlier stages, so tables within a stage can load in parallel.
# The one exception is the catalog, whose makers are validated against the raw tasks.
LOAD_STAGES = (
    ("sites", "part_catalog"),
    ("employees", "customers", "basic_services"),
    ("service_types", "stock_levels", "part_orders"),
    ("vehicles",),
    ("service_history",),
    ("warranty_history",),
)


def reset_store(store: Store, stamp: str | None = None) -> None:
    """Drop the business tables, if present, and create them empty with their declared keys.

    Also drops `BOOKKEEPING_TABLES`. Published reports are preserved.
    """
    bookkeeping_tables = [
        name for name in store.names() if name.split("/")[0] in BOOKKEEPING_TABLES
    ]
    tables = (*BUSINESS_TABLES, NOTIFICATIONS)
    create_writes = [
        rewrite(table.name, empty_table(store.spark, table)) for table in tables
    ]
    store.commit(
        *create_writes,
        drop=[*BUSINESS_TABLE_NAMES, *bookkeeping_tables, LOAD_REPORT],
        stamp=stamp,
    )


def copy_tables(
    spark: SparkSession, source: Source, store: Location = None
) -> DataFrame:
    """Copy the business tables to the store without validation and return their column metadata."""
    db = open_tables(spark, source)
    store = open_store(spark, store)
    store.commit(*(rewrite(name, db[name]) for name in BUSINESS_TABLE_NAMES))
    return describe_tables(store, BUSINESS_TABLE_NAMES)


def reset_tables(
    spark: SparkSession, source: Source, store: Location = None
) -> DataFrame:
    """Recreate empty business tables with their schemas and keys, and return their column metadata.

    If no store is given, performs a dry run on a temporary copy of the source.
    """
    is_dry_run = store is None
    store = open_store(spark, store)
    if is_dry_run:
        copy_tables(spark, source, store)
    reset_store(store)
    return describe_tables(store, BUSINESS_TABLE_NAMES)


def describe_tables(store: Store, tables: Iterable[str]) -> DataFrame:
    """Read the stored tables and return one metadata row per column, with the table's row count."""

    def describe_table(table: str) -> DataFrame:
        df = store.read(table)
        column_names = df.columns
        data_types = [dtype.partition("<")[0] for _, dtype in df.dtypes]
        position, column = col("pos") + 1, col("col")
        return (
            df.agg(F.count("*").alias("row_count"))
            .select("row_count", posexplode(lit(column_names)))
            .select(
                lit(table).alias("table_name"),
                column.alias("column_name"),
                position.alias("position"),
                element_at(lit(data_types), position).alias("data_type"),
                column.isin(store.key(table)).alias("is_key"),
                "row_count",
            )
        )

    return union_all(map(describe_table, tables))


def bulk_load(
    spark: SparkSession,
    source: Source,
    store: Location = None,
    *,
    strict: bool = False,
    all_or_nothing: bool = False,
    afresh: bool = False,
    staff_domain: str = STAFF_DOMAIN,
    latest_year: int = LATEST_YEAR,
) -> DataFrame:
    """Reset the store, load the raw tables in dependency order and return row counts by outcome.

    Child tables are validated against accepted parent rows only, so rejections cascade. Rejected
    rows and duplicates go to `quarantine/<table>`. An invalid password or plan is removed without
    rejecting its row. Counts are collected as observed metrics on write, avoiding an extra scan.

    An interrupted load of the same input resumes at the first unfinished table unless `afresh` is
    set. With `all_or_nothing`, the first row that would be rejected raises a `RuleViolation` with
    its message, and the store keeps its state from before the reset.
    """
    db = open_tables(spark, source)
    target = open_store(spark, store)
    rule_options = {
        "strict": strict,
        "staff_domain": staff_domain,
        "latest_year": latest_year,
    }
    load_stamp = _compute_load_fingerprint(db, rule_options)
    pending_stamp = f"waiting for {load_stamp}"

    def belongs_to_this_load(name: str) -> bool:
        return target.is_stamped(name, load_stamp) or target.is_stamped(
            name, pending_stamp
        )

    write_context = target.all_at_once() if all_or_nothing else nullcontext(target)
    with raising_violations(), write_context as store:
        if (
            afresh
            or all_or_nothing
            or not all(map(belongs_to_this_load, BUSINESS_TABLE_NAMES))
        ):
            reset_store(store, pending_stamp)
        for stage in LOAD_STAGES:
            load_table = partial(
                _load_table,
                ValidationRules(db, **rule_options),
                store,
                load_stamp,
                all_or_nothing,
            )
            run_in_parallel(
                spark,
                load_table,
                [name for name in stage if not store.is_stamped(name, load_stamp)],
            )
            db = db.replacing(**{name: store.read(name) for name in stage})
        if not store.is_stamped(LOAD_REPORT, load_stamp):
            store.commit(
                Replace(LOAD_REPORT, _build_load_report(store)), stamp=load_stamp
            )
    return target.read(LOAD_REPORT)


def load_and_bill(
    spark: SparkSession,
    source: Source,
    store: Location = None,
    *,
    strict: bool = False,
    staff_domain: str = STAFF_DOMAIN,
    latest_year: int = LATEST_YEAR,
) -> DataFrame:
    """Load the raw tables, append new bookings, bill every visit and aggregate revenue.

    Returns visits, hours and revenue by center and month. Each stage commits independently and is
    skipped if already complete, so an interrupted run can safely be restarted.
    """
    db = open_tables(spark, source)
    store = open_store(spark, store)
    rule_options = {
        "strict": strict,
        "staff_domain": staff_domain,
        "latest_year": latest_year,
    }
    if not store.is_stamped(LOAD_REPORT, _compute_load_fingerprint(db, rule_options)):
        bulk_load(spark, db, store, **rule_options)
    process_insert_requests(
        db, store, "book_visit", db["write_requests"], **rule_options
    )
    bills = bill_all_visits(spark, store, store)
    stamp = Tables.in_store(store).fingerprint([BILLS])
    if not store.is_stamped(MONTHLY_REVENUE, stamp):
        revenue = bills.groupBy(
            CENTER, truncate_to_month("service_date").alias("month")
        ).agg(
            F.count("*").alias("visit_count"),
            F.sum("total_hours").alias("total_hours"),
            F.sum("total_cost").alias("revenue"),
        )
        store.commit(Replace(MONTHLY_REVENUE, revenue), stamp=stamp)
    return store.read(MONTHLY_REVENUE)


def _compute_load_fingerprint(db: Tables, rule_options: dict[str, object]) -> str:
    return db.fingerprint(BUSINESS_TABLE_NAMES, sorted(rule_options.items()))


def _load_table(
    book: ValidationRules, store: Store, stamp: str, all_or_nothing: bool, name: str
) -> None:
    rows = book.db[name]
    key_columns = TABLES[name].key
    rules = book.for_table(name)
    valid_rows, suspect_rows = split_valid_and_suspect(rows, rules)
    accepted = valid_rows.where(all_not_null(key_columns)).unionByName(
        filter_valid_rows(suspect_rows).select(rows.columns)
    )
    if "password" in TABLES[name].columns:
        accepted = nullify_invalid_passwords(accepted, book.passwords(name))
    if name == "service_types":
        accepted = _remove_invalid_plans(accepted, find_invalid_plans(book))
    quarantined = _get_quarantine_rows(suspect_rows)
    rule = col("rule")
    if all_or_nothing:
        quarantined = raise_on_fatal(quarantined, name, rule != DUPLICATE_OUTCOME)
    outcomes = [DUPLICATE_OUTCOME, *get_violation_names(rules)]
    quarantine_metrics = {
        outcome: F.sum(when(rule == outcome, col("copies"))) for outcome in outcomes
    }
    store.commit(
        replace(
            rewrite(name, accepted, is_checked=True),
            cluster_by=CLUSTER_COLUMNS.get(name, ()),
            metrics={ACCEPTED: F.count("*")},
        ),
        Replace(f"{QUARANTINE}/{name}", quarantined, metrics=quarantine_metrics),
        stamp=stamp,
    )


def _get_quarantine_rows(validated: DataFrame) -> DataFrame:
    """Return rejected rows and duplicates; `copies` counts the input rows each one represents."""
    duplicates = validated.where(col("copies") > 1).withColumns(
        {
            "copies": col("copies") - 1,
            "rule": lit(DUPLICATE_OUTCOME),
            "message": lit("equal to another row"),
        }
    )
    rejected = validated.where(isnotnull("rule")).withColumn("copies", lit(1))
    return rejected.unionByName(duplicates).drop("password")


def _remove_invalid_plans(
    service_types: DataFrame, invalid_plans: DataFrame
) -> DataFrame:
    invalid_positions = invalid_plans.groupBy("derived_type").agg(
        collect_list("position").alias("faulty")
    )

    def is_valid_plan(position: Column | int) -> Column:
        return ~is_true(array_contains("faulty", position))

    cleaned_columns = {
        column: when(is_valid_plan(REPAIR_PLAN_POSITION), col(column))
        for column in ("cause", "diagnostic_fee", "repair_tasks")
    }
    cleaned_columns["maintenance_plans"] = F.filter(
        "maintenance_plans", lambda _, index: is_valid_plan(index)
    )
    return service_types.join(invalid_positions, "derived_type", "left").withColumns(
        cleaned_columns
    )


def _build_load_report(store: Store) -> DataFrame:
    counts = [
        struct(lit(name), lit(outcome), lit(count).cast("bigint"))
        for name in BUSINESS_TABLE_NAMES
        for outcome, count in (
            store.metrics(name) | store.metrics(f"{QUARANTINE}/{name}")
        ).items()
    ]
    report = store.spark.range(1, numPartitions=1).select(inline(array(counts)))
    return report.toDF("table_name", "outcome", "row_count").where(col("row_count") > 0)
