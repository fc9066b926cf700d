"""Billing jobs: one bill per visit, with parts waived only under the vehicle's own warranties."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_size,
    col,
    collect_list,
    collect_set,
    count,
    explode_outer,
    get,
    grouping_id,
    inline_outer,
    isnull,
    lit,
    struct,
    when,
)

from servicebay.functions.dates import truncate_to_month
from servicebay.functions.logic import all_not_null, zero_if_null
from servicebay.operators.joins import look_up_salted, union_all
from servicebay.plans.billing.pricing import price_list
from servicebay.plans.workshop.coverage import is_under_own_warranty, with_covered_parts
from servicebay.plans.workshop.lines import (
    REPAIR,
    apply_recipes,
    aggregate_recipe_totals,
    with_recipe,
)
from servicebay.sources.schema import CENTER, PLATE
from servicebay.sources.store import Location, Replace, open_store
from servicebay.sources.tables import Source, Tables, open_tables

BILLS = "bills"
BILLING_INPUTS = (
    "service_history",
    "vehicles",
    "service_types",
    "basic_services",
    "part_catalog",
    "warranty_history",
)

BILL_HEADER_COLUMNS = ("service_id", "customer_id", CENTER, PLATE, "service_date")
AMOUNT_COLUMNS = (
    "total_hours",
    "labor_cost",
    "parts_cost",
    "waived_cost",
    "total_cost",
)


def bills(db: Tables) -> DataFrame:
    """Return one bill per distinct visit row, using only lines with both labor and part prices."""
    return build_detailed_bills(db).select(
        *BILL_HEADER_COLUMNS, "service_type", "line_count", *AMOUNT_COLUMNS
    )


def build_detailed_bills(db: Tables) -> DataFrame:
    """Return `bills` plus the visit columns, the line-level `parts` and the `covered_parts`."""
    recipe_totals = aggregate_recipe_totals(
        get_billable_lines(db),
        F.sum("labor").alias("labor"),
        F.sum("list_price").alias("list_price"),
        collect_list(struct("part_id", "list_price")).alias("parts"),
    )
    waived_parts = F.filter(
        "parts", lambda part: is_under_own_warranty(part["part_id"])
    )
    waived_cost = when(array_size("covered_parts") > 0, sum_parts_cost(waived_parts))
    labor_cost = zero_if_null("labor")
    parts_cost = zero_if_null("list_price") - col("waived_cost")
    visits = with_covered_parts(
        db, db.without_repeats("service_history", PLATE), "left"
    )
    bill_columns = {
        "service_id": col("id"),
        "line_count": zero_if_null("line_count"),
        "total_hours": zero_if_null("hours"),
        "labor_cost": labor_cost,
        "parts_cost": parts_cost,
        "total_cost": labor_cost + parts_cost,
    }
    priced_visits = with_recipe(visits, recipe_totals, "left")
    return priced_visits.withColumn(
        "waived_cost", zero_if_null(waived_cost)
    ).withColumns(bill_columns)


def sum_parts_cost(parts: Column) -> Column:
    """Sum `list_price` over an array of part structs."""
    zero = lit(0).cast("bigint")
    return aggregate(parts, zero, lambda total, part: total + part["list_price"])


def select_published_columns(bills_df: DataFrame) -> DataFrame:
    return bills_df.select(
        *BILL_HEADER_COLUMNS,
        *AMOUNT_COLUMNS,
        truncate_to_month("service_date").alias("service_month")
    )


def bill_all_visits(
    spark: SparkSession, source: Source, store: Location = None
) -> DataFrame:
    """Bill the full service history and publish the `bills` table, partitioned by service month.

    A rerun overwrites the table, or skips the write if the input fingerprint is unchanged.
    """
    db = open_tables(spark, source)
    store = open_store(spark, store)
    fingerprint = db.fingerprint(BILLING_INPUTS)
    if not store.is_stamped(BILLS, fingerprint):
        # Rebalance to write few files per month while still splitting large months across tasks.
        rebalanced_bills = select_published_columns(bills(db)).hint(
            "rebalance", "service_month"
        )
        store.commit(
            Replace(BILLS, rebalanced_bills, partition_by=["service_month"]),
            stamp=fingerprint,
        )
    return store.read(BILLS).drop("service_month")


def bill_first_time_services(spark: SparkSession, source: Source) -> DataFrame:
    """Bill visits, waiving labor the first time a vehicle has a task and adding diagnostic fees."""
    db = open_tables(spark, source)
    fees = (
        db["service_types"]
        .where(col("base_type") == REPAIR)
        .select(col("derived_type").alias("service_type"), "diagnostic_fee")
    )
    discount = zero_if_null("first_time_discount")
    fee = zero_if_null("diagnostic_fee")
    join_keys = [PLATE, "service_type", "service_date"]
    discounts = _compute_first_time_discounts(db)
    return (
        look_up_salted(
            bills(db), discounts, join_keys, "left", keys=db["service_history"]
        )
        .join(fees, "service_type", "left")
        .select(
            "service_id",
            PLATE,
            "service_date",
            col("total_cost").alias("base_cost"),
            discount.alias("first_time_discount"),
            fee.alias("diagnostic_fee"),
            (col("total_cost") - discount + fee).alias("total_due"),
        )
    )


def revenue_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate visits, customers, revenue and warranty cost by center and month, with subtotals.

    Amounts are pre-aggregated by center and month before the cube. Distinct customer counts are
    not additive, so they are computed directly from the visits.
    """
    db = open_tables(spark, source)
    measures = ["visit_count", "labor_cost", "parts_cost", "waived_cost", "revenue"]
    sums = [zero_if_null(F.sum(name)).alias(name) for name in measures]
    level = get(
        lit(["center_month", "center", "month", "all"]), grouping_id().cast("int")
    )
    rolled_up = (
        bills(db)
        .withColumns({"visit_count": lit(1), "revenue": col("total_cost")})
        .groupBy(CENTER, truncate_to_month("service_date").alias("month"))
        .agg(*sums)
        .cube(CENTER, "month")
        .agg(level.alias("level"), *sums)
    )
    # Guarantees a grand total row even when there are no bills, without affecting the aggregates.
    placeholder = spark.range(1).select(lit("all").alias("level"))
    return (
        union_all(
            [
                rolled_up,
                _deduplicate_customers_by_level(db["service_history"]),
                placeholder,
            ]
        )
        .groupBy("level", CENTER, "month")
        .agg(sums[0], count("customer_id").alias("customer_count"), *sums[1:])
    )


def get_billable_lines(db: Tables) -> DataFrame:
    """Return the recipe lines that have both a labor price and a part price."""
    return price_list(db).where(all_not_null(["labor", "list_price"]))


def _deduplicate_customers_by_level(visits: DataFrame) -> DataFrame:
    """Return one row per customer and group at each rollup level.

    Months are shuffled as sets, whose size is bounded by the number of calendar months.
    """
    months = collect_set(struct("month")).alias("months")
    visits_with_month = visits.withColumn("month", truncate_to_month("service_date"))
    by_center = visits_with_month.groupBy("customer_id", CENTER).agg(months)
    overall = by_center.select("customer_id", inline_outer("months"))
    overall = overall.groupBy("customer_id").agg(months)

    def explode_levels(
        df: DataFrame, total_level: str, monthly_level: str
    ) -> DataFrame:
        level = (
            when(isnull("entry"), total_level).otherwise(monthly_level).alias("level")
        )
        exploded = df.withColumn(
            "entry", explode_outer(array_append("months", lit(None)))
        )
        return exploded.select("*", level, "entry.month").drop("months", "entry")

    return union_all(
        [
            explode_levels(by_center, "center", "center_month"),
            explode_levels(overall, "all", "month"),
        ]
    )


def _compute_first_time_discounts(db: Tables) -> DataFrame:
    """Compute the waived labor cost per plate, service type and date.

    A task can only be new to a vehicle on its first visit of a service type. Only those visits are
    expanded into lines, so each window partition is bounded by catalog size, not by visit count.
    """
    first_visits = (
        db["service_history"]
        .groupBy(PLATE, "service_type")
        .agg(F.min("service_date").alias("service_date"))
    )
    first_task_date = F.min("service_date").over(Window.partitionBy(PLATE, "task"))
    return (
        apply_recipes(db, first_visits, get_billable_lines(db))
        .repartition(PLATE)
        .withColumn("first_time", first_task_date)
        .where(col("service_date") == col("first_time"))
        .groupBy(PLATE, "service_type", "service_date")
        .agg(F.sum("labor").alias("first_time_discount"))
    )
