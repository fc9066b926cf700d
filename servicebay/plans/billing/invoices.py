"""Invoices for each customer's latest service date."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat_ws,
    count,
    date_from_unix_date,
    flatten,
    isnull,
    lit,
    sort_array,
    struct,
    transform,
    unix_date,
)

from servicebay.functions.clock import add_hours
from servicebay.operators.joins import (
    look_up,
    look_up_salted,
    shared,
    shuffle_partitions,
)
from servicebay.operators.ranking import latest_as_of
from servicebay.operators.search import filter_by_values
from servicebay.plans.billing.pricing import price_lines, price_list, with_line_cost
from servicebay.plans.workshop.coverage import is_under_own_warranty, with_covered_parts
from servicebay.plans.workshop.lines import get_vehicle_models, with_recipe
from servicebay.sources.schema import PLATE
from servicebay.sources.tables import Source, Tables, open_tables

INVOICE_CUTOFF = date(2016, 11, 5)

ITEM_LISTS = {
    "part_name": "used_part_names",
    "price": "used_part_costs",
    "quantity": "used_part_units",
}


def invoice(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = INVOICE_CUTOFF,
    customer_id: str | None = None,
    own_warranties: bool = False,
    per_visit: bool = False,
) -> DataFrame:
    """Invoice every visit on a customer's latest service date up to `as_of`.

    By default the customer's visits on that date are aggregated, so each row shows their combined
    cost and duration, and any vehicle's warranty waives a part. `per_visit` prices each visit
    separately; `own_warranties` honors only the warranties of the serviced vehicle.
    """
    db = _filter_invoice_inputs(
        open_tables(spark, source), as_of, customer_id, own_warranties
    )
    group_keys, lines = _get_group_keys_and_priced_lines(db, own_warranties, per_visit)
    return _format_invoices(
        _join_visit_totals(
            db, lines.groupBy(group_keys).agg(*_build_sum_aggregations()), group_keys
        )
    )


def invoice_itemized(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = INVOICE_CUTOFF,
    customer_id: str | None = None,
    own_warranties: bool = False,
    per_visit: bool = False,
) -> DataFrame:
    """Return the `invoice` rows with parallel arrays of part names, unit prices and quantities.

    Items are ordered by name, price and quantity, nulls last. Waived parts show their list price.
    Identical items are pre-aggregated with a count, so the array collected for a fleet account is
    bounded by catalog size; they are expanded again only in the output rows.
    """
    db = _filter_invoice_inputs(
        open_tables(spark, source), as_of, customer_id, own_warranties
    )
    group_keys, lines = _get_group_keys_and_priced_lines(db, own_warranties, per_visit)
    nulls_last_keys = [key for name in ITEM_LISTS for key in (isnull(name), col(name))]
    totals = (
        lines.groupBy(*group_keys, *ITEM_LISTS)
        .agg(*_build_sum_aggregations(), count("*").cast("int").alias("times"))
        .groupBy(group_keys)
        .agg(
            *_build_sum_aggregations(),
            sort_array(collect_list(struct(*nulls_last_keys, "times"))).alias("items"),
        )
    )
    item_lists = [
        _expand_item_field(field).alias(name) for field, name in ITEM_LISTS.items()
    ]
    invoices = _join_visit_totals(db, totals, group_keys)
    if not per_visit:
        # A fleet account may have too few rows to count as a hot key, but each row expands the
        # items of all its visits, so repartition to avoid skew.
        invoices = invoices.repartition(shuffle_partitions(invoices))
    return _format_invoices(invoices, *item_lists)


def invoice_per_visit(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = INVOICE_CUTOFF,
    customer_id: str | None = None,
) -> DataFrame:
    """Return itemized invoices priced per visit, using only the serviced vehicle's warranties."""
    return invoice_itemized(
        spark,
        source,
        as_of=as_of,
        customer_id=customer_id,
        own_warranties=True,
        per_visit=True,
    )


def only_invoiced_visits(db: Tables, as_of: date, customer_id: str | None) -> Tables:
    """Filter `service_history` to the visits to invoice. The resulting invoices are unchanged."""
    visits = db["service_history"].drop("service_center_id")
    if customer_id is not None:
        visits = shared(visits.where(col("customer_id") == customer_id))
    visits = shared(latest_as_of(visits, "customer_id", "service_date", as_of))
    return db.replacing(service_history=visits)


def _filter_invoice_inputs(
    db: Tables, as_of: date, customer_id: str | None, own_warranties: bool
) -> Tables:
    """Filter the tables to the visits to invoice and the warranties that could apply to them."""
    db = only_invoiced_visits(db, as_of, customer_id)
    db = db.where("warranty_history", col("service_date") < as_of)
    return (
        db if customer_id is None else _prune_inputs_for_single_day(db, own_warranties)
    )


def _prune_inputs_for_single_day(db: Tables, own_warranties: bool) -> Tables:
    """Keep only the serviced vehicles and active warranties, given visits that share one date.

    The date and plate filters are pushed down to the scans, which skip most of a loaded or
    bucketed table.
    """
    visits = db["service_history"]
    (epoch_day,) = visits.agg(F.max(unix_date("service_date"))).first()
    visit_date = date_from_unix_date(lit(epoch_day).cast("int"))
    plates = visits.select(PLATE)
    vehicles = shared(filter_by_values(get_vehicle_models(db), plates))
    is_active = (col("service_date") < visit_date) & (
        visit_date <= col("expiration_date")
    )
    part_ids = look_up(vehicles, db["basic_services"], ["maker", "model"]).select(
        "part_id"
    )
    filter_keys = plates if own_warranties else part_ids
    warranties = filter_by_values(db["warranty_history"].where(is_active), filter_keys)
    return db.replacing(vehicles=vehicles, warranty_history=warranties)


def _get_group_keys_and_priced_lines(
    db: Tables, own_warranties: bool, per_visit: bool
) -> tuple[list[str], DataFrame]:
    """Return the grouping keys for invoice totals and the priced lines."""
    group_keys = ["customer_id"]
    visits = db["service_history"]
    if per_visit:
        group_keys = [PLATE, "service_type", "service_date"]
        visits = visits.select(group_keys).distinct()
    if not own_warranties:
        return group_keys, price_lines(db, visits)
    lines = with_recipe(with_covered_parts(db, visits), price_list(db))
    return group_keys, with_line_cost(lines, is_under_own_warranty(col("part_id")))


def _build_sum_aggregations() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("required_hours", "line_cost")]


def _expand_item_field(field: str) -> Column:
    return flatten(
        transform("items", lambda item: array_repeat(item[field], item["times"]))
    )


def _join_visit_totals(
    db: Tables, totals: DataFrame, join_keys: list[str]
) -> DataFrame:
    service_types = db["service_types"].select(
        col("derived_type").alias("service_type"), "base_type"
    )
    visits = look_up_salted(
        db["service_history"], totals, join_keys, "left", spread_by=["id"]
    )
    return visits.join(service_types, "service_type", "left")


def _format_invoices(invoices: DataFrame, *item_lists: Column) -> DataFrame:
    return invoices.select(
        "customer_id",
        col("id").alias("service_id"),
        "service_date",
        "starting_time",
        add_hours(col("starting_time"), col("required_hours")).alias("end_time"),
        PLATE,
        concat_ws("", "base_type", lit(" "), "service_type").alias("service_type"),
        "mechanic_name",
        *item_lists,
        col("line_cost").alias("total_service_cost"),
    )
