"""Apply new orders, receipts and status updates to the part orders table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from servicebay.operators.changes import assign
from servicebay.operators.joins import (
    broadcast_if_small,
    look_up_salted,
    with_membership,
)
from servicebay.operators.rules import Check, Reference, Rule, validate_rows
from servicebay.plans.quality.references import ORDER
from servicebay.plans.quality.rulebook import ValidationRules
from servicebay.plans.writes.edits import update_rows
from servicebay.plans.writes.inserts import (
    get_insert_rules,
    build_insert_rows,
    readable,
)
from servicebay.plans.writes.journal import RequestJournal, filter_valid_rows, rewrite
from servicebay.sources.requests import parse_requests
from servicebay.sources.schema import COMPLETE, DELAYED, PART_ORDERS, PENDING
from servicebay.sources.scratch import materialize
from servicebay.sources.store import Append, Location, Store, Transform
from servicebay.sources.tables import Source, Tables, open_for_writing

DELIVERIES = "deliveries"
DELIVERY_COLUMNS = (
    "request_id",
    "id",
    "maker",
    "part_name",
    "quantity",
    "source_id",
    "destination_id",
)


def merge_part_orders(
    spark: SparkSession, source: Source, store: Location = None
) -> DataFrame:
    """Insert valid new orders, mark those with a receipt as complete, and return all orders.

    The latest receipt for each order is applied, even if it was sent before the order itself.
    `is_new` flags orders created from requests.
    """
    db, store = open_for_writing(spark, source, store)
    merge_requests(db, store)
    return read_merged_orders(store).select(
        "id",
        "order_placement_date",
        "actual_delivery_date",
        "quantity",
        "order_status",
        "is_new",
        "receipt_request_id",
    )


def merge_requests(db: Tables, store: Store) -> None:
    """Commit new orders and receipts, and append newly delivered orders to `deliveries`."""
    order_journal = RequestJournal(store, "place_order")
    receipt_journal = RequestJournal(store, "receive_order")
    orders = db.without_repeats("part_orders")
    writes = []

    order_requests = order_journal.unseen(
        build_insert_rows(db["write_requests"], "place_order")
    )
    if order_requests is not None:
        validated = validate_rows(
            order_requests,
            get_insert_rules(ValidationRules(db, arrival="request_id"), "place_order"),
        )
        orders = orders.unionByName(
            filter_valid_rows(validated).select(PART_ORDERS.columns)
        )
        writes += order_journal.record(validated)

    receipts = receipt_journal.unseen(
        parse_requests(db["write_requests"], "receive_order")
    )
    if receipts is not None:
        validated = materialize(validate_rows(receipts, get_receipt_rules(orders)))
        latest_receipts = receipt_journal.newest(validated)
        open_orders = orders.where(
            isnull("actual_delivery_date") & (col("quantity") > 0)
        )
        receipt_ids = broadcast_if_small(latest_receipts.select("id", "request_id"))
        delivered_orders = look_up_salted(open_orders, receipt_ids, "id")
        orders = apply_receipts(orders, latest_receipts)
        writes += [
            *receipt_journal.record(validated),
            Append(DELIVERIES, delivered_orders.select(*DELIVERY_COLUMNS)),
        ]

    if writes:
        store.commit(rewrite("part_orders", orders), *writes)


def read_merged_orders(
    store: Store, request_filter: Transform = lambda requests: requests
) -> DataFrame:
    """Return stored orders with `is_new` and the `receipt_request_id` that completed them, if any.

    Both columns reflect only the requests that pass `request_filter`.
    """
    new_ids = request_filter(RequestJournal(store, "place_order").accepted).select("id")
    receipts = RequestJournal(store, "receive_order").accepted
    latest_receipts = request_filter(
        receipts.groupBy("id").agg(F.max("request_id").alias("request_id"))
    )
    latest_receipts = latest_receipts.withColumnRenamed(
        "request_id", "receipt_request_id"
    )
    merged = with_membership(
        store.read("part_orders"), new_ids, "is_new", usually=False
    )
    return look_up_salted(merged, broadcast_if_small(latest_receipts), "id", "left")


def mark_delayed_orders(
    spark: SparkSession,
    source: Source,
    store: Location = None,
    *,
    as_of: date | None = None
) -> DataFrame:
    """Mark pending orders past their expected delivery date as 'Delayed' and return the outcomes.

    `as_of` defaults to the latest order placement date.
    """
    db, store = open_for_writing(spark, source, store)
    orders = db["part_orders"]
    cutoff_date = (
        orders.agg(F.max("order_placement_date")).scalar()
        if as_of is None
        else lit(as_of)
    )
    is_open = (col("order_status") == PENDING) & isnull("actual_delivery_date")
    overdue = orders.where(is_open & (col("expected_delivery_date") < cutoff_date))
    changes = overdue.select("id", lit(DELAYED).alias("order_status")).distinct()
    return update_rows(db, store, "part_orders", changes).select("id", "outcome")


def get_receipt_rules(orders: DataFrame) -> list[Rule]:
    return [
        readable(),
        Check(
            "empty", ["actual_delivery_date"], isnull("actual_delivery_date"), "missing"
        ),
        Reference(
            "unknown_order", ["id"], orders.select("id"), ORDER.name, required=True
        ),
    ]


def apply_receipts(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Mark received orders complete and set their delivery date. Expects one receipt per id."""
    completed = receipts.select(
        "id", "actual_delivery_date", lit(COMPLETE).alias("order_status")
    )
    return assign(orders, completed, ["id"])
