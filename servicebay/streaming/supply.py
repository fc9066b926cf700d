"""Streaming jobs that track part orders and stock levels from write requests."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, isnotnull, isnull, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from servicebay.functions.logic import all_not_null
from servicebay.functions.parsing import parse_date
from servicebay.operators.joins import look_up, look_up_salted
from servicebay.operators.ordered import total, with_preceding_aggregates
from servicebay.plans.workshop.lines import expand_visits_to_lines
from servicebay.sources.schema import CENTER, PLATE
from servicebay.sources.scratch import materialize
from servicebay.sources.store import (
    Append,
    Location,
    Replace,
    Store,
    Upsert,
    open_store,
)
from servicebay.sources.tables import Source, Tables, open_tables
from servicebay.streaming.runner import BACKFILL_BATCHES, backfill, start

ORDER_FULFILMENT = "order_fulfilment"
UNRESERVED_STOCK = "unreserved_stock"
LOW_STOCK_ALERTS = "low_stock_alerts"

STOCK_KEY = [CENTER, "part_id"]


def start_order_fulfilment(
    requests: DataFrame, store: Store, **trigger: object
) -> StreamingQuery:
    """Start a query that upserts each order's first placement and last receipt.

    Results go to `order_fulfilment`. A single aggregation keeps one state row per order, regardless
    of arrival order, whereas a stream-stream join would keep every request in state.
    """
    kind = col("kind")
    request_id = col("request_id")
    expected = parse_date(col("part_order.expected_delivery_date"))
    actual = parse_date(col("part_order.actual_delivery_date"))
    placement = when(kind == "place_order", struct(request_id, expected.alias("date")))
    receipt = when(
        (kind == "receive_order") & actual.isNotNull(),
        struct(request_id, actual.alias("date")),
    )
    days_late = datediff("receipt.date", "placement.date")
    order_state = (
        when(isnull("receipt"), "open")
        .when(isnull("placement"), "receipt_only")
        .when(days_late > 0, "late")
        .otherwise("delivered")
    )
    orders = (
        requests.where(kind.isin("place_order", "receive_order") & isnotnull("row_id"))
        .groupBy(col("row_id").alias("order_id"))
        .agg(F.min(placement).alias("placement"), F.max(receipt).alias("receipt"))
        .where(isnotnull("placement") | isnotnull("receipt"))
        .select(
            "order_id",
            col("placement.date").alias("expected_delivery_date"),
            col("receipt.date").alias("actual_delivery_date"),
            days_late.alias("days_late"),
            order_state.alias("state"),
        )
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        store.commit(Upsert(ORDER_FULFILMENT, batch, ["order_id"]))

    return start(orders, store, ORDER_FULFILMENT, upsert_batch, **trigger)


def start_low_stock_alerts(
    requests: DataFrame, db: Tables, store: Store, **trigger: object
) -> StreamingQuery:
    """Start a query that alerts when a booking takes a center's part stock below its threshold.

    Alerts are appended to `low_stock_alerts`. Bookings must arrive in ascending `request_id` order,
    except for duplicates. Reserved parts are deducted from `unreserved_stock`, which is initialized
    from the stock levels and never replenished.
    """
    if UNRESERVED_STOCK not in store:
        store.commit(Replace(UNRESERVED_STOCK, _get_initial_stock(db), STOCK_KEY))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        stock, alerts = _reserve_stock(
            db, store.read(UNRESERVED_STOCK), materialize(batch, store.spark)
        )
        store.commit(
            Upsert(UNRESERVED_STOCK, stock, STOCK_KEY), Append(LOW_STOCK_ALERTS, alerts)
        )

    bookings = requests.where(col("kind") == "book_visit").select(
        "request_id", f"visit.{PLATE}", "visit.service_type", f"visit.{CENTER}"
    )
    return start(bookings, store, LOW_STOCK_ALERTS, process_batch, **trigger)


def stream_order_fulfilment(
    spark: SparkSession,
    source: Source,
    store: Location = None,
    *,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Backfill and return each order's state: open, late, delivered or receipt only."""
    db = open_tables(spark, source)
    store = open_store(spark, store)
    start_job = partial(start_order_fulfilment, store=store)
    backfill(db, store, ORDER_FULFILMENT, "write_requests", start_job, batches)
    return store.read(ORDER_FULFILMENT)


def stream_low_stock_alerts(
    spark: SparkSession,
    source: Source,
    store: Location = None,
    *,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Backfill and return low-stock alerts from bookings, at most one per center and part."""
    db = open_tables(spark, source)
    store = open_store(spark, store)
    start_job = partial(start_low_stock_alerts, db=db, store=store)
    backfill(db, store, LOW_STOCK_ALERTS, "write_requests", start_job, batches)
    return store.read(LOW_STOCK_ALERTS)


def _get_initial_stock(db: Tables) -> DataFrame:
    return (
        db["stock_levels"]
        .groupBy(col("site_id").alias(CENTER), "part_id")
        .agg(
            F.max("minimum_inventory_threshold").alias("threshold"),
            F.min("current_quantity").cast("bigint").alias("remaining"),
        )
        .where(all_not_null([*STOCK_KEY, "threshold", "remaining"]))
        .withColumn("last_request_id", lit(None).cast("bigint"))
    )


def _reserve_stock(
    db: Tables, stock: DataFrame, bookings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Reserve parts for the bookings and return the updated stock rows and new alerts.

    Each stock row's `last_request_id` is a high-water mark used to skip duplicate bookings.
    """
    remaining = col("remaining")
    threshold = col("threshold")
    last_id = col("last_request_id")
    demand = (
        expand_visits_to_lines(
            db.replacing(service_history=bookings), bookings.distinct()
        )
        .where(col("quantity") > 0)
        .groupBy(*STOCK_KEY, "request_id")
        .agg(F.sum("quantity").alias("units"))
    )
    reservations = materialize(
        look_up(demand, stock, STOCK_KEY).where(
            last_id.isNull() | (col("request_id") > last_id)
        )
    )
    updated_stock = reservations.groupBy(*STOCK_KEY, threshold).agg(
        (F.min(remaining) - F.sum("units")).alias("remaining"),
        F.max("request_id").alias("last_request_id"),
    )
    not_yet_alerted = reservations.where(last_id.isNull() | (remaining >= threshold))
    low_stock_keys = updated_stock.where(remaining < threshold).select(STOCK_KEY)
    candidates = look_up_salted(not_yet_alerted, low_stock_keys, STOCK_KEY)
    alerts = (
        with_preceding_aggregates(
            candidates, STOCK_KEY, ["request_id"], reserved=total("units")
        )
        .withColumn("remaining", remaining - col("reserved") - col("units"))
        .where(remaining < threshold)
        .groupBy(STOCK_KEY)
        .agg(
            F.min("request_id").alias("request_id"), F.max(remaining).alias("remaining")
        )
    )
    return updated_stock, alerts
