"""Validate streaming bookings, orders and notices: store the valid ones, quarantine the rest.

Requests must arrive in ascending `request_id` order, except for duplicates. The results then match
the batch job's, regardless of micro-batch boundaries or query restarts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from servicebay.plans.writes.inserts import (
    process_insert_requests,
    get_request_outcomes,
)
from servicebay.sources.scratch import materialize
from servicebay.sources.store import Location, Store, open_store
from servicebay.sources.tables import Source, Tables, open_tables
from servicebay.streaming.runner import BACKFILL_BATCHES, backfill, start


def start_admission(
    requests: DataFrame, db: Tables, store: Store, kind: str, **trigger: object
) -> StreamingQuery:
    """Start a query that validates and applies insert requests of one kind.

    Existing IDs and processed requests are looked up in the store, so they never expire and
    replaying a batch is a no-op.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        process_insert_requests(db, store, kind, materialize(batch_df, store.spark))

    return start(
        requests.where(col("kind") == kind), store, kind, process_batch, **trigger
    )


def stream_book_services(
    spark: SparkSession,
    source: Source,
    store: Location = None,
    *,
    batches: int = BACKFILL_BATCHES
) -> DataFrame:
    """Stream bookings into `service_history`, and return the outcome of each."""
    return _backfill_insert_requests(spark, source, store, "book_visit", batches)


def stream_place_orders(
    spark: SparkSession,
    source: Source,
    store: Location = None,
    *,
    batches: int = BACKFILL_BATCHES
) -> DataFrame:
    """Stream orders into `part_orders` as pending, and return the outcome of each."""
    return _backfill_insert_requests(spark, source, store, "place_order", batches)


def stream_notifications(
    spark: SparkSession,
    source: Source,
    store: Location = None,
    *,
    batches: int = BACKFILL_BATCHES
) -> DataFrame:
    """Stream service center notices into `notifications`, and return the outcome of each."""
    return _backfill_insert_requests(spark, source, store, "add_notice", batches)


def _backfill_insert_requests(
    spark: SparkSession, source: Source, store: Location, kind: str, batches: int
) -> DataFrame:
    db, store = open_tables(spark, source), open_store(spark, store)

    def start_job(requests: DataFrame) -> StreamingQuery:
        return start_admission(requests, db, store, kind)

    backfill(db, store, kind, "write_requests", start_job, batches)
    return get_request_outcomes(store, kind)
