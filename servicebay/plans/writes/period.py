"""Close a period by processing its requests and refreshing the downstream tables."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, lit

from servicebay.operators.joins import union_all
from servicebay.plans.fleet.refresh import latest_service_change
from servicebay.plans.fleet.warranties import warranty_change
from servicebay.plans.supply.deliveries import notice_change
from servicebay.plans.supply.stock import reorder_list
from servicebay.plans.writes.inserts import process_insert_requests
from servicebay.plans.writes.journal import (
    Change,
    RequestJournal,
    make_key_filter,
    lacking,
)
from servicebay.plans.writes.orders import merge_requests, read_merged_orders
from servicebay.plans.writes.receipts import build_posting_change
from servicebay.sources.schema import CENTER
from servicebay.sources.scratch import materialize, scratch_scope
from servicebay.sources.store import Append, Location, Replace, Store, Write, open_store
from servicebay.sources.tables import Source, Tables, open_tables

REORDER_PROPOSALS = "reorder_proposals"

# Tables holding the request ids of the latest period and of all periods to date.
OWN_REQUESTS = "period/requests"
ALL_REQUESTS = "period/all_requests"


class Stage(NamedTuple):
    """A pipeline stage. `center` is the report column that identifies the center, if any."""

    name: str
    run: Callable[[Tables, Store], Change]
    center: str | None

    @property
    def summary_table(self) -> str:
        return f"period/{self.name}"


def close_period(
    spark: SparkSession, source: Source, store: Location = None
) -> DataFrame:
    """Run all `STAGES` against one store and return processed row counts by stage and center.

    A period consists of the source's write requests not assigned to an earlier period. Each stage
    reads the output of the previous stages. It either keeps a journal or commits its summary
    atomically with its changes, so an interrupted run resumes at the first stage without a summary
    and applies nothing twice.
    """
    source_tables, store = open_tables(spark, source), open_store(spark, store)
    stamp = source_tables.fingerprint(["write_requests"])
    if not store.is_stamped(OWN_REQUESTS, stamp):
        store.commit(*_build_period_start_writes(source_tables, store), stamp=stamp)
    for stage in STAGES:
        if not store.is_stamped(stage.summary_table, stamp):
            with scratch_scope(spark):
                report, writes = stage.run(Tables.in_store(store, source_tables), store)
                center = col(stage.center) if stage.center else lit(None).cast("string")
                grouped = report.groupBy(
                    lit(stage.name).alias("stage"), center.alias(CENTER)
                )
                summary = grouped.agg(count("*").alias("row_count"))
                store.commit(
                    *writes, Replace(stage.summary_table, summary), stamp=stamp
                )
    return union_all(store.read(stage.summary_table) for stage in STAGES)


def _build_period_start_writes(source_tables: Tables, store: Store) -> list[Write]:
    request_ids = source_tables["write_requests"].select("request_id").distinct()
    if ALL_REQUESTS in store:
        request_ids = lacking(store.read(ALL_REQUESTS))(request_ids)
    return [Replace(OWN_REQUESTS, request_ids), Append(ALL_REQUESTS, request_ids)]


def _book(db: Tables, store: Store) -> Change:
    process_insert_requests(db, store, "book_visit", db["write_requests"])
    return Change(
        make_key_filter(store.read(OWN_REQUESTS))(
            RequestJournal(store, "book_visit").accepted
        )
    )


def _merge_orders(db: Tables, store: Store) -> Change:
    merge_requests(db, store)
    orders = read_merged_orders(store, make_key_filter(store.read(OWN_REQUESTS)))
    return Change(orders.where(col("is_new") | isnotnull("receipt_request_id")))


def _post_stock(db: Tables, store: Store) -> Change:
    postings, writes = build_posting_change(db, store)
    return Change(postings.where(col("outcome").isin("inserted", "updated")), writes)


def _propose_orders(db: Tables, store: Store) -> Change:
    proposals = materialize(reorder_list(db.spark, db))
    return Change(
        proposals, [Replace(REORDER_PROPOSALS, proposals, [CENTER, "part_id"])]
    )


STAGES = (
    Stage("book_services", _book, CENTER),
    Stage("merge_part_orders", _merge_orders, "destination_id"),
    Stage("post_stock_receipts", _post_stock, "site_id"),
    Stage("issue_warranties", warranty_change, None),
    Stage("refresh_latest_service", latest_service_change, None),
    Stage("late_delivery_notices", notice_change, CENTER),
    Stage("reorder_list", _propose_orders, CENTER),
)
