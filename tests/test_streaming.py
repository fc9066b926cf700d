"""Test that streaming results are unaffected by batch boundaries, restarts or redelivered rows."""

import random
from functools import partial

import pytest

from servicebay import Store, open_tables
from servicebay.plans.writes.inserts import get_request_outcomes
from servicebay.session import settings
from servicebay.streaming import admission, sql, supply, visits
from servicebay.streaming.runner import read_file_stream
from tests.support import (
    assert_matches_sql,
    read_tables,
    get_reference_sql,
    stopping_at,
    write_tables,
)

# Each backfill job, paired with a table that it writes in every micro-batch.
BACKFILLS = [
    (admission.stream_book_services, "service_history"),
    (admission.stream_place_orders, "part_orders"),
    (admission.stream_notifications, "notifications"),
    (visits.stream_daily_visits, visits.DAILY_ACTIVITY),
    (visits.stream_weekly_hours, visits.WEEKLY_HOURS),
    (visits.stream_latest_service, visits.LATEST_SERVICE),
    (supply.stream_order_fulfilment, supply.ORDER_FULFILMENT),
    (supply.stream_low_stock_alerts, supply.LOW_STOCK_ALERTS),
]


@pytest.mark.parametrize(("job", "table"), BACKFILLS)
def test_writes_exactly_once_despite_failures_before_and_after_commit(
    spark, odd, tmp_path, job, table
):
    with stopping_at(table, commit=2):
        job(spark, odd, tmp_path, batches=4)
    with stopping_at(table, published=True):
        job(spark, odd, tmp_path)
    assert_matches_sql(job(spark, odd, tmp_path), odd, get_reference_sql(job))


def test_completed_backfill_is_idempotent_and_rejects_different_source(
    spark, small, odd, tmp_path
):
    for _ in range(2):
        weekly_hours_df = visits.stream_weekly_hours(spark, small, tmp_path, batches=1)
    with pytest.raises(ValueError, match="another service_history"):
        visits.stream_weekly_hours(spark, odd, tmp_path)
    assert_matches_sql(weekly_hours_df, small, sql.STREAM_WEEKLY_HOURS)


def test_state_store_uses_configured_shuffle_partitions_for_small_input(
    spark, small, tmp_path
):
    num_partitions = spark.sparkContext.defaultParallelism + 2
    with settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
        visits.stream_latest_service(spark, small, tmp_path, batches=1)
    assert (
        len(list(tmp_path.glob("_streams/*/checkpoint/state/0/[0-9]*")))
        == num_partitions
    )


def run_file_batches(
    spark, folder, table: str, batches: list[list[dict]], start_job
) -> None:
    """Write one input file per batch and run the job after each to simulate scheduled runs."""
    (folder / "inbox").mkdir()
    for batch_id, rows in enumerate(batches):
        staged_file = (
            write_tables(folder / "outbox", **{table: rows}) / f"{table}.parquet"
        )
        (folder / "inbox" / f"{batch_id}.parquet").write_bytes(staged_file.read_bytes())
        stream_df = read_file_stream(spark, str(folder / "inbox"), table)
        start_job(stream_df, availableNow=True).awaitTermination()


def make_unordered_batches(rows: list[dict]) -> list[list[dict]]:
    rows = random.Random(5).sample(rows, len(rows))
    return [rows[:10], rows[10:900], rows[900:]]


def make_batches_with_late_duplicates(requests: list[dict]) -> list[list[dict]]:
    rows = sorted(requests, key=lambda request: request["request_id"])
    return [rows[:500], rows[100:900], rows[900:] + rows[:300]]


def test_redelivered_bookings_are_deduplicated(spark, odd, tmp_path):
    db = open_tables(spark, odd)
    store = Store(spark, tmp_path / "store")
    source_tables = read_tables(odd)
    job = partial(admission.start_admission, db=db, store=store, kind="book_visit")
    batches = make_batches_with_late_duplicates(source_tables["write_requests"])
    run_file_batches(spark, tmp_path, "write_requests", batches, job)

    outcomes_df = get_request_outcomes(store, "book_visit")
    assert_matches_sql(outcomes_df, odd, sql.STREAM_BOOK_SERVICES)
    accepted_count = outcomes_df.where("outcome = 'accepted'").count()
    assert (
        store.read("service_history").count()
        == len(source_tables["service_history"]) + accepted_count
    )


def test_redelivered_bookings_do_not_reserve_extra_stock(spark, odd, tmp_path):
    store = Store(spark, tmp_path / "store")
    job = partial(
        supply.start_low_stock_alerts, db=open_tables(spark, odd), store=store
    )
    batches = make_batches_with_late_duplicates(read_tables(odd)["write_requests"])
    run_file_batches(spark, tmp_path, "write_requests", batches, job)
    assert_matches_sql(
        store.read(supply.LOW_STOCK_ALERTS), odd, sql.STREAM_LOW_STOCK_ALERTS
    )


def test_daily_visits_are_aggregated_across_batches(spark, odd, tmp_path):
    store = Store(spark, tmp_path / "store")
    job = partial(visits.start_daily_visits, db=open_tables(spark, odd), store=store)
    batches = make_unordered_batches(read_tables(odd)["service_history"])
    run_file_batches(spark, tmp_path, "service_history", batches, job)
    assert_matches_sql(store.read(visits.DAILY_ACTIVITY), odd, sql.STREAM_DAILY_VISITS)


def test_late_arriving_visit_does_not_overwrite_newer_visit(spark, odd, tmp_path):
    store = Store(spark, tmp_path / "store")
    job = partial(visits.start_latest_service, store=store)
    batches = make_unordered_batches(read_tables(odd)["service_history"])
    run_file_batches(spark, tmp_path, "service_history", batches, job)
    assert_matches_sql(
        store.read(visits.LATEST_SERVICE), odd, sql.STREAM_LATEST_SERVICE
    )


def test_fulfilment_handles_receipt_arriving_before_order(spark, odd, tmp_path):
    store = Store(spark, tmp_path / "store")
    job = partial(supply.start_order_fulfilment, store=store)
    batches = make_unordered_batches(read_tables(odd)["write_requests"])
    run_file_batches(spark, tmp_path, "write_requests", batches, job)
    assert_matches_sql(
        store.read(supply.ORDER_FULFILMENT), odd, sql.STREAM_ORDER_FULFILMENT
    )
