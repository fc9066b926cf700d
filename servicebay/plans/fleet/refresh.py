"""Refresh stored values and aggregates derived from visits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from servicebay.functions.logic import all_not_null, zero_if_null
from servicebay.operators.changes import increment_totals
from servicebay.operators.joins import look_up_salted, union_all
from servicebay.operators.rules import validate_rows
from servicebay.plans.quality.rulebook import ValidationRules
from servicebay.plans.writes.inserts import get_insert_rules, build_insert_rows
from servicebay.plans.writes.journal import (
    Change,
    RequestJournal,
    filter_valid_rows,
    build_keyed_update,
    read_validated_requests,
)
from servicebay.sources.schema import CENTER, PLATE
from servicebay.sources.scratch import materialize
from servicebay.sources.store import Location, Replace, Store, Upsert, open_store
from servicebay.sources.tables import Source, Tables, open_for_writing, open_tables

DAILY_VISITS = "daily_visits"
DAILY_VISITS_KEY = [CENTER, "service_date"]


def get_latest_visits(visits: DataFrame) -> DataFrame:
    """Return the latest visit and first service date per license plate, from a batch or stream.

    Date ties are broken deterministically by the greatest starting time, id and service type.
    """
    latest_visit = F.max(struct("service_date", "starting_time", "id", "service_type"))
    return (
        visits.where(all_not_null([PLATE, "service_date", "service_type"]))
        .groupBy(PLATE)
        .agg(
            latest_visit.alias("last"),
            F.min("service_date").alias("first_service_date"),
        )
        .select(
            PLATE,
            col("last.id").alias("service_id"),
            col("last.service_date").alias("latest_service_date"),
            col("last.service_type").alias("latest_service_type"),
            "first_service_date",
        )
    )


def refresh_latest_service(
    spark: SparkSession, source: Source, store: Location = None
) -> DataFrame:
    """Advance each vehicle's manually maintained latest service fields and return the changes."""
    db, store = open_for_writing(spark, source, store)
    return latest_service_change(db, store).commit(store)


def latest_service_change(db: Tables, store: Store) -> Change:
    old_date = col("old_service_date")
    changes = materialize(
        db["vehicles"]
        .select(
            PLATE,
            col("latest_service_type").alias("old_service_type"),
            col("latest_service_date").alias("old_service_date"),
        )
        .join(get_latest_visits(db["service_history"]), PLATE)
        .where(old_date.isNull() | (old_date < col("latest_service_date")))
        .select(
            PLATE,
            "old_service_type",
            old_date,
            "latest_service_type",
            "latest_service_date",
        )
    )
    return Change(changes, [build_keyed_update(db, store, "vehicles", changes)])


def refresh_daily_visits(
    spark: SparkSession, source: Source, store: Location = None
) -> DataFrame:
    """Merge valid new bookings into the stored visit counts per center and day.

    The full history is aggregated only if the summary table does not exist yet; later runs upsert
    only the days with new bookings. If the source is a store that has already validated some
    bookings, those results are reused. Returns every day, with this run's merge action.
    """
    db = open_tables(spark, source)
    store = open_store(spark, store)
    validated = read_validated_requests(db, "book_visit")
    if DAILY_VISITS not in store:
        history = db["service_history"]
        if validated is not None:
            history = look_up_salted(
                history, filter_valid_rows(validated).select("id"), "id", "left_anti"
            )
        store.commit(
            Replace(DAILY_VISITS, _count_daily_visits(history), DAILY_VISITS_KEY)
        )
    existing = store.read(DAILY_VISITS)
    journal = RequestJournal(store, DAILY_VISITS)
    if unprocessed := _get_unprocessed_bookings(db, validated, journal):
        bookings = union_all(unprocessed)
        counts = increment_totals(
            existing, _count_daily_visits(filter_valid_rows(bookings)), DAILY_VISITS_KEY
        )
        store.commit(
            Upsert(DAILY_VISITS, counts, DAILY_VISITS_KEY), *journal.record(bookings)
        )

    previous = zero_if_null("previous_count")
    added = col("visit_count") - previous
    action = (
        when(previous == 0, "inserted")
        .when(added == 0, "unchanged")
        .otherwise("updated")
    )
    return (
        store.read(DAILY_VISITS)
        .join(
            existing.withColumnRenamed("visit_count", "previous_count"),
            DAILY_VISITS_KEY,
            "left",
        )
        .select(
            *DAILY_VISITS_KEY,
            previous.alias("previous_count"),
            added.alias("added_count"),
            "visit_count",
            action.alias("merge_action"),
        )
    )


def _get_unprocessed_bookings(
    db: Tables, validated: DataFrame | None, journal: RequestJournal
) -> list[DataFrame]:
    """Return bookings not yet processed for the summary, validating any not in `validated`."""
    requests, prevalidated = build_insert_rows(db["write_requests"], "book_visit"), None
    if validated is not None:
        requests = requests.join(validated, "request_id", "left_anti")
        prevalidated = journal.unseen(validated)
    if (requests := journal.unseen(requests)) is not None:
        if journal.exists:
            db = db.replacing(
                service_history=union_all([db["service_history"], journal.accepted])
            )
        requests = validate_rows(
            requests,
            get_insert_rules(ValidationRules(db, arrival="request_id"), "book_visit"),
        )
    return [df for df in (requests, prevalidated) if df is not None]


def _count_daily_visits(visits: DataFrame) -> DataFrame:
    valid_visits = visits.where(all_not_null([*DAILY_VISITS_KEY, PLATE]))
    return valid_visits.groupBy(DAILY_VISITS_KEY).agg(count("*").alias("visit_count"))
