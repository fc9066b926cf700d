"""Streaming aggregations over service visits, which may arrive out of order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    isnotnull,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from servicebay.functions.dates import truncate_to_week
from servicebay.functions.logic import all_not_null
from servicebay.operators.joins import with_membership
from servicebay.plans.fleet.refresh import DAILY_VISITS_KEY, get_latest_visits
from servicebay.plans.workshop.lines import (
    REPAIR,
    compute_visit_hours,
    get_service_types_by_base_type,
)
from servicebay.sources.schema import CENTER, PLATE
from servicebay.sources.scratch import materialize
from servicebay.sources.store import Location, Store, Upsert, open_store
from servicebay.sources.tables import Source, Tables, open_tables
from servicebay.streaming.runner import BACKFILL_BATCHES, add_to_totals, backfill, start

DAILY_ACTIVITY = "daily_activity"
WEEKLY_HOURS = "weekly_hours"
LATEST_SERVICE = "latest_service"


def start_daily_visits(
    visits: DataFrame, db: Tables, store: Store, **trigger: object
) -> StreamingQuery:
    """Start a query that counts distinct visits, repairs and vehicles per center and day.

    Results go to `daily_activity`.
    """

    def aggregate_batch(batch: DataFrame, batch_id: int) -> None:
        events = with_membership(
            materialize(batch, store.spark),
            get_service_types_by_base_type(db, REPAIR),
            "is_repair",
        )
        counts = events.groupBy(DAILY_VISITS_KEY).agg(
            count_if("is_visit").alias("visit_count"),
            count_if(col("is_visit") & col("is_repair")).alias("repair_count"),
            count_if(~col("is_visit")).alias("vehicle_count"),
        )
        add_to_totals(store, DAILY_ACTIVITY, DAILY_VISITS_KEY, counts, batch_id)

    # Explode each row into a visit event and a vehicle-day event. Deduplication state holds only a
    # 16-byte digest per distinct event. There is no watermark, as rows can be arbitrarily late.
    is_visit = col("is_visit")
    visit_key, vehicle_key = (
        struct(is_visit, *cols) for cols in (visits.columns, [*DAILY_VISITS_KEY, PLATE])
    )
    dedup_key = when(is_visit, to_json(visit_key)).otherwise(to_json(vehicle_key))
    distinct_events = (
        visits.where(all_not_null(DAILY_VISITS_KEY))
        .withColumn("is_visit", explode(lit([True, False])))
        .where(is_visit | isnotnull(PLATE))
        .withColumn("digest", unhex(sha2(dedup_key, 256).substr(1, 32)))
        .select(*DAILY_VISITS_KEY, "service_type", is_visit, "digest")
        .dropDuplicates(["digest"])
        .drop("digest")
    )
    return start(distinct_events, store, DAILY_ACTIVITY, aggregate_batch, **trigger)


def start_weekly_hours(
    visits: DataFrame, db: Tables, store: Store, **trigger: object
) -> StreamingQuery:
    """Start a query that sums line counts and task hours per center, mechanic and week.

    Results go to `weekly_hours`.
    """
    key = [CENTER, "mechanic_name", "week_start"]

    def aggregate_batch(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch, store.spark)
        batch_totals = (
            compute_visit_hours(db.replacing(service_history=batch), batch)
            .groupBy(key)
            .agg(F.sum("line_count").alias("line_count"), F.sum("hours").alias("hours"))
        )
        add_to_totals(store, WEEKLY_HOURS, key, batch_totals, batch_id)

    valid_visits = visits.withColumn(
        "week_start", truncate_to_week("service_date")
    ).where(all_not_null(key))
    valid_visits = valid_visits.select(*key, PLATE, "service_type")
    return start(valid_visits, store, WEEKLY_HOURS, aggregate_batch, **trigger)


def start_latest_service(
    visits: DataFrame, store: Store, **trigger: object
) -> StreamingQuery:
    """Start a query that upserts the latest visit and first service date per license plate.

    Results go to `latest_service`.
    """

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        store.commit(Upsert(LATEST_SERVICE, batch, [PLATE]))

    return start(
        get_latest_visits(visits), store, LATEST_SERVICE, upsert_batch, **trigger
    )


def stream_daily_visits(
    spark: SparkSession,
    source: Source,
    store: Location = None,
    *,
    batches: int = BACKFILL_BATCHES
) -> DataFrame:
    """Backfill and return exact, deduplicated activity counts per center and day."""
    db = open_tables(spark, source)
    store = open_store(spark, store)
    start_job = partial(start_daily_visits, db=db, store=store)
    backfill(db, store, DAILY_ACTIVITY, "service_history", start_job, batches)
    return store.read(DAILY_ACTIVITY)


def stream_weekly_hours(
    spark: SparkSession,
    source: Source,
    store: Location = None,
    *,
    batches: int = BACKFILL_BATCHES
) -> DataFrame:
    """Backfill and return each mechanic's task hours per center and week."""
    db = open_tables(spark, source)
    store = open_store(spark, store)
    start_job = partial(start_weekly_hours, db=db, store=store)
    backfill(db, store, WEEKLY_HOURS, "service_history", start_job, batches)
    return store.read(WEEKLY_HOURS)


def stream_latest_service(
    spark: SparkSession,
    source: Source,
    store: Location = None,
    *,
    batches: int = BACKFILL_BATCHES
) -> DataFrame:
    """Backfill and return the latest visit per license plate.

    A late-arriving older visit never overwrites a newer one.
    """
    db = open_tables(spark, source)
    store = open_store(spark, store)
    start_job = partial(start_latest_service, store=store)
    backfill(db, store, LATEST_SERVICE, "service_history", start_job, batches)
    return store.read(LATEST_SERVICE)
