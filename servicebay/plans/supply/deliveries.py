"""Audit expected delivery dates and generate late delivery notifications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    date_format,
    format_string,
    isnotnull,
    lit,
    regexp_extract,
)

from servicebay.functions.dates import business_days_between, business_days_later
from servicebay.functions.logic import is_true, zero_if_null
from servicebay.operators.joins import broadcast_if_small, look_up, look_up_salted
from servicebay.operators.ordered import total, with_preceding_aggregates
from servicebay.plans.workshop.lines import with_parts
from servicebay.plans.writes.journal import Change, extend
from servicebay.sources.schema import CENTER, NOTIFICATIONS
from servicebay.sources.scratch import materialize
from servicebay.sources.store import Location, Store
from servicebay.sources.tables import Source, Tables, open_for_writing, open_tables


def delivery_date_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders whose expected delivery date doesn't match the computed due date.

    The due date is the placement date plus the supplier's delivery window in business days.
    """
    db = open_tables(spark, source)
    delivery_windows = (
        with_parts(db, db["stock_levels"].where(col("delivery_window") >= 0))
        .groupBy(col("site_id").alias("source_id"), "part_maker", "part_name")
        .agg(F.min("delivery_window").alias("delivery_window"))
        .withColumnRenamed("part_maker", "maker")
    )
    orders = db["part_orders"].where(isnotnull("order_placement_date"))
    due_date = business_days_later(col("order_placement_date"), col("delivery_window"))
    return (
        look_up_salted(orders, delivery_windows, ["source_id", "maker", "part_name"])
        .withColumn("due_date", due_date)
        .where(~is_true(col("expected_delivery_date") == col("due_date")))
        .distinct()
        .select(
            "id",
            "source_id",
            "order_placement_date",
            "expected_delivery_date",
            "delivery_window",
            "due_date",
        )
    )


def late_delivery_notices(
    spark: SparkSession, source: Source, store: Location = None
) -> DataFrame:
    """Create a notice for the receiving center of each order at least one business day late.

    All notices are returned. Those not already in `notifications` are appended with new IDs.
    """
    db, store = open_for_writing(spark, source, store)
    return notice_change(db, store).commit(store)


def notice_change(db: Tables, store: Store) -> Change:
    delay = business_days_between(
        col("expected_delivery_date"), col("actual_delivery_date")
    )
    message = concat_ws(
        " ",
        lit("Order"),
        "id",
        lit("for"),
        concat(col("quantity").cast("string"), lit(" x")),
        coalesce("part_name", lit("an unnamed part")),
        concat(lit("from "), "source_id"),
        format_string("arrived %d business day(s) late.", delay),
    )
    centers = db.site_ids("center", alias="destination_id")
    notices = materialize(
        look_up_salted(
            db["part_orders"].where(delay >= 1), centers, "destination_id", "left_semi"
        )
        .distinct()
        .select(
            col("id").alias("order_id"),
            col("destination_id").alias(CENTER),
            col("actual_delivery_date").alias("starting_date"),
            "source_id",
            delay.alias("business_days_late"),
            message.alias("order_message"),
        )
    )
    content_cols = [column for column in NOTIFICATIONS.columns if column != "id"]
    new_notices = notices.select(content_cols).exceptAll(
        db["notifications"].select(content_cols)
    )
    notices_with_ids = _assign_notice_ids(new_notices, db["notifications"])
    return Change(notices, extend(db, store, "notifications", notices_with_ids))


def _assign_notice_ids(notices: DataFrame, existing: DataFrame) -> DataFrame:
    """Assign IDs such as N201603070001: the date plus a daily sequence continuing from `existing`."""
    day, seq = (regexp_extract("id", r"\AN(\d{8})(\d+)\z", group) for group in (1, 2))
    max_seqs = existing.groupBy(day.alias("day")).agg(
        F.max(seq.try_cast("bigint")).alias("used")
    )
    dated = notices.withColumn(
        "day", date_format("starting_date", "yyyyMMdd").substr(-8, 8)
    )
    indexed = with_preceding_aggregates(
        dated, ["day"], notices.columns, earlier=total(lit(1))
    )
    notice_id = format_string(
        "N%s%04d", "day", zero_if_null("used") + col("earlier") + 1
    )
    return look_up(indexed, broadcast_if_small(max_seqs), "day", "left").withColumn(
        "id", notice_id
    )
