"""Issue credits for parts that were charged only because their warranty was not registered."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    col,
    explode,
    greatest,
    least,
    pmod,
    sequence,
    shiftright,
    sort_array,
    unix_date,
)

from servicebay.operators.joins import is_small
from servicebay.operators.sieves import BloomFilter
from servicebay.plans.billing.bills import (
    BILLING_INPUTS,
    BILLS,
    select_published_columns,
    bill_all_visits,
    build_detailed_bills,
    sum_parts_cost,
)
from servicebay.plans.fleet.warranties import warranty_change
from servicebay.plans.workshop.coverage import is_under_own_warranty, with_covered_parts
from servicebay.plans.writes.journal import make_key_filter, lacking
from servicebay.sources.schema import PLATE, SERVICE_HISTORY
from servicebay.sources.scratch import materialize
from servicebay.sources.store import Append, Location, Store, Write
from servicebay.sources.tables import Source, Tables, open_for_writing

CREDIT_NOTES = "credit_notes"

# Date bucket numbers wrap around, so even an open-ended warranty maps to only a few buckets.
_DATE_BUCKET_BITS = 7
_NUM_DATE_BUCKETS = 16


def credit_missed_warranties(
    spark: SparkSession, source: Source, store: Location = None
) -> DataFrame:
    """Publish the bills, register the missing warranties, and correct the affected bills.

    Returns all stored credit notes: one per corrected bill, with the count and price of its newly
    covered lines and the old and new totals. Only visits covered by a new warranty are rebilled,
    and only files containing a changed bill are rewritten. Warranties, bills and credit notes are
    committed atomically, so an interrupted run cannot lose or duplicate a credit.
    """
    db, store = open_for_writing(spark, source, store)
    bill_all_visits(spark, db, store)
    missing_warranties, warranty_writes = warranty_change(db, store)
    db_before = _filter_to_affected_visits(db, missing_warranties)
    credit_notes = materialize(_build_credit_notes(db_before))
    writes = [*warranty_writes, Append(CREDIT_NOTES, credit_notes)]
    if not credit_notes.isEmpty():
        # Bills have no unique key, but all bills for one vehicle and date share the same warranties.
        affected_keys = materialize(
            credit_notes.select(PLATE, "service_date").distinct()
        )
        db_after = db_before.replacing(
            warranty_history=db_before["warranty_history"].unionByName(
                missing_warranties
            )
        )
        corrected_bills = make_key_filter(affected_keys)(
            select_published_columns(build_detailed_bills(db_after))
        )
        writes.append(_build_bill_replacement(store, affected_keys, corrected_bills))
    store.commit(*writes)
    store.restamp(BILLS, Tables.in_store(store, db).fingerprint(BILLING_INPUTS))
    return store.read(CREDIT_NOTES)


def _build_bill_replacement(
    store: Store, affected_keys: DataFrame, corrected_bills: DataFrame
) -> Write:
    """Build a write that replaces the bills matching `affected_keys` (plate and service date).

    Nearly all other bills are copied without a shuffle.
    """
    bloom_filter = BloomFilter(affected_keys)

    def filter_affected_bills(bills: DataFrame) -> DataFrame:
        return make_key_filter(affected_keys)(bloom_filter.candidates(bills))

    def replace_bills(bills: DataFrame) -> DataFrame:
        bills_to_rebalance = lacking(affected_keys)(
            bloom_filter.candidates(bills)
        ).unionByName(corrected_bills)
        return bloom_filter.others(bills).unionByName(
            bills_to_rebalance.hint("rebalance", "service_month")
        )

    return store.patch(
        BILLS, filter_affected_bills, replace_bills, regroup=is_small(store.read(BILLS))
    )


def _prefilter_visits_by_warranty(db: Tables, warranties: DataFrame) -> Tables:
    """Use a Bloom filter to drop most visits that `warranties` cannot cover. Skips small tables."""
    if is_small(db["service_history"]):
        return db
    service_bucket, expiration_bucket = (
        shiftright(unix_date(date_col), _DATE_BUCKET_BITS)
        for date_col in ("service_date", "expiration_date")
    )
    buckets = sequence(
        service_bucket,
        greatest(
            service_bucket,
            least(expiration_bucket, service_bucket + _NUM_DATE_BUCKETS - 1),
        ),
    )
    warranty_buckets = warranties.select(PLATE, explode(buckets).alias("_stretch"))
    bloom_filter = BloomFilter(
        warranty_buckets.withColumn("_stretch", pmod("_stretch", _NUM_DATE_BUCKETS))
    )

    def filter_candidates(visits: DataFrame) -> DataFrame:
        visits_with_bucket = visits.withColumn(
            "_stretch", pmod(service_bucket, _NUM_DATE_BUCKETS)
        )
        return bloom_filter.candidates(visits_with_bucket).drop("_stretch")

    return db.narrowed("service_history", filter_candidates)


def _filter_to_affected_visits(db: Tables, missing_warranties: DataFrame) -> Tables:
    """Filter the tables to visits covered by `missing_warranties` and their existing warranties.

    Each visit lists the parts covered by the missing warranties in `gained_parts`.
    """
    candidate_db = _prefilter_visits_by_warranty(db, missing_warranties).replacing(
        warranty_history=missing_warranties
    )
    visits_with_coverage = with_covered_parts(
        candidate_db, candidate_db["service_history"]
    )
    gained_parts = sort_array("covered_parts").alias("gained_parts")
    visits = visits_with_coverage.select(*SERVICE_HISTORY.columns, gained_parts)
    visits = materialize(visits.where(array_size("gained_parts") > 0).distinct())
    warranties = materialize(
        make_key_filter(visits.select(PLATE).distinct())(db["warranty_history"])
    )
    return db.replacing(service_history=visits, warranty_history=warranties)


def _build_credit_notes(db: Tables) -> DataFrame:
    def is_credited(part: Column) -> Column:
        part_id = part["part_id"]
        return array_contains("gained_parts", part_id) & ~is_under_own_warranty(part_id)

    credit = sum_parts_cost(col("credited"))
    return (
        build_detailed_bills(db)
        .withColumn("credited", F.filter("parts", is_credited))
        .where(array_size("credited") > 0)
        .select(
            "service_id",
            "customer_id",
            PLATE,
            "service_date",
            array_size("credited").cast("bigint").alias("credited_lines"),
            credit.alias("credit"),
            col("total_cost").alias("old_total"),
            (col("labor_cost") + (col("parts_cost") - credit)).alias("new_total"),
        )
    )
