"""All data held on a customer, stored for lookup by customer id.

Access and erasure requests need this data, which is spread across four tables sorted by other
keys. This module consolidates it into one table, clustered by customer and date.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct

from servicebay.operators.joins import look_up_salted, union_all
from servicebay.operators.search import filter_by_values, is_one_of
from servicebay.sources.schema import PLATE, TABLES
from servicebay.sources.scratch import materialize, scratch_scope
from servicebay.sources.store import Location, Replace, Store, open_store
from servicebay.sources.tables import Source, Tables, open_tables

CUSTOMER_RECORDS = "customer_records"

# Maps each entry kind to its source table. The source row is stored in a struct named for the kind.
ENTRY_TABLES = {
    "profile": "customers",
    "vehicle": "vehicles",
    "visit": "service_history",
    "warranty": "warranty_history",
}


def fetch_customer_records(
    spark: SparkSession,
    source: Source,
    store: Location = None,
    *,
    customer_id: str | None = None,
    visits_until: date | None = None,
) -> DataFrame:
    """Return the records of one customer, or of all customers with an update or delete request.

    The `customer_records` table is rebuilt first, unless it is already up to date.
    """
    db = open_tables(spark, source)
    store = open_store(spark, store)
    store_records(db, store)
    if customer_id is None:
        is_customer_request = col("kind").isin("update_customer", "delete_customer")
        customer_ids = db["write_requests"].where(is_customer_request).select("row_id")
    else:
        customer_ids = [customer_id]
    detail_columns = (
        "profile.name",
        "vehicle.model",
        "visit.service_type",
        "warranty.part_id",
    )
    return fetch_records(store, customer_ids, visits_until).select(
        "customer_id",
        "entry_kind",
        coalesce(
            *(f"{kind}.{PLATE}" for kind in ("vehicle", "visit", "warranty"))
        ).alias(PLATE),
        coalesce(*detail_columns).alias("detail"),
        "entry_date",
        col("visit.id").alias("service_id"),
        "warranty.expiration_date",
    )


def store_records(db: Tables, store: Store) -> None:
    """Overwrite `customer_records` with the entries for every customer id, including orphaned ids.

    Rows are deduplicated and passwords are excluded. A visit is attributed to the billed customer,
    and a warranty to the vehicle's owner.
    """
    fingerprint = db.fingerprint(ENTRY_TABLES.values())
    if store.is_stamped(CUSTOMER_RECORDS, fingerprint):
        return

    def build_entries(
        kind: str, df: DataFrame, id_col: str, date_col: str | None
    ) -> DataFrame:
        columns = [
            name for name in TABLES[ENTRY_TABLES[kind]].columns if name != "password"
        ]
        return df.where(isnotnull(id_col)).select(
            col(id_col).alias("customer_id"),
            lit(kind).alias("entry_kind"),
            (col(date_col) if date_col else lit(None).cast("date")).alias("entry_date"),
            struct(columns).alias(kind),
        )

    owners = db["vehicles"].select(PLATE, "customer_id")
    warranties = db.without_repeats("warranty_history")
    warranties = look_up_salted(warranties, owners, PLATE, keys=db["warranty_history"])
    records = union_all(
        [
            build_entries("profile", db["customers"], "id", None),
            build_entries("vehicle", db["vehicles"], "customer_id", "purchase_date"),
            build_entries(
                "visit",
                db.without_repeats("service_history"),
                "customer_id",
                "service_date",
            ),
            build_entries("warranty", warranties, "customer_id", "service_date"),
        ]
    )
    with scratch_scope(db.spark):
        # Materialize to avoid recomputation: clustering samples its input before sorting it.
        records, cluster_keys = materialize(records), ["customer_id", "entry_date"]
        store.commit(
            Replace(CUSTOMER_RECORDS, records, cluster_by=cluster_keys),
            stamp=fingerprint,
        )


def fetch_records(
    store: Store,
    customer_ids: DataFrame | Iterable[str],
    visits_until: date | None = None,
) -> DataFrame:
    """Return the full stored entries for `customer_ids`, an iterable or single-column DataFrame.

    If `visits_until` is set, visits after that date or with a null date are excluded.
    """
    records = store.read(CUSTOMER_RECORDS)
    if visits_until is not None:
        is_within_cutoff = col("entry_date") <= visits_until
        records = records.where((col("entry_kind") != "visit") | is_within_cutoff)
    if isinstance(customer_ids, DataFrame):
        return filter_by_values(records, customer_ids.toDF("customer_id"))
    return records.where(is_one_of("customer_id", list(customer_ids)))
