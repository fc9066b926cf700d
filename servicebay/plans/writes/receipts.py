"""Apply delivered orders to the stock levels of their source and destination centers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from servicebay.functions.logic import is_true, zero_if_null
from servicebay.operators.changes import assign, one_per_key
from servicebay.operators.joins import broadcast_if_small, look_up, look_up_salted
from servicebay.operators.rules import Check, Unique, validate_rows
from servicebay.plans.quality.rulebook import STOCK_NUMERIC_COLUMNS, ValidationRules
from servicebay.plans.writes.journal import (
    QUARANTINE,
    Change,
    RequestJournal,
    make_key_filter,
    filter_valid_rows,
    build_patch,
)
from servicebay.plans.writes.orders import DELIVERIES, merge_requests
from servicebay.sources.schema import STOCK_LEVELS
from servicebay.sources.scratch import materialize
from servicebay.sources.store import Append, Location, Replace, Store
from servicebay.sources.tables import Source, Tables, open_for_writing

POSTINGS = "stock_postings"
STOCK_KEY = list(STOCK_LEVELS.key)


def post_stock_receipts(
    spark: SparkSession, source: Source, store: Location = None
) -> DataFrame:
    """Merge new orders and receipts, then upsert stock levels from the unposted deliveries.

    A delivery increases stock at its destination and decreases it at its source, for sites that are
    service centers. Each net change is validated on the resulting stock row, and missing rows are
    inserted. Returns the changes from the latest run that had any deliveries.
    """
    db, store = open_for_writing(spark, source, store)
    merge_requests(db, store)
    build_posting_change(db, store).commit(store)
    return store.read(POSTINGS)


def build_posting_change(db: Tables, store: Store) -> Change:
    """Build the change for merged but unposted deliveries, with an empty report if none exist."""
    journal = RequestJournal(store, DELIVERIES)
    deliveries = journal.unseen(store.read(DELIVERIES))
    if deliveries is None:
        return Change(store.read(POSTINGS).limit(0))
    deliveries = _resolve_part_ids(db, deliveries)
    validated = materialize(
        _validate_stock_changes(
            db, _compute_net_changes(db, filter_valid_rows(deliveries))
        )
    )
    valid_changes = filter_valid_rows(validated)
    report = validated.select(*STOCK_KEY, "net_units", "new_quantity", "outcome")

    def upsert_stock(stock: DataFrame) -> DataFrame:
        inserted = valid_changes.where(col("outcome") == "inserted").select(
            stock.columns
        )
        return assign(
            stock, valid_changes.select(*STOCK_KEY, "current_quantity"), STOCK_KEY
        ).unionByName(inserted)

    writes = [
        build_patch(
            db,
            store,
            "stock_levels",
            make_key_filter(valid_changes.select(STOCK_KEY)),
            upsert_stock,
        ),
        Replace(POSTINGS, report, STOCK_KEY),
        Append(
            f"{QUARANTINE}/{POSTINGS}",
            validated.where(isnotnull("rule")).drop("outcome"),
        ),
    ]
    return Change(report, writes + journal.record(deliveries))


def _resolve_part_ids(db: Tables, deliveries: DataFrame) -> DataFrame:
    """Look up the lowest part id for each delivery's maker and part name; flag unknown parts."""
    join_keys = ["maker", "part_name"]
    parts = db["part_catalog"].withColumnRenamed("name", "part_name").groupBy(join_keys)
    part_ids = broadcast_if_small(parts.agg(F.min("id").alias("part_id")))
    known_part_check = Check(
        "unknown_part", join_keys, isnull("part_id"), "no such part"
    )
    return validate_rows(
        look_up_salted(deliveries, part_ids, join_keys, "left"), [known_part_check]
    )


def _compute_net_changes(db: Tables, deliveries: DataFrame) -> DataFrame:
    site_by_sign = create_map(lit(1), "destination_id", lit(-1), "source_id")
    net_changes = (
        deliveries.select("*", explode(site_by_sign).alias("sign", "site_id"))
        .groupBy(STOCK_KEY)
        .agg(F.sum(col("sign") * col("quantity")).alias("net_units"))
    )
    return materialize(
        look_up(net_changes, db.site_ids("center", alias="site_id"), "site_id")
    )


def _validate_stock_changes(db: Tables, changes: DataFrame) -> DataFrame:
    affected_stock = look_up_salted(
        db["stock_levels"], changes.select(STOCK_KEY), STOCK_KEY, "left_semi"
    )
    is_ambiguous = is_true("old_differs")
    new_quantity = when(
        ~is_ambiguous, zero_if_null("old.current_quantity") + col("net_units")
    )
    updated_stock = changes.join(
        one_per_key(affected_stock, STOCK_KEY, "old"), STOCK_KEY, "left"
    ).withColumns(
        {name: col("old")[name] for name in STOCK_NUMERIC_COLUMNS}
        | {
            "current_quantity": new_quantity.try_cast("int"),
            "new_quantity": new_quantity,
        }
    )
    rules = [
        Check("duplicate_key", STOCK_KEY, is_ambiguous, "several different rows"),
        Check(
            "bad_value", ["new_quantity"], isnull("current_quantity"), "beyond 32 bits"
        ),
        *(
            rule
            for rule in ValidationRules(db).stock_levels()
            if not isinstance(rule, Unique)
        ),
    ]
    action = when(isnull("old"), "inserted").otherwise("updated")
    validated = validate_rows(updated_stock, rules).withColumn(
        "outcome", coalesce("rule", action)
    )
    return validated.drop("old", "old_differs")
