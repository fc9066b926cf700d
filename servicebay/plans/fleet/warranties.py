"""Issue warranties for eligible visits and compute exposure from active warranties."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    create_map,
    explode,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    sequence,
)

from servicebay.functions.dates import (
    calendar_months_between,
    truncate_to_month,
    months_later,
)
from servicebay.operators.joins import look_up, shared
from servicebay.operators.spans import merge_spans
from servicebay.plans.workshop.calendar import get_trading_months
from servicebay.plans.workshop.lines import apply_recipes, recipes, with_parts
from servicebay.plans.writes.journal import Change, extend
from servicebay.sources.schema import PLATE, WARRANTY_HISTORY
from servicebay.sources.scratch import materialize
from servicebay.sources.store import Location, Store
from servicebay.sources.tables import Source, Tables, open_for_writing, open_tables


def issue_warranties(
    spark: SparkSession, source: Source, store: Location = None
) -> DataFrame:
    """Backfill missing warranties for eligible past visits and return the appended rows."""
    db, store = open_for_writing(spark, source, store)
    return warranty_change(db, store).commit(store)


def warranty_change(db: Tables, store: Store) -> Change:
    key = list(WARRANTY_HISTORY.key)
    warranty_recipes = with_parts(db, recipes(db)).where(col("warranty") >= 0)
    filtered_db = db.where("service_history", isnotnull("service_date"))
    expiry = months_later(col("service_date"), col("warranty"))
    expected = apply_recipes(
        filtered_db, filtered_db["service_history"], warranty_recipes
    ).select(*key, expiry.alias("expiration_date"), lit(False).alias("registered"))
    registered = db["warranty_history"].select(*key, lit(True).alias("registered"))
    # A single aggregation both deduplicates and excludes already registered warranties.
    missing = materialize(
        expected.unionByName(registered, allowMissingColumns=True)
        .groupBy(key)
        .agg(
            F.max("expiration_date").alias("expiration_date"),
            F.max("registered").alias("known"),
        )
        .where(~col("known"))
        .drop("known")
    )
    return Change(missing, extend(db, store, "warranty_history", missing))


def warranty_exposure_monthly(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count of vehicles under warranty and list-price exposure per trading month and part.

    Warranty intervals are merged per vehicle and part, then converted to +1 (start) and -1 (end)
    deltas. Months are exploded only after aggregation, per part rather than per warranty, and only
    between the first and last trading month.
    """
    db = open_tables(spark, source)
    trading_months = shared(get_trading_months(db))
    first_month, last_month = (
        trading_months.agg(fn("month")).scalar() for fn in (F.min, F.max)
    )
    intervals = (
        db["warranty_history"]
        .where(col("expiration_date") >= col("service_date"))
        .select(
            PLATE,
            "part_id",
            add_months(
                greatest(truncate_to_month("service_date"), first_month), -1
            ).alias("after"),
            least(truncate_to_month("expiration_date"), last_month).alias("until"),
        )
    )
    deltas = create_map(lit(1), col("after"), lit(-1), col("until"))
    window = Window.partitionBy("part_id").orderBy("after")
    month_offsets = sequence(lit(1), calendar_months_between("after", "until"))
    counts = (
        merge_spans(intervals, [PLATE, "part_id"])
        .select("part_id", explode(deltas).alias("step", "after"))
        .groupBy("part_id", "after")
        .agg(F.sum("step").alias("step"))
        .withColumns(
            {
                "vehicle_count": F.sum("step").over(window),
                "until": lead("after").over(window),
            }
        )
        .where(col("vehicle_count") > 0)
        .withColumn("months_on", explode(month_offsets))
        .withColumn("month", add_months("after", "months_on"))
        .join(trading_months, "month", "left_semi")
    )
    prices = db["part_catalog"].select(col("id").alias("part_id"), "price")
    exposure = col("vehicle_count") * col("price")
    return look_up(counts, prices, "part_id", "left").select(
        "month", "part_id", "vehicle_count", exposure.alias("exposure")
    )
