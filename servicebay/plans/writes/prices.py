"""Apply a price list to the catalog and report the billing impact."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from servicebay.functions.logic import zero_if_null
from servicebay.operators.changes import assign
from servicebay.operators.joins import look_up
from servicebay.operators.rules import Check, Unique, validate_rows
from servicebay.plans.billing.pricing import price_list
from servicebay.plans.quality.rulebook import ValidationRules
from servicebay.plans.workshop.coverage import is_under_own_warranty, with_covered_parts
from servicebay.plans.workshop.lines import with_recipe
from servicebay.plans.writes.journal import (
    filter_valid_rows,
    quarantine,
    rewrite,
    with_outcome,
)
from servicebay.sources.scratch import materialize
from servicebay.sources.store import Location
from servicebay.sources.tables import Source, Tables, open_for_writing


def apply_price_list(
    spark: SparkSession,
    source: Source,
    store: Location = None,
    *,
    prices: str | DataFrame
) -> DataFrame:
    """Store the `listed_price` of each `part_id` in `prices`, a Parquet path or a DataFrame.

    A price is rejected if its part is unknown, has conflicting prices in the list, or would violate
    a catalog rule, even one it already violated. Returns each entry with its outcome and the change
    in the part's charged and waived amounts across all bills under the new price.
    """
    db, store = open_for_writing(spark, source, store)
    prices = spark.read.parquet(prices) if isinstance(prices, str) else prices
    listed_prices = prices.select(
        col("part_id").alias("id"), col("listed_price").cast("bigint")
    )
    parts = (
        db["part_catalog"]
        .withColumnRenamed("price", "old_price")
        .withColumn("known", lit(1))
    )
    updated_parts = look_up(listed_prices.distinct(), parts, "id", "left")
    updated_parts = updated_parts.withColumn(
        "price", col("listed_price").try_cast("int")
    )
    is_overflow = isnotnull("listed_price") & isnull("price")
    rules = [
        Check("unknown_id", ["id"], isnull("known"), "no such part"),
        Check("bad_value", ["listed_price"], is_overflow, "beyond 32 bits"),
        *ValidationRules(db).part_catalog(),
        Unique("duplicate_key", ["id"], problem="listed at several prices"),
    ]
    validated = materialize(validate_rows(updated_parts, rules).drop("known"))
    catalog = assign(
        db["part_catalog"], filter_valid_rows(validated).select("id", "price"), ["id"]
    )
    store.commit(
        rewrite("part_catalog", catalog), quarantine(store, "price_list", validated)
    )

    price_delta = when(
        isnull("rule"), zero_if_null("listed_price") - zero_if_null("old_price")
    )
    outcomes = with_outcome(validated).withColumnRenamed("id", "part_id")
    return outcomes.join(_count_billed_units(db), "part_id", "left").select(
        "part_id",
        "old_price",
        "listed_price",
        "outcome",
        zero_if_null(price_delta * col("charged")).alias("parts_cost_change"),
        zero_if_null(price_delta * col("waived")).alias("waived_cost_change"),
    )


def _count_billed_units(db: Tables) -> DataFrame:
    """Sum charged and waived units per part. Unit totals suffice, as cost is linear in price."""
    prices_with_labor = price_list(db).where(isnotnull("labor"))
    line_items = with_recipe(
        with_covered_parts(db, db.without_repeats("service_history")), prices_with_labor
    )
    is_covered = is_under_own_warranty(col("part_id"))
    quantity = col("quantity")
    return line_items.groupBy("part_id").agg(
        F.sum(when(~is_covered, quantity)).alias("charged"),
        F.sum(when(is_covered, quantity)).alias("waived"),
    )
