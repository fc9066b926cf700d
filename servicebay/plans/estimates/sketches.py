"""Approximate counts and quantiles from mergeable, bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    percentile_approx,
    xxhash64,
    year,
)

from servicebay.functions.logic import all_not_null
from servicebay.plans.billing.bills import bills
from servicebay.sources.schema import CENTER, PLATE
from servicebay.sources.tables import Source, open_tables

# 2^13 registers give a standard error of about 1.2%.
HLL_REGISTER_BITS = 13

# The relative rank error of an estimated quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def approx_vehicles_served(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct vehicles served per center and chain-wide, by year and overall.

    A null center or year marks a total over that dimension. Those rows merge the finest-grained
    sketches instead of rescanning the visits.
    """
    # Plates are hashed first because the sketch would skip empty strings.
    sketch = hll_sketch_agg(xxhash64(PLATE), HLL_REGISTER_BITS)
    return (
        open_tables(spark, source)["service_history"]
        .where(all_not_null([PLATE, CENTER, "service_date"]))
        .groupBy(CENTER, year("service_date").alias("service_year"))
        .agg(count("*").alias("visits"), sketch.alias("plates"))
        .cube(CENTER, "service_year")
        .agg(
            F.sum("visits").alias("visit_count"),
            hll_sketch_estimate(hll_union_agg("plates")).alias("vehicle_estimate"),
        )
    )


def approx_cost_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of visit cost per service type."""
    quantiles = {"p50_cost": 0.5, "p90_cost": 0.9, "p99_cost": 0.99}
    cost_quantiles = percentile_approx(
        "total_cost", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        bills(open_tables(spark, source))
        .where(col("line_count") > 0)
        .groupBy("service_type")
        .agg(
            count("*").alias("bill_count"),
            *(
                cost_quantiles[index].alias(name)
                for index, name in enumerate(quantiles)
            ),
        )
    )


def approx_heavy_customers(
    spark: SparkSession, source: Source, *, share: float = 0.002
) -> DataFrame:
    """Find heavy-hitter customers (fleet accounts) by approximate visit count.

    Returns every customer with more than `share` of the visits and none with less than `share / 2`.
    A frequent-items sketch is built in one pass; the visits are never shuffled by customer.
    """
    # At most this many customers can each have `share / 2` of the visits.
    max_candidates = round(2 / share)
    # The sketch's error is under 3.5 * total visits / tracked items: here, under a tenth of `share`.
    max_items_tracked = 20 * max_candidates
    top_customers = expr(
        f"approx_top_k(customer_id, {max_candidates}, {max_items_tracked})"
    )
    return (
        open_tables(spark, source)["service_history"]
        .where(isnotnull("customer_id"))
        .agg(top_customers.alias("frequent"), count("*").alias("total_visits"))
        .select(
            inline("frequent").alias("customer_id", "visit_estimate"), "total_visits"
        )
        .where(col("visit_estimate") >= 0.75 * share * col("total_visits"))
    )
