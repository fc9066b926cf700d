"""Models that predict late deliveries and vehicle mileage."""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    dayofyear,
    exp,
    floor,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    log2,
    month,
    struct,
    when,
)

from servicebay.functions.logic import all_not_null, zero_if_null
from servicebay.operators.effects import (
    huber_loss,
    logistic,
    logistic_loss,
    with_model_score,
)
from servicebay.plans.quality.rulebook import EARLIEST_YEAR, LATEST_YEAR
from servicebay.sources.schema import PLATE
from servicebay.sources.scratch import materialize
from servicebay.sources.tables import Source, open_tables

# Each order has a weight of about 0.16, so a source's effect is shrunk by half at ~15 deliveries.
LATENESS_PRIORS = {
    "source_id": 2.5,
    "season": 12.0,
    "part_name": 12.0,
    "order_size": 25.0,
}

# Each mileage reading has a weight of 1.
MILEAGE_PRIORS = {"make": 3.0, "whole_years": 20.0, "customer_id": 25.0}


def predict_late_delivery(
    spark: SparkSession, source: Source, *, cutoff: date = date(2017, 1, 1)
) -> DataFrame:
    """Predict the probability of late delivery for each order placed on or after `cutoff`.

    The log odds are a sum of effects for source, month, part and order size,
    fit on the orders that were placed and delivered before the cutoff.
    """
    order_date = col("order_placement_date")
    delivery_date = col("actual_delivery_date")
    was_late = delivery_date > col("expected_delivery_date")
    orders = materialize(
        open_tables(spark, source)
        .without_repeats("part_orders")
        .where(all_not_null(["order_placement_date", "expected_delivery_date"]))
        .select(
            "id",
            order_date,
            "source_id",
            "part_name",
            month(order_date).alias("season"),
            floor(log2("quantity")).alias("order_size"),
            was_late.alias("was_late"),
            when(
                (order_date < cutoff) & (delivery_date < cutoff), was_late.cast("int")
            ).alias("lesson"),
        )
    )
    late_count, on_time_count = orders.agg(
        *(count_if(col("lesson") == label) for label in (1, 0))
    ).first()
    intercept = math.log((late_count + 1) / (on_time_count + 1))
    return (
        with_model_score(orders, "lesson", intercept, LATENESS_PRIORS, logistic_loss)
        .where(order_date >= cutoff)
        .withColumn("late_probability", logistic(col("score")))
        .select("id", order_date, "source_id", "was_late", "late_probability")
    )


def estimate_mileage(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each serviced vehicle's mileage at its latest service, alongside the recorded value.

    Mileage is age times annual mileage, which has factors for vehicle model, age and owner.
    Vehicles whose plate ends in 0 or 1 are held out of the fit for validation.
    """
    year = col("manufacture_year")
    mileage = col("last_recorded_mileage")
    age = (
        F.year("latest_service_date") - year + dayofyear("latest_service_date") / 365.25
    )
    log_annual_mileage = log1p("recorded_mileage") - log("years_driven")
    vehicles = (
        open_tables(spark, source)["vehicles"]
        .where(
            isnotnull("latest_service_date") & year.between(EARLIEST_YEAR, LATEST_YEAR)
        )
        .select(
            PLATE,
            "customer_id",
            struct("maker", "model").alias("make"),
            floor(age).alias("whole_years"),
            greatest(age, lit(0.25)).alias("years_driven"),
            col(PLATE).substr(-1, 1).isin("0", "1").alias("held_out"),
            when(mileage >= 0, mileage).alias("recorded_mileage"),
        )
        .withColumn("lesson", when(~col("held_out"), log_annual_mileage))
    )
    (intercept,) = vehicles.agg(zero_if_null(avg("lesson"))).first()
    estimate = exp("score") * col("years_driven")
    return with_model_score(
        vehicles, "lesson", intercept, MILEAGE_PRIORS, huber_loss
    ).select(PLATE, "held_out", "recorded_mileage", estimate.alias("estimated_mileage"))
