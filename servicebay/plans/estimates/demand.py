"""Forecast chain-wide demand for spare parts.

Visits are aggregated to one row per part and day. All later steps use that table, whose size is
bounded by the number of parts and calendar days.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    bool_or,
    coalesce,
    col,
    explode,
    isnotnull,
    last_day,
    lit,
    median,
    month,
    sequence,
    weekday,
    when,
)

from servicebay.functions.dates import calendar_months_between, truncate_to_month
from servicebay.functions.logic import zero_if_null
from servicebay.plans.workshop.lines import apply_recipes, recipes, with_parts
from servicebay.sources.scratch import materialize
from servicebay.sources.tables import Source, open_tables

HALF_LIFE_MONTHS = 12

# Number of units at which a part's own seasonality has the same weight as chain-wide seasonality.
SEASONALITY_PRIOR = 150.0


def forecast_part_demand(
    spark: SparkSession,
    source: Source,
    *,
    start: date = date(2017, 10, 1),
    months: int = 3
) -> DataFrame:
    """Forecast chain-wide monthly demand for each part, beginning with the month of `start`.

    A forecast is the product of the chain's baseline volume for that month, the part's recent share
    of volume and a part-specific seasonal factor. The model is fit on all visits before the first
    forecast month, regardless of age; `actual_units` holds the observed usage in forecast months.
    """
    db = open_tables(spark, source)
    start_month = lit(start.replace(day=1))
    end = add_months(start_month, months)
    db = db.where("service_history", col("service_date") < end)
    visits = db.without_repeats("service_history")
    demand = materialize(
        apply_recipes(
            db, visits, with_parts(db, recipes(db)).where(col("quantity") > 0)
        )
        .groupBy("part_id", col("service_date").alias("day"))
        .agg(F.sum("quantity").alias("units"))
    ).withColumns(_build_calendar_features(start_month))

    is_history = col("age") > 0
    units = col("units")
    target_months = array(
        *(add_months(start_month, offset) for offset in range(months))
    )
    chain_volumes = materialize(
        _estimate_monthly_volumes(demand.where(is_history), start_month, target_months)
    )
    # Decay is measured from the latest month with demand, so the weights can't all underflow.
    (min_age,) = demand.where(is_history).agg(zero_if_null(F.min("age"))).first()
    recency_weight = F.pow(0.5, (col("age") - min_age) / HALF_LIFE_MONTHS)
    recent_volume = chain_volumes.where(isnotnull("units")).agg(
        F.sum(col("volume") * recency_weight)
    )

    in_season = is_history & (col("season") == month("target"))
    part_stats = (
        demand.withColumn("target", explode(target_months))
        .groupBy("part_id", "target")
        .agg(
            bool_or(is_history).alias("was_used"),
            zero_if_null(F.sum(when(col("month") == col("target"), units))).alias(
                "actual_units"
            ),
            F.sum(when(is_history, units * recency_weight)).alias("recent_units"),
            F.sum(when(in_season, units)).alias("season_units"),
        )
        .where("was_used")
        .withColumn("share", col("recent_units") / recent_volume.scalar())
    )
    expected_units = col("share") * zero_if_null("chain_season_units")
    seasonal_factor = (zero_if_null("season_units") + SEASONALITY_PRIOR) / (
        expected_units + SEASONALITY_PRIOR
    )
    forecast = zero_if_null(col("volume") * col("share") * seasonal_factor)
    return part_stats.join(chain_volumes, col("target") == col("month"), "left").select(
        "part_id",
        col("target").alias("month"),
        "actual_units",
        forecast.alias("forecast_units"),
    )


def _build_calendar_features(start_month: Column) -> dict[str, Column]:
    """Derive calendar features from `day`. `age` is the number of months before `start_month`."""
    return {
        "weekday": weekday("day"),
        "month": truncate_to_month("day"),
        "season": month("day"),
        "age": calendar_months_between("day", start_month),
    }


def _estimate_monthly_volumes(
    history: DataFrame, start_month: Column, target_months: Column
) -> DataFrame:
    """Estimate the baseline `volume` across all parts for each historical and forecast month.

    Months differ in their mix of weekdays, so each is weighted by historical demand per weekday.
    """
    forecast_months = history.sparkSession.range(1).select(explode(target_months))
    days = explode(sequence("month", last_day("month"))).alias("day")
    calendar = history.select("month").union(forecast_months).distinct().select(days)
    weekday_weights = history.groupBy("weekday").agg(F.sum("units").alias("weight"))
    monthly_stats = (
        calendar.withColumns(_build_calendar_features(start_month))
        .join(weekday_weights, "weekday")
        .groupBy("month", "season", "age")
        .agg(F.sum("weight").alias("weight"))
        .join(
            history.groupBy("month").agg(F.sum("units").alias("units")), "month", "left"
        )
        .withColumn("intensity", col("units") / col("weight"))
    )
    season_window = Window.partitionBy("season")
    baseline_intensity = coalesce(median("intensity").over(season_window), "overall")
    return monthly_stats.withColumn(
        "overall", monthly_stats.agg(avg("intensity")).scalar()
    ).withColumns(
        {
            "volume": baseline_intensity * col("weight"),
            "chain_season_units": F.sum("units").over(season_window),
        }
    )
