"""Monthly employee payroll."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, when

from servicebay.functions.dates import truncate_to_month
from servicebay.functions.logic import is_true, zero_if_null
from servicebay.operators.joins import look_up
from servicebay.plans.workshop.calendar import get_trading_months
from servicebay.plans.workshop.lines import compute_visit_hours
from servicebay.sources.schema import CENTER, PLATE
from servicebay.sources.tables import Source, open_tables


def monthly_payroll(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each employee's pay per trading month since hire: salary, or rate times task hours.

    Visits identify the mechanic by name, so employees with the same name at one center are each
    credited with all hours recorded under that name.
    """
    db = open_tables(spark, source)
    hours_worked = (
        compute_visit_hours(db, db.without_repeats("service_history", PLATE))
        .groupBy(
            col("mechanic_name").alias("name"),
            CENTER,
            truncate_to_month("service_date").alias("month"),
        )
        .agg(F.sum("hours").alias("hours"))
    )
    months = get_trading_months(db).agg(collect_list("month")).scalar()
    pay_periods = (
        db["employees"]
        .withColumn("months", months)
        .withColumn("month", explode("months"))
        .where(~is_true(col("month") < truncate_to_month("starting_date")))
    )
    hours = zero_if_null("hours")
    frequency = col("payroll_frequency")
    paid_units = when(frequency == "monthly", 1.0).when(frequency == "hourly", hours)
    return look_up(pay_periods, hours_worked, ["name", CENTER, "month"], "left").select(
        col("id").alias("employee_id"),
        "month",
        hours.alias("hours"),
        (col("compensation") * paid_units).alias("pay"),
    )
