"""Trading calendar derived from the service history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from servicebay.functions.dates import truncate_to_month
from servicebay.sources.tables import Tables


def get_trading_months(db: Tables) -> DataFrame:
    """Return the first day of each month that has a visit, as a single `month` column."""
    dated_visits = db["service_history"].where(isnotnull("service_date"))
    return dated_visits.select(
        truncate_to_month("service_date").alias("month")
    ).distinct()
