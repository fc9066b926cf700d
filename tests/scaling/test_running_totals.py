"""Test that the cost of an incremental update scales with the batch, not the existing totals."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit, md5, when

from servicebay.operators.changes import increment_totals
from servicebay.session import settings
from servicebay.sources.scratch import materialize
from tests.support import assert_same_rows

KEY = ["name", "day"]


def hours(spark, start: int, end: int):
    day = date_add(lit(date(2016, 1, 1)), (col("id") / 100).cast("int"))
    hours_worked = when(col("id") % 7 > 0, col("id") / 4)
    return (
        spark.range(start, end)
        .select(md5(F.hex("id")), day, hours_worked)
        .toDF(*KEY, "hours")
    )


@pytest.mark.parametrize("first", [10_000, 9_950, 50])
def test_large_batch_merges_only_with_totals_for_its_dates(spark, first):
    totals = materialize(hours(spark, 0, 10_000))
    batch = hours(spark, first, 20_000)
    expected = hours(spark, first, 10_000).union(batch).groupBy(KEY).sum("hours")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        result = increment_totals(totals, batch, KEY)
        assert_same_rows(result, expected)
    assert not set(result.inputFiles()) & set(totals.inputFiles())
