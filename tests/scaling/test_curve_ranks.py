"""Test that the Z-order ranks used by a load are computed with codegen-compatible expressions."""

from bisect import bisect_left
from datetime import date

from servicebay.operators.clustering import with_rank, z_order_rows
from tests.support import assert_same_rows, get_executed_plan


def test_rank_counts_bounds_below_value(spark):
    bounds = list("bbdfffé")
    keys = ["", *"abcdefgé😀"]
    df = spark.createDataFrame([(key,) for key in (None, *keys)], "key string")
    expected = [(None, 0), *((key, bisect_left(bounds, key)) for key in keys)]
    assert_same_rows(with_rank(df, "key", bounds, "rank"), expected)


def test_z_order_avoids_interpreted_expressions(spark):
    df = spark.createDataFrame([("a", date(2016, 1, 1))], "key string, day date")
    plan = get_executed_plan(z_order_rows(df, "key", "day"))
    assert "lambdafunction" not in plan and "from_json" not in plan
