"""Test that a replay shuffles few of the facts that no request references."""

from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit

from servicebay.operators.serial import _with_counts
from servicebay.session import settings
from tests.support import assert_same_rows


def count_shuffled_rows(node) -> int:
    records_written = (
        node.longMetric("shuffleRecordsWritten").value()
        if node.nodeName() == "Exchange"
        else 0
    )
    children = node.children()
    return records_written + sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )


def test_unreferenced_facts_are_filtered_before_shuffle(spark):
    state = spark.range(50_000).select(array(F.hex("id"), lit("all")).alias("facts"))
    expected = [(f"{number:X}", 1) for number in range(500)] + [
        ("all", 50_000),
        ("no", 0),
        (None, 0),
    ]
    conditions = spark.createDataFrame(expected, "fact string, expected long").drop(
        "expected"
    )
    static_plan_conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": 1,
    }
    with settings(spark, static_plan_conf):
        counts_df = _with_counts(conditions, state)
        assert_same_rows(counts_df.collect(), expected)
    assert count_shuffled_rows(counts_df._jdf.queryExecution().executedPlan()) < 5_000
