"""Test that billing and bill corrections shuffle few rows."""

from datetime import date

import pytest
from pyspark.sql.functions import lit, nullif

from servicebay.operators.sieves import BloomFilter
from servicebay.plans.billing.bills import bills
from servicebay.plans.fleet.credits import _prefilter_visits_by_warranty
from servicebay.session import settings
from servicebay.sources.schema import PLATE
from servicebay.sources.tables import open_tables
from tests import garage as g
from tests.scaling.passes import shuffle_keys
from tests.support import assert_same_rows, get_executed_plan


def test_visit_deduplication_reuses_vehicle_join_shuffle(spark, large):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        keys = shuffle_keys(get_executed_plan(bills(open_tables(spark, large))))
    assert PLATE in keys and "id" not in keys


@pytest.mark.parametrize("count", [0, 1_000])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, count):
    df = spark.range(20_000).select(nullif("id", lit(19_999)).alias("id"))
    bloom_filter = BloomFilter(spark.range(count))
    candidates = {key for (key,) in bloom_filter.candidates(df).collect()}
    assert candidates >= set(range(count)) and len(candidates) <= 2 * count
    assert_same_rows(bloom_filter.candidates(df).union(bloom_filter.others(df)), df)


def test_prefilter_keeps_all_visits_within_very_long_warranty(spark_at_scale, tmp_path):
    visits = [g.visit(f"H{year}", date(year, 3, 1)) for year in range(1960, 2040)]
    long_warranties = [g.warranty(date(1959, 1, 1), date(9999, 1, 1))]
    source = g.write_sample_tables(
        tmp_path, service_history=visits, warranty_history=long_warranties
    )
    db = open_tables(spark_at_scale, source)
    assert_same_rows(
        _prefilter_visits_by_warranty(db, db["warranty_history"])["service_history"],
        db["service_history"],
    )
