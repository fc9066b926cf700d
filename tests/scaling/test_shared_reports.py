"""Test that reports avoid redundant shuffles of the service history."""

from unittest import mock

from pyspark.sql.functions import broadcast

from servicebay.operators import joins
from servicebay.plans.reports.publish import REPORTS, publish_reports
from servicebay.session import settings
from servicebay.sources.schema import PLATE
from servicebay.sources.store import Store
from tests.scaling.passes import shuffle_keys, written_plans
from tests.support import assert_matches_sql, get_reference_sql


def test_broadcast_hint_skips_hot_key_detection(spark_at_scale):
    df = spark_at_scale.range(100)
    lookup_df = broadcast(spark_at_scale.range(10))
    with mock.patch.object(
        joins, "hot_hashes", wraps=joins.hot_hashes
    ) as hot_hashes_spy:
        assert joins.look_up_salted(df, lookup_df, "id").count() == 10
    hot_hashes_spy.assert_not_called()


def test_published_reports_share_vehicle_join(spark_at_scale, odd, tmp_path):
    untruncated_plans = settings(
        spark_at_scale, {"spark.sql.maxMetadataStringLength": 1000}
    )
    with untruncated_plans, written_plans() as plans:
        publish_reports(spark_at_scale, odd, tmp_path)
    history_plans = [plan for plan in plans if "/service_history.parquet" in plan]
    # One plan for the shared join, plus two for the reports that first filter to a few visits.
    assert sum(PLATE in shuffle_keys(plan) for plan in history_plans) == 3
    store = Store(spark_at_scale, tmp_path)
    for report in REPORTS:
        assert_matches_sql(store.read(report.__name__), odd, get_reference_sql(report))
