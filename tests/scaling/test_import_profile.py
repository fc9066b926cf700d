"""Test that import profiling runs in tasks of bounded size."""

import re

from servicebay.operators.joins import estimate_task_count
from servicebay.plans.writes.exchange import import_flat_tables, publish_flat_tables
from servicebay.session import settings
from servicebay.sources.schema import SERVICE_HISTORY
from servicebay.sources.store import Store
from servicebay.sources.tables import open_tables
from tests import garage as g
from tests.scaling.passes import written_plans


def test_each_task_profiles_one_column(spark, tmp_path):
    db = open_tables(
        spark, g.write_sample_tables(tmp_path, service_history=[g.visit("H0001")])
    )
    publish_flat_tables(db, Store(spark, tmp_path / "flat"))
    with settings(
        spark, {"spark.sql.maxMetadataStringLength": 1000}
    ), written_plans() as plans:
        import_flat_tables(spark, tmp_path / "flat", tmp_path / "store")
    scanned_columns = re.findall(
        r"FileScan parquet \[(\w+)#\w+\].*/store/service_history/", plans[-1]
    )
    assert scanned_columns == list(SERVICE_HISTORY.columns)


def test_task_count_scales_with_input_unless_size_is_unknown(spark):
    assert [
        estimate_task_count(spark.range(count), 800) for count in (10**4, 10**5)
    ] == [100, 1_000]
    assert estimate_task_count(spark.createDataFrame([(1,)], "id long"), 800) == 8
