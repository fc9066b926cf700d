"""Tests that changes to large tables in a named database are incremental and preserve bucketing."""

import re
import uuid
from dataclasses import replace
from datetime import date
from unittest import mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    format_string,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from servicebay import Database, Store, open_tables
from servicebay.cli import main
from servicebay.operators.buckets import Layout, merge_hot_keys
from servicebay.plans.questions.visits import visits_with_vehicle
from servicebay.plans.writes.edits import update_rows
from servicebay.plans.writes.inserts import book_services
from servicebay.plans.writes.journal import rewrite
from servicebay.plans.writes.loading import CLUSTER_COLUMNS
from servicebay.session import settings
from servicebay.sources import database
from servicebay.sources.schema import PLATE
from servicebay.sources.store import (
    COMPACTION_FOLDER_THRESHOLD,
    Append,
    Replace,
    Upsert,
    Write,
)
from tests import garage as g
from tests.support import (
    assert_same_rows,
    get_table_files,
    get_executed_plan,
    rows_scanned,
    stopping_at,
)

VISITS = "service_history"


@pytest.fixture
def named(spark, tmp_path):
    """Yield a named database with auto-broadcast disabled, so no table is treated as small."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield Database(
            spark, tmp_path / "the chain's token store", f"test_{uuid.uuid4().hex}"
        )


def read_catalog_table(db: Database, table: str) -> DataFrame:
    return db.spark.sql(f"SELECT * FROM {db.name}.{table}")


def get_table_type(db: Database, table: str) -> str:
    return db.spark.catalog.getTable(f"{db.name}.{table}").tableType


def build_delete_patch(db: Database, table: str, condition: str) -> Write:
    should_delete = expr(condition)
    return db.patch(
        table, lambda df: df.where(should_delete), lambda df: df.where(~should_delete)
    )


def fleet_visits(spark, count: int) -> DataFrame:
    plate = format_string("CAR-%04d", pmod(xxhash64("id"), 500))
    return g.generate_service_history(spark, count).withColumns(
        {PLATE: plate, "customer_id": lit("1001")}
    )


def test_booking_and_update_write_incrementally_and_preserve_bucketing(
    spark, tmp_path, named
):
    new_visits = [g.visit("H9001"), g.visit("H9002")]
    source = g.write_sample_tables(
        tmp_path,
        vehicles=[g.vehicle(f"CAR-{number:04d}") for number in range(2, 500)],
        write_requests=g.make_requests(
            *(("book_visit", visit) for visit in new_visits)
        ),
    )
    tables = open_tables(spark, source)
    visits = fleet_visits(spark, 4_000)
    named.commit(
        rewrite("vehicles", tables["vehicles"]),
        rewrite(VISITS, visits, is_checked=True),
    )
    initial_files = get_table_files(named, VISITS)

    updates_df = spark.createDataFrame(
        [("H00000002", "Morgan")], "id string, mechanic_name string"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        book_services(spark, source, named)
        assert len(get_table_files(named, VISITS) ^ initial_files) == 1
        pre_update_df = read_catalog_table(named, VISITS)
        update_rows(tables, named, VISITS, updates_df)
        assert len(initial_files - get_table_files(named, VISITS)) == 1

    visits = visits.unionByName(
        spark.createDataFrame(new_visits, tables[VISITS].schema)
    )
    assert_same_rows(pre_update_df, visits)
    mechanic = when(col("id") == "H00000002", "Morgan").otherwise("Ash")
    tables = tables.replacing(
        service_history=visits.withColumn("mechanic_name", mechanic)
    )
    assert_same_rows(read_catalog_table(named, VISITS), tables[VISITS])
    assert rows_scanned(read_catalog_table(named, VISITS)) == 4_002

    db = open_tables(spark, named)
    joined = visits_with_vehicle(spark, f"catalog:{named.name}")
    assert not db.bucketed(VISITS).hot and db.without_repeats(VISITS) is db[VISITS]
    assert "Exchange" not in get_executed_plan(joined)
    assert_same_rows(joined, visits_with_vehicle(spark, tables))


def test_hot_key_stays_distributed_and_excludes_deleted_rows(spark, named):
    plate = when(F.hash("id") % 2 == 0, g.VAN).otherwise(col(PLATE))
    visits = fleet_visits(spark, 20_000).withColumn(PLATE, plate)
    is_appended = col("id") > "H00038000"
    (deleted_id,) = visits.where(col(PLATE) == g.VAN).agg(F.min("id")).first()
    small_partition_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with settings(spark, small_partition_conf):
        vehicles = Replace("vehicles", visits.select(PLATE).distinct())
        named.commit(rewrite(VISITS, visits.where(~is_appended)), vehicles)
    named.commit(Append(VISITS, visits.where(is_appended)))
    named.commit(build_delete_patch(named, VISITS, f"id = '{deleted_id}'"))

    db = open_tables(spark, named)
    joined = db.bucketed(VISITS).look_up(db["vehicles"])
    assert db.bucketed(VISITS).hot == [g.VAN] and not re.search(
        r"\bExchange", get_executed_plan(joined)
    )
    assert_same_rows(
        joined.select(visits.columns), visits.where(col("id") != deleted_id)
    )
    assert (
        max(dict(joined.groupBy(spark_partition_id()).count().collect()).values())
        < 5_000
    )


def test_point_lookup_by_customer_or_visit_skips_other_buckets(spark, named):
    owner_id = pmod(xxhash64("id"), 50_000).cast("string")
    visits = g.generate_service_history(spark, 100_000).withColumns(
        {"customer_id": owner_id, PLATE: owner_id}
    )
    named.commit(replace(rewrite(VISITS, visits), cluster_by=CLUSTER_COLUMNS[VISITS]))
    for condition in ("customer_id = '33333'", "id = 'H00123456'"):
        assert (
            0
            < rows_scanned(read_catalog_table(named, VISITS).where(condition))
            < 100_000 / 7
        )


def test_cli_as_database_updates_store_and_preserves_bucketing(spark, tmp_path):
    name = f"test_{uuid.uuid4().hex}"
    root = tmp_path / "store"
    source = g.write_sample_tables(
        tmp_path, service_history=[g.visit("H0001", date(2017, 1, 1))]
    )
    vehicles = rewrite("vehicles", open_tables(spark, source)["vehicles"])
    Database(spark, root, name, buckets=3).commit(vehicles)
    arguments = ["refresh_latest_service", str(source), "--as-database", name]
    with pytest.raises(SystemExit):
        main(arguments)
    main([*arguments, "--store", str(root)])
    latest_dates = (
        spark.table(f"{name}.vehicles").groupBy(PLATE).agg(F.max("latest_service_date"))
    )
    assert "SelectedBucketsCount: 3 out of 3" in get_executed_plan(latest_dates)
    assert_same_rows(
        latest_dates, [(g.CAR, date(2017, 1, 1)), (g.VAN, date(2016, 3, 1))]
    )


def test_merge_hot_keys_uses_row_share_across_all_folders():
    base = Layout(PLATE, 8, 1_000, [("A", 1, 300), (None, 2, 130), ("B", 3, 126)])
    batch = Layout(PLATE, 8, 100, [("C", 4, 60), (None, 2, 40)])
    assert merge_hot_keys([Layout.from_json(base.to_json()), batch]) == {
        "A": 1,
        None: 2,
    }


def test_appended_rows_inherit_table_bucketing(spark, named):
    plates = spark.range(300).select(col("id").cast("string").alias(PLATE))
    named.commit(Replace("vehicles", plates))
    reopened = Database(spark, named.folder.path, named.name, buckets=3)
    reopened.commit(Append("vehicles", plates))
    assert get_table_type(named, "vehicles") == "VIEW"
    filtered_df = read_catalog_table(named, "vehicles").where(col(PLATE) == "7")
    assert "SelectedBucketsCount: 1 out of 8" in get_executed_plan(
        filtered_df.groupBy(PLATE).count()
    )
    assert filtered_df.count() == 2

    Store(spark, named.folder.path).commit(Append("vehicles", plates))
    Database(spark, named.folder.path, named.name)
    assert (
        get_table_type(named, "vehicles") == "EXTERNAL"
        and read_catalog_table(named, "vehicles").count() == 900
    )


def test_catalog_stays_in_sync_across_appends_compaction_failures_and_reopening(
    spark, named
):
    named.commit(Replace("numbers", spark.range(10_000, numPartitions=8), ["id"]))
    initial_files = get_table_files(named, "numbers")
    end = 10_001 + COMPACTION_FOLDER_THRESHOLD
    for number in range(10_000, end):
        named.commit(
            Append("numbers", spark.range(number, number + 1, numPartitions=1))
        )
    with stopping_at("numbers"):
        named.commit(build_delete_patch(named, "numbers", "id < 5"))
    assert_same_rows(read_catalog_table(named, "numbers"), spark.range(end))
    assert (
        initial_files <= get_table_files(named, "numbers")
        and len(named.paths("numbers")) < COMPACTION_FOLDER_THRESHOLD
    )

    with stopping_at("numbers", published=True):
        named.commit(build_delete_patch(named, "numbers", "id < 5"))
    for name in (named.name, f"{named.name}_again"):
        reopened = Database(spark, named.folder.path, name)
        assert_same_rows(read_catalog_table(reopened, "numbers"), spark.range(5, end))
    assert len(initial_files - get_table_files(named, "numbers")) == 1

    reopened.commit(drop=["numbers"])
    assert not [
        table for table in spark.catalog.listTables(reopened.name) if table.namespace
    ]


@pytest.mark.parametrize(
    "day", ["nullif(id % 6, 0) || ': 5% + é/'", "date_add('2016-01-01', int(id % 6))"]
)
def test_patch_to_partitioned_table_is_visible_in_catalog(spark, named, day):
    df = spark.range(60, numPartitions=1).withColumn("day", expr(day))
    named.commit(Replace("by/day", df, partition_by=["day"]))
    named.commit(build_delete_patch(named, "by/day", "id < 2"))
    assert get_table_type(named, "by_day") == "VIEW"
    assert_same_rows(read_catalog_table(named, "by_day"), df.where("id >= 2"))
    assert (
        rows_scanned(
            read_catalog_table(named, "by_day").where(col("day") == df.take(2)[1].day)
        )
        == 9
    )


def test_upsert_or_exceeding_retired_file_limit_produces_external_table(spark, named):
    named.commit(Replace("numbers", spark.range(80, numPartitions=8), ["id"]))
    named.commit(build_delete_patch(named, "numbers", "id = 0"))
    snapshot_df = read_catalog_table(named, "numbers")
    with mock.patch.object(database, "MAX_RETIRED_FILES", 1):
        named.commit(build_delete_patch(named, "numbers", "id = 79"))
    assert get_table_type(named, "numbers") == "EXTERNAL" and snapshot_df.count() == 79
    named.commit(Upsert("numbers", spark.range(70, 90), ["id"]))
    assert get_table_type(named, "numbers") == "EXTERNAL"
    assert_same_rows(read_catalog_table(named, "numbers"), spark.range(1, 90))


def test_commit_does_not_replace_user_created_view(spark, named):
    spark.sql(f"CREATE VIEW {named.name}.numbers AS SELECT 7 AS id")
    with pytest.raises(ValueError, match="not an external table"):
        named.commit(Replace("numbers", spark.range(1)))
    assert_same_rows(read_catalog_table(named, "numbers"), [(7,)])
