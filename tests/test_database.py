"""Tests for catalog tables and their bucketing."""

import re
import uuid
from datetime import date
from unittest import mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, mode, spark_partition_id, when

from servicebay import Database, Store, open_tables
from servicebay.operators.rules import RuleViolation
from servicebay.plans.billing.bills import bills
from servicebay.plans.quality.audits import mechanic_double_bookings
from servicebay.plans.questions.visits import visits_with_vehicle
from servicebay.plans.reports import vehicles
from servicebay.plans.reports.parts import most_used_parts
from servicebay.plans.workshop.lines import service_lines
from servicebay.plans.writes.database import build_named_database
from servicebay.plans.writes.inserts import book_services
from servicebay.plans.writes.journal import rewrite
from servicebay.plans.writes.loading import copy_tables
from servicebay.session import settings
from servicebay.sources import scratch
from servicebay.sources.schema import BUSINESS_TABLES, PLATE
from servicebay.sources.scratch import materialize
from servicebay.sources.store import Replace
from servicebay.sources.tables import Tables
from tests import garage as g
from tests.support import (
    assert_same_rows,
    to_multiset,
    get_executed_plan,
    read_tables,
    stopping_at,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture
def name() -> str:
    return f"test_{uuid.uuid4().hex}"


def get_shuffle_keys(df) -> list[str]:
    return re.findall(r"Exchange hashpartitioning\((\w+)", get_executed_plan(df))


def test_build_named_database_is_idempotent(spark, tmp_path, name):
    visits = [g.visit("H0001")] * 2 + [g.visit("H0002", plate="UNK-0000")]
    source = g.write_sample_tables(
        tmp_path, service_history=visits, customers=[g.customer("bad")]
    )
    source_snapshot = read_tables(source)
    root = tmp_path / "the chain's store"
    first_result = to_multiset(build_named_database(spark, source, root, database=name))
    assert len(first_result) == 25
    assert {
        ("service_history", "table", 1, 8, 1),
        ("customers", "table", 2, 7, 1),
        ("warranty_history", "table", 0, 4, 0),
        ("invoice", "report", 1, 9, None),
    } <= set(first_result)

    spark.range(3).write.saveAsTable(f"{name}.unrelated")
    spark.sql(f"DROP TABLE {name}.sites")
    spark.sql(f"INSERT INTO {name}.part_catalog (id) VALUES ('stray')")
    assert (
        to_multiset(build_named_database(spark, source, root, database=name))
        == first_result
    )
    assert (
        spark.table(f"{name}.unrelated").count() == 3
        and read_tables(source) == source_snapshot
    )

    assert all(
        spark.table(f"{name}.{table.name}").schema == table.schema
        for table in BUSINESS_TABLES
    )
    db = open_tables(spark, f"catalog:{name}")
    assert db.bucketed("vehicles") and db.without_repeats("vehicles") is db["vehicles"]
    invoices_df = spark.sql(
        f"SELECT service_id, total_service_cost FROM {name}.invoice"
    )
    assert_same_rows(invoices_df, [("H0001", 140.0)])
    quarantine_df = spark.table(f"{name}.quarantine_customers")
    assert "password" not in quarantine_df.columns
    assert_same_rows(
        quarantine_df.select("rule", "message"), [("id_format", "id (bad): malformed")]
    )


def test_strict_load_raises_row_violation_and_commits_nothing(spark, tmp_path, name):
    database = Database(spark, tmp_path / "store", name)
    database.commit(
        rewrite(
            "sites",
            open_tables(spark, g.write_sample_tables(tmp_path / "old"))["sites"].limit(
                1
            ),
        )
    )
    source = g.write_sample_tables(tmp_path, customers=[g.customer("bad")])
    with pytest.raises(
        RuleViolation, match=r"^customers breaks id_format: id \(bad\): malformed$"
    ):
        build_named_database(
            spark, source, database, database=name, all_or_nothing=True
        )
    assert [
        table.name for table in spark.catalog.listTables(name) if table.namespace
    ] == ["sites"]
    assert spark.table(f"{name}.sites").count() == 1
    assert Store(spark, tmp_path / "store").names() == ["sites"]


@pytest.mark.parametrize("hot", [g.CAR, None, "it's ${odd}\\"])
def test_hot_key_reads_and_joins_are_distributed_across_tasks(
    spark, tmp_path, name, hot
):
    plates = [f"CAR-{number:04d}" for number in range(2, 2_000)]
    visits = [
        g.visit(f"H{i:06d}", plate=hot if i % 2 else [*plates, None][i % 1_999])
        for i in range(20_000)
    ]
    source = g.write_sample_tables(
        tmp_path, vehicles=[*map(g.vehicle, plates)], service_history=visits
    )
    raw_tables = open_tables(spark, source)
    raw_tables = raw_tables.replacing(
        service_history=raw_tables["service_history"].repartition(16)
    )
    small_partition_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with settings(spark, NO_BROADCAST | small_partition_conf):
        database = Database(spark, tmp_path / "store", name)
        copy_tables(spark, raw_tables, database)
        joined_df = visits_with_vehicle(spark, database)
        assert get_shuffle_keys(joined_df) == []
        assert_same_rows(joined_df, visits_with_vehicle(spark, raw_tables))

        db = open_tables(spark, database)
        left_joined_df = db.bucketed("service_history").look_up(
            db["vehicles"].select(PLATE), "left"
        )
        for df in (
            left_joined_df,
            db["service_history"],
            db["service_history"].distinct(),
        ):
            rows_per_partition = dict(
                df.groupBy(spark_partition_id()).count().collect()
            ).values()
            assert sum(rows_per_partition) == 20_000 and max(rows_per_partition) < 5_000


@pytest.fixture(scope="module")
def with_a_hot_plate(spark, medium, tmp_path_factory) -> tuple[Tables, Database]:
    """Return raw and catalog copies of the sample with a third of visits reassigned to one vehicle."""
    raw_tables = open_tables(spark, medium)
    (hot_plate,) = (
        raw_tables["warranty_history"].agg(mode(PLATE, deterministic=True)).first()
    )
    skewed_plate = when(F.hash("id") % 3 == 0, hot_plate).otherwise(col(PLATE))
    visits_df = materialize(
        raw_tables["service_history"].withColumn(PLATE, skewed_plate).distinct()
    )
    database = Database(
        spark, tmp_path_factory.mktemp("named"), f"test_{uuid.uuid4().hex}"
    )
    copy_tables(spark, raw_tables, database)
    database.commit(rewrite("service_history", visits_df, is_checked=True))
    assert open_tables(spark, database).bucketed("service_history").hot == [hot_plate]
    return raw_tables.replacing(service_history=visits_df), database


@pytest.mark.parametrize(
    "job",
    [
        mechanic_double_bookings,
        most_used_parts,
        vehicles.most_repaired_models,
        vehicles.avg_mileage_by_center,
        vehicles.warrantied_repairs_monthly,
    ],
)
def test_filtered_visits_avoid_bucket_key_shuffle_with_hot_key(
    spark, with_a_hot_plate, job
):
    def run_and_get_shuffle_keys(source) -> tuple[DataFrame, list[str]]:
        with mock.patch.object(
            scratch, "_written", wraps=scratch._written
        ) as write_spy:
            dfs = [
                job(spark, source),
                *(call.args[1] for call in write_spy.call_args_list),
            ]
        return dfs[0], [key for df in dfs for key in get_shuffle_keys(df)]

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        (raw_df, raw_keys), (bucketed_df, bucketed_keys) = map(
            run_and_get_shuffle_keys, with_a_hot_plate
        )
        assert PLATE in raw_keys and PLATE not in bucketed_keys
        assert to_multiset(raw_df) and to_multiset(bucketed_df) == to_multiset(raw_df)


def test_catalog_reflects_committed_writes_but_not_interrupted_writes(
    spark, tmp_path, name
):
    new_visit = g.visit("H0002", date(2016, 4, 1))
    requests = g.make_requests(("book_visit", new_visit))
    source = g.write_sample_tables(
        tmp_path, service_history=[g.visit("H0001")], write_requests=requests
    )
    database = Database(spark, tmp_path / "store", name)
    copy_tables(spark, source, database)
    with stopping_at("service_history"):
        book_services(spark, source, database)
    assert spark.table(f"{name}.service_history").count() == 1

    book_services(spark, source, Database(spark, tmp_path / "store", name))
    assert_same_rows(
        spark.table(f"{name}.service_history"), [g.visit("H0001"), new_visit]
    )
    assert open_tables(spark, f"catalog:{name}").bucketed("service_history")


def test_opening_database_registers_tables_and_drop_preserves_files(
    spark, tmp_path, name
):
    df = spark.range(6).withColumn("month", col("id") % 3)
    Store(spark, tmp_path).commit(Replace("bills", df, partition_by=["month"]))
    database = Database(spark, tmp_path, name)
    assert_same_rows(spark.table(f"{name}.bills"), df)
    stored_df = database.read("bills")
    database.commit(drop=["bills", "never_made"])
    assert not spark.catalog.tableExists(f"{name}.bills") and stored_df.count() == 6


def test_managed_table_is_never_replaced(spark, tmp_path, name):
    database = Database(spark, tmp_path, name)
    spark.range(3).write.saveAsTable(f"{name}.sites")
    with pytest.raises(ValueError, match="not an external table"):
        database.commit(Replace("sites", spark.range(1)))
    assert spark.table(f"{name}.sites").count() == 3 and database.names() == []
