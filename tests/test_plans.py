"""Tests for the physical plan properties that jobs rely on at scale."""

import re
from unittest import mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, md5, size, spark_partition_id, when

from servicebay.operators.joins import broadcast_if_small, look_up, look_up_salted
from servicebay.plans.billing.invoices import (
    invoice,
    invoice_itemized,
    invoice_per_visit,
)
from servicebay.plans.reports import parts, workload
from servicebay.plans.workshop.lines import service_lines
from servicebay.session import settings
from servicebay.sources import scratch
from servicebay.sources.scratch import materialize
from tests import garage as g
from tests.support import assert_same_rows, get_executed_plan

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}
FULL_PLANS = {"spark.sql.maxMetadataStringLength": 1000}


def get_table_scans(df: DataFrame, table: str) -> list[str]:
    return [
        line
        for line in get_executed_plan(df).splitlines()
        if f"/{table}.parquet" in line
    ]


@pytest.mark.parametrize(
    ("job", "parameter", "table", "pushed"),
    [
        (invoice, "customer_id", "service_history", "EqualTo(customer_id,X)"),
        (
            invoice,
            "customer_id",
            "service_history",
            "LessThanOrEqual(service_date,2016-11-05)",
        ),
        (
            parts.most_used_parts,
            "center_id",
            "service_history",
            "EqualTo(service_center_id,X)",
        ),
        (parts.inventory_levels, "center_id", "stock_levels", "EqualTo(site_id,X)"),
        (parts.best_stock_source, "part_name", "part_catalog", "EqualTo(name,X)"),
    ],
)
def test_parameter_filters_are_pushed_down(spark, small, job, parameter, table, pushed):
    with settings(spark, FULL_PLANS):
        scans = get_table_scans(job(spark, small, **{parameter: "X"}), table)
    assert scans and all(pushed in scan for scan in scans)


@pytest.mark.parametrize(
    ("job", "parameter", "pushed"),
    [
        (invoice_itemized, "customer_id", "EqualTo(customer_id,1500)"),
        (invoice_per_visit, "customer_id", "EqualTo(customer_id,1500)"),
        (parts.most_used_parts, "center_id", "EqualTo(service_center_id,1500)"),
    ],
)
def test_filters_are_pushed_down_in_every_query(
    spark_at_scale, small, job, parameter, pushed
):
    """Pushdown also applies to queries that detect hot keys or write intermediate tables."""
    df_class = type(spark_at_scale.range(0))
    with (
        settings(spark_at_scale, FULL_PLANS),
        mock.patch.object(
            df_class, "collect", autospec=True, side_effect=df_class.collect
        ) as collect_spy,
        mock.patch.object(scratch, "_written", wraps=scratch._written) as write_spy,
    ):
        queries = [job(spark_at_scale, small, **{parameter: "1500"})]
        queries += [call.args[0] for call in collect_spy.call_args_list]
        queries += [call.args[1] for call in write_spy.call_args_list]
        visit_scans, warranty_scans = (
            [scan for query in queries for scan in get_table_scans(query, table)]
            for table in ("service_history", "warranty_history")
        )
    assert visit_scans and all(pushed in scan for scan in visit_scans)
    assert all("LessThan(service_date,2016-11-05)" in scan for scan in warranty_scans)


def test_skewed_customer_item_lists_are_distributed_across_partitions(spark, tmp_path):
    fleet_visits = [g.visit(f"H{number:04d}") for number in range(1_000)]
    other_visits = [
        g.visit("H0000", customer_id=str(number)) for number in range(2_000, 22_000)
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": 16}):
        invoices = invoice_itemized(
            spark,
            g.write_sample_tables(
                tmp_path, service_history=fleet_visits + other_visits
            ),
        )
        counts_df = invoices.groupBy(spark_partition_id()).agg(
            F.sum(size("used_part_names"))
        )
        item_counts = [count for _, count in counts_df.collect()]
    assert (
        sum(item_counts) == 1_000 * 2_000 + 20_000 * 2
        and max(item_counts) < sum(item_counts) / 4
    )


def test_column_pruning_applies_through_salted_join(spark, odd):
    with settings(
        spark, FULL_PLANS | NO_BROADCAST | {"spark.sql.shuffle.partitions": 16}
    ):
        report = workload.avg_weekly_hours(spark, odd)
        (scan,) = get_table_scans(report, "service_history")
    assert "_salt" in get_executed_plan(report)
    columns = re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2])
    assert columns == [
        "license_plate_number",
        "service_type",
        "service_date",
        "mechanic_name",
    ]


@pytest.mark.parametrize("job", [service_lines])
def test_visits_are_shuffled_only_for_vehicle_join(spark, large, job):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        plan = get_executed_plan(job(spark, large))
    assert (
        re.findall(r"Exchange hashpartitioning\((\w+)", plan)
        == ["license_plate_number"] * 2
    )


def test_broadcast_if_small_uses_actual_size(spark):
    df = materialize(spark.range(200_000))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        small_side_plan, large_side_plan = (
            get_executed_plan(
                df.join(broadcast_if_small(df.where(col("id") < limit)), "id")
            )
            for limit in (10, 150_000)
        )
    assert "BroadcastHashJoin" in small_side_plan and "Broadcast" not in large_side_plan


def test_aqe_splits_skewed_join_with_aggregate(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    skewed_df = materialize(
        spark.range(60_000, numPartitions=8).select(key, md5(F.hex("id")))
    )
    small_partition_conf = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, NO_BROADCAST | small_partition_conf):
        result = look_up(skewed_df, skewed_df.groupBy("key").count(), "key")
        assert len(result.collect()) == 60_000
    assert "skew=true" in get_executed_plan(result)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_distributes_duplicate_rows_and_matches_plain_join(spark, how):
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id")).alias("key")
    skewed_df = spark.range(30_000, numPartitions=16).select(key)
    lookup_df = spark.range(0, 30_000, 2).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.shuffle.partitions": 16,
    }
    with settings(spark, NO_BROADCAST | no_aqe_conf):
        joined = look_up_salted(skewed_df, lookup_df, "key", how)
        assert_same_rows(joined, skewed_df.join(lookup_df, "key", how))
        max_partition_rows = (
            joined.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        )
    assert max_partition_rows < 5_000
