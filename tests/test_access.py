"""Test that selective reads and writes on a large table avoid full scans and rewrites."""

import re
from dataclasses import replace
from datetime import date
from unittest import mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_size,
    col,
    date_add,
    explode,
    expr,
    format_string,
    lit,
    pmod,
    when,
    zeroifnull,
)

from servicebay import Store, open_tables
from servicebay.operators import search
from servicebay.operators.clustering import z_order_rows
from servicebay.operators.rules import RuleViolation
from servicebay.plans.billing import invoices
from servicebay.plans.billing.invoices import invoice
from servicebay.plans.writes.edits import delete_rows, update_rows
from servicebay.plans.writes.inserts import (
    process_insert_requests,
    get_request_outcomes,
)
from servicebay.plans.writes.journal import rewrite
from servicebay.plans.writes.loading import CLUSTER_COLUMNS, bulk_load
from servicebay.session import settings
from servicebay.sources import key_filters
from servicebay.sources.key_filters import FILTERS, KeyFilter, read_pruned_by_keys
from servicebay.sources.schema import PLATE, WRITE_REQUESTS
from servicebay.sources.scratch import materialize
from servicebay.sources.store import (
    CLUSTERED_PAGE_ROWS,
    COMPACTION_FOLDER_THRESHOLD,
    Append,
    Patch,
    Replace,
    Upsert,
)
from servicebay.sources.tables import Tables
from tests import garage as g
from tests.garage import generate_service_history
from tests.support import (
    assert_same_rows,
    to_multiset,
    bytes_read,
    snapshot_tables,
    get_table_files,
    get_executed_plan,
    rows_scanned,
    stopping_at,
)

# Batches fit under this threshold, while the stored tables exceed it.
LOW_BROADCAST_THRESHOLD = {"spark.sql.autoBroadcastJoinThreshold": "64k"}


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, tmp_path / "the store")


def test_binary_search_count_matches_linear_filter(spark):
    entries = F.slice(lit([i // 2 for i in range(70)]), 1, col("id").cast("int"))
    cases = spark.range(70).select(when(col("id") < 69, entries).alias("entries"))
    cases = cases.withColumn("value", explode(lit([None, *range(-1, 37)])))

    def is_below(entry):
        return entry < col("value")

    expected = zeroifnull(array_size(F.filter("entries", is_below)))
    actual = search.count_leading(col("entries"), is_below)
    assert cases.where(actual.eqNullSafe(expected)).count() == 70 * 39


@pytest.mark.parametrize("limit", [1, 100])
def test_filter_by_values_returns_same_rows_with_pushdown_or_join(spark, limit):
    values = spark.createDataFrame([(1,), (1,), (None,), (3,), (99,)], "id long")
    with mock.patch.object(search, "MAX_PUSHED_VALUES", limit):
        assert_same_rows(search.filter_by_values(spark.range(5), values), [(1,), (3,)])


@pytest.mark.parametrize(
    "rows", [[], [(None, None)] * 3, [('é"', date.min), (None, date.max), ("", None)]]
)
def test_clustering_preserves_edge_case_rows(spark, rows):
    df = spark.createDataFrame(rows, "key string, day date")
    assert_same_rows(z_order_rows(df, "key", "day"), rows)


def test_loaded_history_supports_data_skipping_by_customer_or_date(
    spark, tmp_path, store
):
    customers = [g.customer(str(number)) for number in (1_000, *range(1_003, 6_000))]
    source_db = open_tables(spark, g.write_sample_tables(tmp_path, customers=customers))
    source_db = source_db.replacing(
        service_history=materialize(generate_service_history(spark, 1_000_000))
    )
    bulk_load(spark, source_db, store)

    customer_filter = col("customer_id") == "3333"
    date_filter = col("service_date") < date(2015, 1, 8)
    assert (
        rows_scanned(source_db["service_history"].where(customer_filter)) == 1_000_000
    )
    for _ in range(2):
        visits = store.read("service_history")
        assert rows_scanned(visits.where(customer_filter)) < 40_000
        assert rows_scanned(visits.where(date_filter)) < 300_000
        store.compact("service_history")
    assert_same_rows(
        *(invoice(spark, source, customer_id="3333") for source in (store, source_db))
    )


def test_single_invoice_prunes_vehicle_and_warranty_scans(spark, tmp_path, store):
    count, row_id = 1_000_000, col("id")
    plate = format_string("CAR-%06d", pmod(row_id * 7_919, count // 2))
    start = date_add(lit(date(2015, 1, 1)), pmod(F.hash(row_id), 1_000))
    vehicle_defaults = {name: lit(value) for name, value in g.vehicle(g.CAR).items()}
    warranty_dates = {"service_date": start, "expiration_date": add_months(start, 1)}
    source = g.write_sample_tables(
        tmp_path, service_history=[g.visit("H0001", plate="CAR-123456")]
    )
    source_db = open_tables(spark, source).replacing(
        vehicles=spark.range(count // 2).withColumns(vehicle_defaults | {PLATE: plate}),
        warranty_history=spark.range(count).withColumns(
            warranty_dates | {PLATE: plate, "part_id": lit("P0002")}
        ),
    )
    for name in ("vehicles", "warranty_history"):
        store.commit(
            replace(rewrite(name, source_db[name]), cluster_by=CLUSTER_COLUMNS[name])
        )
    stored_db = Tables.in_store(store, source_db)

    with mock.patch.object(invoices, "shared", lambda df: df):
        any_warranty_db, own_warranty_db = (
            invoices._prune_inputs_for_single_day(stored_db, own)
            for own in (False, True)
        )
    assert rows_scanned(any_warranty_db["vehicles"]) <= CLUSTERED_PAGE_ROWS
    assert rows_scanned(any_warranty_db["warranty_history"]) < count * 0.4
    assert rows_scanned(own_warranty_db["warranty_history"]) < count * 0.02
    cost_with_filter_waived = invoice(spark, stored_db, customer_id="1001").select(
        "total_service_cost"
    )
    assert_same_rows(cost_with_filter_waived, [(115.0,)])


@pytest.mark.parametrize("own_warranties", [False, True])
def test_single_customer_invoice_matches_full_run(spark, tmp_path, own_warranties):
    day = date(2016, 3, 1)
    before = date(2016, 2, 1)
    after = date(2016, 4, 1)
    battery = {"service_type": "Dead battery"}
    visits = [
        g.visit("H0001", day),
        g.visit("H0002", day, g.VAN),
        g.visit("H0003", before),
    ]
    visits += [
        g.visit("H0004", day, **battery),
        g.visit("H0005", day, None, customer_id="1002"),
    ]
    ends_that_day = g.warranty(before, day)
    starts_that_day = g.warranty(day, after, g.CAR, "P0003")
    warranties = [ends_that_day, starts_that_day, g.warranty(before, None, g.VAN)]
    source = g.write_sample_tables(
        tmp_path, service_history=visits, warranty_history=warranties
    )
    all_invoices = to_multiset(invoice(spark, source, own_warranties=own_warranties))
    assert {row[-1] for row in all_invoices} == {
        395.0 if own_warranties else 370.0,
        None,
    }
    for customer_id, limit in [
        ("1001", 1),
        ("1001", 100),
        ("1002", 100),
        ("unknown", 100),
    ]:
        with mock.patch.object(search, "MAX_PUSHED_VALUES", limit):
            customer_invoice = invoice(
                spark, source, customer_id=customer_id, own_warranties=own_warranties
            )
        assert_same_rows(
            customer_invoice, [row for row in all_invoices if row[0] == customer_id]
        )


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    def make_ids(*bounds: int) -> DataFrame:
        return spark.range(*bounds).select(format_string("H%d", "id").alias("id"))

    key_filter = KeyFilter.of(make_ids(0, 100_000))
    assert key_filter.passing(make_ids(0, 100_000)).count() == 100_000
    assert key_filter.passing(make_ids(100_000, 300_000)).count() < 20


def test_bytes_read_for_scattered_ids_do_not_scale_with_table_size(spark, store):
    bytes_by_size = {}
    for count in (1_000_000, 8_000_000):
        table = f"visits_{count}"
        store.commit(
            Replace(table, generate_service_history(spark, count).select("id"), ["id"])
        )
        odd_numbers = spark.range(1, 2 * count, 2 * count // 5, numPartitions=1)
        ids = materialize(odd_numbers.select(format_string("H%08d", "id").alias("id")))
        with settings(spark, LOW_BROADCAST_THRESHOLD):
            assert read_pruned_by_keys(store, table, ids).isEmpty()
            bytes_by_size[count] = bytes_read(
                spark, lambda: read_pruned_by_keys(store, table, ids).collect()
            )
    full_scan_bytes = bytes_read(spark, store.read(table).join(ids, "id").collect)
    assert (
        bytes_by_size[8_000_000] < 2 * bytes_by_size[1_000_000]
        and bytes_by_size[8_000_000] < full_scan_bytes / 20
    )


def test_batch_too_large_for_one_scan_still_skips_pages(spark, store):
    store.commit(Replace("numbers", spark.range(0, 8_000_000, 2), ["id"]))
    ids = materialize(spark.range(0, 8_000_000, 666_667, numPartitions=1))
    key_filter = key_filters.get_or_build_filter(store, *store.folders("numbers"), "id")
    with mock.patch.object(search, "MAX_PUSHED_VALUES", 4):
        full_scan_bytes = bytes_read(spark, lambda: key_filter.passing(ids).collect())
        with mock.patch.object(key_filters, "BLOCKS_PER_SCAN", 100_000):
            pruned_scan_bytes = bytes_read(
                spark, lambda: key_filter.passing(ids).collect()
            )
            assert_same_rows(key_filter.passing(ids), ids.where("id % 2 = 0"))
            assert not re.search(
                r"xxhash64.* IN \(", get_executed_plan(key_filter.passing(ids))
            )
    assert pruned_scan_bytes < full_scan_bytes / 5


@pytest.mark.parametrize("numbers", [[], [7, -3, 7, 2**40], range(0, 5_000, 2)])
def test_filter_by_numbers_returns_each_match_once(spark, numbers):
    matched_df = search.filter_by_numbers(spark.range(-5, 4_500), "id", numbers)
    assert_same_rows(
        matched_df, [(number,) for number in set(numbers) if number < 4_500]
    )


def test_key_filtering_preserves_insert_outcomes(spark, tmp_path, store):
    db = open_tables(spark, g.write_sample_tables(tmp_path))
    store.commit(rewrite("service_history", generate_service_history(spark, 100_000)))
    batches = [
        ["H00000001", "H00000002", "H00199998"],
        ["H00000001", "H00100001", None],
    ]
    with settings(spark, LOW_BROADCAST_THRESHOLD):
        for index, ids in [*enumerate(batches)] * 2:
            requests = g.make_requests(
                *(("book_visit", g.visit(id)) for id in ids), first_id=10 * index
            )
            batch = materialize(
                spark.createDataFrame(requests, WRITE_REQUESTS.schema).coalesce(1)
            )
            process_insert_requests(db, store, "book_visit", batch)
    outcomes = dict(
        get_request_outcomes(store, "book_visit")
        .select("request_id", "outcome")
        .collect()
    )
    duplicate_outcomes = dict.fromkeys([1, 2, 10], "duplicate_key")
    assert outcomes == duplicate_outcomes | {
        0: "accepted",
        11: "accepted",
        12: "null_key",
    }
    assert store.folder.names(FILTERS) == ["service_history"]


def test_update_and_delete_rewrite_only_affected_files(spark, tmp_path, store):
    db = open_tables(spark, g.write_sample_tables(tmp_path))
    visits = generate_service_history(spark, 800).withColumn("customer_id", lit("1001"))
    store.commit(rewrite("service_history", visits, is_checked=True))
    original_files = get_table_files(store, "service_history")
    snapshot = snapshot_tables(store)
    update_df = spark.createDataFrame(
        [("H00000002", "Morgan")], "id string, mechanic_name string"
    )

    with stopping_at("service_history"):
        update_rows(db, store, "service_history", update_df)
    with pytest.raises(
        RuleViolation, match=r"breaks unknown_mechanic: mechanic_name \(Nobody\)"
    ):
        invalid_df = spark.createDataFrame([("H00000004", "Nobody")], update_df.schema)
        update_rows(
            db,
            store,
            "service_history",
            update_df.union(invalid_df),
            all_or_nothing=True,
        )
    assert snapshot_tables(store) == snapshot

    update_rows(db, store, "service_history", update_df)
    assert len(original_files - get_table_files(store, "service_history")) == 1
    delete_keys = spark.createDataFrame([("H00000004",), ("H00001598",)], "id string")
    delete_rows(db, store, "service_history", delete_keys)
    assert len(original_files - get_table_files(store, "service_history")) == 2
    assert len(store.paths("service_history")) == 2 and store.is_checked(
        "service_history"
    )

    mechanic_name = when(col("id") == "H00000002", "Morgan").otherwise("Ash")
    expected = visits.withColumn("mechanic_name", mechanic_name).join(
        delete_keys, "id", "left_anti"
    )
    assert_same_rows(Store(spark, store.folder.path).read("service_history"), expected)


def build_delete_patch(store: Store, table: str, condition: str):
    should_delete = expr(condition)
    return store.patch(
        table, lambda df: df.where(should_delete), lambda df: df.where(~should_delete)
    )


def test_deletes_persist_across_appends_upserts_and_compaction(spark, store):
    store.commit(Replace("numbers", spark.range(80, numPartitions=8), ["id"]))
    store.commit(build_delete_patch(store, "numbers", "id < 0"))
    store.commit(build_delete_patch(store, "numbers", "id < 5"))
    for start in range(80, 80 + 50 * COMPACTION_FOLDER_THRESHOLD, 50):
        store.commit(Append("numbers", spark.range(start, start + 50)))
    store.commit(Upsert("numbers", spark.range(5, 9), ["id"]))
    store.commit(build_delete_patch(store, "numbers", "id = 5"))
    assert_same_rows(
        store.read("numbers"), spark.range(6, 80 + 50 * COMPACTION_FOLDER_THRESHOLD)
    )


def test_patch_preserves_partitions_and_falls_back_to_replace_when_most_files_change(
    spark, store
):
    df = spark.range(60, numPartitions=1).withColumn(
        "day", expr("nullif(id % 6, 0) || ': 5%'")
    )
    store.commit(Replace("days", df, partition_by=["day"]))
    assert isinstance(build_delete_patch(store, "days", "id < 5"), Replace)
    patch = build_delete_patch(store, "days", "id < 2")
    assert isinstance(patch, Patch) and len(patch.files) == 2
    store.commit(patch)
    assert_same_rows(store.read("days"), df.where("id >= 2"))


def test_load_counts_outcomes_without_reading_quarantine_tables(spark, tmp_path, store):
    visits = (
        [g.visit("H0001")] * 3
        + [g.visit("bad")] * 2
        + [g.visit("H0002", customer_id="9")]
    )
    employees = [g.employee("100000003", role="Manager")]
    source = g.write_sample_tables(
        tmp_path, service_history=visits, employees=employees
    )
    with mock.patch.object(
        Store, "read", autospec=True, side_effect=Store.read
    ) as read_spy:
        report = bulk_load(spark, source, store)
    assert not any(
        call.args[1].startswith("quarantine") for call in read_spy.call_args_list
    )
    assert_same_rows(
        report.where(col("table_name").isin("service_history", "employees")),
        [
            ("employees", "accepted", 2),
            ("employees", "second_manager", 1),
            ("service_history", "accepted", 1),
            ("service_history", "repeat", 3),
            ("service_history", "id_format", 1),
            ("service_history", "unknown_customer", 1),
        ],
    )


def test_atomic_load_of_valid_rows_commits_once(spark, tmp_path, store):
    source = g.write_sample_tables(tmp_path, service_history=[g.visit("H0001")] * 2)
    bulk_load(spark, source, store, all_or_nothing=True)
    assert (
        len(
            [
                name
                for name in store.folder.names("_manifests")
                if name.endswith(".json")
            ]
        )
        == 1
    )
    assert_same_rows(store.read("service_history"), [g.visit("H0001")])
