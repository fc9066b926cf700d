"""Tests for initializing and loading a store."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from servicebay import Store, open_tables
from servicebay.plans.billing.invoices import invoice_itemized
from servicebay.plans.quality import validation
from servicebay.plans.writes.inserts import book_services
from servicebay.plans.writes.journal import rewrite
from servicebay.plans.writes.loading import (
    BUSINESS_TABLE_NAMES,
    bulk_load,
    copy_tables,
    load_and_bill,
    reset_tables,
)
from servicebay.sources.normalized import COLUMN_ALIASES, denormalize, normalize
from servicebay.sources.scratch import scratch_path, scratch_scope
from servicebay.sources.store import Append
from tests import garage as g
from tests.support import (
    assert_same_rows,
    to_multiset,
    snapshot_tables,
    get_executed_plan,
    read_tables,
    stopping_at,
)


@pytest.fixture(scope="module")
def billed(spark, odd, tmp_path_factory) -> Store:
    """Return a store populated by an uninterrupted run of the load-and-bill pipeline."""
    store = Store(spark, tmp_path_factory.mktemp("billed"))
    load_and_bill(spark, odd, store)
    return store


def test_loaded_store_passes_validation_except_for_empty_passwords(spark, billed):
    """Accounts with an invalid password are loaded without one; no other violations remain."""
    violations = validation.rule_violations(spark, billed.folder.path).select(
        "table_name", "rule"
    )
    assert_same_rows(
        violations, [("employee_passwords", "empty"), ("customer_passwords", "empty")]
    )
    assert validation.validate_service_types(spark, billed).isEmpty()
    assert set(
        to_multiset(validation.validate_passwords(spark, billed).select("rule"))
    ) == {("empty",)}


def test_bulk_load_excludes_passwords_from_intermediate_tables(spark, tmp_path):
    customers = [g.customer("1001"), g.customer("bad")]
    store = Store(spark, tmp_path / "store")
    with scratch_scope(spark):
        bulk_load(spark, g.write_sample_tables(tmp_path, customers=customers), store)
        files = Path(urlparse(scratch_path(spark)).path).parent.rglob("*.parquet")
        scratch_contents = str([pq.read_table(file).to_pylist() for file in files])
    assert "Customer 1001" in scratch_contents and g.PASSWORD not in scratch_contents
    assert_same_rows(store.read("customers"), g.TABLES["customers"])


def test_row_counts_reconcile_and_quarantine_excludes_passwords(odd, billed):
    row_counts = billed.read("load_report").groupBy("table_name").sum("row_count")
    source_tables = read_tables(odd)
    assert_same_rows(
        row_counts, [(name, len(source_tables[name])) for name in BUSINESS_TABLE_NAMES]
    )
    for name in ("employees", "customers"):
        assert "password" not in billed.read(f"quarantine/{name}").columns


def test_normalize_denormalize_round_trip_preserves_loaded_data(spark, small, tmp_path):
    bulk_load(spark, small, tmp_path)
    db = open_tables(spark, tmp_path)
    aliases = {canonical: alias for alias, canonical in COLUMN_ALIASES.items()}
    normalized = {
        name: df.withColumnsRenamed(aliases) for name, df in normalize(db).items()
    }
    assert len(normalized) == 28
    denormalized = denormalize(normalized)
    for name in set(BUSINESS_TABLE_NAMES) - {"service_types"}:
        assert_same_rows(denormalized[name], db[name])
    for name, df in normalize(denormalized).items():
        assert_same_rows(df, normalized[name])
    assert_same_rows(invoice_itemized(spark, denormalized), invoice_itemized(spark, db))


def test_pipeline_resumes_after_failure_in_any_stage(spark, odd, billed, tmp_path):
    committed_paths: dict[str, list[str]] = {}
    failure_points = [
        ("quarantine/vehicles", "customers"),
        ("accepted/book_visit", "load_report"),
        ("bills", "service_history"),
        ("monthly_revenue", "bills"),
    ]
    for failing_table, committed_table in failure_points:
        with stopping_at(failing_table):
            load_and_bill(spark, odd, tmp_path)
        committed_paths[committed_table] = Store(spark, tmp_path).paths(committed_table)
    load_and_bill(spark, odd, tmp_path)

    store = Store(spark, tmp_path)
    assert {name: store.paths(name) for name in committed_paths} == committed_paths
    assert snapshot_tables(store) == snapshot_tables(billed)


def test_bulk_load_restarts_if_store_changed_since_last_load(spark, tmp_path):
    source = g.write_sample_tables(
        tmp_path, write_requests=g.make_requests(("book_visit", g.visit("H0001")))
    )
    store = Store(spark, tmp_path / "store")
    for _ in range(2):
        bulk_load(spark, source, store)
        assert store.read("service_history").isEmpty()
        book_services(spark, source, store)
        assert_same_rows(store.read("service_history"), [g.visit("H0001")])


def test_store_can_be_reloaded_in_place_in_strict_mode(spark, tmp_path):
    store = Store(spark, tmp_path / "store")
    copy_tables(
        spark,
        g.write_sample_tables(tmp_path, sites=[g.site("S0003", name=None)]),
        store,
    )
    bulk_load(spark, store, store, strict=True)
    assert_same_rows(store.read("sites"), g.TABLES["sites"])


def test_deduplication_is_skipped_only_for_validated_tables(
    spark, odd, billed, tmp_path
):
    def is_shuffled(store: Store) -> bool:
        return "Exchange" in get_executed_plan(
            open_tables(spark, store).without_repeats("service_history")
        )

    assert not is_shuffled(billed)

    store = Store(spark, tmp_path)
    book_services(spark, odd, store)
    assert is_shuffled(store)

    visits = billed.read("service_history")
    store.commit(rewrite("service_history", visits, is_checked=True))
    store.commit(Append("service_history", visits))
    assert is_shuffled(store)


def test_reset_leaves_empty_writable_tables(spark, tmp_path):
    source = g.write_sample_tables(tmp_path)
    store = Store(spark, tmp_path / "store")
    initial_result = to_multiset(reset_tables(spark, source, store))
    store.commit(Append("sites", open_tables(spark, source)["sites"]))
    assert_same_rows(store.read("sites"), g.TABLES["sites"])
    assert to_multiset(reset_tables(spark, source, store)) == initial_result
    assert read_tables(source)["sites"] == g.TABLES["sites"]
