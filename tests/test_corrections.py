"""Tests for credits, renames, reference repair and customer records against hand-calculated results."""

from datetime import date

import pytest
from pyspark.sql.functions import col, when

from servicebay import Store, open_tables
from servicebay.plans.billing.bills import bill_all_visits
from servicebay.plans.fleet.credits import credit_missed_warranties
from servicebay.plans.fleet.records import (
    fetch_customer_records,
    fetch_records,
    store_records,
)
from servicebay.plans.writes.journal import rewrite
from servicebay.plans.writes.loading import reset_store
from servicebay.plans.writes.mending import mend_references
from servicebay.plans.writes.profiles import update_employee_profiles
from servicebay.plans.writes.renames import UNRESOLVED, propagate_staff_renames
from tests import garage as g
from tests.support import (
    assert_same_rows,
    snapshot_tables,
    get_table_files,
    collect_records,
    rows_scanned,
    stopping_at,
)

MARCH, APRIL = date(2016, 3, 1), date(2016, 4, 1)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, tmp_path / "store")


def test_missed_warranty_credit_is_idempotent_and_rewrites_only_affected_bills(
    spark, tmp_path, store
):
    visits = [g.visit(f"H{year}", date(year, 1, 1)) for year in range(2010, 2015)]
    visits += [
        g.visit("H0001", MARCH),
        g.visit("H0002", APRIL),
        g.visit("H0002", APRIL),
    ]
    visits += [
        g.visit("H0002", APRIL, customer_id=None),
        g.visit("H0002", APRIL, service_type=""),
    ]
    # The van's second filter is also covered by a recorded warranty, so it was never charged.
    visits += [g.visit("H0003", MARCH, g.VAN), g.visit("H0004", APRIL, g.VAN)]
    warranties = [g.warranty(date(2016, 3, 15), date(2016, 4, 15), g.VAN)]
    source = g.write_sample_tables(
        tmp_path, service_history=visits, warranty_history=warranties
    )

    with stopping_at("credit_notes"):
        credit_missed_warranties(spark, source, store)
    original_files = get_table_files(store, "bills")
    expected_notes = [
        ("H0002", customer_id, g.CAR, APRIL, 1, 25, 140.0, 115.0)
        for customer_id in ("1001", None)
    ]
    for _ in range(2):
        assert_same_rows(credit_missed_warranties(spark, source, store), expected_notes)
        assert len(original_files - get_table_files(store, "bills")) == 1
    updated_tables = open_tables(spark, source).replacing(
        warranty_history=store.read("warranty_history")
    )
    assert_same_rows(
        store.read("bills").drop("service_month"),
        bill_all_visits(spark, updated_tables),
    )


def test_retry_after_post_commit_failure_does_not_duplicate_credits(
    spark, tmp_path, store
):
    source = g.write_sample_tables(
        tmp_path, service_history=[g.visit("H0001", MARCH), g.visit("H0002", APRIL)]
    )
    with stopping_at("credit_notes", published=True):
        credit_missed_warranties(spark, source, store)
    assert credit_missed_warranties(spark, source, store).count() == 1
    assert_same_rows(store.read("bills").select("total_cost"), [(140.0,), (115.0,)])


def test_renames_apply_simultaneously_and_disambiguate_names_by_center(
    spark, tmp_path, store
):
    employees = [
        g.employee(employee_id, "Kim") for employee_id in ("100000003", "100000004")
    ]
    employees.append(g.employee("100000005", "Kim", service_center_id="S0002"))
    new_names = {
        "100000001": "Ash",
        "100000002": "Morgan",
        "100000003": "Lee",
        "100000005": "Sam",
    }
    mechanic_centers = [
        ("Ash", None),
        ("Ash", None),
        ("Morgan", "S0002"),
        (None, "S0001"),
    ]
    mechanic_centers += [("Kim", "S0001"), ("Kim", "S0002"), ("Kim", None)]
    requests = [
        ("update_employee", g.employee(*id_and_name))
        for id_and_name in new_names.items()
    ]
    source = g.write_sample_tables(
        tmp_path,
        employees=employees,
        service_history=[
            g.visit("H0001", mechanic_name=n, service_center_id=c)
            for n, c in mechanic_centers
        ],
        write_requests=g.make_requests(*requests),
    )
    for published in (False, True):
        with stopping_at("service_history", published=published):
            propagate_staff_renames(spark, source, store)
    assert_same_rows(
        propagate_staff_renames(spark, source, store),
        [
            ("100000001", "Morgan", "Ash", 1, 0, 1),
            ("100000002", "Ash", "Morgan", 2, 0, 2),
            ("100000003", "Kim", "Lee", 0, 2, 0),
            ("100000004", "Kim", "Kim", 0, 0, 2),
            ("100000005", "Kim", "Sam", 1, 2, 1),
        ],
    )
    assert store.read("service_history").count() == len(mechanic_centers)
    unresolved_df = store.read(UNRESOLVED).select("mechanic_name", "service_center_id")
    assert_same_rows(unresolved_df, [("Kim", "S0001"), ("Kim", None)])


def test_propagating_earlier_rename_rewrites_only_affected_file(spark, tmp_path, store):
    requests = g.make_requests(("update_employee", g.employee("100000001", "Robin")))
    source = g.write_sample_tables(tmp_path, write_requests=requests)
    mechanic_name = when(col("id") == "H00000002", "Morgan").otherwise("Ash")
    visits_df = g.generate_service_history(spark, 800).withColumn(
        "mechanic_name", mechanic_name
    )
    store.commit(rewrite("service_history", visits_df))
    original_files = get_table_files(store, "service_history")
    update_employee_profiles(spark, source, store)
    report_df = propagate_staff_renames(spark, source, store)
    assert_same_rows(
        report_df.select("name", "visit_count"), [("Robin", 1), ("Ash", 799)]
    )
    assert len(original_files - get_table_files(store, "service_history")) == 1

    reset_store(store)
    assert not any(name.startswith("renames/") for name in store.names())


def test_references_are_repaired_only_when_exactly_one_parent_matches(
    spark, tmp_path, store
):
    employees = [
        g.employee(f"10000001{i}", name) for i, name in enumerate(["Zoë", "Kim", "KIM"])
    ]
    raw_names = [" ZOË ", " ZOË ", "kim", "\tAsh", "", None]
    source = g.write_sample_tables(
        tmp_path,
        employees=employees,
        vehicles=[g.vehicle("NEW-0003", maker="MAKER", model="model ")],
        service_history=[g.visit("H0001", mechanic_name=name) for name in raw_names]
        + [g.visit("H0001", plate="car-0001", service_center_id="d0001")],
    )
    visits_table = "service_history"
    unresolved = [
        (visits_table, "mechanic_name", "kim", None, "ambiguous", 1),
        (visits_table, "mechanic_name", "\tAsh", None, "unmatched", 1),
        (visits_table, "mechanic_name", "", None, "unmatched", 1),
        (visits_table, "service_center_id", "d0001", None, "unmatched", 1),
    ]
    repaired = [
        (visits_table, "mechanic_name", " ZOË ", "Zoë", "mended", 2),
        (visits_table, "license_plate_number", "car-0001", g.CAR, "mended", 1),
        ("vehicles", "maker", "MAKER", "Maker", "mended", 1),
        ("vehicles", "model", "model ", "Model", "mended", 1),
    ]
    assert_same_rows(mend_references(spark, source, store), repaired + unresolved)
    expected = [
        g.visit("H0001", mechanic_name=name) for name in ["Zoë", "Zoë", *raw_names[2:]]
    ]
    assert_same_rows(
        store.read(visits_table),
        [*expected, g.visit("H0001", service_center_id="d0001")],
    )

    snapshot = snapshot_tables(store, visits_table, "vehicles", "employees")
    assert_same_rows(mend_references(spark, store, store), unresolved)
    assert snapshot_tables(store, *snapshot) == snapshot


def test_customer_record_contains_billed_visits_and_owned_vehicle_warranties(
    spark, tmp_path, store
):
    visits = [g.visit("H0001")] * 2
    visits += [g.visit("H0002", APRIL), g.visit("H0003", customer_id="9999")]
    requests = [
        ("delete_customer", customer_id)
        for customer_id in ("1001", "1001", "9999", "7")
    ]
    source = g.write_sample_tables(
        tmp_path,
        service_history=visits,
        warranty_history=[g.warranty(MARCH, APRIL)] * 2
        + [g.warranty(MARCH, APRIL, None)],
        write_requests=g.make_requests(*requests),
    )
    purchase_date = date(2012, 6, 1)
    expected = [
        ("1001", "profile", None, "Customer 1001", None, None, None),
        ("1001", "vehicle", g.CAR, "Model", purchase_date, None, None),
        ("1001", "vehicle", g.VAN, "Model", purchase_date, None, None),
        ("1001", "warranty", g.CAR, "P0002", MARCH, None, APRIL),
        ("1001", "visit", g.CAR, "A", MARCH, "H0001", None),
        ("1001", "visit", g.CAR, "A", APRIL, "H0002", None),
        ("9999", "visit", g.CAR, "A", MARCH, "H0003", None),
    ]
    assert_same_rows(fetch_customer_records(spark, source, store), expected)
    original_paths = store.paths("customer_records")
    single_customer_df = fetch_customer_records(
        spark, source, store, customer_id="1001", visits_until=MARCH
    )
    assert_same_rows(single_customer_df, expected[:5])
    assert store.paths("customer_records") == original_paths

    (record,) = collect_records(fetch_records(store, ["1002"]))
    assert record["profile"] | {"password": g.PASSWORD} == g.customer("1002")
    assert g.PASSWORD not in str(collect_records(store.read("customer_records")))


def test_single_customer_lookup_scans_small_fraction_of_records(spark, large, store):
    store_records(open_tables(spark, large), store)
    result_df = fetch_records(store, ["2345"])
    assert (
        result_df.count() > 0
        and rows_scanned(result_df) < store.read("customer_records").count() / 10
    )
