"""Tests for the persisted output, atomicity and idempotency of write jobs."""

from datetime import date

import pytest

from servicebay import Store, open_tables
from servicebay.operators.rules import RuleViolation
from servicebay.plans.fleet.accounts import merge_duplicate_customers
from servicebay.plans.fleet.refresh import refresh_daily_visits, refresh_latest_service
from servicebay.plans.fleet.warranties import issue_warranties
from servicebay.plans.quality.checks import check_foreign_keys
from servicebay.plans.supply.deliveries import late_delivery_notices
from servicebay.plans.writes import accounts, deletes, inserts, models, orders, profiles
from servicebay.plans.writes.edits import append_rows, delete_rows, update_rows
from servicebay.plans.writes.journal import rewrite
from servicebay.sources.tables import Tables
from tests import garage as g
from tests.support import (
    assert_same_rows,
    to_multiset,
    snapshot_tables,
    collect_records,
    stopping_at,
)

# Each write job paired with a table it modifies.
WRITE_JOBS = [
    (inserts.book_services, "service_history"),
    (inserts.atomic_append, "service_history"),
    (inserts.place_part_orders, "part_orders"),
    (inserts.onboard_employees, "employees"),
    (profiles.update_employee_profiles, "employees"),
    (profiles.update_customer_profiles, "customers"),
    (orders.merge_part_orders, "part_orders"),
    (orders.mark_delayed_orders, "part_orders"),
    (deletes.delete_cascade, "vehicles"),
    (issue_warranties, "warranty_history"),
    (refresh_latest_service, "vehicles"),
    (late_delivery_notices, "notifications"),
    (accounts.register_customers, "customers"),
    (merge_duplicate_customers, "customers"),
    (models.delete_models, "retired_services"),
]


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, tmp_path / "store")


@pytest.mark.parametrize(("job", "table"), WRITE_JOBS)
def test_write_job_is_atomic_and_idempotent(spark, odd, store, job, table):
    store.commit(rewrite(table, open_tables(spark, odd)[table]))
    before = snapshot_tables(store)
    with stopping_at(table):
        job(spark, odd, store.folder.path)
    assert snapshot_tables(store) == before

    job(spark, odd, store.folder.path)
    after = snapshot_tables(store)
    assert after[table] != before[table]
    job(spark, odd, store.folder.path)
    assert snapshot_tables(store) == after

    reopened_store = Store(spark, store.folder.path)
    for name in set(after) - {"employees", "customers"}:
        assert "password" not in reopened_store.read(name).columns


def test_inserts_cast_valid_requests_and_quarantine_invalid_ones(
    spark, tmp_path, store
):
    raw_values = {"service_date": " 1-MAR-2016", "starting_time": "9:00 am"}
    requests = g.make_requests(
        ("book_visit", g.visit("H0002") | raw_values),
        ("book_visit", g.visit("H0001")),
        ("book_visit", g.visit("H0003", "next week")),
        ("place_order", g.order("O0001")),
        ("add_employee", g.employee("200000001")),
        ("add_employee", g.employee("200000002", password="short")),
    )
    source = g.write_sample_tables(
        tmp_path, service_history=[g.visit("H0001")], write_requests=requests
    )
    for job in (
        inserts.book_services,
        inserts.place_part_orders,
        inserts.onboard_employees,
    ):
        job(spark, source, store)

    assert_same_rows(
        store.read("service_history"), [g.visit("H0001"), g.visit("H0002")]
    )
    pending_order = g.order("O0001", actual_delivery_date=None, order_status="Pending")
    assert_same_rows(store.read("part_orders"), [pending_order])
    new_employees = [g.employee("200000001"), g.employee("200000002", password=None)]
    assert_same_rows(store.read("employees"), g.TABLES["employees"] + new_employees)
    assert_same_rows(
        store.read("quarantine/book_visit").select("rule", "message"),
        [
            ("duplicate_key", "id (H0001): already in use"),
            ("bad_value", "unreadable (service_date=next week): cannot be converted"),
        ],
    )


def test_atomic_append_inserts_no_rows_from_rejected_statements(spark, tmp_path, store):
    statements = {
        1: ["H0001", "bad"],
        2: ["H0001", "H0002"],
        3: ["H0002", "H0003"],
        4: ["H0003"],
    }
    bookings = [
        ("book_visit", g.visit(visit_id, statement_id=statement_id))
        for statement_id, visit_ids in statements.items()
        for visit_id in visit_ids
    ]
    source = g.write_sample_tables(tmp_path, write_requests=g.make_requests(*bookings))
    assert_same_rows(
        inserts.atomic_append(spark, source, store).select("statement_id", "outcome"),
        [(1, "bad_row"), (2, "accepted"), (3, "conflict"), (4, "conflict")],
    )
    assert_same_rows(
        store.read("service_history"), [g.visit("H0001"), g.visit("H0002")]
    )
    assert store.read("quarantine/booking_statements").count() == 5


def test_late_arriving_request_does_not_overwrite_newer_update(spark, tmp_path, store):
    for request_id, name, expected in [
        (5, "New", "New"),
        (3, "Stale", "New"),
        (7, None, None),
    ]:
        requests = g.make_requests(
            ("update_customer", g.customer("1001", name=name)), first_id=request_id
        )
        profiles.update_customer_profiles(
            spark, g.write_sample_tables(tmp_path, write_requests=requests), store
        )
        assert store.read("customers").where("id = '1001'").first().name == expected


def test_deletes_cascade_or_are_rejected(spark, tmp_path, store):
    source = g.write_sample_tables(
        tmp_path,
        stock_levels=[g.stock("S0001"), g.stock("S0002")],
        write_requests=g.make_requests(
            ("delete_site", "S0001"),
            ("delete_site", "S0002"),
            ("delete_site", "S0003"),
            ("delete_task", "Change oil"),
        ),
    )
    deletes.delete_cascade(spark, source, store)
    assert_same_rows(store.read("stock_levels"), [g.stock("S0001")])
    service_type = store.read("service_types").where("derived_type = 'A'").first()
    assert service_type.maintenance_plans[0].tasks == ["Change filter"]
    assert_same_rows(
        store.read("quarantine/deletes").select("row_id", "message"),
        [
            ("S0001", "referring rows: 2 in customers, 2 in employees"),
            ("S0003", "no such row"),
        ],
    )


def test_deletes_leave_no_new_orphans(spark, odd, store):
    deletes.delete_cascade(spark, odd, store)
    orphans_after_df = check_foreign_keys(
        spark, Tables.in_store(store, open_tables(spark, odd))
    )
    orphans_before = {row[:-1] for row in to_multiset(check_foreign_keys(spark, odd))}
    assert {row[:-1] for row in to_multiset(orphans_after_df)} <= orphans_before


def test_daily_visits_refresh_merges_only_new_bookings(spark, tmp_path, store):
    day1, day2 = date(2016, 3, 1), date(2016, 3, 2)
    bookings = [
        ("book_visit", g.visit("H0002", day1)),
        ("book_visit", g.visit("H0003", day2)),
    ]

    def run_refresh(num_bookings: int) -> list:
        requests = g.make_requests(*bookings[:num_bookings])
        source = g.write_sample_tables(
            tmp_path, service_history=[g.visit("H0001")], write_requests=requests
        )
        return collect_records(
            refresh_daily_visits(spark, source, store).drop("service_center_id")
        )

    assert_same_rows(run_refresh(1), [(day1, 1, 1, 2, "updated")])
    assert_same_rows(run_refresh(1), [(day1, 2, 0, 2, "unchanged")])
    assert_same_rows(
        run_refresh(2), [(day1, 2, 0, 2, "unchanged"), (day2, 0, 1, 1, "inserted")]
    )


def test_notification_ids_continue_from_stored_sequence(spark, tmp_path, store):
    late_orders = [
        g.order(f"O000{n}", actual_delivery_date=date(2016, 3, 7)) for n in range(3)
    ]
    for source_orders in (late_orders[:2], late_orders):
        late_delivery_notices(
            spark, g.write_sample_tables(tmp_path, part_orders=source_orders), store
        )
    message = "Order O000{} for 5 x Oil from D0001 arrived 2 business day(s) late."
    assert_same_rows(
        store.read("notifications"),
        [
            (f"N20160307000{n + 1}", date(2016, 3, 7), "S0001", message.format(n))
            for n in range(3)
        ],
    )


def test_append_casts_and_validates_string_input(spark, tmp_path, store):
    db = open_tables(spark, g.write_sample_tables(tmp_path))
    raw_df = spark.createDataFrame(
        [
            ("NEW-0001", "2015"),
            ("NEW-0001", "2016"),
            (g.CAR, "2015"),
            ("NEW-0002", "soon"),
        ],
        "license_plate_number string, manufacture_year string",
    )
    with pytest.raises(RuleViolation):
        append_rows(db, store, "vehicles", raw_df, all_or_nothing=True)
    assert store.names() == []

    outcomes_df = append_rows(db, store, "vehicles", raw_df).select("outcome")
    assert to_multiset(outcomes_df) == {
        ("accepted",): 1,
        ("duplicate_key",): 2,
        ("bad_value",): 1,
    }
    inserted_row = ("NEW-0001", None, None, 2015, None, None, None, None, None)
    assert_same_rows(store.read("vehicles"), [*g.TABLES["vehicles"], inserted_row])


def test_service_type_with_invalid_plan_is_rejected(spark, tmp_path, store):
    db = open_tables(spark, g.write_sample_tables(tmp_path))
    rows = [
        ("Leak", "Repair", "Rust", ["Change oil"]),
        ("Dent", "Repair", "Hail", ["Juggle"]),
    ]
    schema = "derived_type string, base_type string, cause string, repair_tasks array<string>"
    outcomes_df = append_rows(
        db, store, "service_types", spark.createDataFrame(rows, schema)
    )
    assert_same_rows(
        outcomes_df.select("derived_type", "outcome"),
        [("Leak", "accepted"), ("Dent", "faulty_plan")],
    )
    updates_df = spark.createDataFrame(
        [("A", "Repair")], "derived_type string, base_type string"
    )
    assert (
        update_rows(db, store, "service_types", updates_df).first().outcome
        == "faulty_plan"
    )


def test_update_assigns_nulls_and_validates_updated_rows(spark, tmp_path, store):
    extra_customers = [
        g.customer(customer_id) for customer_id in ("1003", "1004", "1005")
    ]
    db = open_tables(spark, g.write_sample_tables(tmp_path, customers=extra_customers))
    emails = [
        ("1001", None),
        ("1002", "c1002@mail.example"),
        ("1003", "c1004@mail.example"),
        ("1004", "malformed"),
        ("1005", "one@mail.example"),
        ("1005", "other@mail.example"),
        ("9999", "nobody@mail.example"),
    ]
    updates_df = spark.createDataFrame(emails, "id string, email_address string")
    assert_same_rows(
        update_rows(db, store, "customers", updates_df).select("id", "outcome"),
        [
            ("1001", "accepted"),
            ("1002", "accepted"),
            ("1003", "duplicate_email"),
            ("1004", "email_format"),
            ("1005", "duplicate_key"),
        ],
    )
    updated_customers = [g.customer("1001", email_address=None), g.customer("1002")]
    assert_same_rows(store.read("customers"), updated_customers + extra_customers)


def test_delete_rewrites_only_affected_tables(spark, tmp_path, store):
    warranties = [
        g.warranty(date(2016, 3, 1), date(2016, 4, 1), plate)
        for plate in (g.CAR, g.VAN)
    ]
    source = g.write_sample_tables(
        tmp_path, service_history=[g.visit("H0001")], warranty_history=warranties
    )
    db = open_tables(spark, source)
    plates_df = db["vehicles"].select("license_plate_number")
    with pytest.raises(RuleViolation, match="1 in service_history"):
        delete_rows(db, store, "vehicles", plates_df, all_or_nothing=True)

    outcomes_df = delete_rows(db, store, "vehicles", plates_df).drop("rule", "message")
    assert_same_rows(outcomes_df, [(g.CAR, "still_referenced"), (g.VAN, "accepted")])
    assert store.names() == [
        "quarantine/delete_vehicles",
        "vehicles",
        "warranty_history",
    ]
    assert snapshot_tables(store, "vehicles", "warranty_history") == {
        "vehicles": to_multiset([g.vehicle(g.CAR)]),
        "warranty_history": to_multiset(warranties[:1]),
    }


def test_vehicle_can_be_deleted_once_no_visits_reference_it(spark, tmp_path, store):
    db = open_tables(
        spark, g.write_sample_tables(tmp_path, service_history=[g.visit("H0001")] * 2)
    )
    visit_ids_df = spark.createDataFrame([("H0001",), ("H0002",), (None,)], "id string")
    assert_same_rows(
        delete_rows(db, store, "service_history", visit_ids_df).select("id", "outcome"),
        [("H0001", "accepted"), ("H0002", "unknown_id"), (None, "unknown_id")],
    )
    delete_rows(db, store, "vehicles", db["vehicles"], all_or_nothing=True)
    assert store.read("vehicles").isEmpty()
