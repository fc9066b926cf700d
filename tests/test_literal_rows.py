"""Tests for checks, audits and reports on small tables with hard-coded expected rows."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from servicebay.jobs import all_jobs
from tests import garage as g
from tests.support import assert_same_rows

BATTERY = {"service_type": "Dead battery"}


def march(day: int) -> date:
    """Return the given day of March 2016. March 1 is a Tuesday."""
    return date(2016, 3, day)


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **rows: all_jobs()[job](
        spark, g.write_sample_tables(tmp_path, **rows)
    )


def test_typed_ingest_parses_dates_times_and_integers(run):
    raw_values = [("7-Sept-2018", " 12:05 am"), ("February 30, 2018", "21:05:00")]
    requests = [
        ("book_visit", g.visit("H0001", day, starting_time=time))
        for day, time in raw_values
    ]
    requests += [
        ("place_order", {"id": "O1", "quantity": count})
        for count in ("+7", "2147483648")
    ]
    assert_same_rows(
        run("typed_ingest", write_requests=g.make_requests(*requests) * 2),
        [
            (1, "visit.service_date", True, date(2018, 9, 7), None, None),
            (1, "visit.starting_time", True, None, "00:05:00", None),
            (2, "visit.service_date", False, None, None, None),
            (2, "visit.starting_time", True, None, "21:05:00", None),
            (3, "part_order.quantity", True, None, None, 7),
            (4, "part_order.quantity", False, None, None, None),
        ],
    )


def test_staffing_audit_counts_roles_per_center(run):
    roles = [
        "Receptionist",
        "Mechanics",
        "Mechanics",
        "Mechanics",
        "Mechanics",
        "manager",
        None,
    ]
    employees = [g.employee(f"20000000{i}", role=role) for i, role in enumerate(roles)]
    expected = [("S0001", 1, 1, 5, 2, True), ("S0002", 0, 0, 0, 0, False)]
    assert_same_rows(run("staffing_audit", employees=employees), expected)


def test_visit_audit_reports_all_violations_per_visit(run):
    early_date = date(2009, 1, 1)
    visits = [
        g.visit("H0001"),
        g.visit("H0002", early_date),
        g.visit("H0002", early_date),
    ]
    visits += [g.visit("H0003", mechanic_name="Morgan")]
    visits += [g.visit("H0004", service_center_id="S0002", customer_id="1002")]
    assert_same_rows(
        run("audit_visits_strict", service_history=visits),
        [
            ("H0002", g.CAR, early_date, "before_hire"),
            ("H0002", g.CAR, early_date, "before_purchase"),
            ("H0003", g.CAR, march(1), "not_a_mechanic"),
            ("H0004", g.CAR, march(1), "other_center"),
            ("H0004", g.CAR, march(1), "not_the_owner"),
        ],
    )


def test_warranty_audit_flags_warranties_without_matching_visit_or_part(run):
    term = march(1), march(31)
    warranties = [
        g.warranty(*term),
        g.warranty(*term, g.VAN),
        g.warranty(*term, part_id="P0003"),
    ]
    tables = {"service_history": [g.visit("H0001")], "warranty_history": warranties * 2}
    assert_same_rows(
        run("audit_warranties_strict", **tables),
        [(g.VAN, "P0002", *term, "no_visit"), (g.CAR, "P0003", *term, "part_not_used")],
    )


def test_primary_key_check_flags_null_and_duplicate_keys(run):
    visits = [g.visit("H0001")] * 2 + [
        g.visit("H0001", march(2)),
        g.visit(None),
        g.visit("H0002"),
    ]
    assert_same_rows(
        run("check_primary_keys", service_history=visits),
        [
            ("service_history", "H0001", None, None, "duplicate_key", 3, 2),
            ("service_history", None, None, None, "null_key", 1, 1),
        ],
    )


def test_unique_email_check_flags_duplicates(run):
    email = "c1001@mail.example"
    emails = {"999": email, "1003": email.upper(), "1004": None, "1005": None}
    customers = [
        g.customer(id, email_address=address) for id, address in emails.items()
    ]
    expected = [("1001", email, 2, "1001"), ("999", email, 2, "1001")]
    assert_same_rows(run("check_unique_emails", customers=customers), expected)


def test_foreign_key_check_flags_orphaned_rows(run):
    visits = [g.visit("H0001", service_center_id="D0001")] * 2 + [
        g.visit("H0002", plate=None)
    ]
    vehicles = [g.vehicle("NEW-0003", maker="Other"), g.vehicle("NEW-0004", maker=None)]
    assert_same_rows(
        run("check_foreign_keys", service_history=visits, vehicles=vehicles),
        [
            ("service_history", "service_center_id", "D0001", None, 2),
            ("vehicles", "model", "Model", "Other", 1),
        ],
    )


def test_presence_format_and_range_checks(run):
    parts = [
        g.part("xP0004", None, -3),
        g.part("P5", None, None),
        g.part("P0006", "", 0, 0),
    ]

    def run_parts_check(job: str):
        report = run(job, part_catalog=parts)
        return report.where(col("table_name") == "part_catalog").drop("table_name")

    assert_same_rows(run_parts_check("check_presence"), [(6, 1, 2)])
    assert_same_rows(run_parts_check("check_formats"), [("id", 6, 1, 2)])
    expected_ranges = [("price", 5, 1, 0, -3.0, 100.0), ("warranty", 3, 0, 0, 0.0, 3.0)]
    assert_same_rows(run_parts_check("check_ranges"), expected_ranges)


def test_maintenance_due_threshold_is_inclusive(run):
    vehicles = [
        g.vehicle(f"NEW-{miles}", last_recorded_mileage=miles)
        for miles in (4_999, 5_000)
    ]
    assert_same_rows(
        run("maintenance_due", vehicles=vehicles, service_history=[g.visit("H0001")]),
        [(g.VAN, "A", "1001", 5_000, 55_000), ("NEW-5000", "A", "1001", 5_000, 0)],
    )


def test_repeat_repairs_use_one_calendar_month_window(run):
    days = [date(2016, 1, 28), date(2016, 2, 29), march(31), march(31)]
    visits = [
        g.visit("H0001", day, **overrides)
        for day in days
        for overrides in (BATTERY, {})
    ]
    expected = [(g.CAR, "Dead battery", march(31), date(2016, 2, 29), 31)]
    assert_same_rows(run("repeat_repairs", service_history=visits), expected)


def test_warranty_exposure_counts_vehicles_in_months_with_visits_for_any_date_range(
    run,
):
    may = date(2016, 5, 1)
    warranties = [g.warranty(date.min, date.max), g.warranty(march(2), march(3))]
    warranties += [g.warranty(date(2015, 1, 1), march(1), g.VAN)]
    warranties += [g.warranty(date(2016, 6, 1), date(2017, 1, 1), g.VAN)]
    warranties += [g.warranty(date(2016, 5, 31), date(2016, 6, 30), part_id="P0009")]
    visits = [g.visit("H0001"), g.visit("H0002", may)]
    assert_same_rows(
        run(
            "warranty_exposure_monthly",
            service_history=visits,
            warranty_history=warranties,
        ),
        [(march(1), "P0002", 2, 50), (may, "P0002", 1, 25), (may, "P0009", 1, None)],
    )


def test_expected_delivery_dates_skip_weekends(run):
    dates = {"O0001": (1, march(3)), "O0002": (4, march(6)), "O0003": (5, None)}
    orders = [
        g.order(
            id,
            order_placement_date=march(order_day),
            expected_delivery_date=expected_date,
        )
        for id, (order_day, expected_date) in dates.items()
    ]
    assert_same_rows(
        run(
            "delivery_date_audit",
            part_orders=orders * 2,
            stock_levels=[g.stock("D0001")],
        ),
        [
            ("O0002", "D0001", march(4), march(6), 2, march(8)),
            ("O0003", "D0001", march(5), None, 2, march(8)),
        ],
    )


def test_supplier_scorecard_measures_only_valid_deliveries(run):
    delivery_dates = [march(2), march(3), march(3), march(8), None, date(2016, 2, 1)]
    orders = [
        g.order(f"O000{i}", actual_delivery_date=day)
        for i, day in enumerate(delivery_dates)
    ]
    expected = [("D0001", "distributor", 6, 1, 4, 0.75, 3.0, 7)]
    assert_same_rows(run("supplier_scorecard", part_orders=orders * 2), expected)


def test_supply_routes_prefer_transfer_over_slower_direct_route(run):
    orders = [
        g.order("O0001"),
        g.order("O0002", actual_delivery_date=march(20)),
        g.order("O0003", destination_id="S0002", actual_delivery_date=march(9)),
        g.order(
            "O0004",
            source_id="S0001",
            destination_id="S0002",
            actual_delivery_date=march(2),
        ),
    ]
    assert_same_rows(
        run("supply_routes", part_orders=orders, sites=[g.site("S0003")]),
        [
            ("S0001", "D0001", 2, 1),
            ("S0002", "D0001", 3, 2),
            ("S0003", None, None, None),
        ],
    )
