"""Tests for reports on small inputs against hand-calculated results. See `garage` for prices."""

from datetime import date

from servicebay.plans.billing.bills import revenue_rollup
from servicebay.plans.billing.payroll import monthly_payroll
from servicebay.plans.quality.audits import mechanic_double_bookings
from servicebay.plans.quality.catalog import check_catalog_keys
from servicebay.plans.questions.parts import stock_values
from servicebay.plans.questions.people import customer_channels, timesheets
from servicebay.plans.questions.visits import center_shares
from servicebay.plans.reports import vehicles, workload
from servicebay.plans.supply.stock import reorder_list, stock_movements
from servicebay.plans.writes.deletes import delete_restrict
from servicebay.plans.writes.profiles import customer_profile_history
from tests import garage as g
from tests.support import assert_same_rows

MARCH, APRIL = date(2016, 3, 1), date(2016, 4, 1)
REPAIR = {"service_type": "Dead battery"}
OTHER_CENTER = {"service_center_id": "S0002"}


def test_most_repaired_models_counts_visits_and_keeps_ties(spark, tmp_path):
    extra_vehicles = [
        g.vehicle("NIL-0003", maker=None),
        g.vehicle("NIL-0004", model=None),
    ]
    plates = [
        g.CAR,
        g.VAN,
        "NIL-0003",
        "NIL-0003",
        *["NIL-0004"] * 3,
        *["WHO-0000"] * 3,
    ]
    visits = [g.visit("H0001", plate=plate, **REPAIR) for plate in plates] + [
        g.visit("H0002")
    ]
    source = g.write_sample_tables(
        tmp_path, vehicles=extra_vehicles, service_history=visits
    )
    expected = [("Maker", "Model", 2), (None, "Model", 2)]
    assert_same_rows(vehicles.most_repaired_models(spark, source), expected)


def test_daily_averages_count_non_null_plates_and_group_null_dates(spark, tmp_path):
    visits = (
        [g.visit("H0001")] * 3
        + [g.visit("H0002", APRIL, None)]
        + [g.visit("H0003", None)] * 2
    )
    source = g.write_sample_tables(
        tmp_path, service_history=[*visits, g.visit("H0004", service_center_id=None)]
    )
    assert_same_rows(
        workload.avg_daily_visits(spark, source), [("S0001", 5 / 3), (None, 1.0)]
    )


def test_average_mileage_is_weighted_by_visits_of_latest_service_type(spark, tmp_path):
    extra_vehicles = [
        g.vehicle("LOW-0003", last_recorded_mileage=15_000),
        g.vehicle("NIL-0004", last_recorded_mileage=None, latest_service_type=""),
    ]
    visits = [
        *[g.visit("H0001")] * 2,
        g.visit("H0002", plate="LOW-0003", **OTHER_CENTER),
        g.visit("H0003", plate="LOW-0003", **REPAIR),
        g.visit("H0004", plate="NIL-0004", service_type="", service_center_id=None),
    ]
    source = g.write_sample_tables(
        tmp_path, vehicles=extra_vehicles, service_history=visits
    )
    assert_same_rows(
        vehicles.avg_mileage_by_service(spark, source), [("A", 45_000.0), ("", None)]
    )
    assert_same_rows(
        vehicles.avg_mileage_by_center(spark, source),
        [("S0001", "A", 60_000.0), ("S0002", "A", 15_000.0), (None, "", None)],
    )


def test_deletes_are_blocked_by_foreign_keys_but_not_name_references(spark, tmp_path):
    requests = g.make_requests(
        ("delete_vehicle", g.CAR),
        ("delete_vehicle", g.VAN),
        ("delete_customer", "1001"),
        ("delete_customer", "1001"),
        ("delete_site", "S0002"),
        ("delete_spare", "P0001"),
        ("delete_employee", "100000002"),
    )
    source = g.write_sample_tables(
        tmp_path,
        service_history=[g.visit("H0001")] * 2,
        part_orders=[g.order("O0001", source_id="S0002", destination_id="S0002")],
        write_requests=requests,
    )
    assert_same_rows(
        delete_restrict(spark, source),
        [
            ("delete_vehicle", g.CAR, "service_history", 2),
            ("delete_customer", "1001", "service_history", 2),
            ("delete_customer", "1001", "vehicles", 2),
            ("delete_site", "S0002", "part_orders", 1),
            ("delete_spare", "P0001", "basic_services", 1),
        ],
    )


def test_rollup_sums_revenue_and_counts_distinct_customers_at_every_level(
    spark, tmp_path
):
    visits = [
        *[g.visit("H0001")] * 2,
        g.visit("H0002", APRIL),
        g.visit("H0003", None, service_center_id=None, customer_id=None, **REPAIR),
    ]
    source = g.write_sample_tables(
        tmp_path, service_history=visits, warranty_history=[g.warranty(MARCH, APRIL)]
    )
    march_totals = (1, 1, 75.0, 65, 0, 140.0)
    april_totals = (1, 1, 75.0, 40, 25, 115.0)
    null_key_totals = (1, 0, 40.0, 100, 0, 140.0)
    assert_same_rows(
        revenue_rollup(spark, source),
        [
            ("center_month", "S0001", MARCH, *march_totals),
            ("center_month", "S0001", APRIL, *april_totals),
            ("center_month", None, None, *null_key_totals),
            ("center", "S0001", None, 2, 1, 150.0, 105, 25, 255.0),
            ("center", None, None, *null_key_totals),
            ("month", None, MARCH, *march_totals),
            ("month", None, APRIL, *april_totals),
            ("month", None, None, *null_key_totals),
            ("all", None, None, 3, 1, 190.0, 205, 25, 395.0),
        ],
    )


def test_payroll_and_timesheets_both_deduplicate_visits(spark, tmp_path):
    employees = [
        g.employee(
            "100000003",
            "Kit",
            starting_date=date(2016, 4, 9),
            payroll_frequency="monthly",
        ),
        g.employee("100000004", "Ash", starting_date=APRIL, payroll_frequency="weekly"),
    ]
    visits = [*[g.visit("H0001")] * 2, g.visit("H0002", APRIL, **REPAIR)]
    source = g.write_sample_tables(
        tmp_path, employees=employees, service_history=visits
    )
    assert_same_rows(
        monthly_payroll(spark, source),
        [
            ("100000001", MARCH, 0.0, 0.0),
            ("100000001", APRIL, 0.0, 0.0),
            ("100000002", MARCH, 1.25, 37.5),
            ("100000002", APRIL, 0.5, 15.0),
            ("100000003", APRIL, 0.0, 30.0),
            ("100000004", APRIL, 0.5, None),
        ],
    )
    expected = [("S0001", "Ash", MARCH, 1, 15.0), ("S0001", "Ash", APRIL, 0, 30.0)]
    assert_same_rows(timesheets(spark, source), expected)


def test_back_to_back_visits_are_not_double_bookings(spark, tmp_path):
    start_times = {
        MARCH: ["09:00", "09:00", "10:00", "10:15"],
        APRIL: ["09:00", "10:15"],
    }
    visits = [
        g.visit("H0001", day, starting_time=f"{time}:00")
        for day in start_times
        for time in start_times[day]
    ]
    double_bookings_df = mechanic_double_bookings(
        spark, g.write_sample_tables(tmp_path, service_history=visits)
    )
    assert_same_rows(double_bookings_df, [("S0001", "Ash", MARCH, 3, 2, 2)])


def test_only_valid_profile_changes_create_a_new_version(spark, tmp_path):
    changes = [
        {"password": "another-made-up"},
        {"name": "Kit"},
        {"phone_number": "none"},
        {},
    ]
    requests = g.make_requests(
        *(("update_customer", g.customer("1001", **change)) for change in changes)
    )
    history_df = customer_profile_history(
        spark, g.write_sample_tables(tmp_path, write_requests=requests)
    )
    assert_same_rows(
        history_df.drop("address", "email_address", "phone_number"),
        [
            ("1001", 1, "Customer 1001", None, 2, False),
            ("1001", 2, "Kit", 2, 4, False),
            ("1001", 3, "Customer 1001", 4, None, True),
            ("1002", 1, "Customer 1002", None, None, True),
        ],
    )


def test_reorders_use_open_orders_min_quantity_and_max_threshold(spark, tmp_path):
    stock = [
        g.stock("S0001", current_quantity=3),
        g.stock("S0001", current_quantity=9, minimum_inventory_threshold=11),
        g.stock("S0002", current_quantity=10),
        g.stock("S0002", "P0002", current_quantity=-1),
        g.stock("D0001", current_quantity=0),
        g.stock("D0002", delivery_window=1),
    ]
    orders = [g.order("O0001", actual_delivery_date=None, order_status="Pending")] * 2
    sites = [g.site("D0002", "distributor")]
    source = g.write_sample_tables(
        tmp_path, sites=sites, stock_levels=stock, part_orders=orders
    )
    assert_same_rows(
        reorder_list(spark, source),
        [
            ("S0001", "P0001", 3, 5, 3, 5, "D0002"),
            ("S0002", "P0002", -1, 0, 11, 11, None),
        ],
    )


def test_stock_movements_carry_running_balance_across_months(spark, tmp_path):
    transfer = g.order("O0002", quantity=2, source_id="S0001", destination_id="S0002")
    orders = [
        *[g.order("O0001")] * 2,
        transfer,
        g.order("O0003", actual_delivery_date=None),
    ]
    source = g.write_sample_tables(
        tmp_path, part_orders=orders, service_history=[g.visit("H0001", APRIL)]
    )
    assert_same_rows(
        stock_movements(spark, source),
        [
            ("S0001", "Maker", "Oil", MARCH, 5, 2, 0, 3),
            ("S0001", "Maker", "Oil", APRIL, 0, 0, 4, -1),
            ("S0001", "Maker", "Filter", APRIL, 0, 0, 1, -1),
            ("S0002", "Maker", "Oil", MARCH, 2, 0, 0, 2),
        ],
    )


def test_stock_below_threshold_has_no_surplus(spark, tmp_path):
    stock = [
        g.stock("S0001", minimum_inventory_threshold=threshold)
        for threshold in (15, 30, None)
    ]
    values_df = stock_values(spark, g.write_sample_tables(tmp_path, stock_levels=stock))
    assert_same_rows(
        values_df.select("value", "surplus_value"), [(200, 50), (200, 0), (200, None)]
    )


def test_center_shares_include_only_known_service_centers(spark, tmp_path):
    center_ids = ["S0001", "S0001", "S0001", "S0002", "D0001", "S9999", None]
    visits = [g.visit("H0001", service_center_id=center_id) for center_id in center_ids]
    shares_df = center_shares(
        spark, g.write_sample_tables(tmp_path, service_history=visits)
    )
    assert_same_rows(shares_df, [("S0001", 3, 0.75, 1.5), ("S0002", 1, 0.25, 0.5)])


def test_email_is_matched_against_customer_name(spark, tmp_path):
    customers = [
        g.customer("2001", name="Kit (O'Hara)", email_address="k.OHARA@mail.example"),
        g.customer("2002", name=".*", phone_number="none"),
    ]
    channels_df = customer_channels(
        spark, g.write_sample_tables(tmp_path, customers=customers)
    )
    assert_same_rows(
        channels_df.where("id > '1001'"),
        [
            ("1002", True, True, False),
            ("2001", True, True, True),
            ("2002", True, False, None),
        ],
    )


def test_catalog_check_detects_conflicting_rates_and_duplicate_plans_and_tasks(
    spark, tmp_path
):
    plans = [
        g.plan(["Wash"], model=None),
        g.plan(["Wash", None, None], model=None),
        None,
    ]
    source = g.write_sample_tables(
        tmp_path,
        basic_services=[
            g.task("Wash", None, 1.0, "P0001", 1, labor_charge_type="high")
        ],
        service_types=[
            {"derived_type": "B", "maintenance_plans": plans, "repair_tasks": []}
        ],
    )
    assert_same_rows(
        check_catalog_keys(spark, source),
        [
            ("labor_charge", "low", None, None, 3, 2, 0, False),
            ("labor_charge", "high", None, None, 1, 1, 0, True),
            ("maintenance_plan", "A", "Maker", "Model", 1, 1, 0, True),
            ("maintenance_plan", "B", "Maker", None, 2, 1, 1, False),
            ("repair_plan", "Dead battery", None, None, 1, 1, 0, True),
            ("repair_plan", "B", None, None, 1, 1, 0, True),
        ],
    )
