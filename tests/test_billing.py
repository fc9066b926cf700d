"""Tests for pricing, invoices and bills against hand-calculated results."""

from datetime import date

from servicebay import Store
from servicebay.plans.billing.bills import bill_all_visits, bill_first_time_services
from servicebay.plans.billing.invoices import invoice, invoice_itemized
from tests.garage import VAN, write_sample_tables, part, task, visit, warranty
from tests.support import assert_same_rows

MARCH_1 = date(2016, 3, 1)
MARCH_15 = date(2016, 3, 15)
APRIL_1 = date(2016, 4, 1)


def test_other_vehicle_warranty_applies_to_default_invoice_but_not_bill(
    spark, tmp_path
):
    source = write_sample_tables(
        tmp_path,
        service_history=[visit("H0001", MARCH_15)],
        warranty_history=[warranty(MARCH_1, APRIL_1, VAN)],
    )
    assert invoice(spark, source).first().total_service_cost == 115
    assert invoice(spark, source, own_warranties=True).first().total_service_cost == 140
    assert bill_all_visits(spark, source).first().total_cost == 140


def test_same_day_visits_are_aggregated_unless_per_visit_is_set(spark, tmp_path):
    visits = [
        visit("earlier", MARCH_1),
        visit("tune-up", MARCH_15, starting_time="23:30:00"),
        visit("battery", MARCH_15, VAN, service_type="Dead battery"),
        visit("too late", APRIL_1),
        visit("another customer", MARCH_15, customer_id="1002"),
    ]
    source = write_sample_tables(
        tmp_path, service_history=visits, warranty_history=[warranty(MARCH_1, APRIL_1)]
    )
    options = {"as_of": MARCH_15, "customer_id": "1001", "own_warranties": True}
    columns = ["service_type", "end_time", "used_part_names", "total_service_cost"]
    assert_same_rows(
        invoice_itemized(spark, source, **options).select(columns),
        [
            ("Maintenance A", "01:15:00", ["Battery", "Filter", "Oil"], 255.0),
            ("Repair Dead battery", "10:45:00", ["Battery", "Filter", "Oil"], 255.0),
        ],
    )
    assert_same_rows(
        invoice_itemized(spark, source, per_visit=True, **options).select(columns),
        [
            ("Maintenance A", "00:45:00", ["Filter", "Oil"], 115.0),
            ("Repair Dead battery", "09:30:00", ["Battery"], 140.0),
        ],
    )


def test_item_arrays_preserve_null_positions_and_are_null_without_line_items(
    spark, tmp_path
):
    custom_service_type = {
        "derived_type": "Odd job",
        "repair_tasks": ["Guess", "Improvise", "Guess"],
    }
    source = write_sample_tables(
        tmp_path,
        part_catalog=[part("P0004", "Widget", None), part("P0005", None, 7)],
        basic_services=[
            task("Guess", 60, 1.0, "P0004", 2),
            task("Improvise", 60, 0.5, "P0005", 3),
        ],
        service_types=[custom_service_type],
        service_history=[
            visit("H0001", service_type="Odd job"),
            visit("H0002", service_type="Unheard of", customer_id="1002"),
        ],
    )
    columns = ["end_time", "used_part_names", "used_part_costs", "used_part_units"]
    assert_same_rows(
        invoice_itemized(spark, source).select(*columns, "total_service_cost"),
        [
            ("11:30:00", ["Widget", "Widget", None], [None, None, 7], [2, 2, 3], 51.0),
            (None, None, None, None, None),
        ],
    )


def test_first_time_labor_is_free_and_repairs_incur_a_fee(spark, tmp_path):
    visits = [
        visit("first", MARCH_1),
        visit("second", APRIL_1),
        visit("undated", None),
        visit("repair", APRIL_1, service_type="Dead battery"),
    ]
    bills_df = bill_first_time_services(
        spark, write_sample_tables(tmp_path, service_history=visits)
    )
    assert_same_rows(
        bills_df.select("service_id", "total_due"),
        [("first", 65.0), ("second", 140.0), ("undated", 140.0), ("repair", 115.0)],
    )


def test_bills_are_partitioned_by_month_and_overwritten_when_input_changes(
    spark, tmp_path
):
    store = Store(spark, tmp_path / "store")
    visits = [visit("H0001"), visit("H0002", None)]
    source = write_sample_tables(tmp_path, service_history=visits)
    bill_all_visits(spark, source, store)
    original_paths = store.paths("bills")
    assert_same_rows(store.read("bills").select("service_month"), [(MARCH_1,), (None,)])

    assert bill_all_visits(spark, source, store).count() == 2
    assert store.paths("bills") == original_paths

    write_sample_tables(tmp_path, service_history=[*visits, visit("H0003")])
    assert bill_all_visits(spark, source, store).count() == 3
