"""Tests for the standard reports: edge cases, parameters and publishing."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from servicebay import Store
from servicebay.plans.reports import owners, parts, vehicles, workload
from servicebay.plans.reports.publish import publish_reports
from tests.garage import CAR, write_sample_tables, stock, vehicle, visit, warranty
from tests.support import assert_same_rows, stopping_at

OWNER = ("1001", "Customer 1001")


@pytest.mark.parametrize(
    ("visits", "expected"),
    [
        ([], [OWNER, OWNER]),
        ([visit("H0001")], [OWNER]),
        ([visit("H0001", plate=None)], []),
        ([visit("H0001", plate=None, service_type="B")], [OWNER, OWNER]),
    ],
)
def test_visit_with_null_plate_matches_any_vehicle(spark, tmp_path, visits, expected):
    source = write_sample_tables(tmp_path, service_history=visits)
    assert_same_rows(owners.customers_missing_service(spark, source), expected)


def test_only_empty_string_marks_vehicle_as_never_serviced(spark, tmp_path):
    cases = [
        ("1", "1001", ""),
        ("2", "1002", ""),
        ("3", "1001", None),
        ("4", "1001", " "),
    ]
    extra_vehicles = [
        vehicle(plate, owner, latest_service_type=service_type)
        for plate, owner, service_type in cases
    ]
    source = write_sample_tables(tmp_path, vehicles=extra_vehicles)
    assert_same_rows(
        owners.customers_unserviced(spark, source), [OWNER, ("1002", "Customer 1002")]
    )
    assert_same_rows(
        owners.customers_never_serviced(spark, source), [("1002", "Customer 1002", 1)]
    )


def test_top_mechanics_includes_runner_up_matching_another_centers_maximum(
    spark, tmp_path
):
    visits = [
        visit("H0001"),
        visit("H0002"),
        visit("H0003", mechanic_name="Runner-up"),
        visit("H0004", mechanic_name="Kit", service_center_id="S0002"),
    ]
    source = write_sample_tables(tmp_path, service_history=visits)
    top_per_center = [("S0001", "Ash", 2.5), ("S0002", "Kit", 1.25)]
    assert_same_rows(workload.top_mechanics_own_center(spark, source), top_per_center)
    assert_same_rows(
        workload.top_mechanics(spark, source),
        [*top_per_center, ("S0001", "Runner-up", 1.25)],
    )


def test_weeks_start_on_monday(spark, tmp_path):
    saturday_to_monday = [visit(f"H000{day}", date(2016, 3, day)) for day in (5, 6, 7)]
    source = write_sample_tables(tmp_path, service_history=saturday_to_monday)
    assert_same_rows(workload.avg_weekly_hours(spark, source), [("Ash", 1.875)])


def test_best_stock_source_ranks_by_delivery_window_before_quantity(spark, tmp_path):
    rows = [
        stock("S0001", delivery_window=1, current_quantity=2),
        stock("S0002", delivery_window=2, current_quantity=99),
        stock("D0001", delivery_window=0),
        stock("S0001", "P0002", delivery_window=1, current_quantity=None),
        stock("S0002", "P0002", delivery_window=2),
    ]
    result = parts.best_stock_source(
        spark, write_sample_tables(tmp_path, stock_levels=rows)
    )
    assert_same_rows(result, [("S0001", "Oil", "Maker", 1, 2)])


@pytest.mark.parametrize(
    ("end_date", "is_listed"),
    [
        (date(2016, 3, 1), False),
        (date(2016, 3, 2), True),
        (date(2016, 7, 1), True),
        (date(2016, 7, 2), False),
    ],
)
def test_repair_is_listed_if_warranty_active_in_past_month(
    spark, tmp_path, end_date, is_listed
):
    source = write_sample_tables(
        tmp_path,
        service_history=[visit("H0001", service_type="Dead battery")],
        warranty_history=[
            warranty(date(2016, 3, 1), date(2016, 6, 1), part_id="P0003")
        ],
    )
    repairs = vehicles.warrantied_repairs(spark, source, end_date=end_date)
    assert_same_rows(repairs, [(CAR, date(2016, 3, 1), "P0003")] if is_listed else [])


@pytest.mark.parametrize(
    ("report", "parameter", "column"),
    [
        (parts.most_used_parts, "center_id", "service_center_id"),
        (parts.inventory_levels, "center_id", "service_center_id"),
        (parts.best_stock_source, "part_name", "part_name"),
    ],
)
def test_filtered_report_matches_subset_of_full_report(
    spark, small, report, parameter, column
):
    full_df = report(spark, small)
    value = full_df.first()[column]
    assert_same_rows(
        report(spark, small, **{parameter: value}), full_df.where(col(column) == value)
    )


def test_publishing_resumes_and_recomputes_only_missing_or_changed_reports(
    spark, small, tmp_path
):
    def get_published_paths() -> dict[str, list[str]]:
        store = Store(spark, tmp_path)
        return {name: store.paths(name) for name in store.names()}

    with stopping_at("invoice"):
        publish_reports(spark, small, tmp_path)
    initial_paths = get_published_paths()
    assert len(initial_paths) == 13 and "invoice" not in initial_paths

    assert publish_reports(spark, small, tmp_path, service_type="B").count() == 14
    recomputed = {
        name
        for name, paths in get_published_paths().items()
        if initial_paths.get(name) != paths
    }
    assert recomputed == {"invoice", "customers_missing_service"}
