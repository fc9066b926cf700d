"""Tests for sketches against exact results and models against holdout data and simple baselines."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date
from statistics import mean, median

import pytest
from pyspark.sql.functions import col, expr, when

from servicebay import open_tables
from servicebay.plans.billing.sql import BILLED_CTES
from servicebay.plans.estimates import models, sketches
from servicebay.plans.estimates.demand import forecast_part_demand
from servicebay.plans.workshop.sql import DEDUPLICATED_LINES_CTES
from tests import garage as g
from tests.support import assert_same_rows, to_multiset, collect_records, run_sql

PREDICTIONS = {
    models.predict_late_delivery: ("late_probability", 1),
    forecast_part_demand: ("forecast_units", math.inf),
    models.estimate_mileage: ("estimated_mileage", math.inf),
}


@pytest.fixture(params=["medium", "large"])
def sample(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["large", "odd", "empty"])
def any_tables(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_vehicle_counts_are_within_tolerance(spark, any_tables):
    exact_counts = run_sql(
        any_tables,
        """SELECT service_center_id, year(service_date), count(*),
                  count(DISTINCT license_plate_number)
           FROM service_history
           WHERE license_plate_number || service_center_id || service_date IS NOT NULL
           GROUP BY CUBE (1, 2) HAVING count(*) > 0""",
    )
    expected = {row[:3]: row[3] for row in to_multiset(exact_counts)}
    actual = {
        row[:3]: row[3]
        for row in to_multiset(sketches.approx_vehicles_served(spark, any_tables))
    }
    assert actual.keys() == expected.keys()
    assert all(
        abs(actual[key] - expected[key]) <= max(0.05 * expected[key], 2)
        for key in expected
    )


def test_approx_cost_quantiles_are_within_rank_tolerance(spark, any_tables):
    costs_query = f"""WITH {BILLED_CTES} SELECT service_type, list(total_cost ORDER BY total_cost)
                FROM bills WHERE line_count > 0 GROUP BY ALL"""
    costs_by_type = dict(to_multiset(run_sql(any_tables, costs_query)).keys())
    actual = to_multiset(sketches.approx_cost_quantiles(spark, any_tables))
    assert sorted(row[0] for row in actual) == sorted(costs_by_type)
    for service_type, bill_count, *estimates in actual:
        costs = costs_by_type[service_type]
        assert bill_count == len(costs) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert bisect_left(costs, estimate) / len(costs) <= quantile + 0.005
            assert bisect_right(costs, estimate) / len(costs) >= quantile - 0.005


@pytest.mark.parametrize("share", [0.002, 0.02])
def test_finds_all_heavy_hitters_and_excludes_infrequent_customers(
    spark, any_tables, share
):
    customer_visits = run_sql(
        any_tables, "FROM service_history WHERE customer_id IS NOT NULL"
    )
    visit_counts = Counter(customer_visits["customer_id"].to_pylist())
    threshold = share * visit_counts.total()
    actual = to_multiset(
        sketches.approx_heavy_customers(spark, any_tables, share=share)
    )
    assert {key for key in visit_counts if visit_counts[key] > threshold} <= {
        row[0] for row in actual
    }
    for customer_id, estimate, total_visits in actual:
        assert (
            visit_counts[customer_id] >= threshold / 2
            and total_visits == visit_counts.total()
        )
        assert abs(estimate - visit_counts[customer_id]) <= threshold / 2


def test_late_delivery_model_beats_base_rate_baseline(spark, sample):
    base_rate_query = """SELECT avg((actual_delivery_date > expected_delivery_date)::INTEGER)
                 FROM (SELECT DISTINCT * FROM part_orders)
                 WHERE year(order_placement_date) < 2017 AND year(actual_delivery_date) < 2017"""
    base_rate = run_sql(sample, base_rate_query)[0][0].as_py()
    orders = collect_records(
        models.predict_late_delivery(spark, sample).where("was_late IS NOT NULL")
    )
    brier_score = mean(
        (order["late_probability"] - order["was_late"]) ** 2 for order in orders
    )
    assert brier_score <= 0.97 * mean(
        (base_rate - order["was_late"]) ** 2 for order in orders
    )


def test_demand_forecast_beats_seasonal_naive_baseline(spark, sample):
    monthly_demand_query = f"""WITH {DEDUPLICATED_LINES_CTES}
                  SELECT part_id, date_trunc('month', service_date)::DATE, sum(quantity)::BIGINT
                  FROM lines WHERE quantity > 0 GROUP BY ALL"""
    demand = Counter(
        {row[:2]: row[2] for row in to_multiset(run_sql(sample, monthly_demand_query))}
    )
    forecast_error = baseline_error = 0
    for part_id, month, actual, forecast in to_multiset(
        forecast_part_demand(spark, sample)
    ):
        assert actual == demand[part_id, month]
        forecast_error += abs(forecast - actual)
        baseline_error += abs(demand[part_id, month.replace(year=2016)] - actual)
    assert forecast_error < baseline_error


def test_mileage_model_beats_median_baseline(spark, sample):
    vehicles = collect_records(
        models.estimate_mileage(spark, sample).where("recorded_mileage IS NOT NULL")
    )
    training_median = median(
        row["recorded_mileage"] for row in vehicles if not row["held_out"]
    )
    held_out = [row for row in vehicles if row["held_out"]]
    mae = mean(
        abs(row["estimated_mileage"] - row["recorded_mileage"]) for row in held_out
    )
    assert mae <= 0.75 * mean(
        abs(training_median - row["recorded_mileage"]) for row in held_out
    )


@pytest.mark.parametrize(
    ("model", "table", "column", "held_out"),
    [
        (
            models.predict_late_delivery,
            "part_orders",
            "actual_delivery_date",
            "order_placement_date >= '2017-01-01'",
        ),
        (
            forecast_part_demand,
            "service_history",
            "service_date",
            "service_date >= '2017-10-01'",
        ),
        (
            models.estimate_mileage,
            "vehicles",
            "last_recorded_mileage",
            "license_plate_number RLIKE '[01]$'",
        ),
    ],
)
def test_held_out_values_do_not_leak_into_predictions(
    spark, small, model, table, column, held_out
):
    db = open_tables(spark, small)
    offset = when(expr(held_out), 40).otherwise(0)
    perturbed_db = db.replacing(
        **{table: db[table].withColumn(column, col(column) + offset)}
    )
    prediction_col = PREDICTIONS[model][0]
    before, after = (
        model(spark, tables).toArrow()[prediction_col] for tables in (db, perturbed_db)
    )
    assert sorted(after.to_pylist()) == pytest.approx(sorted(before.to_pylist()))


@pytest.mark.parametrize("model", PREDICTIONS)
def test_predictions_are_in_range_for_edge_cases_and_empty_for_empty_input(
    spark, odd, empty, model
):
    prediction_col, upper_bound = PREDICTIONS[model]
    values = model(spark, odd).toArrow()[prediction_col].to_pylist()
    assert values and all(0 <= value < upper_bound for value in values)
    assert model(spark, empty).isEmpty()


def test_models_predict_with_little_or_no_training_data(spark, tmp_path):
    source = g.write_sample_tables(
        tmp_path,
        part_orders=[
            g.order("O0001", order_placement_date=date(2017, 1, 1), source_id=None)
        ],
        service_history=[
            g.visit("H0001", date(2001, 1, 1), service_type="Dead battery")
        ],
    )
    assert models.predict_late_delivery(spark, source).first().late_probability == 0.5
    # The only observation is one battery, installed on a Monday in a month with five Mondays.
    mondays_per_month = {10: 5, 11: 4, 12: 4}
    assert_same_rows(
        forecast_part_demand(spark, source),
        [
            ("P0003", date(2017, month, 1), 0, count / 5)
            for month, count in mondays_per_month.items()
        ],
    )


@pytest.mark.parametrize("year", [2012, 1])
def test_visits_of_any_age_contribute_to_forecast(spark, tmp_path, year):
    source = g.write_sample_tables(
        tmp_path, service_history=[g.visit("H0001", date(year, 10, 1))]
    )
    forecasts = collect_records(forecast_part_demand(spark, source))
    assert len(forecasts) == 6 and all(row["forecast_units"] > 0 for row in forecasts)
