"""Test that each validation rule flags invalid rows and accepts valid boundary cases.

All invalid values, including passwords, are synthetic test data.
"""

from datetime import date

import pytest
from pyspark.sql.functions import expr

from servicebay import open_tables
from servicebay.operators.joins import input_bytes
from servicebay.operators.rules import validate_rows
from servicebay.plans.quality import validation
from servicebay.plans.quality.rulebook import ValidationRules
from servicebay.plans.quality.sql import (
    VALIDATION_QUERIES,
    VALIDATE_PASSWORDS,
    VALIDATE_SERVICE_TYPES,
)
from servicebay.session import settings
from servicebay.sources.schema import TABLES
from tests import garage as g
from tests.support import assert_same_rows, collect_records, run_sql

NULL_PROFILE = dict.fromkeys(["name", "address", "email_address", "phone_number"])
NULL_STOCK_VALUES = dict.fromkeys(TABLES["stock_levels"].columns[3:])
JANUARY_31 = date(2016, 1, 31)
LEAP_DAY = date(2016, 2, 29)

# Cases by table: (row, expected failed rule[, expected failed rule in strict mode, if different]).
CASES = {
    "sites": [
        (g.site("X0001"), "id_format"),
        (g.site("xS0003x"), None, "id_format"),
        (g.site("S0004", telephone_number="555"), "phone_format"),
        (g.site("D0002", "distributor", telephone_number="555"), None),
        (g.site("S0005", name=None), None, "empty"),
        (g.site("S0006", name=None, address=None, telephone_number=None), "empty"),
        (g.site("D0003", "distributor", name=None), "empty"),
    ],
    "employees": [
        (g.employee("12345678"), "id_format"),
        (
            g.employee("200000001", email_address="ash@elsewhere.example"),
            "email_format",
        ),
        (
            g.employee("200000002", email_address="ash@@staff.example"),
            None,
            "email_format",
        ),
        (g.employee("200000003", phone_number="555 010 0001"), "phone_format"),
        (g.employee("200000004", role="Manager"), "second_manager"),
        (g.employee("000000001", role="Manager", phone_number=""), "phone_format"),
        (g.employee("200000005", role="Receptionist"), None),
        (g.employee("200000006", role="Receptionist"), "second_receptionist"),
        (g.employee("200000007", compensation=-1), "negative_pay"),
        (g.employee("200000008", role=None, compensation=-1), "negative_pay"),
        (
            g.employee(
                "200000009", role="Manager", service_center_id=None, compensation=-1
            ),
            None,
            "negative_pay",
        ),
        (
            g.employee("200000010", starting_date=None, compensation=None)
            | NULL_PROFILE,
            "empty",
        ),
        (g.employee("200000011", service_center_id="D0001"), "unknown_center"),
        (g.employee("200000012", role="Mechanic"), "unknown_role"),
        (g.employee("200000013", payroll_frequency="weekly"), "unknown_frequency"),
    ],
    "customers": [
        (g.customer("123"), "id_format"),
        (g.customer("2001", email_address="nobody@"), "email_format"),
        (g.customer("2002", phone_number="none"), "phone_format"),
        (g.customer("2003") | NULL_PROFILE, "empty"),
        (g.customer("2004", email_address="c1001@mail.example"), "duplicate_email"),
        (g.customer("2005", email_address="C1001@mail.example"), None),
        (g.customer("2006", email_address=None), None, "empty"),
        (g.customer("2007", email_address=None), None, "empty"),
        (g.customer("2008", service_center_id="S0009"), "unknown_center"),
    ],
    "part_catalog": [
        (g.part("p0009", "Belt", 1), "id_format"),
        (g.part("P0010", "Belt", -1), "negative_price"),
        (g.part("P0011", "Belt", 0, warranty=-1), "negative_warranty"),
        (g.part("P0012", "Belt", 0, warranty=0), None),
        (g.part("P0013", None, None), "empty"),
        (g.part("P0014", "Belt", 1, maker="Nobody"), "unknown_maker"),
    ],
    "basic_services": [
        (
            g.task("1", 60, 1.0, "P0001", 1, labor_charge_type="LOW"),
            "labor_type_format",
        ),
        (
            g.task("2", 0, 0.0, "P0001", 0, labor_charge_type="highest"),
            None,
            "labor_type_format",
        ),
        (g.task("3", -1, 1.0, "P0001", 1), "negative_rate"),
        (g.task("4", None, 1.0, "P0001", 1), "missing_rate"),
        (g.task("5", 60, -0.25, "P0001", 1), "negative_hours"),
        (g.task("6", 60, 1.0, "P0001", -1), "negative_quantity"),
        (g.task("7", 60, None, "P0001", None), "empty"),
        (g.task("8", 60, 1.0, "P0009", 1), "unknown_part"),
    ],
    "vehicles": [
        (g.vehicle("CAR 0003"), "plate_format"),
        (g.vehicle("CAR-1885", manufacture_year=1885), "year_range"),
        (g.vehicle("CAR-1886", manufacture_year=1886), None),
        (g.vehicle("CAR-2022", manufacture_year=2022), None),
        (g.vehicle("CAR-2023", manufacture_year=2023), "year_range"),
        (g.vehicle("CAR-0004", last_recorded_mileage=-1), "negative_mileage"),
        (g.vehicle("CAR-0005", manufacture_year=None, purchase_date=None), "empty"),
        (g.vehicle("CAR-0006", model="Other"), "unknown_model"),
        (g.vehicle("CAR-0007", maker=None, model="Other"), None),
        (g.vehicle("CAR-0008", "9999"), "unknown_customer"),
        (g.vehicle("CAR-0009", latest_service_type=" "), "unknown_type"),
    ],
    "stock_levels": [
        (g.stock("S0001"), None),
        (g.stock("S0001", current_quantity=-1), "negative_quantity"),
        (g.stock("S0001", minimum_inventory_threshold=-1), "negative_threshold"),
        (g.stock("S0001", minimum_order_quantity=0), "minimum_order_range"),
        (g.stock("S0001") | NULL_STOCK_VALUES, "empty"),
        (g.stock("D0001", current_quantity=-1), None),
        (g.stock("D0001", delivery_window=-1), "negative_window"),
        (g.stock("D0001", "P0002") | NULL_STOCK_VALUES, None),
        (g.stock(None), "null_key"),
        (g.stock("S0002"), "duplicate_key"),
        (g.stock("S0002", current_quantity=21), "duplicate_key"),
        (g.stock("S0002", maker="Nobody"), "unknown_maker"),
        (g.stock("S0002", "P0009"), "unknown_part"),
        (g.stock("S0009"), "unknown_site"),
    ],
    "service_history": [
        (g.visit("H001"), "id_format"),
        (g.visit("H0002", mechanic_name=None), "unknown_mechanic"),
        (g.visit("H0003", mechanic_name="Morgan"), None, "unknown_mechanic"),
        (g.visit(None), "null_key"),
        (g.visit("H0004"), "duplicate_key"),
        (g.visit("H0004", plate=g.VAN), "duplicate_key"),
        (g.visit("H0005"), None),
        (g.visit("H0005", plate="ZZZ-9999"), "duplicate_key"),
        (g.visit("H0006", plate="ZZZ-9999"), "unknown_vehicle"),
        (g.visit("H0007", service_type="a"), "unknown_type"),
        (g.visit("H0008", customer_id="9999"), "unknown_customer"),
        (g.visit("H0009", service_center_id="D0001"), "unknown_center"),
    ],
    "warranty_history": [
        (g.warranty(JANUARY_31, LEAP_DAY), None),
        (g.warranty(JANUARY_31, date(2016, 2, 28)), "invalid_warranty"),
        (g.warranty(JANUARY_31, date(2016, 3, 31)), "invalid_warranty"),
        (g.warranty(JANUARY_31, None), "invalid_warranty"),
        (g.warranty(JANUARY_31, LEAP_DAY, part_id="P0001"), "invalid_warranty"),
        (g.warranty(date(2016, 1, 30), LEAP_DAY), "invalid_warranty"),
        (g.warranty(JANUARY_31, LEAP_DAY, g.VAN), None, "invalid_warranty"),
        (g.warranty(JANUARY_31, LEAP_DAY, None), "null_key", "invalid_warranty"),
        (
            g.warranty(JANUARY_31, LEAP_DAY, "ZZZ-9999"),
            "unknown_vehicle",
            "invalid_warranty",
        ),
    ],
    "part_orders": [
        (g.order("O0001", quantity=1), None),
        (g.order("00002"), "id_format"),
        (g.order("O0003", part_name=None), "unknown_part"),
        (g.order("O0004", quantity=0), "quantity_range"),
        (g.order(None), "null_key"),
        (g.order("O0005"), "duplicate_key"),
        (g.order("O0005", quantity=6), "duplicate_key"),
        (g.order("O0006", source_id="D0009"), "unknown_source"),
        (g.order("O0007", destination_id="S0009"), "unknown_destination"),
        (g.order("O0008", order_status="Lost"), "unknown_status"),
    ],
}


@pytest.mark.parametrize("strict", [False, True])
@pytest.mark.parametrize("table", CASES)
def test_validate_rows_flags_expected_rule(spark, tmp_path, table, strict):
    rows_by_table = {
        "service_history": [g.visit("H0001", JANUARY_31)],
        table: [c[0] for c in CASES[table]],
    }
    ruleset = ValidationRules(
        open_tables(spark, g.write_sample_tables(tmp_path, **rows_by_table)), strict
    )
    columns = TABLES[table].columns
    cases = [(row, None) for row in g.TABLES.get(table, [])] + CASES[table]
    expected = [
        [*map(row.get, columns), rules[-1 if strict else 0]] for row, *rules in cases
    ]
    assert_same_rows(
        validate_rows(ruleset.db[table], ruleset.for_table(table)).drop("message"),
        expected,
    )


@pytest.mark.parametrize("table", CASES)
def test_validation_report_lists_expected_rules(spark, tmp_path, table):
    rows_by_table = {
        "service_history": [g.visit("H0001", JANUARY_31)],
        table: [c[0] for c in CASES[table]],
    }
    violations_df = getattr(validation, f"validate_{table}")(
        spark, g.write_sample_tables(tmp_path, **rows_by_table)
    )
    report_columns = violations_df.columns[:-2]
    expected = [
        (*map(row.get, report_columns), rule) for row, rule, *_ in CASES[table] if rule
    ]
    assert_same_rows(violations_df.drop("message"), expected)


@pytest.mark.parametrize("history_is_large", [False, True])
def test_reports_date_outside_python_date_range(
    spark, small, tmp_path, history_is_large
):
    sample_db = open_tables(
        spark,
        g.write_sample_tables(
            tmp_path, warranty_history=[g.warranty(LEAP_DAY, LEAP_DAY)]
        ),
    )
    warranties_df = sample_db["warranty_history"].withColumn(
        "service_date", expr("DATE '20160-01-31'")
    )
    history_df = open_tables(spark, small)["service_history"]
    db = sample_db.replacing(warranty_history=warranties_df, service_history=history_df)
    threshold = input_bytes(history_df) - history_is_large
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        violations_df = validation.validate_warranty_history(spark, db)
        assert_same_rows(violations_df.select("rule"), [("invalid_warranty",)])


def test_plans_are_validated_separately_from_service_type(spark, tmp_path):
    repair = {
        "base_type": "Body Repair",
        "cause": "Dent",
        "repair_tasks": ["Fit battery"],
    }
    plans = [
        None,
        g.plan([], mileage_threshold=-1),
        g.plan([], model=None),
        g.plan([], mileage_threshold=None),
        g.plan([], model="Other"),
        g.plan(["Change oil", None]),
    ]
    service_types = [
        {"derived_type": "1"},
        {"derived_type": "2"} | repair | {"base_type": "repair"},
        {"derived_type": "3"} | repair | {"diagnostic_fee": -1},
        {"derived_type": "4"} | repair | {"cause": None},
        {"derived_type": "5"} | repair | {"repair_tasks": ["Juggle"]},
        {"derived_type": "6"} | repair | {"maintenance_plans": [g.plan([])]},
        {"derived_type": "7", "base_type": "Maintenance", "maintenance_plans": plans},
    ]
    violations_df = validation.validate_service_types(
        spark, g.write_sample_tables(tmp_path, service_types=service_types)
    )
    plan_rules = [
        "negative_threshold",
        "null_key",
        "empty",
        "unknown_model",
        "unknown_task",
    ]
    assert_same_rows(
        violations_df.select("derived_type", "item", "rule"),
        [
            ("1", "type", "empty"),
            ("2", "repair_plan", "wrong_base_type"),
            ("3", "repair_plan", "negative_fee"),
            ("4", "repair_plan", "empty"),
            ("5", "repair_plan", "unknown_task"),
            ("6", "maintenance_plan", "wrong_base_type"),
            *(("7", "maintenance_plan", rule) for rule in plan_rules),
        ],
    )


def test_password_validation_allows_dollar_sign_only_for_customers_and_omits_values(
    spark, tmp_path
):
    source = g.write_sample_tables(
        tmp_path,
        employees=[g.employee("200000001", password="wxyz$1234")],
        customers=[
            g.customer("2001", password="wxyz$1234"),
            g.customer("2002", password=None),
        ],
    )
    assert_same_rows(
        validation.validate_passwords(spark, source),
        [
            ("employees", "200000001", "password_format", "password: malformed"),
            ("customers", "2002", "empty", "password: missing"),
        ],
    )


def test_staff_domain_and_latest_year_are_configurable(spark, tmp_path):
    source = g.write_sample_tables(
        tmp_path,
        employees=[g.employee("200000001", email_address="ash@our-garage.test")],
        vehicles=[
            g.vehicle(f"CAR-{year}", manufacture_year=year) for year in (2030, 2031)
        ],
    )
    employee_violations_df = validation.validate_employees(
        spark, source, staff_domain="our-garage.test"
    )
    assert_same_rows(
        employee_violations_df.select("id"), [("100000001",), ("100000002",)]
    )
    assert_same_rows(
        validation.validate_vehicles(spark, source, latest_year=2030),
        [("CAR-2031", "year_range", "manufacture_year (2031): not from 1886 to 2030")],
    )


def test_rule_violations_counts_every_failed_rule_per_row(spark, tmp_path):
    source = g.write_sample_tables(
        tmp_path, part_orders=[g.order("bad", quantity=0)] * 2 + [g.order("worse")]
    )
    assert_same_rows(
        validation.rule_violations(spark, source),
        [("part_orders", "id_format", 2, 2), ("part_orders", "quantity_range", 1, 0)],
    )


def test_rule_violations_includes_passwords_and_plans(spark, tmp_path):
    plans = {
        "repair_tasks": ["Juggle"],
        "maintenance_plans": [g.plan([], mileage_threshold=-1)],
    }
    source = g.write_sample_tables(
        tmp_path,
        employees=[g.employee("200000001", password="short")],
        customers=[g.customer("2001", password=None)],
        service_types=[
            {"derived_type": "B", "base_type": "Repair", "cause": "Wear"} | plans
        ],
    )
    assert_same_rows(
        validation.rule_violations(spark, source),
        [
            ("employee_passwords", "password_format", 1, 1),
            ("customer_passwords", "empty", 1, 1),
            ("repair_plans", "unknown_task", 1, 1),
            ("maintenance_plans", "wrong_base_type", 1, 1),
            ("maintenance_plans", "negative_threshold", 1, 0),
        ],
    )


def test_rule_violations_matches_validation_reports(spark, odd):
    first_failures_sql = " UNION ALL ".join(
        f"SELECT '{table}', rule, count(*) FROM ({query}) WHERE rule IS NOT NULL GROUP BY rule"
        for table, query in VALIDATION_QUERIES.items()
    )
    first_failures_sql += f"""
        UNION ALL SELECT rtrim(table_name, 's') || '_passwords', rule, count(*)
        FROM ({VALIDATE_PASSWORDS}) GROUP BY ALL
        UNION ALL SELECT item || 's', rule, count(*)
        FROM ({VALIDATE_SERVICE_TYPES}) WHERE item <> 'type' GROUP BY ALL"""
    violations_df = validation.rule_violations(spark, odd)
    assert all(
        row["broken_rows"] >= row["first_fault_rows"]
        for row in collect_records(violations_df)
    )
    first_failures_df = violations_df.where("first_fault_rows > 0").drop("broken_rows")
    assert_same_rows(first_failures_df, run_sql(odd, first_failures_sql))
