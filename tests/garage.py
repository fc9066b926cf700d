"""Row factories and a service center dataset small enough to verify by hand.

All people and passwords are fictitious.

A tune-up ('A') takes 1.25 hours and costs 75 for labor, 40 for oil and 25 for a filter with a
one-month warranty. A 'Dead battery' repair takes 0.5 hours and costs 40 for labor and 100 for a
battery with a three-month warranty.
"""

from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, format_string, lit, pmod, when

from servicebay.sources.schema import SERVICE_HISTORY
from tests.support import write_tables

PASSWORD = "made-up-secret"
CAR, VAN = "CAR-0001", "VAN-0002"


def site(id: str, kind: str = "center", **values) -> dict:
    defaults = {
        "name": f"Site {id}",
        "address": "1 Test Row",
        "telephone_number": "1-555-010-0000",
    }
    return {"id": id, "kind": kind} | defaults | values


def employee(
    id: str, name: str = "Ash", role: str | None = "Mechanics", **values
) -> dict:
    return {
        "id": id,
        "name": name,
        "address": "2 Test Row",
        "email_address": f"e{id}@staff.example",
        "phone_number": "555-010-0001",
        "service_center_id": "S0001",
        "role": role,
        "starting_date": date(2010, 1, 1),
        "compensation": 30,
        "payroll_frequency": "hourly",
        "password": PASSWORD,
    } | values


def customer(id: str, **values) -> dict:
    return {
        "id": id,
        "name": f"Customer {id}",
        "address": "3 Test Row",
        "email_address": f"c{id}@mail.example",
        "phone_number": f"555-010-{id[-4:]}",
        "service_center_id": "S0001",
        "password": PASSWORD,
    } | values


def part(
    id: str, name: str | None, price: int | None, warranty: int | None = None, **values
) -> dict:
    return {
        "id": id,
        "name": name,
        "maker": "Maker",
        "price": price,
        "warranty": warranty,
    } | values


def task(
    name: str, rate: int, hours: float, part_id: str, quantity: int, **values
) -> dict:
    return {
        "name": name,
        "maker": "Maker",
        "model": "Model",
        "labor_charge_type": "low",
        "labor_rate": rate,
        "required_hours": hours,
        "part_id": part_id,
        "quantity": quantity,
    } | values


def plan(tasks: list, **values) -> dict:
    return {
        "maker": "Maker",
        "model": "Model",
        "mileage_threshold": 5000,
        "tasks": tasks,
    } | values


def vehicle(plate: str, customer_id: str | None = "1001", **values) -> dict:
    return {
        "license_plate_number": plate,
        "maker": "Maker",
        "model": "Model",
        "manufacture_year": 2012,
        "customer_id": customer_id,
        "purchase_date": date(2012, 6, 1),
        "last_recorded_mileage": 60_000,
        "latest_service_type": "A",
        "latest_service_date": date(2016, 3, 1),
    } | values


def visit(
    id: str | None, day: date = date(2016, 3, 1), plate: str | None = CAR, **values
) -> dict:
    return {
        "id": id,
        "license_plate_number": plate,
        "service_type": "A",
        "service_date": day,
        "customer_id": "1001",
        "service_center_id": "S0001",
        "starting_time": "09:00:00",
        "mechanic_name": "Ash",
    } | values


def warranty(
    start: date, expiry: date, plate: str | None = CAR, part_id: str = "P0002"
) -> dict:
    return {
        "license_plate_number": plate,
        "part_id": part_id,
        "service_date": start,
        "expiration_date": expiry,
    }


def stock(site_id: str | None, part_id: str = "P0001", **values) -> dict:
    return {
        "site_id": site_id,
        "part_id": part_id,
        "maker": "Maker",
        "delivery_window": 2,
        "current_quantity": 20,
        "minimum_inventory_threshold": 10,
        "minimum_order_quantity": 5,
    } | values


def order(id: str | None, **values) -> dict:
    return {
        "id": id,
        "order_placement_date": date(2016, 3, 1),
        "expected_delivery_date": date(2016, 3, 3),
        "actual_delivery_date": date(2016, 3, 3),
        "maker": "Maker",
        "part_name": "Oil",
        "quantity": 5,
        "source_id": "D0001",
        "destination_id": "S0001",
        "order_status": "Complete",
    } | values


PAYLOAD_STRUCTS = {
    "add_employee": "person",
    "update_employee": "person",
    "update_customer": "person",
    "book_visit": "visit",
    "place_order": "part_order",
    "receive_order": "part_order",
    "add_notice": "notice",
}


def make_requests(*specs: tuple[str, dict | str], first_id: int = 1) -> list[dict]:
    """Build write requests with sequential IDs from (kind, row or ID to delete) pairs."""

    def make_request(request_id: int, kind: str, row: dict | str) -> dict:
        header = {
            "request_id": request_id,
            "sent_at": datetime(2018, 1, 1),
            "kind": kind,
        }
        if isinstance(row, str):
            return header | {"statement_id": request_id, "row_id": row}
        payload = {
            name: None if value is None else str(value) for name, value in row.items()
        }
        statement_id = row.get("statement_id", request_id)
        return header | {
            "statement_id": statement_id,
            "row_id": row["id"],
            PAYLOAD_STRUCTS[kind]: payload,
        }

    return [
        make_request(request_id, *spec)
        for request_id, spec in enumerate(specs, first_id)
    ]


TABLES = {
    "sites": [site("S0001"), site("S0002"), site("D0001", "distributor")],
    "employees": [employee("100000001", "Morgan", "Manager"), employee("100000002")],
    "customers": [customer("1001"), customer("1002")],
    "part_catalog": [
        part("P0001", "Oil", 10),
        part("P0002", "Filter", 25, warranty=1),
        part("P0003", "Battery", 100, warranty=3),
    ],
    "basic_services": [
        task("Change oil", 60, 1.0, "P0001", 4),
        task("Change filter", 60, 0.25, "P0002", 1),
        task("Fit battery", 80, 0.5, "P0003", 1),
    ],
    "service_types": [
        {
            "derived_type": "A",
            "base_type": "Maintenance",
            "maintenance_plans": [plan(["Change oil", "Change filter"])],
        },
        {
            "derived_type": "Dead battery",
            "base_type": "Repair",
            "cause": "Age",
            "diagnostic_fee": 15,
            "repair_tasks": ["Fit battery"],
        },
        {"derived_type": "", "base_type": ""},
    ],
    "vehicles": [vehicle(CAR), vehicle(VAN)],
}


def write_sample_tables(base_dir: Path, **extra_rows: list[dict]) -> Path:
    """Write the sample tables and any extra rows to the `landed` subdirectory."""
    table_names = {*TABLES, *extra_rows}
    tables = {
        name: TABLES.get(name, []) + extra_rows.get(name, []) for name in table_names
    }
    return write_tables(base_dir / "landed", **tables)


def generate_service_history(spark: SparkSession, n_rows: int) -> DataFrame:
    """Generate visits with even-numbered IDs, hash-distributed across 5,000 customers.

    The data is skewed: 10% of visits belong to a single fleet customer.
    """
    row_id = col("id")
    hashed_customer_id = (1_000 + pmod(F.hash(row_id), 5_000)).cast("string")
    columns = {name: lit(value) for name, value in visit(None).items()} | {
        "id": format_string("H%08d", 2 * row_id),
        "customer_id": when(row_id % 10 == 0, "1500").otherwise(hashed_customer_id),
        "service_date": date_add(lit(date(2015, 1, 1)), pmod(F.hash(-row_id), 1_000)),
    }
    visits = spark.range(n_rows, numPartitions=8).withColumns(columns)
    return visits.select(SERVICE_HISTORY.columns)
