"""Fuzz the sample tables with nulls, duplicates, key collisions, hot keys and extreme values.

All values added here, including the passwords and the corrupted text, are synthetic test data.
"""

import copy
import random
from datetime import date

from servicebay.sources.schema import PLATE, TABLES

EVENT_TABLES = ("service_history", "warranty_history", "stock_levels", "part_orders")
MAX_INT = 2**31 - 1

EDGE_CASE_TEXT = [
    "",
    " ",
    "null",
    '"',
    '""',
    "a,b",
    "\\",
    'a\\"b',
    "a\nb",
    "a\rb\r\n",
    " é😀 ",
    "#",
]
EDGE_CASE_DATES = [
    "29-Feb-2018",
    "29-feb-2016",
    " 7-SEPT-2017",
    "Sept 7, 2017",
    "0000-01-01",
    "2018-3-4",
]
EDGE_CASE_NUMBERS = ["+007", "-0", "2147483648", "1.0", "١٢", "5\n"]

EDGE_CASE_VALUES = {
    "name": EDGE_CASE_TEXT,
    "address": EDGE_CASE_TEXT,
    "email_address": [
        "@",
        "a@",
        "a@\n",
        " A@B ",
        "a@b",
        "x@staff\nexample",
        "É@b",
        "é@b",
    ],
    "phone_number": [
        "(555) 010-2000",
        "5550102000",
        "555-010-2000\n",
        "５５５０１０２０００",
    ],
    "password": ["wxyz$1234", "", "short", "x" * 40, "ééé abcdefgh ééé"],
    "starting_time": [
        "23:59:59",
        "00:00:00",
        "24:00:00",
        "9:00:00",
        "12:00 AM",
        "10:00:00\n",
    ],
    "role": ["Manager", "Receptionist", "manager"],
    "price": [0, -5, MAX_INT],
    "required_hours": [0.0, -30.25, 26.5],
    "warranty": [0, 1, -2, 600],
    "current_quantity": [-MAX_INT, 0, MAX_INT],
    "delivery_window": [0, -1, 40],
    "latest_service_type": ["", " "],
}


def fuzz_tables(tables: dict[str, list[dict]], seed: int = 7) -> dict[str, list[dict]]:
    """Return a fuzzed copy of the tables, preserving unique and non-null key guarantees."""
    tables = copy.deepcopy(tables)
    rng = random.Random(seed)
    for name, rows in tables.items():
        if name != "write_requests":
            _fuzz_rows(rows, () if name in EVENT_TABLES else TABLES[name].key, rng)
    _fuzz_plans(tables["service_types"], rng)
    _fuzz_events(tables, rng)
    _fuzz_requests(tables, rng)
    return tables


def _fuzz_rows(
    rows: list[dict], protected_columns: tuple[str, ...], rng: random.Random
) -> None:
    """Replace random values in place with nulls, values from other rows or edge cases."""
    for row in rows:
        for column in (column for column in row if column not in protected_columns):
            draw = rng.random()
            if draw < 0.02 and column != "kind":
                row[column] = None
            elif draw < 0.05:
                row[column] = copy.deepcopy(rng.choice(rows)[column])
            elif draw < 0.10 and column in EDGE_CASE_VALUES:
                row[column] = rng.choice(EDGE_CASE_VALUES[column])
    for row in rng.sample(rows, len(rows) // 100):
        row.update({column: None for column in row if column not in protected_columns})


def _fuzz_plans(service_types: list[dict], rng: random.Random) -> None:
    for service_type in service_types:
        plans = service_type["maintenance_plans"] or []
        _fuzz_rows(plans, (), rng)
        for tasks in [service_type["repair_tasks"], *(plan["tasks"] for plan in plans)]:
            if tasks and rng.random() < 0.2:
                tasks.append(rng.choice([None, tasks[0], tasks[0]]))
        if plans:
            plans += [None, copy.deepcopy(plans[0])]


def _fuzz_events(tables: dict[str, list[dict]], rng: random.Random) -> None:
    hot_plate = tables["vehicles"][0][PLATE]
    for row in tables["service_history"] + tables["warranty_history"]:
        if rng.random() < 0.15 or (
            row.get("service_type") == "A" and row[PLATE] is None
        ):
            row[PLATE] = hot_plate
        if rng.random() < 0.03:
            row["service_date"] = rng.choice([date(2016, 11, 5), date(2016, 1, 31)])
    tables["service_history"][5]["service_date"] = date(1969, 12, 28)
    tables["warranty_history"][5]["expiration_date"] = date(9999, 12, 31)
    for name in EVENT_TABLES:
        tables[name] += rng.choices(tables[name], k=len(tables[name]) // 10)


def _fuzz_requests(tables: dict[str, list[dict]], rng: random.Random) -> None:
    """Triple the requests under new IDs, so that many conflict on a key, center role or email."""
    requests = [
        copy.deepcopy(row) for row in tables["write_requests"] for _ in range(3)
    ]
    rng.shuffle(requests)
    for struct in ("person", "visit", "part_order", "notice"):
        payloads = [request[struct] for request in requests if request[struct]]
        _fuzz_rows(payloads, (), rng)
        for payload in payloads:
            for field in payload:
                if field.endswith("_date") and rng.random() < 0.04:
                    payload[field] = rng.choice(EDGE_CASE_DATES)
                if field in ("quantity", "compensation") and rng.random() < 0.08:
                    payload[field] = rng.choice(EDGE_CASE_NUMBERS)

    def get_keys(table: str) -> list[str]:
        return [row[TABLES[table].key[0]] for row in tables[table]]

    new_employee_ids = [
        request["row_id"] for request in requests if request["kind"] == "add_employee"
    ]
    ids_by_delete_kind = {
        "delete_employee": get_keys("employees") + new_employee_ids,
        "delete_vehicle": get_keys("vehicles"),
        "delete_customer": get_keys("customers"),
        "delete_site": get_keys("sites"),
        "delete_spare": get_keys("part_catalog"),
        "delete_task": get_keys("basic_services"),
        "delete_service_type": get_keys("service_types"),
    }
    no_payload = {"person": None, "visit": None, "part_order": None, "notice": None}
    for kind, ids in ids_by_delete_kind.items():
        for row_id in rng.choices(ids, k=20):
            requests.append(requests[0] | no_payload | {"kind": kind, "row_id": row_id})
    rng.shuffle(requests)
    for index, request in enumerate(requests):
        request.update(request_id=index * 3 - 50, statement_id=rng.randrange(400))
        if rng.random() < 0.02:
            request.update(rng.choice([no_payload, {"row_id": None}]))
    tables["write_requests"] = requests + rng.choices(requests, k=60)
