"""Apply write requests sequentially in memory, as a reference for the parallel replay."""

import copy
import re
from datetime import date, datetime

from servicebay.sources.schema import PLATE, TABLES

PROFILE_COLUMNS = ("name", "address", "email_address", "phone_number")
PHONE_PATTERN = r"\d{3}-\d{3}-\d{4}|\d{10}"
PASSWORD_PATTERNS = {
    "employees": r"[\w!@#%&|:.~-]{8}",
    "customers": r"[\w!@#$%&|:.~-]{8}",
}
DATE_FORMATS = {
    r"\d{4}-\d\d-\d\d": "%Y-%m-%d",
    r"\d\d?-\w{3}-\d{4}": "%d-%b-%Y",
    r"\w+ \d\d?, \d{4}": "%B %d, %Y",
}
TIME_FORMATS = {r"\d\d:\d\d:[0-5]\d": "%H:%M:%S", r"\d\d?:\d\d [ap]m": "%I:%M %p"}


class RequestRejectedError(Exception):
    pass


def require(condition: object, rule: str) -> None:
    if not condition:
        raise RequestRejectedError(rule)


def fits(text: str | None, pattern: str) -> bool:
    return text is None or bool(re.search(pattern, text, re.ASCII | re.DOTALL))


def parse_datetime(text: str, formats: dict[str, str]) -> datetime:
    text = text.strip(" ").lower().replace("-sept-", "-sep-")
    for pattern, fmt in formats.items():
        if re.fullmatch(pattern, text, re.ASCII):
            try:
                return datetime.strptime(text, fmt)
            except ValueError:
                break
    raise RequestRejectedError("bad_value")


def read(column: str, text: str | None) -> date | int | str | None:
    if text is None:
        return None
    if column.endswith("_date"):
        return parse_datetime(text, DATE_FORMATS).date()
    if column == "starting_time":
        return parse_datetime(text, TIME_FORMATS).strftime("%H:%M:%S")
    if column in ("quantity", "compensation"):
        require(re.fullmatch(r" *[+-]?[0-9]+ *", text), "bad_value")
        require(-(2**31) <= int(text) < 2**31, "bad_value")
        return int(text)
    return text


class ReferenceDatabase:
    def __init__(self, tables: dict[str, list[dict]]):
        self.tables = copy.deepcopy(tables) | {"notifications": []}
        self.outcomes = []
        requests = {
            request["request_id"]: request
            for request in self.tables.pop("write_requests")
        }
        for request_id, request in sorted(requests.items()):
            outcome = "accepted"
            try:
                getattr(self, request["kind"])(request["row_id"], request)
            except RequestRejectedError as error:
                outcome = str(error)
            self.outcomes.append(
                (request_id, request["kind"], request["row_id"], outcome)
            )

    def find(self, table: str, **filters) -> list[dict]:
        if None in filters.values():
            return []
        return [row for row in self.tables[table] if filters.items() <= row.items()]

    def remove(self, table: str, column: str, value: str) -> None:
        self.tables[table] = [row for row in self.tables[table] if row[column] != value]

    def refers(
        self, value: str | None, table: str, column: str, rule: str, **filters
    ) -> None:
        require(value is None or self.find(table, **{column: value}, **filters), rule)

    def refers_to_center(self, row: dict) -> None:
        self.refers(
            row["service_center_id"], "sites", "id", "unknown_center", kind="center"
        )

    def new_row(self, table: str, id: str | None, payload: dict | None) -> dict:
        return {
            name: read(name, (payload or {}).get(name))
            for name in TABLES[table].columns
        } | {"id": id}

    def add_employee(self, id, request):
        row = self.new_row("employees", id, request["person"])
        require(id is not None, "null_key")
        require(fits(id, r"\d{9}"), "id_format")
        require(fits(row["email_address"], "@staff.example"), "email_format")
        require(fits(row["phone_number"], PHONE_PATTERN), "phone_format")
        has_unique_role = row["role"] in ("Manager", "Receptionist")
        require(has_unique_role or (row["compensation"] or 0) >= 0, "negative_pay")
        require(
            any(row[name] is not None for name in TABLES["employees"].required), "empty"
        )
        self.refers_to_center(row)
        require(has_unique_role or row["role"] in (None, "Mechanics"), "unknown_role")
        require(
            row["payroll_frequency"] in (None, "monthly", "hourly"), "unknown_frequency"
        )
        require(not self.find("employees", id=id), "duplicate_key")
        if has_unique_role:
            role_key = {name: row[name] for name in ("role", "service_center_id")}
            require(
                not self.find("employees", **role_key), f"second_{row['role'].lower()}"
            )
        if not fits(row["password"], PASSWORD_PATTERNS["employees"]):
            row["password"] = None
        self.tables["employees"].append(row)

    def update(self, table: str, id, request, email_pattern: str):
        require(matches := self.find(table, id=id), "unknown_id")
        updated = matches[0] | {
            key: (request["person"] or {}).get(key)
            for key in (*PROFILE_COLUMNS, "password")
        }
        require(fits(updated["email_address"], email_pattern), "email_format")
        require(fits(updated["phone_number"], PHONE_PATTERN), "phone_format")
        require(
            any(updated[name] is not None for name in TABLES[table].required), "empty"
        )
        require(updated["password"] is not None, "empty")
        require(fits(updated["password"], PASSWORD_PATTERNS[table]), "password_format")
        if table == "customers":
            email_matches = self.find(table, email_address=updated["email_address"])
            require(all(row["id"] == id for row in email_matches), "duplicate_email")
        matches[0].update(updated)

    def update_employee(self, id, request):
        self.update("employees", id, request, "@staff.example")

    def update_customer(self, id, request):
        self.update("customers", id, request, "@.")

    def book_visit(self, id, request):
        row = self.new_row("service_history", id, request["visit"])
        require(fits(id, r"H\d{4}"), "id_format")
        require(self.find("employees", name=row["mechanic_name"]), "unknown_mechanic")
        require(id is not None, "null_key")
        require(not self.find("service_history", id=id), "duplicate_key")
        self.refers(row[PLATE], "vehicles", PLATE, "unknown_vehicle")
        self.refers(
            row["service_type"], "service_types", "derived_type", "unknown_type"
        )
        self.refers(row["customer_id"], "customers", "id", "unknown_customer")
        self.refers_to_center(row)
        self.tables["service_history"].append(row)

    def place_order(self, id, request):
        pending = {"actual_delivery_date": None, "order_status": "Pending"}
        row = self.new_row("part_orders", id, (request["part_order"] or {}) | pending)
        require(fits(id, r"O\d{4}"), "id_format")
        parts = self.find("part_catalog", maker=row["maker"], name=row["part_name"])
        require(parts, "unknown_part")
        require(row["quantity"] is None or row["quantity"] >= 1, "quantity_range")
        require(id is not None, "null_key")
        require(not self.find("part_orders", id=id), "duplicate_key")
        self.refers(row["maker"], "basic_services", "maker", "unknown_maker")
        self.refers(row["source_id"], "sites", "id", "unknown_source")
        self.refers(row["destination_id"], "sites", "id", "unknown_destination")
        self.tables["part_orders"].append(row)

    def receive_order(self, id, request):
        field = "actual_delivery_date"
        require(
            delivery_date := read(field, (request["part_order"] or {}).get(field)),
            "empty",
        )
        require(orders := self.find("part_orders", id=id), "unknown_order")
        for order in orders:
            order.update({field: delivery_date, "order_status": "Complete"})

    def add_notice(self, id, request):
        row = self.new_row("notifications", id, request["notice"])
        require(fits(id, r"N\d{4}"), "id_format")
        require(id is not None, "null_key")
        require(row["starting_date"] or row["order_message"] is not None, "empty")
        require(not self.find("notifications", id=id), "duplicate_key")
        self.refers_to_center(row)
        self.tables["notifications"].append(row)

    def delete(self, table: str, id, restrict_refs: str = "", cascade_refs: str = ""):
        key = TABLES[table].key[0]
        require(self.find(table, **{key: id}), "unknown_id")
        for child_table, column in (ref.split(".") for ref in restrict_refs.split()):
            require(not self.find(child_table, **{column: id}), "still_referenced")
        for ref in [f"{table}.{key}", *cascade_refs.split()]:
            self.remove(*ref.split("."), id)

    def delete_employee(self, id, request):
        self.delete("employees", id)

    def delete_vehicle(self, id, request):
        self.delete(
            "vehicles", id, f"service_history.{PLATE}", f"warranty_history.{PLATE}"
        )

    def delete_customer(self, id, request):
        self.delete("customers", id, "vehicles.customer_id service_history.customer_id")

    def delete_site(self, id, request):
        restrict_refs = "part_orders.source_id part_orders.destination_id"
        if self.find("sites", id=id, kind="center"):
            for table in ("employees", "customers", "service_history", "notifications"):
                restrict_refs += f" {table}.service_center_id"
        self.delete("sites", id, restrict_refs, "stock_levels.site_id")

    def delete_spare(self, id, request):
        cascade_refs = "stock_levels.part_id warranty_history.part_id"
        self.delete("part_catalog", id, "basic_services.part_id", cascade_refs)

    def delete_service_type(self, id, request):
        restrict_refs = "vehicles.latest_service_type service_history.service_type"
        self.delete("service_types", id, restrict_refs)

    def delete_task(self, id, request):
        self.delete("basic_services", id)
        for row in self.tables["service_types"]:
            plans = filter(None, row["maintenance_plans"] or [])
            for tasks in filter(
                None, [row["repair_tasks"], *(plan["tasks"] for plan in plans)]
            ):
                tasks[:] = [task for task in tasks if task != id]
