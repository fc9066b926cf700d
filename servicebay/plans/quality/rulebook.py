"""Validation rules for each table, in reporting order."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import add_months, col, isnotnull, isnull, size, when

from servicebay.functions import patterns
from servicebay.functions.dates import calendar_months_between
from servicebay.functions.logic import all_null, any_null, is_true
from servicebay.operators.rules import Check, Reference, Rule, Unique
from servicebay.plans.quality import references as to
from servicebay.plans.workshop.lines import MAINTENANCE, REPAIR
from servicebay.sources import schema
from servicebay.sources.schema import (
    CENTER,
    MANAGER,
    MECHANIC,
    ORDER_STATUSES,
    PAYROLL_FREQUENCIES,
    PLATE,
    RECEPTIONIST,
    ROLES,
)
from servicebay.sources.tables import Tables

EARLIEST_YEAR, LATEST_YEAR = 1886, 2022

SECOND_MANAGER = "second_manager"
SECOND_RECEPTIONIST = "second_receptionist"

STOCK_NUMERIC_COLUMNS = (
    "delivery_window",
    "current_quantity",
    "minimum_inventory_threshold",
    "minimum_order_quantity",
)


@dataclass(frozen=True)
class ValidationRules:
    """Build validation rules, resolving foreign keys against `db`.

    The default rules are lenient: a format may match anywhere in a value, a row is empty only if
    all its required columns are null, managers and receptionists skip the pay check, any employee
    may be a visit's mechanic, and any vehicle's visit may start a warranty. `strict` tightens all
    five.

    Rows are validated as a full table unless `arrival` names an ordering column. In that case they
    are treated as inserts: keys already in `db` cannot be reused, and the earliest of any
    duplicates in the batch is kept.
    """

    db: Tables
    strict: bool = False
    staff_domain: str = patterns.STAFF_DOMAIN
    latest_year: int = LATEST_YEAR
    arrival: str | None = None

    def for_table(self, table: str) -> list[Rule]:
        """Return all rules a row must pass to be stored, including primary key constraints."""
        rules = getattr(self, table)()
        key = schema.TABLES[table].key
        if any(isinstance(rule, Unique) and rule.columns == key for rule in rules):
            return rules
        return [*rules, self._null_key(table), self._unique_key(table)]

    def sites(self) -> list[Rule]:
        is_center = col("kind") == "center"
        is_distributor = col("kind") == "distributor"
        return [
            self._format("id_format", "id", patterns.SITE_ID),
            self._format(
                "phone_format", "telephone_number", patterns.CENTER_PHONE, is_center
            ),
            self._empty(["name", "address", "telephone_number"], is_center),
            self._empty(["name"], is_distributor),
        ]

    def staff_contact(self) -> list[Rule]:
        return [
            self._format(
                "email_format",
                "email_address",
                patterns.staff_email_pattern(self.staff_domain),
            ),
            self._format("phone_format", "phone_number", patterns.PHONE),
        ]

    def employees(self) -> list[Rule]:
        id_format = self._format("id_format", "id", patterns.EMPLOYEE_ID)
        if self.arrival is None:
            return [
                id_format,
                *self.staff_contact(),
                self._one_per_post(),
                *self._employment(),
            ]
        # New hires are checked for id uniqueness, then role uniqueness, only if all other rules pass.
        return [
            self._null_key("employees"),
            id_format,
            *self.staff_contact(),
            *self._employment(),
            self._unique_key("employees"),
            self._one_per_post(),
        ]

    def employee_profile(self) -> list[Rule]:
        return [*self.staff_contact(), self._empty(schema.EMPLOYEES.required)]

    def customer_profile(self) -> list[Rule]:
        return [
            self._format("email_format", "email_address", patterns.EMAIL),
            self._format("phone_format", "phone_number", patterns.PHONE),
            self._empty(schema.CUSTOMERS.required),
        ]

    def customers(self) -> list[Rule]:
        return [
            self._format("id_format", "id", patterns.CUSTOMER_ID),
            *self.customer_profile(),
            Unique(
                "duplicate_email",
                ["email_address"],
                first_by=self.arrival or "id",
                taken=self._stored("customers"),
            ),
            self._known("unknown_center", to.SERVICE_CENTER, CENTER),
        ]

    def sign_up(self) -> list[Rule]:
        """Return the rules for new customers, excluding id and email uniqueness."""
        *contact_rules, empty_check = self.customer_profile()
        return [
            self._format("id_format", "id", patterns.CUSTOMER_ID),
            *contact_rules,
            self._null_key("customers"),
            empty_check,
            self._known("unknown_center", to.SERVICE_CENTER, CENTER),
        ]

    def passwords(self, table: str) -> list[Check]:
        """Return the password rules for employees or customers. Messages never include the value."""
        pattern_by_table = {
            "employees": patterns.STAFF_PASSWORD,
            "customers": patterns.CUSTOMER_PASSWORD,
        }
        is_malformed = ~self._fits("password", pattern_by_table[table])
        return [
            Check("empty", [], isnull("password"), "password: missing"),
            Check("password_format", [], is_malformed, "password: malformed"),
        ]

    def part_catalog(self) -> list[Rule]:
        return [
            self._format("id_format", "id", patterns.PART_ID),
            _build_minimum_check("negative_price", "price", 0),
            _build_minimum_check("negative_warranty", "warranty", 0),
            self._empty(schema.PART_CATALOG.required),
            self._known("unknown_maker", to.MAKER, "maker"),
        ]

    def basic_services(self) -> list[Rule]:
        is_rate_missing = isnotnull("labor_charge_type") & isnull("labor_rate")
        return [
            self._format("labor_type_format", "labor_charge_type", patterns.LABOR_TYPE),
            _build_minimum_check("negative_rate", "labor_rate", 0),
            Check(
                "missing_rate", ["labor_charge_type"], is_rate_missing, "has no rate"
            ),
            _build_minimum_check("negative_hours", "required_hours", 0),
            _build_minimum_check("negative_quantity", "quantity", 0),
            self._empty(schema.BASIC_SERVICES.required),
            self._known("unknown_part", to.PART, "part_id"),
        ]

    def service_types(self) -> list[Rule]:
        return [self._empty(["base_type"])]

    def repair_plans(self) -> list[Rule]:
        return [
            _build_base_type_check(REPAIR),
            _build_minimum_check("negative_fee", "diagnostic_fee", 0),
            self._empty(["cause", "diagnostic_fee"]),
            _build_known_tasks_check(),
        ]

    def maintenance_plans(self) -> list[Rule]:
        return [
            _build_base_type_check(MAINTENANCE),
            _build_minimum_check("negative_threshold", "mileage_threshold", 0),
            Check(
                "null_key",
                ["maker", "model"],
                any_null(["maker", "model"]),
                "incomplete key",
            ),
            self._empty(["mileage_threshold"]),
            self._known("unknown_model", to.MODEL, "maker", "model"),
            _build_known_tasks_check(),
        ]

    def vehicles(self) -> list[Rule]:
        return [
            self._format("plate_format", PLATE, patterns.LICENSE_PLATE),
            Check(
                "year_range",
                ["manufacture_year"],
                ~col("manufacture_year").between(EARLIEST_YEAR, self.latest_year),
                f"not from {EARLIEST_YEAR} to {self.latest_year}",
            ),
            _build_minimum_check("negative_mileage", "last_recorded_mileage", 0),
            self._empty(schema.VEHICLES.required),
            self._known("unknown_model", to.MODEL, "maker", "model"),
            self._known("unknown_customer", to.CUSTOMER, "customer_id"),
            self._known("unknown_type", to.SERVICE_TYPE, "latest_service_type"),
        ]

    def stock_levels(self) -> list[Rule]:
        distributor_ids_df = self.db.site_ids("distributor", alias="site_id")

        def exempt_distributors(check: Check) -> Check:
            """Exempt distributors from a quantity check, since they don't track their stock."""
            return replace(check, exempt=distributor_ids_df)

        return [
            exempt_distributors(
                _build_minimum_check("negative_quantity", "current_quantity", 0)
            ),
            exempt_distributors(
                _build_minimum_check(
                    "negative_threshold", "minimum_inventory_threshold", 0
                )
            ),
            exempt_distributors(
                _build_minimum_check("minimum_order_range", "minimum_order_quantity", 1)
            ),
            _build_minimum_check("negative_window", "delivery_window", 0),
            self._null_key("stock_levels"),
            exempt_distributors(self._empty(STOCK_NUMERIC_COLUMNS)),
            self._unique_key("stock_levels"),
            self._known("unknown_maker", to.MAKER, "maker"),
            self._known("unknown_part", to.PART, "part_id"),
            self._known("unknown_site", to.STOCK_SITE, "site_id"),
        ]

    def service_history(self, within: Sequence[str] = ()) -> list[Rule]:
        """Return the visit rules. Id uniqueness among new visits is scoped to the `within` columns."""
        employees_df = self.db["employees"]
        if self.strict:
            employees_df = employees_df.where(col("role") == MECHANIC)
        names_df = employees_df.select(col("name").alias("mechanic_name"))
        return [
            self._format("id_format", "id", patterns.VISIT_ID),
            Reference(
                "unknown_mechanic",
                names_df.columns,
                names_df,
                to.EMPLOYEE_NAME.name,
                True,
            ),
            self._null_key("service_history"),
            self._empty(schema.SERVICE_HISTORY.required),
            self._unique_key("service_history", within),
            self._known("unknown_vehicle", to.VEHICLE, PLATE),
            self._known("unknown_type", to.SERVICE_TYPE, "service_type"),
            self._known("unknown_customer", to.CUSTOMER, "customer_id"),
            self._known("unknown_center", to.SERVICE_CENTER, CENTER),
        ]

    def warranty_history(self) -> list[Rule]:
        start = col("service_date")
        expiry = col("expiration_date")
        months = calendar_months_between(start, expiry)
        visit_join_keys = [PLATE, "service_date"] if self.strict else ["service_date"]
        visits_df = self.db["service_history"].select(visit_join_keys)
        return [
            Reference(
                "invalid_warranty",
                ["part_id", "service_date", "expiration_date"],
                self.db["part_catalog"].select(col("id").alias("part_id"), "warranty"),
                "warranty term",
                required=True,
                derived={"warranty": when(add_months(start, months) == expiry, months)},
            ),
            Reference(
                "invalid_warranty", visit_join_keys, visits_df, "visit", required=True
            ),
            self._null_key("warranty_history"),
            self._known("unknown_vehicle", to.VEHICLE, PLATE),
        ]

    def part_orders(self) -> list[Rule]:
        return [
            self._format("id_format", "id", patterns.ORDER_ID),
            self._known(
                "unknown_part", to.PART_NAME, "maker", "part_name", required=True
            ),
            _build_minimum_check("quantity_range", "quantity", 1),
            self._null_key("part_orders"),
            self._empty(schema.PART_ORDERS.required),
            self._unique_key("part_orders"),
            self._known("unknown_maker", to.MAKER, "maker"),
            self._known("unknown_source", to.ANY_SITE, "source_id"),
            self._known("unknown_destination", to.ANY_SITE, "destination_id"),
            _build_allowed_values_check(
                "unknown_status", "order_status", ORDER_STATUSES
            ),
        ]

    def notifications(self) -> list[Rule]:
        return [
            self._format("id_format", "id", patterns.NOTICE_ID),
            self._null_key("notifications"),
            self._empty(schema.NOTIFICATIONS.required),
            self._unique_key("notifications"),
            self._known("unknown_center", to.SERVICE_CENTER, CENTER),
        ]

    def _employment(self) -> list[Rule]:
        has_negative_pay = col("compensation") < 0
        if not self.strict:
            has_negative_pay &= ~is_true(col("role").isin(MANAGER, RECEPTIONIST))
        return [
            Check("negative_pay", ["compensation"], has_negative_pay, "below 0"),
            self._empty(schema.EMPLOYEES.required),
            self._known("unknown_center", to.SERVICE_CENTER, CENTER),
            _build_allowed_values_check("unknown_role", "role", ROLES),
            _build_allowed_values_check(
                "unknown_frequency", "payroll_frequency", PAYROLL_FREQUENCIES
            ),
        ]

    def _one_per_post(self) -> Unique:
        return Unique(
            when(col("role") == MANAGER, SECOND_MANAGER).otherwise(SECOND_RECEPTIONIST),
            [CENTER, "role"],
            first_by=self.arrival or "id",
            taken=self._stored("employees"),
            among=col("role").isin(MANAGER, RECEPTIONIST),
            problem="post already filled",
        )

    def _fits(self, column: str, pattern: str) -> Column:
        return (patterns.matches if self.strict else patterns.contains)(
            col(column), pattern
        )

    def _format(
        self, name: str, column: str, pattern: str, condition: Column | bool = True
    ) -> Check:
        return Check(
            name, [column], ~self._fits(column, pattern) & condition, "malformed"
        )

    def _empty(self, columns: Sequence[str], condition: Column | bool = True) -> Check:
        is_missing = any_null(columns) if self.strict else all_null(columns)
        return Check("empty", columns, is_missing & condition, "missing")

    def _known(
        self, name: str, parent: to.ReferencedKey, *columns: str, required: bool = False
    ) -> Reference:
        return Reference(
            name, columns, parent.values(self.db, *columns), parent.name, required
        )

    def _null_key(self, table: str) -> Check:
        key = schema.TABLES[table].key
        return Check("null_key", key, any_null(key), "incomplete key")

    def _unique_key(self, table: str, within: Sequence[str] = ()) -> Unique:
        key = schema.TABLES[table].key
        return Unique(
            "duplicate_key", key, self.arrival, self._stored(table), within=within
        )

    def _stored(self, table: str) -> DataFrame | None:
        return self.db[table] if self.arrival else None


def get_violation_names(rules: Sequence[Rule]) -> list[str]:
    """Return the violation names `rules` can report. The role uniqueness rule has one per role."""
    role_violations = (SECOND_MANAGER, SECOND_RECEPTIONIST)
    names = (
        role_violations if isinstance(rule.name, Column) else [rule.name]
        for rule in rules
    )
    return sorted(set().union(*names))


def _build_minimum_check(name: str, column: str, minimum: int) -> Check:
    return Check(name, [column], col(column) < minimum, f"below {minimum}")


def _build_allowed_values_check(name: str, column: str, values: Sequence[str]) -> Check:
    return Check(
        name, [column], ~col(column).isin(*values), f"not one of {', '.join(values)}"
    )


def _build_base_type_check(expected_type: str) -> Check:
    is_wrong_type = ~col("base_type").contains(expected_type)
    return Check(
        "wrong_base_type",
        ["base_type"],
        is_wrong_type,
        f"not a kind of {expected_type}",
    )


def _build_known_tasks_check() -> Check:
    return Check(
        "unknown_task", ["unknown_tasks"], size("unknown_tasks") > 0, "not on record"
    )
