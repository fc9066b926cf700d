"""DuckDB SQL that states what this package's jobs return. The tests compare the two."""

from servicebay.functions.sql import SECONDS_OF_DAY
from servicebay.plans.workshop.sql import (
    CENTER_IDS,
    LINES_CTES,
    DEDUPLICATED_LINES_CTES,
)


def build_missing_reference_predicate(
    value: str, table: str, column: str = "id", where: str = "true"
) -> str:
    """The condition that a value isn't null and isn't in a table's column."""
    known = f"SELECT p.{column} FROM {table} p WHERE p.{column} IS NOT NULL AND {where}"
    return f"({value} IS NOT NULL AND {value} NOT IN ({known}))"


INVALID_PHONE = r"NOT regexp_matches(phone_number, '\d{3}-\d{3}-\d{4}|\d{10}')"
INVALID_STAFF_EMAIL = "email_address NOT LIKE '%@staff_example%'"
INVALID_EMAIL = "email_address NOT LIKE '%@_%'"
VALID_STAFF_PASSWORD = r"coalesce(regexp_matches(password, '[\w!@#%&|:.~-]{8}'), false)"
VALID_CUSTOMER_PASSWORD = (
    r"coalesce(regexp_matches(password, '[\w!@#$%&|:.~-]{8}'), false)"
)
EMPTY_PROFILE = "coalesce(name, address, email_address, phone_number) IS NULL"
UNKNOWN_CENTER = build_missing_reference_predicate(
    "service_center_id", "sites", where="p.kind = 'center'"
)
UNKNOWN_MAKER = build_missing_reference_predicate("maker", "basic_services", "maker")
UNKNOWN_VEHICLE = build_missing_reference_predicate(
    "license_plate_number", "vehicles", "license_plate_number"
)

# The first fault of a row `r`. Where a uniqueness rule lies in between, the faults that are
# reported before and after it are stated apart.
SITE_VIOLATION = r"""CASE
    WHEN NOT regexp_matches(id, '[SD]\d{4}') THEN 'id_format'
    WHEN kind = 'center' AND NOT regexp_matches(telephone_number, '(?s)\d.\d{3}.\d{3}.\d{4}')
        THEN 'phone_format'
    WHEN kind = 'center' AND coalesce(name, address, telephone_number) IS NULL THEN 'empty'
    WHEN kind = 'distributor' AND name IS NULL THEN 'empty' END"""

EMPLOYEE_PRE_UNIQUENESS_VIOLATION = rf"""CASE
    WHEN NOT regexp_matches(id, '\d{{9}}') THEN 'id_format'
    WHEN {INVALID_STAFF_EMAIL} THEN 'email_format'
    WHEN {INVALID_PHONE} THEN 'phone_format' END"""

EMPLOYEE_POST_UNIQUENESS_VIOLATION = f"""CASE
    WHEN compensation < 0 AND coalesce(role, '') NOT IN ('Manager', 'Receptionist')
        THEN 'negative_pay'
    WHEN {EMPTY_PROFILE} AND starting_date IS NULL AND compensation IS NULL THEN 'empty'
    WHEN {UNKNOWN_CENTER} THEN 'unknown_center'
    WHEN role NOT IN ('Manager', 'Receptionist', 'Mechanics') THEN 'unknown_role'
    WHEN payroll_frequency NOT IN ('monthly', 'hourly') THEN 'unknown_frequency' END"""

CUSTOMER_PRE_UNIQUENESS_VIOLATION = rf"""CASE
    WHEN NOT regexp_matches(id, '\d{{4}}') THEN 'id_format'
    WHEN {INVALID_EMAIL} THEN 'email_format'
    WHEN {INVALID_PHONE} THEN 'phone_format'
    WHEN {EMPTY_PROFILE} THEN 'empty' END"""

PART_VIOLATION = rf"""CASE
    WHEN NOT regexp_matches(id, 'P\d{{4}}') THEN 'id_format'
    WHEN price < 0 THEN 'negative_price'
    WHEN warranty < 0 THEN 'negative_warranty'
    WHEN name IS NULL AND price IS NULL THEN 'empty'
    WHEN {UNKNOWN_MAKER} THEN 'unknown_maker' END"""

TASK_VIOLATION = f"""CASE
    WHEN NOT regexp_matches(labor_charge_type, 'low|high') THEN 'labor_type_format'
    WHEN labor_rate < 0 THEN 'negative_rate'
    WHEN labor_charge_type IS NOT NULL AND labor_rate IS NULL THEN 'missing_rate'
    WHEN required_hours < 0 THEN 'negative_hours'
    WHEN quantity < 0 THEN 'negative_quantity'
    WHEN required_hours IS NULL AND quantity IS NULL THEN 'empty'
    WHEN {build_missing_reference_predicate("part_id", "part_catalog")} THEN 'unknown_part' END"""

UNKNOWN_MODEL = """r.maker IS NOT NULL AND r.model IS NOT NULL
    AND NOT EXISTS (FROM basic_services b WHERE b.maker = r.maker AND b.model = r.model)"""

VEHICLE_VIOLATION = f"""CASE
    WHEN NOT regexp_matches(license_plate_number, '[A-Za-z0-9]{{3}}-[A-Za-z0-9]{{4}}')
        THEN 'plate_format'
    WHEN manufacture_year NOT BETWEEN 1886 AND 2022 THEN 'year_range'
    WHEN last_recorded_mileage < 0 THEN 'negative_mileage'
    WHEN manufacture_year IS NULL AND purchase_date IS NULL THEN 'empty'
    WHEN {UNKNOWN_MODEL} THEN 'unknown_model'
    WHEN {build_missing_reference_predicate("customer_id", "customers")} THEN 'unknown_customer'
    WHEN {build_missing_reference_predicate("latest_service_type", "service_types", "derived_type")} THEN 'unknown_type' END"""

_SITE_TRACKS_STOCK = (
    "NOT EXISTS (FROM sites s WHERE s.id = r.site_id AND s.kind = 'distributor')"
)

STOCK_PRE_UNIQUENESS_VIOLATION = f"""CASE
    WHEN current_quantity < 0 AND {_SITE_TRACKS_STOCK} THEN 'negative_quantity'
    WHEN minimum_inventory_threshold < 0 AND {_SITE_TRACKS_STOCK} THEN 'negative_threshold'
    WHEN minimum_order_quantity < 1 AND {_SITE_TRACKS_STOCK} THEN 'minimum_order_range'
    WHEN delivery_window < 0 THEN 'negative_window'
    WHEN site_id || part_id || maker IS NULL THEN 'null_key'
    WHEN coalesce(delivery_window, current_quantity, minimum_inventory_threshold,
                  minimum_order_quantity) IS NULL AND {_SITE_TRACKS_STOCK} THEN 'empty' END"""

STOCK_POST_UNIQUENESS_VIOLATION = f"""CASE
    WHEN {UNKNOWN_MAKER} THEN 'unknown_maker'
    WHEN {build_missing_reference_predicate("part_id", "part_catalog")} THEN 'unknown_part'
    WHEN {build_missing_reference_predicate("site_id", "sites", where="p.kind IN ('center', 'distributor')")}
        THEN 'unknown_site' END"""

VISIT_PRE_UNIQUENESS_VIOLATION = rf"""CASE
    WHEN NOT regexp_matches(id, 'H\d{{4}}') THEN 'id_format'
    WHEN mechanic_name IS NULL OR {build_missing_reference_predicate("mechanic_name", "employees", "name")}
        THEN 'unknown_mechanic'
    WHEN id IS NULL THEN 'null_key' END"""

VISIT_POST_UNIQUENESS_VIOLATION = f"""CASE
    WHEN {UNKNOWN_VEHICLE} THEN 'unknown_vehicle'
    WHEN {build_missing_reference_predicate("service_type", "service_types", "derived_type")} THEN 'unknown_type'
    WHEN {build_missing_reference_predicate("customer_id", "customers")} THEN 'unknown_customer'
    WHEN {UNKNOWN_CENTER} THEN 'unknown_center' END"""

ORDER_PRE_UNIQUENESS_VIOLATION = r"""CASE
    WHEN NOT regexp_matches(id, 'O\d{4}') THEN 'id_format'
    WHEN NOT EXISTS (FROM part_catalog p WHERE p.maker = r.maker AND p.name = r.part_name)
        THEN 'unknown_part'
    WHEN quantity < 1 THEN 'quantity_range'
    WHEN id IS NULL THEN 'null_key' END"""

ORDER_POST_UNIQUENESS_VIOLATION = f"""CASE
    WHEN {UNKNOWN_MAKER} THEN 'unknown_maker'
    WHEN {build_missing_reference_predicate("source_id", "sites")} THEN 'unknown_source'
    WHEN {build_missing_reference_predicate("destination_id", "sites")} THEN 'unknown_destination'
    WHEN order_status NOT IN ('Complete', 'Pending', 'Delayed') THEN 'unknown_status' END"""

_WARRANTY_TERM_MISMATCH = """NOT EXISTS (
    FROM part_catalog p
    WHERE p.id = r.part_id AND r.service_date + to_months(p.warranty) = r.expiration_date)"""

WARRANTY_VIOLATION = f"""CASE
    WHEN {_WARRANTY_TERM_MISMATCH} OR {build_missing_reference_predicate("service_date", "service_history", "service_date")}
        THEN 'invalid_warranty'
    WHEN license_plate_number IS NULL THEN 'null_key'
    WHEN {UNKNOWN_VEHICLE} THEN 'unknown_vehicle' END"""


def _build_validation_query(
    table: str, early: str, duplicate: str = "NULL", late: str = "NULL"
) -> str:
    """Each different row of a table with its `rule`. `duplicate` may ask which rows are `sound`."""
    return f"""
    SELECT * EXCLUDE (early, late, sound), coalesce(early, {duplicate}, late) AS rule
    FROM (SELECT *, (coalesce(early, late) IS NULL)::INTEGER AS sound
          FROM (SELECT *, {early} AS early, ({late})::TEXT AS late
                FROM (SELECT DISTINCT * FROM {table}) r))"""


def _build_duplicate_key_expr(key: str) -> str:
    return f"if(sum(sound) OVER (PARTITION BY {key}) > sound, 'duplicate_key', NULL)"


VALIDATION_QUERIES = {
    "sites": _build_validation_query("sites", SITE_VIOLATION),
    "employees": _build_validation_query(
        "employees",
        EMPLOYEE_PRE_UNIQUENESS_VIOLATION,
        """if(role IN ('Manager', 'Receptionist') AND service_center_id IS NOT NULL
              AND min(id) FILTER (sound = 1) OVER (PARTITION BY service_center_id, role) < id,
              'second_' || lower(role), NULL)""",
        EMPLOYEE_POST_UNIQUENESS_VIOLATION,
    ),
    "customers": _build_validation_query(
        "customers",
        CUSTOMER_PRE_UNIQUENESS_VIOLATION,
        """if(email_address IS NOT NULL
              AND min(id) FILTER (sound = 1) OVER (PARTITION BY email_address) < id,
              'duplicate_email', NULL)""",
        f"if({UNKNOWN_CENTER}, 'unknown_center', NULL)",
    ),
    "part_catalog": _build_validation_query("part_catalog", PART_VIOLATION),
    "basic_services": _build_validation_query("basic_services", TASK_VIOLATION),
    "service_types": _build_validation_query(
        "service_types", "if(base_type IS NULL, 'empty', NULL)"
    ),
    "vehicles": _build_validation_query("vehicles", VEHICLE_VIOLATION),
    "stock_levels": _build_validation_query(
        "stock_levels",
        STOCK_PRE_UNIQUENESS_VIOLATION,
        _build_duplicate_key_expr("site_id, part_id, maker"),
        STOCK_POST_UNIQUENESS_VIOLATION,
    ),
    "service_history": _build_validation_query(
        "service_history",
        VISIT_PRE_UNIQUENESS_VIOLATION,
        _build_duplicate_key_expr("id"),
        VISIT_POST_UNIQUENESS_VIOLATION,
    ),
    "warranty_history": _build_validation_query("warranty_history", WARRANTY_VIOLATION),
    "part_orders": _build_validation_query(
        "part_orders",
        ORDER_PRE_UNIQUENESS_VIOLATION,
        _build_duplicate_key_expr("id"),
        ORDER_POST_UNIQUENESS_VIOLATION,
    ),
}


def _build_message_expr(message: str) -> str:
    """The message 'a b: problem', with the values of the columns a and b filled in."""
    columns, problem = message.split(": ")
    quoted = (
        f"'{name} (' || coalesce({name}::TEXT, 'null') || ')'"
        for name in columns.split()
    )
    return f"concat_ws(', ', {', '.join(quoted)}) || ': {problem}'"


def _build_message_case_expr(**by_rule: str) -> str:
    cases = (
        f"WHEN '{rule}' THEN {_build_message_expr(message)}"
        for rule, message in by_rule.items()
    )
    return f"CASE rule {' '.join(cases)} END"


def _build_violations_query(table: str, shown: str, **messages: str) -> str:
    return f"""SELECT {shown}, rule, {_build_message_case_expr(**messages)} AS message
               FROM ({VALIDATION_QUERIES[table]}) WHERE rule IS NOT NULL"""


_PERSON_MESSAGES = {
    "id_format": "id: malformed",
    "email_format": "email_address: malformed",
    "phone_format": "phone_number: malformed",
    "unknown_center": "service_center_id: no such center",
}

VALIDATE_SITES = f"""
SELECT id, rule, CASE
    WHEN rule = 'id_format' THEN {_build_message_expr("id: malformed")}
    WHEN rule = 'phone_format' THEN {_build_message_expr("telephone_number: malformed")}
    WHEN kind = 'center' THEN {_build_message_expr("name address telephone_number: missing")}
    ELSE {_build_message_expr("name: missing")} END AS message
FROM ({VALIDATION_QUERIES["sites"]}) WHERE rule IS NOT NULL
"""

VALIDATE_EMPLOYEES = _build_violations_query(
    "employees",
    "id",
    **_PERSON_MESSAGES,
    second_manager="service_center_id role: post already filled",
    second_receptionist="service_center_id role: post already filled",
    negative_pay="compensation: below 0",
    empty="name address email_address phone_number starting_date compensation: missing",
    unknown_role="role: not one of Manager, Receptionist, Mechanics",
    unknown_frequency="payroll_frequency: not one of monthly, hourly",
)

VALIDATE_CUSTOMERS = _build_violations_query(
    "customers",
    "id",
    **_PERSON_MESSAGES,
    empty="name address email_address phone_number: missing",
    duplicate_email="email_address: already in use",
)

VALIDATE_VEHICLES = _build_violations_query(
    "vehicles",
    "license_plate_number",
    plate_format="license_plate_number: malformed",
    year_range="manufacture_year: not from 1886 to 2022",
    negative_mileage="last_recorded_mileage: below 0",
    empty="manufacture_year purchase_date: missing",
    unknown_model="maker model: no such model",
    unknown_customer="customer_id: no such customer",
    unknown_type="latest_service_type: no such service type",
)

VALIDATE_PART_CATALOG = _build_violations_query(
    "part_catalog",
    "id",
    id_format="id: malformed",
    negative_price="price: below 0",
    negative_warranty="warranty: below 0",
    empty="name price: missing",
    unknown_maker="maker: no such maker",
)

VALIDATE_BASIC_SERVICES = _build_violations_query(
    "basic_services",
    "name, maker, model",
    labor_type_format="labor_charge_type: malformed",
    negative_rate="labor_rate: below 0",
    missing_rate="labor_charge_type: has no rate",
    negative_hours="required_hours: below 0",
    negative_quantity="quantity: below 0",
    empty="required_hours quantity: missing",
    unknown_part="part_id: no such part",
)

VALIDATE_STOCK_LEVELS = _build_violations_query(
    "stock_levels",
    "site_id, part_id, maker",
    negative_quantity="current_quantity: below 0",
    negative_threshold="minimum_inventory_threshold: below 0",
    minimum_order_range="minimum_order_quantity: below 1",
    negative_window="delivery_window: below 0",
    null_key="site_id part_id maker: incomplete key",
    empty="""delivery_window current_quantity minimum_inventory_threshold
             minimum_order_quantity: missing""",
    duplicate_key="site_id part_id maker: already in use",
    unknown_maker="maker: no such maker",
    unknown_part="part_id: no such part",
    unknown_site="site_id: no such center or distributor",
)

VALIDATE_SERVICE_HISTORY = _build_violations_query(
    "service_history",
    "id, license_plate_number, service_date",
    id_format="id: malformed",
    unknown_mechanic="mechanic_name: no such employee name",
    null_key="id: incomplete key",
    duplicate_key="id: already in use",
    unknown_vehicle="license_plate_number: no such vehicle",
    unknown_type="service_type: no such service type",
    unknown_customer="customer_id: no such customer",
    unknown_center="service_center_id: no such center",
)

VALIDATE_WARRANTY_HISTORY = f"""
SELECT *, CASE
    WHEN rule = 'null_key' THEN {_build_message_expr("license_plate_number part_id service_date: incomplete key")}
    WHEN rule = 'unknown_vehicle' THEN {_build_message_expr("license_plate_number: no such vehicle")}
    WHEN {_WARRANTY_TERM_MISMATCH} THEN {_build_message_expr("part_id service_date expiration_date: no such warranty term")}
    ELSE {_build_message_expr("service_date: no such visit")} END AS message
FROM ({VALIDATION_QUERIES["warranty_history"]}) r WHERE rule IS NOT NULL
"""

VALIDATE_PART_ORDERS = _build_violations_query(
    "part_orders",
    "id, order_placement_date, part_name",
    id_format="id: malformed",
    unknown_part="maker part_name: no such part name",
    quantity_range="quantity: below 1",
    null_key="id: incomplete key",
    duplicate_key="id: already in use",
    unknown_maker="maker: no such maker",
    unknown_source="source_id: no such site",
    unknown_destination="destination_id: no such site",
    unknown_status="order_status: not one of Complete, Pending, Delayed",
)

VALIDATE_PASSWORDS = f"""
SELECT table_name, id, if(password IS NULL, 'empty', 'password_format') AS rule,
       if(password IS NULL, 'password: missing', 'password: malformed') AS message
FROM (SELECT 'employees' AS table_name, id, password FROM employees WHERE NOT {VALID_STAFF_PASSWORD}
      UNION ALL
      SELECT 'customers', id, password FROM customers WHERE NOT {VALID_CUSTOMER_PASSWORD})
"""

_UNKNOWN_TASKS = """'[' || array_to_string(list_sort(list_distinct(
    [coalesce(t, 'null') FOR t IN tasks IF list_contains(known, t) IS NOT TRUE])), ', ') || ']'"""

_REPAIR_PLAN_MESSAGE = _build_message_case_expr(
    wrong_base_type="base_type: not a kind of Repair",
    negative_fee="diagnostic_fee: below 0",
    empty="cause diagnostic_fee: missing",
    unknown_task="unknown_tasks: not on record",
)

_MAINTENANCE_PLAN_MESSAGE = _build_message_case_expr(
    wrong_base_type="base_type: not a kind of Maintenance",
    negative_threshold="mileage_threshold: below 0",
    null_key="maker model: incomplete key",
    empty="mileage_threshold: missing",
    unknown_model="maker model: no such model",
    unknown_task="unknown_tasks: not on record",
)

VALIDATE_SERVICE_TYPES = f"""
WITH types AS (
    SELECT *, (SELECT list(DISTINCT name) FROM basic_services) AS known FROM service_types),
repair AS (SELECT *, repair_tasks AS tasks FROM types WHERE repair_tasks IS NOT NULL),
maintenance AS (
    SELECT derived_type, base_type, known, unnest(plan)
    FROM types, unnest(maintenance_plans) m(plan) WHERE plan IS NOT NULL)
FROM (
    SELECT derived_type, 'type' AS item, NULL::TEXT AS maker, NULL::TEXT AS model,
           if(base_type IS NULL, 'empty', NULL) AS rule, {_build_message_expr("base_type: missing")} AS message
    FROM types
    UNION ALL
    SELECT derived_type, 'repair_plan', NULL, NULL, CASE
        WHEN base_type NOT LIKE '%Repair%' THEN 'wrong_base_type'
        WHEN diagnostic_fee < 0 THEN 'negative_fee'
        WHEN cause IS NULL AND diagnostic_fee IS NULL THEN 'empty'
        WHEN unknown_tasks <> '[]' THEN 'unknown_task' END AS rule, {_REPAIR_PLAN_MESSAGE}
    FROM (SELECT *, {_UNKNOWN_TASKS} AS unknown_tasks FROM repair)
    UNION ALL
    SELECT derived_type, 'maintenance_plan', maker, model, CASE
        WHEN base_type NOT LIKE '%Maintenance%' THEN 'wrong_base_type'
        WHEN mileage_threshold < 0 THEN 'negative_threshold'
        WHEN maker IS NULL OR model IS NULL THEN 'null_key'
        WHEN mileage_threshold IS NULL THEN 'empty'
        WHEN is_unknown_model THEN 'unknown_model'
        WHEN unknown_tasks <> '[]' THEN 'unknown_task' END AS rule, {_MAINTENANCE_PLAN_MESSAGE}
    FROM (SELECT *, {_UNKNOWN_TASKS} AS unknown_tasks, {UNKNOWN_MODEL} AS is_unknown_model
          FROM maintenance r)
) WHERE rule IS NOT NULL
"""

CHECK_PRIMARY_KEYS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, k[1] AS key_1, k[2] AS key_2, k[3] AS key_3,
               if(list_count(k) < len(k), 'null_key', 'duplicate_key') AS rule,
               count(*) AS row_count, count(DISTINCT r) AS version_count
        FROM (SELECT [{key}] AS k, r FROM {table} r)
        GROUP BY k HAVING rule = 'null_key' OR row_count > 1"""
    for table, key in {
        "service_history": "id",
        "part_orders": "id",
        "warranty_history": "license_plate_number, part_id, service_date::TEXT",
        "stock_levels": "site_id, part_id, maker",
    }.items()
)

CHECK_UNIQUE_EMAILS = """
SELECT id AS customer_id, email_address, count(*) OVER holders AS holder_count,
       min(id) OVER holders AS first_holder_id
FROM customers WHERE email_address IS NOT NULL
WINDOW holders AS (PARTITION BY email_address)
QUALIFY holder_count > 1
"""

CHECK_SINGLE_ROLE = """
SELECT id AS employee_id, service_center_id, role, count(*) OVER holders AS holder_count,
       min(id) OVER holders AS first_holder_id
FROM employees WHERE role IN ('Manager', 'Receptionist') AND service_center_id IS NOT NULL
WINDOW holders AS (PARTITION BY service_center_id, role)
QUALIFY holder_count > 1
"""

_REFERRING_COLUMNS = {
    (CENTER_IDS, "id"): (
        "employees.service_center_id customers.service_center_id service_history.service_center_id"
    ),
    (
        "sites",
        "id",
    ): "stock_levels.site_id part_orders.source_id part_orders.destination_id",
    ("customers", "id"): "vehicles.customer_id service_history.customer_id",
    ("vehicles", "license_plate_number"): (
        "service_history.license_plate_number warranty_history.license_plate_number"
    ),
    (
        "service_types",
        "derived_type",
    ): "vehicles.latest_service_type service_history.service_type",
    (
        "part_catalog",
        "id",
    ): "basic_services.part_id stock_levels.part_id warranty_history.part_id",
    (
        "basic_services",
        "maker",
    ): "part_catalog.maker stock_levels.maker part_orders.maker",
}

CHECK_FOREIGN_KEYS = f"""
SELECT 'vehicles' AS table_name, 'model' AS column_name, model AS missing_value, maker,
       count(*) AS orphan_rows
FROM vehicles r WHERE {UNKNOWN_MODEL} GROUP BY ALL
""" + "".join(
    f""" UNION ALL SELECT '{table}', '{column}', {column}, NULL, count(*)
         FROM {table} WHERE {build_missing_reference_predicate(column, *parent)} GROUP BY {column}"""
    for parent, columns in _REFERRING_COLUMNS.items()
    for table, column in (name.split(".") for name in columns.split())
)

CHECK_PRESENCE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count,
               count(*) FILTER (list_bool_and(nulls)) AS all_null_rows,
               count(*) FILTER (list_bool_or(nulls)) AS any_null_rows
        FROM (SELECT [{" IS NULL, ".join(required.split())} IS NULL] AS nulls FROM {table})"""
    for table, required in {
        "employees": "name address email_address phone_number starting_date compensation",
        "customers": "name address email_address phone_number",
        "vehicles": "manufacture_year purchase_date",
        "part_catalog": "name price",
        "basic_services": "required_hours quantity",
        "service_history": "service_date starting_time mechanic_name",
        "warranty_history": "service_date expiration_date",
        "part_orders": "order_placement_date expected_delivery_date part_name quantity",
    }.items()
)

CHECK_FORMATS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
               count({column}) AS checked_values,
               count(*) FILTER (NOT regexp_matches({column}, '(?s){pattern}')) AS loose_failures,
               count(*) FILTER (NOT regexp_full_match({column}, '(?s){pattern}')) AS strict_failures
        FROM {table}"""
    for table, column, pattern in (
        ("sites", "id", r"[SD]\d{4,}"),
        ("sites", "telephone_number", r"\d.\d{3}.\d{3}.\d{4}"),
        ("employees", "id", r"\d{9}"),
        ("employees", "email_address", r"\w*@staff.example"),
        ("employees", "phone_number", r"\d{3}-\d{3}-\d{4}|\d{10}"),
        ("customers", "id", r"\d{4,}"),
        ("customers", "email_address", r"\w*@\w*.\w*"),
        ("customers", "phone_number", r"\d{3}-\d{3}-\d{4}|\d{10}"),
        ("vehicles", "license_plate_number", "[A-Za-z0-9]{3}-[A-Za-z0-9]{4}"),
        ("part_catalog", "id", r"P\d{4,}"),
        ("service_history", "id", r"H\d{4,}"),
        ("part_orders", "id", r"O\d{4,}"),
    )
)

CHECK_RANGES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
               count({column}) AS checked_values,
               count(*) FILTER ({column} < {low}) AS too_low,
               count(*) FILTER ({column} > {high}) AS too_high,
               min({column})::DOUBLE AS min_value, max({column})::DOUBLE AS max_value
        FROM {table}"""
    for table, columns, low, high in (
        ("vehicles", "manufacture_year", 1886, 2022),
        ("stock_levels", "minimum_order_quantity", 1, "NULL"),
        ("part_orders", "quantity", 1, "NULL"),
        ("employees", "compensation", 0, "NULL"),
        ("vehicles", "last_recorded_mileage", 0, "NULL"),
        ("part_catalog", "price warranty", 0, "NULL"),
        ("basic_services", "labor_rate required_hours quantity", 0, "NULL"),
        (
            "stock_levels",
            "delivery_window current_quantity minimum_inventory_threshold",
            0,
            "NULL",
        ),
    )
    for column in columns.split()
)

STAFFING_AUDIT = """
SELECT s.id AS service_center_id, count(*) FILTER (role = 'Manager') AS managers,
       count(*) FILTER (role = 'Receptionist') AS receptionists,
       count(*) FILTER (role = 'Mechanics') AS mechanics,
       count(e.id) - managers - receptionists - mechanics AS other_staff,
       managers = 1 AND receptionists = 1 AND mechanics >= 5 AS compliant
FROM sites s LEFT JOIN employees e ON e.service_center_id = s.id
WHERE kind = 'center' GROUP BY s.id
"""

AUDIT_VISITS_STRICT = """
WITH compared AS (
    SELECT h.*, v.customer_id AS owner_id, purchase_date, count(e.id) AS namesakes,
           count(*) FILTER (e.service_center_id = h.service_center_id) AS there,
           count(*) FILTER (e.service_center_id = h.service_center_id
                            AND starting_date > service_date) AS hired_later
    FROM (SELECT DISTINCT * FROM service_history) h
    LEFT JOIN employees e ON e.name = mechanic_name AND role = 'Mechanics'
    LEFT JOIN vehicles v USING (license_plate_number)
    GROUP BY ALL)
SELECT id, license_plate_number, service_date, finding
FROM compared, unnest([
    if(namesakes = 0, 'not_a_mechanic', NULL),
    if(namesakes > 0 AND service_center_id IS NOT NULL AND there = 0, 'other_center', NULL),
    if(there > 0 AND hired_later = there, 'before_hire', NULL),
    if(owner_id <> customer_id, 'not_the_owner', NULL),
    if(service_date < purchase_date, 'before_purchase', NULL)]) f(finding)
WHERE finding IS NOT NULL
"""

AUDIT_WARRANTIES_STRICT = f"""
WITH {LINES_CTES}
FROM (
    SELECT DISTINCT w.*, CASE
        WHEN NOT EXISTS (FROM service_history h WHERE h.service_date = w.service_date
                         AND h.license_plate_number = w.license_plate_number) THEN 'no_visit'
        WHEN NOT EXISTS (FROM lines l WHERE l.service_date = w.service_date
                         AND l.part_id = w.part_id
                         AND l.license_plate_number = w.license_plate_number) THEN 'part_not_used'
        END AS finding
    FROM warranty_history w
) WHERE finding IS NOT NULL
"""

MECHANIC_DOUBLE_BOOKINGS = f"""
WITH {DEDUPLICATED_LINES_CTES},
timed AS (
    SELECT visit, service_center_id, mechanic_name, service_date,
           {SECONDS_OF_DAY.format(time="starting_time")} AS begins,
           round(sum(required_hours) * 3600) AS lasts
    FROM lines GROUP BY ALL HAVING lasts > 0),
met AS (
    SELECT service_center_id, mechanic_name, service_date, a.visit,
           count(*) FILTER (a.visit < b.visit) AS clashes,
           count(*) FILTER (b.begins <= a.begins) AS running
    FROM timed a JOIN timed b USING (service_center_id, mechanic_name, service_date)
    WHERE a.begins < b.begins + b.lasts AND b.begins < a.begins + a.lasts
    GROUP BY ALL)
SELECT service_center_id, mechanic_name, service_date, count(*) AS visit_count,
       sum(clashes)::BIGINT AS clash_pairs, max(running) AS peak_visits
FROM met GROUP BY ALL HAVING clash_pairs > 0
"""

CHECK_CATALOG_KEYS = """
WITH entries (item, name, maker, model, version, tasks) AS (
    SELECT 'labor_charge', labor_charge_type, NULL, NULL, labor_rate, []
    FROM basic_services WHERE labor_charge_type IS NOT NULL
    UNION ALL
    SELECT 'maintenance_plan', derived_type, plan.maker, plan.model, plan.mileage_threshold,
           plan.tasks
    FROM service_types, unnest(maintenance_plans) m(plan) WHERE plan IS NOT NULL
    UNION ALL
    SELECT 'repair_plan', derived_type, NULL, NULL, NULL, repair_tasks
    FROM service_types WHERE repair_tasks IS NOT NULL),
keys AS (
    SELECT item, name, maker, model, count(*) AS entry_count,
           count(DISTINCT [version]) AS version_count, flatten(list(coalesce(tasks, []))) AS tasks
    FROM entries GROUP BY ALL)
SELECT * EXCLUDE (tasks),
       len([task FOR task IN list_distinct(tasks)
            IF len([other FOR other IN tasks IF other = task]) > 1]) AS repeated_tasks,
       version_count = 1 AND repeated_tasks = 0 AND (entry_count = 1 OR item = 'labor_charge')
           AS is_sound
FROM keys
"""
