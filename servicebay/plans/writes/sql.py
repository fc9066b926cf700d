"""DuckDB reference queries used in tests: the expected output of each write job on a new store."""

from servicebay.functions.sql import PARSED_DATE, PARSED_INT, PARSED_TIME
from servicebay.plans.billing.sql import BILLED_CTES
from servicebay.plans.quality import sql as rules
from servicebay.plans.reports.sql import PUBLISH_REPORTS
from servicebay.plans.workshop.sql import CENTER_IDS

_TYPED_FIELDS = {
    "person.starting_date": PARSED_DATE,
    "person.compensation": PARSED_INT,
    "visit.service_date": PARSED_DATE,
    "visit.starting_time": PARSED_TIME,
    "part_order.order_placement_date": PARSED_DATE,
    "part_order.expected_delivery_date": PARSED_DATE,
    "part_order.actual_delivery_date": PARSED_DATE,
    "part_order.quantity": PARSED_INT,
    "notice.starting_date": PARSED_DATE,
}


def _build_requests_sql(kind: str, struct: str, *typed_fields: str) -> str:
    """Build SQL for requests of one kind, parsing `typed_fields`; failures set `bad_value`."""
    parse_exprs = {
        name: _TYPED_FIELDS[f"{struct}.{name}"].format(text=f"t.{name}")
        for name in typed_fields
    }
    replacements = "".join(f", {expr} AS {name}" for name, expr in parse_exprs.items())
    parse_failed = "".join(
        f" OR t.{name} IS NOT NULL AND {parse_exprs[name]} IS NULL"
        for name in parse_exprs
    )
    return f"""(
        SELECT * REPLACE (id AS id{replacements}), if(false{parse_failed}, 'bad_value', NULL) AS bad_value
        FROM (SELECT DISTINCT request_id, statement_id, row_id AS id, {struct}.*
              FROM write_requests WHERE kind = '{kind}') t)"""


def _build_validation_sql(
    requests: str,
    pre_check: str,
    post_check: str,
    existing_ids: str,
    rivals: str = "id",
) -> str:
    """Build SQL that adds `outcome`, checking `pre_check`, `duplicate_key`, then `post_check`."""
    return f"""(
        SELECT *, coalesce(early, if(id IN {existing_ids} OR request_id > min(request_id)
                                        FILTER (coalesce(early, late) IS NULL)
                                        OVER (PARTITION BY {rivals}), 'duplicate_key', NULL),
                           late, 'accepted') AS outcome
        FROM (SELECT *, coalesce(bad_value, {pre_check}) AS early, {post_check} AS late FROM {requests} r))"""


_BOOKING_RULES = (
    _build_requests_sql("book_visit", "visit", "service_date", "starting_time"),
    rules.VISIT_PRE_UNIQUENESS_VIOLATION,
    rules.VISIT_POST_UNIQUENESS_VIOLATION,
    "(SELECT id FROM service_history)",
)
VALIDATED_BOOKINGS = _build_validation_sql(*_BOOKING_RULES)

PLACEMENTS = _build_requests_sql(
    "place_order",
    "part_order",
    "order_placement_date",
    "expected_delivery_date",
    "quantity",
)
RECEIPTS = _build_requests_sql("receive_order", "part_order", "actual_delivery_date")

VALIDATED_PLACEMENTS = _build_validation_sql(
    f"(SELECT *, 'Pending' AS order_status FROM {PLACEMENTS})",
    rules.ORDER_PRE_UNIQUENESS_VIOLATION,
    rules.ORDER_POST_UNIQUENESS_VIOLATION,
    "(SELECT id FROM part_orders)",
)

BOOK_SERVICES = f"""
SELECT request_id, id, service_date, starting_time, outcome FROM {VALIDATED_BOOKINGS}
"""

PLACE_PART_ORDERS = f"""
SELECT request_id, id, order_placement_date, expected_delivery_date, quantity, outcome
FROM {VALIDATED_PLACEMENTS}
"""

POST_NOTICES = (
    "SELECT request_id, id, service_center_id, starting_date, outcome FROM "
    + _build_validation_sql(
        _build_requests_sql("add_notice", "notice", "starting_date"),
        r"""CASE WHEN NOT regexp_matches(id, 'N\d{4}') THEN 'id_format' WHEN id IS NULL THEN 'null_key'
             WHEN starting_date IS NULL AND order_message IS NULL THEN 'empty' END""",
        f"if({rules.UNKNOWN_CENTER}, 'unknown_center', NULL)",
        "(NULL)",
    )
)

ATOMIC_APPEND = f"""
WITH judged AS {_build_validation_sql(*_BOOKING_RULES, rivals="statement_id, id")},
sound AS (FROM judged QUALIFY bool_and(outcome = 'accepted') OVER (PARTITION BY statement_id))
SELECT statement_id, count(*) AS row_count, count(*) FILTER (j.outcome <> 'accepted') AS bad_rows,
       min(request_id) FILTER (j.outcome <> 'accepted') AS first_bad_request,
       CASE WHEN bad_rows > 0 THEN 'bad_row'
            WHEN statement_id IN (SELECT a.statement_id FROM sound a JOIN sound b
                                  ON a.id = b.id AND b.statement_id < a.statement_id)
                THEN 'conflict'
            ELSE 'accepted' END AS outcome
FROM judged j GROUP BY statement_id
"""

ONBOARD_EMPLOYEES = f"""
WITH checked AS (
    SELECT *, coalesce(bad_value, if(id IS NULL, 'null_key', NULL), {rules.EMPLOYEE_PRE_UNIQUENESS_VIOLATION},
                       {rules.EMPLOYEE_POST_UNIQUENESS_VIOLATION}) AS fault
    FROM {_build_requests_sql("add_employee", "person", "starting_date", "compensation")} r),
keyed AS (
    SELECT * REPLACE (coalesce(fault, if(
        id IN (SELECT id FROM employees) OR EXISTS (
            FROM checked o WHERE o.fault IS NULL AND o.id = r.id AND o.request_id < r.request_id),
        'duplicate_key', NULL)) AS fault)
    FROM checked r),
judged AS (
    SELECT *, coalesce(fault, if(role IN ('Manager', 'Receptionist') AND (
        EXISTS (FROM employees o WHERE o.role = r.role
                AND o.service_center_id = r.service_center_id)
        OR EXISTS (FROM keyed o WHERE o.role = r.role AND o.service_center_id = r.service_center_id
                   AND o.fault IS NULL AND o.request_id < r.request_id)),
        'second_' || lower(role), 'accepted')) AS outcome
    FROM keyed r)
SELECT request_id, id, outcome,
       outcome = 'accepted' AND {rules.VALID_STAFF_PASSWORD} AS credential_stored
FROM judged
"""

VALID_EMPLOYEE_UPDATES = f"""(
    FROM {_build_requests_sql("update_employee", "person")} r
    WHERE ({rules.INVALID_STAFF_EMAIL} OR {rules.INVALID_PHONE}) IS NOT TRUE AND {rules.VALID_STAFF_PASSWORD}
      AND id IN (SELECT id FROM employees)
      AND NOT ({rules.EMPTY_PROFILE} AND id IN (
          SELECT id FROM employees WHERE starting_date IS NULL AND compensation IS NULL)))"""

VALID_CUSTOMER_UPDATES = f"""(
    WITH well_formed AS (
        FROM {_build_requests_sql("update_customer", "person")}
        WHERE ({rules.INVALID_EMAIL} OR {rules.INVALID_PHONE} OR {rules.EMPTY_PROFILE}) IS NOT TRUE
          AND {rules.VALID_CUSTOMER_PASSWORD} AND id IN (SELECT id FROM customers))
    FROM well_formed r
    WHERE NOT EXISTS (FROM customers o WHERE o.email_address = r.email_address AND o.id <> r.id)
      AND NOT EXISTS (FROM well_formed o WHERE o.email_address = r.email_address AND o.id <> r.id
                      AND o.request_id < r.request_id))"""


def _build_profile_update_sql(table: str, valid_requests: str) -> str:
    return f"""
    SELECT id, v.name, v.address, v.email_address, v.phone_number, request_id AS applied_request_id,
           v.password IS DISTINCT FROM original.password AS password_changed
    FROM (FROM {table} UNION ALL BY NAME FROM {valid_requests}) v JOIN {table} original USING (id)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY request_id DESC NULLS LAST) = 1"""


UPDATE_EMPLOYEE_PROFILES = _build_profile_update_sql(
    "employees", VALID_EMPLOYEE_UPDATES
)
UPDATE_CUSTOMER_PROFILES = _build_profile_update_sql(
    "customers", VALID_CUSTOMER_UPDATES
)

PROPAGATE_STAFF_RENAMES = f"""
WITH staff AS MATERIALIZED (
    SELECT id, e.name AS old_name, u.name, service_center_id, e.name <> u.name AS is_renamed
    FROM employees e JOIN ({UPDATE_EMPLOYEE_PROFILES}) u USING (id)),
owned AS (
    SELECT mechanic_name, coalesce(
        (SELECT if(count(*) = 1, min(s.id), NULL) FROM staff s WHERE old_name = mechanic_name),
        (SELECT if(count(*) = 1, min(s.id), NULL) FROM staff s
         WHERE old_name = mechanic_name AND s.service_center_id = h.service_center_id)) AS owner
    FROM service_history h),
visits AS MATERIALIZED (
    SELECT owned.*, if(is_renamed, name, mechanic_name) AS new_name
    FROM owned LEFT JOIN staff ON id = owner)
SELECT id, old_name, name,
       (SELECT count(*) FROM visits WHERE owner = id AND is_renamed) AS visits_renamed,
       (SELECT count(*) FROM visits WHERE owner IS NULL AND mechanic_name = old_name AND is_renamed)
           AS visits_unresolved,
       (SELECT count(*) FROM visits WHERE new_name = name) AS visit_count
FROM staff
"""

CUSTOMER_PROFILE_HISTORY = f"""
WITH versions AS (
    SELECT *, [name, address, email_address, phone_number] AS profile
    FROM (FROM customers UNION ALL BY NAME FROM {VALID_CUSTOMER_UPDATES})
    QUALIFY profile IS DISTINCT FROM
            lag(profile) OVER (PARTITION BY id ORDER BY request_id NULLS FIRST))
SELECT id AS customer_id, (row_number() OVER turn)::INTEGER AS version, name, address,
       email_address, phone_number, request_id AS from_request_id,
       lead(request_id) OVER turn AS to_request_id, to_request_id IS NULL AS is_current
FROM versions WINDOW turn AS (PARTITION BY id ORDER BY request_id NULLS FIRST)
"""

MERGE_PART_ORDERS = f"""
WITH all_orders AS (
    SELECT id, order_placement_date, actual_delivery_date, quantity, order_status, false AS is_new
    FROM (SELECT DISTINCT * FROM part_orders)
    UNION ALL
    SELECT id, order_placement_date, NULL, quantity, order_status, true
    FROM {VALIDATED_PLACEMENTS} WHERE outcome = 'accepted'),
winners AS (
    SELECT id, max(request_id) AS receipt_request_id,
           arg_max(actual_delivery_date, request_id) AS received
    FROM {RECEIPTS} WHERE actual_delivery_date IS NOT NULL GROUP BY id)
SELECT id, order_placement_date, coalesce(received, actual_delivery_date) AS actual_delivery_date,
       quantity, if(received IS NULL, order_status, 'Complete') AS order_status, is_new,
       receipt_request_id
FROM all_orders LEFT JOIN winners USING (id)
"""

POST_STOCK_RECEIPTS = f"""
WITH awaited AS (
    SELECT id, maker, part_name, quantity, source_id, destination_id
    FROM (SELECT DISTINCT * FROM part_orders) WHERE actual_delivery_date IS NULL
    UNION ALL
    SELECT id, maker, part_name, quantity, source_id, destination_id
    FROM {VALIDATED_PLACEMENTS} WHERE outcome = 'accepted'),
moves AS (
    SELECT unnest([destination_id, source_id]) AS site_id, unnest([quantity, -quantity]) AS units,
           maker, (SELECT min(p.id) FROM part_catalog p
                   WHERE p.maker = o.maker AND p.name = o.part_name) AS part_id
    FROM awaited o
    WHERE quantity > 0 AND id IN (SELECT id FROM {RECEIPTS} WHERE actual_delivery_date NOTNULL)),
net AS (
    SELECT site_id, part_id, maker, sum(units)::BIGINT AS net_units
    FROM moves WHERE part_id IS NOT NULL AND site_id IN {CENTER_IDS} GROUP BY ALL),
changed AS (
    SELECT net.*, count(s.site_id) AS versions, min(COLUMNS('^minimum|window')),
           coalesce(min(s.current_quantity), 0) + min(net_units) AS current_quantity
    FROM net LEFT JOIN (SELECT DISTINCT * FROM stock_levels) s USING (site_id, part_id, maker)
    GROUP BY ALL)
SELECT site_id, part_id, maker, net_units, if(versions > 1, NULL, current_quantity) AS new_quantity,
       CASE WHEN versions > 1 THEN 'duplicate_key'
            WHEN try_cast(current_quantity AS INTEGER) IS NULL THEN 'bad_value'
            ELSE coalesce({rules.STOCK_PRE_UNIQUENESS_VIOLATION}, {rules.STOCK_POST_UNIQUENESS_VIOLATION},
                          if(versions = 0, 'inserted', 'updated')) END AS outcome
FROM changed r
"""

MARK_DELAYED_ORDERS = f"""
WITH overdue AS (
    SELECT id FROM part_orders
    WHERE order_status = 'Pending' AND actual_delivery_date IS NULL
      AND expected_delivery_date < (SELECT max(order_placement_date) FROM part_orders)),
stored AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS versions
    FROM (SELECT DISTINCT * FROM part_orders) WHERE id IN (FROM overdue))
SELECT DISTINCT id, if(versions > 1, 'duplicate_key', coalesce(
    {rules.ORDER_PRE_UNIQUENESS_VIOLATION}, {rules.ORDER_POST_UNIQUENESS_VIOLATION}, 'accepted')) AS outcome
FROM stored r
UNION SELECT id, 'null_key' FROM overdue WHERE id IS NULL
"""

_DELETE_CTES = f"""
targets AS (
    SELECT kind, row_id FROM write_requests
    INTERSECT (
        SELECT 'delete_vehicle', license_plate_number FROM vehicles
        UNION SELECT 'delete_customer', id FROM customers
        UNION SELECT 'delete_employee', id FROM employees
        UNION SELECT 'delete_site', id FROM sites
        UNION SELECT 'delete_spare', id FROM part_catalog
        UNION SELECT 'delete_task', name FROM basic_services
        UNION SELECT 'delete_service_type', derived_type FROM service_types)),
referring (kind, row_id, blocking_table) AS (
    SELECT 'delete_vehicle', license_plate_number, 'service_history' FROM service_history
    UNION ALL SELECT 'delete_customer', customer_id, 'service_history' FROM service_history
    UNION ALL SELECT 'delete_customer', customer_id, 'vehicles' FROM vehicles
    UNION ALL SELECT 'delete_spare', part_id, 'basic_services' FROM basic_services
    UNION ALL SELECT 'delete_service_type', service_type, 'service_history' FROM service_history
    UNION ALL SELECT 'delete_service_type', latest_service_type, 'vehicles' FROM vehicles
    UNION ALL SELECT 'delete_site', unnest(list_distinct([source_id, destination_id])),
                     'part_orders' FROM part_orders
    UNION ALL SELECT 'delete_site', * FROM (
        SELECT service_center_id, 'employees' FROM employees
        UNION ALL SELECT service_center_id, 'customers' FROM customers
        UNION ALL SELECT service_center_id, 'service_history' FROM service_history
    ) WHERE service_center_id IN {CENTER_IDS})"""

DELETE_RESTRICT = f"""
WITH {_DELETE_CTES}
SELECT kind, row_id, blocking_table, count(*) AS blocking_rows
FROM targets JOIN referring USING (kind, row_id) GROUP BY ALL
"""


def _build_delete_counts_sql(table: str, **column_by_delete_kind: str) -> str:
    is_deleted = " OR ".join(
        f"{column} IN (SELECT row_id FROM carried_out WHERE kind = '{kind}')"
        for kind, column in column_by_delete_kind.items()
    )
    return f"""
    SELECT '{table}' AS table_name, count(*) AS rows_before, count(*) FILTER (gone) AS rows_deleted,
           rows_before - rows_deleted AS rows_after
    FROM (SELECT {is_deleted} AS gone FROM {table})"""


DELETE_CASCADE = f"""
WITH {_DELETE_CTES},
carried_out AS (FROM targets ANTI JOIN referring USING (kind, row_id)),
plan_tasks AS (
    SELECT derived_type, unnest(repair_tasks) AS task FROM service_types
    UNION ALL
    SELECT derived_type, unnest(plan.tasks) FROM service_types, unnest(maintenance_plans) m(plan))
""" + " UNION ALL ".join(
    [
        _build_delete_counts_sql("vehicles", delete_vehicle="license_plate_number"),
        _build_delete_counts_sql(
            "warranty_history",
            delete_vehicle="license_plate_number",
            delete_spare="part_id",
        ),
        _build_delete_counts_sql("part_catalog", delete_spare="id"),
        _build_delete_counts_sql(
            "stock_levels", delete_spare="part_id", delete_site="site_id"
        ),
        _build_delete_counts_sql("sites", delete_site="id"),
        _build_delete_counts_sql("customers", delete_customer="id"),
        _build_delete_counts_sql("employees", delete_employee="id"),
        _build_delete_counts_sql("service_types", delete_service_type="derived_type"),
        _build_delete_counts_sql("basic_services", delete_task="name"),
        _build_delete_counts_sql(
            "plan_tasks", delete_service_type="derived_type", delete_task="task"
        ),
    ]
)

# Each table is shadowed by a CTE of its accepted rows, so later queries only see valid data.
_LOAD_CTES = ",".join(
    f"""
    judged_{table} AS MATERIALIZED ({validation_query}),
    size_of_{table} AS (SELECT count(*) FROM {table}),
    {table} AS (SELECT * EXCLUDE (rule) FROM judged_{table} WHERE rule IS NULL)"""
    for table, validation_query in rules.VALIDATION_QUERIES.items()
)

_LOAD_OUTCOMES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, coalesce(rule, 'accepted') AS outcome, count(*) AS row_count
    FROM judged_{table} GROUP BY rule
    UNION ALL SELECT '{table}', 'repeat', (FROM size_of_{table}) - count(*) FROM judged_{table}"""
    for table in rules.VALIDATION_QUERIES
)

BULK_LOAD = f"WITH {_LOAD_CTES} FROM ({_LOAD_OUTCOMES}) WHERE row_count > 0"

_LOADED_SIZES = " UNION ALL ".join(f"""
    SELECT '{table}' AS object_name, 'table' AS object_kind,
           count(*) - count(rule) AS row_count,
           (SELECT count(*) FROM (DESCRIBE FROM {table}))::INTEGER AS column_count,
           count(rule) AS rejected_rows
    FROM judged_{table}""" for table in rules.VALIDATION_QUERIES)

_VALID_PLAN_CTES = """
known AS (
    SELECT list(DISTINCT name) AS tasks, list(DISTINCT [maker, model]) AS models
    FROM basic_services),
service_types AS (
    SELECT derived_type, base_type,
           if(base_type LIKE '%Repair%' AND coalesce(diagnostic_fee >= 0, cause IS NOT NULL)
              AND list_count(repair_tasks) = len(repair_tasks)
              AND list_has_all(known.tasks, repair_tasks), repair_tasks, NULL) AS repair_tasks,
           [p FOR p IN maintenance_plans IF base_type LIKE '%Maintenance%'
              AND p.mileage_threshold >= 0 AND list_contains(models, [p.maker, p.model])
              AND list_count(p.tasks) = len(p.tasks) AND list_has_all(known.tasks, p.tasks)
           ] AS maintenance_plans
    FROM service_types, known)"""

BUILD_NAMED_DATABASE = f"""
WITH {_LOAD_CTES}
{_LOADED_SIZES}
UNION ALL
SELECT report, 'report', row_count, column_count, NULL
FROM (WITH {_VALID_PLAN_CTES} FROM ({PUBLISH_REPORTS}))
"""

LOAD_AND_BILL = f"""
WITH {_LOAD_CTES}
FROM (
    WITH booked AS MATERIALIZED (FROM {VALIDATED_BOOKINGS} WHERE outcome = 'accepted'),
    service_history AS (
        FROM service_history
        UNION ALL SELECT id, license_plate_number, service_type, service_date, customer_id,
                         service_center_id, starting_time, mechanic_name FROM booked),
    {_VALID_PLAN_CTES},
    {BILLED_CTES}
    SELECT service_center_id, date_trunc('month', service_date)::DATE AS month,
           count(*) AS visit_count, sum(total_hours) AS total_hours, sum(total_cost) AS revenue
    FROM bills GROUP BY ALL)
"""

COPY_TABLES = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, column_name, (row_number() OVER ())::INTEGER AS position,
           CASE WHEN column_type LIKE '%[]' THEN 'array' WHEN column_type = 'VARCHAR' THEN 'string'
                WHEN column_type = 'INTEGER' THEN 'int' ELSE lower(column_type) END AS data_type,
           position <= if('{table}' IN ('basic_services', 'warranty_history', 'stock_levels'), 3, 1)
               AS is_key,
           (SELECT count(*) FROM {table}) AS row_count
    FROM (DESCRIBE {table})""" for table in rules.VALIDATION_QUERIES)

RESET_TABLES = f"SELECT * REPLACE (0::BIGINT AS row_count) FROM ({COPY_TABLES})"

_VALUE_COLUMNS = {
    PARSED_DATE: "date_value",
    PARSED_TIME: "time_value",
    PARSED_INT: "int_value",
}

_TYPED_VALUES = " UNION ALL BY NAME ".join(
    f"""SELECT DISTINCT request_id, '{field}' AS field,
               {parse_template.format(text=field)} AS {_VALUE_COLUMNS[parse_template]}
        FROM write_requests WHERE {field} IS NOT NULL"""
    for field, parse_template in _TYPED_FIELDS.items()
)

TYPED_INGEST = f"""
SELECT request_id, field, concat(date_value, time_value, int_value) <> '' AS readable,
       date_value, time_value, int_value
FROM ({_TYPED_VALUES})
"""

LOAD_TEXT_FILES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, unnest(['csv', 'json']) AS file_format,
           '{column}' AS column_name, count(*) AS row_count, count(*) - count(v) AS null_count,
           count(*) FILTER (v::TEXT = '') AS empty_count, count(DISTINCT v) AS distinct_count,
           coalesce(sum(length(v::TEXT)) FILTER (typeof(v) = 'VARCHAR'), 0)::BIGINT AS total_length
    FROM (SELECT if('{column}' = 'password', NULL, {column}) AS v FROM {table})"""
    for table, columns in {
        "customers": "id name address email_address phone_number service_center_id password",
        "vehicles": """license_plate_number maker model manufacture_year customer_id purchase_date
            last_recorded_mileage latest_service_type latest_service_date""",
        "part_orders": """id order_placement_date expected_delivery_date actual_delivery_date maker
            part_name quantity source_id destination_id order_status""",
    }.items()
    for column in columns.split()
)

_PLANS = "service_types, unnest(maintenance_plans) m(plan)"
_IS_DISTRIBUTOR_SITE = "EXISTS (FROM sites WHERE id = site_id AND kind = 'distributor')"

EXPORT_NORMALIZED = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count,
               count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ({key_query})
                                                 WHERE COLUMNS(*) IS NOT NULL)) AS refused_rows
        FROM ({key_query})"""
    for table, key_query in {
        "inventories": "SELECT id FROM sites",
        "distributors": "SELECT id FROM sites WHERE kind = 'distributor'",
        "service_centers": CENTER_IDS,
        "roles": "FROM range(3)",
        "payroll_frequencies": "FROM range(2)",
        "employees": "SELECT id FROM employees",
        "employee_passwords": "SELECT id FROM employees WHERE password IS NOT NULL",
        "customers": "SELECT id FROM customers",
        "customer_passwords": "SELECT id FROM customers WHERE password IS NOT NULL",
        "makers": "SELECT DISTINCT maker FROM basic_services",
        "models": "SELECT DISTINCT maker, model FROM basic_services",
        "service_types": "SELECT derived_type FROM service_types",
        "cars": "SELECT license_plate_number FROM vehicles",
        "parts": "SELECT id FROM part_catalog",
        "base_basic_services": "SELECT DISTINCT name FROM basic_services",
        "labor_charges": """SELECT labor_charge_type FROM basic_services
            WHERE labor_charge_type IS NOT NULL GROUP BY labor_charge_type, labor_rate""",
        "basic_services": "SELECT name, maker, model FROM basic_services",
        "base_maintenance_services": f"""SELECT plan.maker, plan.model, derived_type
            FROM {_PLANS} WHERE plan IS NOT NULL""",
        "maintenance_services": f"""SELECT plan.maker, plan.model, derived_type, unnest(plan.tasks)
            FROM {_PLANS}""",
        "base_repair_services": "SELECT derived_type FROM service_types WHERE repair_tasks NOTNULL",
        "repair_services": "SELECT derived_type, unnest(repair_tasks) FROM service_types",
        "distributor_inventory": f"""SELECT maker, part_id, site_id FROM stock_levels
            WHERE {_IS_DISTRIBUTOR_SITE}""",
        "service_center_inventory": f"""SELECT maker, part_id, site_id FROM stock_levels
            WHERE NOT {_IS_DISTRIBUTOR_SITE}""",
        "service_history": "SELECT id FROM service_history",
        "warranty_history": "SELECT * EXCLUDE (expiration_date) FROM warranty_history",
        "order_status": "FROM range(3)",
        "orders": "SELECT id FROM part_orders",
        "notifications": "SELECT id FROM notice_history",
    }.items()
)

# Maps each parent key query to the foreign key columns that reference it.
_REFERENCES = {
    CENTER_IDS: "employees.service_center_id customers.service_center_id "
    "service_history.service_center_id",
    "SELECT id FROM sites": "stock_levels.site_id part_orders.source_id part_orders.destination_id",
    "SELECT id FROM customers": "vehicles.customer_id service_history.customer_id",
    "SELECT name FROM employees": "service_history.mechanic_name",
    "SELECT license_plate_number FROM vehicles": "service_history.license_plate_number "
    "warranty_history.license_plate_number",
    "SELECT derived_type FROM service_types": "vehicles.latest_service_type "
    "service_history.service_type",
    "SELECT id FROM part_catalog": "basic_services.part_id stock_levels.part_id "
    "warranty_history.part_id",
    "SELECT name FROM part_catalog": "part_orders.part_name",
    "SELECT maker FROM basic_services": "part_catalog.maker stock_levels.maker part_orders.maker "
    "vehicles.maker",
    "SELECT model FROM basic_services": "vehicles.model",
}

MEND_REFERENCES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, old_value,
           if(count(known) = 1, min(known), NULL) AS new_value,
           ['unmatched', 'mended', 'ambiguous'][least(count(known), 2) + 1] AS outcome, row_count
    FROM (FROM (SELECT {column} AS old_value, count(*) AS row_count FROM {table} GROUP BY ALL)
          ANTI JOIN ({parent_query}) p(known) ON known = old_value WHERE old_value IS NOT NULL)
    LEFT JOIN (SELECT DISTINCT * FROM ({parent_query})) p(known)
        ON nfc_normalize(lower(trim(known, ' '))) = nfc_normalize(lower(trim(old_value, ' ')))
    GROUP BY old_value, row_count"""
    for parent_query, foreign_keys in _REFERENCES.items()
    for table, column in (
        foreign_key.split(".") for foreign_key in foreign_keys.split()
    )
)
