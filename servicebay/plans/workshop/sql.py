"""DuckDB reference queries that the tests use to verify the output of this package's jobs."""

# Shared CTEs. `lines` includes the visit columns plus `visit`, a surrogate key for each visit row.
RECIPES_CTE = """
recipes AS (
    SELECT t.derived_type AS service_type, true AS is_repair_task, b.*
    FROM service_types t, unnest(t.repair_tasks) listed(task), basic_services b
    WHERE b.name = listed.task
    UNION ALL
    SELECT t.derived_type, false, b.*
    FROM service_types t, unnest(t.maintenance_plans) m(plan), unnest(plan.tasks) listed(task),
         basic_services b
    WHERE b.name = listed.task AND b.maker = plan.maker AND b.model = plan.model
)"""

_LINE_EXPANSION_CTE = """
lines AS (
    SELECT h.*, r.name AS task, r.is_repair_task, r.labor_charge_type, r.labor_rate,
           r.required_hours, r.part_id, r.quantity
    FROM visits h
    JOIN vehicles v USING (license_plate_number)
    JOIN recipes r ON r.service_type = h.service_type AND r.maker = v.maker AND r.model = v.model
)"""

LINES_CTES = f"""{RECIPES_CTE},
visits AS MATERIALIZED (SELECT *, row_number() OVER () AS visit FROM service_history),{_LINE_EXPANSION_CTE}"""

DEDUPLICATED_LINES_CTES = f"""{RECIPES_CTE},
visits AS MATERIALIZED (
    SELECT *, row_number() OVER () AS visit FROM (SELECT DISTINCT * FROM service_history)
),{_LINE_EXPANSION_CTE}"""

TRADING_MONTHS_CTE = """
months AS (
    SELECT DISTINCT date_trunc('month', service_date)::DATE AS month
    FROM service_history WHERE service_date IS NOT NULL
)"""

# Predicates on a service line aliased as `l`.
UNDER_ANY_WARRANTY = """EXISTS (
    FROM warranty_history w
    WHERE w.part_id = l.part_id AND l.service_date > w.service_date
      AND l.service_date <= w.expiration_date)"""

UNDER_OWN_WARRANTY = """EXISTS (
    FROM warranty_history w
    WHERE w.part_id = l.part_id AND w.license_plate_number = l.license_plate_number
      AND l.service_date > w.service_date AND l.service_date <= w.expiration_date)"""

CENTER_IDS = "(SELECT id FROM sites WHERE kind = 'center')"
REPAIR_TYPES = "(SELECT derived_type FROM service_types WHERE base_type = 'Repair')"

SERVICE_LINES = f"""
WITH {LINES_CTES}
SELECT id AS service_id, license_plate_number, service_date, service_type, task,
       labor_charge_type, required_hours, part_id, quantity
FROM lines
"""

WARRANTY_COVERAGE = f"""
WITH {LINES_CTES}
SELECT id AS service_id, license_plate_number, service_date, task, part_id,
       {UNDER_ANY_WARRANTY} AS covered_any_vehicle, {UNDER_OWN_WARRANTY} AS covered_own_vehicle
FROM lines l
"""
