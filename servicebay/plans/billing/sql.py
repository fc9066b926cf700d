"""DuckDB reference queries that the tests compare against this package's job outputs."""

from servicebay.functions.sql import END_TIME
from servicebay.plans.workshop.sql import (
    LINES_CTES,
    DEDUPLICATED_LINES_CTES,
    TRADING_MONTHS_CTE,
    UNDER_ANY_WARRANTY,
    UNDER_OWN_WARRANTY,
)


def _build_priced_ctes(coverage_predicate: str) -> str:
    return f"""{LINES_CTES},
    priced AS (
        SELECT *, labor_rate * required_hours + price::BIGINT * quantity * if(covered, 0, 1)
                  AS line_cost
        FROM (SELECT l.*, p.name AS part_name, p.price, {coverage_predicate} AS covered
              FROM lines l JOIN part_catalog p ON p.id = l.part_id
              WHERE labor_charge_type IS NOT NULL))"""


PRICED_CTES = _build_priced_ctes(UNDER_ANY_WARRANTY)

BILLED_CTES = f"""{DEDUPLICATED_LINES_CTES},
billed AS (
    SELECT l.*, labor_rate * required_hours AS labor, price::BIGINT * quantity AS parts,
           {UNDER_OWN_WARRANTY} AS covered
    FROM lines l JOIN part_catalog p ON p.id = l.part_id
    WHERE labor_charge_type IS NOT NULL AND labor IS NOT NULL AND parts IS NOT NULL
),
bills AS (
    SELECT h.*, coalesce(sum(required_hours), 0) AS total_hours,
           coalesce(sum(labor), 0) AS labor_cost,
           coalesce(sum(parts) FILTER (NOT covered), 0)::BIGINT AS parts_cost,
           coalesce(sum(parts) FILTER (covered), 0)::BIGINT AS waived_cost,
           coalesce(sum(labor + if(covered, 0, parts)), 0) AS total_cost,
           count(labor) AS line_count
    FROM visits h LEFT JOIN billed b ON b.visit = h.visit
    GROUP BY ALL
)"""

PRICED_LINES = f"""
WITH {PRICED_CTES}
SELECT id AS service_id, service_date, task, part_name, price, quantity, required_hours, covered,
       line_cost
FROM priced
"""

VISIT_TOTALS = f"""
WITH {PRICED_CTES},
totals AS (
    SELECT visit, count(*) AS n, sum(required_hours) AS total_hours, sum(line_cost) AS total_cost
    FROM priced GROUP BY visit)
SELECT id AS service_id, license_plate_number, service_date, starting_time,
       {END_TIME.format(time="starting_time", hours="total_hours")} AS end_time,
       coalesce(n, 0) AS line_count, total_hours, total_cost
FROM visits LEFT JOIN totals USING (visit)
"""


def _build_itemized_invoice_query(coverage_predicate: str, group_key: str) -> str:
    return f"""
    WITH {_build_priced_ctes(coverage_predicate)},
    latest AS (
        FROM visits WHERE customer_id IS NOT NULL AND service_date <= DATE '2016-11-05'
        QUALIFY rank() OVER (PARTITION BY customer_id ORDER BY service_date DESC) = 1),
    pooled AS (
        SELECT {group_key}, sum(required_hours) AS task_hours, sum(line_cost) AS total_service_cost,
               list(part_name ORDER BY part_name, price, quantity) AS used_part_names,
               list(price ORDER BY part_name, price, quantity) AS used_part_costs,
               list(quantity ORDER BY part_name, price, quantity) AS used_part_units
        FROM priced SEMI JOIN latest USING (visit) GROUP BY {group_key})
    SELECT customer_id, id AS service_id, service_date, starting_time,
           {END_TIME.format(time="starting_time", hours="task_hours")} AS end_time,
           license_plate_number,
           coalesce(base_type, '') || ' ' || coalesce(latest.service_type, '') AS service_type,
           mechanic_name, used_part_names, used_part_costs, used_part_units, total_service_cost
    FROM latest
    LEFT JOIN pooled USING ({group_key})
    LEFT JOIN service_types ON derived_type = latest.service_type"""


INVOICE_ITEMIZED = _build_itemized_invoice_query(UNDER_ANY_WARRANTY, "customer_id")
INVOICE_PER_VISIT = _build_itemized_invoice_query(UNDER_OWN_WARRANTY, "visit")

INVOICE = f"""
SELECT * EXCLUDE (used_part_names, used_part_costs, used_part_units) FROM ({INVOICE_ITEMIZED})
"""

BILL_ALL_VISITS = f"""
WITH {BILLED_CTES}
SELECT id AS service_id, customer_id, service_center_id, license_plate_number, service_date,
       total_hours, labor_cost, parts_cost, waived_cost, total_cost
FROM bills
"""

BILL_FIRST_TIME_SERVICES = f"""
WITH {BILLED_CTES},
first_times AS (
    FROM billed
    QUALIFY service_date = min(service_date) OVER (PARTITION BY license_plate_number, task)),
discounts AS (SELECT visit, sum(labor) AS discount FROM first_times GROUP BY visit)
SELECT id AS service_id, license_plate_number, service_date, total_cost AS base_cost,
       coalesce(discount, 0) AS first_time_discount,
       coalesce(t.diagnostic_fee, 0) AS diagnostic_fee,
       total_cost - coalesce(discount, 0) + coalesce(t.diagnostic_fee, 0) AS total_due
FROM bills
LEFT JOIN discounts USING (visit)
LEFT JOIN service_types t ON derived_type = service_type AND base_type = 'Repair'
"""

REVENUE_ROLLUP = f"""
WITH {BILLED_CTES}
SELECT CASE grouping(service_center_id, month)
           WHEN 0 THEN 'center_month' WHEN 1 THEN 'center' WHEN 2 THEN 'month' ELSE 'all'
       END AS level,
       service_center_id, month, count(*) AS visit_count,
       count(DISTINCT customer_id) AS customer_count, coalesce(sum(labor_cost), 0) AS labor_cost,
       coalesce(sum(parts_cost), 0)::BIGINT AS parts_cost,
       coalesce(sum(waived_cost), 0)::BIGINT AS waived_cost, coalesce(sum(total_cost), 0) AS revenue
FROM (SELECT *, date_trunc('month', service_date)::DATE AS month FROM bills)
GROUP BY CUBE (service_center_id, month)
"""

MONTHLY_PAYROLL = f"""
WITH {DEDUPLICATED_LINES_CTES}, {TRADING_MONTHS_CTE},
worked AS (
    SELECT e.id AS employee_id, month, compensation, payroll_frequency,
           coalesce(sum(required_hours), 0) AS hours
    FROM employees e
    JOIN months ON coalesce(month >= date_trunc('month', starting_date), true)
    LEFT JOIN lines l ON mechanic_name = e.name AND l.service_center_id = e.service_center_id
                     AND date_trunc('month', service_date) = month
    GROUP BY ALL)
SELECT employee_id, month, hours,
       CASE payroll_frequency WHEN 'monthly' THEN compensation WHEN 'hourly'
            THEN compensation * hours END AS pay
FROM worked
"""
