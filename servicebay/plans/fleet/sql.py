"""DuckDB reference queries that the tests compare with the output of this package's jobs."""

from string import ascii_lowercase, ascii_uppercase

from servicebay.plans.billing.sql import BILLED_CTES
from servicebay.plans.workshop.sql import LINES_CTES, REPAIR_TYPES, TRADING_MONTHS_CTE
from servicebay.plans.writes.sql import VALIDATED_BOOKINGS

ISSUE_WARRANTIES = f"""
WITH {LINES_CTES}
SELECT DISTINCT license_plate_number, part_id, service_date,
       (service_date + to_months(warranty))::DATE AS expiration_date
FROM lines
ANTI JOIN warranty_history USING (license_plate_number, part_id, service_date)
JOIN part_catalog p ON p.id = part_id
WHERE warranty >= 0 AND service_date IS NOT NULL
"""

CREDIT_MISSED_WARRANTIES = f"""
WITH missed AS MATERIALIZED ({ISSUE_WARRANTIES}), {BILLED_CTES},
credits AS (
    SELECT visit, count(*) AS credited_lines, sum(parts)::BIGINT AS credit
    FROM billed l
    WHERE NOT covered AND EXISTS (
        FROM missed w
        WHERE w.part_id = l.part_id AND w.license_plate_number = l.license_plate_number
          AND l.service_date > w.service_date AND l.service_date <= w.expiration_date)
    GROUP BY visit)
SELECT id AS service_id, customer_id, license_plate_number, service_date, credited_lines, credit,
       total_cost AS old_total, total_cost - credit AS new_total
FROM bills JOIN credits USING (visit)
"""

FETCH_CUSTOMER_RECORDS = """
WITH entries AS (
    SELECT id AS customer_id, 'profile' AS entry_kind, NULL::TEXT AS license_plate_number,
           name AS detail, NULL::DATE AS entry_date, NULL::TEXT AS service_id,
           NULL::DATE AS expiration_date
    FROM customers
    UNION ALL
    SELECT customer_id, 'vehicle', license_plate_number, model, purchase_date, NULL, NULL
    FROM vehicles
    UNION ALL
    SELECT customer_id, 'visit', license_plate_number, service_type, service_date, id, NULL
    FROM (SELECT DISTINCT * FROM service_history)
    UNION ALL
    SELECT customer_id, 'warranty', license_plate_number, part_id, service_date, NULL,
           expiration_date
    FROM (SELECT DISTINCT * FROM warranty_history) JOIN vehicles USING (license_plate_number))
FROM entries WHERE customer_id IN (
    SELECT row_id FROM write_requests WHERE kind IN ('update_customer', 'delete_customer'))
"""

WARRANTY_EXPOSURE_MONTHLY = f"""
WITH {TRADING_MONTHS_CTE}
SELECT month, part_id, count(DISTINCT license_plate_number) AS vehicle_count,
       vehicle_count * any_value(price) AS exposure
FROM warranty_history
JOIN months ON service_date <= last_day(month) AND expiration_date >= month
LEFT JOIN part_catalog p ON p.id = part_id
WHERE license_plate_number IS NOT NULL AND part_id IS NOT NULL AND expiration_date >= service_date
GROUP BY month, part_id
"""

LAST_VISITS = """
SELECT license_plate_number, id AS service_id, service_date AS latest_service_date,
       service_type AS latest_service_type,
       min(service_date) OVER (PARTITION BY license_plate_number) AS first_service_date
FROM service_history
WHERE license_plate_number IS NOT NULL AND service_date IS NOT NULL AND service_type IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY license_plate_number
    ORDER BY service_date DESC, starting_time DESC NULLS LAST, id DESC NULLS LAST, service_type DESC
) = 1
"""

REFRESH_LATEST_SERVICE = f"""
SELECT license_plate_number, v.latest_service_type AS old_service_type,
       v.latest_service_date AS old_service_date, h.latest_service_type, h.latest_service_date
FROM vehicles v JOIN ({LAST_VISITS}) h USING (license_plate_number)
WHERE coalesce(v.latest_service_date < h.latest_service_date, true)
"""

REFRESH_DAILY_VISITS = f"""
SELECT service_center_id, service_date, count(*) - count(outcome) AS previous_count,
       count(outcome) AS added_count, count(*) AS visit_count,
       CASE WHEN previous_count = 0 THEN 'inserted' WHEN added_count = 0 THEN 'unchanged'
            ELSE 'updated' END AS merge_action
FROM (FROM service_history UNION ALL BY NAME FROM {VALIDATED_BOOKINGS} WHERE outcome = 'accepted')
WHERE service_center_id IS NOT NULL AND service_date IS NOT NULL
  AND license_plate_number IS NOT NULL
GROUP BY service_center_id, service_date
"""

MAINTENANCE_DUE = """
WITH thresholds AS (
    SELECT derived_type AS service_type, plan.maker AS maker, plan.model AS model,
           min(plan.mileage_threshold) AS mileage_threshold
    FROM service_types, unnest(maintenance_plans) m(plan)
    WHERE base_type = 'Maintenance' AND plan.mileage_threshold >= 0
    GROUP BY ALL)
SELECT license_plate_number, service_type, customer_id, mileage_threshold,
       last_recorded_mileage - mileage_threshold AS miles_over
FROM vehicles
JOIN thresholds USING (maker, model)
ANTI JOIN service_history USING (license_plate_number, service_type)
WHERE last_recorded_mileage >= mileage_threshold
"""

REPEAT_REPAIRS = f"""
SELECT license_plate_number, service_type, h.service_date, max(e.service_date) AS previous_date,
       (h.service_date - previous_date)::INTEGER AS days_between
FROM service_history h JOIN service_history e USING (license_plate_number, service_type)
WHERE service_type IN {REPAIR_TYPES}
  AND e.service_date < h.service_date AND e.service_date >= h.service_date - INTERVAL 1 MONTH
GROUP BY 1, 2, 3
"""

DUPLICATE_CUSTOMER_GROUPS = f"""
WITH RECURSIVE contacts AS (
    SELECT id, translate(trim(email_address, ' '), '{ascii_uppercase}', '{ascii_lowercase}') AS key
    FROM customers WHERE key LIKE '_%@%_'
    UNION ALL
    SELECT id, regexp_replace(phone_number, '[^0-9]', '', 'g') AS key
    FROM customers WHERE length(key) = 10),
reached (customer_id, other) AS (
    SELECT id, id FROM customers
    UNION
    SELECT customer_id, b.id
    FROM reached JOIN contacts a ON a.id = other JOIN contacts b USING (key))
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
"""

MERGE_DUPLICATE_CUSTOMERS = f"""
SELECT group_id AS id, min_by(COLUMNS('name|address|phone_number|service_center_id'), c.id),
       count(*) AS account_count,
       sum((SELECT count(*) FROM vehicles WHERE customer_id = c.id))::BIGINT AS vehicle_count,
       sum((SELECT count(*) FROM service_history WHERE customer_id = c.id))::BIGINT AS visit_count
FROM customers c JOIN ({DUPLICATE_CUSTOMER_GROUPS}) ON customer_id = c.id GROUP BY group_id
"""
