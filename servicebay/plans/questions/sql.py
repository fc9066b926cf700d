"""DuckDB reference queries that the tests use to verify the output of this package's jobs."""

from servicebay.functions.sql import END_TIME, PARSED_DATE, PARSED_TIME
from servicebay.plans.quality.sql import INVALID_EMAIL, INVALID_PHONE
from servicebay.plans.workshop.sql import (
    CENTER_IDS,
    DEDUPLICATED_LINES_CTES,
    RECIPES_CTE,
    REPAIR_TYPES,
)

BOOKINGS = f"""(
    SELECT DISTINCT request_id, sent_at, visit.license_plate_number, visit.service_type,
           {PARSED_DATE.format(text="visit.service_date")} AS service_date,
           {PARSED_TIME.format(text="visit.starting_time")} AS starting_time
    FROM write_requests WHERE kind = 'book_visit')"""

VISIT_LOG = "FROM service_history"

VISITS_WITH_VEHICLE = """
SELECT id, service_date, license_plate_number, maker, model, manufacture_year
FROM service_history JOIN vehicles USING (license_plate_number)
"""

VISIT_LABELS = """
SELECT id, coalesce(base_type, '') || ' ' || coalesce(service_type, '') AS label
FROM service_history LEFT JOIN service_types ON derived_type = service_type
"""

LAST_VISITS_AS_OF = """
SELECT license_plate_number, service_date, id, service_type FROM service_history
WHERE license_plate_number IS NOT NULL AND service_date <= DATE '2016-11-05'
QUALIFY rank() OVER (PARTITION BY license_plate_number ORDER BY service_date DESC) = 1
"""

VISITS_BY_TYPE = """
SELECT service_type, count(*) AS visits, count(license_plate_number) AS with_vehicle,
       count(mechanic_name) AS with_mechanic
FROM service_history GROUP BY ALL
"""

WEEKLY_VISITS = """
SELECT service_center_id, service_date - (isodow(service_date) - 1)::INTEGER AS week_start,
       count(*) AS visits
FROM service_history GROUP BY ALL
"""

MONTH_ON_MONTH_VISITS = """
SELECT service_center_id,
       count(*) FILTER (service_date BETWEEN '2016-10-06' AND '2016-11-05') AS last_month,
       count(*) FILTER (service_date BETWEEN '2016-09-06' AND '2016-10-05') AS month_before,
       count(*) AS all_time
FROM service_history GROUP BY ALL
"""

CUSTOMER_LIFETIMES = """
SELECT customer_id, min(service_date) AS first_visit, max(service_date) AS last_visit
FROM service_history GROUP BY ALL
"""

BUSIEST_DAYS = """
SELECT service_date, count(*) AS visits FROM service_history WHERE service_date IS NOT NULL
GROUP BY service_date QUALIFY rank() OVER (ORDER BY visits DESC) = 1
"""

BEST_CUSTOMERS = """
SELECT service_center_id, customer_id, count(*) AS visits
FROM service_history WHERE customer_id IS NOT NULL
GROUP BY 1, 2 QUALIFY rank() OVER (PARTITION BY service_center_id ORDER BY visits DESC) = 1
"""

CENTER_SHARES = f"""
SELECT service_center_id, count(*) AS visits, visits / sum(visits) OVER () AS share,
       visits / avg(visits) OVER () AS versus_average
FROM service_history WHERE service_center_id IN {CENTER_IDS} GROUP BY service_center_id
"""

BOOKING_LEAD_TIMES = f"""
SELECT (service_date - sent_at::DATE)::INTEGER AS days_ahead, count(*) AS bookings
FROM {BOOKINGS} GROUP BY ALL
"""

REQUESTED_START_TIMES = (
    f"SELECT starting_time, count(*) AS bookings FROM {BOOKINGS} GROUP BY ALL"
)

PICKUP_TIMES = f"""
WITH {RECIPES_CTE}
SELECT request_id, starting_time, sum(required_hours) AS hours,
       {END_TIME.format(time="starting_time", hours="sum(required_hours)")} AS pickup_time
FROM {BOOKINGS}
JOIN vehicles USING (license_plate_number) JOIN recipes USING (maker, model, service_type)
GROUP BY request_id, starting_time
"""

UNSERVICED_VEHICLES = """
SELECT license_plate_number, maker, model, purchase_date FROM vehicles
WHERE length(latest_service_type) = 0
"""

REPAIRED_VEHICLES = f"""
SELECT license_plate_number, maker, model FROM vehicles v
WHERE EXISTS (FROM service_history h WHERE h.license_plate_number = v.license_plate_number
              AND service_type IN {REPAIR_TYPES})
"""

REPAIR_RECORDS = f"""
SELECT license_plate_number, list(service_type ORDER BY service_type) AS repairs,
       list(visits ORDER BY service_type) AS visit_counts,
       list(last_date ORDER BY service_type) AS last_dates
FROM (SELECT license_plate_number, service_type, count(*) AS visits, max(service_date) AS last_date
      FROM service_history WHERE service_type IN {REPAIR_TYPES} GROUP BY ALL)
GROUP BY ALL
"""

HIGH_MILEAGE_VEHICLES = """
SELECT license_plate_number, maker, model, last_recorded_mileage FROM vehicles
QUALIFY last_recorded_mileage > avg(last_recorded_mileage) OVER ()
"""

VETERAN_VEHICLES = """
SELECT license_plate_number, maker, model, manufacture_year, last_recorded_mileage
FROM vehicles WHERE manufacture_year >= 1886
QUALIFY rank() OVER (PARTITION BY maker ORDER BY manufacture_year, last_recorded_mileage DESC) = 1
    AND last_recorded_mileage IS NOT NULL
"""

VEHICLE_OWNERS = """
SELECT license_plate_number, customer_id,
       (SELECT c.name FROM customers c WHERE c.id = customer_id) AS name,
       (SELECT c.phone_number FROM customers c WHERE c.id = customer_id) AS phone_number
FROM vehicles
"""

VEHICLE_WARRANTY_STATUS = """
SELECT license_plate_number, maker, model,
       EXISTS (FROM warranty_history w WHERE w.license_plate_number = v.license_plate_number)
           AS has_warranty
FROM vehicles v
"""

VISITS_UNDER_WARRANTY = """
SELECT id, h.license_plate_number, h.service_date
FROM service_history h SEMI JOIN warranty_history w
  ON w.license_plate_number = h.license_plate_number
 AND h.service_date > w.service_date AND h.service_date <= expiration_date
"""

RUNNING_WARRANTIES = """
SELECT w.*, customer_id FROM warranty_history w JOIN vehicles USING (license_plate_number)
WHERE service_date < DATE '2016-11-06' AND expiration_date >= DATE '2016-10-06'
"""

WARRANTY_TERMS = """
SELECT w.*, (service_date + to_months(warranty))::DATE AS expiry_by_term
FROM warranty_history w JOIN part_catalog ON id = part_id
"""

WARRANTY_REMINDERS = """
SELECT *, (expiration_date - INTERVAL 1 MONTH)::DATE AS remind_on
FROM warranty_history WHERE remind_on > service_date
"""

LOW_STOCK = """
SELECT site_id, part_id, current_quantity, minimum_inventory_threshold FROM stock_levels
WHERE current_quantity <= greatest(minimum_inventory_threshold, 0)
"""

DELIVERABLE_STOCK = """
SELECT site_id, part_id, delivery_window FROM stock_levels WHERE delivery_window IS NOT NULL
"""

STOCK_VALUES = f"""
SELECT site_id AS service_center_id, part_id, price::BIGINT * current_quantity AS value,
       (value - price::BIGINT * minimum_inventory_threshold)
           * (current_quantity > minimum_inventory_threshold)::INTEGER AS surplus_value
FROM stock_levels JOIN part_catalog ON id = part_id WHERE site_id IN {CENTER_IDS}
"""

ORDER_BOOK = """
SELECT id AS order_id, part_name, quantity AS units,
       (expected_delivery_date - order_placement_date)::INTEGER AS promised_days,
       (actual_delivery_date - order_placement_date)::INTEGER AS actual_days
FROM part_orders
"""

ORDER_TOTALS = """
SELECT count(*) AS orders, sum(quantity)::BIGINT AS units, max(order_placement_date) AS last_placed
FROM (SELECT DISTINCT * FROM part_orders)
"""

UNITS_ORDERED = """
SELECT maker, part_name, sum(quantity)::BIGINT AS units
FROM (SELECT DISTINCT * FROM part_orders) GROUP BY ALL
"""

AVG_ORDER_SIZE = """
SELECT destination_id, sum(quantity) / count(quantity) AS average_units
FROM part_orders GROUP BY ALL
"""

AVG_MONTHLY_ORDERS = """
SELECT source_id, count(*) / count(DISTINCT [last_day(order_placement_date)]) AS average_orders
FROM part_orders GROUP BY ALL
"""

MONTHLY_LATE_SHARE = """
SELECT date_trunc('month', order_placement_date)::DATE AS month,
       avg((actual_delivery_date > expected_delivery_date)::INTEGER) AS late_share
FROM part_orders GROUP BY ALL
"""

ORDER_PRICES = """
SELECT o.id, p.id AS part_id, quantity, price
FROM part_orders o JOIN part_catalog p ON p.maker = o.maker AND p.name = part_name
"""

CENTER_TRANSFERS = """
SELECT o.id, a.name AS sender, b.name AS receiver, part_name, quantity
FROM part_orders o
JOIN sites a ON a.id = source_id AND a.kind = 'center'
JOIN sites b ON b.id = destination_id AND b.kind = 'center'
"""

TRADING_PARTNERS = "SELECT source_id, destination_id FROM part_orders GROUP BY ALL"

ACTIVE_SOURCES = (
    "SELECT id, kind, name FROM sites WHERE id IN (SELECT source_id FROM part_orders)"
)

DEAD_STOCK = """
SELECT site_id, part_id, current_quantity FROM stock_levels
WHERE part_id NOT IN (SELECT b.part_id FROM basic_services b WHERE b.part_id IS NOT NULL)
"""

ORDER_REMINDERS = """
SELECT source_id,
       format('Order {} for {} x {} is due on {}.', coalesce(id, '?'),
              coalesce(quantity::TEXT, '?'), coalesce(part_name, '?'),
              coalesce(expected_delivery_date::TEXT, '?')) AS reminder
FROM part_orders WHERE actual_delivery_date IS NULL
"""

CONTACT_DIRECTORY = """
SELECT 'employee' AS relation, name, email_address, phone_number, service_center_id FROM employees
UNION ALL
SELECT 'customer', name, email_address, phone_number, service_center_id FROM customers
"""

CUSTOMER_CHANNELS = f"""
SELECT id, NOT ({INVALID_EMAIL}) AS by_email, NOT ({INVALID_PHONE}) AS by_phone,
       list_bool_or([contains(lower(email_address), lower(word))
                     FOR word IN regexp_extract_all(name, '[A-Za-z]{{3,}}')]) AS email_is_personal
FROM customers
"""

UNREACHABLE_CUSTOMERS = """
SELECT id, name, address FROM customers WHERE coalesce(email_address, phone_number) IS NULL
"""

IDLE_CUSTOMERS = """
SELECT id, name, service_center_id FROM customers c
WHERE NOT EXISTS (FROM service_history h WHERE h.customer_id = c.id)
"""

PAY_BANDS = """
SELECT id, role, CASE
    WHEN compensation >= 0 AND payroll_frequency = 'monthly' THEN 'salaried'
    WHEN compensation >= 40 AND payroll_frequency = 'hourly' THEN 'senior'
    WHEN compensation >= 0 AND payroll_frequency = 'hourly' THEN 'junior'
    ELSE 'unknown' END AS pay_band
FROM employees
"""

TIMESHEETS = f"""
WITH {DEDUPLICATED_LINES_CTES}
SELECT service_center_id, mechanic_name, service_date, trunc(sum(required_hours))::BIGINT AS hours,
       sum(required_hours) * 60 - hours * 60 AS minutes
FROM lines GROUP BY 1, 2, 3
"""
