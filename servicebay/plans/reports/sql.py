"""DuckDB reference queries that the tests use to verify the output of this package's jobs."""

from servicebay.plans.billing.sql import INVOICE, INVOICE_ITEMIZED
from servicebay.plans.workshop.sql import (
    CENTER_IDS,
    LINES_CTES,
    DEDUPLICATED_LINES_CTES,
    REPAIR_TYPES,
    UNDER_OWN_WARRANTY,
)

CUSTOMERS_MISSING_SERVICE = """
SELECT c.id AS customer_id, c.name
FROM vehicles v JOIN customers c ON c.id = v.customer_id
WHERE v.license_plate_number <> ALL (
    SELECT h.license_plate_number FROM service_history h WHERE h.service_type = 'A')
"""

CUSTOMERS_UNSERVICED = """
SELECT c.id AS customer_id, c.name
FROM vehicles v JOIN customers c ON c.id = v.customer_id AND v.latest_service_type = ''
"""

CUSTOMERS_NEVER_SERVICED = """
SELECT c.id AS customer_id, c.name, count(*) AS vehicle_count
FROM vehicles v JOIN customers c ON c.id = v.customer_id
GROUP BY ALL HAVING count(*) = count(*) FILTER (latest_service_type = '')
"""

MECHANIC_HOURS = f"""{LINES_CTES},
totals AS (
    SELECT service_center_id, mechanic_name AS name, sum(required_hours) AS total_service_hours,
           max(sum(required_hours)) OVER (PARTITION BY service_center_id) AS record
    FROM lines GROUP BY service_center_id, mechanic_name
)"""

TOP_MECHANICS = f"""
WITH {MECHANIC_HOURS}
SELECT t.* EXCLUDE (record) FROM totals t SEMI JOIN totals o ON t.total_service_hours = o.record
"""

TOP_MECHANICS_OWN_CENTER = f"""
WITH {MECHANIC_HOURS} SELECT * EXCLUDE (record) FROM totals WHERE total_service_hours = record
"""

AVG_DAILY_VISITS = """
SELECT service_center_id,
       count(license_plate_number) / count(DISTINCT [service_date]) AS average_daily_car_count
FROM service_history GROUP BY ALL
"""

AVG_WEEKLY_HOURS = f"""
WITH {LINES_CTES}
SELECT mechanic_name,
       sum(required_hours)
           / count(DISTINCT [yearweek(service_date)]) FILTER (required_hours IS NOT NULL)
           AS average_weekly_service_hours
FROM lines GROUP BY ALL
"""

MOST_USED_PARTS = f"""
WITH {LINES_CTES}
SELECT service_center_id, p.name AS part_name, p.maker, count(p.name) AS highest_car_count
FROM lines JOIN part_catalog p ON p.id = part_id
WHERE service_center_id IS NOT NULL
GROUP BY 1, 2, 3
QUALIFY rank() OVER (PARTITION BY service_center_id ORDER BY highest_car_count DESC) = 1
"""

BEST_STOCK_SOURCE = f"""
SELECT site_id AS service_center_id, p.name AS part_name, p.maker, delivery_window, current_quantity
FROM stock_levels JOIN part_catalog p ON p.id = part_id
WHERE site_id IN {CENTER_IDS} AND p.name IS NOT NULL AND delivery_window IS NOT NULL
QUALIFY rank() OVER (PARTITION BY p.name ORDER BY delivery_window, current_quantity DESC) = 1
    AND current_quantity IS NOT NULL
"""

FASTEST_DISTRIBUTORS = """
SELECT DISTINCT part_id, site_id AS distributor_id, p.name AS part_name, p.maker,
       s.name AS distributor_name, delivery_window,
       count(DISTINCT site_id) OVER (PARTITION BY part_id) AS distributor_count
FROM stock_levels JOIN part_catalog p ON p.id = part_id JOIN sites s ON s.id = site_id
WHERE kind = 'distributor' AND delivery_window >= 0
QUALIFY delivery_window = min(delivery_window) OVER (PARTITION BY part_id)
"""

INVENTORY_LEVELS = f"""
SELECT site_id AS service_center_id, p.maker, p.name, current_quantity,
       minimum_inventory_threshold, minimum_order_quantity
FROM stock_levels JOIN part_catalog p ON p.id = part_id
WHERE site_id IN {CENTER_IDS}
"""

MOST_REPAIRED_MODELS = f"""
SELECT maker, model, count(model) AS highest_car_count
FROM service_history JOIN vehicles USING (license_plate_number)
WHERE service_type IN {REPAIR_TYPES}
GROUP BY 1, 2
QUALIFY rank() OVER (ORDER BY highest_car_count DESC) = 1
"""

AVG_MILEAGE_BY_SERVICE = """
SELECT latest_service_type, avg(last_recorded_mileage) AS average_recorded_mileage
FROM service_history JOIN vehicles USING (license_plate_number)
WHERE service_type = latest_service_type GROUP BY ALL
"""

AVG_MILEAGE_BY_CENTER = """
SELECT service_center_id, latest_service_type,
       avg(last_recorded_mileage) AS average_recorded_mileage
FROM service_history JOIN vehicles USING (license_plate_number)
WHERE service_type = latest_service_type GROUP BY ALL
"""

WARRANTIED_REPAIRS = f"""
WITH {LINES_CTES}
SELECT DISTINCT license_plate_number, service_date, part_id
FROM lines JOIN warranty_history USING (license_plate_number, service_date, part_id)
WHERE is_repair_task AND service_type IN {REPAIR_TYPES}
  AND service_date < DATE '2016-11-06' AND expiration_date >= DATE '2016-10-06'
"""

WARRANTIED_REPAIRS_MONTHLY = f"""
WITH {DEDUPLICATED_LINES_CTES},
warrantied AS (SELECT DISTINCT visit FROM lines l WHERE {UNDER_OWN_WARRANTY})
SELECT service_center_id, date_trunc('month', service_date)::DATE AS month,
       count(*) AS repair_visits, count(w.visit) AS warrantied_visits
FROM visits h LEFT JOIN warrantied w ON w.visit = h.visit
WHERE service_date IS NOT NULL AND service_type IN {REPAIR_TYPES}
GROUP BY ALL
"""

PUBLISH_REPORTS = " UNION ALL ".join(
    f"""SELECT '{report}' AS report, (SELECT count(*) FROM ({query})) AS row_count,
               (SELECT count(*) FROM (DESCRIBE {query}))::INTEGER AS column_count"""
    for report, query in {
        "customers_missing_service": CUSTOMERS_MISSING_SERVICE,
        "customers_unserviced": CUSTOMERS_UNSERVICED,
        "most_used_parts": MOST_USED_PARTS,
        "most_repaired_models": MOST_REPAIRED_MODELS,
        "best_stock_source": BEST_STOCK_SOURCE,
        "top_mechanics": TOP_MECHANICS,
        "invoice": INVOICE,
        "invoice_itemized": INVOICE_ITEMIZED,
        "avg_daily_visits": AVG_DAILY_VISITS,
        "avg_weekly_hours": AVG_WEEKLY_HOURS,
        "avg_mileage_by_service": AVG_MILEAGE_BY_SERVICE,
        "avg_mileage_by_center": AVG_MILEAGE_BY_CENTER,
        "inventory_levels": INVENTORY_LEVELS,
        "warrantied_repairs": WARRANTIED_REPAIRS,
    }.items()
)
