"""DuckDB reference queries that the tests compare with the streaming jobs' final results."""

from servicebay.plans.fleet.sql import LAST_VISITS
from servicebay.plans.workshop.sql import LINES_CTES, RECIPES_CTE, REPAIR_TYPES
from servicebay.plans.writes import sql as writes

STREAM_BOOK_SERVICES = writes.BOOK_SERVICES
STREAM_PLACE_ORDERS = writes.PLACE_PART_ORDERS
STREAM_NOTIFICATIONS = writes.POST_NOTICES
STREAM_LATEST_SERVICE = LAST_VISITS

STREAM_DAILY_VISITS = f"""
SELECT service_center_id, service_date, count(*) AS visit_count,
       count(*) FILTER (service_type IN {REPAIR_TYPES}) AS repair_count,
       count(DISTINCT license_plate_number) AS vehicle_count
FROM (SELECT DISTINCT * FROM service_history)
WHERE service_center_id IS NOT NULL AND service_date IS NOT NULL
GROUP BY service_center_id, service_date
"""

STREAM_WEEKLY_HOURS = f"""
WITH {LINES_CTES}
SELECT service_center_id, mechanic_name, date_trunc('week', service_date)::DATE AS week_start,
       count(*) AS line_count, sum(required_hours) AS hours
FROM lines
WHERE service_center_id IS NOT NULL AND mechanic_name IS NOT NULL AND service_date IS NOT NULL
GROUP BY ALL
"""

STREAM_ORDER_FULFILMENT = f"""
WITH placed AS (SELECT DISTINCT ON (id) * FROM {writes.PLACEMENTS} ORDER BY id, request_id),
received AS (
    SELECT DISTINCT ON (id) * FROM {writes.RECEIPTS}
    WHERE actual_delivery_date IS NOT NULL ORDER BY id, request_id DESC)
SELECT id AS order_id, p.expected_delivery_date, r.actual_delivery_date,
       (r.actual_delivery_date - p.expected_delivery_date)::INTEGER AS days_late,
       CASE WHEN r.request_id IS NULL THEN 'open' WHEN p.request_id IS NULL THEN 'receipt_only'
            WHEN days_late > 0 THEN 'late' ELSE 'delivered' END AS state
FROM placed p FULL JOIN received r USING (id) WHERE id IS NOT NULL
"""

STREAM_LOW_STOCK_ALERTS = f"""
WITH {RECIPES_CTE},
stock AS (
    SELECT site_id AS service_center_id, part_id, min(current_quantity) AS units,
           max(minimum_inventory_threshold) AS threshold
    FROM stock_levels GROUP BY ALL),
levels AS (
    SELECT service_center_id, part_id, request_id, threshold,
           units - sum(quantity) OVER (PARTITION BY service_center_id, part_id ORDER BY request_id)
               AS remaining
    FROM (SELECT DISTINCT request_id, visit.* FROM write_requests WHERE kind = 'book_visit')
    JOIN vehicles USING (license_plate_number)
    JOIN recipes USING (maker, model, service_type)
    JOIN stock USING (service_center_id, part_id)
    WHERE quantity > 0)
SELECT service_center_id, part_id, min(request_id) AS request_id,
       arg_min(remaining, request_id)::BIGINT AS remaining
FROM levels l WHERE l.remaining < threshold GROUP BY ALL
"""
