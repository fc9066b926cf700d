"""DuckDB reference queries that the tests use to verify the output of this package's jobs."""

from servicebay.plans.workshop.sql import CENTER_IDS, DEDUPLICATED_LINES_CTES

DISTINCT_ORDERS = "(SELECT DISTINCT * FROM part_orders)"

DELIVERY_DATE_AUDIT = f"""
WITH windowed AS (
    SELECT o.*, min(delivery_window) AS delivery_window
    FROM {DISTINCT_ORDERS} o
    JOIN part_catalog p ON p.maker = o.maker AND p.name = part_name
    JOIN stock_levels s ON s.site_id = source_id AND s.part_id = p.id
    WHERE s.delivery_window >= 0 AND order_placement_date IS NOT NULL
    GROUP BY ALL)
SELECT id, source_id, order_placement_date, expected_delivery_date, delivery_window,
       order_placement_date + coalesce(
           [n FOR n IN range(1, 2 * delivery_window + 3)
              IF isodow(order_placement_date + n::INTEGER) <= 5][delivery_window], 0)::INTEGER
           AS due_date
FROM windowed WHERE expected_delivery_date IS DISTINCT FROM due_date
"""

LATE_DELIVERY_NOTICES = f"""
SELECT id AS order_id, destination_id AS service_center_id, actual_delivery_date AS starting_date,
       source_id,
       len([n FOR n IN range(actual_delivery_date - expected_delivery_date)
              IF isodow(actual_delivery_date - n::INTEGER) <= 5])::INTEGER AS business_days_late,
       concat('Order ', id || ' ', 'for ', quantity || ' x ',
              coalesce(part_name, 'an unnamed part'), ' from ' || source_id,
              ' arrived ', business_days_late, ' business day(s) late.') AS order_message
FROM {DISTINCT_ORDERS} WHERE destination_id IN {CENTER_IDS} AND business_days_late >= 1
"""

REORDER_LIST = f"""
WITH stock AS (
    SELECT site_id, part_id, p.maker, p.name, min(current_quantity) AS current_quantity,
           max(minimum_inventory_threshold) AS threshold, max(minimum_order_quantity) AS minimum
    FROM stock_levels JOIN part_catalog p ON p.id = part_id
    WHERE site_id IN {CENTER_IDS} GROUP BY ALL),
expected AS (
    SELECT *, (SELECT coalesce(sum(quantity), 0) FROM {DISTINCT_ORDERS} o
               WHERE destination_id = s.site_id AND o.maker = s.maker AND part_name = s.name
                 AND quantity > 0 AND order_status IN ('Pending', 'Delayed')
                 AND actual_delivery_date IS NULL)::BIGINT AS on_order
    FROM stock s)
SELECT site_id AS service_center_id, part_id, current_quantity, on_order,
       threshold - on_order - current_quantity AS shortfall,
       greatest(shortfall, minimum) AS order_quantity,
       (SELECT d.site_id FROM stock_levels d JOIN sites ON id = d.site_id
        WHERE kind = 'distributor' AND d.part_id = e.part_id AND delivery_window >= 0
        ORDER BY delivery_window, d.site_id LIMIT 1) AS distributor_id
FROM expected e WHERE shortfall > 0
"""

STOCK_MOVEMENTS = f"""
WITH {DEDUPLICATED_LINES_CTES},
movements (service_center_id, maker, part_name, moved_on, received, shipped, used) AS (
    SELECT destination_id, maker, part_name, actual_delivery_date, quantity, 0, 0 FROM {DISTINCT_ORDERS}
    UNION ALL
    SELECT source_id, maker, part_name, actual_delivery_date, 0, quantity, 0 FROM {DISTINCT_ORDERS}
    UNION ALL
    SELECT service_center_id, maker, name, service_date, 0, 0, quantity
    FROM lines JOIN part_catalog p ON p.id = part_id),
monthly AS (
    SELECT service_center_id, maker, part_name, date_trunc('month', moved_on)::DATE AS month,
           sum(received)::BIGINT AS received, sum(shipped)::BIGINT AS shipped,
           sum(used)::BIGINT AS used
    FROM movements m
    WHERE m.received + m.shipped + m.used > 0 AND service_center_id IN {CENTER_IDS}
      AND maker IS NOT NULL AND part_name IS NOT NULL AND moved_on IS NOT NULL
    GROUP BY ALL)
SELECT *, (sum(received - shipped - used) OVER (
    PARTITION BY service_center_id, maker, part_name ORDER BY month))::BIGINT AS running_net
FROM monthly
"""

SUPPLIER_SCORECARD = f"""
WITH timed AS (
    SELECT *, actual_delivery_date - order_placement_date AS lead_days,
           lead_days >= 0 AND expected_delivery_date IS NOT NULL AS measured
    FROM {DISTINCT_ORDERS})
SELECT source_id, kind, count(*) AS order_count,
       count(*) - count(actual_delivery_date) AS open_orders,
       count(*) FILTER (measured) AS measured_orders,
       avg((actual_delivery_date <= expected_delivery_date)::INTEGER) FILTER (measured)
           AS on_time_share,
       avg(lead_days) FILTER (measured) AS mean_lead_days,
       list_sort(list(lead_days) FILTER (measured))[(9 * measured_orders + 9) // 10]::INTEGER
           AS p90_lead_days
FROM timed JOIN sites s ON s.id = source_id GROUP BY source_id, kind
"""

SUPPLY_ROUTES = f"""
WITH RECURSIVE lanes AS (
    SELECT source_id, destination_id,
           list_sort(list(actual_delivery_date - order_placement_date))[(count(*) + 1) // 2] AS days
    FROM {DISTINCT_ORDERS}
    WHERE actual_delivery_date >= order_placement_date AND source_id <> destination_id
      AND destination_id IN {CENTER_IDS}
    GROUP BY ALL),
routes (site_id, route) USING KEY (site_id) AS (
    SELECT id, {{total_days: 0::BIGINT, hops: 0, distributor_id: id}}
    FROM sites WHERE kind = 'distributor'
    UNION ALL
    SELECT destination_id,
           min({{total_days: r.route.total_days + days, hops: r.route.hops + 1,
                distributor_id: r.route.distributor_id}}) AS found
    FROM routes r JOIN lanes ON source_id = r.site_id
    LEFT JOIN recurring.routes known ON known.site_id = destination_id
    GROUP BY destination_id HAVING min(known.route) IS NULL OR found < min(known.route))
SELECT id AS service_center_id, route.distributor_id, route.total_days, route.hops
FROM {CENTER_IDS} LEFT JOIN routes ON site_id = id
"""
