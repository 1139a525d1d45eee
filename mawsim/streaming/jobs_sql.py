"""Reference SQL (DuckDB dialect) for the landing job."""

# After runs up to 2026-02-01 00:00 UTC: one row per lower-cased order id that had arrived by then.
ORDER_LANDING_CATCH_UP_SQL = """
SELECT DISTINCT ON (lower(order_id))
       lower(order_id) AS order_id, customer_id, order_date, total_amount, discount_amount, shipping_cost,
       payment_status, order_status, acquisition_channel, created_at
FROM shop_orders
WHERE created_at <= TIMESTAMPTZ '2026-02-01 00:00:00+00'
"""

# One record per UTC order day: its label (as for day labels) and its sorted distinct order ids.
BRONZE_DAILY_MANIFEST_SQL = """
WITH days AS (
    SELECT CAST(timezone('UTC', order_date) AS DATE) AS date, list(DISTINCT lower(order_id)) AS ids
    FROM shop_orders GROUP BY 1
),
leveled AS (
    SELECT *, CASE WHEN contains(s, 'pre-eid') THEN 1
                   WHEN contains(s, 'eid') OR contains(s, 'ramadan') THEN 2
                   WHEN contains(s, 'black') THEN 3
                   WHEN contains(s, 'nikah') THEN 4 END AS level
    FROM (SELECT *, lower(event_name || ' ' || event_type) AS s FROM calendar_events)
)
SELECT d.date, x.event_name AS event, list_sort(d.ids) AS order_ids, CAST(len(d.ids) AS BIGINT) AS count
FROM days d
LEFT JOIN LATERAL (
    SELECT e.event_name FROM leveled e
    WHERE e.level IS NOT NULL AND d.date BETWEEN e.start_date AND e.end_date
    ORDER BY e.level, e.end_date - e.start_date, e.start_date DESC, lower(e.calendar_event_id)
    LIMIT 1
) x ON true
"""

LIVE_STOCK_LEVELS_SQL = """
WITH orders AS (SELECT DISTINCT ON (lower(order_id)) lower(order_id) AS order_id, created_at, lower(order_status) AS status FROM shop_orders),
lines AS (SELECT DISTINCT ON (lower(order_item_id)) lower(order_id) AS order_id, lower(product_id) AS product_id, quantity FROM order_lines),
stock AS (
    SELECT DISTINCT ON (lower(product_id)) lower(product_id) AS product_id, stock_quantity, reorder_threshold, last_updated
    FROM stock_levels ORDER BY lower(product_id), last_updated DESC, lower(inventory_id) DESC
),
sold AS (
    SELECT s.product_id, sum(l.quantity) AS units
    FROM lines l JOIN orders o USING (order_id) JOIN stock s USING (product_id)
    WHERE o.status <> 'cancelled' AND o.created_at > s.last_updated GROUP BY s.product_id
)
SELECT s.product_id, s.stock_quantity, CAST(coalesce(units, 0) AS BIGINT) AS ordered_since,
       CAST(s.stock_quantity - coalesce(units, 0) AS BIGINT) AS available, s.reorder_threshold,
       s.stock_quantity - coalesce(units, 0) <= s.reorder_threshold AS reorder
FROM stock s LEFT JOIN sold USING (product_id)
"""
