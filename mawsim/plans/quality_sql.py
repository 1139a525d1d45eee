"""Reference SQL (DuckDB dialect) for the data-quality and run-log jobs."""

from mawsim.plans.warehouse_sql import STAGED_CTES

NULL_KEY_VIOLATIONS_SQL = """
SELECT * FROM (
    SELECT 'shop_customers' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_rows FROM shop_customers
    UNION ALL SELECT 'shop_customers', 'email', count(*) FILTER (WHERE email IS NULL) FROM shop_customers
    UNION ALL SELECT 'shop_orders', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM shop_orders
    UNION ALL SELECT 'shop_orders', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM shop_orders
    UNION ALL SELECT 'order_lines', 'order_item_id', count(*) FILTER (WHERE order_item_id IS NULL) FROM order_lines
    UNION ALL SELECT 'order_lines', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM order_lines
    UNION ALL SELECT 'order_lines', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM order_lines
    UNION ALL SELECT 'products', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM products
    UNION ALL SELECT 'products', 'sku', count(*) FILTER (WHERE sku IS NULL) FROM products
    UNION ALL SELECT 'product_categories', 'category_id', count(*) FILTER (WHERE category_id IS NULL) FROM product_categories
    UNION ALL SELECT 'product_categories', 'category_name', count(*) FILTER (WHERE category_name IS NULL) FROM product_categories
    UNION ALL SELECT 'shipments', 'shipment_id', count(*) FILTER (WHERE shipment_id IS NULL) FROM shipments
    UNION ALL SELECT 'marketing_events', 'event_id', count(*) FILTER (WHERE event_id IS NULL) FROM marketing_events
    UNION ALL SELECT 'calendar_events', 'calendar_event_id', count(*) FILTER (WHERE calendar_event_id IS NULL) FROM calendar_events
) WHERE null_rows > 0
"""

_DUP = "SELECT '{t}' AS table_name, '{c}' AS column_name, {v} AS value, count(*) AS occurrences " \
       "FROM {t} WHERE {c} IS NOT NULL GROUP BY {v} HAVING count(*) > 1"

DUPLICATE_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    [_DUP.format(t=t, c=c, v=f"lower({c})") for t, c in [
        ("shop_customers", "customer_id"), ("shop_orders", "order_id"), ("order_lines", "order_item_id"),
        ("products", "product_id"), ("product_categories", "category_id"), ("shipments", "shipment_id"),
        ("marketing_events", "event_id"), ("calendar_events", "calendar_event_id")]]
    + [_DUP.format(t="products", c="sku", v="sku"),
       _DUP.format(t="product_categories", c="category_name", v="category_name")])

ACCEPTED_VALUE_VIOLATIONS_SQL = """
SELECT DISTINCT 'shop_orders' AS table_name, 'payment_status' AS column_name, lower(order_id) AS row_id,
       payment_status AS value
FROM shop_orders WHERE payment_status NOT IN ('paid', 'pending', 'refunded')
UNION
SELECT DISTINCT 'shop_orders', 'order_status', lower(order_id), order_status
FROM shop_orders WHERE order_status NOT IN ('delivered', 'shipped', 'processing', 'cancelled', 'pending')
UNION
SELECT DISTINCT 'shipments', 'shipment_status', lower(shipment_id), shipment_status
FROM shipments WHERE shipment_status NOT IN ('delivered', 'in_transit', 'pending', 'shipped')
"""

_ORPHAN = ("SELECT DISTINCT '{c}' AS child_table, '{cc}' AS child_column, lower({cid}) AS row_id, "
           "lower({cc}) AS missing_value FROM {c} WHERE {cc} IS NOT NULL AND lower({cc}) NOT IN "
           "(SELECT lower({pc}) FROM {p} WHERE {pc} IS NOT NULL)")

ORPHAN_REFERENCE_VIOLATIONS_SQL = "\nUNION\n".join(_ORPHAN.format(c=c, cc=cc, cid=cid, p=p, pc=pc) for c, cc, cid, p, pc in [
    ("shop_orders", "customer_id", "order_id", "shop_customers", "customer_id"),
    ("order_lines", "order_id", "order_item_id", "shop_orders", "order_id"),
    ("order_lines", "product_id", "order_item_id", "products", "product_id"),
    ("shipments", "order_id", "shipment_id", "shop_orders", "order_id"),
    ("marketing_events", "customer_id", "event_id", "shop_customers", "customer_id"),
    ("stock_levels", "product_id", "inventory_id", "products", "product_id"),
    ("products", "category_id", "product_id", "product_categories", "category_id"),
])

_RULE = "SELECT DISTINCT '{t}' AS table_name, '{r}' AS rule, lower({i}) AS row_id FROM {t} WHERE NOT ({r})"

ROW_RULE_VIOLATIONS_SQL = "\nUNION\n".join(_RULE.format(t=t, r=r, i=i) for t, i, r in [
    ("shop_orders", "order_id", "total_amount >= 0"), ("shop_orders", "order_id", "discount_amount >= 0"),
    ("shop_orders", "order_id", "shipping_cost >= 0"), ("order_lines", "order_item_id", "quantity > 0"),
    ("order_lines", "order_item_id", "unit_price >= 0"), ("order_lines", "order_item_id", "line_total >= 0"),
    ("products", "product_id", "price_eur >= 0"), ("products", "product_id", "cost_eur >= 0"),
    ("stock_levels", "inventory_id", "stock_quantity >= 0"),
    ("stock_levels", "inventory_id", "reorder_threshold >= 0"),
    ("calendar_events", "calendar_event_id", "end_date >= start_date"),
    ("shipments", "shipment_id", "delivery_date >= shipping_date"),
])

ROW_COUNT_FLOORS_SQL = "WITH " + STAGED_CTES.strip() + """
SELECT table_name, row_count, minimum, row_count >= minimum AS passed FROM (
    SELECT 'shop_customers' AS table_name, (SELECT count(*) FROM shop_customers) AS row_count, 1000 AS minimum
    UNION ALL SELECT 'shop_orders', (SELECT count(*) FROM shop_orders), 5000
    UNION ALL SELECT 'calendar_events', (SELECT count(*) FROM calendar_events), 12
    UNION ALL SELECT 'stg_orders', (SELECT count(*) FROM stg_orders), 5000
    UNION ALL SELECT 'stg_customers', (SELECT count(*) FROM stg_customers), 1000
    UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM fact_sales), 5000
    UNION ALL SELECT 'dim_product', (SELECT count(*) FROM dim_product), 100
    UNION ALL SELECT 'dim_date', (SELECT count(*) FROM dim_date), 365
)
"""

EVENT_UPLIFT_CHECK_SQL = """
WITH o AS (SELECT lower(order_id) AS order_id, CAST(timezone('UTC', order_date) AS DATE) AS d FROM shop_orders),
c AS (SELECT count(DISTINCT order_id) FILTER (WHERE d BETWEEN DATE '2025-02-28' AND DATE '2025-03-13') AS window_orders,
             count(DISTINCT order_id) FILTER (WHERE d BETWEEN DATE '2024-10-01' AND DATE '2024-10-14') AS baseline_orders
      FROM o)
SELECT window_orders, baseline_orders, window_orders >= 2 * greatest(baseline_orders, 1) AS passed FROM c
"""

RUN_LOG_UPSERT_SQL = """
SELECT f.run_id, f.dag_id, l.status, l.rows_processed, f.started_at, l.ended_at, f.error_message,
       f.run_at, f.created_at
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY created_at) AS rn
                     FROM pipeline_runs) WHERE rn = 1) f
JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY created_at DESC) AS rn
                     FROM pipeline_runs) WHERE rn = 1) l ON l.run_id = f.run_id
"""

NEW_ORDERS_SINCE_SQL = """
SELECT count(*) AS rows_processed FROM shop_orders WHERE created_at >= TIMESTAMPTZ '2025-12-01 00:00:00+00'
"""
