"""Reference SQL (DuckDB dialect) for the published fact, attribution and retention."""

from mawsim.plans.warehouse_sql import _with

PUBLISH_SALES_FACT_SQL = _with("""
SELECT month, outcome, count(*) AS line_count, sum(line_total) AS revenue
FROM (
    SELECT CAST(date_trunc('month', o.order_day) AS DATE) AS month, l.line_total,
           CASE WHEN md5(l.order_item_id) IN (SELECT sale_key FROM fact_sales) THEN 'published'
                WHEN o.order_id IS NULL THEN 'unknown_order'
                WHEN o.customer_id NOT IN (SELECT customer_id FROM stg_customers) THEN 'unknown_customer'
                WHEN l.product_id NOT IN (SELECT product_id FROM stg_products) THEN 'unknown_product'
                ELSE 'outside_calendar' END AS outcome
    FROM stg_lines l LEFT JOIN stg_orders o ON o.order_id = l.order_id
)
GROUP BY month, outcome
""")

CAMPAIGN_ATTRIBUTION_SQL = _with("""
SELECT click.source, click.campaign_name, count(*) AS order_count, sum(revenue) AS revenue
FROM (
    SELECT s.revenue,
           (SELECT {'source': e.source, 'campaign_name': e.campaign_name} FROM marketing_events e
             WHERE lower(e.event_type) = 'click' AND lower(e.customer_id) = o.customer_id
               AND e.event_timestamp BETWEEN o.order_date - INTERVAL 720 HOUR AND o.order_date
             ORDER BY e.event_timestamp DESC, lower(e.event_id) DESC LIMIT 1) AS click
    FROM (SELECT order_id, sum(revenue) AS revenue FROM fact_sales GROUP BY order_id) s
    JOIN stg_orders o ON o.order_id = s.order_id
)
GROUP BY click.source, click.campaign_name
""")

RETENTION_PURGE_SQL = """
WITH cut AS (SELECT DATE '2028-07-01' - 1825 AS long, DATE '2028-07-01' - 1095 AS short),
orders AS (SELECT *, CAST(timezone('UTC', order_date) AS DATE) < (SELECT long FROM cut) AS gone FROM shop_orders),
events AS (SELECT *, CAST(timezone('UTC', event_timestamp) AS DATE) < (SELECT short FROM cut) AS gone FROM marketing_events),
old AS (SELECT DISTINCT lower(order_id) AS order_id FROM orders WHERE gone),
named AS (SELECT lower(customer_id) AS customer_id FROM orders WHERE NOT gone
          UNION SELECT lower(customer_id) FROM events WHERE NOT gone AND customer_id IS NOT NULL),
marked AS (
    SELECT 'shop_orders' AS table_name, gone FROM orders
    UNION ALL SELECT 'marketing_events', gone FROM events
    UNION ALL SELECT 'order_lines', lower(order_id) IN (SELECT order_id FROM old) FROM order_lines
    UNION ALL SELECT 'shipments', lower(order_id) IN (SELECT order_id FROM old) FROM shipments
    UNION ALL SELECT 'shop_customers', CAST(timezone('UTC', updated_at) AS DATE) < (SELECT long FROM cut)
                     AND lower(customer_id) NOT IN (SELECT customer_id FROM named) FROM shop_customers
)
SELECT table_name, CASE WHEN table_name = 'marketing_events' THEN (SELECT short FROM cut) ELSE (SELECT long FROM cut) END AS cutoff,
       count(*) FILTER (WHERE NOT gone) AS kept_rows, count(*) FILTER (WHERE gone) AS purged_rows
FROM marked GROUP BY table_name
"""
