"""Reference SQL (DuckDB dialect) for the jobs on customers, baskets, orders and feeds."""

from mawsim.plans.warehouse_sql import _with

CUSTOMER_COHORT_RETENTION_SQL = _with("""
, active AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', order_day) AS DATE) AS month FROM stg_orders
    WHERE order_day BETWEEN DATE '2023-01-01' AND DATE '2027-12-31'
),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM cohorts GROUP BY cohort_month),
grid AS (
    SELECT s.*, CAST(m.k AS INTEGER) AS months_since, CAST(s.cohort_month + to_months(CAST(m.k AS INTEGER)) AS DATE) AS month
    FROM sizes s, range(0, 60) m(k) WHERE s.cohort_month + to_months(CAST(m.k AS INTEGER)) <= (SELECT max(month) FROM active)
)
SELECT *, active_customers / cohort_customers AS retention
FROM (
    SELECT g.cohort_month, g.months_since, g.cohort_customers, count(a.customer_id) AS active_customers
    FROM grid g LEFT JOIN (SELECT * FROM active JOIN cohorts USING (customer_id)) a ON a.cohort_month = g.cohort_month AND a.month = g.month
    GROUP BY ALL
)
""")

CLEAN_CUSTOMERS_SQL = _with("""
, accounts AS (
    SELECT * REPLACE (trim(lower(email)) AS email, trim(country) AS country),
           CASE WHEN trim(lower(email)) <> '' THEN 'e' || trim(lower(email)) ELSE 'c' || customer_id END AS person
    FROM stg_customers
),
spellings AS (
    SELECT lower(country) AS low, arg_min(country, (-n, country)) AS spelling
    FROM (SELECT country, count(*) AS n FROM accounts GROUP BY country) GROUP BY low
),
people AS (
    SELECT first(customer_id ORDER BY created_at, customer_id) AS customer_id, min(email) AS email,
           first(first_name ORDER BY updated_at DESC, customer_id) FILTER (WHERE first_name IS NOT NULL) AS first_name,
           first(last_name ORDER BY updated_at DESC, customer_id) FILTER (WHERE last_name IS NOT NULL) AS last_name,
           first(country ORDER BY updated_at DESC, customer_id) FILTER (WHERE country IS NOT NULL) AS country,
           first(city ORDER BY updated_at DESC, customer_id) FILTER (WHERE city IS NOT NULL) AS city,
           first(consent_marketing ORDER BY updated_at DESC, customer_id) FILTER (WHERE consent_marketing IS NOT NULL) AS consent_marketing,
           first(acquisition_source ORDER BY updated_at DESC, customer_id) FILTER (WHERE acquisition_source IS NOT NULL) AS acquisition_source,
           min(created_at) AS created_at, max(updated_at) AS updated_at, count(*) AS accounts
    FROM accounts GROUP BY person
)
SELECT p.* REPLACE (s.spelling AS country) FROM people p LEFT JOIN spellings s ON s.low = lower(p.country)
""")

ORDER_RECONCILIATION_SQL = _with("""
, lines AS (SELECT order_id, sum(line_total) AS lines_total, count(*) AS line_count FROM stg_lines GROUP BY order_id),
sent AS (SELECT lower(order_id) AS order_id, count(DISTINCT lower(shipment_id)) AS shipment_count FROM shipments GROUP BY 1),
ids AS (SELECT order_id FROM stg_orders UNION SELECT order_id FROM lines UNION SELECT order_id FROM sent),
found AS (
    SELECT i.order_id, o.total_amount, coalesce(l.lines_total, 0) AS lines_total, coalesce(l.line_count, 0) AS line_count,
           coalesce(s.shipment_count, 0) AS shipment_count,
           list_filter([CASE WHEN o.order_id IS NULL THEN 'no_header' END, CASE WHEN l.order_id IS NULL THEN 'no_lines' END,
                        CASE WHEN o.total_amount <> l.lines_total THEN 'amount_differs' END,
                        CASE WHEN lower(o.order_status) IN ('shipped', 'delivered') AND s.order_id IS NULL THEN 'no_shipment' END],
                       lambda x: x IS NOT NULL) AS faults
    FROM ids i LEFT JOIN stg_orders o USING (order_id) LEFT JOIN lines l USING (order_id) LEFT JOIN sent s USING (order_id)
)
SELECT * FROM found WHERE len(faults) > 0
""")

FEED_VOLUME_ANOMALIES_SQL = """
WITH stamped AS (
    SELECT 'shop_orders' AS feed, created_at AS stamp FROM shop_orders UNION ALL SELECT 'shop_customers', created_at FROM shop_customers
    UNION ALL SELECT 'pipeline_runs', created_at FROM pipeline_runs UNION ALL SELECT 'marketing_events', event_timestamp FROM marketing_events
),
counts AS (SELECT feed, CAST(timezone('UTC', stamp) AS DATE) AS day, count(*) AS n FROM stamped GROUP BY ALL),
daily AS (
    SELECT f.feed, CAST(t.d AS DATE) AS day, coalesce(c.n, 0) AS row_count
    FROM (SELECT feed, min(day) AS lo FROM counts GROUP BY feed) f,
         unnest(generate_series(CAST(f.lo AS TIMESTAMP), CAST((SELECT max(day) FROM counts) AS TIMESTAMP), INTERVAL 1 DAY)) t(d)
    LEFT JOIN counts c ON c.feed = f.feed AND c.day = CAST(t.d AS DATE)
),
seen AS (
    SELECT *, count(*) OVER w AS days, sum(row_count) OVER w AS s, sum(row_count * row_count) OVER w AS q FROM daily
    WINDOW w AS (PARTITION BY feed ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT feed, day, row_count, CASE WHEN days = 28 THEN s / 28 END AS expected, CASE WHEN days = 28 THEN sqrt(28 * q - s * s) / 28 END AS deviation,
       CASE WHEN days < 28 OR (28 * row_count - s) * (28 * row_count - s) <= 9 * (28 * q - s * s) THEN NULL
            WHEN 28 * row_count < s THEN 'drop' ELSE 'surge' END AS anomaly
FROM seen
"""

BOUGHT_TOGETHER_SQL = _with("""
, held AS (SELECT DISTINCT f.order_id, p.sku FROM fact_sales f JOIN dim_product p USING (product_key)),
single AS (SELECT sku, count(*) AS n FROM held GROUP BY sku),
pairs AS (
    SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS orders_together
    FROM held a JOIN held b ON a.order_id = b.order_id AND a.sku < b.sku GROUP BY ALL
)
SELECT sku_a, sku_b, orders_together, x.n AS orders_a, y.n AS orders_b,
       orders_together * (SELECT count(DISTINCT order_id) FROM held) / (x.n * y.n) AS lift
FROM pairs JOIN single x ON x.sku = sku_a JOIN single y ON y.sku = sku_b
""")

REFUND_IMPACT_SQL = _with("""
, lost AS (
    SELECT CAST(date_trunc('month', o.order_day) AS DATE) AS month, p.category, o.acquisition_channel AS channel, f.revenue,
           CASE WHEN lower(trim(o.payment_status)) = 'refunded' THEN f.revenue ELSE 0 END AS refunded,
           CASE WHEN lower(trim(o.order_status)) = 'cancelled' THEN f.revenue ELSE 0 END AS cancelled,
           CASE WHEN lower(trim(o.payment_status)) = 'refunded' OR lower(trim(o.order_status)) = 'cancelled' THEN f.revenue ELSE 0 END AS lost
    FROM fact_sales f JOIN stg_orders o USING (order_id) JOIN dim_product p USING (product_key)
)
SELECT month, category, channel, sum(revenue) AS revenue, sum(refunded) AS refunded_revenue, sum(cancelled) AS cancelled_revenue,
       sum(lost) AS lost_revenue, CASE WHEN sum(revenue) <> 0 THEN CAST(sum(lost) AS DOUBLE) / CAST(sum(revenue) AS DOUBLE) END AS lost_share
FROM lost GROUP BY ALL
""")

PRODUCT_CLASSES_SQL = _with("""
, weekly AS (
    SELECT f.product_key, CAST(date_trunc('week', d.date) AS DATE) AS week, sum(f.quantity) AS units, sum(f.revenue) AS revenue
    FROM fact_sales f JOIN dim_date d USING (date_key) GROUP BY ALL
),
sold AS (
    SELECT product_key, CAST(sum(units) AS DOUBLE) AS units, CAST(sum(units * units) AS DOUBLE) AS squares, sum(revenue) AS revenue,
           date_diff('day', min(week), (SELECT max(week) FROM weekly)) // 7 + 1 AS weeks
    FROM weekly GROUP BY product_key
),
ranked AS (
    SELECT p.sku, p.category, s.units, s.squares, s.weeks, coalesce(s.revenue, 0) AS revenue, sum(coalesce(s.revenue, 0)) OVER () AS total,
           sum(coalesce(s.revenue, 0)) OVER (ORDER BY coalesce(s.revenue, 0) DESC, p.sku, p.product_key ROWS UNBOUNDED PRECEDING) AS running
    FROM dim_product p LEFT JOIN sold s USING (product_key)
),
measured AS (SELECT *, CASE WHEN units > 0 THEN sqrt(weeks * squares - units * units) / units END AS variation FROM ranked)
SELECT sku, category, revenue, CASE WHEN total <> 0 THEN CAST(running AS DOUBLE) / CAST(total AS DOUBLE) END AS cumulative_share,
       CASE WHEN 100 * (running - revenue) < 80 * total THEN 'A' WHEN 100 * (running - revenue) < 95 * total THEN 'B' ELSE 'C' END AS revenue_class,
       units / weeks AS weekly_units, variation,
       CASE WHEN variation <= 0.5 THEN 'X' WHEN variation <= 1 THEN 'Y' WHEN variation > 1 THEN 'Z' END AS demand_class
FROM measured
""")
