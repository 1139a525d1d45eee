"""Reference SQL (DuckDB dialect) for the warehouse and its reports.

Each constant states, independently of the Spark plans, what one job
returns; the source tables are visible under their own names.  The event
lookup is written as a correlated ``ORDER BY ... LIMIT 1`` subquery, the
direct statement of "the narrowest covering window", not the per-day
rewrite the Spark plan uses.
"""

STAGED_CTES = """
stg_orders AS (
    SELECT DISTINCT ON (lower(order_id))
           lower(order_id) AS order_id, lower(customer_id) AS customer_id, order_date,
           CAST(timezone('UTC', order_date) AS DATE) AS order_day,
           total_amount, discount_amount, shipping_cost, payment_status, order_status,
           coalesce(acquisition_channel, 'direct') AS acquisition_channel, created_at
    FROM shop_orders
),
stg_lines AS (
    SELECT DISTINCT ON (lower(order_item_id))
           lower(order_item_id) AS order_item_id, lower(order_id) AS order_id,
           lower(product_id) AS product_id, quantity, unit_price, line_total
    FROM order_lines
),
stg_customers AS (
    SELECT DISTINCT ON (lower(customer_id))
           lower(customer_id) AS customer_id, lower(email) AS email, first_name, last_name,
           country, city, consent_marketing, acquisition_source, created_at, updated_at
    FROM shop_customers
),
stg_products AS (
    SELECT DISTINCT ON (lower(product_id))
           lower(product_id) AS product_id, sku, product_name, lower(category_id) AS category_id,
           price_eur, cost_eur, seasonality_tag
    FROM products
),
stg_events AS (
    SELECT lower(calendar_event_id) AS calendar_event_id, event_name, event_type, start_date, end_date
    FROM calendar_events
),
dim_product AS (
    SELECT md5(p.product_id) AS product_key, p.product_id, p.sku, p.product_name,
           c.category_name AS category, p.seasonality_tag
    FROM stg_products p
    LEFT JOIN (SELECT DISTINCT ON (lower(category_id)) lower(category_id) AS category_id, category_name
               FROM product_categories) c ON c.category_id = p.category_id
),
dim_date AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS date,
           CAST(day(d) AS INTEGER) AS day, CAST(weekofyear(d) AS INTEGER) AS week,
           CAST(month(d) AS INTEGER) AS month, CAST(quarter(d) AS INTEGER) AS quarter,
           CAST(year(d) AS INTEGER) AS year, isodow(d) >= 6 AS is_weekend
    FROM range(DATE '2023-01-01', DATE '2027-12-31' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
),
dim_channel AS (
    SELECT DISTINCT md5(acquisition_channel) AS channel_key, acquisition_channel AS channel_name
    FROM stg_orders
),
dim_calendar_event AS (
    SELECT md5(calendar_event_id) AS calendar_event_key, calendar_event_id, event_name, event_type,
           start_date, end_date
    FROM stg_events
),
line_counts AS (
    SELECT order_id, count(*) AS n_lines FROM stg_lines GROUP BY order_id
),
fact_sales AS (
    SELECT md5(l.order_item_id) AS sale_key,
           l.order_id,
           md5(o.customer_id) AS customer_key,
           md5(l.product_id) AS product_key,
           CAST(strftime(o.order_day, '%Y%m%d') AS INTEGER) AS date_key,
           md5(o.acquisition_channel) AS channel_key,
           (SELECT md5(e.calendar_event_id) FROM stg_events e
             WHERE o.order_day BETWEEN e.start_date AND e.end_date
             ORDER BY e.end_date - e.start_date, e.start_date DESC, e.calendar_event_id
             LIMIT 1) AS calendar_event_key,
           l.quantity,
           l.line_total AS revenue,
           CAST(CASE WHEN o.total_amount = 0 THEN 0
                     ELSE o.discount_amount * l.line_total / o.total_amount END AS DECIMAL(20, 6)) AS discount,
           CAST(o.shipping_cost / c.n_lines AS DECIMAL(20, 6)) AS shipping_cost,
           CAST(l.line_total - l.unit_price * l.quantity * 0.6 AS DECIMAL(20, 6)) AS margin
    FROM stg_lines l
    JOIN stg_orders o ON o.order_id = l.order_id
    JOIN line_counts c ON c.order_id = l.order_id
    WHERE o.customer_id IN (SELECT customer_id FROM stg_customers)
      AND l.product_id IN (SELECT product_id FROM stg_products)
      AND o.order_day BETWEEN DATE '2023-01-01' AND DATE '2027-12-31'
)
"""


def _with(body: str) -> str:
    return "WITH " + STAGED_CTES.strip() + "\n" + body.strip() + "\n"


FACT_SALES_SQL = _with("SELECT * FROM fact_sales")

STG_ORDERS_SQL = _with("SELECT * FROM stg_orders")

STG_CUSTOMERS_SQL = _with("SELECT * FROM stg_customers")

DIM_CUSTOMER_SQL = _with("""
SELECT md5(customer_id) AS customer_key, customer_id, country, city,
       CASE WHEN consent_marketing THEN 'engaged' ELSE 'standard' END AS segment,
       acquisition_source
FROM stg_customers
""")

DIM_PRODUCT_SQL = _with("SELECT * FROM dim_product")

DIM_DATE_SQL = _with("SELECT * FROM dim_date")

DIM_CHANNEL_SQL = _with("SELECT * FROM dim_channel")

DIM_CALENDAR_EVENT_SQL = _with("SELECT * FROM dim_calendar_event")

DAILY_REVENUE_SQL = _with("""
SELECT d.date, d.year, d.month, d.week,
       sum(f.revenue) AS total_revenue, sum(f.discount) AS total_discount,
       sum(f.shipping_cost) AS total_shipping, sum(f.margin) AS total_margin,
       count(DISTINCT f.order_id) AS order_count, sum(f.quantity) AS units_sold
FROM fact_sales f JOIN dim_date d ON d.date_key = f.date_key
GROUP BY d.date, d.year, d.month, d.week
""")

# The mean of per-line revenue per unit is computed exactly: every ratio is
# scaled by L, the least common multiple of the quantities, so sums stay
# integers and halves round away from zero without floating-point error.
SALES_BY_CALENDAR_EVENT_SQL = _with("""
SELECT event_name, event_type, year, total_revenue, total_discount, total_margin, order_count, units_sold,
       CAST(CASE WHEN n = 0 THEN NULL
                 ELSE sign(num) * ((2 * abs(num) + n * l) // (2 * n * l)) END AS DECIMAL(38, 0)) / 100.0
           AS avg_unit_revenue
FROM (
    SELECT e.event_name, e.event_type, d.year,
           sum(f.revenue) AS total_revenue, sum(f.discount) AS total_discount,
           sum(f.margin) AS total_margin, count(DISTINCT f.order_id) AS order_count,
           sum(f.quantity) AS units_sold,
           count(*) FILTER (WHERE f.quantity <> 0) AS n,
           any_value(q.l) AS l,
           sum(CAST(round(f.revenue * 100) AS HUGEINT) * (q.l // nullif(f.quantity, 0)))
               AS num
    FROM fact_sales f
    JOIN dim_calendar_event e ON e.calendar_event_key = f.calendar_event_key
    JOIN dim_date d ON d.date_key = f.date_key
    CROSS JOIN (SELECT CAST(coalesce(list_reduce(list(DISTINCT abs(quantity)) FILTER (WHERE quantity <> 0),
                                                 lambda a, b: lcm(a, b)), 1) AS HUGEINT) AS l
                FROM fact_sales) q
    GROUP BY e.event_name, e.event_type, d.year
)
""")

TOP_PRODUCTS_SQL = _with("""
SELECT p.sku, p.product_name, p.category, p.seasonality_tag,
       sum(f.revenue) AS total_revenue, sum(f.quantity) AS units_sold,
       count(DISTINCT f.order_id) AS order_count
FROM fact_sales f JOIN dim_product p ON p.product_key = f.product_key
GROUP BY p.sku, p.product_name, p.category, p.seasonality_tag
ORDER BY total_revenue DESC
""")

SALES_KPIS_SQL = _with("""
SELECT coalesce(sum(revenue), 0) AS revenue, count(DISTINCT order_id) AS orders,
       coalesce(sum(quantity), 0) AS units,
       CASE WHEN count(DISTINCT order_id) = 0 THEN 0
            ELSE round(coalesce(sum(revenue), 0) / count(DISTINCT order_id), 6) END AS aov
FROM fact_sales WHERE date_key BETWEEN 20250101 AND 20250331
""")

REVENUE_BY_DAY_SQL = _with("""
SELECT d.date, sum(f.revenue) AS revenue, sum(f.quantity) AS units
FROM fact_sales f JOIN dim_date d ON d.date_key = f.date_key
WHERE d.date BETWEEN DATE '2024-11-01' AND DATE '2024-12-31'
GROUP BY d.date
""")

TOP_CATEGORIES_SQL = _with("""
SELECT p.category, sum(f.revenue) AS revenue, sum(f.quantity) AS units
FROM fact_sales f JOIN dim_product p ON p.product_key = f.product_key
WHERE f.date_key BETWEEN 20250101 AND 20250630
GROUP BY p.category ORDER BY revenue DESC
""")

TOP_CHANNELS_SQL = _with("""
SELECT c.channel_name, sum(f.revenue) AS revenue
FROM fact_sales f JOIN dim_channel c ON c.channel_key = f.channel_key
WHERE f.date_key BETWEEN 20250101 AND 20250630
GROUP BY c.channel_name ORDER BY revenue DESC
""")

REVENUE_BY_EVENT_SQL = _with("""
SELECT coalesce(e.event_name, 'Baseline') AS event_name, sum(f.revenue) AS revenue
FROM fact_sales f LEFT JOIN dim_calendar_event e ON e.calendar_event_key = f.calendar_event_key
GROUP BY 1 ORDER BY revenue DESC
""")

DAILY_DEMAND_SQL = _with("""
SELECT p.category, d.date, CAST(sum(f.quantity) AS DOUBLE) AS units
FROM fact_sales f
JOIN dim_product p ON p.product_key = f.product_key
JOIN dim_date d ON d.date_key = f.date_key
GROUP BY p.category, d.date
""")

SKU_DAILY_DEMAND_SQL = _with("""
SELECT p.sku, d.date, CAST(sum(f.quantity) AS DOUBLE) AS units
FROM fact_sales f
JOIN dim_product p ON p.product_key = f.product_key
JOIN dim_date d ON d.date_key = f.date_key
GROUP BY p.sku, d.date
""")

LIST_CATEGORIES_SQL = _with("""
SELECT DISTINCT category FROM dim_product WHERE category IS NOT NULL ORDER BY category
""")

DATA_FRONTIER_SQL = _with("""
SELECT coalesce(CAST(max(d.date) + INTERVAL 1 DAY AS DATE), DATE '2026-01-01') AS today
FROM fact_sales f JOIN dim_date d ON d.date_key = f.date_key
""")

STOCK_BY_CATEGORY_SQL = _with("""
SELECT p.category, sum(s.stock_quantity) AS stock_units,
       CAST(sum(s.stock_quantity * p2.price_eur) AS DECIMAL(30, 2)) AS stock_value_eur
FROM stock_levels s
JOIN dim_product p ON p.product_id = lower(s.product_id)
JOIN stg_products p2 ON p2.product_id = p.product_id
GROUP BY p.category ORDER BY p.category
""")

ACTUAL_COST_MARGIN_SQL = _with("""
SELECT f.sale_key, f.revenue, CAST(p.cost_eur * f.quantity AS DECIMAL(20, 2)) AS cost,
       CAST(round(f.revenue - p.cost_eur * f.quantity, 2) AS DECIMAL(20, 2)) AS actual_margin
FROM fact_sales f JOIN stg_products p ON md5(p.product_id) = f.product_key
""")
