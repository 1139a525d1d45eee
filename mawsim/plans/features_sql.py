"""Reference SQL (DuckDB dialect) for the calendar and demand-feature jobs."""

from mawsim.plans.warehouse_sql import STAGED_CTES

_KIND = """CASE WHEN contains(s, 'ramadan') THEN 'ramadan'
     WHEN contains(s, 'fitr') THEN 'eid_fitr'
     WHEN contains(s, 'adha') THEN 'eid_adha'
     WHEN contains(s, 'nikah') THEN 'nikah'
     WHEN contains(s, 'black') THEN 'black_friday' END"""

_CLASSIFIED = f"""classified AS (
    SELECT *, {_KIND} AS kind
    FROM (SELECT *, lower(event_name || ' ' || event_type) AS s FROM calendar_events)
)"""

PANEL_CTES = """daily AS (
    SELECT p.category, d.date, CAST(sum(f.quantity) AS DOUBLE) AS units
    FROM fact_sales f
    JOIN dim_product p ON p.product_key = f.product_key
    JOIN dim_date d ON d.date_key = f.date_key
    GROUP BY p.category, d.date
),
sparse AS (
    SELECT category, date, sum(units) AS units FROM daily WHERE category IS NOT NULL GROUP BY ALL
),
bounds AS (SELECT min(date) AS lo, max(date) AS hi FROM sparse),
grid AS (
    SELECT c.category, CAST(t.d AS DATE) AS date
    FROM (SELECT DISTINCT category FROM sparse) c, bounds,
         unnest(generate_series(CAST(bounds.lo AS TIMESTAMP), CAST(bounds.hi AS TIMESTAMP), INTERVAL 1 DAY)) t(d)
),
dense AS (
    SELECT g.category, g.date, coalesce(s.units, 0.0) AS units
    FROM grid g LEFT JOIN sparse s ON s.category = g.category AND s.date = g.date
)"""


def _with(*parts: str, body: str) -> str:
    return "WITH " + ",\n".join([STAGED_CTES.strip(), *parts]) + "\n" + body.strip() + "\n"


CLASSIFY_EVENTS_SQL = _with(_CLASSIFIED, body="SELECT calendar_event_id, event_name, kind FROM classified")

RECURRING_EVENTS_SQL = """
WITH y AS (SELECT unnest([2023, 2024, 2025, 2026]) AS year),
candidates AS (
    SELECT 'Nikah Season ' || year AS event_name, 'nikah' AS event_type,
           make_date(year, 6, 1) AS start_date, make_date(year, 8, 31) AS end_date FROM y
    UNION ALL
    SELECT 'Black Friday ' || year, 'black_friday', bf, bf
    FROM (SELECT year,
                 CAST(make_date(year, 11, 30) - CAST((dayofweek(make_date(year, 11, 30)) + 2) % 7 AS INTEGER)
                      AS DATE) AS bf
          FROM y)
)
SELECT * FROM candidates WHERE event_name NOT IN (SELECT event_name FROM calendar_events)
"""

LABEL_DAYS_SQL = """
WITH days AS (
    SELECT CAST(d AS DATE) AS date
    FROM range(DATE '2023-01-01', DATE '2025-12-31' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
),
leveled AS (
    SELECT *, CASE WHEN contains(s, 'pre-eid') THEN 1
                   WHEN contains(s, 'eid') OR contains(s, 'ramadan') THEN 2
                   WHEN contains(s, 'black') THEN 3
                   WHEN contains(s, 'nikah') THEN 4 END AS level
    FROM (SELECT *, lower(event_name || ' ' || event_type) AS s FROM calendar_events)
)
SELECT d.date, x.event_name AS label, x.level
FROM days d
LEFT JOIN LATERAL (
    SELECT e.event_name, e.level FROM leveled e
    WHERE e.level IS NOT NULL AND d.date BETWEEN e.start_date AND e.end_date
    ORDER BY e.level, e.end_date - e.start_date, e.start_date DESC, lower(e.calendar_event_id)
    LIMIT 1
) x ON true
"""

_CAL_DAYS = """cal_days AS (
    SELECT CAST(t.d AS DATE) AS date
    FROM (SELECT min(date_key) AS lo, max(date_key) AS hi FROM fact_sales) b,
         unnest(generate_series(CAST(strptime(CAST(b.lo AS VARCHAR), '%Y%m%d') AS TIMESTAMP),
                                CAST(strptime(CAST(b.hi AS VARCHAR), '%Y%m%d') AS TIMESTAMP),
                                INTERVAL 1 DAY)) t(d)
)"""

_CAL_BODY = """calendar AS (
    SELECT d.date,
       CAST(coalesce((SELECT min(e.start_date - d.date) FROM classified e
                      WHERE e.kind = 'eid_fitr' AND e.start_date >= d.date), 365) AS INTEGER)
           AS days_to_next_eid_fitr,
       CAST(coalesce((SELECT min(e.start_date - d.date) FROM classified e
                      WHERE e.kind = 'eid_adha' AND e.start_date >= d.date), 365) AS INTEGER)
           AS days_to_next_eid_adha,
       CAST(coalesce((SELECT min(e.start_date - d.date) FROM classified e
                      WHERE e.kind = 'ramadan' AND e.start_date >= d.date), 365) AS INTEGER)
           AS days_to_ramadan_start,
       CAST(coalesce((SELECT min(e.start_date - d.date) FROM classified e
                      WHERE e.kind = 'black_friday' AND e.start_date >= d.date), 365) AS INTEGER)
           AS days_to_black_friday,
       CAST(EXISTS (SELECT 1 FROM classified e WHERE e.kind = 'ramadan'
                    AND d.date BETWEEN e.start_date AND e.end_date) AS INTEGER) AS in_ramadan,
       CAST(EXISTS (SELECT 1 FROM classified e WHERE e.kind IN ('eid_fitr', 'eid_adha')
                    AND e.start_date - d.date BETWEEN 0 AND 14) AS INTEGER) AS in_pre_eid_window,
       CAST(EXISTS (SELECT 1 FROM classified e WHERE e.kind = 'nikah'
                    AND d.date BETWEEN e.start_date AND e.end_date) AS INTEGER) AS in_nikah_season,
       CAST(isodow(d.date) >= 6 AS INTEGER) AS is_weekend,
       CAST(isodow(d.date) - 1 AS INTEGER) AS day_of_week,
       CAST(month(d.date) AS INTEGER) AS month,
       CAST(weekofyear(d.date) AS INTEGER) AS week_of_year
    FROM cal_days d
)"""

CALENDAR_FEATURES_SQL = _with(_CLASSIFIED, _CAL_DAYS, _CAL_BODY, body="SELECT * FROM calendar")

DENSE_DAILY_DEMAND_SQL = _with(PANEL_CTES, body="SELECT category, date, units FROM dense")

LAG_CTES = """lags AS (
    SELECT category, date,
           lag(units, 7, 0.0) OVER w AS lag_7, lag(units, 14, 0.0) OVER w AS lag_14,
           lag(units, 30, 0.0) OVER w AS lag_30,
           CASE WHEN count(units) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 7
                THEN avg(units) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) ELSE 0.0 END AS rolling_7d,
           CASE WHEN count(units) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) = 30
                THEN avg(units) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) ELSE 0.0 END AS rolling_30d
    FROM dense
    WINDOW w AS (PARTITION BY category ORDER BY date)
)"""

LAG_FEATURES_SQL = _with(PANEL_CTES, LAG_CTES, body="SELECT category, date, lag_7, lag_14, lag_30 FROM lags")

ROLLING_FEATURES_SQL = _with(PANEL_CTES, LAG_CTES, body="SELECT category, date, rolling_7d, rolling_30d FROM lags")

_CODES = """codes AS (
    SELECT category, CAST(row_number() OVER (ORDER BY category) - 1 AS INTEGER) AS category_code
    FROM (SELECT DISTINCT category FROM dense)
)"""

ENCODE_CATEGORY_SQL = _with(PANEL_CTES, _CODES, body="SELECT * FROM codes")

FEATURE_FRAME_SQL = _with(PANEL_CTES, LAG_CTES, _CODES, _CLASSIFIED, _CAL_DAYS, _CAL_BODY, body="""
SELECT l.category, l.date, c.category_code, l.lag_7, l.lag_14, l.lag_30, l.rolling_7d, l.rolling_30d,
       k.days_to_next_eid_fitr, k.days_to_next_eid_adha, k.days_to_ramadan_start, k.days_to_black_friday,
       k.in_ramadan, k.in_pre_eid_window, k.in_nikah_season, k.is_weekend, k.day_of_week, k.month,
       k.week_of_year, d.units
FROM lags l
JOIN dense d ON d.category = l.category AND d.date = l.date
JOIN codes c ON c.category = l.category
JOIN calendar k ON k.date = l.date
""")

DEMAND_TREND_SQL = _with(PANEL_CTES, body="""
SELECT category,
       CASE WHEN count(*) >= 16 AND coalesce(sum(units) FILTER (WHERE rn > 14), 0) > 0
            THEN round_even(100.0 * (sum(units) FILTER (WHERE rn <= 14)
                                     - sum(units) FILTER (WHERE rn > 14))
                            / sum(units) FILTER (WHERE rn > 14), 1) END AS trend_pct
FROM (SELECT *, row_number() OVER (PARTITION BY category ORDER BY date DESC) AS rn
      FROM daily WHERE category IS NOT NULL)
WHERE rn <= 28
GROUP BY category
""")

RECENT_HISTORY_SQL = _with(PANEL_CTES, body="""
SELECT category, date, units
FROM (SELECT *, row_number() OVER (PARTITION BY category ORDER BY date DESC) AS rn
      FROM daily WHERE category IS NOT NULL)
WHERE rn <= 90
""")

HOLDOUT_SPLIT_SQL = _with(PANEL_CTES, body="""
SELECT category, date,
       CASE WHEN date <= (SELECT max(date) FROM dense) - 30 THEN 'train' ELSE 'validation' END AS split
FROM dense
""")

EVENTS_OVERLAPPING_SQL = _with(_CLASSIFIED, body="""
SELECT calendar_event_id, event_name, event_type, start_date, end_date, kind
FROM classified
WHERE kind IS NOT NULL AND end_date >= DATE '2024-06-01' AND start_date <= DATE '2024-12-31'
""")

UPCOMING_EVENTS_SQL = """
SELECT calendar_event_id, event_name, event_type, start_date,
       CAST(start_date - DATE '2025-05-01' AS INTEGER) AS days_until
FROM calendar_events
WHERE start_date BETWEEN DATE '2025-05-01' AND DATE '2025-05-01' + 60
"""

EVENT_STOCK_PLAN_SQL = _with(_CLASSIFIED, PANEL_CTES, """past AS (SELECT * FROM dense WHERE date < DATE '2025-02-01'),
kinds AS (SELECT * FROM classified WHERE kind IS NOT NULL),
stock AS (
    SELECT p.category, sum(s.stock_quantity) AS stock_units
    FROM stock_levels s JOIN dim_product p ON p.product_id = lower(s.product_id) GROUP BY p.category
),
planned AS (
    SELECT lower(e.calendar_event_id) AS calendar_event_id, e.event_name, e.start_date, c.category,
           greatest(e.end_date - e.start_date + 1, 0) AS length,
           (SELECT avg(d.units) FROM past d WHERE d.category = c.category AND EXISTS (
                SELECT 1 FROM kinds k WHERE k.kind = e.kind AND d.date BETWEEN k.start_date AND k.end_date)) AS event_daily_units,
           (SELECT avg(d.units) FROM past d WHERE d.category = c.category AND NOT EXISTS (
                SELECT 1 FROM kinds k WHERE d.date BETWEEN k.start_date AND k.end_date)) AS normal_daily_units
    FROM kinds e CROSS JOIN (SELECT DISTINCT category FROM sparse WHERE date < DATE '2025-02-01') c
    WHERE e.start_date BETWEEN DATE '2025-02-01' AND DATE '2025-02-01' + 60
)""", body="""
SELECT calendar_event_id, event_name, start_date, category, event_daily_units, normal_daily_units,
       CASE WHEN normal_daily_units > 0 THEN event_daily_units / normal_daily_units END AS uplift,
       event_daily_units * length AS expected_units, CAST(coalesce(stock_units, 0) AS BIGINT) AS stock_units,
       CASE WHEN event_daily_units IS NOT NULL THEN greatest(0, event_daily_units * length - coalesce(stock_units, 0)) END AS shortfall
FROM planned LEFT JOIN stock USING (category)
""")
