"""Reference SQL (DuckDB dialect) for monitoring, the stand-in forecast, stock signals and customers."""

from mawsim.plans.features_sql import LAG_CTES, PANEL_CTES
from mawsim.plans.warehouse_sql import STAGED_CTES


def _with(*parts: str, body: str) -> str:
    return "WITH RECURSIVE " + ",\n".join([STAGED_CTES.strip(), *parts]) + "\n" + body.strip() + "\n"


_WINDOWS = """windows AS (
    SELECT l.*, d.units,
           CASE WHEN l.date > m.m - 30 THEN 'current' ELSE 'reference' END AS window_label
    FROM lags l JOIN dense d ON d.category = l.category AND d.date = l.date,
         (SELECT max(date) AS m FROM dense) m
    WHERE l.date > m.m - 120
)"""

_KS = """long AS (
    UNPIVOT (SELECT window_label, lag_7, lag_14, lag_30, rolling_7d, rolling_30d, units FROM windows)
    ON lag_7, lag_14, lag_30, rolling_7d, rolling_30d, units INTO NAME column_name VALUE value
),
stats AS (
    SELECT column_name,
           count(*) FILTER (WHERE window_label = 'reference') AS n_ref,
           count(*) FILTER (WHERE window_label = 'current') AS n_cur,
           avg(value) FILTER (WHERE window_label = 'reference') AS mean_ref,
           avg(value) FILTER (WHERE window_label = 'current') AS mean_cur
    FROM long GROUP BY column_name
),
per_value AS (
    SELECT column_name, value,
           count(*) FILTER (WHERE window_label = 'reference') AS r,
           count(*) FILTER (WHERE window_label = 'current') AS c
    FROM long GROUP BY column_name, value
),
cdf AS (
    SELECT p.column_name,
           abs(CAST(sum(p.r) OVER w AS DOUBLE) / s.n_ref - CAST(sum(p.c) OVER w AS DOUBLE) / s.n_cur) AS d
    FROM per_value p JOIN stats s ON s.column_name = p.column_name
    WINDOW w AS (PARTITION BY p.column_name ORDER BY p.value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
ks AS (
    SELECT s.column_name, s.n_ref, s.n_cur, coalesce(max(c.d), 0.0) AS statistic, s.mean_ref, s.mean_cur
    FROM stats s LEFT JOIN cdf c ON c.column_name = s.column_name
    GROUP BY s.column_name, s.n_ref, s.n_cur, s.mean_ref, s.mean_cur
),
ks_tested AS (
    SELECT k.*, CASE WHEN t < 0.05 THEN 1.0
                     ELSE least(1.0, greatest(0.0, 2.0 * (SELECT sum(CASE WHEN i % 2 = 1 THEN 1.0 ELSE -1.0 END
                                                              * exp(-2.0 * i * i * t * t))
                                                          FROM range(1, 201) r(i)))) END AS p_value
    FROM (SELECT *, statistic * sqrt(CAST(n_ref * n_cur AS DOUBLE) / (n_ref + n_cur)) AS t FROM ks) k
),
drift AS (
    SELECT CAST(count(*) FILTER (WHERE column_name <> 'units' AND drifted) AS INTEGER) AS n_drifted,
           CAST(5 AS INTEGER) AS n_features,
           count(*) FILTER (WHERE column_name <> 'units' AND drifted) / 5.0 AS drift_score,
           coalesce(max(CASE WHEN column_name = 'units' THEN CAST(drifted AS DOUBLE) END), 0.0) AS target_drift
    FROM (SELECT *, coalesce(p_value < 0.05 AND abs(mean_cur - mean_ref) / (abs(mean_ref) + 1e-9) >= 0.30,
                             false) AS drifted
          FROM ks_tested)
)"""

DRIFT_WINDOWS_SQL = _with(PANEL_CTES, LAG_CTES, _WINDOWS, body="SELECT category, date, window_label FROM windows")

KS_DRIFT_STATISTICS_SQL = _with(PANEL_CTES, LAG_CTES, _WINDOWS, _KS, body="""
SELECT column_name, n_ref, n_cur, statistic, p_value, mean_ref, mean_cur FROM ks_tested
""")

DRIFT_SCORE_SQL = _with(PANEL_CTES, LAG_CTES, _WINDOWS, _KS, body="SELECT * FROM drift")

_ERRORS = """round_even(avg(abs((units - p) / units)) FILTER (WHERE units <> 0), 4) AS mape,
       round_even(avg(abs(units - p) / ((abs(units) + abs(p)) / 2 + 1e-9)), 4) AS smape,
       round_even(sqrt(avg((units - p) * (units - p))), 4) AS rmse"""

FORECAST_METRICS_SQL = _with(PANEL_CTES, LAG_CTES, body=f"""
SELECT category, count(*) AS n, {_ERRORS}
FROM (SELECT l.category, l.lag_7 AS p, d.units
      FROM lags l JOIN dense d ON d.category = l.category AND d.date = l.date
      WHERE l.date > (SELECT max(date) FROM dense) - 30)
GROUP BY GROUPING SETS ((category), ())
""")

MODEL_HEALTH_SQL = _with(PANEL_CTES, LAG_CTES, _WINDOWS, _KS, body="""
SELECT d.drift_score, d.target_drift, e.mape, e.rmse,
       d.drift_score >= 0.5 OR coalesce(e.mape >= 0.30, false) AS breached
FROM drift d,
     (SELECT round_even(avg(abs((units - lag_7) / units)) FILTER (WHERE units <> 0), 4) AS mape,
             round_even(sqrt(avg((units - lag_7) * (units - lag_7))), 4) AS rmse
      FROM windows WHERE window_label = 'current') e
""")

RETRAIN_DECISION_SQL = """
WITH latest AS (
    SELECT * FROM model_metrics ORDER BY measured_at DESC, metric_id DESC LIMIT 1
)
SELECT l.metric_id,
       CASE WHEN l.metric_id IS NULL THEN NULL ELSE coalesce(l.drift_score >= 0.5, false) END AS drift_alert,
       CASE WHEN l.metric_id IS NULL THEN NULL ELSE coalesce(l.mape >= 0.30, false) END AS mape_alert,
       CASE WHEN coalesce(l.drift_score >= 0.5, false) OR coalesce(l.mape >= 0.30, false)
                 OR coalesce(l.breached, false) THEN 'trigger_retrain' ELSE 'no_action' END AS action
FROM (SELECT 1) one LEFT JOIN latest l ON true
"""

_RUNS = """runs AS (
    SELECT f.run_id, f.dag_id, l.status, l.rows_processed, f.started_at, l.ended_at, f.error_message,
           f.run_at, f.created_at
    FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY created_at) AS rn
                         FROM pipeline_runs) WHERE rn = 1) f
    JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY created_at DESC) AS rn
                         FROM pipeline_runs) WHERE rn = 1) l ON l.run_id = f.run_id
)"""

RUN_HEALTH_SQL = f"""
WITH {_RUNS},
newest AS (SELECT * FROM runs ORDER BY created_at DESC, run_id DESC LIMIT 50)
SELECT (SELECT status FROM runs ORDER BY created_at DESC, run_id DESC LIMIT 1) AS last_status,
       (SELECT coalesce(status = 'success', false) FROM runs ORDER BY created_at DESC, run_id DESC LIMIT 1)
           AS last_ok,
       (SELECT 100.0 * count(*) FILTER (WHERE status = 'success') / nullif(count(*), 0) FROM newest)
           AS success_pct,
       (SELECT (epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(max(created_at))) / 3.6e9
        FROM runs WHERE status = 'success') AS hours_since_success
"""

METRIC_SERIES_SQL = """
SELECT metric_id, measured_at, mape, drift_score, rmse FROM model_metrics
WHERE measured_at BETWEEN TIMESTAMPTZ '2025-03-01 00:00:00+00' AND TIMESTAMPTZ '2025-06-30 23:59:59+00'
ORDER BY measured_at, metric_id
"""

LATEST_MONITORING_SNAPSHOT_SQL = """
SELECT l.metric_id, l.measured_at, l.model_version, l.drift_score, l.mape, l.rmse, l.breached,
       (SELECT max(occurred_at) FROM retrain_events WHERE promoted) AS last_promotion_at
FROM (SELECT 1) one
LEFT JOIN (SELECT * FROM model_metrics ORDER BY measured_at DESC, metric_id DESC LIMIT 1) l ON true
"""

TRAINING_GATE_SQL = _with(_RUNS, body="""
SELECT l.run_id AS latest_run_id, l.status AS latest_status, f.n AS fact_rows,
       NOT (coalesce(l.status = 'failed', false) OR f.n = 0) AS allowed
FROM (SELECT count(*) AS n FROM fact_sales) f
LEFT JOIN (SELECT * FROM runs ORDER BY run_at DESC, run_id DESC LIMIT 1) l ON true
""")

PROMOTION_GATE_SQL = """
SELECT event_id,
       CASE WHEN new_mape IS NULL THEN false WHEN current_mape IS NULL THEN true
            ELSE new_mape <= current_mape * 1.05 END AS promote,
       CASE WHEN new_mape IS NULL THEN 'no candidate metric' WHEN current_mape IS NULL THEN 'no current model'
            WHEN new_mape <= current_mape * 1.05 THEN 'within tolerance' ELSE 'worse than tolerance' END AS reason
FROM retrain_events
"""

MODEL_VERSIONS_SQL = """
WITH ranked AS (
    SELECT *, CASE WHEN coalesce(promoted, false)
                   THEN row_number() OVER (PARTITION BY coalesce(promoted, false)
                                           ORDER BY occurred_at DESC, event_id DESC) END AS rk
    FROM retrain_events
)
SELECT event_id, model_version, occurred_at AS trained_at, new_mape AS mape, coalesce(promoted, false) AS promoted,
       coalesce(rk = 1, false) AS is_current, coalesce(rk <= 5, false) AS retained
FROM ranked
"""

CUSTOMER_FEATURES_SQL = _with(body="""
SELECT customer_key, frequency, monetary, units, total_discount, first_order, last_order,
       CAST(greatest(DATE '2026-01-01' - last_order, 0) AS INTEGER) AS recency_days,
       CAST(greatest(last_order - first_order, 0) AS INTEGER) AS tenure_days,
       CAST(sign(cents) * (CASE WHEN 2 * (abs(cents) % frequency) > frequency THEN abs(cents) // frequency + 1
                                WHEN 2 * (abs(cents) % frequency) = frequency
                                    THEN abs(cents) // frequency + (abs(cents) // frequency) % 2
                                ELSE abs(cents) // frequency END) AS DOUBLE) / 100 AS aov,
       least(1.0, greatest(0.0, CAST(total_discount AS DOUBLE)
                                / CASE WHEN monetary > 0 THEN CAST(monetary AS DOUBLE) ELSE 1.0 END)) AS discount_rate
FROM (SELECT customer_key, count(DISTINCT order_id) AS frequency, sum(revenue) AS monetary,
             sum(quantity) AS units, sum(discount) AS total_discount,
             CAST(round(sum(revenue) * 100) AS HUGEINT) AS cents,
             CAST(strptime(CAST(min(date_key) AS VARCHAR), '%Y%m%d') AS DATE) AS first_order,
             CAST(strptime(CAST(max(date_key) AS VARCHAR), '%Y%m%d') AS DATE) AS last_order
      FROM fact_sales GROUP BY customer_key)
""")

_BASELINE = """hist AS (
    SELECT category, min(date) AS first_date, max(date) AS last_date FROM sparse GROUP BY category
),
seed AS (
    SELECT h.category, h.last_date,
           list(coalesce(s.units, 0.0) ORDER BY g.d) AS vals
    FROM hist h,
         unnest(generate_series(CAST(greatest(h.first_date, h.last_date - 6) AS TIMESTAMP),
                                CAST(h.last_date AS TIMESTAMP), INTERVAL 1 DAY)) g(d)
    LEFT JOIN sparse s ON s.category = h.category AND s.date = CAST(g.d AS DATE)
    GROUP BY h.category, h.last_date
),
steps AS (
    SELECT category, last_date, 0 AS step, vals, CAST(NULL AS DOUBLE) AS prediction FROM seed
    UNION ALL
    SELECT category, last_date, step + 1, list_append(vals, p), p
    FROM (SELECT *, greatest(0.0, list_sum(vals[greatest(len(vals) - 6, 1):]) / len(vals[greatest(len(vals) - 6, 1):]))
                        AS p
          FROM steps WHERE step < 30)
),
baseline AS (
    SELECT category, CAST(last_date + step AS DATE) AS date, prediction FROM steps WHERE step > 0
)"""

RECURSIVE_FORECAST_BASELINE_SQL = _with(PANEL_CTES, _BASELINE, body="SELECT * FROM baseline")

_COVER = """stock AS (
    SELECT p.category, sum(s.stock_quantity) AS stock_units, sum(s.stock_quantity * p2.price_eur) AS value_eur
    FROM stock_levels s
    JOIN dim_product p ON p.product_id = lower(s.product_id)
    JOIN stg_products p2 ON p2.product_id = p.product_id
    GROUP BY p.category
),
cover AS (
    SELECT s.category, s.stock_units, s.value_eur,
           round_even(f.total, 1) AS forecast_total,
           round_even(s.stock_units / greatest(0.01, f.total / f.n), 1) AS days_of_cover
    FROM stock s
    LEFT JOIN (SELECT category, sum(prediction) AS total, count(*) AS n FROM baseline GROUP BY category) f
           ON f.category = s.category
)"""

DAYS_OF_COVER_SQL = _with(PANEL_CTES, _BASELINE, _COVER, body="""
SELECT category, stock_units, forecast_total, days_of_cover FROM cover
""")

_TREND = """trend AS (
    SELECT category,
           CASE WHEN count(*) >= 16 AND coalesce(sum(units) FILTER (WHERE rn > 14), 0) > 0
                THEN round_even(100.0 * (sum(units) FILTER (WHERE rn <= 14) - sum(units) FILTER (WHERE rn > 14))
                                / sum(units) FILTER (WHERE rn > 14), 1) END AS trend_pct
    FROM (SELECT *, row_number() OVER (PARTITION BY category ORDER BY date DESC) AS rn
          FROM daily WHERE category IS NOT NULL)
    WHERE rn <= 28 GROUP BY category
)"""

MARKETING_SIGNALS_SQL = _with(PANEL_CTES, _BASELINE, _COVER, _TREND, body="""
SELECT c.category, c.stock_units, CAST(round_even(c.value_eur, 0) AS DOUBLE) AS stock_value, t.trend_pct,
       c.forecast_total, c.days_of_cover,
       coalesce(c.days_of_cover > 45, false) AS dormant, coalesce(t.trend_pct <= -15, false) AS sales_drop
FROM cover c LEFT JOIN trend t ON t.category = c.category
""")

DORMANT_STOCK_SUMMARY_SQL = _with(PANEL_CTES, _BASELINE, _COVER, _TREND, body="""
SELECT coalesce(round_even(sum(stock_value) FILTER (WHERE dormant), 0), 0.0) AS dormant_value,
       coalesce(list(category ORDER BY category) FILTER (WHERE dormant AND category IS NOT NULL), [])
           AS dormant_categories,
       coalesce(list(category ORDER BY category) FILTER (WHERE sales_drop AND category IS NOT NULL), [])
           AS falling_categories
FROM (SELECT c.category, CAST(round_even(c.value_eur, 0) AS DOUBLE) AS stock_value,
             coalesce(c.days_of_cover > 45, false) AS dormant, coalesce(t.trend_pct <= -15, false) AS sales_drop
      FROM cover c LEFT JOIN trend t ON t.category = c.category)
""")

FORECAST_SNAPSHOT_SQL = _with(PANEL_CTES, _BASELINE, body="""
SELECT h.category,
       CAST(h.s AS DOUBLE) AS history_units, round_even(h.m, 2) AS history_mean,
       coalesce(round_even(f.s, 1), 0.0) AS forecast_total, coalesce(round_even(f.m, 2), 0.0) AS forecast_mean,
       coalesce(round_even(f.p, 1), 0.0) AS forecast_peak,
       (SELECT coalesce(list({'event_name': event_name, 'event_type': event_type,
                              'days_until': CAST(start_date - DATE '2026-01-01' AS INTEGER)}
                             ORDER BY start_date, calendar_event_id), [])
        FROM calendar_events
        WHERE start_date BETWEEN DATE '2026-01-01' AND DATE '2026-01-31') AS events
FROM (SELECT category, sum(units) AS s, avg(units) AS m
      FROM (SELECT *, row_number() OVER (PARTITION BY category ORDER BY date DESC) AS rn
            FROM daily WHERE category IS NOT NULL) WHERE rn <= 30 GROUP BY category) h
LEFT JOIN (SELECT category, sum(prediction) AS s, avg(prediction) AS m, max(prediction) AS p
           FROM baseline GROUP BY category) f ON f.category = h.category
""")

EXECUTIVE_SNAPSHOT_SQL = _with(body="""
SELECT (SELECT {'revenue': coalesce(sum(revenue), 0), 'orders': count(DISTINCT order_id),
                'units': coalesce(sum(quantity), 0),
                'aov': CASE WHEN count(DISTINCT order_id) = 0 THEN 0
                            ELSE round(coalesce(sum(revenue), 0) / count(DISTINCT order_id), 6) END}
        FROM fact_sales WHERE date_key BETWEEN 20251003 AND 20251231) AS kpis,
       (SELECT coalesce(list({'category': category, 'revenue': revenue, 'units': units}
                             ORDER BY revenue DESC, category ASC NULLS LAST), [])
        FROM (SELECT p.category, sum(f.revenue) AS revenue, sum(f.quantity) AS units
              FROM fact_sales f JOIN dim_product p ON p.product_key = f.product_key
              WHERE f.date_key BETWEEN 20251003 AND 20251231 GROUP BY p.category)) AS categories,
       (SELECT coalesce(list({'channel_name': channel_name, 'revenue': revenue}
                             ORDER BY revenue DESC, channel_name ASC NULLS LAST), [])
        FROM (SELECT c.channel_name, sum(f.revenue) AS revenue
              FROM fact_sales f JOIN dim_channel c ON c.channel_key = f.channel_key
              WHERE f.date_key BETWEEN 20251003 AND 20251231 GROUP BY c.channel_name)) AS channels
""")
