"""Stock-signal, forecast-snapshot and briefing jobs built on the stand-in forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mawsim.operators import baseline, briefing, demand as dem, reports, stock
from mawsim.operators.governance import assert_no_pii
from mawsim.plans.features import DemandPanel
from mawsim.plans.warehouse import Warehouse
from mawsim.session import checkpoint_root


def _stock(p: DemandPanel) -> DataFrame:
    return reports.stock_by_category(p.wh.stg_inventory, p.wh.stg_products, p.wh.dim_product)


def recursive_forecast_baseline(spark: SparkSession, source_dir: str, horizon: int = 30) -> DataFrame:
    """Recursive moving-average forecast per category."""
    p = DemandPanel(spark, source_dir)
    return baseline.moving_average_forecast(p.daily, p.keys, horizon)


def _cover(p: DemandPanel, forecast: DataFrame | None = None) -> DataFrame:
    forecast = forecast if forecast is not None else baseline.moving_average_forecast(p.daily, p.keys, 30)
    return stock.days_of_cover(_stock(p), forecast, p.keys)


def days_of_cover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days of stock cover per category from the stand-in forecast."""
    p = DemandPanel(spark, source_dir)
    return _cover(p).select(*p.keys, "stock_units", "forecast_total", "days_of_cover")


def _signals(p: DemandPanel, lead_time: int, forecast: DataFrame | None = None) -> DataFrame:
    cover = _cover(p, forecast).withColumn("stock_value", F.bround("stock_value_eur", 0).cast("double"))
    return stock.marketing_signals(cover, dem.demand_trend(p.daily, p.keys), p.keys, lead_time)


def marketing_signals(spark: SparkSession, source_dir: str, lead_time: int = stock.DEFAULT_LEAD_TIME) -> DataFrame:
    """Per-category stock, value, trend, cover and dormant / falling flags."""
    p = DemandPanel(spark, source_dir)
    return _signals(p, lead_time).select(*p.keys, "stock_units", "stock_value", "trend_pct", "forecast_total",
                                         "days_of_cover", "dormant", "sales_drop")


def dormant_stock_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Value in dormant stock with the sorted dormant and falling categories."""
    p = DemandPanel(spark, source_dir)
    return stock.dormant_stock_summary(_signals(p, stock.DEFAULT_LEAD_TIME))


def restock_signal(spark: SparkSession, source_dir: str, lead_time: int = stock.DEFAULT_LEAD_TIME) -> DataFrame:
    """Stock-out risk before delivery, restock status and reorder quantity per category."""
    p = DemandPanel(spark, source_dir)
    return stock.restock_signal(_cover(p), lead_time).select(
        *p.keys, "days_of_cover", "stockout_before_delivery", "restock_status", "reorder_qty")


def forecast_snapshot(spark: SparkSession, source_dir: str, today=dt.date(2026, 1, 1)) -> DataFrame:
    """Recent actuals, 30-day stand-in forecast summary and upcoming events per category."""
    p = DemandPanel(spark, source_dir)
    history = dem.recent_history(p.daily, p.keys, 30)
    forecast = baseline.moving_average_forecast(p.daily, p.keys, 30)
    upcoming = stock.events_within(p.wh.src.calendar_events, today, 30)
    return stock.forecast_snapshot(history, forecast, upcoming, p.keys)


def executive_snapshot(spark: SparkSession, source_dir: str, start=dt.date(2025, 10, 3),
                       end=dt.date(2025, 12, 31)) -> DataFrame:
    """KPIs, category and channel rankings for a range as one nested record."""
    return _snapshot(spark, source_dir, start, end)


def _snapshot(spark: SparkSession, source_dir: str, start: dt.date, end: dt.date) -> DataFrame:
    """The snapshot of a range; only its orders are read, and its part of the fact is built once."""
    checkpoint_root(spark)
    wh = Warehouse(spark, source_dir, start, end)
    fact = wh.fact_sales.select("order_id", "product_key", "channel_key", "date_key", "quantity", "revenue").checkpoint()
    return briefing.executive_snapshot(fact, wh.dim_product, wh.dim_channel, start, end)


def event_stock_plan(spark: SparkSession, source_dir: str, today: dt.date = dt.date(2025, 2, 1), days: int = 60) -> DataFrame:
    """Stock against expected sales in each calendar event of the next ``days`` days."""
    p = DemandPanel(spark, source_dir)
    return stock.event_stock_plan(p.wh.src.calendar_events, p.daily, p.dense, _stock(p), today, days)


def executive_data_overview(spark: SparkSession, source_dir: str, days: int = 90,
                            lead_time: int = stock.DEFAULT_LEAD_TIME, fallback=dt.date(2026, 1, 1)) -> DataFrame:
    """Briefing for the last ``days`` days up to the reporting 'today'.

    KPIs and rankings of the window, per-category stock signals, the dormant
    stock summary and upcoming events, checked for personal fields and also
    serialised as one JSON document.  'Today' is the day after the last sale
    (``fallback`` without sales).
    """
    p = DemandPanel(spark, source_dir)
    last = p.daily.agg(F.max("date").alias("day")).first()["day"]
    today = last + dt.timedelta(days=1) if last else fallback
    start = today - dt.timedelta(days=days)
    snap = _snapshot(spark, source_dir, start, today)
    found = _signals(p, lead_time).checkpoint()
    signals = found.select(*p.keys, "stock_units", "stock_value", "trend_pct", "forecast_total", "days_of_cover", "dormant", "sales_drop")
    sig_row = signals.agg(F.sort_array(F.collect_list(F.struct(*signals.columns))).alias("stock_signals"))
    summary = stock.dormant_stock_summary(found).select(
        F.struct("dormant_value", "dormant_categories", "falling_categories").alias("dormant_stock"))
    upcoming = stock.events_within(p.wh.src.calendar_events, today, 60).withColumnRenamed(
        "events", "upcoming_events")
    header = spark.createDataFrame([(today, start)], "as_of date, window_start date")
    row = briefing._one_row(header, snap, sig_row, summary, upcoming)
    assert_no_pii(row)
    return row.withColumn("briefing_json", briefing.to_briefing_json(row))
