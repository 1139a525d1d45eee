"""Report jobs: each reads a source folder and returns one report DataFrame.

Default date ranges are the shop's standing reporting windows; pass other
dates to report on any range.  Sales reports build the fact from the sources
unless ``published`` asks for the published one, of which a date range reads only
its months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mawsim.operators import dimensions as dims
from mawsim.operators import fact as fact_ops
from mawsim.operators import marketing, reports
from mawsim.plans.publishing import published_fact
from mawsim.plans.warehouse import Warehouse
from mawsim.sources.tables import Sources, source_path


def _warehouse(spark: SparkSession, source_dir: str, published: bool, *days: dt.date) -> Warehouse:
    wh = Warehouse(spark, source_dir, *days)
    if published:
        wh.fact_sales = published_fact(spark, source_dir, *days)
    return wh


def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged customers: one row per customer, ids and email lower-cased."""
    return Warehouse(spark, source_dir).stg_customers


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged orders: replays removed, ids lower-cased, UTC order day, NULL channel as 'direct'."""
    return Warehouse(spark, source_dir).stg_orders


def dim_customer(spark: SparkSession, source_dir: str, rule: str = "consent") -> DataFrame:
    """Customer dimension with hashed key and marketing segment."""
    return Warehouse(spark, source_dir, segment_rule=rule).dim_customer


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension with hashed key and category name."""
    return Warehouse(spark, source_dir).dim_product


def dim_date(spark: SparkSession, source_dir: str, start=dims.DEFAULT_DATE_START,
             end=dims.DEFAULT_DATE_END) -> DataFrame:
    """Day spine of the warehouse's date range."""
    return dims.dim_date(spark, start, end)


def dim_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Acquisition channels with hashed keys."""
    return Warehouse(spark, source_dir).dim_channel


def dim_calendar_event(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar windows with hashed keys."""
    return Warehouse(spark, source_dir).dim_calendar_event


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact, built from scratch without side effects."""
    return Warehouse(spark, source_dir).fact_sales


def actual_cost_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line margins from each product's recorded unit cost."""
    wh = Warehouse(spark, source_dir)
    lines = wh.fact_sales.select("sale_key", "product_key", "revenue", "quantity").join(
        wh.product_costs(), "product_key")
    return fact_ops.actual_cost_margin(lines)


def daily_revenue(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """Daily sales totals with calendar parts."""
    wh = _warehouse(spark, source_dir, published)
    return reports.daily_revenue(wh.fact_sales, wh.dim_date)


def sales_by_calendar_event(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """Sales per calendar event and year."""
    wh = _warehouse(spark, source_dir, published)
    return reports.sales_by_calendar_event(wh.fact_sales, wh.dim_calendar_event, wh.dim_date)


def top_products(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """All sold products ranked by revenue."""
    wh = _warehouse(spark, source_dir, published)
    return reports.top_products(wh.fact_sales, wh.dim_product)


def sales_kpis(spark: SparkSession, source_dir: str, start=dt.date(2025, 1, 1),
               end=dt.date(2025, 3, 31), published: bool = False) -> DataFrame:
    """Headline KPIs of a date range (default: first quarter of 2025)."""
    return reports.sales_kpis(_warehouse(spark, source_dir, published, start, end).fact_sales, start, end)


def revenue_by_day(spark: SparkSession, source_dir: str, start=dt.date(2024, 11, 1),
                   end=dt.date(2024, 12, 31), published: bool = False) -> DataFrame:
    """Daily revenue and units of a date range (default: the 2024 holiday season)."""
    return reports.revenue_by_day(_warehouse(spark, source_dir, published, start, end).fact_sales, start, end)


def top_categories(spark: SparkSession, source_dir: str, start=dt.date(2025, 1, 1),
                   end=dt.date(2025, 6, 30), published: bool = False) -> DataFrame:
    """Category ranking of a date range (default: first half of 2025)."""
    wh = _warehouse(spark, source_dir, published, start, end)
    return reports.top_categories(wh.fact_sales, wh.dim_product, start, end)


def top_channels(spark: SparkSession, source_dir: str, start=dt.date(2025, 1, 1),
                 end=dt.date(2025, 6, 30), published: bool = False) -> DataFrame:
    """Channel ranking of a date range (default: first half of 2025)."""
    wh = _warehouse(spark, source_dir, published, start, end)
    return reports.top_channels(wh.fact_sales, wh.dim_channel, start, end)


def revenue_by_event(spark: SparkSession, source_dir: str, published: bool = False) -> DataFrame:
    """Revenue per event name, with 'Baseline' for sales outside events."""
    wh = _warehouse(spark, source_dir, published)
    return reports.revenue_by_event(wh.fact_sales, wh.dim_calendar_event)


def daily_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units per category and day (sparse)."""
    wh = Warehouse(spark, source_dir)
    return reports.daily_demand(wh.fact_sales, wh.dim_product, ("category",))


def sku_daily_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units per SKU and day (sparse), for forecasting many series at once."""
    wh = Warehouse(spark, source_dir)
    return reports.daily_demand(wh.fact_sales, wh.dim_product, ("sku",))


def list_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sorted distinct categories that have products."""
    return reports.list_categories(Warehouse(spark, source_dir).dim_product)


def data_frontier(spark: SparkSession, source_dir: str, fallback=dt.date(2026, 1, 1)) -> DataFrame:
    """The reporting 'today'."""
    return reports.data_frontier(Warehouse(spark, source_dir).fact_sales, fallback)


def stock_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock units and retail value per category."""
    wh = Warehouse(spark, source_dir)
    return reports.stock_by_category(wh.stg_inventory, wh.stg_products, wh.dim_product)


def marketing_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impressions, clicks, conversions and their rates per marketing source and campaign."""
    return marketing.funnel(Sources(spark, source_dir).marketing_events)


def campaign_attribution(spark: SparkSession, source_dir: str, window: dt.timedelta = dt.timedelta(days=30)) -> DataFrame:
    """Orders and revenue per marketing source and campaign that the customer clicked last before ordering."""
    wh = Warehouse(spark, source_dir)
    revenue = wh.fact_sales.groupBy("order_id").agg(F.sum("revenue").alias("revenue"))
    orders = wh.staged_orders_in_range().select("order_id", "customer_id", "order_date")
    return marketing.campaign_attribution(orders.join(revenue, "order_id"), wh.src.marketing_events, window)


def shipment_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered share, transit days and impossible dates per carrier."""
    return marketing.carrier_performance(Sources(spark, source_dir).shipments)


def stg_rag_conversations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Questions that customers put to the chat assistant."""
    return marketing.assistant_questions(spark.read.parquet(source_path(source_dir, "conversations")))
