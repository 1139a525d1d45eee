"""The warehouse built from one folder of source tables.

``Warehouse`` assembles staging, dimensions and the sales fact lazily; every
report job takes what it needs from it, so each job's plan holds only the
scans and joins it uses.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mawsim.functions.columns import hash_key
from mawsim.operators import dimensions as dims
from mawsim.operators import fact as fact_ops
from mawsim.operators import staging
from mawsim.sources.tables import Sources


class Warehouse:
    """Silver and gold frames of one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str,
                 start: dt.date = dims.DEFAULT_DATE_START, end: dt.date = dims.DEFAULT_DATE_END,
                 segment_rule: str = "consent"):
        self.spark = spark
        self.source_dir = source_dir
        self.src = Sources(spark, source_dir)
        self.start = start
        self.end = end
        self.segment_rule = segment_rule

    # silver -----------------------------------------------------------------
    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.src.shop_customers)

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.src.shop_orders)

    @cached_property
    def stg_order_lines(self) -> DataFrame:
        return staging.stg_order_lines(self.src.order_lines)

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.src.products)

    @cached_property
    def stg_categories(self) -> DataFrame:
        return staging.stg_categories(self.src.product_categories)

    @cached_property
    def stg_inventory(self) -> DataFrame:
        return staging.stg_inventory(self.src.stock_levels)

    @cached_property
    def stg_shipments(self) -> DataFrame:
        return staging.stg_shipments(self.src.shipments)

    @cached_property
    def stg_calendar_events(self) -> DataFrame:
        return staging.stg_calendar_events(self.src.calendar_events)

    @cached_property
    def stg_marketing_events(self) -> DataFrame:
        return staging.stg_marketing_events(self.src.marketing_events)

    # gold -------------------------------------------------------------------
    @cached_property
    def dim_customer(self) -> DataFrame:
        return dims.dim_customer(self.stg_customers, self.segment_rule)

    @cached_property
    def dim_product(self) -> DataFrame:
        return dims.dim_product(self.stg_products, self.stg_categories)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dims.dim_date(self.spark, self.start, self.end)

    @cached_property
    def dim_channel(self) -> DataFrame:
        return dims.dim_channel(self.stg_orders)

    @cached_property
    def dim_calendar_event(self) -> DataFrame:
        return dims.dim_calendar_event(self.stg_calendar_events)

    def staged_orders_in_range(self) -> DataFrame:
        """Staged orders of the fact's date range, filtered at the scan."""
        raw = fact_ops.orders_in_day_range(self.src.shop_orders, self.start, self.end)
        return staging.stg_orders(raw)

    @cached_property
    def fact_sales(self) -> DataFrame:
        customers = self.src.shop_customers.select(F.lower("customer_id").alias("customer_id"))
        products = self.src.products.select(F.lower("product_id").alias("product_id"))
        return fact_ops.fact_sales(
            self.stg_order_lines, self.staged_orders_in_range(),
            customers, products, self._events_for_lookup(), self.start, self.end)

    def _events_for_lookup(self) -> DataFrame:
        """Calendar windows with lower-case ids; repeated rows pick the same window, so no de-duplication."""
        return self.src.calendar_events.withColumn("calendar_event_id", F.lower("calendar_event_id"))

    def product_costs(self) -> DataFrame:
        """(product_key, cost_eur) for the actual-cost margin."""
        return self.stg_products.select(hash_key("product_id").alias("product_key"), "cost_eur")

    def gold_tables(self) -> dict[str, DataFrame]:
        from mawsim.operators import reports
        return {
            "dim_customer": self.dim_customer,
            "dim_product": self.dim_product,
            "dim_date": self.dim_date,
            "dim_channel": self.dim_channel,
            "dim_calendar_event": self.dim_calendar_event,
            "fact_sales": self.fact_sales,
            "daily_revenue": reports.daily_revenue(self.fact_sales, self.dim_date),
            "sales_by_calendar_event": reports.sales_by_calendar_event(
                self.fact_sales, self.dim_calendar_event, self.dim_date),
            "top_products": reports.top_products(self.fact_sales, self.dim_product),
        }
