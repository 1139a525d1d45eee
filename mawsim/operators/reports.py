"""Sales reports over the gold star schema.

All are partial + final hash aggregates over the fact; joins go to small
dimensions.  Date ranges are inclusive and are pushed down as ``date_key``
predicates on the fact, so a partitioned fact prunes files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mawsim.functions.columns import date_of_key


def _as_date(value) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def _key(value) -> int:
    d = _as_date(value)
    return d.year * 10000 + d.month * 100 + d.day


def fact_in_range(fact: DataFrame, start, end) -> DataFrame:
    """Fact rows whose day lies in [start, end] (a ``date_key`` range predicate)."""
    return fact.filter(F.col("date_key").between(_key(start), _key(end)))


def daily_revenue(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per date with sales: revenue, discount, shipping, margin, distinct orders, units."""
    per_key = fact.groupBy("date_key").agg(
        F.sum("revenue").alias("total_revenue"),
        F.sum("discount").alias("total_discount"),
        F.sum("shipping_cost").alias("total_shipping"),
        F.sum("margin").alias("total_margin"),
        F.countDistinct("order_id").alias("order_count"),
        F.sum("quantity").cast("bigint").alias("units_sold"),
    )
    dates = dim_date.select("date_key", "date", "year", "month", "week")
    return per_key.join(F.broadcast(dates), "date_key").select(
        "date", "year", "month", "week", "total_revenue", "total_discount", "total_shipping",
        "total_margin", "order_count", "units_sold")


def sales_by_calendar_event(fact: DataFrame, dim_event: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per (event name, event type, year): sums, distinct orders and mean revenue per unit.

    Sales outside every event are dropped.  The mean revenue per unit is a mean
    of line ratios (lines with quantity 0 skipped), rounded half away from zero.
    """
    events = dim_event.select("calendar_event_key", "event_name", "event_type")
    years = dim_date.select("date_key", "year")
    ratio = F.try_divide(F.col("revenue"), F.when(F.col("quantity") != 0, F.col("quantity")))
    grouped = (fact.filter(F.col("calendar_event_key").isNotNull())
               .join(events, "calendar_event_key")
               .join(F.broadcast(years), "date_key")
               .groupBy("event_name", "event_type", "year")
               .agg(F.sum("revenue").alias("total_revenue"),
                    F.sum("discount").alias("total_discount"),
                    F.sum("margin").alias("total_margin"),
                    F.countDistinct("order_id").alias("order_count"),
                    F.sum("quantity").cast("bigint").alias("units_sold"),
                    F.avg(ratio).alias("_avg_ratio")))
    return grouped.select(
        "event_name", "event_type", "year", "total_revenue", "total_discount", "total_margin",
        "order_count", "units_sold",
        F.round("_avg_ratio", 2).cast("decimal(20,2)").alias("avg_unit_revenue"))


def top_products(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Every sold product ranked by revenue, with units and distinct orders (no limit).

    Aggregates per product key first (SKUs are distinct), so the join with the
    product attributes carries one row per product rather than per line.
    """
    keys = ["sku", "product_name", "category", "seasonality_tag"]
    per_product = fact.groupBy("product_key").agg(
        F.sum("revenue").alias("total_revenue"),
        F.sum("quantity").cast("bigint").alias("units_sold"),
        F.countDistinct("order_id").alias("order_count"))
    products = dim_product.select("product_key", *keys)
    return (per_product.join(products, "product_key")
            .select(*keys, "total_revenue", "units_sold", "order_count")
            .orderBy(F.col("total_revenue").desc(), *keys))


def sales_kpis(fact: DataFrame, start, end) -> DataFrame:
    """One row for the range: revenue, distinct orders, units and average order value."""
    agg = fact_in_range(fact, start, end).agg(
        F.coalesce(F.sum("revenue"), F.lit(0).cast("decimal(20,2)")).alias("revenue"),
        F.countDistinct("order_id").alias("orders"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
    )
    aov = F.when(F.col("orders") == 0, F.lit(0)).otherwise(
        F.try_divide(F.col("revenue"), F.col("orders")))
    return agg.select("revenue", "orders", "units", F.round(aov, 6).cast("decimal(20,6)").alias("aov"))


def revenue_by_day(fact: DataFrame, start, end) -> DataFrame:
    """Daily revenue and units over the range; days without sales are absent."""
    return (fact_in_range(fact, start, end)
            .groupBy("date_key")
            .agg(F.sum("revenue").alias("revenue"), F.sum("quantity").cast("bigint").alias("units"))
            .select(date_of_key("date_key").alias("date"), "revenue", "units")
            .orderBy("date"))


def top_categories(fact: DataFrame, dim_product: DataFrame, start, end) -> DataFrame:
    """Revenue and units per category over the range, highest revenue first."""
    products = dim_product.select("product_key", "category")
    return (fact_in_range(fact, start, end)
            .join(products, "product_key")
            .groupBy("category")
            .agg(F.sum("revenue").alias("revenue"), F.sum("quantity").cast("bigint").alias("units"))
            .orderBy(F.col("revenue").desc(), F.col("category").asc_nulls_last()))


def top_channels(fact: DataFrame, dim_channel: DataFrame, start, end) -> DataFrame:
    """Revenue per acquisition channel over the range, highest first."""
    channels = dim_channel.select("channel_key", "channel_name")
    return (fact_in_range(fact, start, end)
            .join(channels, "channel_key")
            .groupBy("channel_name")
            .agg(F.sum("revenue").alias("revenue"))
            .orderBy(F.col("revenue").desc(), F.col("channel_name").asc_nulls_last()))


def revenue_by_event(fact: DataFrame, dim_event: DataFrame) -> DataFrame:
    """Revenue per event name; sales outside every event form the row 'Baseline'."""
    per_key = fact.groupBy("calendar_event_key").agg(F.sum("revenue").alias("revenue"))
    events = dim_event.select("calendar_event_key", "event_name")
    return (per_key.join(events, "calendar_event_key", "left")
            .groupBy(F.coalesce(F.col("event_name"), F.lit("Baseline")).alias("event_name"))
            .agg(F.sum("revenue").cast("decimal(20,2)").alias("revenue"))
            .orderBy(F.col("revenue").desc(), "event_name"))


def daily_demand(fact: DataFrame, dim_product: DataFrame, keys: tuple[str, ...] = ("category",)) -> DataFrame:
    """Units sold per series key and day as a double: the sparse demand series.

    Aggregates to (product, day) before joining the product attributes, so the
    join carries one row per product and day, not per line.
    """
    per_product_day = fact.groupBy("product_key", "date_key").agg(F.sum("quantity").alias("_q"))
    products = dim_product.select("product_key", *keys)
    return (per_product_day.join(products, "product_key")
            .groupBy(*keys, "date_key")
            .agg(F.sum("_q").cast("double").alias("units"))
            .select(*keys, date_of_key("date_key").alias("date"), "units"))


def list_categories(dim_product: DataFrame) -> DataFrame:
    """Sorted distinct non-NULL categories that have at least one product."""
    return (dim_product.select("category").filter(F.col("category").isNotNull())
            .distinct().orderBy("category"))


def data_frontier(fact: DataFrame, fallback) -> DataFrame:
    """The reporting 'today': the day after the last sale, or ``fallback`` with no sales."""
    fallback = _as_date(fallback)
    last = fact.agg(F.max("date_key").alias("k"))
    return last.select(F.coalesce(F.date_add(date_of_key("k"), 1), F.lit(fallback)).alias("today"))


def stock_by_category(stg_inventory: DataFrame, stg_products: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Stock units and retail value per category; stock rows of unknown products are dropped."""
    products = stg_products.select("product_id", "price_eur").join(
        dim_product.select("product_id", "category"), "product_id")
    return (stg_inventory.select("product_id", "stock_quantity")
            .join(products, "product_id")
            .groupBy("category")
            .agg(F.sum("stock_quantity").cast("bigint").alias("stock_units"),
                 F.sum(F.col("stock_quantity") * F.col("price_eur")).cast("decimal(30,2)")
                 .alias("stock_value_eur"))
            .orderBy(F.col("category").asc_nulls_first()))
