"""Silver layer: typed, de-duplicated views of the raw source tables.

Staging lower-cases identifiers (sources mix the case of UUIDs), keeps one row
per identifier (exports replay rows) and otherwise passes values through as
stored.  Nothing is validated here; the quality checks do that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mawsim.functions.columns import lower_id, utc_day


def _lower(df: DataFrame, *cols: str) -> DataFrame:
    return df.withColumns({c: lower_id(c) for c in cols})


def stg_customers(customers: DataFrame) -> DataFrame:
    """One row per lower-cased customer_id; customer_id and email lower-cased."""
    return _lower(customers, "customer_id", "email").dropDuplicates(["customer_id"])


def stg_orders(orders: DataFrame) -> DataFrame:
    """One row per lower-cased order_id, with the UTC order day and 'direct' for a NULL channel.

    Replayed rows are exact copies, so keeping any row per order_id is exact.
    """
    return clean_orders(orders).dropDuplicates(["order_id"])


def clean_orders(orders: DataFrame) -> DataFrame:
    """Staged order columns, row by row: replays stay."""
    return _lower(orders, "order_id", "customer_id").select(
        "order_id", "customer_id", "order_date",
        utc_day("order_date").alias("order_day"),
        "total_amount", "discount_amount", "shipping_cost",
        "payment_status", "order_status",
        F.coalesce(F.col("acquisition_channel"), F.lit("direct")).alias("acquisition_channel"),
        "created_at",
    )


def stg_order_lines(lines: DataFrame) -> DataFrame:
    """One row per lower-cased order_item_id, hash-partitioned by order_id.

    Replays are whole-row copies, so (order_id, order_item_id) identifies the
    same rows as order_item_id alone.  De-duplicating on that pair after a
    single shuffle by order_id leaves the lines partitioned for the join with
    their order headers and for per-order line counts: one shuffle of the
    largest table serves all three steps.
    """
    return clean_order_lines(lines).repartition("order_id").dropDuplicates(["order_id", "order_item_id"])


def clean_order_lines(lines: DataFrame) -> DataFrame:
    """Staged order lines, row by row: replays stay."""
    return _lower(lines, "order_item_id", "order_id", "product_id")


def stg_products(products: DataFrame) -> DataFrame:
    return _lower(products, "product_id", "category_id").dropDuplicates(["product_id"])


def stg_categories(categories: DataFrame) -> DataFrame:
    return _lower(categories, "category_id").dropDuplicates(["category_id"])


def stg_inventory(inventory: DataFrame) -> DataFrame:
    return _lower(inventory, "inventory_id", "product_id").dropDuplicates(["inventory_id"])


def stg_shipments(shipments: DataFrame) -> DataFrame:
    return _lower(shipments, "shipment_id", "order_id").dropDuplicates(["shipment_id"])


def stg_calendar_events(events: DataFrame) -> DataFrame:
    return _lower(events, "calendar_event_id").dropDuplicates(["calendar_event_id"])


def stg_marketing_events(events: DataFrame) -> DataFrame:
    """Marketing touches; the customer is NULL for anonymous visitors."""
    return _lower(events, "event_id", "customer_id").dropDuplicates(["event_id"])
