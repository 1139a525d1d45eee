"""What the gold tables' columns mean, stored with the tables themselves.

Descriptions and tags are written as column metadata.  Parquet keeps them in the
file footers, so whoever reads a gold table has them, and the catalogue is read
back from the written tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_KEYS = {
    "customer_key": "Hash of the customer's id; joins sales with the customer dimension.",
    "product_key": "Hash of the product's id; joins sales with the product dimension.",
    "channel_key": "Hash of the channel's name; joins sales with the channel dimension.",
    "calendar_event_key": "Hash of the event's id; joins sales with the event dimension.",
    "date_key": "The day as a whole number, year first (yyyymmdd).",
}
_EVENT = {
    "event_name": "What the holiday, season or sale is called in the calendar.",
    "event_type": "Kind of occasion as the calendar records it, such as religious or retail.",
}
_SUMS = {
    "total_revenue": "Sum of the line totals in euros, before discounts.",
    "total_discount": "Sum of the order discounts that fall to these lines, in euros.",
    "total_margin": "Revenue less the assumed cost of goods, in euros.",
    "order_count": "How many different orders the lines belong to.",
    "units_sold": "Pieces sold over all lines.",
}
DESCRIPTIONS = {
    "dim_customer": {
        "customer_key": _KEYS["customer_key"],
        "customer_id": "The shop's own identifier of the person who orders, in lower case.",
        "country": "Where the customer lives, as typed at registration.",
        "city": "Town given at registration; often missing.",
        "segment": "Whether marketing may address the customer (engaged) or not (standard).",
        "acquisition_source": "How the customer first found the shop.",
    },
    "dim_product": {
        "product_key": _KEYS["product_key"],
        "product_id": "The shop's own identifier of the article, in lower case.",
        "sku": "Stock number under which the warehouse handles the article.",
        "product_name": "Title of the article in the shop.",
        "category": "Product group the article belongs to; missing if its group is unknown.",
        "seasonality_tag": "Season or holiday for which the article is mainly bought.",
    },
    "dim_date": {
        "date_key": _KEYS["date_key"], "date": "The calendar day itself.", "day": "Number of the day within its month.",
        "week": "ISO week of the year, which starts on a Monday.", "month": "Month of the year, 1 to 12.",
        "quarter": "Quarter of the year, 1 to 4.", "year": "Calendar year.", "is_weekend": "True on Saturdays and Sundays.",
    },
    "dim_channel": {
        "channel_key": _KEYS["channel_key"],
        "channel_name": "Where the order came from, such as a social network; 'direct' if unrecorded.",
    },
    "dim_calendar_event": {
        "calendar_event_key": _KEYS["calendar_event_key"],
        "calendar_event_id": "Identifier of the entry in the shop's calendar, in lower case.", **_EVENT,
        "start_date": "First day of the occasion.", "end_date": "Last day of the occasion, included.",
    },
    "fact_sales": {
        "sale_key": "Hash of the order line's id; one value per line sold.",
        "order_id": "Order the line belongs to, in lower case.", **_KEYS,
        "calendar_event_key": "Hash of the narrowest calendar event on the day of the order; missing outside events.",
        "quantity": "Pieces sold on this line.", "revenue": "Line total in euros, before discounts.",
        "discount": "Share of the order's discount, in proportion to the line total, in euros.",
        "shipping_cost": "Equal share of the order's shipping cost, in euros.",
        "margin": "Line total less an assumed cost of 60% of the list price, in euros.",
    },
    "daily_revenue": {
        "date": "Day on which the orders were placed (UTC).", "year": "Calendar year of that day.",
        "month": "Month of that day, 1 to 12.", "week": "ISO week of that day.", **_SUMS,
        "total_shipping": "Sum of the shipping cost that falls to these lines, in euros.",
    },
    "sales_by_calendar_event": {
        **_EVENT, "year": "Calendar year in which the sales took place.", **_SUMS,
        "avg_unit_revenue": "Mean price per piece over the lines, in euros.",
    },
    "top_products": {
        "sku": "Stock number under which the warehouse handles the article.",
        "product_name": "Title of the article in the shop.", "category": "Product group the article belongs to.",
        "seasonality_tag": "Season or holiday for which the article is mainly bought.", **_SUMS,
    },
}
# Columns that lead to a person; the tables that hold them are kept for five years, all others for ten.
PERSONAL = {("dim_customer", "customer_id"), ("fact_sales", "customer_key")}
PERSONAL_DAYS, OTHER_DAYS = 1825, 3650


def describe(df: DataFrame, table: str) -> DataFrame:
    """``df`` with description, class and retention attached to every column."""
    days = PERSONAL_DAYS if any(t == table for t, _ in PERSONAL) else OTHER_DAYS
    tags = lambda name: {"comment": DESCRIPTIONS[table][name], "pii": (table, name) in PERSONAL,
                         "classification": "C3" if (table, name) in PERSONAL else "C2", "retention_days": days}
    return df.select(*[F.col(f.name).alias(f.name, metadata={**f.metadata, **tags(f.name)}) for f in df.schema.fields])


def catalogue(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of the written tables, with its stored tags and how many rows lack it."""
    rows = []
    for table, df in tables.items():
        counts = df.agg(F.count("*"), *[F.count(F.col(c)) for c in df.columns]).first()
        for field, filled in zip(df.schema.fields, counts[1:]):
            tags = field.metadata
            rows.append((table, field.name, tags["comment"], tags["pii"], tags["classification"], tags["retention_days"],
                         counts[0], counts[0] - filled))
    return spark.createDataFrame(rows, "table_name string, column_name string, description string, pii boolean, "
                                       "classification string, retention_days int, row_count bigint, null_count bigint")
