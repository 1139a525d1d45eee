"""Gold dimensions of the sales star schema.

Keys are md5 hex digests of lower-case natural ids, so rebuilding a
dimension from scratch reproduces the same keys and the fact never needs a
key-lookup table.  Dimensions keep no history: a rebuild replaces them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mawsim.functions.columns import date_key, hash_key, text_key

DEFAULT_DATE_START = dt.date(2023, 1, 1)
DEFAULT_DATE_END = dt.date(2027, 12, 31)

# Acquisition sources grouped into marketing segments by the 'source' rule.
SOCIAL_SOURCES = ("instagram", "tiktok")
AFFILIATE_SOURCES = ("affiliate",)


def _as_date(value) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def dim_customer(stg_customers: DataFrame, rule: str = "consent") -> DataFrame:
    """Customers with a hashed key and a marketing segment; no names or email.

    ``rule='consent'``: 'engaged' when marketing consent was given, else 'standard'.
    ``rule='source'``: 'social', 'affiliate' or 'direct' from the acquisition source.
    """
    if rule == "consent":
        segment = F.when(F.col("consent_marketing"), "engaged").otherwise("standard")
    elif rule == "source":
        src = F.col("acquisition_source")
        segment = (F.when(src.isin(*SOCIAL_SOURCES), "social")
                   .when(src.isin(*AFFILIATE_SOURCES), "affiliate")
                   .otherwise("direct"))
    else:
        raise ValueError(f"unknown segment rule {rule!r}")
    return stg_customers.select(
        hash_key("customer_id").alias("customer_key"),
        "customer_id", "country", "city",
        segment.alias("segment"),
        "acquisition_source",
    )


def dim_product(stg_products: DataFrame, stg_categories: DataFrame) -> DataFrame:
    """Products with a hashed key and their category name (NULL without a category)."""
    cats = stg_categories.select("category_id", F.col("category_name").alias("category"))
    return (stg_products.join(cats, "category_id", "left")
            .select(hash_key("product_id").alias("product_key"),
                    "product_id", "sku", "product_name", "category", "seasonality_tag"))


def dim_date(spark: SparkSession, start=DEFAULT_DATE_START, end=DEFAULT_DATE_END) -> DataFrame:
    """Inclusive day spine with yyyymmdd key, ISO week, month, quarter, year, weekend flag.

    Built from ``spark.range`` so the spine is generated in parallel.
    """
    start, end = _as_date(start), _as_date(end)
    n_days = (end - start).days + 1
    days = spark.range(max(n_days, 0)).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))
    return days.select(
        date_key("date").alias("date_key"),
        "date",
        F.dayofmonth("date").alias("day"),
        F.weekofyear("date").alias("week"),
        F.month("date").alias("month"),
        F.quarter("date").alias("quarter"),
        F.year("date").alias("year"),
        (F.weekday("date") >= 5).alias("is_weekend"),
    )


def dim_channel(stg_orders: DataFrame) -> DataFrame:
    """Distinct acquisition channels as stored ('direct' for none), keyed by md5 of the text."""
    names = stg_orders.select(F.col("acquisition_channel").alias("channel_name")).distinct()
    return names.select(text_key("channel_name").alias("channel_key"), "channel_name")


def dim_calendar_event(stg_calendar_events: DataFrame) -> DataFrame:
    """Every calendar window with a hashed key; overlapping windows all stay."""
    return stg_calendar_events.select(
        hash_key("calendar_event_id").alias("calendar_event_key"),
        "calendar_event_id", "event_name", "event_type", "start_date", "end_date")
