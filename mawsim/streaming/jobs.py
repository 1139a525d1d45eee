"""Streaming and landing jobs over one source folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from mawsim.session import fresh_dir, work_dir
from mawsim.sources.tables import Sources
from mawsim.streaming.landing import LandingTable, daily_manifest, read_manifests, write_manifests
from mawsim.streaming.orders_refresh import orders_stream_refresh
from mawsim.streaming.stock_levels import live_stock_levels

__all__ = ["orders_stream_refresh", "live_stock_levels", "order_landing_catch_up", "bronze_daily_manifest", "read_manifests"]

# A run sequence exercising first-use backfill, a repeated run and a later catch-up.
DEFAULT_RUNS = (dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc),
                dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc),
                dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc))


def order_landing_catch_up(spark: SparkSession, source_dir: str, runs=DEFAULT_RUNS,
                           root: str | None = None) -> DataFrame:
    """Land the order feed with a sequence of catch-up runs; return the landed target.

    Each call starts from an empty target unless ``root`` names an existing one.
    """
    table = LandingTable(spark, root or fresh_dir(spark, source_dir, "landing"))
    feed = Sources(spark, source_dir).shop_orders
    for now in runs:
        table.catch_up(feed, now)
    return table.rows()


def bronze_daily_manifest(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Write one JSON manifest per order day (partitioned by year/month/day) and return them."""
    src = Sources(spark, source_dir)
    path = path or work_dir(spark, source_dir, "bronze/manifests")
    write_manifests(daily_manifest(src.shop_orders, src.calendar_events), path)
    return read_manifests(spark, path)
