"""Customer feature and segmentation jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from mawsim.operators import segments
from mawsim.plans.warehouse import Warehouse
from mawsim.session import work_dir
from mawsim.sources import sinks


def customer_features(spark: SparkSession, source_dir: str, today=dt.date(2026, 1, 1)) -> DataFrame:
    """Per-customer RFM, discount, basket and tenure features as of ``today``."""
    return segments.customer_features(Warehouse(spark, source_dir).fact_sales, today)


def customer_segmentation(spark: SparkSession, source_dir: str, today=dt.date(2026, 1, 1), k: int = 4) -> DataFrame:
    """Four behavioural segments and their profiles; assignments are stored per customer key."""
    features = segments.customer_features(Warehouse(spark, source_dir).fact_sales, today).checkpoint()
    segmented = segments.segment_customers(features, k=k).checkpoint()
    sinks.overwrite(segmented.select("customer_key", "segment"),
                    work_dir(spark, source_dir, f"segments/as_of={today}"))
    return segments.segment_profiles(segmented)
