"""Calendar and demand-feature jobs over one source folder."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mawsim.operators import calendar as cal
from mawsim.operators import demand as dem
from mawsim.operators import reports
from mawsim.operators.governance import assert_no_pii
from mawsim.plans.warehouse import Warehouse
from mawsim.session import checkpoint_root
from mawsim.sources.tables import Sources


class DemandPanel:
    """The demand series of one source folder at a chosen grain (default: category).

    ``days`` cuts the dense panel and the features to the newest days.
    """

    def __init__(self, spark: SparkSession, source_dir: str, keys: tuple[str, ...] = ("category",),
                 days: int | None = None):
        self.spark = spark
        self.source_dir = source_dir
        checkpoint_root(spark)
        self.keys = list(keys)
        self.days = days
        self.wh = Warehouse(spark, source_dir)

    @cached_property
    def daily(self) -> DataFrame:
        """The sparse series, written once to the shared checkpoint folder.

        It is a small aggregate of the fact that every later step reads, so
        storing it keeps the fact's joins from running again for each step.
        """
        return reports.daily_demand(self.wh.fact_sales, self.wh.dim_product, tuple(self.keys)).checkpoint()

    def before(self, day: dt.date) -> DemandPanel:
        """The panel as it was on the morning of ``day``: nothing in it depends on later sales."""
        past = DemandPanel(self.spark, self.source_dir, tuple(self.keys), self.days)
        past.wh, past.daily = self.wh, self.daily.filter(F.col("date") < F.lit(day))
        return past

    @cached_property
    def dense(self) -> DataFrame:
        return dem.densify(self.daily, self.keys, days=self.days)

    @cached_property
    def codes(self) -> DataFrame:
        """Code of each series' category (-1 without one).  Series within a category share its code."""
        if "category" in self.keys:
            # The sparse series has the same keys in far fewer rows.
            return dem.dense_index(self.daily.dropna(subset=self.keys), "category", "category_code")
        products = self.wh.dim_product.select(*self.keys, "category").dropna(subset=self.keys).dropDuplicates(self.keys)
        code = F.coalesce("category_code", F.lit(-1)).alias("category_code")
        return products.join(dem.encode_category(products), "category", "left").select(*self.keys, code)

    @cached_property
    def calendar(self) -> DataFrame:
        # Every fact row has a product, so the series spans the fact's days.
        bounds = self.daily.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
        if bounds["lo"] is None:
            return cal.calendar_features(self.spark, self.wh.src.calendar_events, dt.date(2000, 1, 2),
                                         dt.date(2000, 1, 1))
        return cal.calendar_features(self.spark, self.wh.src.calendar_events, bounds["lo"], bounds["hi"])

    @cached_property
    def frame(self) -> DataFrame:
        frame = dem.feature_frame(self.dense, self.codes, self.calendar, self.keys)
        return assert_no_pii(frame)

    @cached_property
    def stored_frame(self) -> DataFrame:
        """The feature frame written to the shared checkpoint folder (cut lineage, reused by several steps)."""
        return self.frame.checkpoint()


def classify_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each calendar event with its kind (or NULL)."""
    events = Sources(spark, source_dir).calendar_events
    return cal.classify_events(events).select("calendar_event_id", "event_name", "kind")


def recurring_events(spark: SparkSession, source_dir: str, years=(2023, 2024, 2025, 2026)) -> DataFrame:
    """Yearly wedding-season and Black Friday windows missing from the calendar."""
    return cal.recurring_events(spark, Sources(spark, source_dir).calendar_events, years)


def label_days(spark: SparkSession, source_dir: str, start=dt.date(2023, 1, 1),
               end=dt.date(2025, 12, 31)) -> DataFrame:
    """One calendar label per day, by event priority."""
    return cal.label_days(spark, Sources(spark, source_dir).calendar_events, start, end)


def calendar_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar features for every day from the first to the last sales day."""
    return DemandPanel(spark, source_dir).calendar


def events_overlapping(spark: SparkSession, source_dir: str, start=dt.date(2024, 6, 1),
                       end=dt.date(2024, 12, 31)) -> DataFrame:
    """Classified events touching a date range (default: second half of 2024)."""
    return cal.events_overlapping(Sources(spark, source_dir).calendar_events, start, end)


def upcoming_events(spark: SparkSession, source_dir: str, today=dt.date(2025, 5, 1), days: int = 60) -> DataFrame:
    """Events starting within ``days`` of ``today``."""
    return cal.upcoming_events(Sources(spark, source_dir).calendar_events, today, days)


def dense_daily_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every category on every day of the global range, zero-filled."""
    return DemandPanel(spark, source_dir).dense


def lag_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Demand 7, 14 and 30 days earlier."""
    p = DemandPanel(spark, source_dir)
    return dem.lag_features(p.dense, p.keys).select(*p.keys, "date", "lag_7", "lag_14", "lag_30")


def rolling_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean demand of the previous 7 and 30 days."""
    p = DemandPanel(spark, source_dir)
    return dem.rolling_features(p.dense, p.keys).select(*p.keys, "date", "rolling_7d", "rolling_30d")


def encode_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zero-based category codes in sorted order."""
    return DemandPanel(spark, source_dir).codes


def feature_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """The seventeen-feature training frame with the units target."""
    return DemandPanel(spark, source_dir).frame


def demand_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recent demand trend per category."""
    p = DemandPanel(spark, source_dir)
    return dem.demand_trend(p.daily, p.keys)


def recent_history(spark: SparkSession, source_dir: str, days: int = 90) -> DataFrame:
    """Newest ``days`` sales days per category."""
    p = DemandPanel(spark, source_dir)
    return dem.recent_history(p.daily, p.keys, days)


def holdout_split(spark: SparkSession, source_dir: str, days: int = 30) -> DataFrame:
    """Training / validation split of the dense panel."""
    p = DemandPanel(spark, source_dir)
    return dem.holdout_split(p.dense, days).select(*p.keys, "date", "split")
