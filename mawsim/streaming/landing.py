"""Landing orders from a feed, and the bronze daily manifests.

``catch_up`` lands feed rows past a stored watermark.  The target is an
append-only set of batch folders plus a commit log; a batch becomes visible
only when its commit row (carrying the new watermark) is appended, so the
write and the watermark advance together.  A rerun after a failure before
the commit rewrites the same batch folder; a repeated run finds nothing new.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mawsim.functions.columns import utc_day
from mawsim.operators.calendar import day_labels
from mawsim.sources import sinks
from mawsim.sources.schemas import SOURCE_SCHEMAS

# The watermark is stored as microseconds since the epoch (UTC), free of time-zone conversions.
COMMITS_SCHEMA = T.StructType([T.StructField("batch", T.LongType()),
                               T.StructField("watermark_us", T.LongType()),
                               T.StructField("committed_at", T.TimestampType())])


def _micros(ts: dt.datetime) -> int:
    return int(round(ts.timestamp() * 1_000_000))


def _ts(value) -> dt.datetime:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


class LandingTable:
    """Orders landed from a feed, one row per lower-cased order id."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        schema = SOURCE_SCHEMAS["shop_orders"]
        self.schema = schema
        self.stored_schema = T.StructType(schema.fields + [T.StructField("batch", T.LongType())])

    def commits(self) -> DataFrame:
        return sinks.read_or_empty(self.spark, f"{self.root}/_commits", COMMITS_SCHEMA)

    def state(self) -> tuple[int, int | None]:
        """(last committed batch, watermark in epoch microseconds or None)."""
        row = self.commits().agg(F.max("batch").alias("b"), F.max_by("watermark_us", "batch").alias("w")).first()
        return (int(row["b"]) if row["b"] is not None else 0), row["w"]

    def rows(self) -> DataFrame:
        committed = self.commits().select("batch")
        data = sinks.read_or_empty(self.spark, f"{self.root}/data", self.stored_schema)
        return data.join(F.broadcast(committed), "batch", "left_semi").select(*self.schema.fieldNames())

    def catch_up(self, feed: DataFrame, now) -> int:
        """Land new feed rows up to ``now``; returns the rows added (0 when ``now`` <= watermark)."""
        now_us = _micros(_ts(now))
        last_batch, watermark = self.state()
        if watermark is not None and now_us <= watermark:
            return 0
        arrived = F.unix_micros(F.col("created_at"))
        window = arrived <= F.lit(now_us)
        if watermark is not None:
            window = window & (arrived > F.lit(watermark))
        fresh = feed.filter(window).withColumn("order_id", F.lower("order_id"))
        new = sinks.insert_if_absent(self.rows(), fresh, ["order_id"])
        batch = last_batch + 1
        (new.select(*self.schema.fieldNames()).withColumn("batch", F.lit(batch).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(f"{self.root}/data"))
        added = sinks.read_or_empty(self.spark, f"{self.root}/data", self.stored_schema).filter(
            F.col("batch") == batch).count()
        sinks.append(self.spark.createDataFrame([(batch, now_us, dt.datetime.now(dt.timezone.utc))],
                                                COMMITS_SCHEMA),
                     f"{self.root}/_commits")
        return added


def daily_manifest(orders: DataFrame, events: DataFrame) -> DataFrame:
    """One record per UTC order day: the day's calendar label and its sorted distinct order ids.

    Ids are de-duplicated in the partial aggregation before the final merge
    of a day.  Labels come from the calendar for the days present only.
    """
    days = orders.select(utc_day("order_date").alias("date"), F.lower("order_id").alias("order_id"))
    per_day = days.groupBy("date").agg(F.sort_array(F.collect_set("order_id")).alias("order_ids"))
    bounds = days.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    if bounds["lo"] is None:
        labels = per_day.sparkSession.createDataFrame([], "date date, label string")
    else:
        labels = day_labels(events, bounds["lo"], bounds["hi"]).select("date", "label")
    return (per_day.join(F.broadcast(labels), "date", "left")
            .select("date", F.col("label").alias("event"), "order_ids",
                    F.size("order_ids").cast("bigint").alias("count")))


def write_manifests(manifest: DataFrame, path: str) -> None:
    """Write JSON partitioned by year/month/day; each written day replaces its earlier manifest."""
    (manifest.withColumn("year", F.year("date")).withColumn("month", F.month("date"))
     .withColumn("day", F.dayofmonth("date"))
     .repartition("year", "month", "day")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year", "month", "day").json(path))


MANIFEST_SCHEMA = T.StructType([T.StructField("date", T.DateType()), T.StructField("event", T.StringType()),
                                T.StructField("order_ids", T.ArrayType(T.StringType())),
                                T.StructField("count", T.LongType()), T.StructField("year", T.IntegerType()),
                                T.StructField("month", T.IntegerType()), T.StructField("day", T.IntegerType())])


def read_manifests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).json(path).select("date", "event", "order_ids", "count")
