"""Keep the sales fact current from order and order-line streams.

Both feeds are read as one stream.  Each micro-batch first stores the rows that
it brought, as they came.  Everything known of an order is then found among the
stored rows: lines wait there for a late header, and replays are dropped as they
are in the warehouse.  Whatever arrives for an order, the whole order is taken
up again: a late line changes its siblings' shipping share.

Each micro-batch writes its rows, the fact rows of the orders it touched and one
run-log row into folders named after the batch.  A replayed batch rewrites the
same folders.  Readers take the rows that the newest batch wrote for each order.
Batch boundaries thus don't matter.  No state is held in memory: a batch reads the
stored rows of its orders with an ordinary join, which Spark spreads and spills.
Once many batches have piled up, their newest rows are stored as one table, and
readers merge only what came later into it.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mawsim.operators import fact as fact_ops
from mawsim.operators import staging
from mawsim.plans.warehouse import Warehouse
from mawsim.session import work_dir
from mawsim.sources import sinks
from mawsim.sources.schemas import SOURCE_SCHEMAS
from mawsim.sources.tables import source_path

# Rows as the feeds brought them, with the lower-case id of their order: either a ``header`` or a ``line``.
ARRIVED = T.StructType([T.StructField("order_id", T.StringType()), T.StructField("header", SOURCE_SCHEMAS["shop_orders"]),
                        T.StructField("line", SOURCE_SCHEMAS["order_lines"]), T.StructField("batch", T.LongType())])

COMPACTIONS = T.StructType([T.StructField("last_batch", T.LongType()), T.StructField("compacted_at", T.TimestampType())])


def read_stream(spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over one table: a folder of files, or a single exported file."""
    path = source_path(source_dir, name)
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def staged_orders(rows: DataFrame) -> DataFrame:
    """The order headers among stored rows, each once."""
    return staging.stg_orders(rows.filter(F.col("header").isNotNull()).select("header.*"))


def staged_lines(rows: DataFrame) -> DataFrame:
    """The order lines among stored rows, each once."""
    return staging.stg_order_lines(rows.filter(F.col("line").isNotNull()).select("line.*"))


class OrderStream:
    """Both feeds as one stream of stored rows; subclasses say what a batch of touched orders changes."""

    job = ""

    def __init__(self, spark: SparkSession, source_dir: str, root: str):
        self.spark = spark
        self.source_dir = source_dir
        self.root = root.rstrip("/")
        self.wh = Warehouse(spark, source_dir)

    @property
    def touched_path(self) -> str:
        return f"{self.root}/touched"

    @property
    def run_log_path(self) -> str:
        return f"{self.root}/run_records"

    def touched(self, batch_id: int) -> DataFrame:
        """All rows known up to a batch of the orders for which it brought any."""
        rows = sinks.read_or_empty(self.spark, self.touched_path, ARRIVED).filter(F.col("batch") <= batch_id)
        if batch_id == 0:
            return rows
        return rows.join(rows.filter(F.col("batch") == batch_id).select("order_id").distinct(), "order_id", "left_semi")

    def apply(self, touched: DataFrame, batch_id: int) -> None:
        """Bring the job's result up to date with the touched orders; must be repeatable."""
        raise NotImplementedError

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Store the rows that arrived, apply their orders and log the batch."""
        started, folder = dt.datetime.now(dt.timezone.utc), f"batch={batch_id}"
        sinks.overwrite(batch, f"{self.touched_path}/{folder}")
        self.apply(self.touched(batch_id), batch_id)
        arrived, ended = self.spark.read.parquet(f"{self.touched_path}/{folder}").count(), dt.datetime.now(dt.timezone.utc)
        record = (f"{self.job}__{batch_id}", self.job, "success", arrived, started, ended, None, started, ended)
        sinks.overwrite(self.spark.createDataFrame([record], SOURCE_SCHEMAS["pipeline_runs"]), f"{self.run_log_path}/{folder}")

    def run(self, max_files_per_trigger: int | None = None) -> None:
        """Read both feeds from the last checkpoint to their end."""
        def feed(name: str, column: str) -> DataFrame:
            rows = read_stream(self.spark, self.source_dir, name, max_files_per_trigger)
            return rows.select(F.lower("order_id").alias("order_id"), F.struct(*rows.columns).alias(column))

        rows = feed("shop_orders", "header").unionByName(feed("order_lines", "line"), allowMissingColumns=True)
        (rows.writeStream.foreachBatch(self.write_batch)
         .option("checkpointLocation", f"{self.root}/checkpoint").trigger(availableNow=True).start().awaitTermination())


class StreamingFact(OrderStream):
    """The sales fact: each batch rewrites the rows of the orders that it touched."""

    job = "orders_stream_refresh"
    # Batches that may pile up before they are merged into one table.
    compact_after = 32

    @property
    def fact_path(self) -> str:
        return f"{self.root}/fact"

    def run(self, max_files_per_trigger: int | None = None) -> None:
        super().run(max_files_per_trigger)
        self.compact(self.compact_after)

    def apply(self, touched: DataFrame, batch_id: int) -> None:
        customers = self.wh.src.shop_customers.select(F.lower("customer_id").alias("customer_id"))
        products = self.wh.src.products.select(F.lower("product_id").alias("product_id"))
        fact = fact_ops.fact_sales(staged_lines(touched), staged_orders(touched), customers, products,
                                   self.wh.stg_calendar_events, self.wh.start, self.wh.end)
        sinks.overwrite(fact, f"{self.fact_path}/batch={batch_id}")

    def _compacted(self) -> int:
        """The last batch that the compacted table holds; -1 without one."""
        last = sinks.read_or_empty(self.spark, f"{self.root}/compactions", COMPACTIONS).agg(F.max("last_batch")).first()[0]
        return -1 if last is None else last

    def _rows_since(self, batch: int) -> DataFrame:
        stored = T.StructType([*self.wh.fact_sales.schema.fields, T.StructField("batch", T.LongType())])
        return sinks.read_or_empty(self.spark, self.fact_path, stored).filter(F.col("batch") > batch)

    def compact(self, least: int = 1) -> bool:
        """Store the current fact as one table if ``least`` batches or more came after the last such table.

        The table counts once its row is in the log of compactions, so a run that
        breaks off before leaves readers what they had.
        """
        before = self._compacted()
        last = self._rows_since(before).agg(F.max("batch")).first()[0]
        if last is None or last - before < least:
            return False
        sinks.overwrite(self.fact(), f"{self.root}/compacted/{last}")
        sinks.append(self.spark.createDataFrame([(last, dt.datetime.now(dt.timezone.utc))], COMPACTIONS), f"{self.root}/compactions")
        return True

    def fact(self) -> DataFrame:
        """The rows that the newest batch wrote for each order."""
        before = self._compacted()
        later = self._rows_since(before)
        span = later.agg(F.min("batch").alias("first"), F.max("batch").alias("last")).first()
        if span["first"] != span["last"]:  # rows of a single batch have nothing newer
            newest = F.max("batch").over(Window.partitionBy("order_id"))
            later = later.withColumn("_newest", newest).filter(F.col("batch") == F.col("_newest"))
        later = later.select(*fact_ops.FACT_COLUMNS)
        if before < 0:
            return later
        # Only orders that were touched since are looked up in the compacted table, which isn't shuffled for few of them.
        whole = self.spark.read.schema(self.wh.fact_sales.schema).parquet(f"{self.root}/compacted/{before}")
        return whole.join(later.select("order_id"), "order_id", "left_anti").select(*fact_ops.FACT_COLUMNS).unionByName(later)


def orders_stream_refresh(spark: SparkSession, source_dir: str, root: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the streaming refresh until both feeds are drained; return the published fact."""
    job = StreamingFact(spark, source_dir, root or work_dir(spark, source_dir, "orders_stream_by_row"))
    job.run(max_files_per_trigger)
    return job.fact()


def count_arrivals(spark: SparkSession, source_dir: str, root: str, since: dt.datetime | None = None,
                   max_files_per_trigger: int | None = None) -> int:
    """Count order rows that arrived since ``since`` by reading the orders as a stream.

    Each micro-batch appends its count under ``root`` keyed by batch id (a
    replayed batch rewrites its own row), so the total equals the batch count.
    """
    counts = f"{root.rstrip('/')}/counts"

    def record(batch: DataFrame, batch_id: int) -> None:
        rows = batch if since is None else batch.filter(F.col("created_at") >= F.lit(since))
        out = rows.agg(F.count("*").alias("n")).withColumn("batch", F.lit(batch_id).cast("long"))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(counts))

    query = (read_stream(spark, source_dir, "shop_orders", max_files_per_trigger)
             .writeStream.foreachBatch(record)
             .option("checkpointLocation", f"{root.rstrip('/')}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    total = sinks.read_or_empty(spark, counts, T.StructType([T.StructField("n", T.LongType()),
                                                             T.StructField("batch", T.LongType())]))
    return int(total.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0])
