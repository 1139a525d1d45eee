"""The published sales fact: partitioned by month, checked before readers see it.

Every run writes a folder of its own.  Readers follow a small log of published
folders, to which a run is added only after its checks have passed, so a failed
run leaves them the former fact.  Order lines that are not in the fact are stored
beside it with the reason.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mawsim.functions.columns import date_of_key
from mawsim.operators.reports import fact_in_range
from mawsim.plans.warehouse import Warehouse
from mawsim.session import fresh_dir, work_dir
from mawsim.sources import sinks

LOG = "folder string, published_at timestamp"
REQUIRED = ("sale_key", "order_id", "customer_key", "product_key", "date_key")


class FactCheckError(ValueError):
    """Raised when a new fact fails its checks; the published one stays."""


def line_outcomes(wh: Warehouse) -> DataFrame:
    """Every distinct order line with the reason that keeps it out of the fact, or 'published'."""
    known = lambda df, key, flag: df.select(F.lower(key).alias(key)).distinct().withColumn(flag, F.lit(True))
    orders = (wh.stg_orders.select("order_id", "customer_id", "order_day")
              .join(known(wh.src.shop_customers, "customer_id", "_customer"), "customer_id", "left")
              .withColumn("_order", F.lit(True)))
    outcome = (F.when(F.col("_order").isNull(), "unknown_order").when(F.col("_customer").isNull(), "unknown_customer")
               .when(F.col("_product").isNull(), "unknown_product")
               .when(~F.col("order_day").between(F.lit(wh.start), F.lit(wh.end)), "outside_calendar").otherwise("published"))
    return (wh.stg_order_lines.join(orders, "order_id", "left")
            .join(known(wh.src.products, "product_id", "_product"), "product_id", "left")
            .select("order_item_id", "order_id", "product_id", "quantity", "unit_price", "line_total",
                    F.trunc("order_day", "month").alias("month"), outcome.alias("outcome")))


def fact_problems(fact: DataFrame, lines: int) -> list[str]:
    """What is wrong with a fact that should hold ``lines`` different order lines."""
    missing = fact.agg(F.count("*").alias("rows"), *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in REQUIRED]).first()
    problems = [f"{missing[c]} rows without {c}" for c in REQUIRED if missing[c]]
    if missing["rows"] != lines:
        problems.append(f"{missing['rows']} rows for {lines} order lines")
    repeated = fact.groupBy("sale_key").count().filter("count > 1").count()
    return problems + ([f"{repeated} repeated sale keys"] if repeated else [])


def _published(spark: SparkSession, source_dir: str) -> str | None:
    log = sinks.read_or_empty(spark, f"{work_dir(spark, source_dir, 'sales_fact')}/published", LOG)
    newest = log.orderBy(F.desc("published_at")).first()
    return newest["folder"] if newest else None


def published_fact(spark: SparkSession, source_dir: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """The published sales fact; with a range, only the months that it touches are read."""
    folder = _published(spark, source_dir)
    if folder is None:
        raise LookupError("no sales fact has been published yet")
    fact = spark.read.parquet(f"{folder}/fact")
    if start is not None and end is not None:
        fact = fact_in_range(fact.filter(F.col("month").between(F.lit(start.replace(day=1)), F.lit(end))), start, end)
    return fact.drop("month")


def publish_sales_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the fact by month; report lines and revenue per month and outcome."""
    wh = Warehouse(spark, source_dir)
    folder = fresh_dir(spark, source_dir, "sales_fact")
    # Rebalancing gives each month files of even size, however its sales compare with other months.
    fact = wh.fact_sales.withColumn("month", F.trunc(date_of_key("date_key"), "month")).hint("rebalance", "month")
    sinks.overwrite(fact, f"{folder}/fact", ["month"])
    outcomes = line_outcomes(wh)
    sinks.overwrite(outcomes.filter("outcome <> 'published'"), f"{folder}/left_out")
    new, left_out = spark.read.parquet(f"{folder}/fact"), spark.read.parquet(f"{folder}/left_out")
    lines = wh.src.order_lines.select(F.lower("order_item_id")).distinct().count()
    problems = fact_problems(new, lines - left_out.count())
    if problems:
        raise FactCheckError(f"the new sales fact is not published: {'; '.join(problems)}")
    now = dt.datetime.now(dt.timezone.utc)
    sinks.append(spark.createDataFrame([(folder, now)], LOG), f"{work_dir(spark, source_dir, 'sales_fact')}/published")
    sums = (F.count("*").alias("line_count"), F.sum("amount").cast("decimal(20,2)").alias("revenue"))
    return (new.select("month", F.lit("published").alias("outcome"), F.col("revenue").alias("amount"))
            .unionByName(left_out.select("month", "outcome", F.col("line_total").alias("amount")))
            .groupBy("month", "outcome").agg(*sums))
