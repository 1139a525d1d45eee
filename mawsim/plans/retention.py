"""Removal of rows that are past their retention period.

References decide what else goes: lines and shipments follow their order, and a
customer stays as long as a remaining order or marketing event names them.  The
remaining rows are written as new tables beside the given ones, which are only
read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mawsim.functions.columns import utc_day
from mawsim.session import fresh_dir, work_dir
from mawsim.sources import sinks
from mawsim.sources.tables import source_path

RETENTION_DAYS = {"shop_customers": 1825, "shop_orders": 1825, "order_lines": 1825, "shipments": 1825, "marketing_events": 1095}
PURGE_LOG = "run_at timestamp, folder string, table_name string, cutoff date, kept_rows bigint, purged_rows bigint"


def remaining_rows(tables: dict[str, DataFrame], cutoffs: dict[str, dt.date]) -> dict[str, DataFrame]:
    """The rows of each table that stay, as stored."""
    ids = lambda df, name: df.select(F.lower(name).alias("_id")).filter(F.col("_id").isNotNull()).distinct()
    expired = lambda table, time: F.coalesce(utc_day(time) < F.lit(cutoffs[table]), F.lit(False))

    def without(table: str, column: str, gone: DataFrame, how: str = "left_anti") -> DataFrame:
        df = tables[table]
        return df.join(gone, F.lower(df[column]) == gone["_id"], how)

    orders, events, customers = tables["shop_orders"], tables["marketing_events"], tables["shop_customers"]
    old_orders = ids(orders.filter(expired("shop_orders", "order_date")), "order_id")
    kept = {"shop_orders": without("shop_orders", "order_id", old_orders),
            "marketing_events": events.filter(~expired("marketing_events", "event_timestamp")),
            "order_lines": without("order_lines", "order_id", old_orders),
            "shipments": without("shipments", "order_id", old_orders)}
    named = ids(kept["shop_orders"].select("customer_id").unionByName(kept["marketing_events"].select("customer_id")), "customer_id")
    old: Column = expired("shop_customers", "updated_at")
    known = customers.join(named, F.lower(customers["customer_id"]) == named["_id"], "left")
    kept["shop_customers"] = known.filter(~old | F.col("_id").isNotNull()).drop("_id")
    return kept


def retention_purge(spark: SparkSession, source_dir: str, today: dt.date = dt.date(2028, 7, 1)) -> DataFrame:
    """Write the rows still within retention as new tables; report kept and purged rows per table.

    The new tables lie in one folder that can serve as source folder
    (``retained_tables``).  The log holds counts only.
    """
    cutoffs = {t: today - dt.timedelta(days=n) for t, n in RETENTION_DAYS.items()}
    tables = {t: spark.read.parquet(source_path(source_dir, t)) for t in RETENTION_DAYS}
    folder, now, rows = fresh_dir(spark, source_dir, "retention"), dt.datetime.now(dt.timezone.utc), []
    for table, df in remaining_rows(tables, cutoffs).items():
        path = source_path(folder, table)
        sinks.overwrite(df, path)
        kept = spark.read.parquet(path).count()
        rows.append((now, folder, table, cutoffs[table], kept, tables[table].count() - kept))
    log = spark.createDataFrame(rows, PURGE_LOG)
    sinks.append(log, f"{work_dir(spark, source_dir, 'retention')}/log")
    return log.select("table_name", "cutoff", "kept_rows", "purged_rows")


def retained_tables(spark: SparkSession, source_dir: str) -> str | None:
    """Folder of the tables that the last complete purge left, or None."""
    log = sinks.read_or_empty(spark, f"{work_dir(spark, source_dir, 'retention')}/log", PURGE_LOG)
    newest = log.orderBy(F.desc("run_at")).first()
    return newest["folder"] if newest else None
