"""Warehouse refresh, quality suite, lake export and run-log jobs.

A refresh writes the gold layer as Parquet under the job's working folder (full
rebuild) and computes the gold views from the written fact instead of deriving
it again.  It writes beside the published gold, runs the declared checks on the
new tables, and publishes them only if all pass.  Every check result is logged,
and one run-log row carries the real status.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mawsim.operators import reports
from mawsim.operators.catalogue import catalogue, describe
from mawsim.operators.runlog import RUN_LOG_COLUMNS, RUN_UPDATE_COLUMNS, merge_run_records, upsert
from mawsim.plans.quality import quality_checks
from mawsim.plans.warehouse import Warehouse
from mawsim.session import checkpoint_root, fresh_dir, work_dir
from mawsim.sources import sinks
from mawsim.sources.schemas import SOURCE_SCHEMAS
from mawsim.sources.tables import Sources

DIMENSIONS = ["dim_customer", "dim_product", "dim_date", "dim_channel", "dim_calendar_event"]
VIEWS = ["daily_revenue", "sales_by_calendar_event", "top_products"]
GOLD_OBJECTS = DIMENSIONS + ["fact_sales"] + VIEWS

CHECK_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("checked_at", T.TimestampType()),
    T.StructField("kind", T.StringType()), T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()), T.StructField("violations", T.LongType()),
    T.StructField("passed", T.BooleanType()),
])


# The gold folders that passed their checks: readers use the newest.
PUBLISHED_SCHEMA = T.StructType([T.StructField("folder", T.StringType()), T.StructField("published_at", T.TimestampType())])


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def publish_gold(wh: Warehouse, root: str) -> dict[str, DataFrame]:
    """Write dimensions, fact and views under ``root``; return the published frames.

    Descriptions and tags of the columns are stored with each table.  Views are computed from the published fact, so the fact's joins run once.
    """
    spark = wh.spark
    published: dict[str, DataFrame] = {}
    for name in DIMENSIONS + ["fact_sales"]:
        path = f"{root}/{name}"
        sinks.overwrite(describe(getattr(wh, name), name), path)
        published[name] = spark.read.parquet(path)
    fact, dim_date = published["fact_sales"], published["dim_date"]
    views = {
        "daily_revenue": reports.daily_revenue(fact, dim_date),
        "sales_by_calendar_event": reports.sales_by_calendar_event(
            fact, published["dim_calendar_event"], dim_date),
        "top_products": reports.top_products(fact, published["dim_product"]),
    }
    for name, df in views.items():
        path = f"{root}/{name}"
        sinks.overwrite(describe(df, name), path)
        published[name] = spark.read.parquet(path)
    return published


def _use_published(wh: Warehouse, published: dict[str, DataFrame]) -> Warehouse:
    for name in DIMENSIONS + ["fact_sales"]:
        setattr(wh, name, published[name])
    return wh


def log_checks(spark: SparkSession, results: DataFrame, log_path: str, run_id: str,
               checked_at: dt.datetime) -> DataFrame:
    """Append one row per check to the check log; return this run's rows."""
    rows = results.select(F.lit(run_id).alias("run_id"), F.lit(checked_at).alias("checked_at"),
                          "kind", "table_name", "column_name", "violations", "passed")
    sinks.append(rows, log_path)
    logged = spark.read.schema(CHECK_LOG_SCHEMA).parquet(log_path)
    return logged.filter(F.col("run_id") == run_id)


def upsert_run_log(spark: SparkSession, root: str, records: DataFrame) -> DataFrame:
    """Apply run-status records to the versioned run log and commit the new version."""
    table = sinks.VersionedTable(spark, f"{root}/run_log", SOURCE_SCHEMAS["pipeline_runs"])
    merged = upsert(table.current(), records.select(*RUN_LOG_COLUMNS), ["run_id"],
                    [*RUN_UPDATE_COLUMNS, "error_message"])
    table.commit(merged.checkpoint())
    return table.current()


def _run_record(spark: SparkSession, run_id: str, dag_id: str, status: str, rows: int | None,
                started_at: dt.datetime | None, ended_at: dt.datetime | None, run_at: dt.datetime,
                created_at: dt.datetime, error: str | None = None) -> DataFrame:
    return spark.createDataFrame(
        [(run_id, dag_id, status, rows, started_at, ended_at, error, run_at, created_at)],
        SOURCE_SCHEMAS["pipeline_runs"])


def published_gold(spark: SparkSession, source_dir: str) -> str | None:
    """The folder of the gold tables that last passed their checks, or None before the first."""
    root = work_dir(spark, source_dir, "gold")
    newest = sinks.read_or_empty(spark, f"{root}/published", PUBLISHED_SCHEMA).orderBy(F.desc("published_at")).first()
    return f"{root}/{newest['folder']}" if newest else None


def _logged_run(spark: SparkSession, source_dir: str, job: str, started: dt.datetime,
                build: Callable[[], Warehouse]) -> tuple[Warehouse, DataFrame, bool]:
    """Build the gold tables, check them, and log every check and the run with its real status.

    Returns the warehouse, the logged checks and whether all passed.  A run
    that breaks off is logged as failed before the error is raised again.
    """
    run_id = f"{job}__{started:%Y%m%dT%H%M%S}_{uuid.uuid4().hex[:8]}"
    root = work_dir(spark, source_dir, "")
    upsert_run_log(spark, root, _run_record(spark, run_id, job, "running", None, started, None, started, started))
    try:
        wh = build()
        logged = log_checks(spark, quality_checks(wh), f"{root}check_log", run_id, _now())
        passed = logged.filter(~F.col("passed")).limit(1).count() == 0
        rows = wh.fact_sales.count()
    except Exception as problem:
        ended = _now()
        upsert_run_log(spark, root, _run_record(spark, run_id, job, "failed", None, None, ended,
                                                started, ended, f"{type(problem).__name__}: {problem}"[:2000]))
        raise
    ended = _now()
    upsert_run_log(spark, root, _run_record(spark, run_id, job, "success" if passed else "failed", rows, None, ended,
                                            started, ended, None if passed else "quality checks failed"))
    return wh, logged, passed


def run_quality_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the declared checks on freshly built gold tables, which are not kept; one row per check."""
    checkpoint_root(spark)

    def build() -> Warehouse:
        wh = Warehouse(spark, source_dir)
        wh.fact_sales = wh.fact_sales.checkpoint()
        return wh

    _, logged, _ = _logged_run(spark, source_dir, "quality_check_suite", _now(), build)
    return logged.select("kind", "table_name", "column_name", "violations", "passed")


def warehouse_refresh(spark: SparkSession, source_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Full rebuild of silver and gold, with checks and a run-log entry; returns the new fact.

    Every run writes a gold folder of its own, so that no later run changes
    files under a reader.  The new tables become the published ones (see
    ``published_gold``) only when every check passes.  Otherwise the run is
    marked 'failed', readers keep the former tables, and the new ones stay for
    inspection.
    """
    folder = fresh_dir(spark, source_dir, "gold")
    root, name = folder.rsplit("/", 1)

    def build() -> Warehouse:
        wh = Warehouse(spark, source_dir)
        return _use_published(wh, publish_gold(wh, folder))

    wh, _, passed = _logged_run(spark, source_dir, "warehouse_refresh", now or _now(), build)
    if passed:
        sinks.append(spark.createDataFrame([(name, _now())], PUBLISHED_SCHEMA), f"{root}/published")
    return wh.fact_sales


def lake_export(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Export every gold table and view to its own Parquet folder; report rows written.

    Each object replaces its previous export under ``root``.
    """
    root = (root or work_dir(spark, source_dir, "lake")).rstrip("/")
    published = publish_gold(Warehouse(spark, source_dir), root)
    counts = [(name, published[name].count()) for name in GOLD_OBJECTS]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def gold_catalogue(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each column of the gold tables means, how it is classified and how completely it is filled."""
    written = publish_gold(Warehouse(spark, source_dir), fresh_dir(spark, source_dir, "catalogue"))
    return catalogue(spark, written)


def run_log_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per run from the raw run-status records."""
    return merge_run_records(Sources(spark, source_dir).pipeline_runs)


def new_orders_since(spark: SparkSession, source_dir: str,
                     since: dt.datetime | None = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Order rows that arrived since ``since`` (all rows when None); replays count."""
    orders = Sources(spark, source_dir).shop_orders
    if since is not None:
        orders = orders.filter(F.col("created_at") >= F.lit(since))
    return orders.agg(F.count("*").alias("rows_processed"))
