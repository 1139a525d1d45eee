"""Run-log maintenance: merge status records into one row per run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN_LOG_COLUMNS = ["run_id", "dag_id", "status", "rows_processed", "started_at", "ended_at",
                   "error_message", "run_at", "created_at"]
RUN_UPDATE_COLUMNS = ["status", "rows_processed", "ended_at"]


def upsert(existing: DataFrame, records: DataFrame, keys: list[str], set_cols: list[str],
           order_col: str = "created_at") -> DataFrame:
    """Apply ``records`` to ``existing`` in ``order_col`` order, one output row per key.

    A key's first record inserts all its columns; each later record overwrites
    only ``set_cols`` with its own values (NULLs included).  Rows already in
    ``existing`` come before every new record.  Applying the same records
    again yields the same table.  One aggregate per key: no join, and a key's
    group holds only that key's records.
    """
    cols = existing.columns
    tagged = (existing.select(*cols, F.lit(0).alias("_src"))
              .unionByName(records.select(*cols, F.lit(1).alias("_src"))))
    rest = [c for c in cols if c not in keys]
    order = F.struct(F.col("_src"), F.col(order_col), *[F.col(c) for c in rest])
    agg = tagged.groupBy(*keys).agg(
        F.min_by(F.struct(*[F.col(c) for c in rest]), order).alias("_first"),
        F.max_by(F.struct(*[F.col(c) for c in set_cols]), order).alias("_last"))
    out = []
    for c in cols:
        if c in keys:
            out.append(F.col(c))
        elif c in set_cols:
            out.append(F.col(f"_last.{c}").alias(c))
        else:
            out.append(F.col(f"_first.{c}").alias(c))
    return agg.select(*out)


def merge_run_records(records: DataFrame) -> DataFrame:
    """One row per run_id from raw status records (first record, then later status updates)."""
    empty = records.limit(0).select(*RUN_LOG_COLUMNS)
    return upsert(empty, records.select(*RUN_LOG_COLUMNS), ["run_id"], RUN_UPDATE_COLUMNS)
