"""Demand series and model features.

The sparse series (units per key and sales day) is densified over the global
date range, then lag and rolling features are window functions over each
series.  The panel is partitioned once by the series key; the densifying join
and every window reuse that partitioning.  A series holds one row per day of
the range, so its size is bounded by the calendar, not by sales volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mawsim.operators.calendar import CALENDAR_FEATURES

LAGS = (7, 14, 30)
ROLLING = (7, 30)
FEATURE_COLUMNS = (["category_code"] + [f"lag_{n}" for n in LAGS] + [f"rolling_{n}d" for n in ROLLING]
                   + CALENDAR_FEATURES)


def date_bounds(df: DataFrame, date_col: str = "date"):
    """(min, max) of a date column, as two scalars."""
    row = df.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi")).first()
    return row["lo"], row["hi"]


def densify(daily: DataFrame, keys: list[str], value_col: str = "units", days: int | None = None) -> DataFrame:
    """Every key on every day of the global date range; missing days get 0.0.

    NULL keys are dropped and repeated (key, date) rows are summed.  Each
    distinct key is expanded to its days with ``sequence`` (no cross join) as
    rows of 0.0; these are unioned with the sales rows, hash-partitioned once
    by the key and summed per (key, date).  That single partitioning also
    serves the later windows over each series and the join with the codes.
    With ``days`` only the newest days of the range are built, still for every
    key ever sold.
    """
    clean = daily.dropna(subset=keys)
    lo, hi = date_bounds(clean)
    spark = daily.sparkSession
    if lo is None:
        return spark.createDataFrame([], clean.select(*keys, "date", value_col).schema)
    if days is not None:
        lo = max(lo, hi - dt.timedelta(days=days - 1))
    sales = clean.filter(F.col("date") >= F.lit(lo)).select(*keys, "date", F.col(value_col).cast("double").alias(value_col))
    grid = (clean.select(*keys).distinct()
            .select(*keys, F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("date"),
                    F.lit(0.0).alias(value_col)))
    return (sales.unionByName(grid).repartition(*keys)
            .groupBy(*keys, "date").agg(F.sum(value_col).alias(value_col)))


def _series_window(keys: list[str]):
    return Window.partitionBy(*keys).orderBy("date")


def lag_features(dense: DataFrame, keys: list[str], lags=LAGS, value_col: str = "units") -> DataFrame:
    """Adds ``lag_n``: the value n days earlier, 0.0 before the start of the panel."""
    w = _series_window(keys)
    return dense.withColumns({f"lag_{n}": F.lag(value_col, n, 0.0).over(w) for n in lags})


def rolling_features(dense: DataFrame, keys: list[str], windows=ROLLING, value_col: str = "units") -> DataFrame:
    """Adds ``rolling_nd``: mean of the n previous days (today excluded), 0.0 unless all n exist."""
    w = _series_window(keys)
    cols = {}
    for n in windows:
        frame = w.rowsBetween(-n, -1)
        cols[f"rolling_{n}d"] = F.when(F.count(value_col).over(frame) == n,
                                       F.avg(value_col).over(frame)).otherwise(F.lit(0.0))
    return dense.withColumns(cols)


def dense_index(df: DataFrame, col: str, index_col: str) -> DataFrame:
    """Zero-based position of each distinct value of ``col`` in ascending binary order.

    Distributed: values are range-partitioned and checkpointed, each partition
    counts its rows, and a broadcast table of P partition offsets turns local
    row numbers into global positions.  Only the P counts reach the driver.
    """
    spark = df.sparkSession
    values = (df.select(col).filter(F.col(col).isNotNull()).distinct()
              .repartitionByRange(col).sortWithinPartitions(col))
    values = values.withColumn("_pid", F.spark_partition_id()).checkpoint()
    counts = sorted((r["_pid"], r["n"]) for r in values.groupBy("_pid").agg(F.count("*").alias("n")).collect())
    offsets, running = [], 0
    for pid, n in counts:
        offsets.append((pid, running))
        running += n
    offset_df = spark.createDataFrame(offsets, "_pid int, _offset long")
    local = F.row_number().over(Window.partitionBy("_pid").orderBy(col)) - 1
    return (values.join(F.broadcast(offset_df), "_pid")
            .select(col, (F.col("_offset") + local).cast("int").alias(index_col)))


def encode_category(dense: DataFrame, col: str = "category") -> DataFrame:
    """Stable zero-based integer code per category, in ascending binary order."""
    return dense_index(dense, col, f"{col}_code")


def demand_trend(daily: DataFrame, keys: list[str], window: int = 14, min_rows: int = 16) -> DataFrame:
    """Percent change of the newest ``window`` sales days against the ``window`` before.

    Days without sales do not count.  NULL below ``min_rows`` sales days or
    when the earlier sum is not positive; rounded to 1 place, halves to even.
    """
    w = Window.partitionBy(*keys).orderBy(F.col("date").desc())
    ranked = (daily.dropna(subset=keys)
              .withColumn("_rn", F.row_number().over(w))
              .filter(F.col("_rn") <= 2 * window))
    agg = ranked.groupBy(*keys).agg(
        F.sum(F.when(F.col("_rn") <= window, F.col("units"))).alias("_recent"),
        F.sum(F.when(F.col("_rn") > window, F.col("units"))).alias("_prev"),
        F.count("*").alias("_n"))
    prev = F.coalesce(F.col("_prev"), F.lit(0.0))
    # With min_rows <= 2 * window, "at least min_rows sales days" equals "at
    # least min_rows of the newest 2 * window days".
    trend = F.when((F.col("_n") >= min(min_rows, 2 * window)) & (prev > 0),
                   F.bround(F.lit(100.0) * (F.col("_recent") - prev) / prev, 1))
    return agg.select(*keys, trend.cast("double").alias("trend_pct"))


def recent_history(daily: DataFrame, keys: list[str], days: int = 90) -> DataFrame:
    """The newest ``days`` sales days of each series (days without sales do not count)."""
    w = Window.partitionBy(*keys).orderBy(F.col("date").desc())
    return (daily.dropna(subset=keys)
            .withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") <= days)
            .drop("_rn"))


def holdout_split(dense: DataFrame, days: int = 30) -> DataFrame:
    """Adds ``split``: 'validation' for the last ``days`` days of the whole panel, else 'train'."""
    _, hi = date_bounds(dense)
    if hi is None:
        return dense.withColumn("split", F.lit(None).cast("string"))
    cutoff = F.date_sub(F.lit(hi), days)
    return dense.withColumn("split", F.when(F.col("date") <= cutoff, "train").otherwise("validation"))


def feature_frame(dense: DataFrame, codes: DataFrame, calendar: DataFrame,
                  keys: list[str], code_col: str = "category_code") -> DataFrame:
    """The training frame: codes, lags, rolling means, calendar features and the target.

    ``calendar`` has one row per date (bounded), so it is broadcast.  The
    panel is already hash-partitioned by the series key, so joining the code
    table (one row per series) moves only the codes unless adaptive
    execution broadcasts them.  Any NULL becomes 0.
    """
    panel = rolling_features(lag_features(dense, keys), keys)
    panel = (panel.join(codes, keys, "left")
             .join(F.broadcast(calendar), "date", "left"))
    cols = [*keys, "date", F.coalesce(F.col(code_col), F.lit(0)).cast("int").alias(code_col)]
    cols += [F.coalesce(F.col(c), F.lit(0.0)).cast("double").alias(c)
             for c in [f"lag_{n}" for n in LAGS] + [f"rolling_{n}d" for n in ROLLING]]
    cols += [F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in CALENDAR_FEATURES]
    cols += [F.coalesce(F.col("units"), F.lit(0.0)).cast("double").alias("units")]
    return panel.select(*cols)
