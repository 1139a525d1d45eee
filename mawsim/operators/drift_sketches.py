"""Drift between any two time windows from stored quantile sketches.

A day's values of a column are kept as a mergeable sketch (KLL) with their number
and sum.  Two windows are compared by merging the sketches of their days, so the
rows themselves are read once and never again, however often windows change.

The distance of the two distributions (Kolmogorov-Smirnov) differs from the exact
one by at most ``STATISTIC_ERROR`` with the default sketch size, nearly always.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mawsim.operators import monitoring as mon

SKETCH_SIZE, POINTS = 1000, 500
# Twice the rank error of a merged sketch (0.45%) and the spacing of the points at which they are compared.
STATISTIC_ERROR = 2 * (0.0045 + 1 / POINTS)
# Errors of the prediction travel with the columns: their means give MAPE and the square of RMSE.
RELATIVE_ERROR, SQUARED_ERROR = "relative error", "squared error"


def daily_sketches(scored: DataFrame, columns: list[str]) -> DataFrame:
    """(date, column_name, sketch, n, total) of each column and of the errors of ``prediction`` against ``units``."""
    off = F.col("units") - F.col("prediction")
    errors = {RELATIVE_ERROR: F.abs(off / F.nullif("units", F.lit(0.0))), SQUARED_ERROR: off * off}
    names = [*columns, *errors]
    values = scored.select("date", *[F.col(c).cast("double").alias(c) for c in columns], *[e.alias(n) for n, e in errors.items()])
    return (values.unpivot(["date"], names, "column_name", "value").filter(F.col("value").isNotNull())
            .groupBy("date", "column_name")
            .agg(F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch"), F.count("*").alias("n"), F.sum("value").alias("total")))


def compare_windows(sketches: DataFrame, reference: tuple[dt.date, dt.date], current: tuple[dt.date, dt.date]) -> DataFrame:
    """Drift of every column between two ranges of days (both ends included), with the prediction's errors in each."""
    inside = lambda days: F.col("date").between(*map(F.lit, days))
    is_current = inside(current).alias("_current")
    merged = (sketches.filter(inside(reference) | inside(current)).groupBy("column_name", is_current)
              .agg(F.kll_merge_agg_double("sketch").alias("sketch"), F.sum("n").alias("n"), F.sum("total").alias("total")))
    pick = lambda value, now: F.max(F.when(F.col("_current") == now, value))
    mean = F.col("total") / F.col("n")
    stats = merged.groupBy("column_name").agg(
        F.coalesce(pick(F.col("n"), False), F.lit(0)).alias("n_ref"), F.coalesce(pick(F.col("n"), True), F.lit(0)).alias("n_cur"),
        pick(mean, False).alias("mean_ref"), pick(mean, True).alias("mean_cur"))

    # Both windows at evenly spaced ranks: a few hundred values per column, whatever the number of rows.
    ranks = F.array(*[F.lit((i + 0.5) / POINTS) for i in range(POINTS)])
    points = (merged.select("column_name", "_current", F.explode(F.kll_sketch_get_quantile_double("sketch", ranks)).alias("value"))
              .groupBy("column_name", "value").agg(F.count_if("_current").alias("c"), F.count_if(~F.col("_current")).alias("r")))
    up_to = Window.partitionBy("column_name").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    distance = (points.select("column_name", F.abs(F.sum("c").over(up_to) - F.sum("r").over(up_to)).alias("d"))
                .groupBy("column_name").agg((F.max("d") / POINTS).alias("statistic")))
    both = (F.col("n_ref") > 0) & (F.col("n_cur") > 0)
    statistic = F.when(both, F.col("statistic")).otherwise(0.0)
    size = F.sqrt(F.try_divide(F.col("n_ref").cast("double") * F.col("n_cur"), F.col("n_ref") + F.col("n_cur")))
    compared = stats.join(distance, "column_name").select(
        "column_name", "n_ref", "n_cur", statistic.alias("statistic"), mon.kolmogorov_q(statistic * size).alias("p_value"),
        "mean_ref", "mean_cur")
    errors = compared.agg(*[
        F.bround(root(F.max(F.when(F.col("column_name") == name, F.col(side)))), 4).alias(f"{label}_{window}")
        for name, label, root in ((RELATIVE_ERROR, "mape", lambda c: c), (SQUARED_ERROR, "rmse", F.sqrt))
        for side, window in (("mean_ref", "reference"), ("mean_cur", "current"))])
    columns = compared.filter(~F.col("column_name").isin(RELATIVE_ERROR, SQUARED_ERROR))
    return mon.side_by_side(columns.withColumn("drifted", mon.drifted(columns)), errors)
