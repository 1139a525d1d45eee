"""Interval joins over calendar windows.

Spark has no range join, and a theta join of every order against every
window is a nested loop.  Calendar windows are instead exploded into the days
they cover, clipped to a bounded date range, so every interval operator
becomes an equi-join on a day column whose size is at most the number of days
in the range, independent of how many orders are looked up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _d(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def explode_days(intervals: DataFrame, start_col: str, end_col: str,
                 lo=None, hi=None, day_col: str = "day") -> DataFrame:
    """One row per (interval, covered day), both ends inclusive, clipped to [lo, hi].

    Empty windows (end before start) cover no day.
    """
    first = F.col(start_col) if lo is None else F.greatest(F.col(start_col), _d(lo))
    last = F.col(end_col) if hi is None else F.least(F.col(end_col), _d(hi))
    cols = intervals.columns
    bounded = intervals.select(*cols, first.alias("_first"), last.alias("_last"))
    return (bounded.filter(F.col("_first") <= F.col("_last"))
            .select(*cols, F.explode(F.sequence(F.col("_first"), F.col("_last"))).alias(day_col)))


def covering_interval_by_day(intervals: DataFrame, start_col: str, end_col: str,
                             tie_cols: list[Column], value_cols: list[str],
                             lo, hi, day_col: str = "day") -> DataFrame:
    """For each day in [lo, hi] covered by an interval, the values of the preferred one.

    Preference is the smallest ``tie_cols`` tuple (compared left to right).  The
    result has at most one row per day of the range, so it is safe to broadcast.
    """
    days = explode_days(intervals, start_col, end_col, lo, hi, day_col)
    ranked = days.select(day_col, F.struct(*[c.alias(f"_t{i}") for i, c in enumerate(tie_cols)],
                                           *[F.col(v) for v in value_cols]).alias("_pick"))
    best = ranked.groupBy(day_col).agg(F.min("_pick").alias("_pick"))
    return best.select(day_col, *[F.col(f"_pick.{v}").alias(v) for v in value_cols])


def shortest_latest_first(start_col: str = "start_date", end_col: str = "end_date",
                          id_col: str = "calendar_event_id") -> list[Column]:
    """Tie order for overlapping windows: narrowest, then latest start, then smallest id."""
    return [F.datediff(F.col(end_col), F.col(start_col)),
            -F.unix_date(F.col(start_col)),
            F.col(id_col)]
