"""Moving-average recursive forecast: a transparent stand-in for the trained model.

Each series carries at most its last 7 history values; the 30-step
recursion runs inside one JVM-side higher-order expression per series, so
there is no Python in the loop and no per-step Spark job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_HORIZON = 30
WINDOW = 7


def clamp_horizon(h: int) -> int:
    return max(1, min(MAX_HORIZON, int(h)))


def last_values(daily: DataFrame, keys: list[str], n: int = WINDOW) -> DataFrame:
    """Per series: first and last sales date and the last ``n`` history values (gaps as 0).

    History runs from the first to the last sales date; only days inside it
    count, so a short history yields fewer than ``n`` values.
    """
    w = Window.partitionBy(*keys)
    tail = (daily.dropna(subset=keys)
            .withColumn("_first", F.min("date").over(w))
            .withColumn("_last", F.max("date").over(w))
            .filter(F.col("date") > F.date_sub("_last", n)))
    grouped = tail.groupBy(*keys).agg(
        F.first("_first").alias("first_date"), F.first("_last").alias("last_date"),
        F.map_from_entries(F.collect_list(F.struct("date", "units"))).alias("_by_day"))
    # Offsets n-1 .. 0 days before the last date that fall inside the history.
    offsets = F.sequence(F.lit(n - 1), F.lit(0), F.lit(-1))
    days = F.filter(F.transform(offsets, lambda o: F.date_sub("last_date", o)),
                    lambda d: d >= F.col("first_date"))
    values = F.transform(days, lambda d: F.coalesce(F.element_at("_by_day", d), F.lit(0.0)))
    return grouped.select(*keys, "first_date", "last_date", values.alias("history"))


def moving_average_forecast(daily: DataFrame, keys: list[str], horizon: int = MAX_HORIZON,
                            window: int = WINDOW) -> DataFrame:
    """h daily predictions per series, starting the day after its last sale.

    Each prediction is the mean of the ``window`` values just before it
    (history, then earlier unrounded predictions; all of them if fewer),
    clipped at 0.
    """
    h = clamp_horizon(horizon)
    seeds = last_values(daily, keys, window)

    def step(acc, _):
        recent = F.slice(acc, F.greatest(F.size(acc) - window + 1, F.lit(1)), window)
        mean = F.aggregate(recent, F.lit(0.0), lambda s, v: s + v) / F.size(recent)
        return F.concat(acc, F.array(F.greatest(mean, F.lit(0.0))))

    path = F.aggregate(F.sequence(F.lit(1), F.lit(h)), F.col("history"), step)
    preds = F.slice(path, F.size("history") + 1, h)
    return (seeds.select(*keys, "last_date", F.posexplode(preds).alias("_i", "prediction"))
            .select(*keys, F.date_add("last_date", F.col("_i") + 1).alias("date"), "prediction"))
