"""Stock signals: days of cover, dormant stock, falling demand and restock needs.

Inputs are per-category (or per-series) tables, so every step is a small
join of aggregates; the heavy work happened when the fact was aggregated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mawsim.operators.calendar import classify_events
from mawsim.operators.intervals import explode_days
from mawsim.operators.monitoring import side_by_side

DEFAULT_LEAD_TIME = 21
DORMANT_MIN_DAYS = 45
SALES_DROP_PCT = -15.0
# Restock status and reorder rule of this library: red when stock runs out
# before a delivery can arrive, amber below this many days of cover, else
# green; reorder enough to cover the lead time plus this many days.
AMBER_DAYS = 30
TARGET_DAYS = 30


def _null_safe(flag: Column) -> Column:
    return F.coalesce(flag, F.lit(False))


def days_of_cover(stock: DataFrame, forecast: DataFrame, keys: list[str]) -> DataFrame:
    """Adds forecast_total and days_of_cover (stock over mean daily forecast, 1 place).

    Both are NULL without forecast rows; the mean is floored at 0.01 units a
    day.  Rounding is half to even.
    """
    per_key = forecast.groupBy(*keys).agg(F.sum("prediction").alias("_total"), F.count("*").alias("_n"))
    joined = stock.join(per_key, keys, "left")
    mean = F.try_divide(F.col("_total"), F.col("_n"))
    cover = F.when(F.col("_n") > 0, F.bround(F.col("stock_units") / F.greatest(F.lit(0.01), mean), 1))
    return joined.select(*stock.columns,
                         F.when(F.col("_n") > 0, F.bround("_total", 1)).alias("forecast_total"),
                         cover.cast("double").alias("days_of_cover"),
                         F.when(F.col("_n") > 0, mean).alias("_mean_daily"))


def marketing_signals(cover: DataFrame, trend: DataFrame, keys: list[str],
                      lead_time: int = DEFAULT_LEAD_TIME) -> DataFrame:
    """Adds trend_pct, dormant (cover beyond max(45, 2 x lead time)) and sales_drop (trend <= -15%)."""
    dormant_days = max(DORMANT_MIN_DAYS, 2 * lead_time)
    joined = cover.join(trend, keys, "left")
    return joined.withColumns({
        "dormant": _null_safe(F.col("days_of_cover") > dormant_days),
        "sales_drop": _null_safe(F.col("trend_pct") <= SALES_DROP_PCT),
    })


def dormant_stock_summary(signals: DataFrame, key: str = "category") -> DataFrame:
    """Value tied up in dormant stock and sorted lists of dormant and falling keys; one row."""
    agg = signals.agg(
        F.sum(F.when(F.col("dormant"), F.col("stock_value"))).alias("_v"),
        F.sort_array(F.collect_list(F.when(F.col("dormant"), F.col(key)))).alias("dormant_categories"),
        F.sort_array(F.collect_list(F.when(F.col("sales_drop"), F.col(key)))).alias("falling_categories"))
    return agg.select(F.coalesce(F.bround("_v", 0), F.lit(0.0)).cast("double").alias("dormant_value"),
                      "dormant_categories", "falling_categories")


def restock_signal(cover: DataFrame, lead_time: int = DEFAULT_LEAD_TIME, amber_days: int = AMBER_DAYS,
                   target_days: int = TARGET_DAYS) -> DataFrame:
    """Adds stockout_before_delivery, restock_status and reorder_qty.

    ``cover`` carries stock_units, days_of_cover and the mean daily forecast
    ``_mean_daily``.  Stock-out before delivery: cover below the lead time.
    Status: red on a stock-out, amber below ``amber_days`` of cover, else
    green (also without a forecast).  Reorder: units to cover the lead time
    plus ``target_days`` at the forecast rate, minus stock on hand, at least 0.
    """
    c = F.col("days_of_cover")
    stockout = _null_safe(c < lead_time)
    status = F.when(stockout, "red").when(_null_safe(c < amber_days), "amber").otherwise("green")
    need = F.ceil(F.col("_mean_daily") * (lead_time + target_days) - F.col("stock_units"))
    reorder = F.coalesce(F.greatest(need, F.lit(0)), F.lit(0)).cast("bigint")
    return cover.withColumns({"stockout_before_delivery": stockout, "restock_status": status,
                              "reorder_qty": reorder})


def events_within(events: DataFrame, today, days: int) -> DataFrame:
    """One row: the events starting in [today, today + days] as an ordered array of structs."""
    today = dt.date.fromisoformat(today) if isinstance(today, str) else today
    t = F.lit(today)
    upcoming = events.filter(F.col("start_date").between(t, F.date_add(t, days))).select(
        F.struct(F.col("start_date").alias("_s"), F.col("calendar_event_id").alias("_id"),
                 F.col("event_name").alias("event_name"), F.col("event_type").alias("event_type"),
                 F.datediff("start_date", t).alias("days_until")).alias("e"))
    agg = upcoming.agg(F.sort_array(F.collect_list("e")).alias("_e"))
    return agg.select(F.transform("_e", lambda e: F.struct(e["event_name"].alias("event_name"),
                                                           e["event_type"].alias("event_type"),
                                                           e["days_until"].alias("days_until")))
                      .alias("events"))


def forecast_snapshot(history: DataFrame, forecast: DataFrame, upcoming: DataFrame,
                      keys: list[str]) -> DataFrame:
    """Per series: recent actuals, forecast total / mean / peak, and upcoming events.

    ``history`` holds each series' newest sales days; ``upcoming`` is the
    one-row output of :func:`events_within`.
    """
    h = history.groupBy(*keys).agg(F.sum("units").alias("_hs"), F.avg("units").alias("_hm"))
    f = forecast.groupBy(*keys).agg(F.sum("prediction").alias("_fs"), F.avg("prediction").alias("_fm"),
                                    F.max("prediction").alias("_fp"))
    joined = h.join(f, keys, "left").withColumn("_one", F.lit(1)).join(
        F.broadcast(upcoming.withColumn("_one", F.lit(1))), "_one")
    return joined.select(
        *keys,
        F.coalesce(F.col("_hs"), F.lit(0.0)).cast("double").alias("history_units"),
        F.coalesce(F.bround("_hm", 2), F.lit(0.0)).cast("double").alias("history_mean"),
        F.coalesce(F.bround("_fs", 1), F.lit(0.0)).cast("double").alias("forecast_total"),
        F.coalesce(F.bround("_fm", 2), F.lit(0.0)).cast("double").alias("forecast_mean"),
        F.coalesce(F.bround("_fp", 1), F.lit(0.0)).cast("double").alias("forecast_peak"),
        "events")


def event_stock_plan(events: DataFrame, daily: DataFrame, dense: DataFrame, stock: DataFrame, today: dt.date,
                     days: int = 60) -> DataFrame:
    """Stock against the units that each category should sell in each event of the next ``days`` days.

    Expected daily units are the mean over all past days that an event of the
    same kind covered; ``uplift`` compares them with the days without any event.
    ``daily`` holds the days with sales and ``dense`` all days; only those before
    ``today`` count.
    """
    kinds = classify_events(events).filter(F.col("kind").isNotNull())
    past = dense.filter(F.col("date") < F.lit(today))
    sold = daily.filter((F.col("date") < F.lit(today)) & F.col("category").isNotNull()).select("category").distinct()
    bounds = past.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    if bounds["lo"] is None:
        bounds = {"lo": today, "hi": today}
    # At most one row per day and kind.
    covered = explode_days(kinds.select("kind", "start_date", "end_date"), "start_date", "end_date", bounds["lo"], bounds["hi"],
                           "date").select("date", "kind").distinct()
    means = past.join(F.broadcast(covered), "date", "left").groupBy("category", "kind").agg(F.avg("units").alias("_mean"))
    in_events = means.filter(F.col("kind").isNotNull()).withColumnRenamed("_mean", "event_daily_units")
    normal = means.filter(F.col("kind").isNull()).select("category", F.col("_mean").alias("normal_daily_units"))
    upcoming = kinds.filter(F.col("start_date").between(F.lit(today), F.date_add(F.lit(today), days)))
    # A few events for every category.
    planned = upcoming.agg(F.collect_list(F.struct(F.lower("calendar_event_id").alias("calendar_event_id"), "event_name", "start_date",
                                                   "end_date", "kind")).alias("_events"))
    expected = F.col("event_daily_units") * F.greatest(F.datediff("end_date", "start_date") + 1, F.lit(0))
    return (side_by_side(sold, planned).select("category", F.inline("_events"))
            .join(in_events, ["category", "kind"], "left").join(normal, "category", "left")
            .join(stock.select("category", "stock_units"), "category", "left")
            .withColumns({"stock_units": F.coalesce("stock_units", F.lit(0).cast("long")), "expected_units": expected})
            .select("calendar_event_id", "event_name", "start_date", "category", "event_daily_units", "normal_daily_units",
                    F.when(F.col("normal_daily_units") > 0, F.col("event_daily_units") / F.col("normal_daily_units")).alias("uplift"),
                    "expected_units", "stock_units",
                    F.when(F.col("expected_units").isNotNull(), F.greatest(F.lit(0.0), F.col("expected_units") - F.col("stock_units")))
                    .alias("shortfall")))
