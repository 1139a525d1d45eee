"""Calendar operators: event kinds, yearly windows, day labels and calendar features.

Every per-day result is computed by exploding event windows into the days
they cover within a bounded range, then aggregating per day.  The outputs
have at most one row per day of the range, independent of sales volume, and
are joined to sales data with broadcast equi-joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mawsim.functions.calendar import event_kind, event_level, event_text
from mawsim.operators.intervals import explode_days, shortest_latest_first

# Countdown features: output column -> event kind whose start is counted down to.
COUNTDOWNS = {
    "days_to_next_eid_fitr": "eid_fitr",
    "days_to_next_eid_adha": "eid_adha",
    "days_to_ramadan_start": "ramadan",
    "days_to_black_friday": "black_friday",
}
# Countdown when no later start exists (a default, not a cap).
NO_NEXT_EVENT_DAYS = 365
# Days before an Eid that form the pre-Eid window (both ends inclusive).
PRE_EID_DAYS = 14
CALENDAR_FEATURES = list(COUNTDOWNS) + ["in_ramadan", "in_pre_eid_window", "in_nikah_season",
                                        "is_weekend", "day_of_week", "month", "week_of_year"]


def _as_date(value) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def day_spine(spark: SparkSession, start, end, day_col: str = "date") -> DataFrame:
    """One row per day in [start, end], generated in parallel."""
    start, end = _as_date(start), _as_date(end)
    n = max((end - start).days + 1, 0)
    return spark.range(n).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias(day_col))



def classify_events(events: DataFrame) -> DataFrame:
    """Adds ``kind`` (ramadan, eid_fitr, eid_adha, nikah, black_friday or NULL) by keyword."""
    return events.withColumn("kind", event_kind(event_text()))


def recurring_events(spark: SparkSession, events: DataFrame, years) -> DataFrame:
    """Yearly fixed-date windows missing from ``events``.

    For each year: 'Nikah Season <y>' (1 June to 31 August) and 'Black Friday <y>'
    (last Friday of November, one day).  A candidate is returned only if no
    event has exactly that name; lunar events are never generated.
    """
    years_df = spark.createDataFrame([(int(y),) for y in sorted(set(years))], "year int")
    y = F.col("year")
    nikah = years_df.select(
        F.concat(F.lit("Nikah Season "), y.cast("string")).alias("event_name"),
        F.lit("nikah").alias("event_type"),
        F.make_date(y, F.lit(6), F.lit(1)).alias("start_date"),
        F.make_date(y, F.lit(8), F.lit(31)).alias("end_date"))
    friday = F.next_day(F.make_date(y, F.lit(11), F.lit(23)), "Fri")
    black_friday = years_df.select(
        F.concat(F.lit("Black Friday "), y.cast("string")).alias("event_name"),
        F.lit("black_friday").alias("event_type"),
        friday.alias("start_date"), friday.alias("end_date"))
    existing = events.select("event_name").distinct()
    return nikah.unionByName(black_friday).join(existing, "event_name", "left_anti")


def day_labels(events: DataFrame, start, end) -> DataFrame:
    """(date, label, level) for the days of [start, end] that some labelling event covers.

    Levels: pre-Eid 1, Eid or Ramadan 2, Black Friday 3, wedding season 4;
    other events never label.  Ties go to the narrowest window, then the
    latest start, then the smallest id.
    """
    leveled = (events.withColumn("level", event_level(event_text()))
               .filter(F.col("level").isNotNull())
               .withColumn("_id", F.lower("calendar_event_id")))
    days = explode_days(leveled, "start_date", "end_date", start, end, "date")
    ties = [F.col("level")] + shortest_latest_first(id_col="_id")
    pick = F.struct(*[c.alias(f"_t{i}") for i, c in enumerate(ties)],
                    F.col("event_name").alias("label"), F.col("level").alias("level"))
    best = days.groupBy("date").agg(F.min(pick).alias("_p"))
    return best.select("date", F.col("_p.label").alias("label"), F.col("_p.level").alias("level"))


def label_days(spark: SparkSession, events: DataFrame, start, end) -> DataFrame:
    """One row per day of [start, end] with its label and level (NULL when no event labels it)."""
    return day_spine(spark, start, end).join(F.broadcast(day_labels(events, start, end)), "date", "left")


def _countdown_rows(classified: DataFrame, kind: str, feature: str, lo, hi) -> DataFrame:
    """(date, feature, days to the next start of ``kind``) for days that have a next start.

    Each start serves the days after the previous start of the same kind up to
    itself, so every day is produced once, without comparing days to events.
    """
    starts = (classified.filter(F.col("kind") == kind).select("start_date").distinct()
              .withColumn("_prev", F.lag("start_date").over(Window.partitionBy(F.lit(kind))
                                                            .orderBy("start_date"))))
    served = starts.select(
        "start_date",
        F.coalesce(F.date_add("_prev", 1), F.lit(_as_date(lo))).alias("_from"))
    days = explode_days(served, "_from", "start_date", lo, hi, "date")
    return days.select("date", F.lit(feature).alias("feature"),
                       F.datediff("start_date", "date").alias("value"))


def _flag_rows(classified: DataFrame, kinds: list[str], feature: str, lo, hi,
               lead_days: int | None = None) -> DataFrame:
    """(date, feature, 1) for days covered by an event of ``kinds`` (or its lead window)."""
    rows = classified.filter(F.col("kind").isin(*kinds))
    if lead_days is not None:
        rows = rows.select(F.date_sub("start_date", lead_days).alias("start_date"),
                           F.col("start_date").alias("end_date"))
    days = explode_days(rows.select("start_date", "end_date"), "start_date", "end_date", lo, hi, "date")
    return days.select("date", F.lit(feature).alias("feature"), F.lit(1).alias("value"))


def calendar_features(spark: SparkSession, events: DataFrame, start, end) -> DataFrame:
    """Eleven calendar features for every day of [start, end].

    Countdowns to the next Eid al-Fitr, Eid al-Adha, Ramadan and Black Friday
    start (365 when none; larger values stay), Ramadan / pre-Eid / wedding
    season flags, weekend flag, weekday (0 = Monday), month and ISO week.
    """
    start, end = _as_date(start), _as_date(end)
    classified = classify_events(events).select("kind", "start_date", "end_date")
    parts = [_countdown_rows(classified, kind, feature, start, end) for feature, kind in COUNTDOWNS.items()]
    parts.append(_flag_rows(classified, ["ramadan"], "in_ramadan", start, end))
    parts.append(_flag_rows(classified, ["nikah"], "in_nikah_season", start, end))
    parts.append(_flag_rows(classified, ["eid_fitr", "eid_adha"], "in_pre_eid_window", start, end,
                            lead_days=PRE_EID_DAYS))
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    features = list(COUNTDOWNS) + ["in_ramadan", "in_nikah_season", "in_pre_eid_window"]
    wide = long.groupBy("date").agg(
        *[F.min(F.when(F.col("feature") == f, F.col("value"))).alias(f) for f in features])
    spine = day_spine(spark, start, end)
    out = spine.join(F.broadcast(wide), "date", "left")
    d = F.col("date")
    cols: list[Column] = [d]
    cols += [F.coalesce(F.col(f), F.lit(NO_NEXT_EVENT_DAYS)).cast("int").alias(f) for f in COUNTDOWNS]
    cols += [F.coalesce(F.col(f), F.lit(0)).cast("int").alias(f)
             for f in ["in_ramadan", "in_pre_eid_window", "in_nikah_season"]]
    cols += [(F.weekday(d) >= 5).cast("int").alias("is_weekend"),
             F.weekday(d).cast("int").alias("day_of_week"),
             F.month(d).cast("int").alias("month"),
             F.weekofyear(d).cast("int").alias("week_of_year")]
    return out.select(*cols)


def events_overlapping(events: DataFrame, start, end) -> DataFrame:
    """Classified events (kind not NULL) whose window touches [start, end]."""
    start, end = _as_date(start), _as_date(end)
    return (classify_events(events)
            .filter(F.col("kind").isNotNull()
                    & (F.col("end_date") >= F.lit(start)) & (F.col("start_date") <= F.lit(end)))
            .select("calendar_event_id", "event_name", "event_type", "start_date", "end_date", "kind"))


def upcoming_events(events: DataFrame, today, days: int = 60) -> DataFrame:
    """Events starting in [today, today + days] with the days remaining; running ones excluded."""
    today = _as_date(today)
    t = F.lit(today)
    return (events.filter(F.col("start_date").between(t, F.date_add(t, days)))
            .select("calendar_event_id", "event_name", "event_type", "start_date",
                    F.datediff("start_date", t).alias("days_until")))
