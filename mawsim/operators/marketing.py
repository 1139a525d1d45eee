"""Customer touchpoints: the marketing funnel, last-click attribution, deliveries, and questions to the chat assistant."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def funnel(events: DataFrame) -> DataFrame:
    """Events per step of the funnel, and the rates between steps, by source and campaign.

    Replayed events (equal ids, ignoring case) count once, other event types
    are ignored, and a rate is null when nothing took the step before.
    """
    kind = F.lower("event_type")
    steps = (events.withColumns({"event_id": F.lower("event_id"), "event_type": kind})
             .filter(F.col("event_type").isin("impression", "click", "conversion")).dropDuplicates(["event_id"]))
    count = lambda step: F.count(F.when(F.col("event_type") == step, 1))
    return (steps.groupBy("source", "campaign_name")
            .agg(count("impression").alias("impressions"), count("click").alias("clicks"), count("conversion").alias("conversions"))
            .withColumns({"click_through_rate": F.try_divide("clicks", "impressions"),
                          "conversion_rate": F.try_divide("conversions", "clicks")}))


def last_clicks(orders: DataFrame, events: DataFrame, window: dt.timedelta = dt.timedelta(days=30)) -> DataFrame:
    """Each order with the ``click`` that its customer made last before it, at most ``window`` earlier.

    ``orders`` has order_id, customer_id (lower case) and order_date.  ``click``
    holds the event's time, id, source and campaign, and is null without one.

    Clicks and orders are merged in time order, so no order meets more than one
    click.  The merge runs per customer and day, which also divides a customer
    with very many events.  The last click of each day is then carried over to
    the customer's later days.  Replayed clicks change nothing, so they needn't
    be removed first.
    """
    day = lambda time: F.date_trunc("day", time)
    click = F.struct(F.col("event_timestamp").alias("time"), F.lower("event_id").alias("event_id"), "source", "campaign_name")
    clicks = events.filter((F.lower("event_type") == "click") & F.col("customer_id").isNotNull()).select(
        F.lower("customer_id").alias("customer_id"), F.col("event_timestamp").alias("time"), click.alias("click"))
    placed = orders.select("customer_id", F.col("order_date").alias("time"), *[c for c in orders.columns if c != "customer_id"])
    merged = (placed.unionByName(clicks, allowMissingColumns=True).withColumn("_day", day(F.col("time"))))
    # Clicks sort before orders of the same moment; the greatest id comes last.
    so_far = (Window.partitionBy("customer_id", "_day").orderBy("time", F.col("click").isNull(), "click.event_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = merged.withColumn("_today", F.last("click", ignorenulls=True).over(so_far)).filter(F.col("order_id").isNotNull())

    # The window lets a day's last click reach the days up to its end; one row per customer and day is left here.
    days = merged.groupBy("customer_id", "_day").agg(F.max("click").alias("_click"))
    earlier = Window.partitionBy("customer_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("customer_id", "_day", F.last("_click", ignorenulls=True).over(earlier).alias("_before"))
    last = F.coalesce("_today", "_before")
    recent = F.unix_micros("order_date") - F.unix_micros(last["time"]) <= window // dt.timedelta(microseconds=1)
    return (within.join(carried, ["customer_id", "_day"], "left")
            .select(*orders.columns, F.when(recent, last).alias("click")))


def campaign_attribution(sales: DataFrame, events: DataFrame, window: dt.timedelta = dt.timedelta(days=30)) -> DataFrame:
    """Orders and revenue per source and campaign of the last click; null for both without one.

    ``sales`` has one row per order: order_id, customer_id, order_date, revenue.
    """
    return (last_clicks(sales, events, window)
            .groupBy(F.col("click.source").alias("source"), F.col("click.campaign_name").alias("campaign_name"))
            .agg(F.count("*").alias("order_count"), F.sum("revenue").cast("decimal(20,2)").alias("revenue")))


def carrier_performance(shipments: DataFrame) -> DataFrame:
    """Deliveries per carrier; transit days leave out shipments delivered before they were sent."""
    days = F.datediff("delivery_date", "shipping_date")
    transit = F.when(days >= 0, days)
    # One row per carrier and number of days: small however many shipments there are.
    by_days = shipments.groupBy("carrier", transit.alias("days")).agg(
        F.count("*").alias("n"), F.count(F.when(F.lower("shipment_status") == "delivered", 1)).alias("delivered"),
        F.count(F.when(days < 0, 1)).alias("early"))
    known = F.sum(F.when(F.col("days").isNotNull(), F.col("n")))
    ordered = F.array_sort(F.collect_list(F.when(F.col("days").isNotNull(), F.struct("days", "n"))))
    per_carrier = by_days.groupBy("carrier").agg(
        F.sum("n").alias("shipments"), (F.sum("delivered") / F.sum("n")).alias("delivered_share"),
        (F.sum(F.col("days") * F.col("n")) / known).alias("mean_days"), known.alias("_known"), ordered.alias("_days"),
        F.sum("early").alias("delivered_before_shipping"))
    start = F.struct(F.lit(0).cast("bigint").alias("seen"), F.lit(None).cast("int").alias("days"))
    # Whole numbers: 100 x seen >= 95 x all, so no rounding decides the percentile.
    reached = F.aggregate("_days", start, lambda acc, x: F.struct(
        (acc["seen"] + x["n"]).alias("seen"),
        F.when(acc["days"].isNull() & (100 * (acc["seen"] + x["n"]) >= 95 * F.col("_known")), x["days"]).otherwise(acc["days"]).alias("days")))
    return per_carrier.select("carrier", "shipments", "delivered_share", "mean_days", reached["days"].alias("p95_days"),
                              "delivered_before_shipping")


def assistant_questions(conversations: DataFrame) -> DataFrame:
    """One row per distinct question; texts stay as stored."""
    return (conversations.filter(F.col("role") == "user")
            .select(F.col("conv_id").alias("conversation_id"), "turn", F.col("text").alias("question")).distinct())
