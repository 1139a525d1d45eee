"""The sales fact: one row per order line, with allocations and the covering event.

Plan shape (see ``fact_sales``): the order lines are shuffled once by order_id
and that partitioning serves de-duplication, the per-order line count and the
join with their (de-duplicated) order headers.  Existence checks against
customers and products are broadcast when their size is known to be small
(the planner's statistics, or an explicit bounded check); otherwise they are
shuffle joins (the joined lines move once more, by product id) that adaptive
execution splits when one customer or product is hot.  The calendar lookup is a broadcast
equi-join on the order day against a per-day table bounded by the date range.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mawsim.functions.columns import date_key, hash_key, text_key
from mawsim.operators.dimensions import DEFAULT_DATE_END, DEFAULT_DATE_START
from mawsim.operators.intervals import covering_interval_by_day, shortest_latest_first

DEFAULT_COGS_RATE = Decimal("0.6")

FACT_COLUMNS = ["sale_key", "order_id", "customer_key", "product_key", "date_key",
                "channel_key", "calendar_event_key", "quantity", "revenue", "discount",
                "shipping_cost", "margin"]


def _as_date(value) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def utc_bounds(start, end) -> tuple[dt.datetime, dt.datetime]:
    """[start 00:00 UTC, end + 1 day 00:00 UTC): the timestamps whose UTC day is in range."""
    start, end = _as_date(start), _as_date(end)
    lo = dt.datetime.combine(start, dt.time(), tzinfo=dt.timezone.utc)
    hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
    return lo, hi


def orders_in_day_range(orders: DataFrame, start, end, ts_col: str = "order_date") -> DataFrame:
    """Raw orders whose UTC order day lies in [start, end], as a scan-level timestamp filter.

    Applied before staging so the predicate reaches the Parquet reader.
    """
    lo, hi = utc_bounds(start, end)
    return orders.filter((F.col(ts_col) >= F.lit(lo)) & (F.col(ts_col) < F.lit(hi)))


def event_key_by_day(stg_events: DataFrame, start=DEFAULT_DATE_START, end=DEFAULT_DATE_END) -> DataFrame:
    """(day, calendar_event_key) for every day in range covered by an event.

    Among covering events the narrowest window wins, then the latest start,
    then the smallest event id.
    """
    keyed = stg_events.withColumn("calendar_event_key", hash_key("calendar_event_id"))
    return covering_interval_by_day(keyed, "start_date", "end_date", shortest_latest_first(),
                                    ["calendar_event_key"], start, end, day_col="order_day")


def allocate_proportional(amount: Column, weight: Column, total: Column) -> Column:
    """amount * weight / total (multiply first, exact decimals); 0 when total is 0."""
    return F.when(total == 0, F.lit(Decimal(0))).otherwise(F.try_divide(amount * weight, total))


def allocate_even(amount: Column, n: Column) -> Column:
    """amount / n: an order amount shared evenly by its n lines."""
    return F.try_divide(amount, n)


def count_lines_per_order(stg_lines: DataFrame) -> DataFrame:
    """Adds ``n_lines``: distinct lines of the line's order (window over the order_id partitioning)."""
    return stg_lines.withColumn("n_lines", F.count(F.lit(1)).over(Window.partitionBy("order_id")))


def fact_sales(stg_lines: DataFrame, stg_orders: DataFrame, customer_ids: DataFrame,
               product_ids: DataFrame, stg_events: DataFrame,
               start=DEFAULT_DATE_START, end=DEFAULT_DATE_END,
               cogs_rate: Decimal = DEFAULT_COGS_RATE) -> DataFrame:
    """Build the sales fact from staged lines and orders.

    ``stg_orders`` may already be restricted to the date range (recommended:
    :func:`orders_in_day_range` on the raw orders).  ``customer_ids`` and
    ``product_ids`` hold the known lower-case ids.
    No status filter is applied: cancelled and refunded orders count.
    """
    start, end = _as_date(start), _as_date(end)
    lines = count_lines_per_order(stg_lines)
    # De-duplicated, so the inner join below is an existence check.  Written as
    # an inner join after the order join (a semi-join would be pushed below it
    # and cost the lines an extra shuffle when products are too big to broadcast).
    # Whether either key table is broadcast is left to the planner's size
    # check (file statistics against spark.sql.autoBroadcastJoinThreshold, and
    # measured shuffle sizes under adaptive execution).
    known_products = product_ids.select("product_id").distinct()
    known_customers = customer_ids.select("customer_id")

    orders = (stg_orders
              .filter(F.col("order_day").between(F.lit(start), F.lit(end)))
              .join(known_customers, "customer_id", "left_semi")
              .select("order_id", "customer_id", "order_day", "total_amount", "discount_amount",
                      "shipping_cost", "acquisition_channel"))

    joined = (lines.join(orders, "order_id", "inner")
              .join(known_products, "product_id", "inner"))

    events = F.broadcast(event_key_by_day(stg_events, start, end))
    with_event = joined.join(events, "order_day", "left")

    rate = F.lit(Decimal(str(cogs_rate)))
    return with_event.select(
        hash_key("order_item_id").alias("sale_key"),
        "order_id",
        hash_key("customer_id").alias("customer_key"),
        hash_key("product_id").alias("product_key"),
        date_key("order_day").alias("date_key"),
        text_key("acquisition_channel").alias("channel_key"),
        "calendar_event_key",
        "quantity",
        F.col("line_total").alias("revenue"),
        allocate_proportional(F.col("discount_amount"), F.col("line_total"), F.col("total_amount"))
        .cast("decimal(20,6)").alias("discount"),
        allocate_even(F.col("shipping_cost"), F.col("n_lines")).cast("decimal(20,6)").alias("shipping_cost"),
        (F.col("line_total") - F.col("unit_price") * F.col("quantity") * rate)
        .cast("decimal(20,6)").alias("margin"),
    )


def actual_cost_margin(fact_lines: DataFrame) -> DataFrame:
    """Line margin from the product's recorded unit cost instead of a flat rate.

    ``fact_lines`` carries sale_key, revenue, quantity and cost_eur.
    """
    cost = (F.col("cost_eur") * F.col("quantity")).cast("decimal(20,2)")
    return fact_lines.select(
        "sale_key", "revenue", cost.alias("cost"),
        F.round(F.col("revenue") - F.col("cost_eur") * F.col("quantity"), 2)
        .cast("decimal(20,2)").alias("actual_margin"))
