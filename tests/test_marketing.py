"""Funnel, carriers and assistant questions on hand-computed rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from mawsim.operators import marketing


def test_funnel_counts_each_event_once(spark):
    rows = [("A", "mail", None, "Click"), ("a", "mail", None, "click"), ("b", "mail", None, "IMPRESSION"), ("c", "mail", None, "impression"),
            ("d", "mail", "x", "conversion"), ("e", "mail", "x", "open")]
    df = spark.createDataFrame(rows, "event_id string, source string, campaign_name string, event_type string")
    out = {tuple(r) for r in marketing.funnel(df).collect()}
    assert out == {("mail", None, 2, 1, 0, 0.5, 0.0), ("mail", "x", 0, 0, 1, None, None)}


def test_carrier_days_leave_out_impossible_dates(spark):
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
    rows = [("c", day(5), day(5 + n), "Delivered") for n in [1] * 18 + [2, 9]] + [("c", day(5), day(3), "lost"), ("c", None, None, "pending"),
                                                                                (None, day(1), None, "shipped")]
    df = spark.createDataFrame(rows, "carrier string, shipping_date date, delivery_date date, shipment_status string")
    out = {r["carrier"]: tuple(r)[1:] for r in marketing.carrier_performance(df).collect()}
    assert out == {"c": (22, 20 / 22, 29 / 20, 2, 1), None: (1, 0.0, None, None, 0)}


def test_questions_are_distinct_user_turns(spark):
    rows = [(1, 1, "user", " Hi "), (1, 1, "user", " Hi "), (1, 2, "assistant", "x"), (1, 3, None, "y"), (2, None, "user", None)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert {tuple(r) for r in marketing.assistant_questions(df).collect()} == {(1, 1, " Hi "), (2, None, None)}


def test_last_click_equals_comparing_all_pairs(spark):
    rng, start = random.Random(7), dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    moment = lambda: start + dt.timedelta(hours=6 * rng.randrange(400))
    # Many events of one customer, equal times, replays, other spellings of ids, and clicks of nobody.
    events = [(f"E{k:03}", rng.choice(["A", "a", "a", "b", "C", None]), rng.choice(["mail", "ads"]), rng.choice([None, "x", "X"]),
               rng.choice(["click", "Click", "CLICK", "impression"]), moment()) for k in range(300)]
    events += [(e[0].lower(), *e[1:]) for e in events[:60]]
    orders = [(f"o{k}", rng.choice(["a", "a", "b", "c", "d"]), moment(), Decimal(k)) for k in range(200)]
    window = dt.timedelta(days=3)
    expected = {}
    for order, customer, time, _ in orders:
        fit = [(e[5], e[0].lower(), e[2], e[3]) for e in events
               if (e[1] or "").lower() == customer and e[4].lower() == "click" and time - window <= e[5] <= time]
        expected[order] = max(fit, key=lambda c: c[:2])[1:] if fit else None
    clicks = spark.createDataFrame(events, "event_id string, customer_id string, source string, campaign_name string, "
                                           "event_type string, event_timestamp timestamp")
    sales = spark.createDataFrame(orders, "order_id string, customer_id string, order_date timestamp, revenue decimal(10,2)")
    found = marketing.last_clicks(sales, clicks, window).collect()
    assert {r["order_id"]: r["click"] and tuple(r["click"])[1:] for r in found} == expected and len(found) == 200
    totals = marketing.campaign_attribution(sales, clicks, window).agg(F.sum("order_count"), F.sum("revenue")).first()
    assert tuple(totals) == (200, sum(range(200)))
    assert marketing.campaign_attribution(sales, clicks.limit(0)).collect()[0][:3] == (None, None, 200)
