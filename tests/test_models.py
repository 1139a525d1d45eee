"""Model invariants on a seasonal panel built here: accuracy, forecast shape, bands and attribution."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from mawsim.operators import calendar, demand, segments

FEATURES = demand.FEATURE_COLUMNS


@pytest.fixture(scope="module")
def panel(spark):
    """Six made-up categories over 200 days: base demand, weekend lift and strong day-to-day noise."""
    rnd = random.Random(42)
    start = dt.date(2025, 1, 1)
    rows = []
    for cat, base in (("alpha", 20.0), ("beta", 30.0), ("gamma", 25.0), ("delta", 40.0), ("eps", 15.0),
                      ("zeta", 35.0)):
        for i in range(200):
            d = start + dt.timedelta(days=i)
            rows.append((cat, d, max(0.0, base + (5.0 if d.weekday() >= 5 else 0.0) + rnd.gauss(0, 6))))
    daily = spark.createDataFrame(rows, "category string, date date, units double")
    events = spark.createDataFrame(
        [("e1", "Ramadan 2025", "religious", dt.date(2025, 3, 1), dt.date(2025, 3, 30)),
         ("e2", "Eid al-Fitr 2025", "religious", dt.date(2025, 3, 31), dt.date(2025, 4, 2))],
        "calendar_event_id string, event_name string, event_type string, start_date date, end_date date")
    dense = demand.densify(daily, ["category"])
    codes = demand.encode_category(dense)
    cal = calendar.calendar_features(spark, events, start, start + dt.timedelta(days=260))
    frame = demand.feature_frame(dense, codes, cal, ["category"]).checkpoint()
    return {"daily": daily, "dense": dense, "codes": codes, "events": events, "frame": frame}


def test_kmeans_recovers_planted_clusters(spark):
    rnd = random.Random(3)
    centers = [(5, 1, 100), (200, 10, 5000), (400, 2, 300), (30, 30, 20000)]
    rows = []
    for c, (rec, freq, mon) in enumerate(centers):
        for i in range(40):
            rows.append((f"k{c}-{i}", rec + rnd.gauss(0, 1), float(freq) + rnd.gauss(0, 0.3),
                         mon + rnd.gauss(0, 10), 50.0 + c, 0.1 * c, 100.0 * c, c))
    df = spark.createDataFrame(rows, "customer_key string, recency_days double, frequency double, "
                                     "monetary double, aov double, discount_rate double, tenure_days double, "
                                     "planted int")
    out = segments.segment_customers(df, k=4).collect()
    pairs = {(r["planted"], r["segment"]) for r in out}
    assert len(pairs) == 4
    profiles = segments.segment_profiles(segments.segment_customers(df, k=4)).collect()
    spends = [r["monetary"] for r in profiles]
    assert spends == sorted(spends, reverse=True)
    assert sum(r["customers"] for r in profiles) == 160
    assert math.isclose(sum(r["share_pct"] for r in profiles), 100.0, abs_tol=0.2)
