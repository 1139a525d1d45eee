"""Hand-computed cases for the operators' easy-to-get-wrong semantics (small frames built here)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mawsim.operators import baseline, calendar, demand, fact, governance, monitoring, runlog, stock
from mawsim.operators.intervals import covering_interval_by_day, shortest_latest_first

D = dt.date


def events_df(spark, rows):
    return spark.createDataFrame(rows, "calendar_event_id string, event_name string, event_type string, "
                                       "start_date date, end_date date")


def test_interval_lookup_prefers_narrowest_then_latest_start(spark):
    ev = events_df(spark, [("a", "Summer", "x", D(2025, 6, 1), D(2025, 8, 31)),
                           ("b", "July", "x", D(2025, 7, 1), D(2025, 7, 31)),
                           ("c", "Early", "x", D(2025, 3, 1), D(2025, 3, 10)),
                           ("d", "Late", "x", D(2025, 3, 5), D(2025, 3, 14)),
                           ("f", "Twin", "x", D(2025, 10, 1), D(2025, 10, 2)),
                           ("e", "Twin", "x", D(2025, 10, 1), D(2025, 10, 2))])
    got = {r["day"]: r["calendar_event_id"] for r in covering_interval_by_day(
        ev, "start_date", "end_date", shortest_latest_first(), ["calendar_event_id"],
        D(2025, 1, 1), D(2025, 12, 31)).collect()}
    assert got[D(2025, 7, 15)] == "b"
    assert got[D(2025, 8, 31)] == "a"
    assert D(2025, 9, 1) not in got
    assert got[D(2025, 3, 7)] == "d"
    assert got[D(2025, 10, 1)] == "e"  # identical windows: smallest id wins


def test_allocation_and_margin(spark):
    orders = spark.createDataFrame(
        [("o1", "c1", D(2025, 1, 5), Decimal("200.00"), Decimal("20.00"), Decimal("5.00"), "web"),
         ("o2", "c1", D(2025, 1, 5), Decimal("0.00"), Decimal("3.00"), Decimal("0.00"), None)],
        "order_id string, customer_id string, order_day date, total_amount decimal(10,2), "
        "discount_amount decimal(10,2), shipping_cost decimal(10,2), acquisition_channel string")
    orders = orders.withColumn("acquisition_channel", F.coalesce("acquisition_channel", F.lit("direct")))
    lines = spark.createDataFrame(
        [("l1", "o1", "p1", 1, Decimal("150.00"), Decimal("150.00")),
         ("l2", "o1", "p1", 1, Decimal("50.00"), Decimal("50.00")),
         ("l3", "o2", "p1", 1, Decimal("0.00"), Decimal("0.00"))],
        "order_item_id string, order_id string, product_id string, quantity int, unit_price decimal(10,2), "
        "line_total decimal(10,2)")
    ids = spark.createDataFrame([("c1",)], "customer_id string")
    prods = spark.createDataFrame([("p1",)], "product_id string")
    ev = events_df(spark, [])
    rows = {r["sale_key"]: r for r in fact.fact_sales(lines, orders, ids, prods, ev).collect()}
    key = lambda s: __import__("hashlib").md5(s.encode()).hexdigest()
    assert rows[key("l1")]["discount"] == Decimal("15.000000")
    assert rows[key("l2")]["discount"] == Decimal("5.000000")
    assert rows[key("l1")]["shipping_cost"] == Decimal("2.500000")
    assert rows[key("l1")]["margin"] == Decimal("60.000000")
    assert rows[key("l2")]["margin"] == Decimal("20.000000")
    assert rows[key("l3")]["discount"] == Decimal("0.000000")  # total 0 gives discount 0


def test_countdowns_and_pre_eid_window(spark):
    ev = events_df(spark, [("1", "Eid al-Fitr", "religious", D(2025, 3, 31), D(2025, 4, 1)),
                           ("2", "Black Friday", "retail", D(2026, 5, 1), D(2026, 5, 1))])
    cal = {r["date"]: r for r in calendar.calendar_features(spark, ev, D(2025, 3, 1), D(2025, 4, 5)).collect()}
    assert cal[D(2025, 3, 31)]["days_to_next_eid_fitr"] == 0
    assert cal[D(2025, 4, 1)]["days_to_next_eid_fitr"] == 365  # no later start
    assert cal[D(2025, 3, 26)]["days_to_black_friday"] == 401  # 365 is a default, not a cap
    flags = [cal[D(2025, 3, d)]["in_pre_eid_window"] for d in (16, 17, 31)] + [cal[D(2025, 4, 1)]["in_pre_eid_window"]]
    assert flags == [0, 1, 1, 0]


def test_lags_and_rolling_means(spark):
    daily = spark.createDataFrame([("a", D(2025, 1, i), float(i)) for i in range(1, 9)],
                                  "category string, date date, units double")
    dense = demand.densify(daily, ["category"])
    rows = {r["date"]: r for r in demand.rolling_features(demand.lag_features(dense, ["category"]),
                                                          ["category"]).collect()}
    assert rows[D(2025, 1, 7)]["lag_7"] == 0.0 and rows[D(2025, 1, 7)]["rolling_7d"] == 0.0
    assert rows[D(2025, 1, 8)]["lag_7"] == 1.0 and rows[D(2025, 1, 8)]["rolling_7d"] == 4.0


def test_densify_fills_gaps_per_key(spark):
    daily = spark.createDataFrame([("a", D(2025, 1, 1), 1.0), ("a", D(2025, 1, 3), 2.0),
                                   ("b", D(2025, 1, 1), 5.0), ("b", D(2025, 1, 3), 1.0),
                                   (None, D(2025, 1, 2), 9.0)], "category string, date date, units double")
    dense = demand.densify(daily, ["category"]).collect()
    assert len(dense) == 6
    assert {(r["category"], r["date"]): r["units"] for r in dense}[("a", D(2025, 1, 2))] == 0.0


@pytest.mark.parametrize("days,expected", [(16, 600.0), (15, None)])
def test_demand_trend(spark, days, expected):
    daily = spark.createDataFrame([("a", D(2025, 1, 1) + dt.timedelta(days=i), 10.0) for i in range(days)],
                                  "category string, date date, units double")
    assert demand.demand_trend(daily, ["category"]).first()["trend_pct"] == expected


def test_forecast_error_metrics(spark):
    scored = spark.createDataFrame([(0.0, 5.0), (10.0, 8.0), (20.0, 25.0)], "units double, prediction double")
    row = monitoring.error_metrics(scored).first()
    assert (row["mape"], row["smape"], row["rmse"]) == (0.225, 0.8148, 4.2426)


def test_promotion_gate(spark):
    ev = spark.createDataFrame([(1, 0.20, 0.205), (2, 0.20, 0.22), (3, None, 0.5), (4, 0.2, None)],
                               "event_id long, current_mape double, new_mape double")
    got = {r["event_id"]: (r["promote"], r["reason"]) for r in monitoring.promotion_gate(ev).collect()}
    assert got[1][0] is True and got[2][0] is False and got[3] == (True, "no current model")
    assert got[4] == (False, "no candidate metric")


def test_ks_statistic(spark):
    rows = [("reference", v) for v in (1.0, 1.0, 2.0, 3.0)] + [("current", v) for v in (2.0, 3.0, 3.0, 4.0)]
    df = spark.createDataFrame(rows, "window_label string, x double")
    row = monitoring.ks_two_sample(df, ["x"], buckets=2).first()
    assert row["statistic"] == pytest.approx(0.5)
    assert 0.0 <= row["p_value"] <= 1.0


def test_forced_drift_scores_point_eight(spark):
    import random
    rnd = random.Random(7)
    base = [{c: rnd.gauss(20, 3) for c in monitoring.MONITORED_FEATURES + ["units"]} for _ in range(240)]
    rows = []
    for i, r in enumerate(base):
        label = "current" if i >= 180 else "reference"
        if label == "current":
            r = dict(r)
            for c in ("lag_7", "lag_30", "rolling_7d", "rolling_30d"):
                r[c] = 3 * r[c] + 50
        rows.append((label, *[r[c] for c in monitoring.MONITORED_FEATURES + ["units"]]))
    cols = ", ".join(f"{c} double" for c in monitoring.MONITORED_FEATURES + ["units"])
    df = spark.createDataFrame(rows, f"window_label string, {cols}")
    score = monitoring.drift_score(monitoring.ks_two_sample(df, monitoring.MONITORED_FEATURES + ["units"])).first()
    assert score["drift_score"] == pytest.approx(0.8)
    assert score["target_drift"] == 0.0


def test_dormant_flag_boundary(spark):
    cover = spark.createDataFrame([("a", 45.0), ("b", 45.1), ("c", None)], "category string, days_of_cover double")
    trend = spark.createDataFrame([("a", 0.0)], "category string, trend_pct double")
    got = {r["category"]: r["dormant"] for r in stock.marketing_signals(cover, trend, ["category"], 21).collect()}
    assert got == {"a": False, "b": True, "c": False}


def test_run_log_upsert_keeps_first_start_and_last_status(spark):
    t0 = dt.datetime(2025, 1, 1, 0, 0, tzinfo=dt.timezone.utc)
    rec = spark.createDataFrame(
        [("r1", "d", "running", None, t0, None, None, t0, t0),
         ("r1", "d", "success", 10, None, t0 + dt.timedelta(minutes=5), None, t0, t0 + dt.timedelta(minutes=5))],
        "run_id string, dag_id string, status string, rows_processed int, started_at timestamp, "
        "ended_at timestamp, error_message string, run_at timestamp, created_at timestamp")
    once = runlog.merge_run_records(rec)
    row = once.first()
    assert once.count() == 1 and row["status"] == "success" and row["started_at"] is not None
    twice = runlog.upsert(once, rec, ["run_id"], runlog.RUN_UPDATE_COLUMNS)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_moving_average_forecast(spark):
    daily = spark.createDataFrame([("a", D(2025, 1, 1) + dt.timedelta(days=i), 7.0) for i in range(7)],
                                  "category string, date date, units double")
    got = baseline.moving_average_forecast(daily, ["category"], 999).collect()
    assert len(got) == 30 and all(r["prediction"] == 7.0 for r in got)
    assert min(r["date"] for r in got) == D(2025, 1, 8)


def test_personal_fields_are_rejected(spark):
    df = spark.createDataFrame([(1, ("x", "y"))], "event_name int, info struct<Email:string, note:string>")
    assert governance.personal_fields(df.schema) == ["info.Email"]
    with pytest.raises(governance.PersonalDataError):
        governance.assert_no_pii(df)
    governance.assert_no_pii(df.select("event_name"))


def test_generic_sources_and_sinks(spark, tmp_path):
    from mawsim.sources import sinks, tables
    df = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    out = tables.read_query(spark, "SELECT k FROM t WHERE v > :floor", {"floor": 1}, {"t": df})
    assert [r["k"] for r in out.collect()] == ["b"]
    published = sinks.materialize(df, str(tmp_path), "gold", "things")
    assert published.count() == 2
    new = spark.createDataFrame([("b", 9), ("c", 3), ("c", 3)], "k string, v int")
    assert [r["k"] for r in sinks.insert_if_absent(published, new, ["k"]).collect()] == ["c"]
    log = spark.createDataFrame([(1, 10), (2, 30), (3, 20)], "id int, t int")
    assert [r["id"] for r in monitoring.latest_rows(log, "t", 2).collect()] == [2, 3]
