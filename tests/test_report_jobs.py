"""Monitoring, stock, briefing and segment jobs as a whole, each against the parts it is made of."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from mawsim.operators import governance
from mawsim.operators.demand import FEATURE_COLUMNS
from mawsim.plans import modeling, reporting, segments, stock
from mawsim.session import work_dir

FEW = {"maxIter": 3}


def test_monitoring_logs_one_reading_and_decides(spark, sf_small):
    log = lambda: modeling.sinks.read_or_empty(spark, work_dir(spark, sf_small, "model_metrics"), modeling.MONITOR_SCHEMA)
    before = log().count()
    out = modeling.model_monitoring(spark, sf_small, FEW, retrain=False).collect()
    assert len(out) == 1 and out[0]["n_features"] == 5 and out[0]["drift_score"] == out[0]["n_drifted"] / 5
    assert out[0]["breached"] == (out[0]["drift_score"] >= 0.5 or (out[0]["mape"] or 0) >= 0.3)
    assert out[0]["action"] == ("trigger_retrain" if out[0]["breached"] else "no_action")
    newest = log().orderBy(F.desc("measured_at")).first()
    assert log().count() == before + 1 and newest["model_version"] and newest["mape"] == out[0]["mape"]


def test_breach_starts_a_retrain(spark, sf_small, monkeypatch):
    trained = []
    monkeypatch.setattr(modeling, "train_version", lambda *args: trained.append(args))
    out = modeling.model_monitoring(spark, sf_small, FEW).first()
    assert len(trained) == (out["action"] == "trigger_retrain")


def test_stock_report_follows_from_the_forecast(spark, sf_small):
    rows = {r["category"]: r for r in modeling.stock_signal_report(spark, sf_small, params=FEW).collect()}
    totals = modeling.demand_forecast(spark, sf_small, params=FEW).groupBy("category").agg(F.sum("prediction").alias("n")).collect()
    units = {r["category"]: r["stock_units"] for r in reporting.stock_by_category(spark, sf_small).collect()}
    assert set(rows) == set(units) and {r["category"] for r in totals} <= set(rows)
    for r in totals:
        row = rows[r["category"]]
        assert row["forecast_30d"] == pytest.approx(r["n"], abs=0.051) and row["stock_units"] == units[r["category"]]
        assert row["dormant"] == (row["days_of_cover"] > 45) and row["stockout_before_delivery"] == (row["days_of_cover"] < 21)
    summary = spark.read.parquet(work_dir(spark, sf_small, "stock_signal_summary")).first()
    assert summary["dormant_categories"] == sorted(c for c, r in rows.items() if r["dormant"])


def test_restock_status_agrees_with_the_cover(spark, sf_small):
    rows = stock.restock_signal(spark, sf_small).collect()
    cover = {r["category"]: r["days_of_cover"] for r in stock.days_of_cover(spark, sf_small).collect()}
    assert {r["category"]: r["days_of_cover"] for r in rows} == cover
    for r in rows:
        late = r["days_of_cover"] is not None and r["days_of_cover"] < 21
        assert r["stockout_before_delivery"] == late and (r["restock_status"] == "red") == late and r["reorder_qty"] >= 0


def test_attribution_covers_every_feature(spark, sf_small):
    rows = {r["feature"]: r["mean_abs_shap"] for r in modeling.feature_attribution(spark, sf_small, FEW).collect()}
    assert set(rows) == set(FEATURE_COLUMNS) and min(rows.values()) >= 0 < max(rows.values())


def test_segments_cover_every_customer(spark, sf_small):
    profiles = segments.customer_segmentation(spark, sf_small).collect()
    customers = segments.customer_features(spark, sf_small).count()
    assert sum(r["customers"] for r in profiles) == customers and [r["segment"] for r in profiles] == list(range(len(profiles)))
    stored = spark.read.parquet(work_dir(spark, sf_small, "segments/as_of=2026-01-01")).groupBy("segment").count().collect()
    assert {r["segment"]: r["count"] for r in stored} == {r["segment"]: r["customers"] for r in profiles}


def test_overview_reports_the_last_ninety_days(spark, sf_small):
    df = stock.executive_data_overview(spark, sf_small)
    row = df.first()
    today = reporting.data_frontier(spark, sf_small).first()["today"]
    assert row["as_of"] == today and row["window_start"] == today - dt.timedelta(days=90)
    assert row["kpis"] == reporting.sales_kpis(spark, sf_small, row["window_start"], today).first()
    signals = {r["category"]: r["dormant"] for r in stock.marketing_signals(spark, sf_small).collect()}
    assert {s["category"]: s["dormant"] for s in row["stock_signals"]} == signals
    assert not governance.personal_fields(df.schema) and json.loads(row["briefing_json"])["kpis"]["orders"] == row["kpis"]["orders"]
