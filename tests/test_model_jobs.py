"""Jobs as a whole: models with few trees, the personal-data guard, and a refresh that breaks off."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from mawsim.operators import monitoring as mon
from mawsim.plans import features, modeling, monitoring, quality, refresh
from mawsim.session import work_dir
from mawsim.sources.schemas import SOURCE_SCHEMAS

FEW = {"maxIter": 3}


def test_model_jobs_train_score_and_forecast(spark, sf_small):
    first = modeling.model_retrain(spark, sf_small, FEW).first()
    second = modeling.model_retrain(spark, sf_small, FEW).first()
    assert first["model_version"] != second["model_version"]
    assert first["new_mape"] == pytest.approx(second["new_mape"])
    backtest = {r["category"]: r["mape"] for r in modeling.one_step_backtest(spark, sf_small, FEW).collect()}
    assert backtest[None] == pytest.approx(second["new_mape"])
    name = next(c for c in backtest if c)
    late = modeling.demand_forecast(spark, sf_small, today=dt.date(2026, 3, 15), params=FEW, category=name).collect()
    assert len(late) == 30 and {r["category"] for r in late} == {name}
    assert min(r["date"] for r in late) == dt.date(2026, 3, 15)
    with pytest.raises(ValueError, match="no sales history"):
        modeling.demand_forecast(spark, sf_small, params=FEW, category="no such category")


def test_the_training_gate_reads_the_stored_series(spark, sf_small, monkeypatch):
    seen, gate = [], mon.training_gate
    monkeypatch.setattr(mon, "training_gate", lambda runs, sold: seen.append(sold.inputFiles()) or gate(runs, sold))
    assert modeling.model_retrain(spark, sf_small, FEW).count() == 1
    assert seen == [[]]  # no source table is read again


def test_a_first_backtest_builds_the_series_once(spark, sf_small, tmp_path, monkeypatch):
    built, daily = [], features.reports.daily_demand
    monkeypatch.setattr(features.reports, "daily_demand", lambda *args: built.append(1) or daily(*args))
    assert modeling.one_step_backtest(spark, _copy(sf_small, tmp_path), FEW).count() > 1
    assert len(built) == 1


def test_promotion_follows_the_registry_and_retires_old_versions(spark, sf_small, tmp_path):
    folder = _copy(sf_small, tmp_path)  # a folder of its own has no models yet
    first = modeling.model_retrain(spark, folder, FEW).first()
    assert first["current_mape"] is None and first["promoted"]
    registry = modeling.Registry(spark, folder)
    now = dt.datetime.now(dt.timezone.utc)
    for k in range(1, 6):
        later = now + dt.timedelta(seconds=k)
        registry.record((int(later.timestamp() * 1000), later, f"made-up-{k}", None, 0.5, True, "promoted"))
        registry.retire()
        assert {r["model_version"] for r in registry.retired().collect()} == ({first["model_version"]} if k == 5 else set())
    assert registry.current_mape() == 0.5
    with pytest.raises(LookupError, match="retired"):
        registry.load(first["model_version"])


def test_new_category_is_forecast_without_training_again(spark, sf_small, tmp_path):
    folder = _copy(sf_small, tmp_path)
    modeling.model_retrain(spark, folder, FEW)
    groups = spark.read.parquet(f"{sf_small}/product_categories.parquet")
    renamed = groups.withColumn("category_name", F.when(F.col("category_name") == groups.first()["category_name"], "Brand new")
                                .otherwise(F.col("category_name")))
    (tmp_path / "product_categories.parquet").unlink()
    renamed.write.parquet(f"{folder}/product_categories.parquet")
    counts = modeling.demand_forecast(spark, folder, params=FEW).groupBy("category").count().collect()
    assert "Brand new" in {r["category"] for r in counts} and {r["count"] for r in counts} == {30}


def _copy(source_dir, folder) -> str:
    for table in SOURCE_SCHEMAS:
        os.symlink(os.path.join(source_dir, f"{table}.parquet"), folder / f"{table}.parquet")
    return str(folder)


def test_sku_forecast_ignores_later_sales(spark, sf_small, tmp_path):
    today, folder = dt.date(2025, 6, 1), _copy(sf_small, tmp_path)
    out = modeling.sku_demand_forecast(spark, folder, 7, today, FEW).collect()
    sold = features.DemandPanel(spark, folder, ("sku",)).before(today).daily.select("sku").distinct().count()
    assert len(out) == 7 * sold and {r["date"] for r in out} == {today + dt.timedelta(days=k) for k in range(7)}
    assert all(0 <= r["lower"] <= r["prediction"] + 0.01 and r["prediction"] <= r["upper"] + 0.01 for r in out)
    orders = spark.read.parquet(f"{sf_small}/shop_orders.parquet")
    (tmp_path / "shop_orders.parquet").unlink()
    orders.filter(F.col("order_date") < F.lit(dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc))).write.parquet(f"{folder}/shop_orders.parquet")
    again = modeling.sku_demand_forecast(spark, folder, 7, today, FEW).collect()
    key = lambda r: (r["sku"], r["date"])
    assert [tuple(r) for r in sorted(again, key=key)] == [tuple(r) for r in sorted(out, key=key)]


def test_sku_model_learns_from_merged_rows(spark, sf_small, tmp_path, monkeypatch):
    seen, merge = [], modeling.fc.merge_equal_rows
    monkeypatch.setattr(modeling.fc, "merge_equal_rows", lambda frame, *args: seen.append((frame.count(), merge(frame, *args).count())) or merge(frame, *args))
    modeling.sku_demand_forecast(spark, _copy(sf_small, tmp_path), 1, params=FEW)
    assert len(seen) == 2 and all(merged < rows for rows, merged in seen)


def test_backtest_compares_three_starting_days_with_sales(spark, sf_small):
    assert modeling.backtest_origins(dt.date(2025, 12, 31)) == [dt.date(2025, 12, 1), dt.date(2025, 11, 1), dt.date(2025, 10, 1)]
    assert modeling.backtest_origins(dt.date(2025, 12, 29))[0] == dt.date(2025, 11, 1)
    out = modeling.forecast_backtest(spark, sf_small, FEW).collect()
    daily = features.DemandPanel(spark, sf_small).daily.collect()
    assert len({r["origin"] for r in out}) == 3
    for r in out:
        days = [d for d in daily if d["category"] == r["category"] and 0 <= (d["date"] - r["origin"]).days < 30]
        assert r["actual_units"] == sum(d["units"] for d in days) and 0 <= r["band_coverage"] <= 1


def test_guard_reports_columns_the_files_really_have(spark, sf_small, tmp_path):
    for table in SOURCE_SCHEMAS:
        df = spark.read.parquet(os.path.join(sf_small, f"{table}.parquet")).limit(1)
        if table == "stock_levels":
            df = df.withColumn("Phone", F.lit("made up"))
        df.write.parquet(str(tmp_path / f"{table}.parquet"))
    found = {tuple(r) for r in quality.pii_column_guard(spark, str(tmp_path)).collect()}
    assert ("stock_levels", "Phone") in found
    tags = quality.governance_tags(spark, str(tmp_path)).filter("table_name = 'stock_levels' and lower(column_name) = 'phone'")
    assert tags.first()["pii"]


def test_refresh_that_breaks_off_is_logged_as_failed(spark, sf_small, monkeypatch):
    def broken(*_):
        raise RuntimeError("disk full")

    monkeypatch.setattr(refresh, "publish_gold", broken)
    with pytest.raises(RuntimeError, match="disk full"):
        refresh.warehouse_refresh(spark, sf_small)
    last = _last_run(spark, sf_small)
    assert last["status"] == "failed" and "disk full" in last["error_message"]


def _last_run(spark, source_dir):
    log = refresh.sinks.VersionedTable(spark, f"{work_dir(spark, source_dir, '')}/run_log", SOURCE_SCHEMAS["pipeline_runs"])
    return log.current().orderBy(F.desc("created_at"), F.desc("run_at")).first()


def test_gold_that_fails_its_checks_is_not_published(spark, sf_small, monkeypatch):
    def checks(violations):
        return lambda wh: spark.createDataFrame(
            [("not_null", "fact_sales", "order_id", violations, violations == 0)],
            "kind string, table_name string, column_name string, violations long, passed boolean")

    monkeypatch.setattr(refresh, "quality_checks", checks(0))
    rows = refresh.warehouse_refresh(spark, sf_small).count()
    good = refresh.published_gold(spark, sf_small)
    assert _last_run(spark, sf_small)["status"] == "success"
    monkeypatch.setattr(refresh, "quality_checks", checks(3))
    failed = []
    for _ in range(2):
        failed.append(refresh.warehouse_refresh(spark, sf_small))
        assert _last_run(spark, sf_small)["status"] == "failed"
    # Later runs leave the files of earlier ones alone, published or not.
    assert [f.count() for f in failed] == [rows, rows] and len({f.inputFiles()[0].rsplit("/", 2)[0] for f in failed}) == 2
    assert refresh.published_gold(spark, sf_small) == good
    assert spark.read.parquet(f"{good}/fact_sales").count() == rows > 0


def test_quality_suite_logs_a_failed_run_for_violations(spark, sf_small):
    results = {(r["kind"], r["table_name"], r["column_name"]): r for r in quality.quality_check_suite(spark, sf_small).collect()}
    assert not results["accepted_values", "shop_orders", "order_status"]["passed"]
    assert results["unique", "fact_sales", "sale_key"]["passed"]
    assert _last_run(spark, sf_small)["status"] == "failed"


def test_drift_panel_of_the_newest_days_equals_the_whole_one(spark, sf_small):
    windows = lambda panel: {tuple(r) for r in mon.drift_windows(panel.frame).collect()}
    assert windows(monitoring.window_panel(spark, sf_small)) == windows(features.DemandPanel(spark, sf_small))
