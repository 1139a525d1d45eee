"""Drift, error, pipeline-health and model-registry jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mawsim.operators import demand as dem
from mawsim.operators import drift_sketches as sketches
from mawsim.operators import monitoring as mon
from mawsim.operators.runlog import merge_run_records
from mawsim.plans.features import DemandPanel
from mawsim.plans.warehouse import Warehouse
from mawsim.session import fresh_dir
from mawsim.sources import sinks
from mawsim.sources.tables import Sources

KS_COLUMNS = mon.MONITORED_FEATURES + [mon.TARGET]
# Both windows, and the days before them that their lags and rolling means reach back to.
WINDOW_DAYS = mon.CURRENT_DAYS + mon.REFERENCE_DAYS + max(*dem.LAGS, *dem.ROLLING)


def window_panel(spark: SparkSession, source_dir: str) -> DemandPanel:
    """The demand panel of the two drift windows."""
    return DemandPanel(spark, source_dir, days=WINDOW_DAYS)


def _windows(panel: DemandPanel) -> DataFrame:
    return mon.drift_windows(panel.stored_frame)


def drift_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feature-frame rows of the current 30-day window and the 90-day reference before it."""
    p = window_panel(spark, source_dir)
    return _windows(p).select(*p.keys, "date", "window_label")


def ks_drift_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """KS statistic, p-value and means per monitored column, reference against current."""
    return mon.ks_two_sample(_windows(window_panel(spark, source_dir)), KS_COLUMNS)


def drift_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of drifted features and target drift."""
    ks = mon.ks_two_sample(_windows(window_panel(spark, source_dir)), KS_COLUMNS)
    return mon.drift_score(ks)


def lag7_scored(frame: DataFrame) -> DataFrame:
    """Adds the lag-7 stand-in prediction (demand one week earlier)."""
    return frame.withColumn("prediction", F.col("lag_7"))


def forecast_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """MAPE, sMAPE and RMSE of the lag-7 stand-in on the 30-day holdout, per category and overall."""
    p = DemandPanel(spark, source_dir)
    frame = dem.holdout_split(dem.lag_features(p.dense, p.keys), 30)
    valid = lag7_scored(frame.filter(F.col("split") == "validation"))
    return mon.error_metrics(valid, p.keys).select(*p.keys, "n", "mape", "smape", "rmse")


def model_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drift, current-window error of the lag-7 stand-in and the breach flag."""
    windows = _windows(window_panel(spark, source_dir))
    drift = mon.drift_score(mon.ks_two_sample(windows, KS_COLUMNS))
    current = lag7_scored(windows.filter(F.col("window_label") == "current"))
    return mon.model_health(drift, mon.error_metrics(current))


def store_sketches(spark: SparkSession, source_dir: str, scored: DataFrame) -> DataFrame:
    """Store the daily sketches of a scored feature frame; returns the stored table."""
    folder = fresh_dir(spark, source_dir, "drift_sketches")
    sinks.overwrite(sketches.daily_sketches(scored, dem.FEATURE_COLUMNS + [mon.TARGET, "prediction"]), folder)
    return spark.read.parquet(folder)


def drift_profile(spark: SparkSession, source_dir: str, scored: DataFrame | None = None) -> DataFrame:
    """Drift of every feature, the target and the prediction, with errors per window.

    ``scored`` is a feature frame with a ``prediction`` column; without one the
    lag-7 stand-in predicts.  One row per column: KS statistic and p-value,
    both means, the drift flag, and the prediction error of each window.
    """
    frame = scored if scored is not None else lag7_scored(window_panel(spark, source_dir).stored_frame)
    stored = store_sketches(spark, source_dir, frame)
    last = stored.agg(F.max("date").alias("day")).first()["day"] or dt.date(1970, 1, 1)
    back = lambda days: last - dt.timedelta(days=days)
    return sketches.compare_windows(stored, (back(mon.CURRENT_DAYS + mon.REFERENCE_DAYS - 1), back(mon.CURRENT_DAYS)),
                                    (back(mon.CURRENT_DAYS - 1), last))


def retrain_decision(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alerts and action from the newest monitoring reading."""
    return mon.retrain_decision(Sources(spark, source_dir).model_metrics)


def run_health(spark: SparkSession, source_dir: str,
               now=dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Last run status, success rate over the last 50 runs and hours since a success."""
    return mon.run_health(merge_run_records(Sources(spark, source_dir).pipeline_runs), now)


def metric_series(spark: SparkSession, source_dir: str,
                  start=dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc),
                  end=dt.datetime(2025, 6, 30, 23, 59, 59, tzinfo=dt.timezone.utc)) -> DataFrame:
    """MAPE, drift and RMSE readings in a time range (default: March to June 2025)."""
    return mon.metric_series(Sources(spark, source_dir).model_metrics, start, end)


def latest_monitoring_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest drift / error / breach reading and the last promotion time."""
    src = Sources(spark, source_dir)
    return mon.latest_snapshot(src.model_metrics, src.retrain_events)


def training_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether model training may start."""
    wh = Warehouse(spark, source_dir)
    return mon.training_gate(merge_run_records(wh.src.pipeline_runs), wh.fact_sales)


def promotion_gate(spark: SparkSession, source_dir: str, tolerance: float = 1.05) -> DataFrame:
    """The promotion decision recomputed for every retrain event."""
    return mon.promotion_gate(Sources(spark, source_dir).retrain_events, tolerance)


def model_versions(spark: SparkSession, source_dir: str, keep: int = 5) -> DataFrame:
    """Registry view of trained versions: current and retained."""
    return mon.model_versions(Sources(spark, source_dir).retrain_events, keep)
