"""Model registry and the jobs that train, evaluate, monitor and use the demand model.

The registry lives under the job's working folder in the shared checkpoint
root.  Every trained version gets its own folder (model, category codes,
validation metrics) and a snapshot of its training frame, so a rejected
candidate never overwrites anything.  An append-only event log records each
retrain; the current model is the newest promoted event, so promotion is one
atomic append.  After each decision, versions that are neither current nor among
the newest five promoted ones are retired: they are listed with their folders and
can't be loaded any more, and the storage's own expiry may remove them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mawsim.operators import demand as dem
from mawsim.operators import forecast as fc
from mawsim.operators import monitoring as mon
from mawsim.operators.attribution import read_trees
from mawsim.operators.runlog import merge_run_records
from mawsim.plans import monitoring
from mawsim.plans.features import DemandPanel
from mawsim.plans.monitoring import window_panel
from mawsim.session import work_dir
from mawsim.sources import sinks
from mawsim.sources.schemas import SOURCE_SCHEMAS

TOLERANCE = 1.05
HOLDOUT_DAYS = 30
METRICS_SCHEMA = "category string, n bigint, mape double, smape double, rmse double"
RETRAIN_SCHEMA = SOURCE_SCHEMAS["retrain_events"]
MONITOR_SCHEMA = SOURCE_SCHEMAS["model_metrics"]
RETIRED_SCHEMA = "model_version string, folder string, retired_at timestamp"
# Series of single products are many and noisy: fewer, larger steps than for whole categories.
SKU_PARAMS = {"maxIter": 100, "stepSize": 0.1}


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


class Registry:
    """Model versions of one source folder and one kind of model."""

    def __init__(self, spark: SparkSession, source_dir: str, name: str = "registry"):
        self.spark = spark
        self.root = work_dir(spark, source_dir, name)

    def version_dir(self, version: str) -> str:
        return f"{self.root}/versions/{version}"

    @property
    def events_path(self) -> str:
        return f"{self.root}/retrain_events"

    def events(self) -> DataFrame:
        return sinks.read_or_empty(self.spark, self.events_path, RETRAIN_SCHEMA)

    def current_version(self, fallback_to_latest: bool = True) -> str | None:
        """The newest promoted version; else (optionally) the newest trained one."""
        ev = self.events()
        order = [F.col("occurred_at").desc(), F.col("event_id").desc()]
        row = ev.filter(F.coalesce(F.col("promoted"), F.lit(False))).orderBy(*order).select(
            "model_version").first()
        if row is None and fallback_to_latest:
            row = ev.orderBy(*order).select("model_version").first()
        return row["model_version"] if row else None

    def retired(self) -> DataFrame:
        return sinks.read_or_empty(self.spark, f"{self.root}/retired", RETIRED_SCHEMA)

    def retire(self, keep: int = 5) -> None:
        """List the versions that are not retained any more."""
        gone = (self.versions(keep).filter(~F.col("retained") & ~F.col("is_current") & F.col("model_version").isNotNull())
                .join(self.retired(), "model_version", "left_anti"))
        # A version that was never promoted is still used as long as none was.
        if self.current_version(fallback_to_latest=False) is not None:
            folder = F.concat(F.lit(f"{self.root}/versions/"), "model_version")
            sinks.append(gone.select("model_version", folder.alias("folder"), F.lit(_now()).alias("retired_at")).coalesce(1),
                         f"{self.root}/retired")

    def trees(self, version: str) -> list[dict]:
        return read_trees(self.spark, f"{self.version_dir(version)}/model")

    def load(self, version: str) -> tuple[PipelineModel, DataFrame, DataFrame]:
        if self.retired().filter(F.col("model_version") == version).limit(1).count():
            raise LookupError(f"model version {version} is retired")
        base = self.version_dir(version)
        model = PipelineModel.load(f"{base}/model")
        codes = self.spark.read.parquet(f"{base}/codes")
        metrics = self.spark.read.parquet(f"{base}/metrics")
        return model, codes, metrics

    def save(self, version: str, model: PipelineModel, codes: DataFrame, metrics: DataFrame,
             frame: DataFrame | None, holdout_model: PipelineModel) -> None:
        """Store a version; ``frame`` is None if its snapshot is stored already."""
        base = self.version_dir(version)
        model.write().overwrite().save(f"{base}/model")
        sinks.overwrite(codes, f"{base}/codes")
        sinks.overwrite(metrics, f"{base}/metrics")
        if frame is not None:
            self.snapshot(version, frame)
        holdout_model.write().overwrite().save(f"{base}/holdout_model")

    def snapshot(self, version: str, frame: DataFrame) -> DataFrame:
        """Store the training frame of a version and return it as stored."""
        path = f"{self.root}/snapshots/version={version}"
        sinks.overwrite(frame, path)
        return self.spark.read.schema(frame.schema).parquet(path)

    def current_mape(self) -> float | None:
        """Holdout error of the model promoted last, or None before the first."""
        promoted = self.events().filter(F.coalesce("promoted", F.lit(False)))
        row = promoted.orderBy(F.desc("occurred_at"), F.desc("event_id")).select("new_mape").first()
        return row["new_mape"] if row else None

    def record(self, row: tuple) -> None:
        sinks.append(self.spark.createDataFrame([row], RETRAIN_SCHEMA), self.events_path)

    def versions(self, keep: int = 5) -> DataFrame:
        """Every stored version with its current and retained flags (newest ``keep`` promoted plus current)."""
        return mon.model_versions(self.events(), keep)


def _validation_metrics(model: PipelineModel, valid: DataFrame, keys: list[str]) -> DataFrame:
    scored = fc.score(model, valid)
    return mon.error_metrics(scored, keys).select(F.col(keys[0]).alias("category"), "n", "mape", "smape", "rmse")


@dataclass
class Fitted:
    """A model of all rows, its twin that was fitted without the holdout, and the twin's errors on it."""

    model: PipelineModel
    twin: PipelineModel
    metrics: DataFrame


def fit(panel: DemandPanel, params: dict | None = None, merge: bool = False) -> Fitted:
    frame = panel.stored_frame
    train, valid, _ = fc.time_split(frame, HOLDOUT_DAYS)
    if not train.limit(1).count():
        train = frame  # too short a history for a holdout
    # The holdout fit and the all-rows fit are independent; boosting runs
    # many small jobs, so submitting both at once roughly halves the wait.
    with ThreadPoolExecutor(max_workers=2) as pool:
        twin, model = pool.map(lambda rows: fc.train_forecaster(rows, params, merge=merge), (train, frame))
    return Fitted(model, twin, _validation_metrics(twin, valid, panel.keys).checkpoint())


def _new_version() -> str:
    return f"v{_now():%Y%m%d%H%M%S}-{uuid.uuid4().hex[:6]}"


def train_version(spark: SparkSession, source_dir: str, params: dict | None = None, check_gate: bool = True,
                  panel: DemandPanel | None = None) -> DataFrame:
    """Gate, train, evaluate on the holdout, store the version, decide promotion and retire old versions."""
    panel = panel or DemandPanel(spark, source_dir)
    out_schema = "model_version string, current_mape double, new_mape double, promoted boolean, reason string"
    if check_gate:
        # The stored series has rows exactly if the fact has, which is thus built only once.
        gate = mon.training_gate(merge_run_records(panel.wh.src.pipeline_runs), panel.daily).first()
        if not gate["allowed"]:
            return spark.createDataFrame([], out_schema)
    registry = Registry(spark, source_dir)
    fitted = fit(panel, params)
    new_mape = fitted.metrics.filter(F.col("category").isNull()).first()["mape"]
    current = registry.current_mape()
    if new_mape is None:
        promoted, reason = False, "held: no validation metric"
    elif current is None:
        promoted, reason = True, "promoted: no current model"
    elif new_mape <= current * TOLERANCE:
        promoted, reason = True, "promoted: within 5% of the current model"
    else:
        promoted, reason = False, "held: worse than the current model by more than 5%"
    version, now = _new_version(), _now()
    registry.save(version, fitted.model, panel.codes, fitted.metrics, panel.stored_frame, fitted.twin)
    registry.record((int(now.timestamp() * 1000), now, version, current, new_mape, promoted, reason))
    registry.retire()
    return spark.createDataFrame([(version, current, new_mape, promoted, reason)], out_schema)


def model_retrain(spark: SparkSession, source_dir: str, params: dict | None = None) -> DataFrame:
    """Gated retraining with holdout evaluation and promotion within 5% of the current model."""
    return train_version(spark, source_dir, params)


def current_model(spark: SparkSession, source_dir: str, params: dict | None = None, panel: DemandPanel | None = None):
    """Load the current model of this source folder, training a first version if there is none."""
    registry = Registry(spark, source_dir)
    version = registry.current_version()
    if version is None:
        train_version(spark, source_dir, params, check_gate=False, panel=panel)
        version = registry.current_version()
    model, codes, metrics = registry.load(version)
    return version, model, codes, metrics


def demand_forecast(spark: SparkSession, source_dir: str, horizon: int = 30, today: dt.date | None = None,
                    params: dict | None = None, category: str | None = None) -> DataFrame:
    """Recursive daily forecast per category with a prediction band, from the current model.

    With ``category`` only that one is forecast; one without sales raises an error.
    """
    panel = DemandPanel(spark, source_dir)
    daily, dense = panel.daily, panel.dense
    if category is not None:
        daily, dense = (df.filter(F.col(panel.keys[0]) == category) for df in (daily, dense))
        if daily.limit(1).count() == 0:
            raise ValueError(f"category {category!r} has no sales history")
    version, _, codes, metrics = current_model(spark, source_dir, params, panel)
    return _banded_forecast(panel, Registry(spark, source_dir).trees(version), codes, metrics, dense, horizon, today, daily)


def _banded_forecast(panel: DemandPanel, trees: list[dict], codes: DataFrame, metrics: DataFrame, dense: DataFrame,
                     horizon: int, today: dt.date | None, daily: DataFrame | None = None) -> DataFrame:
    """The recursive forecast with a band of each series' own validation error, else the global one."""
    preds = fc.recursive_forecast(trees, dense, codes, panel.wh.src.calendar_events, panel.keys, horizon, today, daily)
    per_key = metrics.filter(F.col("category").isNotNull()).withColumnRenamed("category", panel.keys[0])
    everything = metrics.filter(F.col("category").isNull()).first()
    banded = fc.prediction_band(preds, per_key, panel.keys, everything["rmse"] if everything else None)
    return banded.select(*panel.keys, "date", "prediction", "lower", "upper")


def sku_demand_forecast(spark: SparkSession, source_dir: str, horizon: int = 30, today: dt.date | None = None,
                        params: dict | None = None) -> DataFrame:
    """Recursive daily forecast per product SKU from ``today`` (default: the day after the last sale).

    One model learns from the series of all SKUs before that day and is stored
    as a version of its own.
    """
    panel = DemandPanel(spark, source_dir, ("sku",))
    last = panel.daily.agg(F.max("date").alias("day")).first()["day"]
    today = today or (last + dt.timedelta(days=1) if last else dt.date.max)
    panel = panel.before(today)
    if panel.daily.dropna(subset=panel.keys).limit(1).count() == 0:
        return spark.createDataFrame([], "sku string, date date, prediction double, lower double, upper double")
    registry, version = Registry(spark, source_dir, "sku_registry"), _new_version()
    # One row per SKU and day: written once, as the snapshot that the version keeps anyway.
    panel.stored_frame = registry.snapshot(version, panel.frame)
    fitted = fit(panel, {**SKU_PARAMS, **(params or {})}, merge=True)
    registry.save(version, fitted.model, panel.codes, fitted.metrics, None, fitted.twin)
    # The forecast starts after the panel's end, so it needs the newest days only, of every SKU ever sold.
    newest, sold = dem.densify(panel.daily, panel.keys, days=fc.HISTORY), panel.daily.filter(F.col("units") != 0)
    return _banded_forecast(panel, registry.trees(version), panel.codes, fitted.metrics, newest, horizon, today, sold)


def backtest_origins(last: dt.date, count: int = 3, days: int = 30) -> list[dt.date]:
    """The latest firsts of a month from which ``days`` full days lie on or before ``last``."""
    day, found = (last - dt.timedelta(days=days - 1)).replace(day=1), []
    while len(found) < count:
        found.append(day)
        day = (day - dt.timedelta(days=1)).replace(day=1)
    return found


def forecast_backtest(spark: SparkSession, source_dir: str, params: dict | None = None, origins: int = 3) -> DataFrame:
    """What the 30-day forecast would have said on past starting days, against what was then sold.

    Each starting day has a model of its own that has seen nothing later.
    """
    panel = DemandPanel(spark, source_dir)
    schema = "origin date, category string, actual_units double, forecast_units double, mape double, band_coverage double"
    bounds = panel.daily.agg(F.min("date").alias("first"), F.max("date").alias("last")).first()
    days = backtest_origins(bounds["last"], origins) if bounds["last"] else []
    registry = Registry(spark, source_dir, "backtests")

    def one(origin: dt.date) -> DataFrame:
        past, version = panel.before(origin), f"{origin}-{_new_version()}"
        fitted = fit(past, params)
        registry.save(version, fitted.model, past.codes, fitted.metrics, past.stored_frame, fitted.twin)
        forecast = _banded_forecast(past, registry.trees(version), past.codes, fitted.metrics, past.dense, HOLDOUT_DAYS, origin)
        sold = forecast.join(panel.daily, [*panel.keys, "date"], "left").withColumn("units", F.coalesce("units", F.lit(0.0)))
        error = F.abs((F.col("units") - F.col("prediction")) / F.nullif("units", F.lit(0.0)))
        return sold.groupBy(F.lit(origin).alias("origin"), *panel.keys).agg(
            F.sum("units").alias("actual_units"), F.sum("prediction").alias("forecast_units"), F.round(F.avg(error), 4).alias("mape"),
            F.avg(F.col("units").between(F.col("lower"), F.col("upper")).cast("int")).alias("band_coverage"))

    with ThreadPoolExecutor(max_workers=max(1, len(days))) as pool:
        parts = list(pool.map(one, [day for day in days if day > bounds["first"]]))
    result = spark.createDataFrame([], schema)
    for part in parts:
        result = result.unionByName(part)
    return result


def one_step_backtest(spark: SparkSession, source_dir: str, params: dict | None = None) -> DataFrame:
    """Accuracy on the newest 30 days of the current model's twin that was fitted without its holdout."""
    panel = DemandPanel(spark, source_dir)
    version, _, _, _ = current_model(spark, source_dir, params, panel)
    model = PipelineModel.load(f"{Registry(spark, source_dir).version_dir(version)}/holdout_model")
    _, valid, _ = fc.time_split(panel.stored_frame, HOLDOUT_DAYS)
    return _validation_metrics(model, valid, panel.keys)


def model_monitoring(spark: SparkSession, source_dir: str, params: dict | None = None,
                     retrain: bool = True) -> DataFrame:
    """Drift and current-window error of the current model; logs a metrics row, retrains on breach."""
    version, model, _, _ = current_model(spark, source_dir, params)
    windows = mon.drift_windows(window_panel(spark, source_dir).stored_frame)
    drift = mon.drift_score(mon.ks_two_sample(windows, mon.MONITORED_FEATURES + [mon.TARGET]))
    current = fc.score(model, windows.filter(F.col("window_label") == "current"))
    health = mon.model_health(drift, mon.error_metrics(current)).first()
    d = drift.first()
    action = "trigger_retrain" if health["breached"] else "no_action"
    row = (float(d["drift_score"]), int(d["n_drifted"]), int(d["n_features"]), float(d["target_drift"]),
           health["mape"], health["rmse"], bool(health["breached"]), action)
    now = _now()
    log = work_dir(spark, source_dir, "model_metrics")
    metric_id = int(now.timestamp() * 1000)
    sinks.append(spark.createDataFrame([(metric_id, now, version, row[0], row[1], row[2], row[3], row[4], row[5],
                                         None, row[6], action)], MONITOR_SCHEMA), log)
    if retrain and action == "trigger_retrain":
        train_version(spark, source_dir, params)
    schema = ("drift_score double, n_drifted int, n_features int, target_drift double, mape double, "
              "rmse double, breached boolean, action string")
    return spark.createDataFrame([row], schema)

def drift_profile(spark: SparkSession, source_dir: str, params: dict | None = None) -> DataFrame:
    """Drift of every feature, the target and the current model's prediction between the two newest windows."""
    _, model, _, _ = current_model(spark, source_dir, params)
    return monitoring.drift_profile(spark, source_dir, fc.score(model, window_panel(spark, source_dir).stored_frame))


def stock_signal_report(spark: SparkSession, source_dir: str, lead_time: int = 21,
                        params: dict | None = None) -> DataFrame:
    """Per-category stock signals from the model forecast; also stores the dormant-stock summary."""
    from mawsim.operators import reports, stock

    panel = DemandPanel(spark, source_dir)
    forecast = demand_forecast(spark, source_dir, 30, params=params).checkpoint()
    stock_df = reports.stock_by_category(panel.wh.stg_inventory, panel.wh.stg_products, panel.wh.dim_product)
    cover = stock.days_of_cover(stock_df, forecast, panel.keys)
    signals = stock.marketing_signals(cover.withColumn("stock_value", F.bround("stock_value_eur", 0).cast("double")),
                                      dem.demand_trend(panel.daily, panel.keys), panel.keys, lead_time)
    report = stock.restock_signal(signals, lead_time).select(
        *panel.keys, "stock_units", "stock_value", "trend_pct", F.col("forecast_total").alias("forecast_30d"),
        "days_of_cover", "dormant", "sales_drop", "stockout_before_delivery", "restock_status",
        "reorder_qty").checkpoint()
    summary = stock.dormant_stock_summary(report)
    sinks.overwrite(summary.withColumn("reported_at", F.lit(_now())),
                    work_dir(spark, source_dir, "stock_signal_summary"))
    return report


def feature_attribution(spark: SparkSession, source_dir: str, params: dict | None = None) -> DataFrame:
    """Mean absolute Shapley contribution per feature of the current model over the feature frame."""
    from mawsim.operators.attribution import mean_abs_shap
    from mawsim.operators.demand import FEATURE_COLUMNS

    version, _, _, _ = current_model(spark, source_dir, params)
    registry = Registry(spark, source_dir)
    panel = DemandPanel(spark, source_dir)
    return mean_abs_shap(panel.stored_frame, registry.trees(version), FEATURE_COLUMNS)
