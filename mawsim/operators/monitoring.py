"""Drift, error and pipeline monitoring, and the decisions taken on them.

The two-sample Kolmogorov-Smirnov statistic is computed exactly without
moving a whole column into one task: values are grouped (ties move
together), split into value-range buckets by approximate quantiles, and
the empirical CDFs are running sums within a bucket plus the totals of all
lower buckets.  Buckets only decide where work runs; the statistic is exact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MONITORED_FEATURES = ["lag_7", "lag_14", "lag_30", "rolling_7d", "rolling_30d"]
TARGET = "units"
DRIFT_P_VALUE = 0.05
DRIFT_RELATIVE_SHIFT = 0.30
DRIFT_BREACH = 0.5
MAPE_BREACH = 0.30
CURRENT_DAYS, REFERENCE_DAYS = 30, 90
KS_BUCKETS = 64
KS_TERMS = 200


def _ts(value) -> dt.datetime:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, dt.datetime) and value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value


def drift_windows(frame: DataFrame, current: int = CURRENT_DAYS, reference: int = REFERENCE_DAYS) -> DataFrame:
    """Adds ``window_label``: 'current' for (m-current, m], 'reference' for the ``reference`` days before.

    ``m`` is the latest date of the whole frame; rows outside both windows are dropped.
    """
    m = frame.agg(F.max("date").alias("m")).first()["m"]
    if m is None:
        return frame.withColumn("window_label", F.lit(None).cast("string")).limit(0)
    mm = F.lit(m)
    label = (F.when(F.col("date") > F.date_sub(mm, current), "current")
             .when(F.col("date") > F.date_sub(mm, current + reference), "reference"))
    return frame.withColumn("window_label", label).filter(F.col("window_label").isNotNull())


def kolmogorov_q(t: Column, terms: int = KS_TERMS) -> Column:
    """Q(t) = 2 * sum_{k>=1} (-1)^(k-1) exp(-2 k^2 t^2), clamped to [0, 1], Q(t) = 1 for t near 0."""
    k = F.sequence(F.lit(1), F.lit(terms))
    series = F.aggregate(k, F.lit(0.0), lambda acc, i: acc + F.when(i % 2 == 1, 1.0).otherwise(-1.0)
                         * F.exp(F.lit(-2.0) * i * i * t * t))
    q = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.lit(2.0) * series))
    return F.when(t < 0.05, F.lit(1.0)).otherwise(q)


def ks_two_sample(labeled: DataFrame, cols: list[str], buckets: int = KS_BUCKETS) -> DataFrame:
    """Per column: sample sizes, KS statistic D, p-value and both means.

    ``labeled`` has ``window_label`` in ('reference', 'current').
    """
    long = labeled.unpivot([F.col("window_label")], cols, "column_name", "value").select(
        "column_name", F.col("value").cast("double").alias("value"),
        (F.col("window_label") == "reference").cast("int").alias("r"),
        (F.col("window_label") == "current").cast("int").alias("c"))
    long = long.filter(F.col("value").isNotNull())
    per_value = long.groupBy("column_name", "value").agg(F.sum("r").alias("r"), F.sum("c").alias("c"))
    stats = long.groupBy("column_name").agg(
        F.sum("r").cast("bigint").alias("n_ref"), F.sum("c").cast("bigint").alias("n_cur"),
        F.avg(F.when(F.col("r") == 1, F.col("value"))).alias("mean_ref"),
        F.avg(F.when(F.col("c") == 1, F.col("value"))).alias("mean_cur"))
    probs = [i / buckets for i in range(1, buckets)]
    splits = per_value.groupBy("column_name").agg(
        F.percentile_approx("value", probs, 1000).alias("_splits"))
    bucketed = per_value.join(F.broadcast(splits), "column_name").withColumn(
        "_b", F.aggregate("_splits", F.lit(0), lambda acc, s: acc + F.when(s < F.col("value"), 1).otherwise(0))
    ).drop("_splits")
    totals = bucketed.groupBy("column_name", "_b").agg(F.sum("r").alias("_br"), F.sum("c").alias("_bc"))
    below = Window.partitionBy("column_name").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("column_name", "_b",
                            F.coalesce(F.sum("_br").over(below), F.lit(0)).alias("_or"),
                            F.coalesce(F.sum("_bc").over(below), F.lit(0)).alias("_oc"))
    within = Window.partitionBy("column_name", "_b").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    cdf = (bucketed.join(F.broadcast(offsets), ["column_name", "_b"])
           .withColumn("_cr", F.col("_or") + F.sum("r").over(within))
           .withColumn("_cc", F.col("_oc") + F.sum("c").over(within))
           .join(F.broadcast(stats.select("column_name", "n_ref", "n_cur")), "column_name")
           .select("column_name", F.abs(F.try_divide(F.col("_cr"), F.col("n_ref"))
                                        - F.try_divide(F.col("_cc"), F.col("n_cur"))).alias("_d")))
    d = cdf.groupBy("column_name").agg(F.max("_d").alias("statistic"))
    out = stats.join(d, "column_name", "left")
    n, m = F.col("n_ref").cast("double"), F.col("n_cur").cast("double")
    t = F.col("statistic") * F.sqrt(F.try_divide(n * m, n + m))
    return out.select("column_name", "n_ref", "n_cur",
                      F.coalesce(F.col("statistic"), F.lit(0.0)).alias("statistic"),
                      kolmogorov_q(F.coalesce(t, F.lit(0.0))).alias("p_value"),
                      "mean_ref", "mean_cur")


def drifted(ks: DataFrame) -> Column:
    """A column drifts when the KS test rejects and the mean moved by at least 30%."""
    shift = F.abs(F.col("mean_cur") - F.col("mean_ref")) / (F.abs(F.col("mean_ref")) + 1e-9)
    return F.coalesce((F.col("p_value") < DRIFT_P_VALUE) & (shift >= DRIFT_RELATIVE_SHIFT), F.lit(False))


def drift_score(ks: DataFrame, features=MONITORED_FEATURES, target: str = TARGET) -> DataFrame:
    """Share of monitored features that drifted, and target drift (0 or 1); one row."""
    flagged = ks.withColumn("_drift", drifted(ks))
    agg = flagged.agg(
        F.count_if(F.col("column_name").isin(*features) & F.col("_drift")).cast("int").alias("n_drifted"),
        F.max(F.when(F.col("column_name") == target, F.col("_drift").cast("double"))).alias("target_drift"))
    return agg.select("n_drifted", F.lit(len(features)).cast("int").alias("n_features"),
                      (F.col("n_drifted") / F.lit(len(features))).cast("double").alias("drift_score"),
                      F.coalesce(F.col("target_drift"), F.lit(0.0)).alias("target_drift"))


def error_metrics(scored: DataFrame, keys: list[str] | None = None, y: str = "units",
                  p: str = "prediction") -> DataFrame:
    """n, MAPE (over y != 0), sMAPE and RMSE as fractions, rounded to 4 places.

    With ``keys``: one row per key plus a global row whose key is NULL.
    """
    yc, pc = F.col(y), F.col(p)
    aggs = [F.count("*").alias("n"),
            F.bround(F.avg(F.when(yc != 0, F.abs((yc - pc) / yc))), 4).alias("mape"),
            F.bround(F.avg(F.abs(yc - pc) / ((F.abs(yc) + F.abs(pc)) / 2 + 1e-9)), 4).alias("smape"),
            F.bround(F.sqrt(F.avg((yc - pc) * (yc - pc))), 4).alias("rmse")]
    if keys:
        return scored.rollup(*keys).agg(*aggs)
    return scored.agg(*aggs)


def model_health(drift: DataFrame, errors: DataFrame) -> DataFrame:
    """One row of drift, error and the breach flag (a NULL MAPE does not breach)."""
    joined = side_by_side(drift.select("drift_score", "target_drift"), errors.select("mape", "rmse"))
    breached = (F.col("drift_score") >= DRIFT_BREACH) | F.coalesce(F.col("mape") >= MAPE_BREACH, F.lit(False))
    return joined.select("drift_score", "target_drift", "mape", "rmse", breached.alias("breached"))


def side_by_side(*frames: DataFrame) -> DataFrame:
    """Place one-row frames next to each other (a broadcast equi-join on a constant key)."""
    out = frames[0].withColumn("_one", F.lit(1))
    for f in frames[1:]:
        out = out.join(F.broadcast(f.withColumn("_one", F.lit(1))), "_one")
    return out.drop("_one")


def newest(df: DataFrame, order_cols: list[str], value_cols: list[str]) -> DataFrame:
    """The newest row by ``order_cols`` as one global aggregate (NULLs when ``df`` is empty)."""
    pick = F.max_by(F.struct(*[F.col(c) for c in value_cols]), F.struct(*[F.col(c) for c in order_cols]))
    return df.agg(pick.alias("_n"), F.count("*").alias("_rows")).select(
        *[F.col(f"_n.{c}").alias(c) for c in value_cols], "_rows")


def latest_rows(log: DataFrame, time_col: str, n: int = 1, where=None, tie_col: str | None = None) -> DataFrame:
    """The newest ``n`` rows of a log (optionally filtered), newest first: a bounded top-k."""
    rows = log if where is None else log.filter(where)
    order = [F.col(time_col).desc()] + ([F.col(tie_col).desc()] if tie_col else [])
    return rows.orderBy(*order).limit(n)


def retrain_decision(metrics: DataFrame) -> DataFrame:
    """Alerts and action from the newest metrics reading; 'no_action' when there is none."""
    latest = newest(metrics, ["measured_at", "metric_id"], ["metric_id", "drift_score", "mape", "breached"])
    exists = F.col("_rows") > 0
    drift_alert = F.when(exists, F.coalesce(F.col("drift_score") >= DRIFT_BREACH, F.lit(False)))
    mape_alert = F.when(exists, F.coalesce(F.col("mape") >= MAPE_BREACH, F.lit(False)))
    trigger = F.coalesce(drift_alert, F.lit(False)) | F.coalesce(mape_alert, F.lit(False)) | \
        F.coalesce(F.col("breached"), F.lit(False))
    return latest.select("metric_id", drift_alert.alias("drift_alert"), mape_alert.alias("mape_alert"),
                         F.when(trigger, "trigger_retrain").otherwise("no_action").alias("action"))


def run_health(runs: DataFrame, now, last: int = 50) -> DataFrame:
    """Status of the newest run, success % of the newest ``last`` runs, hours since a success."""
    now = _ts(now)
    order = [F.col("created_at").desc(), F.col("run_id").desc()]
    recent = runs.orderBy(*order).limit(last)
    ok = F.col("status") == "success"
    pct = recent.agg(
        F.try_divide(F.lit(100.0) * F.count_if(F.coalesce(ok, F.lit(False))), F.count("*")).alias("success_pct"))
    latest = newest(runs, ["created_at", "run_id"], ["status"])
    last_ok = runs.filter(ok).agg(F.max("created_at").alias("_last_ok"))
    hours = (F.unix_micros(F.lit(now)) - F.unix_micros(F.col("_last_ok"))) / 3.6e9
    return (side_by_side(latest, pct, last_ok)
            .select(F.col("status").alias("last_status"),
                    F.when(F.col("_rows") > 0, F.coalesce(F.col("status") == "success", F.lit(False)))
                    .alias("last_ok"),
                    "success_pct", hours.cast("double").alias("hours_since_success")))


def metric_series(metrics: DataFrame, start, end, cols=("mape", "drift_score", "rmse")) -> DataFrame:
    """Monitoring readings with measured_at in [start, end], in time order."""
    lo, hi = _ts(start), _ts(end)
    return (metrics.filter(F.col("measured_at").between(F.lit(lo), F.lit(hi)))
            .select("metric_id", "measured_at", *cols)
            .orderBy("measured_at", "metric_id"))


def latest_snapshot(metrics: DataFrame, retrains: DataFrame) -> DataFrame:
    """Newest metrics reading and the time of the last promotion, as one row."""
    cols = ["metric_id", "measured_at", "model_version", "drift_score", "mape", "rmse", "breached"]
    latest = newest(metrics, ["measured_at", "metric_id"], cols).drop("_rows")
    promo = retrains.filter(F.coalesce(F.col("promoted"), F.lit(False))).agg(
        F.max("occurred_at").alias("last_promotion_at"))
    return side_by_side(latest, promo)


def training_gate(runs: DataFrame, fact: DataFrame) -> DataFrame:
    """May training start?  Not after a failed latest run, nor with an empty fact."""
    latest = newest(runs, ["run_at", "run_id"], ["run_id", "status"])
    rows = fact.agg(F.count("*").alias("fact_rows"))
    blocked = F.coalesce(F.col("status") == "failed", F.lit(False)) | (F.col("fact_rows") == 0)
    return side_by_side(latest, rows).select(
        F.col("run_id").alias("latest_run_id"), F.col("status").alias("latest_status"),
        "fact_rows", (~blocked).alias("allowed"))


def promotion_gate(events: DataFrame, tolerance: float = 1.05) -> DataFrame:
    """Recompute each retrain's promotion decision from its stored metrics."""
    new, cur = F.col("new_mape"), F.col("current_mape")
    promote = (F.when(new.isNull(), False).when(cur.isNull(), True)
               .when(new <= cur * tolerance, True).otherwise(False))
    reason = (F.when(new.isNull(), "no candidate metric").when(cur.isNull(), "no current model")
              .when(new <= cur * tolerance, "within tolerance").otherwise("worse than tolerance"))
    return events.select("event_id", promote.alias("promote"), reason.alias("reason"))


def model_versions(events: DataFrame, keep: int = 5) -> DataFrame:
    """Registry view: current version (newest promoted) and retained versions (newest ``keep`` promoted).

    The newest ``keep`` promoted ids come from a bounded top-k; only those ids
    reach the driver.
    """
    promoted = F.coalesce(F.col("promoted"), F.lit(False))
    top = (events.filter(promoted).orderBy(F.col("occurred_at").desc(), F.col("event_id").desc())
           .select("event_id").limit(keep).collect())
    top_ids = [r["event_id"] for r in top]
    current_id = top_ids[0] if top_ids else None
    is_current = F.lit(False) if current_id is None else (F.col("event_id") == F.lit(current_id))
    retained = F.lit(False) if not top_ids else F.col("event_id").isin(*top_ids)
    return events.select("event_id", "model_version", F.col("occurred_at").alias("trained_at"),
                         F.col("new_mape").alias("mape"), promoted.alias("promoted"),
                         (promoted & is_current).alias("is_current"), (promoted & retained).alias("retained"))
