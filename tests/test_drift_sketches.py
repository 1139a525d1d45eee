"""Drift from daily sketches against the exact two-sample statistic, on rows made for the test."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from mawsim.operators import drift_sketches, monitoring
from mawsim.plans import monitoring as jobs

START = dt.date(2024, 1, 1)


def test_any_two_windows_compare_like_the_rows(spark):
    rng = random.Random(3)
    day = lambda k: START + dt.timedelta(days=k)
    rows = [(day(k), rng.gauss(k / 40, 1), float(rng.random() < 0.2 + k / 200), None if k % 7 else 1.0, float(rng.randint(0, 3)), 1.5)
            for k in range(60) for _ in range(150)]
    frame = spark.createDataFrame(rows, "date date, a double, flag double, rare double, units double, prediction double")
    columns = ["a", "flag", "rare", "units"]
    stored = drift_sketches.daily_sketches(frame, columns).checkpoint()
    for reference, current in (((0, 29), (30, 59)), ((10, 12), (50, 59))):
        found = {r["column_name"]: r for r in drift_sketches.compare_windows(
            stored, tuple(map(day, reference)), tuple(map(day, current))).collect()}
        label = lambda days: F.col("date").between(*[F.lit(day(k)) for k in days])
        labelled = frame.withColumn("window_label", F.when(label(reference), "reference").when(label(current), "current"))
        exact = {r["column_name"]: r for r in monitoring.ks_two_sample(labelled.filter("window_label is not null"), columns).collect()}
        assert set(found) == set(columns)
        for name, r in exact.items():
            assert (found[name]["n_ref"], found[name]["n_cur"]) == (r["n_ref"], r["n_cur"])
            assert found[name]["statistic"] == pytest.approx(r["statistic"], abs=drift_sketches.STATISTIC_ERROR)
            assert found[name]["mean_cur"] == pytest.approx(r["mean_cur"])
        units = [r[4] for r in rows if day(current[0]) <= r[0] <= day(current[1])]
        errors = [abs(u - 1.5) / u for u in units if u]
        assert found["a"]["mape_current"] == pytest.approx(sum(errors) / len(errors), abs=1e-4)
        assert found["a"]["rmse_current"] == pytest.approx((sum((u - 1.5) ** 2 for u in units) / len(units)) ** 0.5, abs=1e-4)


def test_profile_job_covers_all_columns_of_the_frame(spark, sf_small):
    rows = {r["column_name"]: r for r in jobs.drift_profile(spark, sf_small).collect()}
    exact = {r["column_name"]: r for r in jobs.ks_drift_statistics(spark, sf_small).collect()}
    assert len(rows) == 19 and {"units", "prediction", "lag_7", "month"} <= set(rows)
    assert all(abs(rows[c]["statistic"] - r["statistic"]) <= drift_sketches.STATISTIC_ERROR for c, r in exact.items())
