"""Score distribution, approximate figures against exact ones, and resumable report building."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fuelgauge.plans import jobs


def test_score_distribution(spark, small_dir):
    dist = jobs.anomaly_score_distribution(spark, small_dir)
    hist = dist.filter(F.col("series") == "histogram").orderBy("position").collect()
    dens = dist.filter(F.col("series") == "density").orderBy("position").collect()
    scored = jobs.anomaly_scores(spark, small_dir).count()
    assert len(hist) == 60 and sum(r["value"] for r in hist) == scored
    assert len(dens) == 200
    step = dens[1]["x_low"] - dens[0]["x_low"]
    assert sum(r["value"] for r in dens) * step == pytest.approx(1.0, abs=0.1)
    thresholds = {r["threshold"] for r in dist.collect()}
    assert len(thresholds) == 1
    summary = jobs.alert_summary(spark, small_dir).first()
    assert summary["min_alert_score"] > thresholds.pop()


def test_approximations_are_close(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    exact = jobs.dataset_summary(spark, base).first()
    approx = jobs.approx_dataset_summary(spark, base).first()
    assert (approx["first_date"], approx["last_date"], approx["entries"]) == (
        exact["first_date"], exact["last_date"], exact["entries"])
    assert abs(approx["vehicles"] - exact["vehicles"]) <= 0.05 * exact["vehicles"]
    t = jobs.approx_alert_threshold(spark, small := os.path.join(data_dir, "sf0.001")).first()
    scores = jobs.anomaly_scores(spark, small)
    below = scores.filter(F.col("Anomaly_Score") <= t["threshold"]).count() / scores.count()
    assert below == pytest.approx(0.95, abs=0.01)


def _marker_time(path: str) -> float:
    return os.path.getmtime(os.path.join(path.replace("file:", ""), "_SUCCESS"))


def test_build_reports_skips_finished_outputs(spark, small_dir):
    first = {r["report"]: (r["path"], r["complete"]) for r in jobs.build_reports(spark, small_dir).collect()}
    assert all(done for _, done in first.values())
    stamps = {name: _marker_time(path) for name, (path, _) in first.items() if name != "fuel_model"}
    again = {r["report"]: r["complete"] for r in jobs.build_reports(spark, small_dir).collect()}
    assert all(again.values())
    assert {name: _marker_time(first[name][0]) for name in stamps} == stamps
    reloaded = jobs.reload_saved_reports(spark, small_dir)
    rows = {r["report"]: r["count"] for r in reloaded.groupBy("report").count().collect()}
    assert rows["forecast"] == 12 and rows["alerts"] == jobs.detect_fraud(spark, small_dir).count()
    ranked = {r["Vehicle_ID"]: r["Rank"] for r in jobs.rank_vehicles(spark, small_dir).collect()}
    assert {r["Vehicle_ID"]: r["position"] for r in reloaded.where("report = 'ranking'").collect()} == ranked
