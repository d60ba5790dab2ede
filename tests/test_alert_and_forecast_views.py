"""Alert extracts, detector quality on planted fraud, forecast views and repeated bills."""

from __future__ import annotations

from collections import Counter

import pytest

from fuelgauge.plans import jobs
from fuelgauge.schema import LOG_COLUMNS


def test_top_alerts_are_the_highest_scores(spark, small_dir):
    flagged = [r for r in jobs.anomaly_scores(spark, small_dir).collect() if r["Anomaly"] == 1]
    best = sorted(flagged, key=lambda r: (-r["Anomaly_Score"], r["Date"], r["Vehicle_ID"]))[:20]
    got = sorted(jobs.top_alerts(spark, small_dir).collect(), key=lambda r: r["position"])
    assert [r["position"] for r in got] == list(range(1, len(best) + 1))
    assert [(r["Anomaly_Score"], r["Date"], r["Vehicle_ID"]) for r in got] == [
        (r["Anomaly_Score"], r["Date"], r["Vehicle_ID"]) for r in best]


def test_alerts_by_driver_add_up(spark, small_dir):
    scored = jobs.anomaly_scores(spark, small_dir).collect()
    entries = Counter(r["Driver_ID"] for r in scored if r["Driver_ID"] is not None)
    alerts = Counter(r["Driver_ID"] for r in scored if r["Driver_ID"] is not None and r["Anomaly"] == 1)
    got = {r["Driver_ID"]: r for r in jobs.driver_fraud_report(spark, small_dir).collect()}
    assert {d: r["Entries"] for d, r in got.items()} == entries
    assert {d: r["Alerts"] for d, r in got.items() if r["Alerts"]} == alerts
    assert all(r["Alert_Share"] == pytest.approx(r["Alerts"] / r["Entries"]) for r in got.values())


def test_detector_finds_planted_high_bills(spark, data_dir):
    base = data_dir + "/sf0.01"
    planted = {r["Injected_Kind"]: r["count"] for r in jobs.inject_anomalies(spark, base).groupBy("Injected_Kind").count().collect()}
    planted.pop(None)
    got = {r["kind"]: r for r in jobs.detector_on_injected(spark, base).collect()}
    assert {k: r["injected"] for k, r in got.items()} == {**planted, "all": sum(planted.values())}
    assert got["high_bill"]["recall"] > 0.05
    assert got["all"]["flagged"] == sum(got[k]["flagged"] for k in planted)
    assert 0 < got["all"]["precision"] <= 1 and got["high_bill"]["precision"] is None


def test_forecast_band_holds_most_days(spark, data_dir):
    rows = jobs.forecast_vs_actual(spark, data_dir + "/sf0.01").collect()
    past = [r for r in rows if r["y"] is not None]
    assert all(r["yhat_lower"] <= r["yhat"] <= r["yhat_upper"] for r in rows)
    assert 0.7 < sum(r["yhat_lower"] <= r["y"] <= r["yhat_upper"] for r in past) / len(past) < 0.9
    assert min(r["ds"] for r in rows if r["is_future"]) > max(r["ds"] for r in past)
    assert all(r["y"] is None for r in rows if r["is_future"])


def test_horizon_is_the_start_of_the_forecast(spark, small_dir):
    months = sorted(map(tuple, jobs.forecast_cost(spark, small_dir).collect()))
    assert sorted(map(tuple, jobs.forecast_horizon(spark, small_dir).collect())) == months[:3] and len(months) == 12


def test_repeated_bills_add_up(spark, small_dir):
    bill = [c for c in LOG_COLUMNS if c != "Is_Fraud"]
    # As text, so that NaN equals NaN.
    log = Counter(str([r[c] for c in bill]) for r in jobs.load_new_uploads(spark, small_dir).collect())
    got = jobs.find_duplicate_bills(spark, small_dir).collect()
    assert {str([r[c] for c in bill]): r["Copies"] for r in got} == {b: n for b, n in log.items() if n > 1}
    assert all(1 <= r["Uploads"] <= r["Copies"] for r in got)
    assert all(r["Overbilled_INR"] == pytest.approx((r["Copies"] - 1) * r["Total_Fuel_Cost_INR"])
               for r in got if r["Total_Fuel_Cost_INR"] is not None)
