"""Trip quotes follow their null rules; the backtest holds out the last three full months."""

from __future__ import annotations

import datetime as dt
import math
import os

import pyarrow.parquet as pq

from fuelgauge.plans import jobs


def test_quote_rules(spark, small_dir, monkeypatch):
    # A small forest is enough to check the quoting rules; the model cache is keyed by parameters.
    monkeypatch.setitem(jobs.FUEL_PARAMS, "trees", 5)
    quotes = {r["request_id"]: r for r in jobs.quote_trips(spark, small_dir).collect()}
    trips = pq.read_table(os.path.join(small_dir, "trip_requests.parquet")).to_pylist()
    log = pq.read_table(os.path.join(small_dir, "fuel_entries.parquet"),
                        columns=["Vehicle_Type", "Fuel_Type", "City", "Route_Type"]).to_pylist()
    seen = {c: {r[c] for r in log} for c in ("Vehicle_Type", "Fuel_Type", "City", "Route_Type")}
    assert len(quotes) == len(trips)
    quoted = 0
    for t in trips:
        q = quotes[t["request_id"]]
        km, mil, price = t["Distance_KM"], t["Mileage_KMPL"], t["Fuel_Price_Per_Liter_INR"]
        if km is None or mil is None or mil == 0:
            assert q["Expected_Fuel_L"] is None
        else:
            assert math.isclose(q["Expected_Fuel_L"], km / mil, rel_tol=1e-12)
        unseen = any(t[c] is None or t[c] not in seen[c] for c in seen)
        missing = any(t[c] is None for c in ("Distance_KM", "Fuel_Price_Per_Liter_INR", "Mileage_KMPL",
                                             "Maintenance_Cost_INR"))
        if unseen or missing:
            assert q["Predicted_Fuel_L"] is None and q["Estimated_Cost_INR"] is None
        else:
            quoted += 1
            assert math.isclose(q["Estimated_Cost_INR"], q["Predicted_Fuel_L"] * price, rel_tol=1e-12)
    assert quoted > len(trips) / 2


def test_backtest_months(spark, small_dir):
    rows = sorted(jobs.forecast_backtest(spark, small_dir).collect(), key=lambda r: r["Month"])
    last = jobs.dataset_summary(spark, small_dir).first()["last_date"]
    end = last if (last + dt.timedelta(days=1)).day == 1 else last.replace(day=1) - dt.timedelta(days=1)
    months = []
    cursor = end.replace(day=1)
    for _ in range(3):
        months.append(cursor.strftime("%Y-%m"))
        cursor = (cursor - dt.timedelta(days=1)).replace(day=1)
    assert [r["Month"] for r in rows] == sorted(months)
    for r in rows:
        assert r["Lower_Bound_INR"] <= r["Forecasted_Cost_INR"] <= r["Upper_Bound_INR"]
        if r["Actual_Cost_INR"]:
            want = abs(r["Forecasted_Cost_INR"] - r["Actual_Cost_INR"]) / r["Actual_Cost_INR"]
            assert math.isclose(r["Abs_Pct_Error"], want, rel_tol=1e-12)


def test_holdout_rows_match_evaluation(spark, small_dir, monkeypatch):
    monkeypatch.setitem(jobs.FUEL_PARAMS, "trees", 5)
    evaluation = jobs.train_fuel_model(spark, small_dir).first()
    holdout = jobs.fuel_model_holdout(spark, small_dir)
    assert holdout.count() == evaluation["n_test"]
    got = holdout.filter("Predicted_Fuel_L IS NOT NULL").selectExpr(
        "sqrt(avg(pow(Fuel_Quantity_Liters - Predicted_Fuel_L, 2)))").first()[0]
    assert math.isclose(got, evaluation["rmse"], rel_tol=1e-9)
