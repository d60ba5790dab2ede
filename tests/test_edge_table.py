"""Operators on the seven-row edge table, against values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from fuelgauge.operators import aggregates, cleaning, features
from tests.edge import edge_log


def test_cleaning_steps(spark):
    log = edge_log(spark)
    assert log.count() == 7
    complete = cleaning.drop_incomplete(log)
    assert complete.count() == 6
    assert cleaning.drop_duplicate_entries(complete).count() == 5
    assert cleaning.clean_fuel_log(log).count() == 4


def test_fleet_kpis(spark):
    k = aggregates.fleet_kpis(edge_log(spark)).first()
    assert k["Total_Fuel_Cost_INR"] == 10700
    assert k["Total_Fuel_Liters"] == 120
    assert k["Total_Distance_KM"] == 634
    assert k["Avg_Mileage_KMPL"] == pytest.approx(10.6)
    assert k["Total_Maint_Cost_INR"] == 5900
    assert k["Labelled_Fraud"] == 2
    assert k["Cost_Per_KM_INR"] == pytest.approx(16.87697, abs=1e-5)
    assert k["Entries"] == 7 and k["Vehicles"] == 4


def test_monthly_cost_fills_empty_month(spark):
    got = {r["Month_End"]: r["Total_Fuel_Cost_INR"] for r in aggregates.monthly_cost(edge_log(spark)).collect()}
    assert got == {dt.date(2024, 1, 31): 2800, dt.date(2024, 2, 29): 0, dt.date(2024, 3, 31): 7120,
                   dt.date(2024, 4, 30): 780}


def test_weekday_and_consumption(spark):
    rows = features.consumption_features(features.calendar_features(edge_log(spark))).orderBy("upload_id", "Date").collect()
    assert [r["Day_Of_Week"] for r in rows] == [0, 0, 0, 6, 6, 0, 1]
    cpk = [r["Cost_Per_KM"] for r in rows]
    assert cpk[:5] == pytest.approx([9, 6.25, 6.25, 46, 66.666667], rel=1e-6) and cpk[5] is None and cpk[6] == 6
    assert [r["Fuel_Excess"] for r in rows] == pytest.approx([0, 0, 0, 40, 0, 0, 0])


def test_price_deviation(spark):
    rows = features.price_deviation(edge_log(spark)).orderBy("upload_id", "Date").collect()
    assert [r["Price_Deviation"] for r in rows] == pytest.approx([-1, 1, 1, 1, 1, -2, -1])


def test_filters(spark):
    log = edge_log(spark)
    assert cleaning.filter_entries(log, years=[2024], cities=["Pune", "Chennai"]).count() == 3
    assert cleaning.filter_entries(log, cities=[]).count() == 0
    assert cleaning.filter_entries(log, fuel_types=["diesel"]).count() == 0
    assert aggregates.dashboard_kpis(log, years=[2023]).count() == 0
