"""Vehicle suggestions against plain loops, reasons of alerts, and repaired litres."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fuelgauge.operators.features import ANOMALY_FEATURES
from fuelgauge.plans import jobs
from fuelgauge.sources import tables


def test_suggestions_match_plain_loops(spark, small_dir):
    place = ("Vehicle_Type", "Fuel_Type", "City")
    rank = {(r.Vehicle_ID, r.Vehicle_Type): r for r in jobs.rank_vehicles_by_type(spark, small_dir).collect()}
    suited = defaultdict(set)
    for r in tables.fuel_entries(spark, small_dir).select("Vehicle_ID", *place).distinct().collect():
        if None not in r:
            suited[r[1:]].add(r.Vehicle_ID)
    want = []
    for t in tables.trip_requests(spark, small_dir).collect():
        best = sorted((rank[v, t.Vehicle_Type] for v in suited.get(tuple(t[c] for c in place), ())), key=lambda r: r.Rank)[:3]
        want += [(t.request_id, n, r.Vehicle_ID, r.Rank, None if t.Distance_KM is None or not r.Avg_Mileage_KMPL
                  else pytest.approx(t.Distance_KM / r.Avg_Mileage_KMPL)) for n, r in enumerate(best, 1)]
    assert sorted(map(tuple, jobs.suggest_vehicles(spark, small_dir).collect())) == sorted(want, key=lambda r: r[:2])


def test_alerts_are_explained_by_their_most_unusual_feature(spark, small_dir):
    explained = jobs.explain_alerts(spark, small_dir)
    alerts = jobs.detect_fraud(spark, small_dir)
    assert explained.select(alerts.columns).exceptAll(alerts).isEmpty() and explained.count() == alerts.count()
    every = np.array([r.features for r in jobs.anomaly_features(spark, small_dir).select("features").collect()])
    mean, spread = every.mean(axis=0), every.std(axis=0)
    for r in explained.collect():
        i = ANOMALY_FEATURES.index(r.Reason)
        assert r.Usual_Value == pytest.approx(mean[i], abs=1e-9) and r.Deviation == pytest.approx((r.Feature_Value - mean[i]) / spread[i])
        same = every[np.isclose(every[:, i], r.Feature_Value) & np.isclose(every[:, 0], r.Fuel_Quantity_Liters or 0)]
        assert np.isclose(np.abs((same - mean) / spread).max(axis=1), abs(r.Deviation)).any()


def test_repairing_litres_again_changes_nothing(spark, small_dir):
    from fuelgauge.operators.cleaning import repair_litres

    once = jobs.repair_litres(spark, small_dir)
    assert once.where("Litres_Repaired").count() > 0
    assert repair_litres(once.drop("Litres_Repaired")).where(F.col("Litres_Repaired")).isEmpty()
