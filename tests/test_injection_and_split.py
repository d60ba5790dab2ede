"""Planted fraud shares and the seeded train/test split."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from fuelgauge.operators import cleaning, features, injection
from fuelgauge.sources import tables


def test_injected_shares(spark, data_dir):
    clean = cleaning.clean_fuel_log(tables.fuel_entries(spark, os.path.join(data_dir, "sf0.01")))
    n = clean.count()
    out = injection.inject_anomalies(clean, 0.05, 42).persist()
    kinds = {r["Injected_Kind"]: r["c"] for r in out.groupBy("Injected_Kind").agg(F.count(F.lit(1)).alias("c")).collect()}
    dup = kinds.get("duplicate", 0)
    picked = kinds["high_bill"] + kinds["low_km"] + dup
    assert out.count() == n + dup
    assert abs(picked / n - 0.05) <= 0.005
    for k in injection.KINDS:
        assert abs(kinds[k] / picked - 1 / 3) <= 0.01
    assert out.filter(F.col("Injected_Kind").isNotNull() != (F.col("Is_Fraud") == 1)).count() == 0
    again = injection.inject_anomalies(clean.repartition(5), 0.05, 42)
    assert again.exceptAll(out).count() == 0 and out.exceptAll(again).count() == 0


def test_low_km_rows_are_recomputed(spark, data_dir):
    clean = cleaning.clean_fuel_log(tables.fuel_entries(spark, os.path.join(data_dir, "sf0.001")))
    low = injection.inject_anomalies(clean, 0.05, 42).filter(F.col("Injected_Kind") == "low_km").collect()
    assert low
    for r in low:
        assert r["Mileage_KMPL"] == round(r["Distance_KM"] / max(r["Fuel_Quantity_Liters"], 0.1), 2)
        assert abs(r["Total_Fuel_Cost_INR"] - round(r["Fuel_Quantity_Liters"] * r["Fuel_Price_Per_Liter_INR"], 2)) < 1e-9


def test_split_is_repeatable(spark, data_dir):
    fe = tables.fuel_entries(spark, os.path.join(data_dir, "sf0.01"))
    a = features.split_train_test(fe, 0.2, 42)
    b = features.split_train_test(fe.repartition(9), 0.2, 42)
    assert a.exceptAll(b).count() == 0
    share = a.filter(F.col("split") == "test").count() / a.count()
    assert abs(share - 0.2) <= 0.01
