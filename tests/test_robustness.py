"""Long lines, interrupted loads, missing values, constants, short logs and tables read once. Inputs are made up."""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from fuelgauge.operators import features, fraud, fuel_model, lookups
from fuelgauge.plans import jobs
from fuelgauge.sources import tables
from fuelgauge.sources.uploads import split_fields
from tests.edge import edge_log


@pytest.mark.parametrize("inner", ['""' * 20_000, "," * 20_000])
def test_long_quoted_fields_parse_in_linear_time(spark, inner):
    parse = lambda line: spark.createDataFrame([(line,)], "line string").select(split_fields(F.col("line"))).first()[0]
    parse('a,"b",c')  # a session's first job takes seconds to start, which is not parsing
    start = time.time()
    row = parse(f'a,"{inner}",b')
    assert row == ["a", inner.replace('""', '"'), "b"] and time.time() - start < 10


def test_early_gaps_do_not_void_trips(spark):
    log = edge_log(spark)
    gaps = log.withColumns({c: F.when(F.col("Date") > "2024-01-02", F.col(c)) for c in ("State", "Department")})
    trips = spark.createDataFrame([(1, "Delhi"), (2, "Mumbai")], "request_id long, City string")
    filled = {r.request_id: (r.State, r.Department) for r in lookups.fill_trip_attributes(trips, gaps, known_only=True).collect()}
    assert filled == {1: (None, "Sales"), 2: ("Maharashtra", "Sales")}
    assert {r.Department for r in lookups.fill_trip_attributes(trips, gaps).collect()} == {None}


def test_constant_feature_scales_to_zero(spark):
    log = edge_log(spark).withColumn("Distance_KM", F.lit(101.37))
    many = log.crossJoin(spark.range(50)).drop("id")
    _, moments, _ = fraud.fit_statistics(many)
    assert moments[features.ANOMALY_FEATURES.index("Distance_KM")] == (101.37, 0.0)


def test_forecasts_of_a_one_day_log_are_empty(spark):
    base = tempfile.mkdtemp(prefix="fleet-")
    edge_log(spark).limit(1).write.parquet(base + "/fuel_entries.parquet")
    for job in (jobs.forecast_cost, jobs.forecast_horizon, jobs.forecast_components, jobs.forecast_vs_actual):
        assert job(spark, base).count() == 0, job.__name__


def test_feature_jobs_scan_the_log_once_more_for_their_lookups(spark, small_dir):
    for job in (jobs.price_deviation, jobs.anomaly_features, jobs.prediction_features):
        plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan parquet") - plan.count("category_codes") <= 1, job.__name__


def test_log_files_bind_by_their_own_headers(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(folder + "/a.csv", "w") as f:
        f.write('Date,Vehicle_ID,Distance_KM,Mileage_KMPL,City,Is_Fraud\n2024-01-01,VH1,100,10," A, ""x""\ny ",1\n')
    with open(folder + "/b.csv", "w") as f:
        f.write("﻿Mileage_KMPL,Distance_KM,Notes,Vehicle_ID,Date\n20,200,n,VH2,2024-01-02\nNaN,N/A,,VH3,2024-01-03\n")
    got = {r.Vehicle_ID: (r.Distance_KM, r.Mileage_KMPL, r.City, r.Is_Fraud) for r in tables.read_fuel_log(spark, folder).collect()}
    assert got == {"VH1": (100.0, 10.0, ' A, "x"\ny ', 1), "VH2": (200.0, 20.0, None, None), "VH3": (None, None, None, None)}


def test_vehicles_with_several_types(spark):
    base = tempfile.mkdtemp(prefix="fleet-")
    edge_log(spark).write.parquet(base + "/fuel_entries.parquet")
    got = sorted(map(tuple, jobs.vehicle_type_changes(spark, base).collect()))
    assert got == [("VH1001", "Bus", 1), ("VH1001", "Truck", 1)]


def test_training_rows_do_not_depend_on_partitioning(spark, small_dir):
    log = tables.fuel_entries(spark, small_dir)
    figures = []
    for parts in (2, 5):
        model, _, test = fuel_model.train(log.repartition(parts), trees=4, depth=3)
        figures.append(model.pipeline.transform(test).selectExpr("sum(prediction)").first()[0])
    assert figures[0] == pytest.approx(figures[1], rel=1e-9)
