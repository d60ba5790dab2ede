"""Physical plans: relational jobs stay in the JVM, and fact rows never meet a single-partition exchange."""

from __future__ import annotations

import contextlib
import io

import pytest

from fuelgauge.operators import fraud
from fuelgauge.plans import jobs
from fuelgauge.sources import tables

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", [
    "vehicle_totals", "daily_cost", "price_deviation", "anomaly_features", "clean_fuel_log", "attach_state",
    "drop_duplicate_entries", "null_profile", "dataset_summary", "consumption_features", "calendar_features",
    "prediction_features", "filter_entries", "correlation_matrix",
])
def test_relational_jobs_stay_in_the_jvm(spark, small_dir, name):
    text = plan_text(getattr(jobs, name)(spark, small_dir))
    assert not any(node in text for node in PYTHON_NODES)
    assert "Exchange SinglePartition" not in text or name in ("correlation_matrix", "null_profile", "dataset_summary")


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    text = plan_text(jobs.filter_entries(spark, small_dir))
    assert "PushedFilters: [IsNotNull(Date), GreaterThanOrEqual(Date,2025-01-01)" in text
    totals = plan_text(jobs.vehicle_totals(spark, small_dir))
    assert "ReadSchema: struct<Vehicle_ID:string,Fuel_Quantity_Liters:double" in totals
    assert "Driver_ID" not in totals


def test_scoring_sends_only_features_to_python(spark, small_dir):
    det, _ = jobs.fitted_fraud_detector(spark, small_dir)
    text = plan_text(fraud.score_entries(tables.fuel_entries(spark, small_dir), det))
    assert "ArrowEvalPython" in text
    call = next(ln for ln in text.splitlines() if "anomaly_score(" in ln)
    body = call[call.index("anomaly_score(") + len("anomaly_score("):]
    depth, args = 0, 1
    for ch in body:
        if ch == "(":
            depth += 1
        elif ch == ")":
            if depth == 0:
                break
            depth -= 1
        elif ch == "," and depth == 0:
            args += 1
    # The eight standardized features are computed in the JVM; only they reach Python.
    assert args == 8
    assert "BroadcastHashJoin" in text
