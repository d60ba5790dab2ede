"""Isolation forest: scoring arithmetic, outlier ranking and independence from partitioning."""

from __future__ import annotations

import math
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fuelgauge.operators import fraud

COLS = [f"c{i}" for i in range(8)]


def _points(spark, n_cluster=1000, n_far=10):
    rng = np.random.default_rng(3)
    cluster = rng.normal(0, 1, size=(n_cluster, 8))
    far = rng.normal(0, 1, size=(n_far, 8)) + 12
    rows = [(i, *map(float, r)) for i, r in enumerate(np.vstack([cluster, far]))]
    return spark.createDataFrame(rows, "id int, " + ", ".join(f"{c} double" for c in COLS))


def test_identical_rows_score_half_and_none_flagged(spark):
    # Made-up log rows, all identical.
    row = ("2024-01-01", "VH1", "Car", "DR1", "A", "B", "Petrol", 5.0, 100.0, 500.0, 80.0, 16.0, 800.0, "Sales",
           "Urban", 0, 1, "2024-01-02 00:00:00")
    from fuelgauge.schema import ENTRY_SCHEMA
    import datetime as dt
    typed = (dt.date(2024, 1, 1), *row[1:17], dt.datetime(2024, 1, 2))
    df = spark.createDataFrame([typed] * 300, ENTRY_SCHEMA)
    det = fraud.fit_detector(df, n_trees=20, sample_size=256, seed=42)
    scored = fraud.score_entries(df, det)
    fraud.set_threshold(det, scored)
    flagged = fraud.flag(scored, det.threshold)
    scores = {r["Anomaly_Score"] for r in flagged.collect()}
    assert scores == {0.5}
    assert flagged.filter(F.col("Anomaly") == 1).count() == 0
