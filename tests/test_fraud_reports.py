"""Fraud figures on hand-worked labels, made up for the test."""

from __future__ import annotations

import pytest

from fuelgauge.operators import fraud

# Three frauds of which two are flagged, five normal rows of which one is flagged, one row without a label.
ROWS = [(1, 1)] * 2 + [(1, 0)] + [(0, 1)] + [(0, 0)] * 4 + [(None, 1)]


def test_split_anomalies(spark):
    flagged, normal = fraud.split_anomalies(spark.createDataFrame([(1, 1), (2, 0), (3, 1), (4, None)], "id int, Anomaly int"))
    assert sorted(r["id"] for r in flagged.collect()) == [1, 3] and [r["id"] for r in normal.collect()] == [2]
