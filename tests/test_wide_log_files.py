"""Fuel-log CSV files with more columns than are read."""

from __future__ import annotations

import pytest

from fuelgauge.sources.tables import read_fuel_log


def test_a_log_wider_than_the_limit_is_not_cut(spark, tmp_path):
    extra = [f"x{i}" for i in range(70)]
    path = tmp_path / "wide.csv"
    path.write_text(",".join([*extra, "Date", "Vehicle_ID"]) + "\n" + ",".join(["1"] * 70 + ["2024-03-01", "VH1"]) + "\n")
    with pytest.raises(Exception, match="more than max_columns=64 columns"):
        read_fuel_log(spark, str(path)).collect()
    assert [r.Vehicle_ID for r in read_fuel_log(spark, str(path), max_columns=72).collect()] == ["VH1"]
