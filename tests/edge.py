"""A seven-row fuel log, made up for the tests, with the awkward cases: a
duplicate, an empty month, one vehicle with two types, both planted fraud kinds,
zero km and a missing value."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fuelgauge.schema import ENTRY_SCHEMA

_ROWS = [
    ("2024-01-01", "VH1001", "Truck", "DR0501", "Delhi", "Delhi", "Diesel", 20, 90, 1800, 200, 10, 1000, "Logistics", "Highway", 0),
    ("2024-01-15", "VH1002", "Car", "DR0502", "Mumbai", "Maharashtra", "Petrol", 5, 100, 500, 80, 16, 800, "Sales", "Urban", 0),
    ("2024-01-15", "VH1002", "Car", "DR0502", "Mumbai", "Maharashtra", "Petrol", 5, 100, 500, 80, 16, 800, "Sales", "Urban", 0),
    ("2024-03-10", "VH1001", "Bus", "DR0501", "Pune", "Maharashtra", "Diesel", 60, 92, 5520, 120, 6, 1500, "Operations", "Mixed", 1),
    ("2024-03-31", "VH1003", "Van", "DR0503", "Chennai", "Tamil Nadu", "CNG", 20, 80, 1600, 24, 1.2, 1200, "Logistics", "Mixed", 1),
    ("2024-04-01", "VH1004", "SUV", "DR0504", "Kolkata", "West Bengal", "Petrol", 0, 97, 0, 0, 12, 600, "Administration", "Urban", 0),
    ("2024-04-02", "VH1003", "Van", "DR0503", "Chennai", "Tamil Nadu", "CNG", 10, 78, 780, 130, 13, None, "Maintenance", "Mixed", 0),
]


def edge_rows() -> list[tuple]:
    out = []
    for i, r in enumerate(_ROWS):
        date = dt.date.fromisoformat(r[0])
        nums = [None if v is None else float(v) for v in r[7:13]]
        # Row 3 is an exact copy of row 2, load bookkeeping included.
        k = 1 if i == 2 else i
        out.append((date, *r[1:7], *nums, r[13], r[14], r[15], 100 + k,
                    dt.datetime(2024, 5, 1, 12, 0, k)))
    return out


def edge_log(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(edge_rows(), ENTRY_SCHEMA)
