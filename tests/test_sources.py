"""CSV log reading by header name, report round trips and small helpers."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from fuelgauge.operators import cleaning
from fuelgauge.sources.reports import is_complete, read_report, write_report
from fuelgauge.sources.tables import read_fuel_log
from tests.edge import edge_log


def test_csv_columns_bind_by_name(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up log files: one with reordered columns and no label, one in the usual order.
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write("Vehicle_ID,Distance_KM,Date,Fuel_Quantity_Liters,Notes\nVH1,120.5,2024-03-01,10,x\n")
    log = read_fuel_log(spark, os.path.join(folder, "a.csv")).first()
    assert log["Vehicle_ID"] == "VH1" and log["Distance_KM"] == 120.5 and log["Date"] == dt.date(2024, 3, 1)
    assert log["Is_Fraud"] is None and log["Fuel_Quantity_Liters"] == 10.0


def test_report_round_trip(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="report-"), "ranking")
    df = edge_log(spark).select("Vehicle_ID", "Total_Fuel_Cost_INR", "upload_id")
    write_report(df, path, ["upload_id"])
    assert is_complete(spark, path)
    back = read_report(spark, ["/nonexistent/first", path], df.schema, ["upload_id"])
    assert back.collect() == df.orderBy("upload_id").collect()
    assert read_report(spark, ["/nonexistent/only"], df.schema) is None


def test_select_and_fill(spark):
    df = edge_log(spark)
    out = cleaning.select_report(df, ["Date", "Missing", "Vehicle_ID"], {"Vehicle_ID": "Vehicle"})
    assert out.columns == ["Date", "Vehicle"]
    filled = cleaning.fill_missing(df, ["Maintenance_Cost_INR"])
    assert filled.filter(F.col("Maintenance_Cost_INR").isNull()).count() == 0


def test_report_keeps_blanks(spark):
    # Made-up values with the leading and trailing blanks real logs carry.
    df = spark.createDataFrame([(" Kavrin", 1), ("Kavrin ", 2), ("diesel", 3)], "City string, n int")
    path = os.path.join(tempfile.mkdtemp(prefix="report-"), "blanks")
    write_report(df, path, ["n"])
    back = read_report(spark, [path], df.schema, ["n"])
    assert [r["City"] for r in back.collect()] == [" Kavrin", "Kavrin ", "diesel"]
