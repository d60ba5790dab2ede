"""Column helpers: rounding, safe division and the dashboard's text formats."""

from __future__ import annotations

from fuelgauge.functions import format_compact, format_inr, format_measure, round_half_even, safe_ratio


def test_round_half_even_matches_numpy(spark):
    df = spark.createDataFrame([(1.015,), (2.5,), (0.125,), (-1.005,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert got == [1.01, 2.5, 0.12, -1.0]


def test_safe_ratio(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, None), (float("nan"), 2.0), (-3.0, 2.0)], "a double, b double")
    assert [r[0] for r in df.select(safe_ratio("a", "b")).collect()] == [None, None, None, -1.5]


def test_money_texts(spark):
    vals = [(123456789.0,), (250000.0,), (12345.5,), (-1234.0,), (99999.99,), (0.0,)]
    df = spark.createDataFrame(vals, "v double")
    got = [r[0] for r in df.select(format_inr("v")).collect()]
    assert got == ["₹12.35 Cr", "₹2.5 L", "₹12,346", "₹-1,234", "₹100,000", "₹0"]
    compact = [r[0] for r in df.select(format_compact("v")).collect()]
    assert compact == ["₹123.5M", "₹250K", "₹12K", "₹-1K", "₹100K", "₹0K"]


def test_measure_text(spark):
    df = spark.createDataFrame([(1234567.4, 10.6)], "a double, b double")
    r = df.select(format_measure("a", 0, "L"), format_measure("b", 2, "KMPL", separators=False)).first()
    assert (r[0], r[1]) == ("1,234,567 L", "10.60 KMPL")
