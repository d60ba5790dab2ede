"""The command line runs a job over a folder and writes its result."""

from __future__ import annotations

import os
import tempfile

from fuelgauge.__main__ import available, main
from fuelgauge.plans import jobs


def test_cli_writes_job_result(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "mix")
    assert main(["fuel_type_mix", small_dir, "--out", out, "--format", "csv"]) == 0
    back = spark.read.option("header", True).option("inferSchema", True).option(
        "ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(out)
    want = jobs.fuel_type_mix(spark, small_dir)
    assert back.count() == want.count()
    assert {r["Fuel_Type"]: r["Entries"] for r in back.collect()} == {r["Fuel_Type"]: r["Entries"] for r in want.collect()}


def test_cli_lists_jobs_only():
    names = available()
    assert "rank_vehicles" in names and "stream_daily_cost" in names
    assert not any(n.startswith("fitted_") or n == "stream_source" for n in names)
