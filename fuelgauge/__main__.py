"""Run one job over a fleet folder from the command line.

    python -m fuelgauge rank_vehicles /data/fleet --out /data/out/ranking --format csv
    spark-submit --py-files fuelgauge.zip fuelgauge/__main__.py detect_fraud hdfs:///fleet --out hdfs:///alerts

Without ``--out`` the first rows are printed.  Jobs are those of
``fuelgauge.plans.jobs`` and ``fuelgauge.streaming.jobs``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from fuelgauge.plans import jobs
from fuelgauge.streaming import jobs as streaming_jobs


def available() -> dict:
    out = {}
    for module in (jobs, streaming_jobs):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                code = getattr(fn, "__code__", None)
                returns = str(getattr(fn, "__annotations__", {}).get("return", ""))
                required = code.co_argcount - len(fn.__defaults__ or ()) if code is not None else -1
                if required == 2 and code.co_varnames[:2] == ("spark", "base_dir") and returns.endswith("DataFrame"):
                    out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    registry = available()
    parser = argparse.ArgumentParser(prog="fuelgauge", description="Run a fleet fuel analytics job.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("base_dir", help="folder holding fuel_entries, fuel_uploads, trip_requests, city_states")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"fuelgauge-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.base_dir)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = (writer.option("header", True).option("ignoreLeadingWhiteSpace", False)
                      .option("ignoreTrailingWhiteSpace", False))
        writer.format(args.format).save(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
