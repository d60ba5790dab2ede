"""Upload parsing against an independent line-by-line parser built on Python's csv module."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re

import pyarrow.parquet as pq
import pytest

from fuelgauge.schema import DOUBLE_COLUMNS, LOG_COLUMNS, UPLOAD_SCHEMA
from fuelgauge.sources.uploads import parse_uploads

DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def _valid_date(s: str) -> bool:
    if not DATE.fullmatch(s):
        return False
    try:
        dt.date.fromisoformat(s)
        return True
    except ValueError:
        return False


def brute_force(uploads: list[tuple[int, str]]):
    """(valid rows, rejected (upload_id, line_no)) following the parsing rules line by line."""
    good, bad = [], []
    for upload_id, text in uploads:
        text = text[1:] if text.startswith("﻿") else text
        lines = text.split("\n")
        header = next(csv.reader([lines[0].removesuffix("\r")]))
        for line_no, raw in enumerate(lines[1:], start=2):
            raw = raw.removesuffix("\r")
            if raw.strip(" ") == "":
                continue
            fields = next(csv.reader([raw]))
            vals = {}
            for c in LOG_COLUMNS:
                v = fields[header.index(c)] if c in header and header.index(c) < len(fields) else None
                vals[c] = None if v in ("", "N/A") else v
            ok = len(fields) == len(header)
            ok = ok and vals["Date"] is not None and _valid_date(vals["Date"])
            ok = ok and all(vals[c] is None or NUMBER.fullmatch(vals[c]) for c in DOUBLE_COLUMNS)
            ok = ok and (vals["Is_Fraud"] is None or vals["Is_Fraud"] in ("0", "1"))
            ok = ok and vals["Vehicle_ID"] is not None
            if not ok:
                bad.append((upload_id, line_no))
                continue
            row = [upload_id, line_no]
            for c in LOG_COLUMNS:
                v = vals[c]
                if v is not None and c == "Date":
                    v = dt.date.fromisoformat(v)
                elif v is not None and c in DOUBLE_COLUMNS:
                    v = float(v)
                elif v is not None and c == "Is_Fraud":
                    v = int(v)
                row.append(v)
            good.append(tuple(row))
    return sorted(good, key=repr), sorted(bad)


# Made up for the test: a file with a byte-order mark, CRLF line ends, a quoted
# department, reordered columns, N/A, a blank line, a truncated line and junk.
MADE_UP = (
    "﻿Vehicle_ID,Date,Fuel_Quantity_Liters,Department,Fuel_Price_Per_Liter_INR,Notes\r\n"
    "VH0000001,2024-02-03,12.5,\"Sales, West\",N/A,first\r\n"
    "\r\n"
    "VH0000002,03/02/2024,1.0,Sales,90,bad date\r\n"
    "VH0000003,2024-02-04,abc,Sales,90,bad number\r\n"
    ",2024-02-05,1.0,Sales,90,no vehicle\r\n"
    "VH0000004,2024-02-06\r\n"
    "#### export interrupted ####\r\n"
    "VH0000005,2024-02-07,.5,\"He said \"\"hi\"\"\",+1.25,quoted quote\r\n"
)


def test_made_up_file(spark):
    uploads = spark.createDataFrame([(7, dt.datetime(2024, 1, 1), "f.csv", None, MADE_UP)], UPLOAD_SCHEMA)
    parsed, rejected = parse_uploads(uploads)
    rows = {r["line_no"]: r for r in parsed.collect()}
    assert sorted(rows) == [2, 9]
    assert rows[2]["Department"] == "Sales, West" and rows[2]["Fuel_Price_Per_Liter_INR"] is None
    assert rows[2]["Is_Fraud"] is None and rows[2]["Date"] == dt.date(2024, 2, 3)
    assert rows[9]["Department"] == 'He said "hi"' and rows[9]["Fuel_Quantity_Liters"] == 0.5
    assert rows[9]["Fuel_Price_Per_Liter_INR"] == 1.25
    reasons = {r["line_no"]: r["reason"] for r in rejected.collect()}
    assert sorted(reasons) == [4, 5, 6, 7, 8]
    assert reasons[4].startswith("Date") and reasons[6].startswith("Vehicle_ID")
    assert reasons[7].startswith("field count")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_brute_force(spark, data_dir, folder):
    path = os.path.join(data_dir, folder, "fuel_uploads.parquet")
    table = pq.read_table(path, columns=["upload_id", "csv_text"]).to_pylist()
    want_good, want_bad = brute_force([(r["upload_id"], r["csv_text"]) for r in table])
    parsed, rejected = parse_uploads(spark.read.parquet(path))
    got_good = sorted((tuple(r) for r in parsed.collect()), key=repr)
    got_bad = sorted((r["upload_id"], r["line_no"]) for r in rejected.collect())
    assert got_bad == want_bad
    assert len(got_good) == len(want_good)
    assert got_good == want_good
