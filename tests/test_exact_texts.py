"""Texts with line breaks, quotes, backslashes and control characters survive files. All texts are made up for the tests."""

from __future__ import annotations

import datetime as dt

from fuelgauge.operators.lookups import is_small
from fuelgauge.schema import LOG_COLUMNS, UPLOAD_SCHEMA
from fuelgauge.sources.tables import read_fuel_log
from fuelgauge.sources.uploads import parse_uploads

CITIES = ["two\nlines", "carriage\r\nreturn", 'a "quoted" city', '"', "back\\slash", "\\", 'both \\" of them', "comma, city", "  blanks  ",
          "\\\n\"", "plain", None]


def test_separator_characters_in_quoted_upload_lines(spark):
    texts = ["unit\x1fseparator, and comma", "record\x1emark", "\x1e0\x1e1\x1f", "plain, comma"]
    header = ",".join(LOG_COLUMNS)
    lines = [",".join("2024-01-02" if c == "Date" else "VH1" if c == "Vehicle_ID" else f'"{t}"' if c == "Department" else ""
                      for c in LOG_COLUMNS) for t in texts]
    uploads = spark.createDataFrame([(1, None, "a.csv", None, "\n".join([header, *lines]))], UPLOAD_SCHEMA)
    good, bad = parse_uploads(uploads)
    assert [r["Department"] for r in good.orderBy("line_no").collect()] == texts and bad.count() == 0


def test_log_files_bind_by_the_header_before_their_rows(spark, tmp_path):
    files = {"a.csv": "﻿Vehicle_ID,Date,City\nVH1,2024-01-01,\"x\ny\"\nVH2,2024-01-02,N/A\n",
             "b.csv": "Extra,City,Date,Vehicle_ID\n?,q,2024-02-01,VH3\nDate,Vehicle_ID\n2024-02-02,VH4\n",  # two files joined
             "c.csv": "no header,2024-03-01\n", "d.csv": ""}
    for name, text in files.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    got = sorted((r["Vehicle_ID"], str(r["Date"]), r["City"]) for r in read_fuel_log(spark, str(tmp_path)).collect())
    assert got == [("VH1", "2024-01-01", "x\ny"), ("VH2", "2024-01-02", None), ("VH3", "2024-02-01", "q"), ("VH4", "2024-02-02", None)]


def test_long_texts_do_not_count_as_small(spark):
    df = spark.createDataFrame([("x" * 1000, 1)] * 50, "Department string, code int")
    assert is_small(df) and not is_small(df, max_bytes=40_000) and not is_small(df, max_rows=49)
