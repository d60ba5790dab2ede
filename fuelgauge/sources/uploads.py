"""Parse uploaded fuel-log CSV files held as text, one file per row.

Every step is a built-in Spark expression: split the file into lines with
``posexplode`` (line numbers come with it), split each line into fields on
commas outside double quotes, bind fields to columns by the file's own header,
then validate and cast.  Lines that fail are kept, with the reason, for a
quarantine table.  Files are independent, so the work spreads over as many
tasks as there are files.

Rules: the header is line 1 and may start with a byte-order mark; columns bind
by exact header name (order free, extra columns ignored, a missing ``Is_Fraud``
gives NULL).  Lines end in LF, a trailing CR is dropped and blank lines are
skipped.  Empty fields and ``N/A`` are NULL; other text is kept as written.  A
line is rejected when its field count differs from the header's, Date is not
``yyyy-MM-dd``, a number is not a plain decimal, ``Is_Fraud`` is not 0 or 1, or
Vehicle_ID is empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyspark.sql import types as T

from fuelgauge.schema import DOUBLE_COLUMNS, LOG_COLUMNS, LOG_SCHEMA
from fuelgauge.session import spread_rows

# Stands for a separating comma while a quoted line is cut.  Where a text holds the mark itself, it is escaped meanwhile.
CUT, ESCAPE = "\x1f", "\x1e"
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
NULL_TOKENS = ["", "N/A"]

PARSED_COLUMNS = ["upload_id", "line_no", *LOG_COLUMNS]
# Declared schema of parsed rows: load keys, then the sixteen log columns.
PARSED_SCHEMA = T.StructType(
    [T.StructField("upload_id", T.LongType()), T.StructField("line_no", T.IntegerType())] + LOG_SCHEMA.fields)
REJECT_COLUMNS = ["upload_id", "line_no", "raw_text", "reason"]


def split_fields(line: Column) -> Column:
    """Fields of a CSV line; a field wrapped in double quotes loses them and ``""`` becomes ``"``."""
    # A comma separates fields when an even number of quotes follows it.  Cutting the line at its
    # quotes gives the stretches where that holds, in time proportional to its length.
    # The stretches are counted from the end, so the array is turned around for that.
    marked = F.contains(line, F.lit(CUT)) | F.contains(line, F.lit(ESCAPE))
    plain = F.when(marked, F.replace(F.replace(line, F.lit(ESCAPE), F.lit(ESCAPE + "0")), F.lit(CUT), F.lit(ESCAPE + "1"))).otherwise(line)
    from_end = F.transform(F.reverse(F.split(plain, '"', -1)), lambda s, i: F.when(i % 2 == 0, F.translate(s, ",", CUT)).otherwise(s))
    cut = F.split(F.array_join(F.reverse(from_end), '"'), CUT, -1)
    restored = F.transform(cut, lambda f: F.replace(F.replace(f, F.lit(ESCAPE + "1"), F.lit(CUT)), F.lit(ESCAPE + "0"), F.lit(ESCAPE)))
    parts = F.when(F.contains(line, F.lit('"')), F.when(marked, restored).otherwise(cut)).otherwise(F.split(line, ",", -1))
    return F.transform(
        parts,
        lambda f: F.when(
            (F.length(f) >= 2) & f.startswith('"') & f.endswith('"'),
            F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"'),
        ).otherwise(f),
    )


def _strip_cr(c: Column) -> Column:
    return F.regexp_replace(c, "\r$", "")


def upload_lines(uploads: DataFrame) -> DataFrame:
    """One row per data line: upload_id, line_no (1-based physical line), header fields, raw text."""
    text = F.regexp_replace(F.col("csv_text"), "^\ufeff", "")
    lines = F.split(text, "\n", -1)
    with_header = uploads.select(
        "upload_id", lines.alias("__lines"), split_fields(_strip_cr(lines.getItem(0))).alias("__header")
    )
    exploded = with_header.select("upload_id", "__header", F.posexplode("__lines").alias("__pos", "__raw"))
    return exploded.filter(F.col("__pos") > 0).select(
        "upload_id",
        (F.col("__pos") + 1).cast("int").alias("line_no"),
        "__header",
        _strip_cr(F.col("__raw")).alias("raw_text"),
    ).filter(F.trim(F.col("raw_text")) != "")


def _bind(name: str) -> Column:
    idx = F.array_position(F.col("__header"), F.lit(name)).cast("int")
    value = F.when(idx > 0, F.try_element_at(F.col("__fields"), idx))
    return F.when(~value.isin(NULL_TOKENS), value)


def _reason() -> Column:
    checks = [(F.size("__fields") != F.size("__header"), "field count differs from header")]
    date = F.col("s_Date")
    bad_date = date.isNull() | ~date.rlike(DATE_PATTERN) | F.try_to_date(date, "yyyy-MM-dd").isNull()
    checks.append((bad_date, "Date is not yyyy-MM-dd"))
    for c in DOUBLE_COLUMNS:
        checks.append((F.col(f"s_{c}").isNotNull() & ~F.col(f"s_{c}").rlike(DECIMAL_PATTERN), f"{c} is not a number"))
    checks.append((F.col("s_Is_Fraud").isNotNull() & ~F.col("s_Is_Fraud").isin("0", "1"), "Is_Fraud is not 0 or 1"))
    checks.append((F.col("s_Vehicle_ID").isNull(), "Vehicle_ID is empty"))
    out = None
    for cond, text in reversed(checks):
        out = F.when(cond, F.lit(text)).otherwise(out if out is not None else F.lit(None).cast("string"))
    return out


def _typed(name: str) -> Column:
    s = F.col(f"s_{name}")
    if name == "Date":
        return F.try_to_date(s, "yyyy-MM-dd").alias(name)
    if name in DOUBLE_COLUMNS:
        return s.cast("double").alias(name)
    if name == "Is_Fraud":
        return s.cast("int").alias(name)
    return s.alias(name)


def checked_lines(uploads: DataFrame) -> DataFrame:
    """Every data line with its bound text fields and ``reason`` (NULL when the line is valid)."""
    lines = upload_lines(uploads).withColumn("__fields", split_fields(F.col("raw_text")))
    bound = lines.select("upload_id", "line_no", "raw_text", "__header", "__fields",
                         *[_bind(c).alias(f"s_{c}") for c in LOG_COLUMNS])
    # Later steps need the raw text of rejected lines only.
    return bound.withColumn("reason", _reason()).drop("__header", "__fields").withColumn(
        "raw_text", F.when(F.col("reason").isNotNull(), F.col("raw_text")))


def parsed_rows(checked: DataFrame) -> DataFrame:
    """Valid lines as typed fuel-log rows with upload_id and line_no."""
    return checked.filter(F.col("reason").isNull()).select(
        "upload_id", "line_no", *[_typed(c) for c in LOG_COLUMNS])


def rejected_lines(checked: DataFrame) -> DataFrame:
    """Invalid lines for quarantine: upload_id, line_no, raw text and reason."""
    return checked.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def spread(uploads: DataFrame) -> DataFrame:
    """Spread files over all cores when the table arrives in fewer partitions than that.

    Files are independent and parsing is CPU-bound, so a table stored as one
    large file would otherwise be parsed by a single task.
    """
    return spread_rows(uploads)


def parse_uploads(uploads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid typed rows, rejected lines) of a table of uploaded files."""
    checked = checked_lines(spread(uploads))
    return parsed_rows(checked), rejected_lines(checked)
