"""Input tables of a fleet folder: one Parquet table per name."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelgauge.schema import LOG_SCHEMA
from fuelgauge.session import ship_package


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``base_dir`` (columns are pruned and filters pushed by Spark)."""
    return spark.read.parquet(table_path(base_dir, name))


def fuel_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fuel log: one row per refuelling entry, with load bookkeeping columns."""
    return read_table(spark, base_dir, "fuel_entries")


def fuel_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uploaded CSV files not yet merged into the fuel log."""
    return read_table(spark, base_dir, "fuel_uploads")


def trip_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Planned trips to quote."""
    return read_table(spark, base_dir, "trip_requests")


def city_states(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lookup of each city's state."""
    return read_table(spark, base_dir, "city_states")


def _bind_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of CSV files in file order to the log's columns, by the header that stands before them in their file."""
    file, places = None, None
    for batch in batches:
        files, headers = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        starts = np.flatnonzero(headers | np.concatenate([[True], files[1:] != files[:-1]]))
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            if files[start] != file:
                file, places = files[start], None
            if headers[start]:
                names = [(c[start].as_py() or "").removeprefix("\ufeff") for c in batch.columns[2:]]
                places = [names.index(f) + 2 if f in names else None for f in LOG_SCHEMA.names]
                start += 1
            if places and end > start:
                yield pa.RecordBatch.from_arrays([
                    pa.nulls(end - start, pa.string()) if at is None else batch.column(at).slice(start, end - start)
                    for at in places], LOG_SCHEMA.names)


def read_fuel_log(spark: SparkSession, path: str | list[str], max_columns: int = 64) -> DataFrame:
    """Read fuel-log CSV files with a header line each as one typed log.

    Every file's columns are bound by its own header, so files may order them
    differently, lack ``Is_Fraud`` or hold extra columns (at most ``max_columns`` in
    all).  Empty text, ``N/A`` and NaN come back as NULL; other text is kept as it is,
    line breaks inside quotes included.  A value that is not of its column's type is NULL.
    Values beyond ``max_columns`` raise an error, as a needed column may lie there.

    Files are parsed once.  A file is read by one task from its start, so its header comes
    before its rows; a header that comes again, as in joined files, holds from there on.
    A file without a header has no rows.
    """
    ship_package(spark)
    fields = [f"c{i}" for i in range(max_columns)]
    too_wide = F.raise_error(F.concat(F.lit(f"more than max_columns={max_columns} columns in "), F.col("_metadata.file_path")))
    named = lambda name: F.array_contains(F.array(*fields), name) | (F.col("c0") == "\ufeff" + name)
    raw = (spark.read.schema(", ".join(f"{c} string" for c in (*fields, "beyond")))
           .options(header=False, multiLine=True, quote='"', escape='"', ignoreLeadingWhiteSpace=False,
                    ignoreTrailingWhiteSpace=False, mode="PERMISSIVE").csv(path))
    rows = raw.select(F.xxhash64("_metadata.file_path").alias("file"),
                      F.when(F.col("beyond").isNotNull(), too_wide.cast("boolean")).otherwise(
                          F.coalesce(named("Date") & named("Vehicle_ID"), F.lit(False))).alias("header"), *fields)
    bound = rows.mapInArrow(_bind_columns, ", ".join(f"{f} string" for f in LOG_SCHEMA.names))

    def column(field) -> Column:
        text = F.when(~F.col(field.name).isin("", "N/A"), F.col(field.name))
        typed = F.try_to_date(text, "yyyy-MM-dd") if field.name == "Date" else text.try_cast(field.dataType)
        if field.dataType.typeName() == "double":
            typed = F.when(~F.isnan(typed), typed)
        return typed.alias(field.name)

    return bound.select(*[column(f) for f in LOG_SCHEMA.fields])
