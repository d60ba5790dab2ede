"""Reports on disk: CSV for people, Parquet for tables that later jobs read.

A report folder counts as complete only once Spark has written its ``_SUCCESS``
marker, so a job stopped half-way is simply redone on the next run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T


#: With these, CSV texts come back as they were: blanks, line breaks, quotes and backslashes included.
EXACT_TEXT = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_exact_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A CSV report as it was written by :func:`write_report`; without a schema all columns are texts."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.options(**EXACT_TEXT, multiLine=True).csv(path)


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _jvm_path(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished Spark write."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def finished_at(spark: SparkSession, path: str) -> int:
    """When the finished write in ``path`` ended, in milliseconds."""
    fs, marker = _jvm_path(spark, path.rstrip("/") + "/_SUCCESS")
    return fs.getFileStatus(marker).getModificationTime()


def finished_folders(spark: SparkSession, path: str, part: str = "") -> list[str]:
    """Names of the folders directly below ``path`` that hold a finished Spark write (in their subfolder ``part``)."""
    fs, hpath = _jvm_path(spark, path)
    if not fs.exists(hpath):
        return []
    names = sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())
    return [n for n in names if is_complete(spark, f"{path}/{n}{part}")]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job has written in this run."""
    fs, hpath = _jvm_path(spark, path)
    fs.delete(hpath, True)


def write_report(df: DataFrame, path: str, order_by: Sequence[str | Column] = (), fmt: str = "csv") -> None:
    """Overwrite a report.  CSV gets a header; rows are written in ``order_by`` order.

    The sort is a range-partitioned sort, so output part files are in order and a
    reader that lists parts by name gets the rows back in order.
    """
    out = df.orderBy(*order_by) if order_by else df
    writer = out.write.mode("overwrite")
    if fmt == "csv":
        writer.options(**EXACT_TEXT).csv(path)
    else:
        writer.format(fmt).save(path)


def read_report(
    spark: SparkSession,
    paths: Sequence[str],
    schema: T.StructType,
    order_by: Sequence[str | Column] = (),
    fmt: str = "csv",
) -> DataFrame | None:
    """Reload a report from the first of ``paths`` that holds a finished write.

    A scan keeps no order, so the rows are sorted again by ``order_by``.  Returns
    None when no location holds the report.
    """
    for path in paths:
        if is_complete(spark, path):
            df = read_exact_csv(spark, path, schema) if fmt == "csv" else spark.read.schema(schema).format(fmt).load(path)
            return df.orderBy(*order_by) if order_by else df
    return None
