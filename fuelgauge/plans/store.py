"""Where jobs keep what they build: fitted models, written reports and cut lineage.

Everything lives below the session's shared folder (``spark.checkpoint.dir``),
keyed by the input's place, its fingerprint (size and modification time) and the
job parameters.  A job that finds a finished output reuses it; one stopped half-way
rewrites it, since a folder counts only once its ``_SUCCESS`` marker exists.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fuelgauge.session import work_path
from fuelgauge.sources.reports import finished_at, finished_folders, is_complete


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """Size and modification time of a file or folder, as text."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return f"{path}:missing"
    length = fs.getContentSummary(hpath).getLength()
    mtime = fs.getFileStatus(hpath).getModificationTime()
    return f"{path}:{length}:{mtime}"


def _place_key(inputs: list[str]) -> str:
    return hashlib.sha1(json.dumps(inputs).encode()).hexdigest()[:12]


def job_key(spark: SparkSession, inputs: list[str], **params) -> str:
    """A short stable key for a job run over ``inputs`` with ``params``; it starts with that of the inputs' place."""
    text = json.dumps({"in": [input_fingerprint(spark, p) for p in inputs], "p": params}, sort_keys=True, default=str)
    return f"{_place_key(inputs)}-{hashlib.sha1(text.encode()).hexdigest()[:16]}"


def output_path(spark: SparkSession, kind: str, name: str, key: str) -> str:
    return work_path(spark, kind, name, key)


def last_saved(spark: SparkSession, kind: str, name: str, inputs: list[str], part: str = "") -> list[str]:
    """The output last finished for ``inputs``, whatever they held at the time: one path, or none."""
    root = work_path(spark, kind, name)
    saved = [f"{root}/{key}{part}" for key in finished_folders(spark, root, part) if key.startswith(_place_key(inputs) + "-")]
    return [max(saved, key=lambda path: finished_at(spark, path))] if saved else []


def materialize(spark: SparkSession, path: str, build: Callable[[], DataFrame], fmt: str = "parquet") -> DataFrame:
    """Write ``build()`` to ``path`` unless a finished write is there; return the table read back.

    Reading the written table back cuts the lineage, so later passes over it
    (percentiles, reports) do not recompute the plan that produced it.
    """
    if not is_complete(spark, path):
        build().write.mode("overwrite").format(fmt).save(path)
    return spark.read.format(fmt).load(path)
