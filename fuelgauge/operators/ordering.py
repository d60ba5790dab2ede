"""Global positions 1..N in a total order, without funnelling the rows into one task.

The frame is range-partitioned on the order, cut from its lineage with a reliable
checkpoint (so partition ids are stable), numbered within each partition, and shifted
by the row counts of the partitions before it (one small collect of one count per
partition).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuelgauge.session import shared_dir

ROWS_PER_RANGE = 1_000_000


def global_row_number(df: DataFrame, order: Sequence[Column], name: str, n_rows: int | None = None,
                      rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """``df`` with column ``name`` = 1-based position in ``order`` (which must be a total order)."""
    if n_rows is None:
        n_rows = df.count()
    shared_dir(df.sparkSession)
    parts = max(2, math.ceil(n_rows / rows_per_range))
    ranged = df.repartitionByRange(parts, *order).withColumn("__pid", F.spark_partition_id()).checkpoint()
    counts = sorted((r["__pid"], r["count"]) for r in ranged.groupBy("__pid").count().collect())
    offsets, total = [], 0
    for pid, cnt in counts:
        offsets += [F.lit(pid), F.lit(total)]
        total += cnt
    offset = F.element_at(F.create_map(*offsets), F.col("__pid")) if offsets else F.lit(0)
    local = F.row_number().over(Window.partitionBy("__pid").orderBy(*order))
    return ranged.withColumn(name, (local + offset).cast("bigint")).drop("__pid")
