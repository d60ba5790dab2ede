"""Lookups that fill in attributes from a dimension table or from the log itself."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelgauge.session import shared_dir

# A lookup side is broadcast only when it has at most so many rows, and so many bytes in them.
BROADCAST_ROW_LIMIT = 1_000_000
BROADCAST_BYTE_LIMIT = 256 << 20


def _row_bytes(df: DataFrame) -> Column:
    """About how many bytes a row takes: texts by their length, numbers and dates 8."""
    size = F.lit(0).cast("bigint")
    for name, kind in df.dtypes:
        flat = kind in ("string", "binary")
        nested = kind.startswith(("array", "map", "struct", "variant"))
        size = size + (F.coalesce(F.octet_length(F.col(f"`{name}`") if flat else F.to_json(F.struct(f"`{name}`"))), F.lit(0))
                       if flat or nested else F.lit(8))
    return size


def is_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows of at most ``max_bytes`` together; looks at ``max_rows + 1`` rows at most."""
    rows, size = df.select(_row_bytes(df).alias("size")).limit(max_rows + 1).agg(F.count("*"), F.sum("size")).first()
    return rows <= max_rows and (size or 0) <= max_bytes


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only after checking the side's size; otherwise let the planner shuffle."""
    return F.broadcast(df) if is_small(df, max_rows) else df


def pin_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Compute a lookup side once, keep it on shared storage and broadcast it if its size allows."""
    shared_dir(df.sparkSession)
    return broadcast_if_small(df.checkpoint(), max_rows)


def attach_state(df: DataFrame, city_states: DataFrame) -> DataFrame:
    """Add ``Lookup_State``: the state of the lookup row whose City equals the entry's exactly."""
    dim = city_states.select(F.col("City").alias("__city"), F.col("State").alias("Lookup_State"))
    dim = dim.dropDuplicates(["__city"])
    joined = df.join(broadcast_if_small(dim), df["City"] == F.col("__city"), "left")
    return joined.drop("__city")


def _first_by_order(value: str):
    """Order of "first": smallest Date, then loaded_at, then ``value`` with NULLs last."""
    return F.min(F.struct(
        F.col("Date").alias("d"), F.col("loaded_at").alias("t"),
        F.col(value).isNull().alias("n"), F.col(value).alias("v"),
    ))


def fill_trip_attributes(trips: DataFrame, history: DataFrame, known_only: bool = False) -> DataFrame:
    """Trip columns plus ``State`` and ``Department`` taken from the fuel log.

    State is that of the city's first log row; Department that of the log's first
    row; with ``known_only`` rows without that value are passed over, so one missing value
    early in the log does not void every trip.  Both are min-of-struct aggregates with partial aggregation, so a city
    holding most rows is reduced inside each task before the shuffle.
    """
    first_state = (
        history.filter(F.col("City").isNotNull() & (F.col("State").isNotNull() | F.lit(not known_only)))
        .groupBy(F.col("City").alias("__city"))
        .agg(_first_by_order("State").alias("first"))
        .select("__city", F.col("first.v").alias("State"))
    )
    first_dept = history.filter(F.col("Department").isNotNull() | F.lit(not known_only)).agg(_first_by_order("Department").alias("first")).select(
        F.col("first.v").alias("Department")
    ).first()
    department = first_dept["Department"] if first_dept is not None else None
    out = trips.drop("State", "Department").join(first_state, trips["City"] == F.col("__city"), "left")
    return out.drop("__city").withColumn("Department", F.lit(department).cast("string"))


def complete_trips(trips: DataFrame, history: DataFrame) -> DataFrame:
    """Per request: the state and department a trip request lacks, from the fuel log."""
    return fill_trip_attributes(trips, history).select("request_id", "State", "Department")
