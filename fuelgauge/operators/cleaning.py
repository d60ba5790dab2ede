"""Row filters and de-duplication of the fuel log."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelgauge.schema import DOUBLE_COLUMNS, LOAD_COLUMNS, LOG_COLUMNS

#: Rows with many texts that one task compares.
ROWS_PER_TASK = 100_000


def _complete(columns: Sequence[str], doubles: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
        if c in doubles:
            cond = cond & ~F.isnan(F.col(c))
    return cond


def drop_incomplete(df: DataFrame, columns: Sequence[str] = LOG_COLUMNS) -> DataFrame:
    """Keep rows whose ``columns`` are all present (not NULL, and not NaN for doubles)."""
    return df.filter(_complete(columns, [c for c in DOUBLE_COLUMNS if c in df.columns]))


def keep_positive(
    df: DataFrame, columns: Sequence[str] = ("Mileage_KMPL", "Distance_KM", "Fuel_Quantity_Liters")
) -> DataFrame:
    """Keep rows whose ``columns`` are all above zero; NULL or NaN drops the row."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.coalesce((F.col(c) > 0) & ~F.isnan(F.col(c)), F.lit(False))
    return df.filter(cond)


def gather_equal(df: DataFrame, columns: Sequence[str], rows_per_task: int = ROWS_PER_TASK, n_rows: int | None = None) -> DataFrame:
    """Shuffle the rows so that those equal in ``columns`` meet in one task; tasks grow in number, not in size.

    Grouping by these columns then needs no further shuffle, and each task's hash table stays small.
    ``n_rows`` saves a count when the caller already knows it.
    """
    least = df.sparkSession.sparkContext.defaultParallelism
    n = df.count() if n_rows is None else n_rows
    return df.repartition(max(least, math.ceil(n / rows_per_task)), *columns)


def drop_duplicate_entries(df: DataFrame) -> DataFrame:
    """One copy of each set of identical rows (NULL equals NULL, NaN equals NaN)."""
    return gather_equal(df, df.columns).dropDuplicates()


def filter_entries(
    df: DataFrame,
    years: Sequence[int] | None = None,
    cities: Sequence[str] | None = None,
    fuel_types: Sequence[str] | None = None,
) -> DataFrame:
    """The dashboard's filters: AND of three IN-lists; ``None`` means no condition.

    An empty list selects nothing.  Text matches exactly as stored.  Years are
    also given as a date range, so Parquet row groups outside it are skipped.
    """
    cond = F.lit(True)
    if years is not None:
        ys = sorted(set(int(y) for y in years))
        if not ys:
            return df.filter(F.lit(False))
        cond = cond & (F.col("Date") >= F.lit(f"{ys[0]:04d}-01-01").cast("date"))
        cond = cond & (F.col("Date") <= F.lit(f"{ys[-1]:04d}-12-31").cast("date"))
        cond = cond & F.year("Date").isin(ys)
    for name, values in (("City", cities), ("Fuel_Type", fuel_types)):
        if values is not None:
            vs = list(values)
            if not vs:
                return df.filter(F.lit(False))
            cond = cond & F.col(name).isin(vs)
    return df.filter(cond)


def select_report(df: DataFrame, columns: Sequence[str], renames: dict[str, str] | None = None) -> DataFrame:
    """Project ``columns`` in order, skipping any the frame lacks, then rename."""
    kept = [c for c in columns if c in df.columns]
    out = df.select(*kept)
    return out.withColumnsRenamed(renames) if renames else out


def fill_missing(df: DataFrame, columns: Sequence[str], value: float = 0.0) -> DataFrame:
    """Replace NULL and NaN in numeric ``columns`` with ``value``."""
    return df.withColumns({c: F.coalesce(F.nanvl(F.col(c), F.lit(None).cast("double")), F.lit(value)) for c in columns})


def log_columns(df: DataFrame) -> DataFrame:
    """The sixteen log columns, without load bookkeeping."""
    return df.drop(*[c for c in LOAD_COLUMNS if c in df.columns])


def clean_fuel_log(df: DataFrame) -> DataFrame:
    """Drop incomplete, duplicate and impossible entries over the sixteen log columns."""
    # Filters commute with de-duplication, so they run first and shrink the shuffle.
    return drop_duplicate_entries(keep_positive(drop_incomplete(log_columns(df))))


def repair_litres(df: DataFrame) -> DataFrame:
    """Litres entered a hundred times too large become a hundredth, where only that fits the bill.

    Adds ``Litres_Repaired``.  Entries whose bill fits the litres, or neither amount, stay as they are.
    """
    litres = F.col("Fuel_Quantity_Liters")

    def fits(amount: Column) -> Column:
        return F.coalesce(F.abs(F.col("Total_Fuel_Cost_INR") - amount * F.col("Fuel_Price_Per_Liter_INR")) <= 0.01, F.lit(False))

    return df.withColumn("Litres_Repaired", ~fits(litres) & fits(litres / 100)).withColumn(
        "Fuel_Quantity_Liters", F.when(F.col("Litres_Repaired"), litres / 100).otherwise(litres))
