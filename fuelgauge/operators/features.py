"""Per-entry features: consumption ratios, price deviation, calendar and category codes.

Group statistics (mean price per fuel type, per-feature mean and deviation)
are computed as small aggregates and attached with a broadcast join or as
literals; the fact rows are never shuffled to get them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelgauge.functions.scalars import calendar_columns, clean_double, safe_ratio
from fuelgauge.operators.cleaning import fill_missing
from fuelgauge.operators.lookups import broadcast_if_small, is_small, pin_if_small
from fuelgauge.operators.ordering import global_row_number
from fuelgauge.schema import CATEGORY_COLUMNS, ENTRY_COLUMNS


def consumption_features(df: DataFrame) -> DataFrame:
    """Cost per km, litres per km, expected litres (km / mileage) and the excess over them."""
    expected = safe_ratio("Distance_KM", "Mileage_KMPL")
    return df.withColumns({
        "Cost_Per_KM": safe_ratio("Total_Fuel_Cost_INR", "Distance_KM"),
        "Fuel_Per_KM": safe_ratio("Fuel_Quantity_Liters", "Distance_KM"),
        "Expected_Fuel": expected,
        "Fuel_Excess": clean_double("Fuel_Quantity_Liters") - expected,
    })


def fuel_type_mean_prices(df: DataFrame, by: str = "Fuel_Type") -> DataFrame:
    """Mean non-missing price per fuel type as stored: the table saved with the fraud model."""
    return (
        df.filter(F.col(by).isNotNull())
        .groupBy(by)
        .agg(F.avg(clean_double("Fuel_Price_Per_Liter_INR")).alias("Mean_Price"))
    )


def price_deviation(df: DataFrame, means: DataFrame | None = None, by: str = "Fuel_Type") -> DataFrame:
    """Price minus the all-time mean price of the entry's fuel type (NULL without either).

    Built as a per-type aggregate and a broadcast join rather than a window, so a
    handful of fuel types does not funnel the whole table into a handful of tasks.
    """
    if means is None:
        means = pin_if_small(fuel_type_mean_prices(df, by))
    else:
        means = broadcast_if_small(means)
    m = means.select(F.col(by).alias("__type"), "Mean_Price")
    joined = df.join(m, df[by] == F.col("__type"), "left")
    return joined.withColumn(
        "Price_Deviation", clean_double("Fuel_Price_Per_Liter_INR") - F.col("Mean_Price")
    ).drop("__type", "Mean_Price")


ANOMALY_FEATURES = [
    "Fuel_Quantity_Liters", "Total_Fuel_Cost_INR", "Distance_KM", "Mileage_KMPL",
    "Cost_Per_KM", "Fuel_Per_KM", "Fuel_Excess", "Price_Deviation",
]


def anomaly_feature_columns(df: DataFrame, means: DataFrame | None = None) -> DataFrame:
    """The eight detector features as separate columns ``f0..f7``, missing values as 0."""
    enriched = price_deviation(consumption_features(df), means)
    fcols = {f"f{i}": F.col(c).cast("double") for i, c in enumerate(ANOMALY_FEATURES)}
    helper = ["Cost_Per_KM", "Fuel_Per_KM", "Expected_Fuel", "Fuel_Excess", "Price_Deviation"]
    return fill_missing(enriched.withColumns(fcols), list(fcols)).drop(*[c for c in helper if c not in df.columns])


def anomaly_features(df: DataFrame, means: DataFrame | None = None) -> DataFrame:
    """All input columns plus ``features``: the eight detector features as an array."""
    cols = anomaly_feature_columns(df, means)
    fnames = [f"f{i}" for i in range(len(ANOMALY_FEATURES))]
    return cols.withColumn("features", F.array(*[F.col(c) for c in fnames])).drop(*fnames)


def feature_moments(df: DataFrame, columns: Sequence[str], with_count: bool = False):
    """Mean and population standard deviation of each column, from one aggregate.

    With ``with_count`` the row count from the same pass is returned as well.
    """
    row = df.agg(F.count(F.lit(1)).alias("__n"), *[
        a for c in columns for a in (F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}"))
    ]).first()
    moments = [(row[f"m_{c}"] or 0.0, row[f"s_{c}"] or 0.0) for c in columns]
    return (moments, int(row["__n"])) if with_count else moments


def standardize_column(c: str | Column, mean: float, std: float) -> Column:
    """``(x - mean) / std``; 0 for a constant column."""
    c = F.col(c) if isinstance(c, str) else c
    if not std:
        return F.lit(0.0)
    return (c - F.lit(float(mean))) / F.lit(float(std))


def standardize(df: DataFrame, array_col: str = "features", out_col: str = "scaled",
                moments: list[tuple[float, float]] | None = None,
                size: int = len(ANOMALY_FEATURES)) -> tuple[DataFrame, list[tuple[float, float]]]:
    """Standardize each position of an array column with population statistics.

    Returns the frame with ``out_col`` and the per-position (mean, std) pairs, which
    a scorer saves to apply the same scale to later batches.
    """
    n = size
    if moments is None:
        tmp = df.select(*[F.col(array_col)[i].alias(f"p{i}") for i in range(n)])
        moments = feature_moments(tmp, [f"p{i}" for i in range(n)])
    scaled = F.array(*[standardize_column(F.col(array_col)[i], m, s) for i, (m, s) in enumerate(moments)])
    return df.withColumn(out_col, scaled), moments


def calendar_features(df: DataFrame, date: str = "Date") -> DataFrame:
    """Month, weekday (Monday 0), quarter and year of the entry date."""
    return df.withColumns(calendar_columns(date))


def encode_categories(df: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Integer codes 0..k-1 per categorical column, in ascending code-point order.

    NULL is coded as the text ``nan``.  One scan: columns are unpivoted and
    de-duplicated with a partial aggregate.  The distinct values of all columns are numbered
    in one range sort, so a column with very many of them is not numbered by one task.
    """
    long = (
        df.select(*[F.coalesce(F.col(c), F.lit("nan")).alias(c) for c in columns])
        .unpivot([], list(columns), "column_name", "value")
        .distinct()
    )
    numbered = global_row_number(long, [F.col("column_name"), F.col("value")], "at")
    # One row for each of the columns.
    starts = F.broadcast(numbered.groupBy("column_name").agg(F.min("at").alias("start")))
    return numbered.join(starts, "column_name").select("column_name", "value", (F.col("at") - F.col("start")).cast("int").alias("code"))


def attach_codes(df: DataFrame, codes: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS,
                 suffix: str = "_code") -> DataFrame:
    """Add ``<column>_code`` from a code table; a value the table lacks gets NULL.

    The code table's size is checked once; when it is small every column's
    slice is broadcast, otherwise the joins are left to the planner.
    """
    small = is_small(codes)
    out = df
    for c in columns:
        table = codes.filter(F.col("column_name") == c).select(
            F.col("value").alias(f"__v_{c}"), F.col("code").cast("double").alias(f"{c}{suffix}")
        )
        key = F.coalesce(F.col(c), F.lit("nan"))
        out = out.join(F.broadcast(table) if small else table, key == F.col(f"__v_{c}"), "left").drop(f"__v_{c}")
    return out


PREDICTION_FEATURES = [
    "Month", "Day_Of_Week", "Quarter", "Vehicle_Type", "Fuel_Type", "City", "State",
    "Fuel_Price_Per_Liter_INR", "Distance_KM", "Mileage_KMPL", "Maintenance_Cost_INR",
    "Department", "Route_Type",
]


def prediction_feature_columns(df: DataFrame, codes: DataFrame) -> DataFrame:
    """The thirteen model inputs as double columns ``x_<name>`` (missing stays NULL)."""
    cal = calendar_columns("Date")
    out = attach_codes(df, codes)
    cols = {}
    for name in PREDICTION_FEATURES:
        if name in cal:
            cols[f"x_{name}"] = cal[name].cast("double")
        elif name in CATEGORY_COLUMNS:
            cols[f"x_{name}"] = F.col(f"{name}_code")
        else:
            cols[f"x_{name}"] = clean_double(name)
    return out.withColumns(cols).drop(*[f"{c}_code" for c in CATEGORY_COLUMNS])


def prediction_features(df: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    """Entries with known litres plus ``features`` (13 doubles) and ``label`` (litres)."""
    if codes is None:
        codes = encode_categories(df)
    base = df.filter(clean_double("Fuel_Quantity_Liters").isNotNull())
    cols = prediction_feature_columns(base, codes)
    xs = [f"x_{n}" for n in PREDICTION_FEATURES]
    return cols.withColumn("features", F.array(*[F.col(x) for x in xs])).withColumn(
        "label", F.col("Fuel_Quantity_Liters")
    ).drop(*xs)


def row_hash(df: DataFrame, seed: int, columns: Sequence[str] | None = None) -> Column:
    """A seeded 64-bit content hash: equal rows hash equally, whatever the partitioning."""
    cols = list(columns) if columns is not None else [c for c in df.columns if c in ENTRY_COLUMNS] or df.columns
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])


def unit_hash(df: DataFrame, seed: int, columns: Sequence[str] | None = None) -> Column:
    """A content hash mapped to [0, 1)."""
    return F.pmod(row_hash(df, seed, columns), F.lit(1 << 53)).cast("double") / float(1 << 53)


def split_train_test(df: DataFrame, test_fraction: float = 0.2, seed: int = 42,
                     columns: Sequence[str] | None = None) -> DataFrame:
    """Add ``split`` = 'train' or 'test' from a seeded content hash (repeatable, partition-free)."""
    u = unit_hash(df, seed, columns)
    return df.withColumn("split", F.when(u < F.lit(test_fraction), "test").otherwise("train"))
