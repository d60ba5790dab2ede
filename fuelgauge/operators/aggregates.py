"""Descriptive aggregates of the fuel log: the dashboard's numbers.

Every aggregate is a hash aggregate with a partial (map-side) phase, so a
vehicle or city holding a large share of the rows is combined inside each task
before anything is shuffled.  Results are small (one row per group); where a
result needs a statistic of itself (a share, a spine of months) that statistic
is computed on the aggregated rows, never on the fact table again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuelgauge.functions.scalars import clean_double, round_half_even, sum_or_zero
from fuelgauge.operators.cleaning import filter_entries
from fuelgauge.schema import MEASURE_COLUMNS
from fuelgauge.session import spread_rows


def null_profile(df: DataFrame) -> DataFrame:
    """Missing values (NULL, or NaN in a double column) per column, with the row count."""
    doubles = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    counts = [
        F.count_if(F.col(c).isNull() | (F.isnan(F.col(c)) if c in doubles else F.lit(False))).alias(c)
        for c in df.columns
    ]
    wide = df.agg(F.count(F.lit(1)).alias("__rows"), *counts)
    return wide.unpivot("__rows", df.columns, "column_name", "missing").select(
        "column_name", F.col("missing").cast("bigint").alias("missing"), F.col("__rows").alias("rows")
    )


def dataset_summary(df: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """First and last date, entry count and distinct vehicles (exact, or HyperLogLog++)."""
    vehicles = (
        F.approx_count_distinct("Vehicle_ID", rsd) if approximate else F.count_distinct("Vehicle_ID")
    )
    return df.agg(
        F.min("Date").alias("first_date"),
        F.max("Date").alias("last_date"),
        F.count(F.lit(1)).alias("entries"),
        vehicles.cast("bigint").alias("vehicles"),
    )


def fleet_kpis(df: DataFrame) -> DataFrame:
    """The headline indicators in one aggregate over all given rows."""
    out = df.agg(
        sum_or_zero("Total_Fuel_Cost_INR").alias("Total_Fuel_Cost_INR"),
        sum_or_zero("Fuel_Quantity_Liters").alias("Total_Fuel_Liters"),
        sum_or_zero("Distance_KM").alias("Total_Distance_KM"),
        F.avg(clean_double("Mileage_KMPL")).alias("Avg_Mileage_KMPL"),
        sum_or_zero("Maintenance_Cost_INR").alias("Total_Maint_Cost_INR"),
        F.sum(F.col("Is_Fraud").cast("bigint")).alias("Labelled_Fraud"),
        F.count(F.lit(1)).alias("Entries"),
        F.count_distinct("Vehicle_ID").alias("Vehicles"),
    )
    cost_per_km = F.coalesce(F.try_divide("Total_Fuel_Cost_INR", "Total_Distance_KM"), F.lit(0.0))
    return out.select(
        "Total_Fuel_Cost_INR", "Total_Fuel_Liters", "Total_Distance_KM", "Avg_Mileage_KMPL",
        "Total_Maint_Cost_INR", "Labelled_Fraud", cost_per_km.alias("Cost_Per_KM_INR"),
        "Entries", F.col("Vehicles").cast("bigint").alias("Vehicles"),
    )


def dashboard_kpis(
    df: DataFrame,
    years: Sequence[int] | None = None,
    cities: Sequence[str] | None = None,
    fuel_types: Sequence[str] | None = None,
) -> DataFrame:
    """Headline indicators of the dashboard's filter selection; empty when nothing passes."""
    return fleet_kpis(filter_entries(df, years, cities, fuel_types)).filter(F.col("Entries") > 0)


def distinct_values(
    df: DataFrame, attributes: Sequence[str] = ("City", "Fuel_Type", "Vehicle_Type", "Route_Type")
) -> DataFrame:
    """Sorted filter options: years and the distinct values of ``attributes``.

    One scan: the attributes are unpivoted to (attribute, value) and de-duplicated
    with a partial aggregate; positions are numbered on the small distinct set.
    """
    cols = [F.lpad(F.year("Date").cast("string"), 4, "0").alias("year")] + [
        F.col(a).cast("string").alias(a) for a in attributes
    ]
    names = ["year", *attributes]
    long = (
        df.select(*cols)
        .unpivot([], names, "attribute", "value")
        .filter(F.col("value").isNotNull())
        .distinct()
    )
    w = Window.partitionBy("attribute").orderBy("value")
    return long.withColumn("position", F.row_number().over(w).cast("int"))


def _month_spine(bounds: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every month start between ``first`` and ``last`` per key."""
    return bounds.select(
        *keys, F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )


def monthly_cost(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Cost per calendar month labelled by month end, months without rows filled with 0.

    With ``keys`` each series spans its own first to last month.  The spine is
    built from the monthly aggregate, so its size is series x months.
    """
    base = df.filter(F.col("Date").isNotNull())
    for k in keys:
        base = base.filter(F.col(k).isNotNull())
    monthly = base.groupBy(*keys, F.trunc("Date", "month").alias("month")).agg(
        sum_or_zero("Total_Fuel_Cost_INR").alias("cost")
    )
    bounds = monthly.groupBy(*keys).agg(F.min("month").alias("first"), F.max("month").alias("last"))
    spine = _month_spine(bounds, keys)
    return spine.join(monthly, [*keys, "month"], "left").select(
        *keys,
        F.last_day("month").alias("Month_End"),
        F.coalesce("cost", F.lit(0.0)).alias("Total_Fuel_Cost_INR"),
    )


def _ranked_spend(df: DataFrame, key: str, value: Column, name: str) -> DataFrame:
    spend = df.filter(F.col(key).isNotNull()).groupBy(key).agg(value.alias(name))
    w = Window.orderBy(F.desc(name), F.asc(key))
    return spend.withColumn("spend_rank", F.row_number().over(w).cast("int"))


def spend_by_state(df: DataFrame) -> DataFrame:
    """Fuel spend per state as written in the entries, largest first."""
    return _ranked_spend(df, "State", sum_or_zero("Total_Fuel_Cost_INR"), "Total_Fuel_Cost_INR")


def spend_by_city(df: DataFrame) -> DataFrame:
    """Fuel spend per city in millions of rupees, largest first."""
    return _ranked_spend(df, "City", sum_or_zero("Total_Fuel_Cost_INR") / 1e6, "Cost_Million_INR")


def fuel_by_vehicle_type(df: DataFrame) -> DataFrame:
    """Litres per vehicle type and each type's share of all litres."""
    per_type = (
        df.filter(F.col("Vehicle_Type").isNotNull())
        .groupBy("Vehicle_Type")
        .agg(sum_or_zero("Fuel_Quantity_Liters").alias("Total_Fuel_Liters"))
    )
    total = F.sum("Total_Fuel_Liters").over(Window.partitionBy())
    return per_type.withColumn("Share", F.try_divide(F.col("Total_Fuel_Liters"), total))


def avg_fuel_by_vehicle_type(df: DataFrame) -> DataFrame:
    """Mean litres per entry per vehicle type, smallest first."""
    return (
        df.filter(F.col("Vehicle_Type").isNotNull())
        .groupBy("Vehicle_Type")
        .agg(F.avg(clean_double("Fuel_Quantity_Liters")).alias("Avg_Fuel_Liters"))
        .orderBy(F.asc_nulls_last("Avg_Fuel_Liters"), "Vehicle_Type")
    )


def fuel_type_mix(df: DataFrame) -> DataFrame:
    """Entries per fuel type and their percentage (1 dp, half to even)."""
    counts = df.filter(F.col("Fuel_Type").isNotNull()).groupBy("Fuel_Type").agg(
        F.count(F.lit(1)).alias("Entries")
    )
    total = F.sum("Entries").over(Window.partitionBy())
    return counts.withColumn("Percent", round_half_even(F.col("Entries") * 100.0 / total, 1)).orderBy(
        F.desc("Entries"), "Fuel_Type"
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str] = MEASURE_COLUMNS, digits: int = 2) -> DataFrame:
    """Pearson correlation of every ordered pair over pairwise-complete rows, in long form.

    One aggregate computes the co-moments of every pair with Spark's
    numerically stable ``regr_*`` functions, which skip rows where either side
    is missing (NaN counts as missing).  A pair with a constant side or fewer
    than two complete rows has a zero moment and gives NULL.  The diagonal
    needs only each column's own moment.
    """
    cols = list(columns)
    values = spread_rows(df.select(*[clean_double(c).alias(c) for c in cols]))
    aggs = []
    for i, a in enumerate(cols):
        aggs.append(F.regr_sxx(F.col(a), F.col(a)).alias(f"sxx|{a}|{a}"))
        for b in cols[i + 1:]:
            aggs += [
                F.regr_sxy(F.col(b), F.col(a)).alias(f"sxy|{a}|{b}"),
                F.regr_sxx(F.col(b), F.col(a)).alias(f"sxx|{a}|{b}"),
                F.regr_syy(F.col(b), F.col(a)).alias(f"syy|{a}|{b}"),
            ]
    moments = values.agg(*aggs)
    corr_cols = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if i == j:
                own = F.col(f"`sxx|{a}|{a}`")
                r = F.when(own > 0, F.lit(1.0))
            else:
                lo, hi = (a, b) if i < j else (b, a)
                sxy, sxx, syy = (F.col(f"`{m}|{lo}|{hi}`") for m in ("sxy", "sxx", "syy"))
                r = F.when((sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
            corr_cols.append(round_half_even(r, digits).alias(f"{a}|{b}"))
    wide = moments.select(*corr_cols)
    long = wide.unpivot([], [f"`{a}|{b}`" for a in cols for b in cols], "pair", "corr")
    return long.select(
        F.split("pair", r"\|").getItem(0).alias("col_a"),
        F.split("pair", r"\|").getItem(1).alias("col_b"),
        "corr",
    )


def histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Equal-width counts between the smallest and largest value; the maximum is in the last bin.

    A zero range is widened by 0.5 on each side.  Empty bins are included; no rows
    when there are no values.  The range is a one-row aggregate joined back, so
    the fact rows are scanned twice but never collected.
    """
    vals = df.select(clean_double(column).alias("v")).filter(F.col("v").isNotNull())
    rng = vals.agg(F.min("v").alias("mn"), F.max("v").alias("mx")).filter(F.col("mn").isNotNull())
    rng = rng.select(
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    lit_rng = rng.first()
    if lit_rng is None:
        return df.sparkSession.createDataFrame(
            [], "bin int, bin_low double, bin_high double, entries bigint"
        )
    lo, w = float(lit_rng["lo"]), float(lit_rng["w"])
    b = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(w)).cast("int") + 1, F.lit(bins))
    counts = vals.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("entries"))
    spine = df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (
        spine.join(F.broadcast(counts), "bin", "left")
        .select(
            "bin",
            (F.lit(lo) + (F.col("bin") - 1) * F.lit(w)).alias("bin_low"),
            (F.lit(lo) + F.col("bin") * F.lit(w)).alias("bin_high"),
            F.coalesce("entries", F.lit(0)).cast("bigint").alias("entries"),
        )
    )


def daily_cost(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Cost per observed day as ``(keys..., ds, y)``; days without rows are absent."""
    base = df
    for k in keys:
        base = base.filter(F.col(k).isNotNull())
    return base.groupBy(*keys, F.col("Date").alias("ds")).agg(sum_or_zero("Total_Fuel_Cost_INR").alias("y"))


def density_curve(df: DataFrame, column: str, points: int = 200, prebins: int = 4096) -> DataFrame:
    """Gaussian kernel density on an even grid from min to max (bandwidth: std x n^(-1/5)).

    The values are first reduced to ``prebins`` equal-width bins (count and mean
    per bin), so the kernel sum costs bins x points however many rows there are;
    the grid is a literal array exploded over those few bin rows.
    """
    vals = df.select(clean_double(column).alias("v")).filter(F.col("v").isNotNull())
    st = vals.agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"),
                  F.stddev_samp("v").alias("sd")).first()
    spark = df.sparkSession
    if st is None or not st["n"]:
        return spark.createDataFrame([], "position int, x double, density double")
    n, lo, hi, sd = int(st["n"]), float(st["lo"]), float(st["hi"]), float(st["sd"] or 0.0)
    bw = (sd if sd > 0 else 1.0) * n ** (-0.2)
    width = (hi - lo) / prebins if hi > lo else 1.0
    b = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)).cast("int"), F.lit(prebins - 1))
    bins = vals.groupBy(b.alias("b")).agg(F.count(F.lit(1)).alias("c"), F.avg("v").alias("m"))
    step = (hi - lo) / (points - 1) if points > 1 and hi > lo else 0.0
    grid = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(lo + i * step).alias("x")) for i in range(points)])
    z = (F.col("g.x") - F.col("m")) / F.lit(bw)
    kern = F.col("c") * F.exp(F.lit(-0.5) * z * z)
    norm = 1.0 / (n * bw * (2.0 * 3.141592653589793) ** 0.5)
    return (
        bins.select("c", "m", F.explode(grid).alias("g"))
        .groupBy(F.col("g.position").alias("position"), F.col("g.x").alias("x"))
        .agg((F.sum(kern) * F.lit(norm)).alias("density"))
        .select(F.col("position").cast("int").alias("position"), "x", "density")
    )
