"""How cost and mileage develop over the months, and why."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuelgauge.functions.scalars import clean_double, sum_or_zero
from fuelgauge.operators.ordering import global_row_number


def late_cost_by_month(log: DataFrame) -> DataFrame:
    """Each month's cost as it was known after every month of loading, and its share of what is known today.

    Loading months are those of UTC.  Only the table of months is accumulated, not the entries.
    """
    loaded = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    months = log.groupBy(F.date_format("Date", "yyyy-MM").alias("Month"), F.date_format(loaded, "yyyy-MM").alias("Loaded_Month")).agg(
        F.count("*").alias("Entries"), sum_or_zero("Total_Fuel_Cost_INR").alias("Added_Cost_INR"))
    month = Window.partitionBy("Month")
    so_far = month.orderBy("Loaded_Month").rowsBetween(Window.unboundedPreceding, 0)
    known = months.withColumn("Known_Cost_INR", F.sum("Added_Cost_INR").over(so_far))
    return known.withColumn("Known_Share", F.try_divide("Known_Cost_INR", F.sum("Added_Cost_INR").over(month)))


def mileage_trends(log: DataFrame) -> DataFrame:
    """Yearly change of each vehicle's mileage, worst first: the slope through its monthly means."""
    monthly = log.withColumn("mileage", clean_double("Mileage_KMPL")).where("mileage is not null").groupBy(
        "Vehicle_ID", (F.year("Date") * 12 + F.month("Date")).alias("month")).agg(F.avg("mileage").alias("mileage"))
    trends = monthly.groupBy("Vehicle_ID").agg(
        F.count("*").alias("Months"), F.round(12 * F.regr_slope("mileage", "month"), 6).alias("Trend_KMPL_Per_Year")).where("Months >= 2")
    return global_row_number(trends, [F.col("Trend_KMPL_Per_Year"), F.col("Vehicle_ID")], "Trend_Rank")


def explain_cost_change(log: DataFrame) -> DataFrame:
    """Cost per fuel type and month against the year before, split into effects of distance, consumption and price.

    ``log`` should have repaired litres and one spelling for each fuel type.  Entries without
    a fuel type, litres, cost or distance are left out.
    """
    values = {"C": "Total_Fuel_Cost_INR", "L": "Fuel_Quantity_Liters", "K": "Distance_KM"}
    known = log.withColumns({k: clean_double(c) for k, c in values.items()}).dropna(subset=["Fuel_Type", *values])
    months = known.groupBy("Fuel_Type", F.trunc("Date", "month").alias("month")).agg(*[F.sum(k).alias(k) for k in values])
    before = months.select("Fuel_Type", F.add_months("month", 12).alias("month"), *[F.col(k).alias(k + "0") for k in values])
    c, l, k, c0, l0, k0 = map(F.col, ("C", "L", "K", "C0", "L0", "K0"))

    def effect(value: Column) -> Column:
        return F.when((k0 != 0) & (l0 != 0), value)

    return months.join(before, ["Fuel_Type", "month"]).select(
        "Fuel_Type", F.date_format("month", "yyyy-MM").alias("Month"), c.alias("Cost_INR"), c0.alias("Cost_Year_Before_INR"),
        effect((k - k0) * F.try_divide(c0, k0)).alias("Distance_Effect_INR"),
        effect((l - k * F.try_divide(l0, k0)) * F.try_divide(c0, l0)).alias("Consumption_Effect_INR"),
        effect(c - l * F.try_divide(c0, l0)).alias("Price_Effect_INR"))
