"""Scalar column expressions shared by the operators.

All of them stay inside Spark's JVM expressions, so they take part in
whole-stage code generation; none needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_double(c: str | Column) -> Column:
    """The value with NaN turned into NULL, so aggregates skip it as missing."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def safe_ratio(a: str | Column, b: str | Column) -> Column:
    """``a / b``, NULL when either side is NULL or NaN or ``b`` is zero."""
    return F.try_divide(clean_double(a), clean_double(b))


def sum_or_zero(c: str | Column) -> Column:
    """Sum that skips NULL and NaN and gives 0 over an all-missing group."""
    return F.coalesce(F.sum(clean_double(c)), F.lit(0.0))


def round_half_even(c: str | Column, digits: int) -> Column:
    """Round as NumPy does: ``rint(x * 10**d) / 10**d`` (ties to even on the scaled value)."""
    scale = float(10 ** digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def calendar_columns(date: str | Column) -> dict[str, Column]:
    """Month 1-12, weekday with Monday = 0, quarter 1-4 and year of a date."""
    d = _col(date)
    return {
        "Month": F.month(d),
        "Day_Of_Week": F.weekday(d),
        "Quarter": F.quarter(d),
        "Year": F.year(d),
    }


def month_key(date: str | Column) -> Column:
    """Sortable ``yyyy-MM`` label of a date."""
    return F.date_format(_col(date), "yyyy-MM")


def trip_cost(distance: str | Column, mileage: str | Column, price: str | Column) -> dict[str, Column]:
    """Expected litres (km / km-per-litre) and their cost at the given price."""
    litres = safe_ratio(distance, mileage)
    return {"Expected_Fuel_L": litres, "Expected_Cost_INR": litres * clean_double(price)}
