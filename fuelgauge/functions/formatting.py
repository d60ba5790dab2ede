"""Text formats of the dashboard: rupee amounts, compact axis labels, measures.

``format_number`` rounds the exact binary value of a double half-to-even, which
is how Python's ``format`` rounds, so the texts match a Python dashboard.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RUPEE = "₹"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _plain(c: Column, digits: int) -> Column:
    """Fixed decimals without thousands separators."""
    pattern = "0." + "0" * digits if digits else "0"
    return F.call_function("format_number", c, F.lit(pattern))


def format_inr(value: str | Column) -> Column:
    """Crore from 1e7 (``₹1.23 Cr``), lakh from 1e5 (``₹1.2 L``), else ``₹12,345``."""
    v = _col(value)
    return (
        F.when(v >= 1e7, F.concat(F.lit(RUPEE), _plain(v / 1e7, 2), F.lit(" Cr")))
        .when(v >= 1e5, F.concat(F.lit(RUPEE), _plain(v / 1e5, 1), F.lit(" L")))
        .otherwise(F.concat(F.lit(RUPEE), F.format_number(v, 0)))
    )


def format_compact(value: str | Column) -> Column:
    """Axis labels: ``₹1.2M`` from one million, else thousands such as ``₹12K``."""
    v = _col(value)
    return (
        F.when(v >= 1e6, F.concat(F.lit(RUPEE), _plain(v / 1e6, 1), F.lit("M")))
        .otherwise(F.concat(F.lit(RUPEE), _plain(v / 1e3, 0), F.lit("K")))
    )


def format_measure(value: str | Column, digits: int, unit: str, separators: bool = True) -> Column:
    """A KPI measure such as ``1,234 L`` or ``10.60 KMPL``."""
    v = _col(value)
    text = F.format_number(v, digits) if separators else _plain(v, digits)
    return F.concat(text, F.lit(" " + unit))
