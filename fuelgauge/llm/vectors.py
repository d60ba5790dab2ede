"""Checks shared by the operators on embedding vectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite_vector(vec: str) -> Column:
    """True for a vector that is not null or empty and holds no null, NaN or infinite component."""
    fine = F.forall(vec, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & (F.size(vec) > 0), F.lit(False))
