"""Column-level helpers; every function returns a native Spark ``Column``."""

from fuelgauge.functions.scalars import (
    calendar_columns,
    clean_double,
    month_key,
    round_half_even,
    safe_ratio,
    sum_or_zero,
    trip_cost,
)
from fuelgauge.functions.formatting import format_compact, format_inr, format_measure
