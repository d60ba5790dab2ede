"""Plant labelled fraud in a clean fuel log, to measure detectors on known answers.

Rows are picked by a seeded content hash.  The picked share is exact: the
cut-offs are exact order statistics of the hash (``selection.kth_smallest``),
found without sorting the table.  The picked rows are split evenly over three
kinds by the same hash:

* ``high_bill``: litres x U(2.5, 4) (2 dp), cost recomputed;
* ``low_km``: km x 0.2 (1 dp), litres x 2 (2 dp), mileage = km / max(litres, 0.1) (2 dp), cost recomputed;
* ``duplicate``: the row stays and a labelled copy is added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelgauge.operators.features import unit_hash
from fuelgauge.operators.selection import kth_smallest, value_stats
from fuelgauge.schema import LOG_COLUMNS

KINDS = ["high_bill", "low_km", "duplicate"]


def inject_anomalies(clean: DataFrame, rate: float = 0.05, seed: int = 42) -> DataFrame:
    """Every row with ``Is_Fraud`` (1 for altered rows and added copies) and ``Injected_Kind``."""
    cols = [c for c in LOG_COLUMNS if c in clean.columns]
    hashed = clean.select(*cols).withColumns({
        "__u": F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), F.lit(1 << 53)).cast("double"),
        "__f": unit_hash(clean, seed + 1, cols),
    })
    stats = value_stats(hashed, "__u")
    n = stats["n"]
    k = int(round(rate * n))
    kind = F.lit(None).cast("string")
    if k > 0:
        bounds = [max(1, int(round(k * (i + 1) / 3.0))) for i in range(3)]
        cuts = kth_smallest(hashed, "__u", [b - 1 for b in bounds], stats)
        kind = (
            F.when(F.col("__u") <= cuts[0], "high_bill")
            .when(F.col("__u") <= cuts[1], "low_km")
            .when(F.col("__u") <= cuts[2], "duplicate")
        )
    marked = hashed.withColumn("__kind", kind)
    # A duplicate pick yields its untouched row (copy 0) and a labelled copy (copy 1).
    marked = marked.withColumn(
        "__copy", F.explode(F.when(F.col("__kind") == "duplicate", F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0))))
    )
    k_ = F.col("__kind")
    litres, km, price = F.col("Fuel_Quantity_Liters"), F.col("Distance_KM"), F.col("Fuel_Price_Per_Liter_INR")
    high_litres = F.round(litres * (F.lit(2.5) + F.lit(1.5) * F.col("__f")), 2)
    low_km = F.round(km * 0.2, 1)
    low_litres = F.round(litres * 2, 2)
    new_litres = F.when(k_ == "high_bill", high_litres).when(k_ == "low_km", low_litres).otherwise(litres)
    out = marked.withColumns({
        "Fuel_Quantity_Liters": new_litres,
        "Distance_KM": F.when(k_ == "low_km", low_km).otherwise(km),
    }).withColumns({
        "Mileage_KMPL": F.when(k_ == "low_km", F.round(F.col("Distance_KM") / F.greatest(F.col("Fuel_Quantity_Liters"), F.lit(0.1)), 2)).otherwise(F.col("Mileage_KMPL")),
        "Total_Fuel_Cost_INR": F.when(k_.isin("high_bill", "low_km"), F.round(F.col("Fuel_Quantity_Liters") * price, 2)).otherwise(F.col("Total_Fuel_Cost_INR")),
    })
    labelled = (k_.isin("high_bill", "low_km")) | ((k_ == "duplicate") & (F.col("__copy") == 1))
    return out.select(
        *[c for c in cols if c != "Is_Fraud"],
        F.when(labelled, 1).otherwise(0).cast("int").alias("Is_Fraud"),
        F.when(labelled, k_).alias("Injected_Kind"),
    ).select(*cols, "Injected_Kind")
