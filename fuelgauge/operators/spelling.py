"""One spelling for each known city and fuel type, and states filled in from the city lookup."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelgauge.operators.lookups import pin_if_small
from fuelgauge.session import ship_package

FUEL_TYPES = ("Petrol", "Diesel", "CNG")


def match_key(name: str) -> Column:
    """What two spellings of a name share: composed (NFC), without outer spaces, in lower case."""
    @F.pandas_udf("string")
    def key(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC").str.strip(" ").str.lower()

    return key(name)


def normalize_names(log: DataFrame, city_states: DataFrame) -> DataFrame:
    """``log`` with known cities and fuel types in their listed spelling and missing states filled in.

    A name that matches several listed ones becomes the equal one, else the first by code
    point.  Unknown names, nulls and states that are present stay.  Only the distinct
    names are matched (one pass over two columns); the log itself is not shuffled.
    """
    spark = log.sparkSession
    ship_package(spark)
    fuels = spark.createDataFrame([("Fuel_Type", f, None) for f in FUEL_TYPES], "field string, known string, state string")
    known = (city_states.where("City is not null")
             .select(F.lit("City").alias("field"), F.col("City").alias("known"), F.col("State").alias("state")).union(fuels))
    stored = log.select("City", "Fuel_Type").unpivot([], ["City", "Fuel_Type"], "field", "name").where("name is not null").distinct()
    best = F.min(F.struct((F.col("known") != F.col("name")).alias("differs"), "known", "state")).alias("best")
    spellings = pin_if_small(stored.withColumn("key", match_key("name")).join(known.withColumn("key", match_key("known")), ["field", "key"])
                             .groupBy("field", "name").agg(best))

    def of(field: str) -> DataFrame:
        return spellings.where(F.col("field") == field).select(F.col("name").alias(f"__{field}"), F.col("best").alias(f"__best_{field}"))

    out = log
    for field in ("City", "Fuel_Type"):
        out = out.join(of(field), F.col(field) == F.col(f"__{field}"), "left").withColumn(
            field, F.coalesce(f"__best_{field}.known", field))
    return out.withColumn("State", F.coalesce("State", "__best_City.state")).select(*log.columns)
