"""Range-partitioned global positions equal a single ordered window."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from fuelgauge.operators.ordering import global_row_number


def test_range_positions_match_window(spark):
    df = spark.range(0, 5000).select(
        F.col("id"), (F.col("id") * 7919 % 101).cast("double").alias("score"),
        F.when(F.col("id") % 13 == 0, None).otherwise(F.col("id") % 5).alias("maybe"))
    order = [F.desc_nulls_last("maybe"), F.desc("score"), F.asc("id")]
    want = {r["id"]: r["p"] for r in df.withColumn("p", F.row_number().over(Window.orderBy(*order))).collect()}
    got_df = global_row_number(df, order, "p", rows_per_range=700)
    got = {r["id"]: r["p"] for r in got_df.collect()}
    assert got == want
