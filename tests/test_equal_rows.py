"""Rows that are compared as a whole meet in one shuffle, in tasks of bounded size."""

from __future__ import annotations

from fuelgauge.operators import cleaning
from fuelgauge.plans import jobs
from fuelgauge.sources import tables


def _shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_tasks_grow_in_number(spark):
    df = spark.range(1000).selectExpr("id % 300 AS a", "CAST(id % 2 AS string) AS b")
    parted = cleaning.gather_equal(df, ["a", "b"], rows_per_task=20)
    assert parted.rdd.getNumPartitions() == 50
    assert parted.dropDuplicates().count() == 300


def test_tasks_stay_small(spark):
    rows = 100_000 * 3 * spark.sparkContext.defaultParallelism
    parted = cleaning.gather_equal(spark.range(rows), ["id"])
    assert rows / parted.rdd.getNumPartitions() <= 100_000


def test_equal_entries_are_shuffled_once(spark, small_dir):
    assert _shuffles(jobs.drop_duplicate_entries(spark, small_dir)) == 1


def test_bills_are_shuffled_once(spark, small_dir):
    assert _shuffles(jobs.find_duplicate_bills(spark, small_dir)) == 1


def test_cleaned_entries_are_shuffled_once(spark, small_dir):
    assert _shuffles(cleaning.clean_fuel_log(tables.fuel_entries(spark, small_dir))) == 1
