"""Boosted trees: exact splits of a small table, and few jobs for a tree."""

from __future__ import annotations

import glob
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from fuelgauge.operators import boosted_trees
from fuelgauge.operators.boosted_trees import _Bins, _joint_groups, _Tree, fit_boosted_trees
from fuelgauge.session import mounted_dir


def _fit(df, **params):
    return fit_boosted_trees(df, ["a", "b"], "y", F.xxhash64("a", "b", "y"), subsample=1.0, colsample=1.0, **params)


def test_tree_finds_the_best_splits(spark):
    rows = [(float(a), float(b), 10.0 * (a > 3) + 2.0 * (b > 1)) for a in range(8) for b in range(4)]
    df = spark.createDataFrame([*rows, (None, 0.0, 0.0)], "a double, b double, y double")
    model = _fit(df, trees=1, depth=2, rate=1.0)
    # A missing value counts as the mean, 3.5, which is not above the cut between 3 and 4.
    assert all(r["prediction"] == pytest.approx(r["y"], abs=1e-5) for r in model.transform(df).collect())
    assert sum(model.inputs["importance"]) == pytest.approx(1.0)


def test_a_tree_takes_one_job_a_level(spark):
    df = spark.range(2000).select((F.col("id") % 50).cast("double").alias("a"), (F.col("id") % 7).cast("double").alias("b"),
                                  F.sqrt("id").alias("y")).localCheckpoint()
    jobs = []
    for trees in (2, 12):
        spark.sparkContext.setJobGroup(f"{trees} trees", "")
        _fit(df, trees=trees, depth=3)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"{trees} trees")))
    spark.sparkContext.setJobGroup("", "")
    # All trees grow in one stage, so more of them take no more jobs.
    assert jobs[1] - jobs[0] == 0


def test_tasks_that_run_together_grow_the_trees_that_jobs_grow(spark, monkeypatch):
    df = spark.range(4000).select((F.col("id") % 50).cast("double").alias("a"), (F.col("id") % 7).cast("double").alias("b"),
                                  F.sqrt("id").alias("y")).localCheckpoint()
    monkeypatch.setattr(boosted_trees, "LEAST_TASK_ROWS", 2000)
    monkeypatch.setattr(boosted_trees, "LEAST_JOB_ROWS", 2000)
    together = _fit(df, trees=6, depth=4)
    assert not glob.glob(f"{mounted_dir(spark)}/trees-*")
    monkeypatch.setattr(boosted_trees, "mounted_dir", lambda spark: None)
    by_jobs = _fit(df, trees=6, depth=4)
    for name in ("feature", "cut", "value", "gain"):
        assert np.array_equal(np.stack(together.trees[name]), np.stack(by_jobs.trees[name]))


def test_counting_needs_no_more_memory_for_longer_blocks():
    sizes, rows = [64, 64, 7], 1 << 20
    rng = np.random.default_rng(5)
    codes = np.stack([rng.integers(0, size, rows) for size in sizes], axis=1)
    bins = _Bins(sizes, _joint_groups(sizes))
    tree = _Tree(1, [0, 1, 2], np.array([1]), np.array([31]))
    block = bins.pack(codes), np.ones(rows, np.float32), np.zeros(rows, np.uint16)
    tracemalloc.start()
    found = bins.sums(iter([block]), tree, 1, np.array([-1, 0]), 1.0)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    right = codes[codes[:, 1] > 31]
    expected = np.concatenate([np.bincount(right[:, i], minlength=size) for i, size in enumerate(sizes)])
    assert np.array_equal(found, [[expected], [expected]])
    assert peak < 8_000_000
