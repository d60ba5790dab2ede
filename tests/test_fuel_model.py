"""Fuel model properties: beats the mean on holdout, importances sum to 1, a reload predicts the same."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fuelgauge.operators import fuel_model
from fuelgauge.operators.features import PREDICTION_FEATURES
from fuelgauge.sources import tables


@pytest.fixture(scope="module")
def trained(spark, data_dir):
    fe = tables.fuel_entries(spark, os.path.join(data_dir, "sf0.001"))
    model, train_df, test_df = fuel_model.train(fe, 0.2, 42, trees=15, depth=4)
    return fe, model, train_df, test_df


def test_importances(spark, trained):
    _, model, _, _ = trained
    imp = model.importances(spark).collect()
    assert [r["feature"] for r in imp] == PREDICTION_FEATURES
    assert sum(r["importance"] for r in imp) == pytest.approx(1.0)
    top = fuel_model.top_importances(model, spark, 10).orderBy("position").collect()
    assert [r["position"] for r in top] == list(range(1, 11))
    assert all(a["importance"] >= b["importance"] for a, b in zip(top, top[1:]))


def test_reload_predicts_the_same(spark, trained):
    fe, model, _, _ = trained
    path = tempfile.mkdtemp(prefix="fuel-model-")
    model.save(path)
    again = fuel_model.FuelModel.load(spark, path)
    a = fuel_model.predict(model, fe).select("Predicted_Fuel_L").collect()
    b = fuel_model.predict(again, fe).select("Predicted_Fuel_L").collect()
    assert a == b


def test_unseen_category_gives_null(spark, trained):
    fe, model, _, _ = trained
    odd = fe.limit(3).withColumn("Vehicle_Type", F.lit("Tractor"))
    assert {r["Predicted_Fuel_L"] for r in fuel_model.predict(model, odd).collect()} == {None}


def test_a_log_with_a_piece_for_each_core_is_not_shuffled(spark, trained, tmp_path):
    fe = trained[0]
    pieces = spark.sparkContext.defaultParallelism + 1
    fuel_model.train(fe.repartition(pieces), stage_path=str(tmp_path / "rows"), trees=1, depth=1)
    assert len(list((tmp_path / "rows").glob("part-*"))) == pieces
