"""The detector's one-pass statistics equal the direct two-pass computation."""

from __future__ import annotations

import os

import pytest

from fuelgauge.operators import features, fraud
from fuelgauge.sources import tables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_one_pass_statistics(spark, data_dir, folder):
    fe = tables.fuel_entries(spark, os.path.join(data_dir, folder))
    means, moments, n = fraud.fit_statistics(fe)
    direct_means = features.fuel_type_mean_prices(fe)
    want = {r["Fuel_Type"]: r["Mean_Price"] for r in direct_means.collect()}
    got = dict(zip(means["Fuel_Type"], means["Mean_Price"]))
    assert set(got) == set(want)
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-12)
    feats = features.anomaly_feature_columns(fe, direct_means)
    direct, count = features.feature_moments(feats, fraud.FEATURES, with_count=True)
    assert n == count
    for (m, s), (dm, ds) in zip(moments, direct):
        assert m == pytest.approx(dm, rel=1e-9, abs=1e-9)
        assert s == pytest.approx(ds, rel=1e-9, abs=1e-9)
