"""Exact quantiles from a sketch bracket agree with NumPy's linear interpolation."""

from __future__ import annotations

import numpy as np
import pandas as pd

from aislewatch.operators.quantiles import exact_quantiles

PROBS = [0.0, 0.03125, 0.1, 0.25, 0.5, 0.75, 0.9, 0.96875, 1.0]


def test_small_groups_of_every_size(spark):
    rng = np.random.default_rng(7)
    rows = []
    for size in range(1, 41):
        vals = rng.integers(0, 6, size=size).astype(float) if size % 3 == 0 else rng.normal(size=size)
        rows += [(f"g{size}", float(v)) for v in vals]
    rows += [("nulls", None), ("nulls", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r["quantiles"] for r in exact_quantiles(df, ["g"], "v", PROBS, small_group_rows=0).collect()}
    assert "nulls" not in got
    frame = pd.DataFrame(rows, columns=["g", "v"]).dropna()
    for g, part in frame.groupby("g"):
        assert np.allclose(got[g], np.quantile(part.v.to_numpy(), PROBS), rtol=0, atol=1e-12), g


def test_default_path_matches_too(spark):
    rng = np.random.default_rng(9)
    vals = rng.normal(size=500)
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    assert np.allclose(exact_quantiles(df, [], "v", PROBS).first()["quantiles"], np.quantile(vals, PROBS))


def test_hot_group_with_ties(spark):
    rng = np.random.default_rng(8)
    n = 60_000
    hot = np.where(rng.random(n) < 0.6, 0.0, np.round(rng.lognormal(size=n), 2))
    pdf = pd.DataFrame({"g": ["hot"] * n + ["cold"] * 7, "v": np.r_[hot, np.arange(7.0)]})
    # The hot group takes the sketch-bracket path, the small one the bounded percentile path.
    got = {r["g"]: r["quantiles"] for r in
           exact_quantiles(spark.createDataFrame(pdf), ["g"], "v", PROBS, small_group_rows=1000).collect()}
    assert np.allclose(got["hot"], np.quantile(hot, PROBS), rtol=0, atol=1e-12)
    assert np.allclose(got["cold"], np.quantile(np.arange(7.0), PROBS))
    whole = exact_quantiles(spark.createDataFrame(pdf), [], "v", PROBS, small_group_rows=1000).first()["quantiles"]
    assert np.allclose(whole, np.quantile(pdf.v.to_numpy(), PROBS), rtol=0, atol=1e-12)
