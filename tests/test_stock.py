"""Stock-observation profiles and transforms against DuckDB and brute-force NumPy versions."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pytest
from table_checks import assert_matches_sql, duckdb_frame
from pyspark.sql import functions as F

from aislewatch.functions.columns import inverse_normal
from aislewatch.operators.scaling import QuantileNormal, YeoJohnson, yeo_johnson_expr
from aislewatch.plans import stock as S
from aislewatch.sources.tables import STOCK_FEATURES

CASES = [
    (S.stock_feature_describe, S.STOCK_FEATURE_DESCRIBE_SQL),
    (S.stock_describe_by_target, S.STOCK_DESCRIBE_BY_TARGET_SQL),
    (S.stock_feature_coef_var, S.STOCK_FEATURE_COEF_VAR_SQL),
    (S.stock_fences_by_target, S.STOCK_FENCES_BY_TARGET_SQL),
    (S.stock_feature_histograms, S.STOCK_FEATURE_HISTOGRAMS_SQL),
    (S.stock_letter_values, S.STOCK_LETTER_VALUES_SQL),
    (S.stock_standard_scale, S.STOCK_STANDARD_SCALE_SQL),
    (S.stock_minmax_scale, S.STOCK_MINMAX_SCALE_SQL),
    (S.stock_caps_by_target, S.STOCK_CAPS_BY_TARGET_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_stock_queries_match_sql(spark, sf01, query, sql):
    assert_matches_sql(query(spark, sf01), sql, sf01)


def test_inverse_normal_matches_python_statistics(spark):
    ps = [1e-7, 1e-4, 0.01, 0.2, 0.425, 0.5, 0.6, 0.9, 0.975, 0.999999]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = [r[0] for r in df.select(inverse_normal("p")).collect()]
    for p, z in zip(ps, got):
        assert z == pytest.approx(NormalDist().inv_cdf(p), rel=1e-9, abs=1e-9)


def _yj(x, lam):
    x = np.asarray(x, dtype=float)
    out = np.empty_like(x)
    pos = x >= 0
    out[pos] = np.log1p(x[pos]) if abs(lam) < 1e-12 else ((x[pos] + 1) ** lam - 1) / lam
    out[~pos] = -np.log1p(-x[~pos]) if abs(lam - 2) < 1e-12 else -((-x[~pos] + 1) ** (2 - lam) - 1) / (2 - lam)
    return out


def _yj_loglik(x, lam):
    t = _yj(x, lam)
    return -len(x) / 2 * math.log(t.var()) + (lam - 1) * np.sum(np.sign(x) * np.log1p(np.abs(x)))


def test_yeo_johnson_exponent_is_the_maximiser(spark):
    rng = np.random.default_rng(3)
    # Skewed values with negatives and a null: a made-up column for the test.
    vals = list(np.round(rng.lognormal(1.0, 0.8, 400) - 1.5, 4)) + [None]
    df = spark.createDataFrame([(float(v) if v is not None else None,) for v in vals], "x double")
    model = YeoJohnson(["x"]).fit(df)
    lam = model.stats.values["x"]["lambda"]
    x = np.array([v for v in vals if v is not None])
    grid = np.linspace(-5, 5, 20001)
    best = grid[np.argmax([_yj_loglik(x, g) for g in grid])]
    assert abs(lam - best) <= 0.01
    out = model.transform(df).toPandas()["x"]
    assert out.isna().sum() == 1
    t = _yj(x, lam)
    np.testing.assert_allclose(out.dropna().to_numpy(), (t - t.mean()) / t.std(), rtol=1e-6, atol=1e-9)


def test_quantile_normal_levels(spark):
    # The lowest knot stands three times: its value still takes level 0, not a middle.
    df = spark.createDataFrame([(v,) for v in [0.0, 0.0, 0.0, 0.0, 0.0, 1.0, 2.0, 3.0, 4.0]], "x double")
    model = QuantileNormal(["x"], n_quantiles=5).fit(df)
    assert model.stats.values["x"]["knots"] == [0.0, 0.0, 0.0, 2.0, 4.0]
    probe = spark.createDataFrame([(v,) for v in [-1.0, 0.0, 1.0, 2.0, 3.0, 4.0, 9.0, None]], "x double")
    levels = [r[0] for r in model.with_levels(probe).collect()]
    assert levels[:7] == pytest.approx([0.0, 0.0, 0.625, 0.75, 0.875, 1.0, 1.0], abs=1e-6)
    assert levels[7] is None
    z = [r[0] for r in model.transform(probe).collect()]
    assert z[0] == pytest.approx(NormalDist().inv_cdf(1e-7))
    assert z[1] == z[0]


def test_quantile_normal_of_repeated_knots(spark):
    def levels(fit, probe):
        model = QuantileNormal(["x"], n_quantiles=50).fit(spark.createDataFrame([(float(v),) for v in fit], "x double"))
        return [r[0] for r in model.transform(spark.createDataFrame([(float(v),) for v in probe], "x double")).collect()]

    rising = [0] * 30 + [9 * (i + 1) / 20 for i in range(20)]
    assert levels(rising, [0, 9]) == pytest.approx([-5.19934, 5.19934], abs=1e-5)
    middle = [0] * 3 + [1] * 94 + [2] * 3
    assert levels(middle, [0, 1, 2]) == pytest.approx([-5.19934, 0, 5.19934], abs=1e-5)
    assert levels([4] * 50, [3, 4, 5]) == pytest.approx([-5.19934, -5.19934, 5.19934], abs=1e-5)


def test_quantile_normal_query_is_monotone(spark, sf001):
    out = S.stock_quantile_normal(spark, sf001).toPandas()
    raw = duckdb_frame("SELECT obs_id, avg_store_sales FROM stock_observations", sf001)
    m = raw.merge(out[["obs_id", "avg_store_sales"]], on="obs_id", suffixes=("", "_z")).dropna()
    m = m.sort_values("avg_store_sales")
    assert (np.diff(m["avg_store_sales_z"].to_numpy()) >= -1e-12).all()
    assert len(out) == len(raw)
