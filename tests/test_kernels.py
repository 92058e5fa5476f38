"""Per-group NumPy kernels and the group harness: planted signal, optimality and coverage."""

from __future__ import annotations

import numpy as np
import pandas as pd

from aislewatch.models import kernels as K


def _planted(n=300, d=3, k=15, seed=0):
    rng = np.random.default_rng(seed)
    X = rng.normal(size=(n, d))
    X[:k] += 7.0  # made-up outliers planted for the test
    return X


def test_isolation_forest_finds_planted_outliers():
    X = _planted()
    model = K.iforest_fit(X, seed=42)
    s = K.iforest_raw_scores(model, X)
    assert set(np.argsort(s)[:15]) == set(range(15))
    offset = np.percentile(s, 25)
    assert abs(np.mean(s - offset < 0) - 0.25) < 0.01


def test_one_class_svm_nu_bounds_and_margin():
    X = _planted(200, 2, 10, seed=1)
    m = K.ocsvm_fit(X, nu=0.25, gamma=0.5, tol=1e-6)
    dec = K.ocsvm_decision(m, X)
    assert m["alpha"].sum() == np.float64(0.25 * 200) or abs(m["alpha"].sum() - 50) < 1e-9
    outside = np.mean(dec < -1e-6)
    support = len(m["alpha"]) / 200
    assert outside <= 0.25 + 1e-9 <= support + 1e-9
    free = (m["alpha"] > 1e-9) & (m["alpha"] < 1 - 1e-9)
    if free.any():
        sv_dec = K.ocsvm_decision(m, m["sv"][free])
        assert np.abs(sv_dec).max() < 1e-3
    assert (dec[:10] < 0).all()


def test_booster_learns_planted_signal_and_replays_margins():
    rng = np.random.default_rng(2)
    X = rng.normal(size=(400, 4))
    y = (X[:, 1] > 0.3).astype(float)
    model = K.boost_fit(X, y, rounds=30, depth=3, eta=0.3)
    margin = K.boost_margin(model, X)
    assert np.allclose(margin, model["train_margin"])
    assert np.mean((margin > 0) == (y == 1)) > 0.97


def test_pca_matches_dense_eigendecomposition():
    rng = np.random.default_rng(3)
    Z = rng.normal(size=(100, 4)) @ rng.normal(size=(4, 4))
    vecs, ratios, k = K.pca_fit(Z, 0.97)
    vals = np.sort(np.linalg.eigvalsh(np.cov(Z, rowvar=False)))[::-1]
    assert np.allclose(ratios, vals / vals.sum())
    assert k == int(np.searchsorted(np.cumsum(ratios), 0.97, side="right") + 1)
    const = np.ones((5, 3))
    assert K.pca_fit(const)[2] == 1


def test_forest_nodes_hold_the_points_of_their_children():
    X = np.random.default_rng(5).normal(size=(300, 4)).round(1)
    model = K.iforest_fit(X, n_trees=20, seed=3)
    size, inner = model["size"].reshape(20, -1), model["feat"].reshape(20, -1) >= 0
    assert (size[:, 0] == model["psi"]).all()
    for tree, place in zip(*np.nonzero(inner)):
        children = size[tree, 2 * place + 1 : 2 * place + 3]
        assert children.sum() == size[tree, place] and children.min() > 0
