"""Boosted trees: the kernel, bounded draws, fits side by side, and the jobs built on them."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from aislewatch.models import kernels


def _rows(n=2000, seed=3):
    rng = np.random.default_rng(seed)
    X = rng.normal(size=(n, 4))
    y = (X[:, 0] * X[:, 1] + 0.3 * rng.normal(size=n) > 0).astype(int)
    return X, y


def test_one_tree_finds_the_best_split_of_all():
    rng = np.random.default_rng(1)
    X, y, w = rng.integers(0, 9, (300, 3)).astype(float), rng.integers(0, 2, 300), rng.uniform(0.5, 2, 300)
    tree = kernels.boost_fit(X, y, rounds=1, depth=1, lam=2.0, min_child_weight=3.0, weight=w)["trees"][0]
    g, h = w * (0.5 - y), w * 0.25
    gains = {}
    for j in range(3):
        for cut in range(9):
            low = X[:, j] <= cut
            if min(h[low].sum(), h[~low].sum()) >= 3.0:
                gains[j, cut] = sum(g[s].sum() ** 2 / (h[s].sum() + 2.0) for s in (low, ~low)) - g.sum() ** 2 / (h.sum() + 2.0)
    assert tree["gain"][0] == pytest.approx(max(gains.values()))
    assert tree["feature"][0] == max(gains, key=gains.get)[0]


def test_validation_keeps_the_trees_up_to_the_least_loss():
    X, y = _rows()
    valid = (X[:500], y[:500], np.ones(500))
    model = kernels.boost_fit(X[500:], y[500:], rounds=500, depth=3, valid=valid, patience=10)
    best = int(np.argmin(model["losses"]))
    assert len(model["trees"]) == best + 1 == len(model["losses"]) - 10
    assert kernels.log_loss(kernels.boost_margin(model, valid[0]), *valid[1:]) == pytest.approx(model["losses"][best])


def test_auc_loss_counts_pairs():
    rng = np.random.default_rng(2)
    margin, y, w = rng.integers(0, 6, 80).astype(float), rng.integers(0, 2, 80), rng.uniform(1, 3, 80)
    pairs = [(a, b) for a in np.flatnonzero(y) for b in np.flatnonzero(1 - y)]
    right = sum(w[a] * w[b] * ((margin[a] > margin[b]) + (margin[a] == margin[b]) / 2) for a, b in pairs)
    assert kernels.auc_loss(margin, y, w) == pytest.approx(1 - right / sum(w[a] * w[b] for a, b in pairs))
    assert kernels.auc_loss(margin, np.ones(80), w) == 1


CALIBRATION_SQL = """
WITH s AS (SELECT *, count(*) OVER () AS n, rank() OVER (ORDER BY p) - 1 AS below FROM scores)
SELECT CAST(1 + floor(10 * below / n) AS INTEGER) AS decile, count(*) AS lines, min(p), max(p), avg(p),
       sum(y) AS short_lines, sum(y) / count(*), avg(p) - sum(y) / count(*)
FROM s GROUP BY decile ORDER BY decile
"""
