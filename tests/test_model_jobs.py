"""Laws of the model jobs on the smallest table set: coverage, ranges, brute-force agreement,
repeatability and save/reload round trips."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from aislewatch.models import  kernels

LO, HI = 1 / (1 + np.exp(3.2)), 1 / (1 + np.exp(-3.2))


def test_support_vector_classifier_settles_in_few_passes(caplog):
    rng = np.random.default_rng(9)
    X = rng.normal(size=(1500, 6))
    y = (X[:, 0] * X[:, 1] + rng.normal(size=1500) > 0.5).astype(int)  # classes that overlap
    kernels.svc_fit(X, y, max_passes=60)
    assert not caplog.records


def test_solvers_report_their_step_limit(caplog):
    X = np.random.default_rng(1).normal(size=(200, 2))
    y = (X[:, 0] > 0).astype(int)
    kernels.ocsvm_fit(X)
    model = kernels.svc_fit(X, y)
    assert not caplog.records
    assert ((kernels.svc_decision(model, X) > 0) == (y == 1)).mean() > 0.95
    kernels.ocsvm_fit(X, max_iter=2)
    kernels.svc_fit(X, y, max_passes=2)
    assert [r.message.split()[0] for r in caplog.records if "limit" in r.message] == ["one-class", "support"]
