"""Comparisons of shortfall models per segment and of the stack's meta-models."""

from __future__ import annotations

import json
import pickle

import numpy as np
import pytest
from aislewatch import runtime
from aislewatch.models import kernels
from aislewatch.plans import model_choice, shortfall
from aislewatch.sources import sinks


def _class_counts(rows):
    return {r["inf_flag"]: r["count"] for r in rows.groupBy("inf_flag").count().collect()}


def test_segment_comparison(spark, sf01):
    report = model_choice.segment_model_comparison(spark, sf01).toPandas()
    assert not report.duplicated(["segment", "model", "split", "class"]).any()
    supports = report.pivot_table(index=["segment", "split", "class"], columns="model", values="support")
    assert list(supports.columns) == sorted(model_choice.CANDIDATES)
    assert (supports.nunique(axis=1) == 1).all()
    per_class = supports["boosted"].groupby(["split", "class"]).sum()
    june, july = _class_counts(shortfall.june_features(spark, sf01)), _class_counts(shortfall.july_features(spark, sf01))
    for c in (0, 1):
        assert per_class["train", c] + per_class["validation", c] == june[c]
        assert per_class["july", c] == july[c]

    saved = sinks.read_current(spark, runtime.table_path(spark, "segment_choice/models")).toPandas().set_index("segment")
    for segment, rows in report.groupby("segment"):
        valid = rows[(rows.split == "validation") & (rows["class"] == 1)].sort_values(["f1", "model"], ascending=[False, True])
        assert set(rows.model[rows.chosen]) == {valid.model.iloc[0]} == {saved.model[segment]}
        assert json.loads(saved.settings[segment]).keys() == model_choice.CANDIDATES[saved.model[segment]].keys()
        assert set(model_choice.says_short(pickle.loads(saved.fitted[segment]), np.zeros((3, len(shortfall.MODEL_FEATURES))))) <= {0, 1}


def test_area_under_the_precision_recall_curve():
    rng = np.random.default_rng(4)
    margin, y = rng.integers(0, 9, 200).astype(float), rng.integers(0, 2, 200)
    area, before = 0.0, 0.0
    for t in sorted(set(margin), reverse=True):
        found = margin >= t
        recall = y[found].sum() / y.sum()
        area, before = area + (recall - before) * y[found].mean(), recall
    assert kernels.pr_loss(margin, y, np.ones(200)) == pytest.approx(1 - area)


def test_meta_models_see_the_same_rows(spark, sf01):
    report = model_choice.meta_model_comparison(spark, sf01).toPandas()
    assert len(report) == 12 and set(report.meta_model) == {"logistic", "forest", "boosted"}
    assert (report.groupby(["split", "class"]).support.nunique() == 1).all()
    july = report[(report.split == "july") & (report.meta_model == "forest")].set_index("class").support
    assert july.to_dict() == _class_counts(shortfall.july_features(spark, sf01))
