"""Side-by-side comparisons of shortfall models, to choose one per segment or for the stack."""

from __future__ import annotations

import json
import pickle

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aislewatch import runtime
from aislewatch.models import boosting, kernels
from aislewatch.models import classifiers as C
from aislewatch.operators import metrics, sampling
from aislewatch.plans import ensembles, segments
from aislewatch.plans import shortfall as SF
from aislewatch.sources import sinks

LABEL = "inf_flag"

# The candidates of every segment and their settings; weights are those of full and short lines.
CANDIDATES = {
    "boosted": {"rounds": 300, "depth": 10, "eta": 0.1, "weights": {0: 1.0, 1: 1.5}},
    "boosted_stopped": {"rounds": 1000, "depth": 10, "eta": 0.1, "patience": 50, "weights": {0: 1.0, 1: 3.0}},
    "rbf_svc": {"C": 0.5, "weights": "balanced"},
}


def fit_candidate(rows: boosting.FitRows, name: str) -> dict:
    """Fit one candidate on its train rows (part 0); only ``boosted_stopped`` looks at the validation rows (part 1).

    The latter keeps the iteration with the largest precision-recall area there. With one class to learn from,
    the model is that class.
    """
    settings = dict(CANDIDATES[name])
    weights = settings.pop("weights")
    train, valid = rows.where(rows.part == 0), rows.where(rows.part == 1)
    if len(np.unique(train.y)) < 2:
        return {"constant": int(train.y[0]) if len(train.y) else 0}
    train = train.class_weighted(weights)
    if name == "rbf_svc":
        return kernels.svc_fit(train.X, train.y, train.weight, **settings)
    if name == "boosted_stopped" and len(valid.y):
        settings |= {"valid": (valid.X, valid.y, valid.weight), "loss": kernels.pr_loss}
    return kernels.boost_fit(train.X, train.y, weight=train.weight, bins=64, **settings)


def says_short(model: dict, X: np.ndarray) -> np.ndarray:
    """1 where a candidate's model calls a line short, else 0."""
    if "constant" in model:
        return np.full(len(X), model["constant"])
    margin = kernels.svc_decision if "coef" in model else kernels.boost_margin
    return (margin(model, X) > 0).astype(int)


def predict_candidates(rows: DataFrame, models: dict[tuple[int, str], dict]) -> DataFrame:
    """``segment``, ``split``, the label, and ``model`` and ``prediction`` of every candidate for every row."""
    shared = rows.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf("array<int>")
    def predict(segment: pd.Series, x: pd.Series) -> pd.Series:
        out = np.zeros((len(x), len(CANDIDATES)), dtype=int)
        for s in segment.unique():
            at = (segment == s).to_numpy()
            for j, name in enumerate(CANDIDATES):
                out[at, j] = says_short(shared.value[s, name], np.stack(x[at].to_numpy()))
        return pd.Series(list(out))

    predicted = rows.select("segment", "split", LABEL, predict("segment", boosting.feature_array(SF.MODEL_FEATURES)).alias("p"))
    pairs = [F.struct(F.lit(name).alias("model"), F.col("p")[j].alias("prediction")) for j, name in enumerate(CANDIDATES)]
    return predicted.select("segment", "split", LABEL, F.inline(F.array(*pairs)))


def segment_model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three classifiers in every segment, reported on train, validation and July lines.

    The one with the highest validation F1 of short lines is chosen and saved with its settings.
    """
    path = runtime.table_path(spark, "segment_choice")
    capped, centres = segments.fit_segments(SF.june_features(spark, base_dir), path)
    june = runtime.cut_lineage(sampling.train_test_split(
        capped, 0.7, SF.ID_COLS, seed=33, salt="segment-choice", labels=("train", "validation")))
    july = segments.in_segments(SF.july_features(spark, base_dir), path, centres).withColumn("split", F.lit("july"))

    part = F.when(F.col("split") == "train", 0).otherwise(1)
    numbers = sorted(r[0] for r in june.select("segment").distinct().collect())
    rows = {s: boosting.fit_rows(june.where(F.col("segment") == s), SF.MODEL_FEATURES, LABEL, part) for s in numbers}
    tasks = [(s, name) for s in numbers for name in CANDIDATES]
    models = dict(zip(tasks, boosting.side_by_side(spark, rows, lambda r, t: fit_candidate(r[t[0]], t[1]), tasks)))
    # July may have lines in a segment that June left empty: nothing was learned there.
    models |= {(s, name): {"constant": 0} for s in range(len(centres)) for name in CANDIDATES if s not in rows}

    predicted = predict_candidates(june.unionByName(july), models)
    report = runtime.cut_lineage(metrics.class_metrics(predicted, LABEL, "prediction", by=["segment", "model", "split"]))
    judged = report.groupBy("segment", "model").agg(
        F.coalesce(F.max(F.when((F.col("split") == "validation") & (F.col("class") == 1), F.col("f1"))), F.lit(0.0)).alias("valid_f1")
    )
    best = Window.partitionBy("segment").orderBy(F.desc("valid_f1"), "model")
    chosen = judged.select("segment", "model", (F.row_number().over(best) == 1).alias("chosen"))
    kept = [(r["segment"], r["model"], json.dumps(CANDIDATES[r["model"]], sort_keys=True),
             [float(v) for v in centres[r["segment"]]], bytearray(pickle.dumps(models[r["segment"], r["model"]])))
            for r in chosen.where("chosen").collect()]
    sinks.replace_table(spark.createDataFrame(kept, "segment int, model string, settings string, centre array<double>, fitted binary"),
                        f"{path}/models")
    return report.join(chosen, ["segment", "model"]).select(
        F.col("segment").cast("int"), "model", "split", F.col("class").cast("int"), "precision", "recall", "f1", "support", "chosen")


def meta_model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logistic, forest and boosted meta-models of the seven base probabilities, on meta and July rows."""
    meta, july, inputs = ensembles.stacking_rows(spark, base_dir)
    meta, july = runtime.cut_lineage(meta), runtime.cut_lineage(july)
    both = meta.select(LABEL, *inputs).withColumn("split", F.lit("meta")).unionByName(
        july.select(LABEL, *inputs).withColumn("split", F.lit("july")))

    vectors = C.assemble(both, inputs)
    logistic = LogisticRegression(labelCol=LABEL, featuresCol=C.FEATURES_VEC, weightCol=C.WEIGHT, maxIter=200, regParam=1e-4)
    forest = C.random_forest(LABEL, weight=None, trees=500, depth=3)
    scored = {
        "logistic": C.positive_probability(logistic.fit(C.with_weights(C.assemble(meta, inputs), LABEL, {0: 1.0, 1: 2.0})).transform(vectors)),
        "forest": C.positive_probability(forest.fit(C.assemble(meta, inputs)).transform(vectors)),
        "boosted": boosting.fit_boosted(meta, inputs, LABEL, weights={0: 0.8, 1: 2.0}, rounds=1000, depth=3).score(both),
    }
    predicted = None
    for name, rows in scored.items():
        rows = rows.select(F.lit(name).alias("meta_model"), "split", LABEL, F.expr("int(probability > 0.5)").alias("prediction"))
        predicted = rows if predicted is None else predicted.unionByName(rows)
    return metrics.class_metrics(predicted, LABEL, "prediction", by=["meta_model", "split"]).select(
        "meta_model", "split", F.col("class").cast("int"), "precision", "recall", "f1", "support")
