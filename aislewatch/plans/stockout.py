"""Stock-out pseudo-labelling with per-class autoencoders, and a forest on capped features.

The 15 stock features are mapped to a normal scale by their training quantiles. One
autoencoder learns out-of-stock observations, another in-stock ones; an observation the
out-of-stock model reconstructs badly (mean squared error above a threshold) is pseudo-labelled
1. Features are then capped per pseudo-label, and a Gini forest learns the true label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewatch import runtime
from aislewatch.models import autoencoder as AE
from aislewatch.models import classifiers as C
from aislewatch.operators import metrics, sampling
from aislewatch.operators.outliers import GroupIqrCap
from aislewatch.operators.scaling import QuantileNormal
from aislewatch.plans.stock import CAPPED_FEATURES, observations, training_window
from aislewatch.sources.tables import STOCK_FEATURES

# Reconstruction-error thresholds of the out-of-stock and in-stock models.
THRESHOLD_1, THRESHOLD_0 = 15.0, 16.3

# The anomaly network: d tanh, d/2 relu, d/4 relu (codes), d/2 tanh, linear output.
D = len(STOCK_FEATURES)
AE_WIDTHS = [D, D, D // 2, D // 4, D // 2, D]
AE_ACTS = ["tanh", "relu", "relu", "tanh", "linear"]
AE_BOTTLENECK = 3

# Capped features the forest uses.
FOREST_FEATURES = [
    "avg_pt_forecast", "avg_store_sales", "median_pt_forecast", "pop_onorder_14", "pop_sch_receipt_14",
    "prj_rc_boh", "prj_store_boh", "projected_wtdr_minus_unfill_14", "sum_fcst_14",
]


def normal_scaled(obs: DataFrame, fit_rows: DataFrame) -> tuple[QuantileNormal, DataFrame]:
    qn = QuantileNormal(STOCK_FEATURES, 50).fit(fit_rows)
    scaled = qn.transform(obs).withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in STOCK_FEATURES})
    return qn, scaled


def class_autoencoders(train: DataFrame, epochs: int = 30, seed: int = 0) -> dict[int, AE.Autoencoder]:
    models = {}
    for cls in (1, 0):
        rows = train.where(F.col("target") == cls)
        models[cls] = AE.train(rows, STOCK_FEATURES, AE_WIDTHS, AE_ACTS, AE_BOTTLENECK, epochs=epochs,
                               batch=30 if cls == 1 else 256, lr=2e-3, valid_fraction=0.1,
                               id_cols=["obs_id"], seed=seed + cls).model
    return models


def with_errors(scaled: DataFrame, models: dict[int, AE.Autoencoder], keep: list[str]) -> DataFrame:
    e1 = AE.reconstruction_error(scaled, models[1], STOCK_FEATURES, keep, out="err_1")
    e0 = AE.reconstruction_error(scaled, models[0], STOCK_FEATURES, ["obs_id"], out="err_0")
    return e1.join(e0, "obs_id")


def stockout_reconstruction_flags(
    spark: SparkSession, base_dir: str, threshold_1: float = THRESHOLD_1, threshold_0: float = THRESHOLD_0
) -> DataFrame:
    """Reconstruction errors under the out-of-stock and in-stock models, flags and the pseudo-label.

    Both models and the quantile transform are saved together.
    """
    obs = observations(spark, base_dir)
    qn, scaled = normal_scaled(obs, training_window(obs))
    scaled = runtime.cut_lineage(scaled.select("obs_id", "target", "obs_d", *STOCK_FEATURES))
    models = class_autoencoders(training_window(scaled))
    base = runtime.table_path(spark, "stockout_autoencoders")
    for cls, m in models.items():
        AE.save(spark, m, f"{base}/class_{cls}", {"quantiles": qn.stats.values})
    out = with_errors(scaled, models, ["obs_id"])
    return out.select(
        "obs_id", "err_1", "err_0",
        F.when(F.col("err_1") > threshold_1, 1).otherwise(0).alias("anom_1"),
        F.when(F.col("err_0") > threshold_0, 1).otherwise(0).alias("anom_0"),
        F.when(F.col("err_1") > threshold_1, 1).otherwise(0).alias("sudo_target"),
    )


def stockout_pseudo_label_forest(spark: SparkSession, base_dir: str, threshold: float = THRESHOLD_1) -> DataFrame:
    """Pseudo-label with per-class autoencoders, cap per pseudo-label, fit a 30-tree forest to
    the true label; precision, recall, f1 and support per split and class."""
    obs = observations(spark, base_dir)
    window = training_window(obs)
    tagged = sampling.train_test_split(window, 0.7, ["obs_id"], seed=73, salt="stockout", unique=True,
                                       labels=("train", "holdout"))
    later = obs.where(F.month("obs_d") == 6).withColumn("split", F.lit("later"))
    rows = runtime.cut_lineage(tagged.unionByName(later))
    train = rows.where(F.col("split") == "train")
    qn, scaled = normal_scaled(rows, train)
    scaled = runtime.cut_lineage(scaled.select("obs_id", "target", "split", *STOCK_FEATURES))
    models = class_autoencoders(scaled.where(F.col("split") == "train"))
    errs = with_errors(scaled, models, ["obs_id"]).select(
        "obs_id", F.when(F.col("err_1") > threshold, 1).otherwise(0).alias("sudo_target"))
    raw = rows.join(errs, "obs_id")
    caps = GroupIqrCap(CAPPED_FEATURES, "sudo_target").fit(raw.where(F.col("split") == "train"))
    capped = caps.transform(raw, prefix="n2_")
    feats = [f"n2_{c}" for c in FOREST_FEATURES]
    data = C.assemble(capped, feats).select("split", "target", C.FEATURES_VEC).cache()
    try:
        forest = C.random_forest("target", weight=None, trees=30, depth=10, seed=30).fit(
            data.where(F.col("split") == "train"))
        preds = forest.transform(data).select("split", "target", "prediction")
        report = metrics.class_metrics(preds, "target", "prediction", by=["split"])
        report = runtime.cut_lineage(report)
    finally:
        data.unpersist()
    return report.select("split", F.col("class").cast("int"), "precision", "recall", "f1", "support")
