"""Dense autoencoders trained data-parallel on Spark, and applied as Arrow-batched functions.

Training (model averaging, McMahan et al. 2017): the rows are hash-partitioned once into a
fixed number of partitions and cut from their lineage. Each epoch is one Spark job: every
partition starts from the same weights, runs mini-batch Adam steps over its own rows, and
returns its weights with its row count; the weighted mean becomes the next epoch's start. The
same job first measures the loss of the incoming weights on the partition's training and
validation rows, so the loss at the end of every epoch costs no extra pass. The weights with
the lowest validation loss are kept. Only weights (a few thousand numbers) reach the driver.
"""

from __future__ import annotations

import io
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aislewatch import runtime
from aislewatch.operators import sampling
from aislewatch.sources import sinks

ACTIVATIONS = ("relu", "tanh", "linear", "sigmoid")


def _act(name: str, z: np.ndarray) -> np.ndarray:
    if name == "relu":
        return np.maximum(z, 0.0)
    if name == "tanh":
        return np.tanh(z)
    if name == "sigmoid":
        return 1.0 / (1.0 + np.exp(-z))
    return z


def _act_grad(name: str, a: np.ndarray) -> np.ndarray:
    """Derivative of the activation, written in terms of its output ``a``."""
    if name == "relu":
        return (a > 0).astype(float)
    if name == "tanh":
        return 1.0 - a * a
    if name == "sigmoid":
        return a * (1.0 - a)
    return np.ones_like(a)


@dataclass
class Autoencoder:
    """Layer widths (input first, output last), one activation per layer after the input, and
    the index of the bottleneck layer whose activations are the codes."""

    widths: list[int]
    activations: list[str]
    bottleneck: int
    weights: list[np.ndarray] = field(default_factory=list)
    biases: list[np.ndarray] = field(default_factory=list)

    @classmethod
    def init(cls, widths: Sequence[int], activations: Sequence[str], bottleneck: int, seed: int = 0) -> "Autoencoder":
        rng = np.random.default_rng(seed)
        ws, bs = [], []
        for a, b in zip(widths[:-1], widths[1:]):
            limit = np.sqrt(6.0 / (a + b))
            ws.append(rng.uniform(-limit, limit, size=(a, b)))
            bs.append(np.zeros(b))
        return cls(list(widths), list(activations), bottleneck, ws, bs)

    def forward(self, X: np.ndarray) -> list[np.ndarray]:
        outs = [X]
        for W, b, act in zip(self.weights, self.biases, self.activations):
            outs.append(_act(act, outs[-1] @ W + b))
        return outs

    def reconstruct(self, X: np.ndarray) -> np.ndarray:
        return self.forward(X)[-1]

    def encode(self, X: np.ndarray) -> np.ndarray:
        return self.forward(X)[self.bottleneck]

    def row_errors(self, X: np.ndarray) -> np.ndarray:
        """Mean squared reconstruction error of each row."""
        return ((self.reconstruct(X) - X) ** 2).mean(axis=1)

    def gradients(self, X: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray], float]:
        """Gradients of the mean squared error over the batch, and the loss."""
        outs = self.forward(X)
        n = X.shape[0]
        diff = outs[-1] - X
        loss = float((diff ** 2).mean())
        delta = 2.0 * diff / (n * X.shape[1]) * _act_grad(self.activations[-1], outs[-1])
        gw, gb = [None] * len(self.weights), [None] * len(self.weights)
        for layer in range(len(self.weights) - 1, -1, -1):
            gw[layer] = outs[layer].T @ delta
            gb[layer] = delta.sum(axis=0)
            if layer:
                delta = (delta @ self.weights[layer].T) * _act_grad(self.activations[layer - 1], outs[layer])
        return gw, gb, loss

    def to_bytes(self) -> bytes:
        buf = io.BytesIO()
        arrays = {f"w{i}": w for i, w in enumerate(self.weights)} | {f"b{i}": b for i, b in enumerate(self.biases)}
        np.savez(buf, widths=np.array(self.widths), bottleneck=np.array([self.bottleneck]),
                 activations=np.array(self.activations), **arrays)
        return buf.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "Autoencoder":
        z = np.load(io.BytesIO(data), allow_pickle=False)
        n = len(z["widths"]) - 1
        return cls([int(w) for w in z["widths"]], [str(a) for a in z["activations"]], int(z["bottleneck"][0]),
                   [z[f"w{i}"] for i in range(n)], [z[f"b{i}"] for i in range(n)])

    def copy(self) -> "Autoencoder":
        return Autoencoder(list(self.widths), list(self.activations), self.bottleneck,
                           [w.copy() for w in self.weights], [b.copy() for b in self.biases])


def _local_epoch(model: Autoencoder, X: np.ndarray, batch: int, lr: float, seed: int) -> Autoencoder:
    """One pass of mini-batch Adam over a partition's rows, from the shared starting weights."""
    m = model.copy()
    rng = np.random.default_rng(seed)
    order = rng.permutation(X.shape[0])
    params = m.weights + m.biases
    mom = [np.zeros_like(p) for p in params]
    vel = [np.zeros_like(p) for p in params]
    b1, b2, eps = 0.9, 0.999, 1e-7
    step = 0
    for start in range(0, X.shape[0], batch):
        idx = order[start:start + batch]
        gw, gb, _ = m.gradients(X[idx])
        step += 1
        for p, g, mo, ve in zip(params, gw + gb, mom, vel):
            mo *= b1
            mo += (1 - b1) * g
            ve *= b2
            ve += (1 - b2) * g * g
            p -= lr * (mo / (1 - b1 ** step)) / (np.sqrt(ve / (1 - b2 ** step)) + eps)
    return m


@dataclass
class TrainingResult:
    model: Autoencoder
    history: list[tuple[int, float, float]]
    kept_epoch: int


def train(
    df: DataFrame,
    cols: Sequence[str],
    widths: Sequence[int],
    activations: Sequence[str],
    bottleneck: int,
    epochs: int = 20,
    batch: int = 64,
    lr: float = 1e-3,
    valid_fraction: float = 0.1,
    id_cols: Sequence[str] = (),
    partitions: int | None = None,
    rows_per_partition: int = 250_000,
    seed: int = 0,
) -> TrainingResult:
    """Train on the rows of ``df`` (features ``cols``, nulls as 0) with a seeded hash split
    into training and validation rows; returns the kept model and the per-epoch losses."""
    spark = df.sparkSession
    runtime.ship_package(spark)
    feats = df.select(*id_cols, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in cols])
    if id_cols:
        feats = sampling.with_draw(feats, list(id_cols), seed, "ae-valid")
    else:
        feats = feats.withColumn(sampling.DRAW, F.rand(seed))
    feats = feats.withColumn("__valid", F.col(sampling.DRAW) < F.lit(float(valid_fraction))).drop(sampling.DRAW)
    key = F.xxhash64(*[F.col(c) for c in (list(id_cols) or cols)])
    if partitions is None:
        # Enough partitions that each holds a bounded number of rows in its task's memory.
        rows = feats.count()
        partitions = max(spark.sparkContext.defaultParallelism, -(-rows // rows_per_partition), 1)
    data = runtime.cut_lineage(feats.repartition(partitions, key).select(*cols, "__valid"))
    model = Autoencoder.init(widths, activations, bottleneck, seed)
    cols = list(cols)
    out_schema = "kind string, rows long, loss double, blob binary"

    history: list[tuple[int, float, float]] = []
    best = (np.inf, 0, model)
    for epoch in range(epochs + 1):
        blob = model.to_bytes()

        def run(it, blob=blob, epoch=epoch):
            start = Autoencoder.from_bytes(blob)
            frames = [pdf for pdf in it]
            pdf = pd.concat(frames) if frames else pd.DataFrame(columns=cols + ["__valid"])
            X = pdf[cols].to_numpy(dtype=float)
            valid = pdf["__valid"].to_numpy(dtype=bool)
            rows = []
            for kind, mask in (("train", ~valid), ("valid", valid)):
                if mask.any():
                    rows.append((kind, int(mask.sum()), float(start.row_errors(X[mask]).sum()), None))
            if epoch < epochs and (~valid).any():
                part_seed = abs(hash((seed, epoch, len(X)))) % (2 ** 31)
                trained = _local_epoch(start, X[~valid], batch, lr, part_seed)
                rows.append(("weights", int((~valid).sum()), 0.0, trained.to_bytes()))
            yield pd.DataFrame(rows, columns=["kind", "rows", "loss", "blob"])

        parts = data.mapInPandas(run, out_schema).collect()
        losses = {}
        for kind in ("train", "valid"):
            n = sum(r["rows"] for r in parts if r["kind"] == kind)
            losses[kind] = sum(r["loss"] for r in parts if r["kind"] == kind) / n if n else float("nan")
        if epoch > 0:
            history.append((epoch, losses["train"], losses["valid"]))
            score = losses["valid"] if not np.isnan(losses["valid"]) else losses["train"]
            if score < best[0]:
                best = (score, epoch, model.copy())
        shares = [(r["rows"], Autoencoder.from_bytes(r["blob"])) for r in parts if r["kind"] == "weights"]
        if epoch < epochs and shares:
            total = sum(n for n, _ in shares)
            model = model.copy()
            model.weights = [sum(n * m.weights[i] for n, m in shares) / total for i in range(len(model.weights))]
            model.biases = [sum(n * m.biases[i] for n, m in shares) / total for i in range(len(model.biases))]
    return TrainingResult(best[2], history, best[1])


def _apply(df: DataFrame, model: Autoencoder, cols: Sequence[str], keep: Sequence[str], what: str,
           out_cols: Sequence[str]) -> DataFrame:
    """Append encoder codes or reconstruction errors, computed on Arrow batches."""
    runtime.ship_package(df.sparkSession)
    blob = model.to_bytes()
    cols, keep = list(cols), list(keep)
    schema = T.StructType(
        [f for f in df.select(*keep).schema.fields] + [T.StructField(c, T.DoubleType()) for c in out_cols]
    )

    def run(it):
        m = Autoencoder.from_bytes(blob)
        for pdf in it:
            X = pdf[cols].astype(float).fillna(0.0).to_numpy()
            out = pdf[keep].copy()
            vals = m.encode(X) if what == "encode" else m.row_errors(X)[:, None]
            for i, c in enumerate(out_cols):
                out[c] = vals[:, i] if len(X) else []
            yield out

    return df.select(*keep, *[F.col(c).cast("double").alias(c) for c in cols if c not in keep]).mapInPandas(run, schema)


def encode(df: DataFrame, model: Autoencoder, cols: Sequence[str], keep: Sequence[str], prefix: str = "feature_") -> DataFrame:
    width = model.widths[model.bottleneck]
    return _apply(df, model, cols, keep, "encode", [f"{prefix}{i}" for i in range(width)])


def reconstruction_error(df: DataFrame, model: Autoencoder, cols: Sequence[str], keep: Sequence[str],
                         out: str = "error") -> DataFrame:
    return _apply(df, model, cols, keep, "error", [out])


def save(spark: SparkSession, model: Autoencoder, path: str, extra: dict | None = None) -> str:
    """Write the model (and any small fitted statistics as JSON) as a one-row Parquet table."""
    import json

    df = spark.createDataFrame([(model.to_bytes(), json.dumps(extra or {}, sort_keys=True))],
                               "model binary, extra string")
    return sinks.replace_table(df.coalesce(1), path)


def load(spark: SparkSession, path: str) -> tuple[Autoencoder, dict]:
    import json

    row = sinks.read_current(spark, path).first()
    return Autoencoder.from_bytes(bytes(row["model"])), json.loads(row["extra"])
