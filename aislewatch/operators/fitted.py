"""Small fitted statistics that are learned on one table and applied unchanged to others.

A fit is one aggregate over the training rows; its result is small (a few numbers per feature,
or per group and feature), so it is held by the model object like a ``pyspark.ml`` model holds
its coefficients, and applied as column expressions. Models save to and load from a Parquet
table through Spark, so they live on the cluster's shared storage.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from aislewatch.sources import sinks


@dataclass
class FittedStats:
    """Named statistics: ``{kind: str, params: {...}, values: {key: {stat: value}}}``."""

    kind: str
    params: dict = field(default_factory=dict)
    values: dict = field(default_factory=dict)

    def save(self, spark: SparkSession, path: str) -> str:
        payload = json.dumps({"kind": self.kind, "params": self.params, "values": self.values}, sort_keys=True)
        df = spark.createDataFrame([(self.kind, payload)], "kind string, payload string")
        return sinks.replace_table(df.coalesce(1), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FittedStats":
        row = sinks.read_current(spark, path).first()
        data = json.loads(row["payload"])
        return cls(kind=data["kind"], params=data["params"], values=data["values"])


def long_to_values(df: DataFrame, key_cols: list[str], stat_cols: list[str]) -> dict:
    """Collect a small long-form statistics table into ``{key: {stat: value}}``.

    The table has one row per feature (or per group and feature), so its size is fixed by the
    schema, not by the data.
    """
    out: dict = {}
    for r in df.collect():
        key = "|".join("" if r[k] is None else str(r[k]) for k in key_cols)
        out[key] = {s: (None if r[s] is None else float(r[s])) for s in stat_cols}
    return out
