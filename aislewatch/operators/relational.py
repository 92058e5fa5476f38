"""Relational steps: one row per key, and joins in which null keys match."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dedup_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """One row per key: the first under ``order_by``.

    A single hash shuffle on the key; keys are near-unique, so no group is large.
    """
    ordering = [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order_by]
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*ordering)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` where a null key matches a null key, keeping one copy of each key column.

    The right side here is always an aggregate (one row per key), so the join never adds rows.
    Adaptive execution turns it into a broadcast join when the aggregate is small at run time,
    and splits skewed keys otherwise.
    """
    renamed = right.select(
        *[F.col(k).alias(f"__k_{i}") for i, k in enumerate(keys)],
        *[F.col(c) for c in right.columns if c not in keys],
    )
    cond = [left[k].eqNullSafe(renamed[f"__k_{i}"]) for i, k in enumerate(keys)]
    out = left.join(renamed, on=cond, how=how)
    return out.drop(*[f"__k_{i}" for i in range(len(keys))])
