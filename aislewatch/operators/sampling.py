"""Seeded, repeatable sampling and splitting.

Draws come from a hash of the seed, a salt naming the operation, and the row's identity, not
from ``rand()``, so the same seed gives the same rows however the table is partitioned, and a
sample and a split drawn with different salts do not correlate.

Exact copies of a row are separate trials. They share every column, so each copy is numbered
within its identity (``copy_index``) and the number joins the hash.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COPY = "__copy"
DRAW = "__u"


def number_copies(df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Number the rows that share ``id_cols`` 1..k. Copies are identical, so which gets which
    number does not change the result."""
    w = Window.partitionBy(*id_cols).orderBy(*[F.col(c) for c in id_cols])
    return df.withColumn(COPY, F.row_number().over(w))


def uniform(seed: int, salt: str, *cols: str | Column) -> Column:
    """A uniform draw in [0, 1) from xxhash64 of the seed, a salt and the given columns."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def with_draw(df: DataFrame, id_cols: Sequence[str], seed: int, salt: str, unique: bool = False) -> DataFrame:
    """Attach a per-row uniform draw; ``unique`` skips copy numbering for a key with no repeats."""
    if unique:
        return df.withColumn(DRAW, uniform(seed, salt, *id_cols))
    numbered = number_copies(df, id_cols)
    return numbered.withColumn(DRAW, uniform(seed, salt, *id_cols, COPY)).drop(COPY)


def percent_sample(
    df: DataFrame, fraction: float, id_cols: Sequence[str], seed: int = 0, unique: bool = False,
    salt: str = "sample",
) -> DataFrame:
    """Keep each row independently with probability ``fraction``."""
    return with_draw(df, id_cols, seed, salt, unique).where(F.col(DRAW) < F.lit(float(fraction))).drop(DRAW)


def fixed_size_sample(
    df: DataFrame, n: int, id_cols: Sequence[str], seed: int = 0, unique: bool = False, salt: str = "fixed"
) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, every row equally likely.

    The rows with the ``n`` smallest draws form a uniform sample. Rather than sorting the whole
    table, a threshold a few standard deviations above ``n / rows`` keeps a candidate set of
    about ``n`` rows (checked, and widened if short), and only that set is sorted.
    """
    drawn = with_draw(df, id_cols, seed, salt, unique)
    total = drawn.count()
    if total <= n:
        return drawn.drop(DRAW)
    p = n / total
    threshold = min(1.0, p + 6.0 * math.sqrt(p * (1 - p) / total) + 10.0 / total)
    candidates = drawn.where(F.col(DRAW) < F.lit(threshold))
    if threshold < 1.0 and candidates.count() < n:
        candidates = drawn
    return candidates.orderBy(F.col(DRAW), *[F.col(c) for c in id_cols]).limit(n).drop(DRAW)


def train_test_split(
    df: DataFrame, train: float, id_cols: Sequence[str], seed: int = 0, unique: bool = False,
    salt: str = "split", col: str = "split", labels: tuple[str, str] = ("train", "test"),
) -> DataFrame:
    """Tag every row ``labels[0]`` with probability ``train``, else ``labels[1]``; not stratified."""
    drawn = with_draw(df, id_cols, seed, salt, unique)
    tag = F.when(F.col(DRAW) < F.lit(float(train)), F.lit(labels[0])).otherwise(F.lit(labels[1]))
    return drawn.withColumn(col, tag).drop(DRAW)


def class_rebalance(
    df: DataFrame,
    label: str,
    positive_fraction: float,
    negative_count: int,
    id_cols: Sequence[str],
    seed: int = 0,
    unique: bool = False,
) -> DataFrame:
    """Keep each positive with ``positive_fraction`` and exactly ``min(negative_count, n0)`` negatives."""
    pos = percent_sample(df.where(F.col(label) == 1), positive_fraction, id_cols, seed, unique, salt="rebalance+")
    neg = fixed_size_sample(df.where(F.col(label) == 0), negative_count, id_cols, seed, unique, salt="rebalance-")
    return pos.unionByName(neg)
