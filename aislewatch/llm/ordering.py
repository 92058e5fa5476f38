"""Positions in a global order, without sorting a table in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..runtime import cut_lineage


def with_positions(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add the 0-based position of each row in the given order, as a long column ``name``.

    Rows are range-partitioned and sorted within partitions; a row's position is its place in
    the partition plus the sizes of the partitions before. Only one row per partition is
    summed over in a single task. Rows that are equal in ``order`` keep an arbitrary order, so
    the order should end with a unique column.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = cut_lineage(ranged.withColumn("_row", F.monotonically_increasing_id()))
    part = F.shiftright("_row", 33)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    return (
        placed.withColumn("_part", part)
        .join(offsets, "_part")
        .withColumn(name, F.col("_before") + F.col("_row").bitwiseAND(F.lit((1 << 33) - 1)))
        .drop("_row", "_part", "_before")
    )


def hash_sample(df: DataFrame, key: Column, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, or all if it has fewer, chosen by a hash of ``key``.

    The same keys are drawn however the table is partitioned, and no task gathers the sample.
    """
    share = rows / max(df.count(), 1)
    if share >= 1:
        return df
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 40)) < int(share * (1 << 40)))


def broadcast_if_small(ids: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """Mark a narrow table of ids for broadcast if it has at most ``rows`` rows; a larger one is shuffled.

    Adaptive execution would find out too, but only after it has shuffled the texts on the other side.
    """
    return F.broadcast(ids) if ids.count() <= rows else ids
