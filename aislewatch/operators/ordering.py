"""Global orders of a table without sorting it in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewatch import runtime
from aislewatch.operators.sampling import COPY, number_copies


def with_positions(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Number the rows from 1 in the given order, and return them in that order.

    Rows are range-partitioned and sorted within partitions, so a row's position is its place in
    its partition after the sizes of the partitions before. Only those sizes, one number per partition, meet
    in one task. The order should end with a unique column: rows that are equal in it are
    numbered in any order.
    """
    placed = runtime.cut_lineage(
        df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__row", F.monotonically_increasing_id())
    )
    part = F.shiftright("__row", 33)
    sizes = placed.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__size"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__part", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__before"))
    # One row per partition: broadcast, which leaves the rows where they are.
    joined = placed.withColumn("__part", part).join(F.broadcast(offsets), "__part")
    place = F.col("__row").bitwiseAND(F.lit((1 << 33) - 1))
    return joined.withColumn(name, F.col("__before") + place + 1).drop("__row", "__part", "__before")


def in_random_order(df: DataFrame, id_cols: Sequence[str], seed: int, name: str = "position") -> DataFrame:
    """Number the rows from 1 in a random order that the seed sets, and return them in that order.

    Every order is as likely as any other. The same seed and rows give the same order however the
    table is partitioned; rows that share ``id_cols`` must be copies, and are drawn one by one.
    """
    numbered = number_copies(df, id_cols)
    draw = F.xxhash64(F.lit("random order"), F.lit(int(seed)), *id_cols, COPY)
    return with_positions(numbered, [draw, *[F.col(c) for c in id_cols], F.col(COPY)], name).drop(COPY)
