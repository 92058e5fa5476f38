"""Kruskal-Wallis rank test of two or more groups, computed from per-value counts.

Rows are first reduced to counts per distinct value and group (partial aggregation), so the
rank arithmetic runs over distinct values, not rows: mid-ranks come from a running sum of the
counts in value order (range-bucketed, see :func:`aislewatch.operators.metrics.cumulative_before`),
and the tie correction from the count of each value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewatch.operators.metrics import cumulative_before


def chi2_1df_upper_tail(h: Column) -> Column:
    """Upper tail of chi-square with one degree of freedom: ``erfc(sqrt(h / 2))``.

    ``erfc`` uses the Chebyshev fit of Numerical Recipes (``erfcc``), with fractional error
    below 1.2e-7 everywhere.
    """
    x = F.sqrt(h / F.lit(2.0))
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(0.5) * x)
    coefs = [-1.26551223, 1.00002368, 0.37409196, 0.09678418, -0.18628806,
             0.27886807, -1.13520398, 1.48851587, -0.82215223, 0.17087277]
    poly = F.lit(coefs[-1])
    for a in reversed(coefs[:-1]):
        poly = poly * t + F.lit(a)
    return t * F.exp(-x * x + poly)


def kruskal_wallis_two(df: DataFrame, value: str, in_a: Column, in_b: Column) -> DataFrame:
    """Tie-corrected H and p-value for groups A and B of ``value`` (rows in neither are ignored).

    One row: ``n_a, n_b, h_stat, p_value``; H and p are null when a group is empty or every
    value is equal. Running sums run over distinct values, in range buckets.
    """
    rows = df.where(F.col(value).isNotNull() & (in_a | in_b)).select(
        F.col(value).alias("v"), F.when(in_a, 1).otherwise(0).alias("a"), F.when(in_a, 0).otherwise(1).alias("b")
    )
    counts = rows.groupBy("v").agg(F.count(F.lit(1)).alias("t"), F.sum("a").alias("ta"), F.sum("b").alias("tb"))
    ranked = cumulative_before(counts, [], "v", ["t"]).withColumn(
        "mid", F.col("t_before") + (F.col("t") + F.lit(1.0)) / F.lit(2.0)
    )
    s = ranked.agg(
        F.sum("t").cast("double").alias("N"),
        F.sum("ta").cast("bigint").alias("n_a"),
        F.sum("tb").cast("bigint").alias("n_b"),
        F.sum(F.col("ta") * F.col("mid")).alias("ra"),
        F.sum(F.col("tb") * F.col("mid")).alias("rb"),
        F.sum(F.pow("t", 3) - F.col("t")).alias("ties"),
    )
    n = F.col("N")
    raw = F.lit(12.0) / (n * (n + 1)) * (
        F.col("ra") * F.col("ra") / F.col("n_a") + F.col("rb") * F.col("rb") / F.col("n_b")
    ) - F.lit(3.0) * (n + 1)
    corr = F.lit(1.0) - F.col("ties") / (F.pow(n, 3) - n)
    valid = (F.col("n_a") > 0) & (F.col("n_b") > 0) & (corr > 0)
    h = F.when(valid, raw / corr)
    return s.select(
        F.coalesce(F.col("n_a"), F.lit(0)).cast("bigint").alias("n_a"),
        F.coalesce(F.col("n_b"), F.lit(0)).cast("bigint").alias("n_b"),
        h.alias("h_stat"),
    ).withColumn("p_value", F.when(F.col("h_stat").isNotNull(), chi2_1df_upper_tail(F.greatest(F.col("h_stat"), F.lit(0.0)))))
