"""Profiles of many numeric columns, returned in long form (one row per feature, and group).

Columns are first unpivoted to ``(feature, value)`` rows (a narrow ``Expand``, no shuffle),
then aggregated by feature with a few small aggregate expressions. Aggregates combine
partially on the map side, so only one row per task, group and feature crosses the shuffle,
however long the table; and the plan stays small however wide it is. Quantiles are exact
(``percentile``, linear interpolation at ``q*(n-1)``), as the reports require.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewatch.operators.quantiles import exact_quantiles
from aislewatch.operators.relational import null_safe_join

FEATURE, VALUE = "feature", "value"


def _lit_array(values: Sequence[float]) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def melt(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """``(keep..., feature, value)`` rows, one per input row and column, values as double."""
    cast = df.select(*keep, *[F.col(c).cast("double").alias(c) for c in cols])
    return cast.unpivot(list(keep), list(cols), FEATURE, VALUE)


def describe(
    df: DataFrame,
    cols: Sequence[str],
    percentiles: Sequence[float] = (0.25, 0.5, 0.75),
    by: Sequence[str] = (),
    pct_names: Sequence[str] | None = None,
) -> DataFrame:
    """Count, mean, sample deviation, min, exact percentiles and max of each column (per group)."""
    names = list(pct_names) if pct_names else [f"p{int(round(p * 100))}" for p in percentiles]
    v = F.col(VALUE)
    long = melt(df, cols, by)
    moments = long.groupBy(*by, FEATURE).agg(
        F.count(v).cast("bigint").alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), F.max(v).alias("max"),
    )
    quants = exact_quantiles(long, [*by, FEATURE], VALUE, percentiles, out="_pct").drop("n")
    agg = null_safe_join(moments, quants, [*by, FEATURE])
    return agg.select(
        *by, FEATURE, "count", "mean", "std", "min",
        *[F.col("_pct")[i].alias(n) for i, n in enumerate(names)], "max",
    )


def quartile_fences(df: DataFrame, cols: Sequence[str], k: float = 1.5, by: Sequence[str] = ()) -> DataFrame:
    """Exact q1, q3 and the upper fence ``q3 + k*(q3 - q1)`` of each column (per group)."""
    long = melt(df, cols, by)
    present = long.select(*by, FEATURE).distinct()
    q = null_safe_join(present, exact_quantiles(long, [*by, FEATURE], VALUE, [0.25, 0.75], out="_q").drop("n"),
                       [*by, FEATURE])
    q1, q3 = F.col("_q")[0], F.col("_q")[1]
    return q.select(*by, FEATURE, q1.alias("q1"), q3.alias("q3"), (q3 + F.lit(k) * (q3 - q1)).alias("fence"))


def coef_var(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``100 * population deviation / mean`` and the non-null count of each column."""
    v = F.col(VALUE)
    agg = melt(df, cols).groupBy(FEATURE).agg(
        F.count(v).cast("bigint").alias("n"), F.avg(v).alias("_m"), F.stddev_pop(v).alias("_s")
    )
    return agg.select(
        FEATURE, "n", (F.try_divide(F.col("_s"), F.when(F.col("_m") != 0, F.col("_m"))) * 100.0).alias("coef_var")
    )


def class_summary(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """Mean, sample deviation and deviation/mean of each column for label 0, label 1 and all rows."""
    v, y = F.col(VALUE), F.col(label)
    aggs = []
    for tag, cond in (("0", y == 0), ("1", y == 1), ("all", None)):
        x = v if cond is None else F.when(cond, v)
        aggs += [F.avg(x).alias(f"mean_{tag}"), F.stddev_samp(x).alias(f"std_{tag}")]
    agg = melt(df, cols, [label]).groupBy(FEATURE).agg(*aggs)
    out = [FEATURE]
    for t in ("0", "1", "all"):
        m, s = F.col(f"mean_{t}"), F.col(f"std_{t}")
        out += [m, s, F.try_divide(s, F.when(m != 0, m)).alias(f"cv_{t}")]
    return agg.select(*out)


def negative_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Columns whose minimum is below 0, with that minimum and the count of negative rows."""
    v = F.col(VALUE)
    agg = melt(df, cols).groupBy(FEATURE).agg(
        F.min(v).alias("min_value"), F.count(F.when(v < 0, 1)).cast("bigint").alias("negative_rows")
    )
    return agg.where(F.col("min_value") < 0)


def value_counts(df: DataFrame, col: str, name: str = "rows") -> DataFrame:
    """Frequency of each non-null value, largest first, then by value."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).cast("bigint").alias(name))
        .orderBy(F.col(name).desc(), F.col(col).asc())
    )


def rate_by_bucket(df: DataFrame, bucket: str, flag: str) -> DataFrame:
    """Per non-null bucket: positives, rows, rate in percent, and the flag's sample deviation."""
    return (
        df.where(F.col(bucket).isNotNull())
        .groupBy(bucket)
        .agg(
            F.sum(F.col(flag)).cast("bigint").alias("positives"),
            F.count(F.lit(1)).cast("bigint").alias("total"),
            F.stddev_samp(F.col(flag).cast("double")).alias("std"),
        )
        .select(bucket, "positives", "total",
                (F.lit(100.0) * F.col("positives") / F.col("total")).alias("rate_pct"), "std")
    )


def share_of_total(df: DataFrame, bucket: str, flag: str) -> DataFrame:
    """Each non-null bucket's percentage of all positives.

    The window runs over the aggregate (one row per bucket), never over the input rows.
    """
    from pyspark.sql import Window

    per = df.where(F.col(bucket).isNotNull()).groupBy(bucket).agg(F.sum(F.col(flag)).alias("_pos"))
    total = F.sum("_pos").over(Window.partitionBy())
    return per.select(bucket, (F.lit(100.0) * F.try_divide(F.col("_pos"), F.when(total != 0, total))).alias("share_pct"))


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 10) -> DataFrame:
    """Equal-width counts of each column between its min and max; the max falls in the last bin.

    Pass one fits the ranges (two numbers per column); pass two counts ``(feature, bin)``
    pairs. Every bin is reported, empty ones with 0, from a grid of ``len(cols) * bins`` rows.
    """
    spark = df.sparkSession
    long = melt(df, cols).where(F.col(VALUE).isNotNull())
    ranges = {r[FEATURE]: (r["lo"], r["hi"]) for r in
              long.groupBy(FEATURE).agg(F.min(VALUE).alias("lo"), F.max(VALUE).alias("hi")).collect()}
    grid, lo_map, w_map = [], [], []
    for c in cols:
        lo, hi = ranges.get(c, (None, None))
        width = None if lo is None else (hi - lo) / bins
        for b in range(bins):
            if lo is None:
                grid.append((c, b, None, None))
            elif hi == lo:
                grid.append((c, b, lo, lo))
            else:
                grid.append((c, b, lo + b * width, lo + (b + 1) * width))
        if lo is not None:
            lo_map.append(f"'{c}', CAST({lo!r} AS DOUBLE)")
            w_map.append(f"'{c}', CAST({width!r} AS DOUBLE)")
    if lo_map:
        lo_e = F.expr(f"element_at(map({', '.join(lo_map)}), {FEATURE})")
        w_e = F.expr(f"element_at(map({', '.join(w_map)}), {FEATURE})")
        idx = F.when(w_e == 0, F.lit(0)).otherwise(
            F.least(F.floor((F.col(VALUE) - lo_e) / w_e).cast("int"), F.lit(bins - 1))
        )
        counts = long.groupBy(FEATURE, idx.alias("bin")).agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    else:
        counts = spark.createDataFrame([], "feature string, bin int, count bigint")
    grid_df = spark.createDataFrame(grid, "feature string, bin int, lower double, upper double")
    out = grid_df.join(counts, [FEATURE, "bin"], "left")
    return out.select(FEATURE, "bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))


def letter_values(df: DataFrame, value: str, by: Sequence[str], depth: int = 5) -> DataFrame:
    """Quantiles at ``2^-i`` and ``1 - 2^-i`` for i = 1..depth per group, with the group's count."""
    probs = []
    for i in range(1, depth + 1):
        probs += [2.0 ** -i, 1.0 - 2.0 ** -i]
    agg = exact_quantiles(df, by, value, probs, out="_q").withColumn("n", F.col("n").cast("bigint"))
    structs = [
        F.struct(F.lit(i).alias("depth"), F.col("_q")[2 * (i - 1)].alias("lower"),
                 F.col("_q")[2 * (i - 1) + 1].alias("upper"))
        for i in range(1, depth + 1)
    ]
    return agg.select(*by, "n", F.inline(F.array(*structs))).select(*by, "depth", "n", "lower", "upper")


def box_stats(df: DataFrame, value: str, keys: Sequence[str], k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers at ``k`` IQR, and outlier count per group."""
    v = F.col(value)
    data = df.where(v.isNotNull())
    q = exact_quantiles(data, keys, value, [0.25, 0.5, 0.75], out="_q").select(
        *keys, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    f = q.select(*keys, (F.col("q1") - k * (F.col("q3") - F.col("q1"))).alias("_lo"),
                 (F.col("q3") + k * (F.col("q3") - F.col("q1"))).alias("_hi"))
    tails = null_safe_join(data.select(*keys, value), f, keys, how="inner").groupBy(*keys).agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("upper_whisker"),
        F.count(F.when((v < F.col("_lo")) | (v > F.col("_hi")), 1)).cast("bigint").alias("outliers"),
    )
    return null_safe_join(q, tails, keys)
