"""Exact quantiles (linear interpolation at ``q * (n - 1)``) without holding a whole column in one task.

``percentile`` keeps a count for every distinct value of a group and merges those maps in one
task, which does not scale for a continuous column or a hot group. Groups small enough for a
bounded buffer use it; for larger groups:

1. ``percentile_approx`` (a Greenwald-Khanna sketch with rank error at most ``n / accuracy``)
   gives, for each wanted probability ``p``, a bracket ``[lo, hi]`` at ``p -/+ 3/accuracy``,
   which holds the order statistics that ``p`` interpolates between.
2. The sorted bracket ends cut the value line into points (a value equal to an end) and open
   segments between them. One aggregate per (group, piece) counts its rows and keeps its
   smallest and largest value; only for segments inside a bracket does it also keep the
   sorted values, about ``6 n / accuracy`` of them in all. Equal values at a bracket end are
   only counted, so a heavy tie never becomes a long list.
3. A running count over the pieces of a group (a few hundred rows at most) gives each
   piece's first rank, and the order statistic of rank ``k`` is read from the piece holding it.
   A small group's sketch ranks are exact but whole, so a needed rank can fall just outside a
   bracket; the neighbouring segment's smallest or largest value covers it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislewatch.operators.relational import null_safe_join

ACCURACY = 10_000
ALL = "__all"

# Groups up to this many rows use Spark's exact ``percentile``, whose buffer then holds at most
# this many values; larger groups take the sketch-bracket path.
SMALL_GROUP_ROWS = 100_000


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    out: str = "quantiles",
    accuracy: int = ACCURACY,
    small_group_rows: int = SMALL_GROUP_ROWS,
) -> DataFrame:
    """One row per group of ``keys`` with non-null values: ``n`` and an array of exact quantiles.

    A first aggregate counts each group's rows. Groups of at most ``small_group_rows`` rows
    are finished with ``percentile`` (a bounded buffer per group); larger groups, if any, with
    the sketch-bracket pieces described above.
    """
    user_keys = list(keys)
    keys = user_keys or [ALL]
    probs = [float(p) for p in probs]
    base = df if user_keys else df.withColumn(ALL, F.lit(1))
    data = base.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("__v"))
    # One small action decides whether any group is too large for ``percentile``; callers pass
    # inputs that are cheap to re-read (a scan or a checkpoint).
    sizes = data.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    big_keys = sizes.where(F.col("__n") > small_group_rows).select(*keys)
    has_big = big_keys.limit(1).count() > 0
    small_data = null_safe_join(data, big_keys, keys, how="left_anti") if has_big else data
    small = small_data.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile("__v", F.array(*[F.lit(p) for p in probs])).alias(out),
    )
    result = small
    if has_big:
        big = null_safe_join(data, big_keys, keys, how="left_semi")
        result = small.unionByName(_bracket_quantiles(big, keys, probs, out, accuracy))
    return result if user_keys else result.drop(ALL)


def _bracket_quantiles(data: DataFrame, keys: list[str], probs: list[float], out: str, accuracy: int) -> DataFrame:
    """The sketch-bracket computation for groups too large for ``percentile``; ``data`` has
    ``keys`` and the non-null values in ``__v``."""
    m = len(probs)
    eps = 3.0 / accuracy
    brackets = [max(0.0, p - eps) for p in probs] + [min(1.0, p + eps) for p in probs]

    sketch = data.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__n"),
        F.percentile_approx("__v", F.array(*[F.lit(b) for b in brackets]), accuracy).alias("__br"),
    )
    # Sorted distinct bracket ends, and whether each open segment between two ends lies inside
    # some bracket.
    bounds = sketch.withColumn("__e", F.array_sort(F.array_distinct("__br"))).withColumn(
        "__in",
        F.expr(
            "CASE WHEN size(__e) < 2 THEN CAST(array() AS ARRAY<BOOLEAN>) ELSE "
            "transform(sequence(1, size(__e) - 1), j -> "
            f"exists(sequence(0, {m - 1}), i -> __br[i] <= __e[j - 1] AND __e[j] <= __br[i + {m}])) END"
        ),
    )
    joined = null_safe_join(data, bounds.select(*keys, "__e", "__in"), keys, how="inner")
    lt = F.size(F.filter("__e", lambda e: e < F.col("__v")))
    le = F.size(F.filter("__e", lambda e: e <= F.col("__v")))
    tagged = joined.select(*keys, "__v", "__in", lt.alias("__lt"), le.alias("__le"))
    is_point = F.col("__le") > F.col("__lt")
    inside = (
        (~is_point)
        & (F.col("__lt") >= 1)
        & (F.col("__lt") <= F.size("__in"))
        & F.coalesce(F.element_at("__in", F.greatest(F.col("__lt"), F.lit(1))), F.lit(False))
    )
    pieces = tagged.select(
        *keys, "__v",
        (F.col("__lt") * 2 + F.when(is_point, 1).otherwise(0)).alias("__o"),
        inside.alias("__keep"),
    ).groupBy(*keys, "__o").agg(
        F.count(F.lit(1)).alias("__c"),
        F.min("__v").alias("__min"),
        F.max("__v").alias("__max"),
        F.array_sort(F.collect_list(F.when(F.col("__keep"), F.col("__v")))).alias("__vals"),
    )
    # Each group has at most 2 * (2m) + 1 pieces, so this window is small.
    w = Window.partitionBy(*keys).orderBy("__o").rowsBetween(Window.unboundedPreceding, -1)
    ranked = pieces.withColumn("__before", F.coalesce(F.sum("__c").over(w), F.lit(0)))

    targets = sketch.select(
        *keys, "__n",
        F.posexplode(F.array(*[F.lit(p) for p in probs])).alias("__i", "__p"),
    ).withColumn("__pos", F.col("__p") * (F.col("__n") - 1))
    targets = targets.withColumn("__k", F.explode(F.array(
        F.floor("__pos").cast("long"), F.ceil("__pos").cast("long"))))
    t = targets.alias("t")
    r = ranked.alias("r")
    cond = [F.col(f"t.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys] + [
        F.col("r.__before") <= F.col("t.__k"), F.col("t.__k") < F.col("r.__before") + F.col("r.__c")]
    hit = t.join(r, on=cond, how="left").select(
        *[F.col(f"t.{k}").alias(k) for k in keys], "t.__n", "t.__i", "t.__pos", "t.__k",
        F.when(F.col("r.__o") % 2 == 1, F.col("r.__min"))
        .when(F.size("r.__vals") > 0,
              F.element_at("r.__vals", (F.col("t.__k") - F.col("r.__before") + 1).cast("int")))
        .when(F.col("t.__k") == F.col("r.__before"), F.col("r.__min"))
        .when(F.col("t.__k") == F.col("r.__before") + F.col("r.__c") - 1, F.col("r.__max"))
        .alias("__s"),
    )
    per_prob = hit.groupBy(*keys, "__n", "__i", "__pos").agg(
        F.min("__k").alias("__k0"),
        F.min_by("__s", "__k").alias("__s0"),
        F.max_by("__s", "__k").alias("__s1"),
    ).withColumn("__q", F.col("__s0") + (F.col("__pos") - F.col("__k0")) * (F.col("__s1") - F.col("__s0")))
    return per_prob.groupBy(*keys, "__n").agg(
        F.array_sort(F.collect_list(F.struct("__i", "__q"))).alias("__qs")
    ).select(*keys, F.col("__n").alias("n"), F.transform("__qs", lambda s: s["__q"]).alias(out))


def quantile_row(df: DataFrame, value: str, probs: Sequence[float]) -> list[float | None]:
    """Exact quantiles of one column over the whole frame (a handful of numbers)."""
    row = exact_quantiles(df, [], value, probs).first()
    return list(row["quantiles"]) if row else [None] * len(probs)
