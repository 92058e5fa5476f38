"""Feature scalers fitted on training rows and applied as column expressions.

Each fit is one or a few aggregates over all columns at once; the fitted numbers are a handful
per column, so they are held by the model and inlined as literals when applied.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewatch.functions.columns import clip, with_inverse_normal
from aislewatch.operators.fitted import FittedStats


class StandardScale:
    """``(x - mean) / population deviation``; 0 for a constant column; null stays null."""

    def __init__(self, cols: Sequence[str]):
        self.cols = list(cols)
        self.stats: FittedStats | None = None

    def fit(self, df: DataFrame) -> "StandardScale":
        aggs = []
        for c in self.cols:
            aggs += [F.avg(c).alias(f"{c}__m"), F.stddev_pop(c).alias(f"{c}__s")]
        r = df.agg(*aggs).first()
        self.stats = FittedStats("standard", {"cols": self.cols},
                                 {c: {"mean": r[f"{c}__m"], "sd": r[f"{c}__s"]} for c in self.cols})
        return self

    def expr(self, c: str, x: Column | None = None) -> Column:
        x = F.col(c) if x is None else x
        m, s = self.stats.values[c]["mean"], self.stats.values[c]["sd"]
        if m is None:
            return F.lit(None).cast("double")
        if not s:
            return F.when(x.isNotNull(), F.lit(0.0))
        return (x - F.lit(m)) / F.lit(s)

    def transform(self, df: DataFrame, prefix: str = "") -> DataFrame:
        return df.withColumns({prefix + c: self.expr(c) for c in self.cols})


class MinMaxScale:
    """``(x - lo) / (hi - lo)`` over the training range, not clipped; 0 for a constant column."""

    def __init__(self, cols: Sequence[str]):
        self.cols = list(cols)
        self.stats: FittedStats | None = None

    def fit(self, df: DataFrame) -> "MinMaxScale":
        r = df.agg(*[F.min(c).alias(f"{c}__lo") for c in self.cols],
                   *[F.max(c).alias(f"{c}__hi") for c in self.cols]).first()
        self.stats = FittedStats("minmax", {"cols": self.cols},
                                 {c: {"lo": r[f"{c}__lo"], "hi": r[f"{c}__hi"]} for c in self.cols})
        return self

    def expr(self, c: str) -> Column:
        lo, hi = self.stats.values[c]["lo"], self.stats.values[c]["hi"]
        x = F.col(c)
        if lo is None:
            return F.lit(None).cast("double")
        if hi == lo:
            return F.when(x.isNotNull(), F.lit(0.0))
        return (x - F.lit(lo)) / F.lit(hi - lo)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: self.expr(c) for c in self.cols})


def yeo_johnson_sql(x: str, lam: str) -> str:
    """SQL text of the Yeo-Johnson transform of ``x`` for exponent ``lam`` (a column or literal)."""
    return (
        f"CASE WHEN {x} IS NULL THEN NULL WHEN {x} >= 0 THEN "
        f"(CASE WHEN {lam} = 0 THEN log1p({x}) ELSE (pow({x} + 1, {lam}) - 1) / {lam} END) "
        f"ELSE (CASE WHEN {lam} = 2 THEN -log1p(-{x}) ELSE -(pow(1 - {x}, 2 - {lam}) - 1) / (2 - {lam}) END) END"
    )


def yeo_johnson_expr(x: Column | str, lam: float) -> Column:
    """The Yeo-Johnson transform of column ``x`` for a fixed exponent ``lam``."""
    name = x if isinstance(x, str) else None
    if name is None:
        raise TypeError("pass the column name")
    return F.expr(yeo_johnson_sql(f"`{name}`", repr(float(lam)) + "D"))


class YeoJohnson:
    """Yeo-Johnson power transform with a maximum-likelihood exponent per column, then standardised.

    The profile log-likelihood ``-n/2 log var(psi) + (lam - 1) sum sign(x) log1p(|x|)`` is
    evaluated for a grid of exponents: values are unpivoted to ``(feature, x)``, each row is
    paired with its feature's grid, and ``var_pop`` (which merges partial moments stably) is
    aggregated per ``(feature, lam)``. Three passes narrow the grid from steps of 1 over
    [-5, 5] to steps of 0.01 around the best value, which assumes the likelihood is unimodal
    in ``lam``.
    """

    PASSES = ((1.0, 5), (0.1, 10), (0.01, 10))

    def __init__(self, cols: Sequence[str], lo: float = -5.0, hi: float = 5.0):
        self.cols = list(cols)
        self.bounds = (lo, hi)
        self.stats: FittedStats | None = None

    def _loglik(self, long: DataFrame, grids: dict[str, list[float]]) -> dict[str, dict[float, float]]:
        entries = ", ".join(
            f"'{c}', array({', '.join(repr(float(g)) + 'D' for g in grids[c])})" for c in self.cols
        )
        paired = long.withColumn("lam", F.explode(F.expr(f"element_at(map({entries}), feature)")))
        psi = F.expr(yeo_johnson_sql("value", "lam"))
        rows = paired.groupBy("feature", "lam").agg(
            F.count(F.lit(1)).alias("n"),
            F.var_pop(psi).alias("v"),
            F.sum(F.signum("value") * F.log1p(F.abs("value"))).alias("sl"),
        ).collect()
        out: dict[str, dict[float, float]] = {c: {} for c in self.cols}
        for r in rows:
            n, v, sl, lam = r["n"], r["v"], r["sl"], r["lam"]
            if not n or v is None or v <= 0 or math.isinf(v) or math.isnan(v):
                ll = -math.inf
            else:
                ll = -n / 2.0 * math.log(v) + (lam - 1.0) * sl
            out[r["feature"]][lam] = ll
        return out

    def fit(self, df: DataFrame) -> "YeoJohnson":
        from aislewatch.operators.profile import melt

        lo, hi = self.bounds
        long = melt(df, self.cols).where(F.col("value").isNotNull()).cache()
        try:
            best = {c: 0.0 for c in self.cols}
            centre = {c: (lo + hi) / 2.0 for c in self.cols}
            for step, half in self.PASSES:
                grids = {
                    c: sorted({round(min(hi, max(lo, centre[c] + step * k)), 10) for k in range(-half, half + 1)})
                    for c in self.cols
                }
                ll = self._loglik(long, grids)
                for c in self.cols:
                    if ll[c]:
                        best[c] = max(ll[c], key=lambda g: (ll[c][g], -abs(g)))
                centre = dict(best)
            lam_map = ", ".join(f"'{c}', CAST({best[c]!r} AS DOUBLE)" for c in self.cols)
            trans = long.withColumn(
                "t", F.expr(yeo_johnson_sql("value", f"element_at(map({lam_map}), feature)"))
            )
            moments = {
                r["feature"]: (r["m"], r["s"])
                for r in trans.groupBy("feature").agg(F.avg("t").alias("m"), F.stddev_pop("t").alias("s")).collect()
            }
        finally:
            long.unpersist()
        self.stats = FittedStats(
            "yeo_johnson", {"cols": self.cols},
            {c: {"lambda": best[c], "mean": moments.get(c, (None, None))[0], "sd": moments.get(c, (None, None))[1]}
             for c in self.cols},
        )
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        out = {}
        for c in self.cols:
            v = self.stats.values[c]
            if v["mean"] is None:
                out[c] = F.lit(None).cast("double")
            elif not v["sd"]:
                out[c] = F.when(F.col(c).isNotNull(), F.lit(0.0))
            else:
                t = yeo_johnson_sql(f"`{c}`", repr(float(v["lambda"])) + "D")
                out[c] = F.expr(f"(({t}) - {v['mean']!r}) / {v['sd']!r}")
        return df.withColumns(out)


class QuantileNormal:
    """Maps each column through its empirical quantiles onto the standard normal scale.

    Fit: exact quantiles at ``i/(n_quantiles-1)``. Apply: linear interpolation of the level
    between neighbouring knots; a value equal to a repeated knot takes the middle of that
    knot's level range; values beyond the knots take 0 or 1; levels are clipped to
    [1e-7, 1 - 1e-7] and passed through the inverse normal, all as native expressions.
    """

    CLIP = 1e-7

    def __init__(self, cols: Sequence[str], n_quantiles: int = 50):
        self.cols = list(cols)
        self.n = n_quantiles
        self.stats: FittedStats | None = None

    def fit(self, df: DataFrame) -> "QuantileNormal":
        from aislewatch.operators.profile import melt
        from aislewatch.operators.quantiles import exact_quantiles

        probs = [i / (self.n - 1) for i in range(self.n)]
        rows = exact_quantiles(melt(df, self.cols), ["feature"], "value", probs).collect()
        knots = {r["feature"]: list(r["quantiles"]) for r in rows}
        self.stats = FittedStats("quantile_normal", {"cols": self.cols, "n": self.n},
                                 {c: {"knots": knots.get(c)} for c in self.cols})
        return self

    def _knot_array(self, c: str) -> str:
        knots = self.stats.values[c]["knots"]
        return "array(" + ", ".join(f"{float(k)!r}D" for k in knots) + ")"

    def with_levels(self, df: DataFrame) -> DataFrame:
        """Replace each column by its level in [0, 1], interpolated between the fitted knots.

        First projection: ``lt`` and ``le``, the counts of knots below and not above the value.
        Second: a value at or below the lowest knot takes 0, any other at or above the highest 1;
        one equal to knots ``lt .. le-1`` takes the middle of their levels; one between knots
        ``lt-1`` and ``lt`` is interpolated linearly. Levels are clipped to [CLIP, 1 - CLIP].
        """
        fitted = [c for c in self.cols if self.stats.values[c]["knots"] is not None]
        keep = [c for c in df.columns if c not in fitted]
        counted = df.select(
            *df.columns,
            *[F.expr(f"size(filter({self._knot_array(c)}, k -> k < `{c}`))").alias(f"__lt_{c}") for c in fitted],
            *[F.expr(f"size(filter({self._knot_array(c)}, k -> k <= `{c}`))").alias(f"__le_{c}") for c in fitted],
        )
        levels = []
        for c in fitted:
            knots = self.stats.values[c]["knots"]
            n, arr = len(knots), self._knot_array(c)
            x, lt, le = f"`{c}`", f"`__lt_{c}`", f"`__le_{c}`"
            level = (
                f"CASE WHEN {x} IS NULL THEN NULL WHEN {lt} = 0 THEN 0.0D "
                f"WHEN {le} = {n} THEN 1.0D "
                f"WHEN {le} > {lt} THEN ({lt} + {le} - 1) / 2.0D / {n - 1} "
                f"ELSE ({lt} - 1 + ({x} - element_at({arr}, {lt})) / "
                f"(element_at({arr}, {lt} + 1) - element_at({arr}, {lt}))) / {n - 1} END"
            )
            clipped = f"least(greatest({level}, {self.CLIP!r}D), {1 - self.CLIP!r}D)"
            levels.append(F.expr(f"CASE WHEN {x} IS NULL THEN NULL ELSE {clipped} END").alias(c))
        unfitted = [F.lit(None).cast("double").alias(c) for c in self.cols if c not in fitted]
        return counted.select(*keep, *levels, *unfitted).select(*df.columns)

    def transform(self, df: DataFrame) -> DataFrame:
        """Levels, then the inverse normal of the levels, all as native expressions."""
        order = df.columns
        return with_inverse_normal(self.with_levels(df), self.cols).select(*order)

    def save(self, spark, path: str) -> str:
        return self.stats.save(spark, path)

    @classmethod
    def load(cls, spark, path: str) -> "QuantileNormal":
        stats = FittedStats.load(spark, path)
        m = cls(stats.params["cols"], stats.params["n"])
        m.stats = stats
        return m
