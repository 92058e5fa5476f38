"""Outlier treatment: flooring negatives, upper-fence capping (global, per group, CV-gated)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewatch.operators import profile
from aislewatch.operators.fitted import FittedStats, long_to_values
from aislewatch.operators.relational import null_safe_join


def floor_negatives(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Negative values become 0; nulls stay null."""
    return df.withColumns({c: F.when(F.col(c) < 0, F.lit(0.0)).otherwise(F.col(c)) for c in cols})


def cap_expr(x: Column, fence) -> Column:
    """``min(x, fence)`` that keeps nulls (``least`` would replace a null by the fence)."""
    f = fence if isinstance(fence, Column) else F.lit(fence)
    return F.when(x > f, f).otherwise(x)


class IqrCap:
    """Caps each column at ``q3 + k*(q3 - q1)`` fitted on training rows (exact quartiles)."""

    def __init__(self, cols: Sequence[str], k: float = 1.5):
        self.cols = list(cols)
        self.k = k
        self.stats: FittedStats | None = None

    def fit(self, df: DataFrame) -> "IqrCap":
        fences = profile.quartile_fences(df, self.cols, self.k)
        self.stats = FittedStats("iqr_cap", {"k": self.k, "cols": self.cols},
                                 long_to_values(fences, ["feature"], ["q1", "q3", "fence"]))
        return self

    def fences(self) -> dict[str, float | None]:
        return {c: self.stats.values[c]["fence"] for c in self.cols}

    def transform(self, df: DataFrame, prefix: str = "") -> DataFrame:
        out = {}
        for c, fence in self.fences().items():
            out[prefix + c] = F.col(c) if fence is None else cap_expr(F.col(c), fence)
        return df.withColumns(out)


class GroupIqrCap:
    """Caps each column at fences fitted per group; rows of a group unseen in training stay as they are.

    The fence table has one row per group, and is joined to the rows (broadcast by adaptive
    execution when small).
    """

    def __init__(self, cols: Sequence[str], group: str, k: float = 1.5):
        self.cols = list(cols)
        self.group = group
        self.k = k
        self.fence_table: DataFrame | None = None

    def fit(self, df: DataFrame) -> "GroupIqrCap":
        long = profile.quartile_fences(df, self.cols, self.k, by=[self.group])
        self.fence_table = long.groupBy(self.group).pivot("feature", self.cols).agg(F.first("fence")).select(
            self.group, *[F.col(f"`{c}`").alias(f"__fence_{c}") for c in self.cols]
        )
        return self

    def transform(self, df: DataFrame, prefix: str = "") -> DataFrame:
        joined = null_safe_join(df, self.fence_table, [self.group])
        capped = {}
        for c in self.cols:
            fence = F.col(f"__fence_{c}")
            capped[prefix + c] = F.when(fence.isNull(), F.col(c)).otherwise(cap_expr(F.col(c), fence))
        return joined.withColumns(capped).drop(*[f"__fence_{c}" for c in self.cols])


class CvGatedCap:
    """Floors chosen columns, then keeps an upper-fence cap only where it strictly lowers std/mean.

    One aggregate gives the fences; a second gives, for every column, the moments before and
    after the trial cap, so a cap that changes nothing ties exactly and is not applied.
    """

    def __init__(self, cols: Sequence[str], floor_cols: Sequence[str], k: float = 1.5):
        self.cols = list(cols)
        self.floor_cols = [c for c in floor_cols if c in self.cols]
        self.k = k
        self.stats: FittedStats | None = None

    def _floored(self, df: DataFrame) -> DataFrame:
        return floor_negatives(df, self.floor_cols)

    def fit(self, df: DataFrame) -> "CvGatedCap":
        floored = self._floored(df).select(*self.cols).cache()
        try:
            fences = long_to_values(profile.quartile_fences(floored, self.cols, self.k), ["feature"], ["fence"])
            aggs = []
            for c in self.cols:
                x = F.col(c)
                fence = fences[c]["fence"]
                capped = x if fence is None else cap_expr(x, fence)
                aggs += [
                    F.avg(x).alias(f"{c}__m0"), F.stddev_samp(x).alias(f"{c}__s0"),
                    F.avg(capped).alias(f"{c}__m1"), F.stddev_samp(capped).alias(f"{c}__s1"),
                ]
            row = floored.agg(*aggs).first()
        finally:
            floored.unpersist()
        values = {}
        for c in self.cols:
            m0, s0, m1, s1 = (row[f"{c}__{k}"] for k in ("m0", "s0", "m1", "s1"))
            before = s0 / m0 if (m0 not in (None, 0.0) and s0 is not None) else None
            after = s1 / m1 if (m1 not in (None, 0.0) and s1 is not None) else None
            applied = before is not None and after is not None and after < before
            values[c] = {"fence": fences[c]["fence"], "cv_before": before, "cv_after": after,
                         "applied": 1.0 if applied else 0.0}
        self.stats = FittedStats("cv_gated_cap", {"k": self.k, "cols": self.cols, "floor_cols": self.floor_cols},
                                 values)
        return self

    def report(self, spark) -> DataFrame:
        rows = [
            (c, v["fence"], v["cv_before"], v["cv_after"], bool(v["applied"]))
            for c, v in self.stats.values.items()
        ]
        return spark.createDataFrame(
            rows, "feature string, fence double, cv_before double, cv_after double, applied boolean"
        )

    def transform(self, df: DataFrame) -> DataFrame:
        out = self._floored(df)
        caps = {
            c: cap_expr(F.col(c), v["fence"])
            for c, v in self.stats.values.items()
            if v["applied"] and v["fence"] is not None
        }
        return out.withColumns(caps) if caps else out

    def save(self, spark, path: str) -> str:
        return self.stats.save(spark, path)

    @classmethod
    def load(cls, spark, path: str) -> "CvGatedCap":
        stats = FittedStats.load(spark, path)
        model = cls(stats.params["cols"], stats.params["floor_cols"], stats.params["k"])
        model.stats = stats
        return model
