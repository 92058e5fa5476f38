"""Stock-out observation jobs: feature profiles, fences, histograms and fitted transforms.

An observation is one store x item on one day, with 15 forecast, stock and receipt features
and a ``target`` of 1 when the item went out of stock. Transforms are fitted on April-May
observations (the training window) and applied unchanged to every month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewatch.operators import profile
from aislewatch.operators.outliers import GroupIqrCap
from aislewatch.operators.scaling import MinMaxScale, QuantileNormal, StandardScale, YeoJohnson
from aislewatch.sources.tables import STOCK_FEATURES, read_table

# Every stock feature except the small integer code is capped.
CAPPED_FEATURES = [c for c in STOCK_FEATURES if c != "Attribute16"]
TRAIN_MONTHS = (4, 5)


def observations(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "stock_observations")


def training_window(df: DataFrame) -> DataFrame:
    """Observations of April and May."""
    return df.where(F.month("obs_d").isin(*TRAIN_MONTHS))


def stock_feature_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of each stock feature."""
    return profile.describe(observations(spark, base_dir), STOCK_FEATURES, (0.25, 0.5, 0.75))


def stock_describe_by_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same profile per out-of-stock class, with upper percentiles up to 0.99."""
    return profile.describe(
        observations(spark, base_dir), STOCK_FEATURES, (0.25, 0.5, 0.75, 0.9, 0.95, 0.99), by=["target"]
    )


def stock_feature_coef_var(spark: SparkSession, base_dir: str) -> DataFrame:
    """100 x population deviation / mean of each stock feature."""
    return profile.coef_var(observations(spark, base_dir), STOCK_FEATURES)


def stock_fences_by_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact quartiles and upper fence of each stock feature per out-of-stock class."""
    return profile.quartile_fences(observations(spark, base_dir), STOCK_FEATURES, by=["target"])


def stock_feature_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten equal-width bin counts of each stock feature."""
    return profile.histogram(observations(spark, base_dir), STOCK_FEATURES, bins=10)


def stock_letter_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Letter-value quantiles of average store sales per out-of-stock class, depth 1 to 5."""
    return profile.letter_values(observations(spark, base_dir), "avg_store_sales", ["target"], depth=5)


def stock_standard_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standardise with April-May means and population deviations."""
    obs = observations(spark, base_dir)
    model = StandardScale(STOCK_FEATURES).fit(training_window(obs))
    return model.transform(obs).select("obs_id", *STOCK_FEATURES)


def stock_minmax_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Map to the range of in-stock April-May rows, without clipping."""
    obs = observations(spark, base_dir)
    model = MinMaxScale(STOCK_FEATURES).fit(training_window(obs).where(F.col("target") == 0))
    return model.transform(obs).select("obs_id", *STOCK_FEATURES)


def stock_caps_by_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cap the 14 continuous features at fences fitted per class on April-May rows, as ``n2_`` copies."""
    obs = observations(spark, base_dir)
    model = GroupIqrCap(CAPPED_FEATURES, "target").fit(training_window(obs))
    capped = model.transform(obs.select("obs_id", "target", *CAPPED_FEATURES), prefix="n2_")
    return capped.select("obs_id", "target", *[f"n2_{c}" for c in CAPPED_FEATURES])


def stock_quantile_normal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Map through 50 April-May quantiles onto the standard normal scale."""
    obs = observations(spark, base_dir)
    model = QuantileNormal(STOCK_FEATURES, 50).fit(training_window(obs))
    return model.transform(obs).select("obs_id", *STOCK_FEATURES)


def stock_yeo_johnson(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yeo-Johnson transform with a maximum-likelihood exponent per feature, then standardised."""
    obs = observations(spark, base_dir)
    model = YeoJohnson(STOCK_FEATURES).fit(obs)
    return model.transform(obs).select("obs_id", *STOCK_FEATURES)


# --- DuckDB statements that state the exact results of the queries above ------------------

_FEATS = ", ".join(STOCK_FEATURES)
_UNPIVOT = f"""
(SELECT * FROM (SELECT obs_id, target, obs_d, {_FEATS} FROM stock_observations)
 UNPIVOT INCLUDE NULLS (v FOR feature IN ({_FEATS})))
"""

STOCK_FEATURE_DESCRIBE_SQL = f"""
SELECT feature, CAST(count(v) AS BIGINT) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM {_UNPIVOT} GROUP BY feature
"""

STOCK_DESCRIBE_BY_TARGET_SQL = f"""
SELECT target, feature, CAST(count(v) AS BIGINT) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
       quantile_cont(v, 0.75) AS p75, quantile_cont(v, 0.9) AS p90, quantile_cont(v, 0.95) AS p95,
       quantile_cont(v, 0.99) AS p99, max(v) AS max
FROM {_UNPIVOT} GROUP BY target, feature
"""

STOCK_FEATURE_COEF_VAR_SQL = f"""
SELECT feature, CAST(count(v) AS BIGINT) AS n, 100.0 * stddev_pop(v) / nullif(avg(v), 0) AS coef_var
FROM {_UNPIVOT} GROUP BY feature
"""

STOCK_FENCES_BY_TARGET_SQL = f"""
SELECT target, feature, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3,
       quantile_cont(v, 0.75) + 1.5 * (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) AS fence
FROM {_UNPIVOT} GROUP BY target, feature
"""

STOCK_FEATURE_HISTOGRAMS_SQL = f"""
WITH u AS (SELECT feature, v FROM {_UNPIVOT}),
r AS (SELECT feature, min(v) AS lo, max(v) AS hi FROM u GROUP BY feature),
b AS (SELECT u.feature,
             CASE WHEN r.hi = r.lo THEN 0
                  ELSE least(CAST(floor((v - r.lo) / ((r.hi - r.lo) / 10.0)) AS INTEGER), 9) END AS bin
      FROM u JOIN r USING (feature) WHERE v IS NOT NULL),
c AS (SELECT feature, bin, count(*) AS n FROM b GROUP BY feature, bin),
g AS (SELECT feature, lo, hi, unnest(range(10)) AS bin FROM r)
SELECT g.feature, CAST(g.bin AS INTEGER) AS bin,
       CASE WHEN hi = lo THEN lo ELSE lo + g.bin * ((hi - lo) / 10.0) END AS lower,
       CASE WHEN hi = lo THEN lo ELSE lo + (g.bin + 1) * ((hi - lo) / 10.0) END AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM g LEFT JOIN c ON g.feature = c.feature AND g.bin = c.bin
"""

STOCK_LETTER_VALUES_SQL = """
WITH q AS (
  SELECT target, count(*) AS n,
         quantile_cont(avg_store_sales, [0.5, 0.25, 0.125, 0.0625, 0.03125]) AS lo,
         quantile_cont(avg_store_sales, [0.5, 0.75, 0.875, 0.9375, 0.96875]) AS hi
  FROM stock_observations WHERE avg_store_sales IS NOT NULL GROUP BY target),
d AS (SELECT target, n, lo, hi, unnest(range(1, 6)) AS depth FROM q)
SELECT target, CAST(depth AS INTEGER) AS depth, CAST(n AS BIGINT) AS n, lo[depth] AS lower, hi[depth] AS upper
FROM d
"""

_FIT = "month(obs_d) IN (4, 5)"

STOCK_STANDARD_SCALE_SQL = "WITH f AS (SELECT " + ", ".join(
    f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in STOCK_FEATURES
) + f" FROM stock_observations WHERE {_FIT})\nSELECT obs_id, " + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS {c}"
    for c in STOCK_FEATURES
) + "\nFROM stock_observations, f"

STOCK_MINMAX_SCALE_SQL = "WITH f AS (SELECT " + ", ".join(
    f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in STOCK_FEATURES
) + f" FROM stock_observations WHERE {_FIT} AND target = 0)\nSELECT obs_id, " + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN hi_{c} = lo_{c} THEN 0.0 ELSE ({c} - lo_{c}) / (hi_{c} - lo_{c}) END AS {c}"
    for c in STOCK_FEATURES
) + "\nFROM stock_observations, f"

STOCK_CAPS_BY_TARGET_SQL = "WITH f AS (SELECT target, " + ", ".join(
    f"quantile_cont({c}, 0.75) + 1.5 * (quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)) AS f_{c}"
    for c in CAPPED_FEATURES
) + f" FROM stock_observations WHERE {_FIT} GROUP BY target)\nSELECT o.obs_id, o.target, " + ", ".join(
    f"CASE WHEN f_{c} IS NOT NULL AND o.{c} > f_{c} THEN f_{c} ELSE o.{c} END AS n2_{c}" for c in CAPPED_FEATURES
) + "\nFROM stock_observations o LEFT JOIN f ON o.target IS NOT DISTINCT FROM f.target"
