"""Order-line shortfall jobs: cohorts, features, profiles, fences, samples and rank tests.

An order line is one pick attempt; it is *short* when units were not found at pick
(``inf_q > 0``). The models train on one month's ship-from-store lines of one merchandise
group (the *cohort*: June) and are checked on the next month (July).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewatch import runtime
from aislewatch.functions.columns import cut_edges, log_rate
from aislewatch.operators import profile, sampling
from aislewatch.operators.ordering import in_random_order
from aislewatch.operators.outliers import CvGatedCap, IqrCap
from aislewatch.operators.ranktest import kruskal_wallis_two
from aislewatch.sources import sinks
from aislewatch.sources.tables import ORDER_LINE_NUMERIC, read_table

# Cohort parameters: ship-from-store lines of hard goods.
SHIP_FROM_STORE = 3
COHORT_GROUPS = ("HARDLINES",)
TRAIN_MONTH, TEST_MONTH = 6, 7

# Numeric order-line features: every numeric column but the label source and two summaries
# the models must not see.
FEATURES = [c for c in ORDER_LINE_NUMERIC if c not in ("inf_q", "store_fulfill_units", "item_inf_rate")]
DERIVED = ["availableqtywithoutthreshold", "allowance", "release_qty"]

# Bin edges of the receive hour and three stock measures: right-closed, lowest edge included.
BIN_EDGES = {
    "received_hr": (0, 6, 10, 17, 20, 24),
    "allowance": (0, 3.5, 7, 10, 13, 16),
    "availableqty": (0, 2, 4, 6, 8, 10, 15),
    "back_room_quantity": (0, 1, 2, 4, 6, 8, 16, 32, 54, 90, 130, 1167),
}
BINS = [f"{c}_c" for c in BIN_EDGES]

# Model inputs: the numeric shortfall features except the label, its sources and the bins.
MODEL_FEATURES = FEATURES + DERIVED + ["received_hr"]

# Columns floored at zero before fences are fitted.
FLOOR_COLUMNS = [
    "availableqtywithoutthreshold", "sales_1m", "si_inf_rate", "i_3_inf_rate", "i_30_inf_rate",
    "shp_oos_eoh_q", "allowance", "release_qty",
]

# The eight stock columns the segment models embed and cluster.
SEGMENT_COLUMNS = [
    "availableqtywithoutthreshold", "availableqty", "threshold", "back_room_quantity", "allowance",
    "i_30_inf_rate", "i_3_fulfill", "received_hr_c",
]

ID_COLS = ["order_line_id"]


def order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "order_lines")


def cohort(
    lines: DataFrame,
    month: int = TRAIN_MONTH,
    fulfillment_type: int = SHIP_FROM_STORE,
    groups: Sequence[str] = COHORT_GROUPS,
    label: str | None = None,
) -> DataFrame:
    """One month (any year) of one fulfilment type and exact merchandise-group names.

    ``label='short'`` keeps ``inf_q > 0`` lines only, ``label='full'`` the others. The type
    and group predicates reach the Parquet scan.
    """
    out = lines.where(
        (F.col("fulfillment_type_id") == fulfillment_type)
        & F.col("mdse_grp_n").isin(*groups)
        & (F.month("local_attempted_d") == month)
    )
    if label == "short":
        out = out.where(F.col("inf_q") > 0)
    elif label == "full":
        out = out.where(F.col("inf_q") <= 0)
    return out


def shortfall_features(lines: DataFrame) -> DataFrame:
    """Clean lines and derive the label, stock allowance, receive hour and bins, in one projection."""
    filled = {c: F.coalesce(F.col(c), F.lit(0.0)) for c in ORDER_LINE_NUMERIC}
    base = lines.withColumns(filled)
    derived = {
        "availableqtywithoutthreshold": F.col("onhand"),
        "allowance": F.col("onhand") - F.col("shp_req_q"),
        "release_qty": F.col("eoh_q") - F.col("onhand"),
        "inf_flag": F.when(F.col("inf_q") > 0, 1).otherwise(0).cast("int"),
        "inf_rate": F.try_divide(F.col("inf_q"), F.when(F.col("shp_req_q") != 0, F.col("shp_req_q"))),
        "received_hr": F.hour("received_ts").cast("int"),
    }
    out = base.withColumns(derived)
    out = out.withColumns({f"{c}_c": cut_edges(c, edges) for c, edges in BIN_EDGES.items()})
    keep = ["order_line_id", "co_loc_ref_i", "dpci", "fulfillment_type_id", "local_attempted_d", "mdse_grp_n",
            "inf_q", *FEATURES, *DERIVED, "inf_flag", "inf_rate", "received_hr", *BINS]
    return out.select(*keep)


def june_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return shortfall_features(cohort(order_lines(spark, base_dir), TRAIN_MONTH))


def july_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return shortfall_features(cohort(order_lines(spark, base_dir), TEST_MONTH))


def modelling_rows(lines: DataFrame, seed: int = 0) -> DataFrame:
    """The June cohort with its features and log short rate, numbered and returned in random order."""
    rows = shortfall_features(cohort(lines)).withColumn("log_inf_rate", log_rate("inf_rate"))
    return in_random_order(rows, ID_COLS, seed)


# --- Queries ----------------------------------------------------------------------------


def shortfall_cohort_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """June ship-from-store hard-goods lines, columns unchanged."""
    return cohort(order_lines(spark, base_dir))


def shortfall_features_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """All order lines, cleaned, with the label, allowance, receive hour and bins."""
    return shortfall_features(order_lines(spark, base_dir))


def shortfall_modelling_export(spark: SparkSession, base_dir: str, seed: int = 0) -> DataFrame:
    """Write the June cohort for model training, its files and rows in random order."""
    rows = modelling_rows(order_lines(spark, base_dir), seed)
    return spark.read.parquet(sinks.replace_table(rows, runtime.table_path(spark, "shortfall_modelling")))


def shortfall_class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balanced (``n / (k n_c)``) and square-root balanced (``sqrt(n_max / n_c)``) class weights."""
    per = june_features(spark, base_dir).groupBy("inf_flag").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    from pyspark.sql import Window

    w = Window.partitionBy()
    n, k, n_max = F.sum("rows").over(w), F.count(F.lit(1)).over(w), F.max("rows").over(w)
    return per.select(
        "inf_flag", "rows",
        (n / (k * F.col("rows"))).cast("double").alias("balanced_weight"),
        F.sqrt(n_max / F.col("rows")).alias("sqrt_balanced_weight"),
    )


def shortfall_class_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, deviation and their ratio per feature for short lines, full lines and all lines."""
    return profile.class_summary(june_features(spark, base_dir), FEATURES + ["allowance", "release_qty"], "inf_flag")


def shortfall_iqr_fences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact quartiles and upper fence of each order-line feature in the June cohort."""
    return profile.quartile_fences(june_features(spark, base_dir), FEATURES)


def negative_feature_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order-line features holding negative values, with their minimum and negative-row count."""
    return profile.negative_columns(order_lines(spark, base_dir), FEATURES)


def merch_group_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per exact merchandise-group value, largest first."""
    return profile.value_counts(order_lines(spark, base_dir), "mdse_grp_n", "rows")


def shortfall_rate_by_hour_bin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Short lines, lines, rate in percent and deviation of the flag per receive-hour bin."""
    return profile.rate_by_bucket(june_features(spark, base_dir), "received_hr_c", "inf_flag")


def shortfall_share_by_hour_bin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each receive-hour bin's percentage of all short lines."""
    return profile.share_of_total(june_features(spark, base_dir), "received_hr_c", "inf_flag")


def hour_bin_kruskal_wallis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kruskal-Wallis test of receive-hour bins between fully short and fully filled lines."""
    f = june_features(spark, base_dir)
    return kruskal_wallis_two(f, "received_hr_c", F.col("inf_rate") == 1, F.col("inf_rate") == 0)


def equal_width_bins(df: DataFrame, col: str, bins: int, out: str) -> DataFrame:
    """Right-closed equal-width bins over the observed range of ``col`` (the first includes the minimum)."""
    r = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    lo, hi = r["lo"], r["hi"]
    if lo is None:
        return df.withColumn(out, F.lit(None).cast("int"))
    if lo == hi:
        return df.withColumn(out, F.when(F.col(col).isNotNull(), F.lit(0)))
    edges = [lo + i * (hi - lo) / bins for i in range(bins + 1)]
    edges[-1] = hi
    return df.withColumn(out, cut_edges(col, edges))


def shortfall_hour_equal_width_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four equal-width receive-hour bins over the June cohort's observed hours."""
    f = june_features(spark, base_dir).where(F.col("received_hr").isNotNull()).select("order_line_id", "received_hr")
    return equal_width_bins(f, "received_hr", 4, "hour_bin")


IQR_CAP_COLUMNS = ["sales_1m", "sales_year", "units_1m", "units_year", "total_oh", "avg_eoh_30d"]


def shortfall_iqr_cap_next_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit upper fences on June lines and cap July lines with them; nulls stay null."""
    lines = order_lines(spark, base_dir)
    model = IqrCap(IQR_CAP_COLUMNS).fit(cohort(lines, TRAIN_MONTH))
    return model.transform(cohort(lines, TEST_MONTH)).select("order_line_id", *IQR_CAP_COLUMNS)


def cv_gated_caps_model(train: DataFrame) -> CvGatedCap:
    """Fit the floor-then-CV-gated cap treatment on shortfall-feature rows."""
    return CvGatedCap(MODEL_FEATURES, FLOOR_COLUMNS).fit(train)


def shortfall_cv_gated_caps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feature: fence, CV before and after the trial cap, and whether the cap is kept.

    The fitted treatment is saved next to the job's other tables so later months reuse it.
    """
    from aislewatch import runtime

    model = cv_gated_caps_model(june_features(spark, base_dir))
    model.save(spark, runtime.table_path(spark, "shortfall_cv_gated_caps_model"))
    return model.report(spark)


def shortfall_percent_sample(spark: SparkSession, base_dir: str, seed: int = 11) -> DataFrame:
    """An independent 11% sample of June cohort rows; copies are separate trials."""
    return sampling.percent_sample(cohort(order_lines(spark, base_dir)), 0.11, ID_COLS, seed)


def order_line_fixed_sample(spark: SparkSession, base_dir: str, seed: int = 7) -> DataFrame:
    """Exactly ``min(100000, n)`` order lines without replacement."""
    return sampling.fixed_size_sample(order_lines(spark, base_dir), 100_000, ID_COLS, seed)


def order_line_train_test_split(spark: SparkSession, base_dir: str, seed: int = 0) -> DataFrame:
    """Every order line tagged train (probability 0.7) or test, repeatable under any partitioning."""
    return sampling.train_test_split(order_lines(spark, base_dir), 0.7, ID_COLS, seed)


def rebalanced_training_set(june: DataFrame, seed: int = 51) -> DataFrame:
    return sampling.class_rebalance(june, "inf_flag", 0.51, 100_000, ID_COLS, seed)


def shortfall_rebalanced_training_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """About 51% of short June lines and exactly ``min(100000, n0)`` other lines."""
    return rebalanced_training_set(june_features(spark, base_dir))


# --- DuckDB statements that state the exact results of the queries above ------------------

_COHORT_WHERE = "fulfillment_type_id = 3 AND mdse_grp_n IN ('HARDLINES') AND month(local_attempted_d) = {m}"
_FEATURE_SQL = ", ".join(FEATURES)


def _features_sql(where: str) -> str:
    fills = ", ".join(f"coalesce({c}, 0.0) AS {c}" for c in ["inf_q", *FEATURES])

    def bins(c, edges):
        parts = [f"WHEN {c} IS NULL OR {c} < {edges[0]} OR {c} > {edges[-1]} THEN NULL"]
        parts += [f"WHEN {c} <= {e} THEN {i}" for i, e in enumerate(edges[1:])]
        return f"CAST(CASE {' '.join(parts)} END AS INTEGER) AS {c}_c"

    return f"""
SELECT *, {", ".join(bins(c, e) for c, e in BIN_EDGES.items())}
FROM (SELECT order_line_id, co_loc_ref_i, dpci, fulfillment_type_id, local_attempted_d, mdse_grp_n, {fills},
             coalesce(onhand, 0.0) AS availableqtywithoutthreshold,
             coalesce(onhand, 0.0) - coalesce(shp_req_q, 0.0) AS allowance,
             coalesce(eoh_q, 0.0) - coalesce(onhand, 0.0) AS release_qty,
             CAST(CASE WHEN coalesce(inf_q, 0.0) > 0 THEN 1 ELSE 0 END AS INTEGER) AS inf_flag,
             coalesce(inf_q, 0.0) / nullif(coalesce(shp_req_q, 0.0), 0) AS inf_rate,
             CAST(hour(received_ts) AS INTEGER) AS received_hr
      FROM order_lines WHERE {where})
"""


SHORTFALL_FEATURES_SQL = _features_sql("TRUE")
JUNE_FEATURES_SQL = _features_sql(_COHORT_WHERE.format(m=6))

SHORTFALL_COHORT_EXTRACT_SQL = f"SELECT * FROM order_lines WHERE {_COHORT_WHERE.format(m=6)}"

SHORTFALL_CLASS_WEIGHTS_SQL = f"""
WITH c AS (SELECT inf_flag, count(*) AS rows FROM ({JUNE_FEATURES_SQL}) GROUP BY inf_flag)
SELECT inf_flag, CAST(rows AS BIGINT) AS rows,
       CAST(sum(rows) OVER () AS DOUBLE) / (count(*) OVER () * rows) AS balanced_weight,
       sqrt(CAST(max(rows) OVER () AS DOUBLE) / rows) AS sqrt_balanced_weight
FROM c
"""

SHORTFALL_IQR_FENCES_SQL = f"""
SELECT feature, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3,
       quantile_cont(v, 0.75) + 1.5 * (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) AS fence
FROM (SELECT * FROM (SELECT {_FEATURE_SQL} FROM ({JUNE_FEATURES_SQL}))
      UNPIVOT INCLUDE NULLS (v FOR feature IN ({_FEATURE_SQL})))
GROUP BY feature
"""

SHORTFALL_CLASS_SUMMARY_SQL = f"""
SELECT feature,
  avg(CASE WHEN inf_flag = 0 THEN v END) AS mean_0, stddev_samp(CASE WHEN inf_flag = 0 THEN v END) AS std_0,
  stddev_samp(CASE WHEN inf_flag = 0 THEN v END) / nullif(avg(CASE WHEN inf_flag = 0 THEN v END), 0) AS cv_0,
  avg(CASE WHEN inf_flag = 1 THEN v END) AS mean_1, stddev_samp(CASE WHEN inf_flag = 1 THEN v END) AS std_1,
  stddev_samp(CASE WHEN inf_flag = 1 THEN v END) / nullif(avg(CASE WHEN inf_flag = 1 THEN v END), 0) AS cv_1,
  avg(v) AS mean_all, stddev_samp(v) AS std_all, stddev_samp(v) / nullif(avg(v), 0) AS cv_all
FROM (SELECT * FROM (SELECT inf_flag, {_FEATURE_SQL}, allowance, release_qty FROM ({JUNE_FEATURES_SQL}))
      UNPIVOT INCLUDE NULLS (v FOR feature IN ({_FEATURE_SQL}, allowance, release_qty)))
GROUP BY feature
"""

NEGATIVE_FEATURE_COLUMNS_SQL = f"""
SELECT feature, min(v) AS min_value, CAST(count(CASE WHEN v < 0 THEN 1 END) AS BIGINT) AS negative_rows
FROM (SELECT * FROM (SELECT {_FEATURE_SQL} FROM order_lines) UNPIVOT (v FOR feature IN ({_FEATURE_SQL})))
GROUP BY feature HAVING min(v) < 0
"""

MERCH_GROUP_VALUE_COUNTS_SQL = """
SELECT mdse_grp_n, CAST(count(*) AS BIGINT) AS rows FROM order_lines WHERE mdse_grp_n IS NOT NULL
GROUP BY mdse_grp_n ORDER BY rows DESC, mdse_grp_n
"""

SHORTFALL_RATE_BY_HOUR_BIN_SQL = f"""
SELECT received_hr_c, CAST(sum(inf_flag) AS BIGINT) AS positives, CAST(count(*) AS BIGINT) AS total,
       100.0 * sum(inf_flag) / count(*) AS rate_pct, stddev_samp(CAST(inf_flag AS DOUBLE)) AS std
FROM ({JUNE_FEATURES_SQL}) WHERE received_hr_c IS NOT NULL GROUP BY received_hr_c
"""

SHORTFALL_SHARE_BY_HOUR_BIN_SQL = f"""
WITH b AS (SELECT received_hr_c, sum(inf_flag) AS pos FROM ({JUNE_FEATURES_SQL})
           WHERE received_hr_c IS NOT NULL GROUP BY received_hr_c)
SELECT received_hr_c, 100.0 * pos / nullif(sum(pos) OVER (), 0) AS share_pct FROM b
"""

SHORTFALL_HOUR_EQUAL_WIDTH_BINS_SQL = f"""
WITH f AS (SELECT order_line_id, received_hr FROM ({JUNE_FEATURES_SQL}) WHERE received_hr IS NOT NULL),
r AS (SELECT min(received_hr) AS lo, max(received_hr) AS hi FROM f)
SELECT order_line_id, received_hr,
  CAST(CASE WHEN hi = lo THEN 0
            WHEN received_hr <= lo + 1 * (hi - lo) / 4.0 THEN 0
            WHEN received_hr <= lo + 2 * (hi - lo) / 4.0 THEN 1
            WHEN received_hr <= lo + 3 * (hi - lo) / 4.0 THEN 2 ELSE 3 END AS INTEGER) AS hour_bin
FROM f, r
"""

SHORTFALL_IQR_CAP_NEXT_MONTH_SQL = "WITH f AS (SELECT " + ", ".join(
    f"quantile_cont({c}, 0.75) + 1.5 * (quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)) AS f_{c}"
    for c in IQR_CAP_COLUMNS
) + f" FROM order_lines WHERE {_COHORT_WHERE.format(m=6)})\nSELECT order_line_id, " + ", ".join(
    f"CASE WHEN {c} > f_{c} THEN f_{c} ELSE {c} END AS {c}" for c in IQR_CAP_COLUMNS
) + f"\nFROM order_lines, f WHERE {_COHORT_WHERE.format(m=7)}"

# erfc(x) for x >= 0 by the Chebyshev fit of Numerical Recipes (fractional error below 1.2e-7).
_ERFC_SQL = (
    "(1.0 / (1.0 + 0.5 * {x})) * exp(-({x}) * ({x}) - 1.26551223 + (1.0 / (1.0 + 0.5 * {x})) * (1.00002368"
    " + (1.0 / (1.0 + 0.5 * {x})) * (0.37409196 + (1.0 / (1.0 + 0.5 * {x})) * (0.09678418"
    " + (1.0 / (1.0 + 0.5 * {x})) * (-0.18628806 + (1.0 / (1.0 + 0.5 * {x})) * (0.27886807"
    " + (1.0 / (1.0 + 0.5 * {x})) * (-1.13520398 + (1.0 / (1.0 + 0.5 * {x})) * (1.48851587"
    " + (1.0 / (1.0 + 0.5 * {x})) * (-0.82215223 + (1.0 / (1.0 + 0.5 * {x})) * 0.17087277)))))))))"
)

HOUR_BIN_KRUSKAL_WALLIS_SQL = f"""
WITH d AS (SELECT received_hr_c AS v, CASE WHEN inf_rate = 1 THEN 1 ELSE 0 END AS a,
                  CASE WHEN inf_rate = 1 THEN 0 ELSE 1 END AS b
           FROM ({JUNE_FEATURES_SQL}) WHERE received_hr_c IS NOT NULL AND (inf_rate = 1 OR inf_rate = 0)),
c AS (SELECT v, count(*) AS t, sum(a) AS ta, sum(b) AS tb FROM d GROUP BY v),
r AS (SELECT *, coalesce(sum(t) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
              + (t + 1) / 2.0 AS mid FROM c),
s AS (SELECT CAST(sum(t) AS DOUBLE) AS n, sum(ta) AS n_a, sum(tb) AS n_b, sum(ta * mid) AS ra, sum(tb * mid) AS rb,
             sum(CAST(t AS DOUBLE) * t * t - t) AS ties FROM r),
h AS (SELECT CAST(coalesce(n_a, 0) AS BIGINT) AS n_a, CAST(coalesce(n_b, 0) AS BIGINT) AS n_b,
             CASE WHEN n_a > 0 AND n_b > 0 AND 1 - ties / (n * n * n - n) > 0
                  THEN (12.0 / (n * (n + 1)) * (ra * ra / n_a + rb * rb / n_b) - 3 * (n + 1))
                       / (1 - ties / (n * n * n - n)) END AS h_stat FROM s)
SELECT n_a, n_b, h_stat,
       CASE WHEN h_stat IS NOT NULL THEN {_ERFC_SQL.format(x="sqrt(greatest(h_stat, 0) / 2)")} END AS p_value
FROM h
"""
