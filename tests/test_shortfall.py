"""Order-line shortfall jobs against DuckDB statements, golden cases and sampling bounds."""

from __future__ import annotations

import math

import numpy as np
import pytest
from table_checks import assert_matches_sql, duckdb_frame
from pyspark.sql import functions as F

from aislewatch.operators import sampling
from aislewatch.operators.outliers import CvGatedCap
from aislewatch.operators.ordering import in_random_order
from aislewatch.operators.ranktest import kruskal_wallis_two
from aislewatch.plans import shortfall as SF
from aislewatch.sources.tables import plain_names, read_table

CASES = [
    (SF.shortfall_cohort_extract, SF.SHORTFALL_COHORT_EXTRACT_SQL),
    (SF.shortfall_features_query, SF.SHORTFALL_FEATURES_SQL),
    (SF.shortfall_class_weights, SF.SHORTFALL_CLASS_WEIGHTS_SQL),
    (SF.shortfall_iqr_fences, SF.SHORTFALL_IQR_FENCES_SQL),
    (SF.shortfall_class_summary, SF.SHORTFALL_CLASS_SUMMARY_SQL),
    (SF.negative_feature_columns, SF.NEGATIVE_FEATURE_COLUMNS_SQL),
    (SF.merch_group_value_counts, SF.MERCH_GROUP_VALUE_COUNTS_SQL),
    (SF.shortfall_rate_by_hour_bin, SF.SHORTFALL_RATE_BY_HOUR_BIN_SQL),
    (SF.shortfall_share_by_hour_bin, SF.SHORTFALL_SHARE_BY_HOUR_BIN_SQL),
    (SF.shortfall_hour_equal_width_bins, SF.SHORTFALL_HOUR_EQUAL_WIDTH_BINS_SQL),
    (SF.shortfall_iqr_cap_next_month, SF.SHORTFALL_IQR_CAP_NEXT_MONTH_SQL),
    (SF.hour_bin_kruskal_wallis, SF.HOUR_BIN_KRUSKAL_WALLIS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_shortfall_queries_match_sql(spark, sf01, query, sql):
    assert_matches_sql(query(spark, sf01), sql, sf01)


def test_kruskal_wallis_golden(spark):
    df = spark.createDataFrame([(1.0, "a"), (1.0, "a"), (2.0, "a"), (2.0, "b"), (3.0, "b"), (3.0, "b")], "v double, g string")
    r = kruskal_wallis_two(df, "v", F.col("g") == "a", F.col("g") == "b").first()
    assert (r.n_a, r.n_b) == (3, 3)
    assert r.h_stat == pytest.approx(3.333333, abs=1e-6)
    assert r.p_value == pytest.approx(0.067889, abs=1e-6)
    same = spark.createDataFrame([(1.0, "a"), (1.0, "b")], "v double, g string")
    r = kruskal_wallis_two(same, "v", F.col("g") == "a", F.col("g") == "b").first()
    assert r.h_stat is None and r.p_value is None


def test_hour_bins_golden(spark):
    df = spark.createDataFrame([(i, i) for i in range(24)], "order_line_id long, received_hr int")
    out = SF.equal_width_bins(df, "received_hr", 4, "hour_bin").orderBy("received_hr").collect()
    assert [r.hour_bin for r in out] == [0] * 6 + [1] * 6 + [2] * 6 + [3] * 6


def test_cv_gate_keeps_sparse_column(spark):
    df = spark.createDataFrame([(0.0,), (0.0,), (0.0,), (0.0,), (9.0,)], "x double")
    m = CvGatedCap(["x"], []).fit(df)
    v = m.stats.values["x"]
    assert v["fence"] == 0.0 and v["applied"] == 0.0
    assert [r.x for r in m.transform(df).collect()] == [0.0, 0.0, 0.0, 0.0, 9.0]


def test_cv_gated_caps_on_cohort(spark, sf01):
    rep = SF.shortfall_cv_gated_caps(spark, sf01).toPandas()
    assert len(rep) == len(SF.MODEL_FEATURES)
    applied = rep[rep.applied]
    assert (applied.cv_after < applied.cv_before).all()


def _cohort_n(sf):
    return duckdb_frame(f"SELECT count(*) AS n FROM order_lines WHERE {SF._COHORT_WHERE.format(m=6)}", sf).n[0]


def test_percent_sample_bounds_and_repeatability(spark, sf01):
    n = _cohort_n(sf01)
    s1 = SF.shortfall_percent_sample(spark, sf01)
    k = s1.count()
    assert abs(k - 0.11 * n) <= 4 * math.sqrt(0.0979 * n)
    a = sorted(map(tuple, s1.select("order_line_id").collect()))
    b = sorted(map(tuple, SF.shortfall_percent_sample(spark, sf01).repartition(7).select("order_line_id").collect()))
    assert a == b
    # Every sampled id exists in the cohort no more often than it occurs there.
    cohort = SF.shortfall_cohort_extract(spark, sf01).groupBy("order_line_id").count()
    taken = s1.groupBy("order_line_id").count().withColumnRenamed("count", "k")
    assert taken.join(cohort, "order_line_id", "left").where(F.col("count").isNull() | (F.col("k") > F.col("count"))).count() == 0


def test_split_is_partition_independent(spark, sf01):
    a = SF.order_line_train_test_split(spark, sf01)
    n = a.count()
    train = a.where(F.col("split") == "train").count()
    assert abs(train - 0.7 * n) <= 4 * math.sqrt(0.21 * n)
    lines = SF.order_lines(spark, sf01).repartition(5)
    b = sampling.train_test_split(lines, 0.7, SF.ID_COLS, 0)
    key = ["order_line_id", "split"]
    assert sorted(map(tuple, a.select(*key).collect())) == sorted(map(tuple, b.select(*key).collect()))


def test_fixed_sample_exact_size(spark, sf01):
    lines = SF.order_lines(spark, sf01)
    s = sampling.fixed_size_sample(lines, 1000, SF.ID_COLS, 3)
    assert s.count() == 1000
    again = sampling.fixed_size_sample(lines.repartition(3), 1000, SF.ID_COLS, 3)
    assert sorted(map(tuple, s.select("order_line_id").collect())) == sorted(
        map(tuple, again.select("order_line_id").collect())
    )
    assert SF.order_line_fixed_sample(spark, sf01).count() == lines.count()


def test_rebalanced_set(spark, sf01):
    june = SF.june_features(spark, sf01)
    n1 = june.where("inf_flag = 1").count()
    n0 = june.where("inf_flag = 0").count()
    out = SF.shortfall_rebalanced_training_set(spark, sf01)
    pos = out.where("inf_flag = 1").count()
    assert out.where("inf_flag = 0").count() == min(100_000, n0)
    assert abs(pos - 0.51 * n1) <= 4 * math.sqrt(0.2499 * n1)
    small = SF.rebalanced_training_set(june, seed=5)
    assert small.where("inf_flag = 0").count() == min(100_000, n0)


def test_modelling_export_is_the_cohort_in_random_order(spark, odd_dir):
    out = SF.shortfall_modelling_export(spark, odd_dir)
    expected = SF.june_features(spark, odd_dir)
    assert out.columns == [*expected.columns, "log_inf_rate", "position"]
    assert out.drop("log_inf_rate", "position").exceptAll(expected).count() == 0
    rows = out.select("position", "order_line_id", "inf_rate", "log_inf_rate").toPandas()
    n = len(rows)
    assert n == expected.count() and sorted(rows.position) == list(range(1, n + 1))
    assert abs(rows.position.rank().corr(rows.order_line_id.rank())) <= 4 / (n - 1) ** 0.5
    positive = rows.inf_rate > 0
    assert np.allclose(rows.log_inf_rate[positive], np.log(rows.inf_rate[positive]))
    assert rows.log_inf_rate[~positive].isna().all()


def test_random_order_depends_on_the_seed_alone(spark, odd_dir):
    raw = read_table(spark, odd_dir, "order_lines")

    def ids(seed=0, partitions=3, order="order_line_id", alias=""):
        lines = raw.orderBy(order).repartition(partitions).toDF(*[alias + c for c in raw.columns])
        rows = SF.modelling_rows(plain_names(lines), seed).select("position", "order_line_id").collect()
        assert [r[0] for r in rows] == list(range(1, len(rows) + 1))
        return [r[1] for r in rows]

    first = ids()
    assert ids(partitions=7, order="dpci", alias="s.") == first
    other = ids(seed=1)
    assert other != first and sorted(other) == sorted(first)


def test_random_order_of_no_rows_and_of_copies(spark):
    rows = spark.createDataFrame([(1,)] * 5, "id long")
    assert [r["position"] for r in in_random_order(rows, ["id"], 3).collect()] == [1, 2, 3, 4, 5]
    assert in_random_order(rows.limit(0), ["id"], 3).count() == 0
