"""Week-over-week comparisons against DuckDB statements, also on tables with nulls and repeated keys."""

from __future__ import annotations

import pytest
from table_checks import assert_matches_sql

from aislewatch.plans import snapshots
from aislewatch.streaming import daily

JOBS = [
    (snapshots.placement_peer_feature_drift, snapshots.PLACEMENT_PEER_FEATURE_DRIFT_SQL),
    (snapshots.placement_week_changes, snapshots.PLACEMENT_WEEK_CHANGES_SQL),
    (daily.stockout_store_rate_trend, daily.STOCKOUT_STORE_RATE_TREND_SQL),
]


@pytest.mark.parametrize("tables", ["sf01", "odd_dir"])
@pytest.mark.parametrize("job, sql", JOBS, ids=lambda x: getattr(x, "__name__", ""))
def test_matches_sql(spark, request, tables, job, sql):
    folder = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, folder), sql, folder)
