"""Streaming daily counters: exact results, and reruns that neither lose nor double-count."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from table_checks import assert_matches_sql

from aislewatch.streaming import daily


def test_shortfall_stream_matches_sql_and_reruns(spark, sf001):
    out = daily.shortfall_daily_stream(spark, sf001)
    assert_matches_sql(out, daily.SHORTFALL_DAILY_STREAM_SQL, sf001)
    again = daily.shortfall_daily_stream(spark, sf001)
    assert_matches_sql(again, daily.SHORTFALL_DAILY_STREAM_SQL, sf001)


def test_stockout_stream_matches_sql(spark, sf001):
    assert_matches_sql(daily.stockout_daily_stream(spark, sf001), daily.STOCKOUT_DAILY_STREAM_SQL, sf001)


def test_stream_picks_up_new_files_once(spark, sf001, tmp_path):
    """A second file arriving after the first run is added; the first is not counted again."""
    import pandas as pd
    import pyarrow.parquet as pq

    src = tmp_path / "tables"
    (src / "order_lines.parquet").mkdir(parents=True)
    table = pq.read_table(os.path.join(sf001, "order_lines.parquet"))
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), src / "order_lines.parquet" / "part-0.parquet")
    first = daily.shortfall_daily_stream(spark, str(src)).toPandas()
    pq.write_table(table.slice(half), src / "order_lines.parquet" / "part-1.parquet")
    second = daily.shortfall_daily_stream(spark, str(src)).toPandas()
    full = table.to_pandas().drop_duplicates("order_line_id")
    assert second["lines"].sum() == len(full)
    assert first["lines"].sum() <= second["lines"].sum()
    assert isinstance(second, pd.DataFrame)


def test_stream_resumes_with_other_checkpoints_and_keeps_lines_after_future_dates(spark, sf001, tmp_path):
    """The next run has a checkpoint folder of its own, as a new session does, and a line dated 2066 came first."""
    import datetime

    import pyarrow.parquet as pq

    folder = tmp_path / "tables" / "order_lines.parquet"
    folder.mkdir(parents=True)
    table = pq.read_table(os.path.join(sf001, "order_lines.parquet"))
    dates = table["local_attempted_d"].to_pylist()
    dates[0] = datetime.date(2066, 1, 1)
    table = table.set_column(table.schema.get_field_index("local_attempted_d"), "local_attempted_d", [dates])
    table = table.cast(pq.read_schema(os.path.join(sf001, "order_lines.parquet")))
    third = table.num_rows // 3
    before = spark.sparkContext.getCheckpointDir()
    try:
        for i in range(3):
            spark.sparkContext.setCheckpointDir(str(tmp_path / f"checkpoints{i}"))
            pq.write_table(table.slice(i * third, third if i < 2 else None), folder / f"part-{i}.parquet")
            out = daily.shortfall_daily_stream(spark, str(tmp_path / "tables"))
        assert out.agg({"lines": "sum"}).first()[0] == len(set(table["order_line_id"].to_pylist()))
    finally:
        if before:
            spark.sparkContext.setCheckpointDir(before)


def test_runs_started_together_take_turns(spark, tmp_path):
    """Several runs over a new table at the same time: none fails or stops another, and each result is whole."""
    table = str(tmp_path / "stock_observations.parquet")
    observed = "id AS obs_id, string(id % 3) AS co_loc_ref_i, date '2024-05-01' AS obs_d, int(id % 2) AS target"
    rows = spark.range(60).selectExpr(*observed.split(", "))
    spark.createDataFrame([], daily.STOCK_OBSERVATIONS).unionByName(rows, allowMissingColumns=True).write.parquet(table)
    runs = [daily.stockout_daily_stream, daily.stockout_store_rate_trend] * 2
    with ThreadPoolExecutor(4) as pool:
        results = list(pool.map(lambda run: run(spark, str(tmp_path)), runs))
    assert [r.agg({"observations": "sum"}).first()[0] for r in results] == [60] * 4
