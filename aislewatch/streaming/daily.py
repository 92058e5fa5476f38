"""Daily counters kept by Structured Streaming jobs over the order-line and stock tables.

Each job reads its table as a file stream in any order, aggregates per day and key in update
mode, and upserts the changed keys into a results table from ``foreachBatch``. Update mode
emits the full current value of a key, so an upsert replayed after a failure writes the same
value again. The stream's progress is kept beside the results table, so a restart, also in a new
session, goes on where the last run stopped and neither loses nor double-counts rows.

Repeated order lines are dropped by their line id, whenever they arrive. The job remembers all ids:
a bound on lateness would lose valid lines as soon as one line carries a date far in the future.

Runs of one job take turns, as two streams can't share their progress; jobs of different names keep
counters of their own.
"""

from __future__ import annotations

import hashlib
import threading
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewatch import runtime
from aislewatch.operators.relational import null_safe_join
from aislewatch.sources import sinks
from aislewatch.sources.tables import ORDER_LINES, STOCK_OBSERVATIONS, table_file

_TURNS: defaultdict[str, threading.Lock] = defaultdict(threading.Lock)


def _suffix(path: str) -> str:
    return hashlib.sha1(path.encode()).hexdigest()[:12]


def upsert(batch: DataFrame, table: str, keys: Sequence[str]) -> None:
    """Replace the rows of ``keys`` present in ``batch`` in the (small) results table."""
    spark = batch.sparkSession
    current_path = sinks.current_version_path(spark, table)
    if current_path is None:
        merged = batch
    else:
        current = spark.read.parquet(current_path)
        merged = null_safe_join(current, batch.select(*keys).distinct(), keys, how="left_anti").unionByName(batch)
    sinks.replace_table(merged, table)


def run_daily_counter(
    spark: SparkSession,
    source: str,
    schema,
    name: str,
    prepare,
    keys: Sequence[str],
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Run a counting stream to the end of its available input and return the results table."""
    suffix = _suffix(source)
    table = runtime.table_path(spark, f"{name}_{suffix}")
    progress = f"{table}/_progress"
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    fs, hpath = sinks.filesystem(spark, source)
    if fs.exists(hpath) and not fs.getFileStatus(hpath).isDirectory():
        # A table stored as one file: watch its folder, limited to that file name.
        parent = source.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", parent[1])
        source_dir = parent[0]
    else:
        source_dir = source
    stream = reader.parquet(source_dir)
    counts = prepare(stream)

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        if not batch.isEmpty():
            upsert(batch, table, keys)

    with _TURNS[table]:
        query = (
            counts.writeStream.outputMode("update")
            .option("checkpointLocation", progress)
            .foreachBatch(write_batch)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        path = sinks.current_version_path(spark, table)
    if path is None:
        return prepare_empty(spark, counts)
    return spark.read.parquet(path)


def prepare_empty(spark: SparkSession, counts: DataFrame) -> DataFrame:
    return spark.createDataFrame([], counts.schema)


def shortfall_counts(lines: DataFrame) -> DataFrame:
    """Distinct lines and short lines per attempt date and exact merchandise group."""
    agg = lines.dropDuplicates(["order_line_id"]).groupBy("local_attempted_d", "mdse_grp_n").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(F.col("inf_q") > 0, 1).otherwise(0)).alias("short_lines"),
    )
    return agg.select(
        "local_attempted_d", "mdse_grp_n", F.col("lines").cast("bigint"), F.col("short_lines").cast("bigint"),
        (F.col("short_lines") / F.col("lines")).alias("short_rate"),
    )


def stockout_counts(obs: DataFrame) -> DataFrame:
    """Observations and stock-outs per day and store (store ids compared as text)."""
    agg = obs.groupBy("obs_d", "co_loc_ref_i").agg(
        F.count(F.lit(1)).alias("observations"),
        F.sum(F.when(F.col("target") == 1, 1).otherwise(0)).alias("stockouts"),
    )
    return agg.select(
        "obs_d", "co_loc_ref_i", F.col("observations").cast("bigint"), F.col("stockouts").cast("bigint"),
        (F.col("stockouts") / F.col("observations")).alias("stockout_rate"),
    )


def shortfall_daily_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream order lines; keep distinct lines and short lines per attempt date and group."""
    return run_daily_counter(
        spark, table_file(base_dir, "order_lines"), ORDER_LINES, "shortfall_daily",
        shortfall_counts, ["local_attempted_d", "mdse_grp_n"],
    )


def stockout_daily_stream(spark: SparkSession, base_dir: str, name: str = "stockout_daily") -> DataFrame:
    """Stream stock observations; keep observations and stock-outs per day and store under ``name``."""
    return run_daily_counter(
        spark, table_file(base_dir, "stock_observations"), STOCK_OBSERVATIONS, name,
        stockout_counts, ["obs_d", "co_loc_ref_i"],
    )


SHORTFALL_DAILY_STREAM_SQL = """
WITH d AS (SELECT DISTINCT order_line_id, local_attempted_d, mdse_grp_n, inf_q FROM order_lines)
SELECT local_attempted_d, mdse_grp_n, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(CASE WHEN inf_q > 0 THEN 1 ELSE 0 END) AS BIGINT) AS short_lines,
       sum(CASE WHEN inf_q > 0 THEN 1 ELSE 0 END) / count(*) AS short_rate
FROM d GROUP BY local_attempted_d, mdse_grp_n
"""

STOCKOUT_DAILY_STREAM_SQL = """
SELECT obs_d, co_loc_ref_i, CAST(count(*) AS BIGINT) AS observations,
       CAST(sum(CASE WHEN target = 1 THEN 1 ELSE 0 END) AS BIGINT) AS stockouts,
       sum(CASE WHEN target = 1 THEN 1 ELSE 0 END) / count(*) AS stockout_rate
FROM stock_observations GROUP BY obs_d, co_loc_ref_i
"""


def store_rate_trend(daily: DataFrame) -> DataFrame:
    """Per store: days, totals, and the least-squares slope of the daily stock-out rate per calendar day."""
    day = F.datediff("obs_d", F.lit("2000-01-01")).cast("double")
    slope = F.regr_slope("stockout_rate", day)
    return daily.groupBy("co_loc_ref_i").agg(
        F.count(F.lit(1)).alias("days"), F.sum("observations").alias("observations"), F.sum("stockouts").alias("stockouts"),
        F.when(F.count(F.lit(1)) > 1, F.when(F.abs(slope) < 1e-12, 0.0).otherwise(slope)).alias("slope"),
    )


def stockout_store_rate_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bring the trend's daily stock-out counters up to date and fit each store's trend to them."""
    return store_rate_trend(stockout_daily_stream(spark, base_dir, "stockout_trend_daily"))


STOCKOUT_STORE_RATE_TREND_SQL = """
WITH d AS (SELECT co_loc_ref_i, obs_d, count(*) AS n, count(*) FILTER (target = 1) AS s FROM stock_observations GROUP BY ALL),
t AS (SELECT co_loc_ref_i, count(*) AS days, CAST(sum(n) AS BIGINT) AS observations, CAST(sum(s) AS BIGINT) AS stockouts,
        regr_slope(s / n, date_diff('day', DATE '2000-01-01', obs_d)) AS slope FROM d GROUP BY 1)
SELECT co_loc_ref_i, days, observations, stockouts,
  CASE WHEN days = 1 THEN NULL WHEN abs(slope) < 1e-12 THEN 0 ELSE slope END AS slope FROM t
"""
