"""Compare this week's shelf snapshot with the one before, to spot re-planned shelves.

Rows belong to the snapshot of their date, whichever table brings them: late rows of last week
come with this week's file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewatch.functions.columns import composite_key
from aislewatch.plans.placements import PLACEMENT_KEY
from aislewatch.sources.tables import read_table


def both_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys, date and measure of the rows of both tables."""
    names = [*PLACEMENT_KEY, "atc_value"]
    now, before = (read_table(spark, base_dir, t).select(*names) for t in ("shelf_placements", "prior_placements"))
    return now.unionAll(before)


def latest_two(rows: DataFrame) -> DataFrame:
    """The rows of the two latest dates, with ``is_new`` for the later one."""
    dates = [r[0] for r in rows.select("greg_d").distinct().orderBy(F.desc("greg_d")).limit(2).collect()]
    return rows.where(F.col("greg_d").isin(dates)).withColumn("is_new", F.col("greg_d") == F.lit(dates[0] if dates else None))


def _steady(value: Column, least: float = 1e-9) -> Column:
    """Differences that only rounding makes count as none."""
    return F.when(F.abs(value) < least, 0.0).otherwise(value)


def placement_peer_feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change of each store-class group's mean measure and deviation between the two latest snapshots."""
    measured = both_snapshots(spark, base_dir).where("atc_value is not null")
    placements = latest_two(measured).groupBy(*PLACEMENT_KEY, "is_new").agg(F.min("atc_value").alias("atc_value"))
    groups = placements.withColumn("loc_dept_cls", composite_key("co_loc_ref_i", "dept_class")).groupBy("loc_dept_cls")
    parts = []
    for name, rows in (("old", ~F.col("is_new")), ("new", F.col("is_new"))):
        value = F.when(rows, F.col("atc_value"))
        # A deviation of one value isn't defined.
        spread = F.when(F.count(value) > 1, _steady(F.stddev_samp(value)))
        parts += [F.count(value).alias(f"placements_{name}"), F.avg(value).alias(f"mean_{name}"), spread.alias(f"stdev_{name}")]
    change = {c: _steady(F.col(f"{c}_new") - F.col(f"{c}_old")).alias(f"{c}_change") for c in ("mean", "stdev")}
    return groups.agg(*parts).select(
        "loc_dept_cls", "placements_old", "placements_new", "mean_old", "mean_new", change["mean"],
        "stdev_old", "stdev_new", change["stdev"],
    )


def placement_week_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Placements that were added, removed or measured anew between the two latest snapshots."""
    rows = latest_two(both_snapshots(spark, base_dir))
    compared = rows.groupBy("co_loc_ref_i", "dpci", "planogram_id").agg(
        F.max("is_new").alias("in_new"),
        F.max(~F.col("is_new")).alias("in_old"),
        F.min(F.when(~F.col("is_new"), F.col("atc_value"))).alias("atc_old"),
        F.min(F.when(F.col("is_new"), F.col("atc_value"))).alias("atc_new"),
    )
    change = (
        F.when(~F.col("in_old"), "added")
        .when(~F.col("in_new"), "removed")
        .when(~F.col("atc_old").eqNullSafe(F.col("atc_new")), "changed")
    )
    found = compared.withColumn("change", change).where("change is not null")
    return found.select("co_loc_ref_i", "dpci", "planogram_id", "change", "atc_old", "atc_new")


_LATEST_TWO = """
b AS (SELECT {columns} FROM shelf_placements {where} UNION ALL SELECT {columns} FROM prior_placements {where}),
d AS (SELECT max(greg_d) AS new, (SELECT max(greg_d) FROM b WHERE greg_d < (SELECT max(greg_d) FROM b)) AS old FROM b)
"""

PLACEMENT_PEER_FEATURE_DRIFT_SQL = (
    "WITH " + _LATEST_TWO.format(columns=", ".join([*PLACEMENT_KEY, "atc_value"]), where="WHERE atc_value IS NOT NULL") + f""",
p AS (SELECT {", ".join(PLACEMENT_KEY)}, min(atc_value) AS v FROM b GROUP BY ALL),
g AS (SELECT co_loc_ref_i || '_' || dept_class AS loc_dept_cls,
        count(*) FILTER (greg_d = old) AS placements_old, count(*) FILTER (greg_d = new) AS placements_new,
        avg(v) FILTER (greg_d = old) AS mean_old, avg(v) FILTER (greg_d = new) AS mean_new,
        stddev_samp(v) FILTER (greg_d = old) AS so, stddev_samp(v) FILTER (greg_d = new) AS sn
      FROM p, d WHERE greg_d IN (old, new) GROUP BY 1),
h AS (SELECT *, CASE WHEN so < 1e-9 THEN 0 ELSE so END AS stdev_old, CASE WHEN sn < 1e-9 THEN 0 ELSE sn END AS stdev_new FROM g)
SELECT loc_dept_cls, placements_old, placements_new, mean_old, mean_new,
  CASE WHEN abs(mean_new - mean_old) < 1e-9 THEN 0 ELSE mean_new - mean_old END AS mean_change, stdev_old, stdev_new,
  CASE WHEN abs(stdev_new - stdev_old) < 1e-9 THEN 0 ELSE stdev_new - stdev_old END AS stdev_change FROM h
"""
)

PLACEMENT_WEEK_CHANGES_SQL = (
    "WITH " + _LATEST_TWO.format(columns="co_loc_ref_i, dpci, planogram_id, greg_d, atc_value", where="") + """,
s AS (SELECT co_loc_ref_i, dpci, planogram_id, greg_d, min(atc_value) AS v FROM b GROUP BY ALL),
o AS (SELECT s.* FROM s, d WHERE greg_d = old), n AS (SELECT s.* FROM s, d WHERE greg_d = new)
SELECT co_loc_ref_i, dpci, planogram_id,
  CASE WHEN o.greg_d IS NULL THEN 'added' WHEN n.greg_d IS NULL THEN 'removed' ELSE 'changed' END AS change,
  o.v AS atc_old, n.v AS atc_new
FROM o FULL JOIN n USING (co_loc_ref_i, dpci, planogram_id)
WHERE o.greg_d IS NULL OR n.greg_d IS NULL OR o.v IS DISTINCT FROM n.v
"""
)
