"""Table sinks that replace a table whole, so a rerun after a stop never leaves a partial table.

A table is a folder of versions::

    <table>/_v/<version>/...   data files of one complete write, with Spark's _SUCCESS marker

A write always goes to a new version folder. Spark's file committer writes ``_SUCCESS`` only
after every task has committed, so a version without it is an interrupted write and readers
skip it. Readers take the newest committed version, so the switch from the old table to the
new one happens at once, and an interrupted rerun leaves the previous table in place.
Older versions are kept; removing them is a retention decision for the table's owner.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSIONS = "_v"


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path``, and the path as a Hadoop ``Path``."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def new_version() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def committed_versions(spark: SparkSession, table: str) -> list[str]:
    """Version folders of ``table`` that hold a complete write, oldest first."""
    fs, root = filesystem(spark, f"{table.rstrip('/')}/{_VERSIONS}")
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        if not status.isDirectory():
            continue
        p = status.getPath()
        if fs.exists(spark._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")):
            out.append(p.getName())
    return sorted(out)


def current_version_path(spark: SparkSession, table: str) -> str | None:
    versions = committed_versions(spark, table)
    if not versions:
        return None
    return f"{table.rstrip('/')}/{_VERSIONS}/{versions[-1]}"


def replace_table(
    df: DataFrame,
    table: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
) -> str:
    """Write ``df`` as a new complete version of ``table`` and return that version's path.

    With ``partition_by`` the rows are rebalanced on those columns first: adaptive execution
    keeps each partition value's rows together where it can, so folders hold few files, and
    splits a value with too many rows over several tasks.
    """
    spark = df.sparkSession
    target = f"{table.rstrip('/')}/{_VERSIONS}/{new_version()}"
    writer_df = df
    if partition_by:
        writer_df = df.hint("rebalance", *partition_by)
    writer = writer_df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
    return target


def read_current(spark: SparkSession, table: str, fmt: str = "parquet") -> DataFrame:
    """Read the newest complete version of ``table``."""
    path = current_version_path(spark, table)
    if path is None:
        raise FileNotFoundError(f"no committed version of table {table}")
    return spark.read.format(fmt).load(path)
