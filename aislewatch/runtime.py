"""Session-level helpers: where tables and checkpoints live, and shipping the package to workers."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_SHIPPED: set[int] = set()
_LOCK = threading.Lock()


def warehouse_dir(spark: SparkSession) -> str:
    """Root under which the jobs write their tables: the session's ``spark.sql.warehouse.dir``."""
    root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def table_path(spark: SparkSession, name: str) -> str:
    """Location of one of this package's output tables inside the warehouse."""
    return f"{warehouse_dir(spark)}/aislewatch/{name}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    When the session names none (a local test session), a folder inside the warehouse is
    registered, so that ``DataFrame.checkpoint`` always writes to storage that outlives an
    executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    target = conf_dir or f"{warehouse_dir(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder and return a plan that reads it back.

    Iterative fits call this between rounds so that a lost executor recomputes one round,
    not the whole history.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def ship_package(spark: SparkSession) -> None:
    """Make ``aislewatch`` importable on Python workers (once per session).

    Functions handed to ``applyInPandas``/``mapInPandas`` refer to this package by module
    name, so each worker must be able to import it.
    """
    sc = spark.sparkContext
    key = id(sc._jsc)
    with _LOCK:
        if key in _SHIPPED:
            return
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        staging = tempfile.mkdtemp(prefix="aislewatch-pkg-")
        archive = os.path.join(staging, f"aislewatch-{uuid.uuid4().hex[:8]}.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for root, _dirs, files in os.walk(pkg_dir):
                if "__pycache__" in root:
                    continue
                for name in files:
                    if name.endswith((".py", ".sql")):
                        full = os.path.join(root, name)
                        rel = os.path.relpath(full, os.path.dirname(pkg_dir))
                        zf.write(full, rel)
        sc.addPyFile(archive)
        _SHIPPED.add(key)
