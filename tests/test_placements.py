"""Placement jobs against exact DuckDB statements, plus golden cases and laws."""

from __future__ import annotations

import pytest
from table_checks import assert_matches_sql
from aislewatch.sources.tables import SchemaMismatch, read_parquet_checked, SHELF_PLACEMENTS


def test_snapshot_refuses_changed_schema(spark, tmp_path):
    bad = spark.createDataFrame([("0417", 1.0)], "co_loc_ref_i string, atc_value double")
    path = str(tmp_path / "bad.parquet")
    bad.write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_parquet_checked(spark, path, SHELF_PLACEMENTS)


def test_composite_key_null_and_volume_rounding(spark):
    from aislewatch.functions.columns import composite_key, volume_decimal

    df = spark.createDataFrame(
        [("0417", "012-03", "PEG", 12.0, 12.0, 12.0), ("0417", None, "PEG", 1.0, 1.0, None),
         (" 0417", "012-03", "peg", 1.0, 1.0, 0.864)],
        "s string, c string, m string, d double, h double, w double",
    )
    got = df.select(
        composite_key("s", "c", "m").alias("k"), volume_decimal("d", "h", "w").cast("double").alias("v")
    ).collect()
    assert got[0]["k"] == "0417_012-03_PEG" and got[0]["v"] == 1.0
    assert got[1]["k"] is None and got[1]["v"] is None
    assert got[2]["k"] == " 0417_012-03_peg" and got[2]["v"] == 0.001  # 0.0005 rounds half up
