"""Declared schemas of the five retail tables, and a reader that refuses files that differ.

Every job reads its input through :func:`read_table`, so a file with a renamed, missing or
retyped column fails before a single row is processed, and nothing downstream is written.
Only the file footers are read for the check; Parquet column pruning and filter pushdown
still apply to the returned plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, DT, I, L, TS = (
    T.StringType(),
    T.DoubleType(),
    T.DateType(),
    T.IntegerType(),
    T.LongType(),
    T.TimestampType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Columns of the weekly shelf snapshot, in file order.
SHELF_PLACEMENTS = _schema(
    ("co_loc_ref_i", S), ("greg_d", DT), ("placement_set_date", DT), ("dpci", S),
    ("planogram_id", S), ("dept_class", S), ("mdse_dept_ref_i", S), ("mdse_dept_n", S),
    ("mdse_clas_ref_i", S), ("mdse_clas_n", S), ("subclass_id", S), ("subclass_name", S),
    ("item_description", S), ("planogram_description", S), ("planogram_type", S),
    ("fixture_type", S), ("position_merch_style", S), ("display_type", S),
    ("atc_value", D), ("zscore_mean", D), ("zscore_median", D), ("zscore_lt3", D),
    ("planogram_height", D), ("planogram_width", D), ("planogram_depth", D),
    ("fixture_depth", D), ("fixture_height", D), ("fixture_width", D),
    ("position_item_height", D), ("position_item_width", D), ("position_item_depth", D),
    ("position_horizontal_facing", D), ("position_vertical_facing", D),
    ("position_depth_facing", D), ("Position_max_per_facings", D), ("position_capacity", D),
)

# Last week's snapshot: the id, date and text columns, and the measure.
PRIOR_PLACEMENTS = T.StructType(SHELF_PLACEMENTS.fields[:19])

# Columns of the risk job's input: one row per planogram, item and anomaly flag.
ITEM_FLAGS = _schema(
    ("planogram_id", S), ("dpci", S), ("dept_cls", S), ("mdse_dept_ref_i", S),
    ("Blended_score", I), ("store_counts", I),
    ("planogram_height", D), ("planogram_width", D), ("planogram_depth", D),
    ("fixture_depth", D), ("fixture_width", D), ("fixture_height", D),
    ("position_item_height", D), ("position_item_width", D), ("position_item_depth", D),
    ("position_horizontal_facing", D), ("position_vertical_facing", D),
    ("position_depth_facing", D), ("Position_max_per_facings", D), ("position_capacity", D),
    ("plan_item_d_ratio", D), ("fix_item_d_ratio", D),
    ("avg_scaled_iso", D), ("avg_scaled_svm", D), ("main_cause", S),
    ("greg_d", DT), ("placement_set_date", DT),
)

# Numeric feature columns of an order line, in file order (inf_q is the label source).
ORDER_LINE_NUMERIC = [
    "inf_q", "shp_req_q", "onhand", "availableqty", "threshold", "back_room_quantity",
    "boh_q", "eoh_q", "repln_q", "sls_forcast_q", "shp_oos_eoh_q", "retl_a", "weight", "ipi",
    "days_sold_year", "days_sold_1m", "days_sold_7d", "sales_year", "sales_1m", "units_year",
    "units_1m", "units_7d", "days_since_last_sale", "avg_eoh_7d", "avg_eoh_30d", "total_oh",
    "nbr_str", "si_inf_rate", "i_3_inf_rate", "i_30_inf_rate", "s_30_inf_rate",
    "dc_30_inf_rate", "i_3_fulfill", "s_3_fulfill", "any_evnt_exists_7days", "eoh_q_avg_7d",
    "sell_thru_rate_7d", "doh_7d", "store_fulfill_units", "item_inf_rate",
]

ORDER_LINES = _schema(
    ("order_line_id", L), ("co_loc_ref_i", S), ("dpci", S), ("fulfillment_type_id", I),
    ("local_attempted_d", DT), ("mdse_grp_n", S), ("received_ts", TS),
    *[(c, D) for c in ORDER_LINE_NUMERIC],
)

# The 15 stock-out features, in file order.
STOCK_FEATURES = [
    "Attribute16", "avg_pt_forecast", "avg_store_sales", "median_pt_forecast",
    "missed_wtdr_14", "missed_wtdr_sum_fcst", "pop_boh_aftr_dlvry_14",
    "pop_missed_wtdr_iip_14", "pop_onorder_14", "pop_sch_receipt_14", "prj_rc_boh",
    "prj_store_boh", "projected_wtdr_minus_unfill_14", "sum_fcst_14", "store_boh_vs_avgfcst_r",
]

STOCK_OBSERVATIONS = _schema(
    ("obs_id", L), ("co_loc_ref_i", S), ("dpci", S), ("obs_d", DT), ("target", I),
    *[(c, D) for c in STOCK_FEATURES],
)

DECLARED = {
    "shelf_placements": SHELF_PLACEMENTS,
    "prior_placements": PRIOR_PLACEMENTS,
    "item_flags": ITEM_FLAGS,
    "order_lines": ORDER_LINES,
    "stock_observations": STOCK_OBSERVATIONS,
}


class SchemaMismatch(ValueError):
    """A source file's columns or types differ from the declared schema."""


def _type_name(t: T.DataType) -> str:
    # Parquet may carry TIMESTAMP_NTZ for zone-less timestamps; both mean a point in time here.
    if isinstance(t, T.TimestampNTZType):
        return T.TimestampType().simpleString()
    return t.simpleString()


def check_schema(actual: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise :class:`SchemaMismatch` unless names and types match the declaration exactly."""
    got = [(f.name, _type_name(f.dataType)) for f in actual.fields]
    want = [(f.name, _type_name(f.dataType)) for f in declared.fields]
    if got != want:
        missing = [w for w in want if w not in got]
        extra = [g for g in got if g not in want]
        raise SchemaMismatch(
            f"{what}: columns differ from the declared schema; missing or retyped {missing}, "
            f"unexpected {extra}"
        )


def table_file(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def plain_names(df: DataFrame, alias: str = "s") -> DataFrame:
    """Strip the table alias that warehouse exports leave in column names (``s.dpci``)."""
    return df.toDF(*[c.removeprefix(f"{alias}.") for c in df.columns])


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one retail table from ``base_dir`` after checking it against its declared schema.

    Column names may carry the alias ``s.``.
    """
    path = table_file(base_dir, name)
    df = plain_names(spark.read.parquet(path))
    check_schema(df.schema, DECLARED[name], path)
    if any(isinstance(f.dataType, T.TimestampNTZType) for f in df.schema.fields):
        df = df.select(
            *[
                df[f.name].cast(T.TimestampType()).alias(f.name)
                if isinstance(f.dataType, T.TimestampNTZType)
                else df[f.name]
                for f in df.schema.fields
            ]
        )
    return df


def read_parquet_checked(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """Read any Parquet path whose schema must equal ``declared``."""
    df = spark.read.parquet(path)
    check_schema(df.schema, declared, path)
    return df
