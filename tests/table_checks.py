"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

TABLES = ("shelf_placements", "prior_placements", "item_flags", "order_lines", "stock_observations")


def duckdb_frame(sql: str, base_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(v) + 0.0
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    try:
        import decimal

        if isinstance(v, decimal.Decimal):
            return round(float(v), digits)
    except Exception:
        pass
    if hasattr(v, "isoformat"):
        text = str(v)
        return text[:10] if text.endswith(" 00:00:00") else text
    return v


def _sort_key(v):
    if isinstance(v, float):
        return f"{v:.5g}"
    if isinstance(v, tuple):
        return tuple(_sort_key(x) for x in v)
    return str(v)


def rows_of(pdf, columns, digits: int = 6):
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x if not _isnull(x) else None, digits) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, _sort_key(x)) for x in r))


def same_value(x, y, digits: int = 6) -> bool:
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(same_value(a, b, digits) for a, b in zip(x, y))
    if isinstance(x, float) and isinstance(y, (float, int)) or isinstance(y, float) and isinstance(x, (float, int)):
        tol = 10.0 ** (-digits)
        return math.isclose(float(x), float(y), rel_tol=tol, abs_tol=tol)
    return x == y


def _isnull(x) -> bool:
    try:
        import pandas as pd

        if isinstance(x, (list, tuple)) or hasattr(x, "__len__") and not isinstance(x, str):
            return False
        return bool(pd.isna(x))
    except (TypeError, ValueError):
        return False


def assert_matches_sql(df, sql: str, base_dir: str, digits: int = 6):
    """The Spark result equals the DuckDB statement's result as a multiset of rounded rows."""
    expected = duckdb_frame(sql, base_dir)
    got = df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a = rows_of(got, list(got.columns), digits)
    b = rows_of(expected, list(expected.columns), digits)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert same_value(x, y, digits), (x, y)
