"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import decimal

import duckdb

TABLES = ["order_lines", "member_profiles", "city_coords", "customer", "orders", "lineitem", "nation"]


class Result:
    """Rows and column names of a DuckDB statement."""

    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns = columns
        self.rows = rows


def duckdb_frame(data_dir: str, sql: str) -> Result:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return Result(cols, cur.fetchall())


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if isinstance(a, float) and math.isinf(a) or isinstance(b, float) and math.isinf(b):
            return a == b
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    return a == b


def _rows(columns: list[str], source_cols: list[str], rows) -> list[tuple]:
    idx = [source_cols.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rows]


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, (int, float)) else (2, v) for v in row)


def assert_same(spark_df, duck: Result, rel: float = 1e-6, abs_: float = 1e-6,
                key: list[str] | None = None) -> None:
    cols = list(spark_df.columns)
    assert sorted(cols) == sorted(duck.columns), (cols, duck.columns)
    a = _rows(cols, cols, [tuple(r) for r in spark_df.collect()])
    b = _rows(cols, duck.columns, duck.rows)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    if key:
        idx = [cols.index(k) for k in key]
        a.sort(key=lambda r: _sort_key([r[i] for i in idx]))
        b.sort(key=lambda r: _sort_key([r[i] for i in idx]))
    else:
        a.sort(key=_sort_key)
        b.sort(key=_sort_key)
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            assert _close(x, y, rel, abs_), f"column {c}: {x!r} != {y!r}\nrow spark {ra}\nrow duck  {rb}"
