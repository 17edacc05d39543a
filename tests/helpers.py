"""Comparison helpers: Spark results against DuckDB statements and hand-made answers."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ("measure_raw", "pointconfig", "equipmentinstallation", "sensor_registry",
          "consumption_mart", "period_requests")


def duck_connection(tables_dir: Path | str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(tables_dir, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck_connection(tables_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        return float(f"{v:.12g}")
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def norm_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(actual: tuple[list[str], list[tuple]], expected: tuple[list[str], list[tuple]]):
    """Same columns and rows in any order; sums of doubles may differ by a relative 1e-9."""
    assert [c.lower() for c in actual[0]] == [c.lower() for c in expected[0]]
    got, want = norm_rows(actual[1]), norm_rows(expected[1])

    def rest(rows):
        return sorted(rows.elements(), key=lambda row: ([str(v) for v in row if not isinstance(v, float)], [v for v in row if isinstance(v, float)]))

    left, right = rest(got - want), rest(want - got)
    assert len(left) == len(right), (left[:3], right[:3])
    for a, b in zip(left, right, strict=True):
        assert all(x == y or isinstance(x, float) and isinstance(y, float) and math.isclose(x, y, rel_tol=1e-9) for x, y in zip(a, b, strict=True)), (a, b)
