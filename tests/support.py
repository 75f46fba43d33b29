"""Helpers shared by the tests: table folders, DuckDB views and multiset comparison."""

from __future__ import annotations

import math
import os
from collections import Counter
from pathlib import Path

import duckdb

TABLES = (
    "raw_punches punches enrolments identity_map employees resources attendance leaves "
    "holiday_years holidays accounts leave_types"
).split()


def data_root() -> Path:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders (TEST_DATA_DIR)."""
    return Path(os.environ["TEST_DATA_DIR"])


def tables_dir(scale: str) -> str:
    return str(data_root() / scale)


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return list(df.columns), [tuple(r) for r in rows]


def multiset(rows, cols: list[str], keep: list[str] | None = None) -> Counter:
    idx = [cols.index(c) for c in (keep or cols)]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in rows)


def assert_same(df, sql: str, folder: str, ignore: tuple[str, ...] = ()) -> int:
    """The DataFrame and the DuckDB statement return the same multiset of rows."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, folder)
    assert s_cols == d_cols, (s_cols, d_cols)
    keep = [c for c in s_cols if c not in ignore]
    a, b = multiset(s_rows, s_cols, keep), multiset(d_rows, d_cols, keep)
    if a != b:
        only_spark = list((a - b).items())[:5]
        only_duck = list((b - a).items())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(a.values())} duck {sum(b.values())}\n"
            f"only in spark: {only_spark}\nonly in duckdb: {only_duck}"
        )
    return sum(a.values())
