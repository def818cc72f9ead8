"""Compare a Spark result with the same question asked of DuckDB in SQL.

The SQL of a query lives beside its code as ``<query>.sql``; its tables are
DuckDB views over the Parquet files of one folder.
"""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb

import cadlake

TABLES = [
    "sheet_rows", "registry_responses", "registry_pages", "workbook_files",
    "dashboard_suppliers", "city_lists", "uf_states", "metro_catalog",
]


def sql_files() -> dict[str, str]:
    """Every ``<query>.sql`` of the package, by query name."""
    root = os.path.dirname(cadlake.__file__)
    return {
        os.path.splitext(os.path.basename(p))[0]: p
        for p in sorted(glob.glob(os.path.join(root, "**", "*.sql"), recursive=True))
    }


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((_norm(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def normalized(rows: list[tuple]) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same(df, sql: str, folder: str) -> None:
    """The Spark DataFrame holds the same columns and the same multiset of rows."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, folder)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    a, b = normalized(s_rows), normalized(d_rows)
    if a != b:
        only_s = [r for r in a if r not in b][:5]
        only_d = [r for r in b if r not in a][:5]
        raise AssertionError(
            f"{len(a)} Spark rows vs {len(b)} DuckDB rows; only in Spark: {only_s}; only in DuckDB: {only_d}"
        )
