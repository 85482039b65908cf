"""Order-insensitive comparison of a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb

TABLES = (
    "countries", "centers", "center_addresses", "accounts", "center_admins", "teachers", "parents",
    "employments", "children", "enrollments", "push_devices", "activity_log",
    "item", "order_table", "refund", "workspace_info",
)

SQL_DIR = Path(__file__).resolve().parents[1] / "kinderlens" / "plans" / "sql"


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def sql_text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return str(v.normalize()) if v == v else None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    out = []
    for r in rows:
        if hasattr(r, "asDict"):
            r = tuple(_norm(x.asDict(recursive=True) if hasattr(x, "asDict") else x) for x in r)
        else:
            r = tuple(_norm(x) for x in r)
        out.append(r)
    return sorted(out, key=_key)


def assert_same(spark_df, con, sql: str) -> int:
    rel = con.sql(sql)
    expected_cols = list(rel.columns)
    assert spark_df.columns == expected_cols, (spark_df.columns, expected_cols)
    got = normalized(spark_df.collect())
    want = normalized(rel.fetchall())
    if got != want:
        extra = [r for r in got if r not in want][:5]
        missing = [r for r in want if r not in got][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; unexpected {extra}; missing {missing}"
        )
    return len(got)
