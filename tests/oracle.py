"""Run DuckDB SQL over the same Parquet tables and compare with Spark results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ["export_rows", "members", "households", "contact_changes", "callings", "profiles",
          "calling_assignments", "calling_events", "visits", "tasks", "ministering_assignments",
          "mirror_files"]
SQL_DIR = Path(__file__).resolve().parent.parent / "rosterflow" / "plans"


def run_sql(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(root) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def sql_file(name: str) -> str:
    return (SQL_DIR / name).read_text()


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def assert_same_rows(df, root: str, sql: str, ordered: bool = False) -> None:
    cols, expected = run_sql(root, sql)
    assert list(df.columns) == cols, (list(df.columns), cols)
    got = rows_of(df)
    want = [tuple(norm(x) for x in r) for r in expected]
    if ordered:
        assert got == want
        return
    g, w = Counter(got), Counter(want)
    missing = list((w - g).elements())[:5]
    extra = list((g - w).elements())[:5]
    assert not missing and not extra, f"missing={missing}\nextra={extra}\n({len(got)} vs {len(want)} rows)"
