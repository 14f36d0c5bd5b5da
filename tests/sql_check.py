"""Compare a Spark job with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _same(a: tuple, b: tuple) -> bool:
    """Equal up to one unit of the last kept digit, as a mean may lie just between two of them."""
    return all(
        x == y or (isinstance(x, float) and isinstance(y, float) and abs(x - y) < 1.01e-6) for x, y in zip(a, b, strict=True)
    )


def compare(spark_df, data_dir: str, sql: str) -> list[str]:
    """Rows of both sides as sorted, normalised tuples; returns a list of differences."""
    s_cols = spark_df.columns
    s_rows = [tuple(_norm(r[c]) for c in s_cols) for r in spark_df.collect()]
    d_cols, d_raw = duckdb_rows(data_dir, sql)
    idx = [d_cols.index(c) for c in s_cols]
    d_rows = [tuple(_norm(r[i]) for i in idx) for r in d_raw]
    s_rows.sort(key=_key)
    d_rows.sort(key=_key)
    problems = []
    if len(s_rows) != len(d_rows):
        problems.append(f"row count {len(s_rows)} vs {len(d_rows)}")
    for a, b in zip(s_rows, d_rows):
        if not _same(a, b):
            problems.append(f"spark {a}\n   sql {b}")
            if len(problems) > 5:
                break
    return problems
