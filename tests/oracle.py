"""Compare a Spark result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import math
import os

import duckdb

LANDING_TABLES = ("review_lines", "doc_lines", "labeled_point_lines", "point_lines", "product_records", "user_records")


def duckdb_rows(sql: str, tables_dir: str, tables=LANDING_TABLES) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _close(a, b, rel):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, sql: str, tables_dir: str, rel: float = 1e-9) -> int:
    """Both results hold the same rows (as multisets), doubles equal within ``rel``."""
    cols, expected = duckdb_rows(sql, tables_dir)
    got = [tuple(r[c] for c in cols) for r in spark_df.collect()]
    assert len(got) == len(expected), f"{len(got)} rows against {len(expected)} expected"
    key = lambda row: tuple(str(_norm(v, 6)) for v in row)
    got_sorted, exp_sorted = sorted(got, key=key), sorted(expected, key=key)
    for g, e in zip(got_sorted, exp_sorted):
        assert all(_close(a, b, rel) for a, b in zip(g, e)), f"row {g} against {e}"
    return len(got)
