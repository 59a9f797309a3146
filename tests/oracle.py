"""Compare a Spark DataFrame with DuckDB reference SQL over the same raw tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from fundlake.sources.tables import RAW_TABLES, table_path


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)) and not hasattr(v, "asDict"):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "asDict"):
        return ("m", tuple(sorted((k, _norm(x)) for k, x in v.asDict().items())))
    if v is None:
        return ("null",)
    return ("v", v)


def _sort_key(row):
    return tuple(repr(x) if x[0] != "f" else ("f", round(x[1], 6)) for x in row)


def _close(a, b, rel):
    if a[0] == "f" and b[0] == "f":
        x, y = a[1], b[1]
        return abs(x - y) <= rel * max(1.0, abs(x), abs(y))
    if a[0] == "l" and b[0] == "l" and len(a[1]) == len(b[1]):
        return all(_close(p, q, rel) for p, q in zip(a[1], b[1]))
    if a[0] == "m" and b[0] == "m":
        return len(a[1]) == len(b[1]) and all(k1 == k2 and _close(v1, v2, rel) for (k1, v1), (k2, v2) in zip(a[1], b[1]))
    return a == b


def assert_same_rows(df, data_dir: str, sql: str, rel: float = 1e-9, ordered: bool = False) -> None:
    """Spark rows equal the DuckDB rows (column order, multiset, floats within ``rel``)."""
    cols, expected = duckdb_rows(data_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    want = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if not ordered:
        got.sort(key=_sort_key)
        want.sort(key=_sort_key)
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_close(a, b, rel) for a, b in zip(g, w)), f"{g}\n!=\n{w}"
