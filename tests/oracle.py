"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

import math
import os

import duckdb

from conftest import TABLE_NAMES


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df):
    cols = df.columns
    return cols, [tuple(r[c] for c in cols) for r in df.collect()]


def assert_same(df, sql: str, tables_dir: str):
    cols, got = rows_of_spark(df)
    con = duck(tables_dir)
    res = con.execute(sql)
    dcols = [d[0] for d in res.description]
    want = [tuple(r) for r in res.fetchall()]
    assert [c.lower() for c in cols] == [c.lower() for c in dcols], (cols, dcols)

    def key(r):
        return tuple((x is None, str(_norm(x))) for x in r)

    got_s, want_s = sorted(got, key=key), sorted(want, key=key)
    assert len(got_s) == len(want_s), (len(got_s), len(want_s))
    bad = [(g, w) for g, w in zip(got_s, want_s) if not all(_close(_tolist(x), _tolist(y)) for x, y in zip(g, w))]
    assert not bad, bad[:5]


def _tolist(v):
    if hasattr(v, "asDict"):
        return tuple(_tolist(x) for x in v.asDict().values())
    if isinstance(v, dict):
        return tuple(_tolist(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_tolist(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except Exception:
            return v
    return v
