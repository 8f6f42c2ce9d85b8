"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

import glob
import math
import os
import re

import duckdb


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", repr(x) if not isinstance(x, float) else "%.9g" % x) for x in row)


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_matches(df, data_dir: str, sql: str, ordered: bool = False, fix=None):
    """Rows of ``df`` equal the rows of ``sql`` (as a multiset unless ``ordered``), floats approx.

    ``fix`` may rewrite each value of both sides before comparing (for spellings left open).
    """
    expected, cols = duck(data_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    fix = fix or (lambda v: v)
    got = [tuple(fix(_norm(v)) for v in r) for r in df.collect()]
    exp = [tuple(fix(_norm(v)) for v in r) for r in expected]
    assert len(got) == len(exp), (len(got), len(exp))
    if not ordered:
        got.sort(key=_key)
        exp.sort(key=_key)
    bad = [(g, e) for g, e in zip(got, exp) if not _close(g, e)]
    assert not bad, bad[:5]


def tiny_threshold_spelling(v):
    """Keys spell thresholds below 0.001 in any way that reads back to the same double."""
    if isinstance(v, str):
        m = re.search(r"conf=([-+0-9.eE]+)$", v)
        if m:
            x = float(m.group(1))
            if x != 0 and abs(x) < 0.001:
                return v[: m.start(1)] + repr(x)
    return v
