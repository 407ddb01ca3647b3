"""Row-set comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb

TABLES = (
    "feeds", "responses", "raw_pwr", "raw_weather", "raw_air", "raw_radiorate",
    "raw_inoutwater", "raw_wastewater", "raw_sukub",
)


def duck_rows(root: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        p = Path(root) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows, duck, rel: float = 1e-9, columns=None):
    """Compare as multisets; floats within ``rel`` relative tolerance."""
    cols, drows = duck
    if columns is not None:
        assert list(columns) == list(cols), (list(columns), list(cols))
    s = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_key)
    d = sorted((tuple(_norm(x) for x in r) for r in drows), key=_key)
    assert len(s) == len(d), f"row counts differ: spark {len(s)} vs duckdb {len(d)}"
    bad = [(x, y) for x, y in zip(s, d) if not close(x, y, rel)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
