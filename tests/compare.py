"""Compare a Spark DataFrame with a DuckDB query as unordered multisets of rows."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("place", "hotel", "hotel_rate_update", "warehouse_place_price", "search_request")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(sql: str, data_dir: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    try:
        con.execute("SET TimeZone = 'UTC'")
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
        cur = con.execute(f"SELECT {', '.join(columns)} FROM ({sql}) AS q")
        return [tuple(r) for r in cur.fetchall()]
    finally:
        con.close()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v))
                 for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def diff_rows(actual: list[tuple], expected: list[tuple], rel=1e-9, abs_=1e-9, limit=5) -> list[str]:
    """Differences between two multisets of rows; floats compared with a tolerance."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    problems = []
    if len(a) != len(e):
        problems.append(f"row count {len(a)} != expected {len(e)}")
    for x, y in zip(a, e):
        if not _close(x, y, rel, abs_):
            problems.append(f"{x} != expected {y}")
            if len(problems) >= limit:
                break
    return problems


def spark_rows(df, columns: list[str]) -> list[tuple]:
    return [tuple(r) for r in df.select(*columns).collect()]
