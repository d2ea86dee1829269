"""Compare a Spark result with the same query run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("trade_records", "goods_classes", "country_classes", "service_classes")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", v)
    if isinstance(v, int):
        return ("d", str(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("t", round(v.timestamp() * 1_000_000))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return ("s", v)


def normalised(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in rows]


def _sort_key(row) -> str:
    """Row order that ignores float noise below six significant digits."""
    def coarse(v):
        if isinstance(v, tuple) and len(v) == 2 and v[0] == "f" and isinstance(v[1], float):
            return ("f", f"{v[1]:.6g}")
        if isinstance(v, tuple):
            return tuple(coarse(x) for x in v)
        return v
    return repr(tuple(coarse(v) for v in row))


def _close(x, y) -> bool:
    if isinstance(x, tuple) and isinstance(y, tuple):
        if len(x) == 2 and x[0] == "f" == y[0] and isinstance(x[1], float) and isinstance(y[1], float):
            return math.isclose(x[1], y[1], rel_tol=1e-9, abs_tol=1e-9)
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    return x == y


def assert_same(df, folder: str, sql: str, ordered: bool = False) -> int:
    """Assert that the DataFrame equals the SQL result as a multiset (or in order)."""
    spark_rows = [tuple(r) for r in df.collect()]
    columns, duck = duckdb_rows(folder, sql)
    assert list(df.columns) == columns, (df.columns, columns)
    a, b = normalised(spark_rows), normalised(duck)
    if not ordered:
        a, b = sorted(a, key=_sort_key), sorted(b, key=_sort_key)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert _close(x, y), (x, y)
    return len(a)
