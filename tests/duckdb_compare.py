"""Compare a Spark DataFrame with a DuckDB query over the same raw tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("page_views", "students", "courses", "universities", "subjects", "subscriptions",
          "session_feed", "follow_feed", "page_view_receipts", "student_exports")


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, str(type(x).__name__), x) for x in row)


def normalized_rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df) -> list[tuple]:
    return normalized_rows([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, normalized_rows(rel.fetchall())


def assert_same(df, con, sql: str, ordered: bool = False) -> None:
    names, expected = duck_rows(con, sql)
    assert df.columns == names, f"columns {df.columns} != {names}"
    if ordered:
        got = [tuple(_norm(v) for v in r) for r in df.collect()]
        exp = [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]
        assert got == exp
        return
    got = spark_rows(df)
    assert len(got) == len(expected), f"{len(got)} rows != {len(expected)}"
    assert got == expected
