"""Row comparison between Spark results and equivalent DuckDB SQL."""

from __future__ import annotations

import datetime as dt

import duckdb

TABLES = ("stored_cases", "legacy_cases", "annotations", "annotation_changes", "webhook_log")


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", int(round(v.timestamp() * 1000)))
    if isinstance(v, float):
        return ("num", round(v, 6))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(norm(x) for x in v))
    if hasattr(v, "as_tuple") and not isinstance(v, str):
        return ("num", round(float(v), 6))
    return ("v", v)


def sort_key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same(spark_df, tables_dir: str, sql: str, ordered: bool = False):
    cols, expected = duckdb_rows(tables_dir, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    actual = [tuple(norm(x) for x in r) for r in spark_df.collect()]
    expected = [tuple(norm(x) for x in r) for r in expected]
    if not ordered:
        actual = sorted(actual, key=sort_key)
        expected = sorted(expected, key=sort_key)
    assert len(actual) == len(expected), (len(actual), len(expected))
    for a, e in zip(actual, expected):
        assert a == e, (a, e)
