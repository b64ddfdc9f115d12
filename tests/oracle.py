"""Run reference SQL with DuckDB over the tables and compare with a DataFrame as multisets."""

import math

import duckdb

TABLES = ["lake_events", "click_messages", "event_batches", "product_catalog", "warehouse_clicks"]


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def sort_key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def duck(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return sorted((tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()), key=sort_key)


def rows(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=sort_key)


def assert_same(df, root, sql):
    got, want = rows(df), duck(root, sql)
    assert len(got) == len(want), (len(got), len(want))
    if got != want:
        missing = [r for r in want if r not in set(got)][:5]
        extra = [r for r in got if r not in set(want)][:5]
        raise AssertionError(f"missing {missing} extra {extra}")
