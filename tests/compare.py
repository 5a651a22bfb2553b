"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from sumario.sources.tables import SCHEMAS, table_path


def duckdb_with_tables(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SCHEMAS:
        path = table_path(source_dir, name).replace("'", "''")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalized(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def run_reference(con, sql: str):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same(spark_df, con, sql: str, rel_tol: float = 1e-9):
    ref_cols, ref_rows = run_reference(con, sql)
    assert spark_df.columns == ref_cols, (spark_df.columns, ref_cols)
    got = normalized(tuple(r) for r in spark_df.collect())
    want = normalized(ref_rows)
    assert len(got) == len(want), f"{len(got)} rows, reference has {len(want)}"
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-9), (g, w)
            else:
                assert a == b, (g, w)
