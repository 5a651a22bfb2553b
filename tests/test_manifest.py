"""Manifest runs and view exports: every row gets its status, and each query
that runs returns what the same SQL returns in DuckDB over the same rows."""

from __future__ import annotations

import glob
import os

import duckdb
import pytest

from sumario.plans import manifest, views
from sumario.sources.tables import FLEET_TABLES, Fleet, table_path


def _duckdb_scoped(source_dir: str, db: str | None) -> duckdb.DuckDBPyConnection:
    """The fleet tables as DuckDB views, limited to one database if given."""
    con = duckdb.connect()
    for name in FLEET_TABLES:
        path = table_path(source_dir, name).replace("'", "''")
        where = "" if db is None else " WHERE db = '" + db.replace("'", "''") + "'"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}'){where}")
    return con


def test_view_export_counts_match_duckdb(spark, data_dir, scratch_dir):
    source = os.path.join(data_dir, "sf0.001")
    f = Fleet(spark, source)
    catalog = f.small("view_catalog")
    index = views.export_views(spark, {t: f.table(t) for t in FLEET_TABLES}, catalog,
                               scratch_dir + "/views")
    got = {(r.schemaname, r.viewname): r for r in index.collect()}
    con = _duckdb_scoped(source, None)
    user_views = [v for v in catalog.collect()
                  if v.schemaname not in ("pg_catalog", "information_schema")]
    assert set(got) == {(v.schemaname, v.viewname) for v in user_views}
    for v in user_views:
        row = got[(v.schemaname, v.viewname)]
        assert row.label == v.viewname[:31]
        want = con.execute(f"SELECT count(*) FROM ({v.definition.strip().rstrip(';')})").fetchall()
        assert row.row_count == want[0][0]


def test_user_sql_is_standard_and_leaves_the_session_alone(spark, data_dir, scratch_dir):
    f = Fleet(spark, os.path.join(data_dir, "sf0.001"))
    tables = {t: f.table(t) for t in FLEET_TABLES}
    spark.range(1).createOrReplaceTempView("hist")
    sql = 'select j."dscr", t.dscr, count(*) as "Total" from hist h join juzg j using (juzgid) ' \
          'join ties t on t.tiesid = h.tiesid group by 1, 2'
    got = manifest.scoped_query(spark, tables, "saeciv", sql)
    assert got.columns == ["dscr", "dscr_2", "Total"]
    want = _duckdb_scoped(os.path.join(data_dir, "sf0.001"), "saeciv").execute(sql).fetchall()
    assert sorted(map(repr, (tuple(r) for r in got.collect()))) == sorted(map(repr, want))
    assert spark.table("hist").count() == 1
    # Made-up manifest rows: one for each way to be refused, and two that clash in case and type.
    rows = spark.createDataFrame([
        ("\n\t ", "saeciv", "blank"), ("with a as (select 1) delete from hist", "saeciv", "dml"),
        ("select nothing from hist", "saeciv", "broken"), ("select 1 as total", "saeciv", "number"),
        ("select 'x' as \"Total\"", "saeciv", "text")], "query string, db string, nombre string")
    index, merged = manifest.run_manifest(spark, tables, rows, f.small("db_catalog"), scratch_dir + "/run")
    assert {r.nombre: r.status for r in index.collect()} == {
        "blank": "missing_query", "dml": "not_a_query", "broken": "failed", "number": "ok", "text": "ok"}
    assert sorted(r.total for r in merged.collect()) == ["1", "x"]


def test_results_keep_their_names_and_literals(spark, data_dir, scratch_dir):
    f = Fleet(spark, os.path.join(data_dir, "sf0.001"))
    tables = {t: f.table(t) for t in FLEET_TABLES}
    # Made-up manifest rows, each with what standard SQL makes of it.
    queries = {
        "dots": "select round(max(causid) / 2.0) from hist", "backslash": r"select '\' as a, ';' as b",
        "insert": "select count(*) as insert from hist", "escaped": r"select 'a_b' like 'a\_b' as c, 'axb' like 'a\_b' as d",
        "named": "with a (x) as (select ')' /* ( */), b as (select x from a) select x from b;",
        "zero": "select count(*) / 0 as e from hist", "delete": "with a as (select 1), b as (select 2) delete from hist"}
    rows = spark.createDataFrame([(sql, "saeciv", name) for name, sql in queries.items()], "query string, db string, nombre string")
    index, merged = manifest.run_manifest(spark, tables, rows, f.small("db_catalog"), scratch_dir + "/run")
    assert {r.nombre: r.status for r in index.collect()} == dict.fromkeys(queries, "ok") | {
        "zero": "failed", "delete": "not_a_query"}
    got = {r.query_name: r.asDict() for r in merged.collect()}
    assert (got["backslash"]["a"], got["backslash"]["b"], got["named"]["x"]) == ("\\", ";", ")")
    assert (got["escaped"]["c"], got["escaped"]["d"]) == (True, False)
    rows, most = f.hist.where("db = 'saeciv'").selectExpr("count(*)", "max(causid)").first()
    assert got["insert"]["insert"] == rows
    assert [float(v) for name, v in got["dots"].items() if name.startswith("round(")] == [float(int(most / 2 + 0.5))]


def test_only_a_fault_of_the_query_counts_as_one(spark):
    def error(frame) -> Exception:
        with pytest.raises(Exception) as caught:
            frame.collect()
        return caught.value

    assert manifest._is_query_error(error(spark.range(3).selectExpr("assert_true(id < 2)")))
    # A worker that dies stands for a lost executor.
    assert not manifest._is_query_error(error(spark.range(1).mapInPandas(lambda batches: os._exit(1), "id long")))
