"""Running SQL against single databases of the fleet, from a manifest.

``scoped_tables`` binds each fleet table name (hist, juzg, ties, esta,
audiencias, adju) to the rows of one database, so a query written for one
database runs unchanged over the fleet's lake.  A manifest lists named
queries with the database each runs on; ``run_manifest`` validates every row,
runs the valid ones (a few exports at a time), exports each result, merges all results by
column name and indexes the run.  Only manifest rows (control data) reach the
driver; result rows stay on the executors.
"""

from __future__ import annotations

import re
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.sqltext import (as_subquery, is_single_query, naming_database, with_plain_backslashes,
                                 without_schema)
from ..operators.common import names, real_databases
from ..session import job_dir, run_dir
from ..sources.csv_files import write_counted_csvs, write_csv
from ..sources.folders import merge_by_name
from ..sources.paths import path_component
from ..sources.tables import FLEET_TABLES, SCHEMAS, Fleet, bounded_broadcast
from . import defaults
from .lake import load_fleet_snapshot

# Stands for current_database() in user SQL; Spark's own can't be replaced.
DATABASE_FUNCTION = "database_at_hand"

INDEX_SCHEMA = T.StructType([
    T.StructField("nombre", T.StringType()), T.StructField("db", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("row_count", T.LongType())])


def sql_session(tables: dict[str, DataFrame], db: str | None = None) -> SparkSession:
    """A session of its own that knows the fleet tables by their names, limited
    to one database when ``db`` is given.

    It reads standard SQL: double quotes enclose names, and a backslash in a
    literal is itself.  The views and settings of the caller's session stay as
    they are, and jobs running side by side don't meet.
    """
    own = next(iter(tables.values())).sparkSession.newSession()
    own.conf.set("spark.sql.ansi.enabled", "true")
    own.conf.set("spark.sql.ansi.doubleQuotedIdentifiers", "true")
    own.conf.set("spark.sql.parser.escapedStringLiterals", "false")
    for name, df in tables.items():
        # A global view is the way for a table of one session into another.
        passing = f"{name}_{uuid.uuid4().hex}"
        df.createGlobalTempView(passing)
        table = own.table(f"global_temp.{passing}")
        table.createTempView(name)
        own.catalog.dropGlobalTempView(passing)
    name_database(own, "current_database()")
    if db is not None:
        limit_to(own, {name: own.table(name) for name in tables}, db)
    return own


def name_database(session: SparkSession, value: str) -> None:
    session.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {DATABASE_FUNCTION}() RETURNS STRING RETURN {value}")


def limit_to(session: SparkSession, tables: dict[str, DataFrame], db: str) -> None:
    """Let the names of ``tables`` in ``session`` mean the rows of ``db``, and
    ``current_database()`` its name.  Queries made before keep their meaning."""
    for name, table in tables.items():
        table.where(F.col("db") == F.lit(db)).createOrReplaceTempView(name)
    name_database(session, with_plain_backslashes("'" + db.replace("'", "''") + "'"))


def run_query(session: SparkSession, sql: str, args: dict | None = None) -> DataFrame:
    """The result of one query, with a result name used again numbered from its
    second use, so that any result can be stored."""
    text = as_subquery(naming_database(without_schema(sql), DATABASE_FUNCTION))
    result = session.sql(with_plain_backslashes(text), args=args)
    taken, names_ = set(), []
    for name in result.columns:
        unique, number = name, 1
        while unique.lower() in taken:
            number += 1
            unique = f"{name}_{number}"
        taken.add(unique.lower())
        names_.append(unique)
    return result.toDF(*names_)


def scoped_query(spark: SparkSession, tables: dict[str, DataFrame], db: str, sql: str,
                 args: dict | None = None) -> DataFrame:
    """Run one read-only query against one database as if it stood alone."""
    if not is_single_query(sql):
        raise ValueError("only one read-only query may run against a database")
    return run_query(sql_session(tables, db), sql, args)


def fleet_query(tables: dict[str, DataFrame], databases: list[str], sql: str) -> DataFrame:
    """Run one read-only query on each of ``databases``, as if it stood alone,
    and merge the results.

    Each database reads its own rows only: with tables partitioned by ``db``,
    all of them together read the fleet once.  An empty list gives the columns
    of the query and no rows.
    """
    if not is_single_query(sql):
        raise ValueError("only one read-only query may run on the fleet")
    session = sql_session(tables)
    whole = {name: session.table(name) for name in tables}
    results = []
    for db in databases or [""]:
        limit_to(session, whole, db)
        results.append(run_query(session, sql))
    merged = reduce(DataFrame.union, results)
    return merged if databases else merged.limit(0)


def manifest_status(manifest: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each manifest row with the first check it fails, or NULL when it may
    run: missing query, missing name, unknown database, duplicate name."""
    from pyspark.sql import Window
    known = real_databases(catalog).select(F.col("db").alias("_known"))
    copies = F.count(F.lit(1)).over(Window.partitionBy("nombre"))
    flagged = (manifest.join(bounded_broadcast(known), manifest["db"] == known["_known"], "left")
               .withColumn("_copies", copies))
    status = (F.when(F.col("query").isNull() | ~F.col("query").rlike(r"\S"), "missing_query")
               .when(F.col("nombre").isNull() | (F.col("nombre") == ""), "missing_name")
               .when(F.col("_known").isNull(), "unknown_db")
               .when(F.col("_copies") > 1, "duplicate_name"))
    return flagged.select("query", "db", "nombre", status.alias("status"))


def run_manifest(spark: SparkSession, tables: dict[str, DataFrame], manifest: DataFrame,
                 catalog: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame | None]:
    """Validate and run a manifest; write results, merged result and index.

    Layout under ``out_dir``: ``results/<nombre>`` (';' CSV with header per
    query), ``data/<nombre>`` (the same as Parquet), ``merged`` (Parquet) and ``merged_csv``, ``metadata`` (the manifest
    rows) and ``index``.  Returns (index, merged).
    """
    checked = manifest_status(manifest, catalog).collect()
    planned = []
    for row in checked:
        status, result = row.status, None
        if status is None and not is_single_query(row.query):
            status = "not_a_query"
        if status is None:
            try:
                result = run_query(sql_session(tables, row.db), row.query)
            except Exception as err:
                if not _is_query_error(err):
                    raise
                status = "failed"
        planned.append((row, status, result))
    runnable = [i for i, (_, _, result) in enumerate(planned) if result is not None]
    # Each query runs once: its stored result gives the CSV and the merge.
    stored = {i: f"{out_dir}/data/{path_component(planned[i][0].nombre)}" for i in runnable}
    outcomes = dict(zip(runnable, write_counted_csvs(
        [(planned[i][2], f"{out_dir}/results/{path_component(planned[i][0].nombre)}", stored[i])
         for i in runnable])))
    index_rows, frames = [], []
    for i, (row, status, result) in enumerate(planned):
        count = None
        if result is not None:
            outcome = outcomes[i]
            if isinstance(outcome, Exception):
                if not _is_query_error(outcome):
                    raise outcome
                status = "failed"
            else:
                status, count = "ok", outcome
                frames.append(spark.read.parquet(stored[i]).select(F.lit(row.nombre).alias("query_name"),
                                            F.lit(row.db).alias("query_db"), "*"))
        index_rows.append((row.nombre, row.db, status, count))
    index = spark.createDataFrame(index_rows, INDEX_SCHEMA)
    index.write.parquet(f"{out_dir}/index")
    write_csv(manifest, f"{out_dir}/metadata", single_file=True)
    merged = merge_by_name(frames)
    if merged is not None:
        merged.write.parquet(f"{out_dir}/merged")
        merged = spark.read.parquet(f"{out_dir}/merged")
        write_csv(merged, f"{out_dir}/merged_csv")
    return spark.read.parquet(f"{out_dir}/index"), merged


# Classes of SQLSTATE that blame the query: unsupported features, more rows than
# one, data that an expression can't take, refused values, and wrong SQL.
_QUERY_FAULTS = re.compile(r"SQLSTATE: (?:0A|21|22|23|42|P0)")


def _is_query_error(err: Exception) -> bool:
    """Whether the query itself is at fault, and not, say, a lost executor."""
    from py4j.protocol import Py4JJavaError
    from pyspark.errors import PySparkException

    text = str(err)
    cause = err.java_exception if isinstance(err, Py4JJavaError) else getattr(err, "_origin", None)
    while cause is not None:
        text, cause = f"{text} {cause.getMessage()}", cause.getCause()
    return isinstance(err, (PySparkException, Py4JJavaError)) and bool(_QUERY_FAULTS.search(text))


def _fleet_tables(f: Fleet) -> dict[str, DataFrame]:
    return {name: f.table(name) for name in FLEET_TABLES}


def _run(spark: SparkSession, source_dir: str):
    f = Fleet(spark, source_dir)
    out = run_dir(spark, "run_manifest", source_dir)
    return run_manifest(spark, _fleet_tables(f), f.small("query_manifest"),
                        f.small("db_catalog"), out)


def manifest_run_index_job(spark: SparkSession, source_dir: str) -> DataFrame:
    index, _ = _run(spark, source_dir)
    return index


def run_manifest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merged results of every query that ran, with the query's name and db."""
    _, merged = _run(spark, source_dir)
    if merged is None:
        schema = T.StructType([T.StructField("query_name", T.StringType()),
                               T.StructField("query_db", T.StringType())])
        return spark.createDataFrame([], schema)
    return merged


def scoped_query_job(spark: SparkSession, source_dir: str, db: str = defaults.SCOPED_DB,
                     sql: str = defaults.SCOPED_SQL) -> DataFrame:
    f = Fleet(spark, source_dir)
    if db not in names(f.real_databases):
        raise ValueError(f"{db!r} is not a database of the fleet")
    return scoped_query(spark, _fleet_tables(f), db, sql)


def fleet_query_job(spark: SparkSession, source_dir: str, sql: str = defaults.FLEET_SQL) -> DataFrame:
    """Run ``sql`` on every database of the fleet, over the lake partitioned by
    database, which is loaded first where the folder's tables changed."""
    f = Fleet(spark, source_dir)
    lake = job_dir(spark, "fleet_snapshot_load", source_dir)
    load_fleet_snapshot(f, lake)
    tables = {name: spark.read.schema(SCHEMAS[name]).parquet(f"{lake}/{name}") for name in FLEET_TABLES}
    return fleet_query(tables, names(f.real_databases), sql)
