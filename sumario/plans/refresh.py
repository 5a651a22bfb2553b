"""Bringing a lake up to date with new deliveries, database by database.

Every load writes the changed databases to a folder of its own and then logs,
per database and table, which load holds its rows.  A reader follows the log,
so unchanged databases stay where they are, rows that a delivery lacks are
gone, and a load that stopped half-way is never seen.  Folders of older loads
are left in place.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.common import for_databases, names, rebalanced_for_write
from ..session import new_run_id
from .lake import MAX_RECORDS_PER_FILE, read_or_none

LOG_SCHEMA = T.StructType([
    T.StructField("db", T.StringType()), T.StructField("table_name", T.StringType()),
    T.StructField("load", T.StringType()), T.StructField("row_count", T.LongType()),
    T.StructField("content", T.StringType()), T.StructField("loaded_at", T.TimestampType())])


def contents(rows: DataFrame, *by: str) -> DataFrame:
    """(db, row_count, content), or for each group of ``by``: ``content`` is
    equal for the same rows, each as often, in any order.  Sums of two hashes tell repeated rows apart, and
    hashing which columns are NULL keeps NULLs in their place."""
    columns = [F.col(c) for c in rows.columns] + [F.col(c).isNull() for c in rows.columns]
    first, second = (F.sum(F.xxhash64(F.lit(seed), *columns).cast("decimal(38,0)")) for seed in (1, 2))
    return rows.groupBy(*(by or ("db",))).agg(F.count(F.lit(1)).alias("row_count"), F.concat_ws("/", first, second).alias("content"))


def current_loads(spark: SparkSession, lake_root: str) -> DataFrame:
    """The last log entry of each database and table."""
    log = read_or_none(spark, f"{lake_root}/_log/*", LOG_SCHEMA)
    log = spark.createDataFrame([], LOG_SCHEMA) if log is None else log
    latest = Window.partitionBy("db", "table_name").orderBy(F.desc("loaded_at"), F.desc("load"))
    return log.withColumn("_place", F.row_number().over(latest)).where("_place = 1").drop("_place")


def read_current(spark: SparkSession, lake_root: str, table: str, schema: T.StructType) -> DataFrame:
    """The rows of ``table`` that the lake holds now."""
    held: dict[str, list[str]] = {}
    for entry in current_loads(spark, lake_root).where((F.col("table_name") == table) & (F.col("row_count") > 0)).collect():
        held.setdefault(entry.load, []).append(entry.db)
    if not held:
        return spark.createDataFrame([], schema)
    parts = [for_databases(spark.read.schema(schema).parquet(f"{lake_root}/{table}/{load}"), dbs)
             for load, dbs in sorted(held.items())]
    return reduce(DataFrame.unionByName, parts).select(*schema.fieldNames())


def refresh_lake(tables: dict[str, DataFrame], databases: DataFrame, lake_root: str) -> DataFrame:
    """Load what changed in ``tables`` for the ``databases`` (db) into the lake.

    Returns (db, table_name, status, rows_before, rows_after) for every
    database and table; ``status`` is 'unchanged' or 'reloaded'.  After a stop,
    the next run loads the tables that the stopped one had not finished.
    """
    spark = databases.sparkSession
    run, dbs = new_run_id(), names(databases)
    before = {(e.db, e.table_name): e for e in current_loads(spark, lake_root).collect()}
    report = []
    for table, rows in tables.items():
        rows = for_databases(rows, dbs)
        # One row per database of the server.
        found = {r.db: (r.row_count, r.content) for r in contents(rows).collect()}
        entries = []
        for db in dbs:
            old, (count, content) = before.get((db, table)), found.get(db, (0, ""))
            old_count, old_content = (old.row_count, old.content) if old else (0, "")
            same = (old_count, old_content) == (count, content)
            report.append((db, table, "unchanged" if same else "reloaded", old_count, count))
            if not same:
                entries.append((db, table, run, count, content, dt.datetime.now(dt.timezone.utc)))
        changed = [e[0] for e in entries if e[3]]
        if changed:
            (rebalanced_for_write(for_databases(rows, changed), "db").write
             .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).partitionBy("db").parquet(f"{lake_root}/{table}/{run}"))
        if entries:
            # In one file, so that all of a table's changes show at once.
            spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.parquet(f"{lake_root}/_log/{run}-{table}")
    return spark.createDataFrame(
        report, "db string, table_name string, status string, rows_before bigint, rows_after bigint")
