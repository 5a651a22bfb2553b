"""Exporting the views of the statistics database.

Each user view (outside the system schemas) is a query over the whole fleet
tables.  Every view is exported whole, with header, under its schema and full
name; an index gives each export a short display label (31 characters, the
limit of a spreadsheet tab) and its row count, counted while writing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.sqltext import is_single_query
from ..session import run_dir
from ..sources.csv_files import write_counted_csvs
from ..sources.paths import path_component
from ..sources.tables import FLEET_TABLES, Fleet
from .manifest import _is_query_error, run_query, sql_session

SYSTEM_SCHEMAS = ("pg_catalog", "information_schema")
LABEL_LENGTH = 31

INDEX_SCHEMA = T.StructType([
    T.StructField("schemaname", T.StringType()), T.StructField("viewname", T.StringType()),
    T.StructField("path", T.StringType()), T.StructField("row_count", T.LongType())])


def export_views(spark: SparkSession, tables: dict[str, DataFrame], view_catalog: DataFrame,
                 out_dir: str) -> DataFrame:
    """Export every user view and return the index
    (schemaname, viewname, label, row_count); row_count is NULL for a view
    that cannot run."""
    views = (view_catalog.where(~F.col("schemaname").isin(list(SYSTEM_SCHEMAS)))
             .select("schemaname", "viewname", "definition").collect())
    session = sql_session(tables)
    paths, results = [], []
    for v in views:
        paths.append(f"{out_dir}/views/{path_component(v.schemaname)}/{path_component(v.viewname)}")
        result = None
        if is_single_query(v.definition):
            try:
                result = run_query(session, v.definition)
            except Exception as err:
                if not _is_query_error(err):
                    raise
        results.append(result)
    runnable = [i for i, r in enumerate(results) if r is not None]
    outcomes = dict(zip(runnable, write_counted_csvs([(results[i], paths[i]) for i in runnable])))
    rows = []
    for i, v in enumerate(views):
        count = outcomes.get(i)
        if isinstance(count, Exception):
            if not _is_query_error(count):
                raise count
            count = None
        rows.append((v.schemaname, v.viewname, paths[i], count))
    index = spark.createDataFrame(rows, INDEX_SCHEMA).select(
        "schemaname", "viewname",
        F.substring("viewname", 1, LABEL_LENGTH).alias("label"), "path", "row_count")
    index.write.parquet(f"{out_dir}/index")
    return spark.read.parquet(f"{out_dir}/index").select(
        "schemaname", "viewname", "label", "row_count")


def export_views_job(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Fleet(spark, source_dir)
    return export_views(spark, {t: f.table(t) for t in FLEET_TABLES},
                        f.small("view_catalog"), run_dir(spark, "export_views", source_dir))
