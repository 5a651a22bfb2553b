"""Jobs for the database list, snapshot databases and version labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import snapshots
from ..operators.common import real_databases, rebalanced_for_write
from ..functions.scope import in_audit, in_report, snapshot_family
from ..session import run_dir
from ..sources.tables import Fleet
from . import defaults


def list_databases_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Real databases with their snapshot family and report and audit scope."""
    catalog = Fleet(spark, source_dir).small("db_catalog")
    return real_databases(catalog).select(
        "db", snapshot_family("db").alias("family"),
        in_report("db").alias("in_report"), in_audit("db").alias("in_audit"))


def databases_matching_text_job(spark: SparkSession, source_dir: str,
                                text: str = defaults.MATCH_TEXT) -> DataFrame:
    return snapshots.databases_matching_text(Fleet(spark, source_dir).small("db_catalog"), text)


def previous_snapshot_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return snapshots.previous_snapshot(Fleet(spark, source_dir).small("db_catalog"))


def current_version_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return snapshots.current_version(Fleet(spark, source_dir).adju)


def snapshot_version_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Fleet(spark, source_dir)
    return snapshots.snapshot_version_changes(f.small("db_catalog"), f.adju)


def version_request_outcomes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Fleet(spark, source_dir)
    return snapshots.version_request_outcomes(f.small("version_requests"), f.adju,
                                              f.small("db_catalog"))


def propagate_version_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the version requests and deliver the result.

    The updated table goes to a new folder of this run, partitioned by
    ``db``: first a copy of the input, then a dynamic partition overwrite of
    the applied targets only.  The outcomes, rejected requests included, are written next
    to it.  The input is never modified.
    """
    f = Fleet(spark, source_dir)
    outcomes = snapshots.version_request_outcomes(f.small("version_requests"), f.adju,
                                                  f.small("db_catalog"))
    root = run_dir(spark, "propagate_version", source_dir)
    outcomes.write.parquet(root + "/outcomes")
    written = spark.read.parquet(root + "/outcomes")
    table = root + "/adju"
    rebalanced_for_write(f.adju, "db").write.partitionBy("db").parquet(table)
    applied = written.where(F.col("status") == "applied")
    targets = [r.target for r in applied.select("target").collect()]
    if targets:
        changed = snapshots.propagate_version(f.adju.where(F.col("db").isin(targets)), written)
        (rebalanced_for_write(changed, "db").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("db").parquet(table))
    return spark.read.parquet(table).select("db", "row_id", "modulo", "vers")
