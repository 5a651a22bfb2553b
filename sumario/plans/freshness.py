"""Jobs for latest activity, the freshness audit and its alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import as_date
from ..operators import freshness as op
from ..session import job_dir, new_run_id
from ..sources.tables import Fleet
from . import defaults


def latest_dates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Fleet(spark, source_dir)
    return op.latest_dates(f.hist, f.small("db_catalog"))


def latest_hearing_job(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Fleet(spark, source_dir)
    return op.latest_hearing(f.audiencias, f.small("db_catalog"))


def freshness_audit_job(spark: SparkSession, source_dir: str, as_of=defaults.AS_OF) -> DataFrame:
    f = Fleet(spark, source_dir)
    return op.freshness_audit(f.hist, f.audiencias, f.small("db_catalog"), as_of)


def _append_stamped(spark: SparkSession, df: DataFrame, path: str, as_of) -> DataFrame:
    """Append rows stamped with the audit day and a run id to a table
    partitioned by day, and return this run's rows as written."""
    run = new_run_id()
    stamped = df.withColumn("as_of", F.lit(as_date(as_of))).withColumn("run_id", F.lit(run))
    stamped.write.mode("append").partitionBy("as_of").parquet(path)
    # A declared schema, as nothing is written on a day without alerts.
    return (spark.read.schema(stamped.schema).parquet(path)
            .where((F.col("as_of") == F.lit(as_date(as_of))) & (F.col("run_id") == run)))


def stale_alerts_job(spark: SparkSession, source_dir: str, as_of=defaults.AS_OF) -> DataFrame:
    """Stale alerts for ``as_of``, also appended to the alerts table."""
    audit = freshness_audit_job(spark, source_dir, as_of)
    alerts = op.stale_alerts(audit)
    path = job_dir(spark, "stale_alerts", source_dir) + "/alerts"
    return _append_stamped(spark, alerts, path, as_of).select("db", "family", "message")


def alert_digest_job(spark: SparkSession, source_dir: str, as_of=defaults.AS_OF) -> DataFrame:
    """The day's digest, also delivered as a record of the notifications table."""
    audit = freshness_audit_job(spark, source_dir, as_of)
    digest = op.alert_digest(op.stale_alerts(audit))
    path = job_dir(spark, "alert_digest", source_dir) + "/notifications"
    return _append_stamped(spark, digest, path, as_of).select("message")


def freshness_calendar_job(spark: SparkSession, source_dir: str,
                           from_day=defaults.CALENDAR_FROM,
                           to_day=defaults.CALENDAR_TO) -> DataFrame:
    f = Fleet(spark, source_dir)
    return op.freshness_calendar(f.hist, f.audiencias, f.small("db_catalog"), from_day, to_day)


def stale_streaks_job(spark: SparkSession, source_dir: str,
                      from_day=defaults.CALENDAR_FROM, to_day=defaults.CALENDAR_TO) -> DataFrame:
    f = Fleet(spark, source_dir)
    calendar = op.freshness_calendar(f.hist, f.audiencias, f.small("db_catalog"),
                                     from_day, to_day)
    return op.stale_streaks(calendar, f.small("db_catalog"))
