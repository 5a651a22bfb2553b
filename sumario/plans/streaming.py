"""Jobs running the streaming queries over a folder of table files.

Each job streams the folder's files with ``availableNow`` (everything that
has arrived, then stop), keeps its checkpoint and sink under the session's
output folder named after the input folder, and returns the current result.
Running a job again resumes from its checkpoint: files already processed are
not read again, and the result stays the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.filings import accepted_parameters
from ..session import job_dir
from ..sources.tables import Fleet
from ..streaming import activity
from . import defaults


def streaming_latest_activity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.latest_activity(spark, source_dir,
                                    job_dir(spark, "streaming_latest_activity", source_dir))


def streaming_daily_filings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.daily_counts(spark, source_dir,
                                 job_dir(spark, "streaming_daily_filings", source_dir))


def streaming_dedup_hist_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.dedup_hist(spark, source_dir,
                               job_dir(spark, "streaming_dedup_hist", source_dir))


def streaming_hearing_windows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.hearing_windows(spark, source_dir,
                                    job_dir(spark, "streaming_hearing_windows", source_dir))


def streaming_stale_alerts_job(spark: SparkSession, source_dir: str, as_of=defaults.AS_OF) -> DataFrame:
    f = Fleet(spark, source_dir)
    return activity.stale_alerts(spark, source_dir, f.small("db_catalog"),
                                 job_dir(spark, "streaming_stale_alerts", source_dir), as_of)


def incremental_filings_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Fleet(spark, source_dir)
    accepted = accepted_parameters(f.small("unit_params"), f.small("db_catalog"))
    lookups = {name: f.small(name) for name in ("ties", "esta", "juzg")}
    return activity.incremental_filings_report(
        spark, source_dir, lookups, accepted,
        job_dir(spark, "incremental_filings_report", source_dir))
