"""Jobs on the course of cases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import cases, sequences, sketches
from ..session import run_dir
from ..sources.tables import Fleet
from . import defaults


def case_backlog_job(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Fleet(spark, source_dir)
    return cases.case_backlog(f.hist, f.small("ties"))


def time_to_ruling_job(spark: SparkSession, source_dir: str, as_of=defaults.AS_OF) -> DataFrame:
    f = Fleet(spark, source_dir)
    return cases.time_to_ruling(f.hist, f.small("ties"), as_of)


def unit_transfers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Fleet(spark, source_dir)
    return cases.unit_transfers(f.hist, f.small("juzg"))


def case_status_periods_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the periods as a table, sorted so that a database or case is read
    from few files.  A report as of a day keeps the rows whose period holds it."""
    f = Fleet(spark, source_dir)
    periods = cases.status_periods(f.hist, f.small("esta"))
    path = run_dir(spark, "case_status_periods", source_dir)
    (periods.repartitionByRange("db", "causid", "valid_from").sortWithinPartitions("db", "causid", "valid_from")
     .write.parquet(path))
    return spark.read.schema(periods.schema).parquet(path)


def filing_sequences_job(spark: SparkSession, source_dir: str, min_share: float = sequences.MIN_SHARE) -> DataFrame:
    f = Fleet(spark, source_dir)
    return sequences.filing_sequences(f.hist, f.small("ties"), min_share)


def shared_cases_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store a summary per unit, then answer all pairs from the stored ones."""
    f = Fleet(spark, source_dir)
    summaries = sketches.unit_summaries(f.hist, f.small("juzg"))
    path = run_dir(spark, "unit_summaries", source_dir)
    summaries.write.parquet(path)
    return sketches.shared_cases(spark.read.schema(summaries.schema).parquet(path))
