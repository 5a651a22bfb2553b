"""Jobs for the incoming-filings reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import disclosure
from ..operators import filings as op
from ..session import run_dir
from ..sources.tables import Fleet
from . import defaults


def _accepted(f: Fleet) -> DataFrame:
    return op.accepted_parameters(f.small("unit_params"), f.small("db_catalog"))


def filings_report_rejects_job(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Fleet(spark, source_dir)
    return op.filings_report_rejects(f.small("unit_params"), f.small("db_catalog"))


def filings_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Fleet(spark, source_dir)
    return op.filings_report(f.hist, f.small("ties"), f.small("esta"), f.small("juzg"),
                             _accepted(f))


def daily_filings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Fleet(spark, source_dir)
    return op.daily_filings(f.hist, f.small("ties"), f.small("esta"), f.small("juzg"),
                            _accepted(f))


def cutover_before_after_job(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Fleet(spark, source_dir)
    return op.cutover_before_after(f.hist, f.small("ties"), f.small("esta"), f.small("juzg"),
                                   _accepted(f))


def fleet_filings_by_period_job(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Fleet(spark, source_dir)
    return op.fleet_filings_by_period(f.hist, f.small("ties"), f.small("juzg"),
                                      f.small("db_catalog"))


def filings_cube_job(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Fleet(spark, source_dir)
    return op.filings_cube(f.hist, f.small("ties"), f.small("juzg"), f.small("esta"), f.small("db_catalog"))


def monthly_filings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Fleet(spark, source_dir)
    return op.monthly_filings(f.hist, f.small("ties"), f.small("juzg"), f.small("db_catalog"))


def filings_yearly_change_job(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Fleet(spark, source_dir)
    return op.filings_yearly_change(f.hist, f.small("ties"), f.small("juzg"),
                                    f.small("db_catalog"))


def top_units_by_filings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Fleet(spark, source_dir)
    return op.top_units_by_filings(f.hist, f.small("ties"), f.small("juzg"),
                                   f.small("db_catalog"))


def status_share_job(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Fleet(spark, source_dir)
    return op.status_share(f.hist, f.small("ties"), f.small("esta"), f.small("juzg"),
                           f.small("db_catalog"))


def units_without_params_job(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Fleet(spark, source_dir)
    return op.units_without_params(f.hist, f.small("ties"), f.small("juzg"),
                                   f.small("db_catalog"), _accepted(f))


def harmonized_unit_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Fleet(spark, source_dir)
    return op.harmonized_unit_totals(f.hist, f.small("ties"), f.small("juzg"),
                                     f.small("db_catalog"))


def filings_trend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Fleet(spark, source_dir)
    return op.filings_trend(f.hist, f.small("ties"), f.small("juzg"), f.small("db_catalog"))


def filings_forecast_job(spark: SparkSession, source_dir: str, as_of=defaults.AS_OF) -> DataFrame:
    f = Fleet(spark, source_dir)
    return op.filings_forecast(f.hist, f.small("ties"), f.small("juzg"), f.small("db_catalog"), as_of)


def filings_forecast_backtest_job(spark: SparkSession, source_dir: str, as_of=defaults.AS_OF) -> DataFrame:
    f = Fleet(spark, source_dir)
    return op.filings_forecast_backtest(f.hist, f.small("ties"), f.small("juzg"), f.small("db_catalog"), as_of)


def public_filings_release_job(spark: SparkSession, source_dir: str,
                               min_count: int = disclosure.MIN_COUNT) -> DataFrame:
    """Write the release to a folder of its own, which holds no hidden count."""
    released = disclosure.released(fleet_filings_by_period_job(spark, source_dir), min_count)
    path = run_dir(spark, "public_filings_release", source_dir)
    released.write.parquet(path)
    return spark.read.schema(released.schema).parquet(path)
